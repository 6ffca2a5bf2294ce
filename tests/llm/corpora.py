"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal or output columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "size",
        "rank",
        "salt",
        "words",
        "lines",
        "identity",
        "document",
        "spans",
        "ids",
    ),
    *("n_removed", "position", "taken", "carried_1", "a.b", "Tokens"),
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_random_words(rng, count):
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(seed, n_words):
    words = make_random_words(random.Random(seed), n_words)
    sentences = (
        " ".join(words[i : i + 10]).capitalize() for i in range(0, n_words, 10)
    )
    return ". ".join(sentences) + "."


def apply_random_edits(rng, words, n_edits):
    """Return a copy of the words with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        i = rng.randrange(len(words) + 1)
        words[i : i + rng.randint(0, 1)] = make_random_words(rng, rng.randint(0, 1))
    return words


# Null and duplicate ids; duplicate rows; null, empty, tiny and very long texts; special characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (9004, "x"),
    (9005, make_prose("repeated", 40)),
    (9005, make_prose("repeated", 40)),
    (9006, make_prose("first", 30)),
    (9006, make_prose("second", 30)),
    (None, make_prose("unnamed", 30)),
    (None, None),
    (-7, "Ünï 日本語 😀 İSTANBUL ΟΔΟΣ é ́a b \x00 <|endoftext|>\x1f"),
    (9007, make_prose("long", 30_000)),
]


def documents(spark, rows, clashing=False):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (row[0], row[1], None, (*row, None)[2], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    docs = spark.createDataFrame(
        spark.sparkContext.parallelize(full_rows, 2), DOCUMENTS_SCHEMA
    )
    return (
        docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
        if clashing
        else docs
    )


def collect_row_counts(df, *columns):
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def assert_columns_preserved(result, *overwritten):
    row = result.first().asDict()
    assert all(
        row[name] == name for name in CONFLICTING_COLUMNS if name not in overwritten
    )


def brute_force_clusters(ids, is_match):
    """Yield each row's minimum connected-component id and its degree by comparing all pairs."""
    nodes = range(len(ids))
    neighbours = [
        {other for other in nodes if other != node and is_match(node, other)}
        for node in nodes
    ]
    for node in nodes:
        visited, frontier = set(), {node}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[i] for i in frontier)) - visited
        non_null_ids = (ids[i] for i in visited if ids[i] is not None)
        yield min(non_null_ids, default=None), len(neighbours[node])


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
