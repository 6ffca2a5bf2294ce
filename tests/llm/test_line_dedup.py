"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from boxtally.llm import line_dedup
from boxtally.llm.line_dedup import dedup_lines
from boxtally.scaling import BROADCAST_LIMIT_SETTING, written_out
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_row_counts,
    documents,
    apply_random_edits,
    make_random_words,
    get_executed_plan,
    make_prose,
    words_of,
)

LARGE_CORPUS_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def brute_force(rows, percent):
    seen, results = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        retained_lines, lines = [], (text or "").split("\n")
        for line in lines:
            words = set(words_of(line))
            overlaps = ((len(words & other), len(words) + len(other)) for other in seen)
            if not any(
                n and 100 * n >= percent * (total_size - n)
                for n, total_size in overlaps
            ):
                retained_lines.append(line)
            seen.append(words)
        n_lines = sum(bool(words_of(line)) for line in lines)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            n_lines,
            len(lines) - len(retained_lines),
        )
    return Counter(results[row] for row in rows)


def make_corpus():
    rng = random.Random(5)
    originals = [make_random_words(rng, size) for size in (*range(1, 30), 60, 150, 400)]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 6))
        for _ in range(700)
    ]
    lines += [
        apply_random_edits(rng, originals[-3], rng.randint(0, 14)) for _ in range(200)
    ]
    lines += [
        apply_random_edits(rng, originals[-1], rng.randint(30, 90)) for _ in range(30)
    ] + [[]] * 30
    rng.shuffle(lines)
    texts = [rng.choice([" ", "\t", "  "]).join(words) for words in lines]
    rows = [(n, "\n".join(texts[n::200])) for n in range(200)]
    return [
        *rows,
        *EDGE_CASE_ROWS,
        (None, texts[0] + "\nlast"),
        (9900, make_prose("long", 29_000)),
    ]


@pytest.mark.parametrize(
    ("percent", "crowded_level", "tuning"),
    [(80, 28, {}), (60, 8, LARGE_CORPUS_SETTINGS)],
)
def test_removes_only_near_duplicates_of_earlier_lines(
    spark, settings, monkeypatch, percent, crowded_level, tuning
):
    settings(tuning)
    monkeypatch.setattr(line_dedup, "_CROWDED_TOKEN", crowded_level << 56)
    docs = documents(spark, make_corpus(), clashing=True)
    result = dedup_lines(docs, threshold=percent / 100, frequency_slots=50_000)
    actual = collect_row_counts(result, "doc_id", "text", "n_lines", "n_removed")
    assert actual == brute_force(make_corpus(), percent)
    assert_columns_preserved(result, "n_removed")


def test_deduplicates_without_python_udfs_or_copying_word_counts(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        line_dedup,
        "written_out",
        lambda df: plans.append(get_executed_plan(df)) or written_out(df),
    )
    rows = [
        (1, "a b c d e\n\na b c d"),
        (2, "d c b a x\nA B C D\r\n"),
        (3, "e d c b a"),
    ]
    result = dedup_lines(written_out(documents(spark, rows)), frequency_slots=64)
    # The first line of document 2 matches only the line removed from document 1.
    expected = [(1, "a b c d e\n"), (2, "A B C D\r\n"), (3, "")]
    assert collect_row_counts(result, "doc_id", "text") == Counter(expected)
    for plan in (*plans[1:], get_executed_plan(result)):
        assert not any(
            part in plan for part in ("Python", "Arrow", "Cartesian", "AS levels")
        )


def test_counts_and_orders_words_in_one_scan_without_leaking_cache(spark):
    rows = [(1, "a b c d e\n \t\v\f\r\n\u00a0"), (2, "d\vc\fb\ra\n\u00a0\n \t\v\f\r")]
    docs = documents(spark, rows)
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_docs = docs.rdd.map(lambda row: rows_read.add(1) or row).toDF(
        docs.schema
    )
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    actual = collect_row_counts(
        dedup_lines(instrumented_docs, frequency_slots=64),
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
    )
    assert actual == brute_force(rows, 80)
    # The other two scans fetch the candidate duplicates and rebuild the texts.
    assert rows_read.value == 3 * len(rows)
    assert set(get_cached_rdds()) <= cached_before


@pytest.mark.parametrize("percent", [30, 50, 60, 75, 80, 90, 95, 100])
def test_filters_keep_pairs_at_threshold_differing_only_in_low_bits(spark, percent):
    # Each larger set adds as many words as the threshold allows, and each added word flips one bit.
    smaller = spark.range(1, 26).selectExpr(
        "id", "id AS size", "0L AS low_bits", "0L AS high_bits", "0 AS position"
    )
    size_expr = f"id * 100 DIV {percent}"
    low_bits_expr = f"shiftleft(1L, int({size_expr} - id)) - 1 AS low_bits"
    larger = smaller.selectExpr(
        "id", f"{size_expr} AS size", low_bits_expr, "high_bits", "position"
    )
    sets = smaller.union(larger)
    pairs = sets.alias("a").join(sets.alias("b"), "id")
    assert (
        pairs.filter(line_dedup._passes_filters(Fraction(percent, 100))).count()
        == 4 * 25
    )


def test_empty_input(spark):
    assert dedup_lines(documents(spark, []), frequency_slots=64).collect() == []
