"""Surface-level text statistics, computed with built-in column functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from boxtally.functions.columns import evaluate_once
from boxtally.llm.corpus import has_word, text_or_empty, split_words

REPEAT_WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each ratio column to its (numerator, denominator) count columns.
RATIO_COLUMNS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "stops_per_word": ("n_stops", "n_words"),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``RATIO_COLUMNS`` for ``text``; all are 0 if it is null or empty.

    - ``word_chars``: number of code points in words.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words in any eight-word window that occurs more than once.
    - ``n_echoes``: words equal to either of the two preceding words.
    - ``n_stops``: occurrences of ``.``, ``!`` or ``?``.

    Other input columns must not collide with the column names used here; see
    ``corpus.PassthroughColumns``.
    """
    text = text_or_empty()
    tokens = col("tokens")
    tokenized = (
        docs.withColumns(
            {"words": split_words(text), "lines": F.filter(split(text, "\n"), has_word)}
        )
        .withColumn("tokens", transform("words", lambda word: xxhash64(word)))
        .transform(_with_repeated_windows)
    )
    adjacent_repeats = F.filter(
        tokens,
        lambda word, i: (word == get(tokens, i - 1)) | (word == get(tokens, i - 2)),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(SYMBOLS)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(col("repeated_windows")),
        "n_distinct_words": size(array_distinct(tokens)),
        "n_echoes": size(adjacent_repeats),
        "n_letters": length(text) - length(regexp_replace(text, r"\p{L}+", "")),
        "n_capitals": length(text) - length(regexp_replace(text, r"\p{Lu}+", "")),
        "n_stops": regexp_count(text, lit("[.!?]")),
    }
    count_cols = evaluate_once(
        **{name: count.cast("long") for name, count in counts.items()}
    )
    return tokenized.select(*docs.columns, count_cols).withColumns(
        {
            name: col(num) / greatest(denom, lit(1))
            for name, (num, denom) in RATIO_COLUMNS.items()
        }
    )


def _with_repeated_windows(docs: DataFrame) -> DataFrame:
    """Add ``repeated_windows``, the sorted start indices of windows that occur more than once."""
    tokens = col("tokens")
    windows = col("windows")
    sorted_windows = col("ordered")
    start_tokens = F.slice(
        tokens, 1, greatest(size(tokens) - REPEAT_WINDOW + 1, lit(0))
    )
    hashes = transform(
        start_tokens, lambda _, i: xxhash64(F.slice(tokens, i + 1, REPEAT_WINDOW))
    )
    indexed_windows = transform(
        windows, lambda window, i: struct(window.alias("hash"), i.alias("at"))
    )
    # Sorting makes duplicate windows adjacent. Skip the sort for texts without duplicates.
    has_repeats = size(array_distinct(windows)) < size(windows)
    repeated = F.filter(
        sorted_windows,
        lambda window, i: (window["hash"] == get(sorted_windows, i - 1)["hash"])
        | (window["hash"] == get(sorted_windows, i + 1)["hash"]),
    )
    return (
        docs.withColumn("windows", hashes)
        .withColumn(
            "ordered", when(has_repeats, sort_array(indexed_windows)).otherwise(array())
        )
        .withColumn("repeated_windows", sort_array(repeated["at"]))
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the union of the windows at the sorted indices ``starts``."""
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)
