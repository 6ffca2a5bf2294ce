"""Shared corpus helpers: table loading, word splitting, row keys and passthrough columns."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    contains,
    isnull,
    lit,
    ltrim,
    octet_length,
    regexp_replace,
    replace,
    split,
    struct,
    when,
    xxhash64,
)

from boxtally.sources.tables import table_path

# A word is a sequence of any characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
WHITESPACE = r"[\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from a directory of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(text: Column | str = "text") -> Column:
    """Coalesce null text to an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words, in order. Null text gives an empty array."""
    return array_remove(split_on_whitespace(text), "")


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into words, in order. The result may contain any number of empty strings.

    Splitting on a single character avoids regex matching and is about twice as fast, so all other
    whitespace is normalized to spaces first. Most texts have only line feeds to replace.
    """
    text = text_or_empty(text)
    return _split_on_spaces(text, replace(text, lit("\n"), lit(" ")))


def split_line(line: Column | str) -> Column:
    """Like ``split_on_whitespace``, but faster, for text that contains no line feeds."""
    line = text_or_empty(line)
    return _split_on_spaces(line, line)


def _split_on_spaces(text: Column, without_line_feeds: Column) -> Column:
    # Searching bytes is faster than text, and multi-byte UTF-8 never contains an ASCII byte.
    encoded = text.cast("binary")
    has_rare_whitespace = reduce(
        or_, (contains(encoded, lit(char.encode())) for char in "\t\v\f\r")
    )
    normalized = when(has_rare_whitespace, regexp_replace(text, WHITESPACE, " "))
    return split(normalized.otherwise(without_line_feeds), " ")


def is_blank(text: Column) -> Column:
    """Check whether text is empty or only whitespace. Unlike a regex, this avoids decoding it."""
    return octet_length(ltrim(text, lit(" \t\n\v\f\r"))) == 0


def has_word(text: Column | str) -> Column:
    """Check whether text contains a non-whitespace character."""
    return text_or_empty(text).rlike(WORD)


def build_row_key(id_column: str, content_column: str) -> Column:
    """Build a non-null row key that sorts by id, nulls last, with a content hash as tiebreaker.

    Rows share a key only if both their id and content match.
    """
    return struct(
        isnull(id_column).alias("unnamed"),
        coalesce(col(id_column).cast("long"), lit(0)).alias("id"),
        xxhash64(content_column).alias("content"),
    )


def get_id_from_key(key: Column) -> Column:
    """Extract the original id from a key created by ``build_row_key``."""
    return when(~key["unnamed"], key["id"])


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction so rounding cannot drop pairs exactly at it."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    return Fraction(threshold).limit_denominator(10**6)


class PassthroughColumns:
    """Pass input columns through an operator without name collisions with its internal columns.

    ``frame`` keeps the names of ``used_columns`` and gives all other columns temporary aliases.
    """

    def __init__(self, df: DataFrame, *used_columns: str) -> None:
        self._names = {
            name if name.lower() in used_columns else f"carried_{index}": name
            for index, name in enumerate(df.columns)
        }
        self.frame = df.toDF(*self._names)

    def restore(self, df: DataFrame, *result_columns: str) -> DataFrame:
        """Restore the input columns and append ``result_columns``, replacing same-named inputs."""
        passthrough = {
            alias: name
            for alias, name in self._names.items()
            if name.lower() not in result_columns
        }
        return df.select(*passthrough, *result_columns).toDF(
            *passthrough.values(), *result_columns
        )
