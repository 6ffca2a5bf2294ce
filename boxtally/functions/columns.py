"""Column expression helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    convert_timezone,
    expr,
    inline,
    lit,
    localtimestamp,
    regexp_extract_all,
    sort_array,
    struct,
    try_divide,
)
from pyspark.sql.types import ArrayType, StringType

from boxtally.schemas import MONEY_TYPE


def extract_all_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract all matches of ``pattern`` in order, treating null text as empty."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), group)


def sorted_distinct(items: Column) -> Column:
    """Deduplicate an array and sort it in code point order."""
    return sort_array(array_distinct(items))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum as ``MONEY_TYPE``, or null if there are no non-null amounts."""
    return F.sum(amount).cast(MONEY_TYPE)


def money_difference(left: str, right: str) -> Column:
    """Return ``left - right``, treating null as 0."""
    return expr(f"cast(coalesce({left}, 0) - coalesce({right}, 0) AS {MONEY_TYPE})")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or null if either input is null or the denominator is 0.

    Adding zero normalizes -0.0 to 0.0.
    """
    return try_divide(numerator.cast("double"), denominator.cast("double")) + 0.0


def date_array(dates: Iterable[date]) -> Column:
    """Build a date array literal, which may be empty."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"cast(array({date_literals}) AS array<date>)")


def utc_now() -> Column:
    """Return the current UTC time as a timezone-naive timestamp, matching the input tables."""
    return convert_timezone(None, lit("UTC"), localtimestamp())


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive columns for a ``select`` so that each is evaluated only once per row.

    The optimizer inlines an ordinary column's expression into downstream filters and lambdas,
    where it is re-evaluated for every array element. A generator acts as an optimization barrier.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def join_lists(frame: DataFrame) -> DataFrame:
    """Convert every string array column to a comma-separated string, for flat reports."""
    array_columns = [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, ArrayType)
        and field.dataType.elementType == StringType()
    ]
    return frame.withColumns({name: array_join(name, ",") for name in array_columns})
