"""Totals per box, bank group and date: the small table that all aggregates are computed from.

Thousands of equations share each box. Joining their terms to positions would fan out the largest
table by that factor, so positions are pre-aggregated and terms are joined to the totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, expr, lit, struct

from boxtally.functions.columns import date_array, money_sum
from boxtally.operators.groups import BankGroups
from boxtally.operators.mapping import BoxMapping
from boxtally.scaling import ROW_BYTES, fits_broadcast, salted_join

TOTAL_KEYS = ("box_code", "reporting_date", "bank_group")

_AMOUNT_BYTES = 24


def filter_reporting_date(positions: DataFrame, *dates: date) -> DataFrame:
    """Filter to the given dates. The predicate is pushed down to the scan and prunes partitions."""
    return positions.filter(col("reporting_date").isin(*dates))


def get_reporting_dates(positions: DataFrame) -> list[date]:
    """Collect sorted distinct dates. The result is bounded by the date range, not the row count."""
    return sorted(
        day
        for (day,) in positions.select("reporting_date").dropna().distinct().collect()
    )


def compute_bank_totals(positions: DataFrame, mapping: BoxMapping) -> DataFrame:
    """Compute ``bank_total`` per bank, box and date, skipping positions missing a key or value."""
    complete_positions = positions.filter(
        "bank IS NOT NULL AND reporting_date IS NOT NULL AND position_value IS NOT NULL"
    )
    return (
        mapping.tag(complete_positions)
        .groupBy("bank", "box_code", "reporting_date")
        .agg(money_sum("position_value").alias("bank_total"))
    )


def aggregate_by_bank_and_scope(
    tagged_positions: DataFrame, groups: BankGroups, *agg_exprs: Column
) -> DataFrame:
    """Aggregate tagged positions per box, date and bank, then replicate rows per bank group."""
    return groups.scope(
        tagged_positions.groupBy("box_code", "reporting_date", "bank").agg(*agg_exprs)
    )


def sum_by_scope(
    tagged_positions: DataFrame, groups: BankGroups, **amounts: Column
) -> DataFrame:
    """Sum each named amount of tagged positions per box, date and group, and count the banks."""
    agg_exprs = (F.sum(amount).alias(name) for name, amount in amounts.items())
    return (
        aggregate_by_bank_and_scope(tagged_positions, groups, *agg_exprs)
        .groupBy(*TOTAL_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in amounts),
            count("bank").alias("bank_count"),
        )
    )


def box_totals(
    positions: DataFrame, mapping: BoxMapping, groups: BankGroups
) -> DataFrame:
    """Compute ``total``, ``position_rows`` and ``bank_count`` per box, date and group.

    A null group represents all banks.
    """
    tagged_positions = mapping.tag(positions.filter(col("reporting_date").isNotNull()))
    return sum_by_scope(
        tagged_positions, groups, total=col("position_value"), position_rows=lit(1)
    )


@dataclass(frozen=True)
class Totals:
    """Pre-aggregated totals to join to terms, with at most one row per box, group and date."""

    figures: DataFrame
    mapping: BoxMapping
    groups: BankGroups
    dates: Sequence[date]
    row_bytes: int = ROW_BYTES

    @classmethod
    def of(
        cls,
        positions: DataFrame,
        mapping: BoxMapping,
        groups: BankGroups,
        dates: Sequence[date] | None = None,
    ) -> Totals:
        """Compute ``box_totals`` for the given dates, defaulting to all dates in ``positions``."""
        if dates is None:
            dates = get_reporting_dates(positions)
        else:
            positions = filter_reporting_date(positions, *dates)
        return cls(
            box_totals(positions, mapping, groups), mapping, groups, sorted(set(dates))
        )

    @classmethod
    def of_amounts(
        cls,
        positions: DataFrame,
        mapping: BoxMapping,
        groups: BankGroups,
        day: date,
        **amounts: Column,
    ) -> Totals:
        """Sum several named amounts for one date in a single scan."""
        totals = sum_by_scope(
            mapping.tag(filter_reporting_date(positions, day)), groups, **amounts
        )
        return cls(
            totals, mapping, groups, [day], ROW_BYTES + _AMOUNT_BYTES * len(amounts)
        )

    def on_each_date(self, df: DataFrame) -> DataFrame:
        """Repeat each row for every ``reporting_date``."""
        return df.withColumn("reporting_date", explode(date_array(self.dates)))

    def attach(self, terms: DataFrame) -> DataFrame:
        """Left join terms to their totals, which are null where nothing was reported.

        Terms without a ``reporting_date`` column are repeated for every date. The totals are
        broadcast if boxes x groups x dates fits the threshold, a bound independent of the number
        of positions and equations. Otherwise a salted join handles skew from hot box codes.
        """
        if "reporting_date" not in terms.columns:
            terms = self.on_each_date(terms)
        max_rows = self.mapping.size * (self.groups.size + 1) * len(self.dates)
        if not fits_broadcast(terms.sparkSession, max_rows * self.row_bytes):
            join_key = {"total_key": struct(*TOTAL_KEYS)}
            totals = self.figures.withColumns(join_key).drop(*TOTAL_KEYS)
            return salted_join(
                terms.withColumns(join_key), totals, [*join_key], "*", "left"
            ).drop(*join_key)
        totals = self.figures.withColumnsRenamed(
            {key: f"total_{key}" for key in TOTAL_KEYS}
        )
        join_condition = expr(
            "box_code = total_box_code AND reporting_date = total_reporting_date "
            "AND bank_group <=> total_bank_group"
        )
        joined = terms.join(broadcast(totals), join_condition, "left")
        return joined.drop(*(f"total_{key}" for key in TOTAL_KEYS))
