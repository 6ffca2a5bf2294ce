"""Bank groups and their members."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr, sort_array

from boxtally.scaling import broadcast_if_fits, skew_safe_join


@dataclass(frozen=True)
class BankGroups:
    """Membership rows of ``bank_group`` and ``bank``, which may contain duplicates and nulls.

    There are few groups, but the membership table grows with the number of banks.
    """

    members: DataFrame

    @cached_property
    def size(self) -> int:
        """The number of groups."""
        return self.names().count()

    def lookup(self, df: DataFrame, copies: int = 1) -> DataFrame:
        """Broadcast a table with at most ``copies`` rows per group if it is small enough."""
        return broadcast_if_fits(df, self.size * copies)

    def names(self) -> DataFrame:
        """Return the distinct ``bank_group`` values."""
        return self.members.select("bank_group").dropna().distinct()

    def by_bank(self) -> DataFrame:
        """Return one row per ``bank`` with its sorted groups in ``member_of``."""
        groups = sort_array(collect_set("bank_group")).alias("member_of")
        return (
            self.members.dropna(subset=["bank", "bank_group"])
            .groupBy("bank")
            .agg(groups)
        )

    def scope(self, bank_totals: DataFrame) -> DataFrame:
        """Explode each row over its bank's groups, plus a null ``bank_group`` for all banks.

        Pass rows that are already aggregated per bank, so that large banks do not cause skew.
        """
        return _explode_group_scopes(bank_totals.join(self.by_bank(), "bank", "left"))

    def scope_positions(self, positions: DataFrame) -> DataFrame:
        """Like ``scope``, but for individual positions, which may be heavily skewed by bank."""
        joined = skew_safe_join(
            positions, self.by_bank(), ["bank"], "position_id", "left"
        )
        return _explode_group_scopes(joined)

    def overlaps(self) -> DataFrame:
        """Return each group's overlapping groups, including itself, as ``shares_banks_with``."""
        combinations = self.by_bank().select("member_of").distinct()
        return (
            combinations.withColumn("bank_group", explode("member_of"))
            .withColumn("other", explode("member_of"))
            .groupBy("bank_group")
            .agg(collect_set("other").alias("shares_banks_with"))
        )


def _explode_group_scopes(df: DataFrame) -> DataFrame:
    scopes = expr("array_append(coalesce(member_of, array()), cast(NULL AS string))")
    return df.withColumn("bank_group", explode(scopes)).drop("member_of")


def filter_bank_group(
    positions: DataFrame, groups: BankGroups, group_names: Sequence[str]
) -> DataFrame:
    """Filter positions to banks in any of the named groups, without duplicating rows.

    If the member list is too large to broadcast, rows from very large banks are salted.
    """
    banks = groups.members.filter(col("bank_group").isin(list(group_names))).select(
        "bank"
    )
    matched = skew_safe_join(
        positions, banks.distinct(), ["bank"], "*", max_rows=banks.count()
    )
    return matched.select(*positions.columns)
