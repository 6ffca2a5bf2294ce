"""Bank groups derived from ownership chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from boxtally.functions.columns import money_sum
from boxtally.operators.mapping import BoxMapping
from boxtally.scaling import skew_safe_join, written_out


def resolve_ultimate_owners(banks: DataFrame) -> DataFrame:
    """Resolve each bank's ``top_bank``: the root of its chain of registered owners.

    If the chain reaches a cycle, the root is the minimum code in that cycle. A bank without a
    registered owner is treated as owning itself, so every chain ends in a cycle.

    Pointer jumping triples the traversed segment in each iteration, so a chain of n banks takes
    about log3(n) iterations. Each bank tracks the next bank after its segment (``ahead``) and the
    minimum code within it (``least``). When the next two segments have the same minimum, they have
    covered the cycle. The bank is then resolved and leaves the loop, and later iterations treat it
    as a self-loop labelled with that code. Chains converge on few owners, so the joins guard
    against hot keys.
    """
    bank_count = banks.count()

    def join_lookup(df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        return skew_safe_join(
            df, lookup, lookup.columns[:1], "bank", how, max_rows=bank_count
        )

    registered_owners = banks.selectExpr("bank AS parent_bank", "bank AS owner")
    pointers = unresolved = written_out(
        join_lookup(banks, registered_owners, "left").selectExpr(
            "bank", "coalesce(owner, bank) AS ahead", "bank AS least"
        )
    )
    resolved = pointers.limit(0)
    while not unresolved.isEmpty():
        second_hop = join_lookup(
            unresolved, pointers.toDF("ahead", "ahead_2", "least_2")
        )
        third_hop = written_out(
            join_lookup(second_hop, pointers.toDF("ahead_2", "ahead_3", "least_3"))
        )
        resolved = resolved.union(
            third_hop.filter("least_2 = least_3").select("bank", "bank", "least_2")
        )
        unresolved = third_hop.filter("least_2 != least_3").selectExpr(
            "bank", "ahead_3 AS ahead", "least(least, least_2, least_3) AS least"
        )
        pointers = unresolved.union(resolved)
    return resolved.selectExpr("bank", "least AS top_bank")


def consolidate_bank_ownership(
    banks: DataFrame, positions: DataFrame, mapping: BoxMapping
) -> DataFrame:
    """Sum the positions of registered banks per box and ultimate owner, without netting."""
    return (
        mapping.tag(positions)
        .groupBy("bank", "box_code")
        .agg(F.sum("position_value").alias("total"))
        .join(resolve_ultimate_owners(banks), "bank")
        .groupBy("top_bank", "box_code")
        .agg(count("*").alias("bank_count"), money_sum("total").alias("box_total"))
    )
