"""Evaluate summations and build reports from the results.

A sum adds the totals of its terms, counting a repeated term once per occurrence. Null totals are
ignored, and a sum with no non-null totals is null. ``terms`` come from ``extract_plain_sum_terms``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)

from boxtally.functions import notation
from boxtally.functions.columns import money_difference, money_sum, ratio
from boxtally.functions.periods import is_period_end, period_months, period_number
from boxtally.operators.groups import BankGroups
from boxtally.operators.mapping import BoxMapping
from boxtally.operators.positions import (
    received_before,
    split_unique_positions,
    get_latest_amendments,
)
from boxtally.operators.terms import validate_terms
from boxtally.operators.totals import TOTAL_KEYS, Totals, get_reporting_dates
from boxtally.scaling import broadcast_if_fits, checkpoint_to_shared_folder, written_out
from boxtally.schemas import MONEY_TYPE

_DATED_TERMS_PER_TASK = 1_000_000


def sum_positions(definitions: DataFrame, totals: Totals) -> DataFrame:
    """Evaluate every summation on each date of ``totals``.

    If it is not a plain sum, ``computed`` is false and the value is null, never a partial total.
    """
    summations = definitions.filter(notation.is_summation("equation"))
    is_eligible = notation.has_only_references("equation")
    terms = validate_terms(summations, totals.mapping, totals.groups, is_eligible)
    all_terms_known = bool_and("known")
    return (
        totals.attach(terms)
        .groupBy("aggregate_name", "reporting_date")
        .agg(
            all_terms_known.alias("computed"),
            when(all_terms_known, money_sum("total")).alias("aggregate_result"),
        )
    )


def aggregate_history(terms: DataFrame, totals: Totals) -> DataFrame:
    """Return each sum's value on each date, with the number of contributing positions."""
    return (
        totals.attach(terms)
        .groupBy("aggregate_name", "reporting_date")
        .agg(
            money_sum("total").alias("aggregate_result"),
            zeroifnull(F.sum("position_rows")).alias("position_rows"),
        )
    )


def aggregate_changes(terms: DataFrame, totals: Totals) -> DataFrame:
    """Compute each sum's period-over-period change and growth. ``terms`` needs ``frequency``."""
    periodic_terms = terms.withColumn("months", period_months(col("frequency")))
    dated_terms = totals.on_each_date(periodic_terms).filter(
        is_period_end("reporting_date", "months")
    )
    prior_period_window = (
        Window.partitionBy("aggregate_name")
        .orderBy(period_number("reporting_date", "months"))
        .rangeBetween(-1, -1)
    )
    change = (col("aggregate_result") - col("previous_result")).cast(MONEY_TYPE)
    return (
        totals.attach(dated_terms)
        .groupBy("aggregate_name", "reporting_date", "frequency", "months")
        .agg(money_sum("total").alias("aggregate_result"))
        .withColumn(
            "previous_result", F.max("aggregate_result").over(prior_period_window)
        )
        .withColumns(
            {"change_amount": change, "growth": ratio(change, F.abs("previous_result"))}
        )
        .drop("months")
    )


def aggregate_breakdown(terms: DataFrame, totals: Totals) -> DataFrame:
    """Compute each distinct term's contribution to its sum on each date."""
    distinct_terms = terms.groupBy("aggregate_name", "bank_group", "box_code").agg(
        count("*").alias("occurrences")
    )
    contribution = (col("occurrences") * col("total")).cast(MONEY_TYPE)
    aggregate_total = F.sum(contribution).over(
        Window.partitionBy("aggregate_name", "reporting_date")
    )
    return totals.attach(distinct_terms).select(
        *distinct_terms.columns,
        "reporting_date",
        zeroifnull("bank_count").alias("bank_count"),
        contribution.alias("contribution"),
        ratio(contribution, aggregate_total).alias("share"),
    )


def bank_group_aggregates(terms: DataFrame, totals: Totals) -> DataFrame:
    """Evaluate each sum with no group reference per bank group, instead of across all banks."""
    all_groups = totals.groups.names().agg(collect_list("bank_group")).scalar()
    group_terms = terms.filter("NOT names_group").withColumn(
        "bank_group", explode(all_groups)
    )
    return (
        totals.attach(group_terms)
        .groupBy("aggregate_name", "bank_group", "reporting_date")
        .agg(money_sum("total").alias("aggregate_result"))
    )


def flash_versus_final(
    terms: DataFrame,
    positions: DataFrame,
    mapping: BoxMapping,
    groups: BankGroups,
    day: date,
    cutoff: datetime,
) -> DataFrame:
    """Compare each sum over positions received before ``cutoff`` (UTC) and over all positions."""
    is_on_time = received_before(cutoff)
    value = col("position_value")
    amounts = {
        "flash": when(is_on_time, value),
        "final": value,
        "late": (~is_on_time).cast("int"),
    }
    return (
        Totals.of_amounts(positions, mapping, groups, day, **amounts)
        .attach(terms)
        .groupBy("aggregate_name")
        .agg(
            money_sum("flash").alias("flash_result"),
            money_sum("final").alias("final_result"),
            money_difference("sum(final)", "sum(flash)").alias("late_amount"),
            zeroifnull(F.sum("late")).alias("late_rows"),
        )
    )


def listed_bank_contributions(
    terms: DataFrame,
    positions: DataFrame,
    mapping: BoxMapping,
    groups: BankGroups,
    day: date,
    banks: Sequence[str],
) -> DataFrame:
    """Compute each bank's contribution to and share of each sum, for a short list of ``banks``."""
    if not banks:
        raise ValueError("List at least one bank.")
    value = col("position_value")
    bank_cols = {
        f"bank_{index}": bank for index, bank in enumerate(dict.fromkeys(banks))
    }
    amounts = {
        name: when(col("bank") == bank, value) for name, bank in bank_cols.items()
    }
    sums = (
        Totals.of_amounts(
            positions, mapping, groups, day, aggregate_result=value, **amounts
        )
        .attach(terms)
        .groupBy("aggregate_name")
        .agg(
            *(money_sum(name).alias(name) for name in ("aggregate_result", *bank_cols))
        )
    )
    sums_by_bank = map_from_arrays(lit(list(bank_cols.values())), array(*bank_cols))
    return sums.select(
        "aggregate_name",
        explode(sums_by_bank).alias("bank", "bank_result"),
        "aggregate_result",
    ).withColumn("share", ratio(col("bank_result"), col("aggregate_result")))


def aggregate_revisions(
    terms: DataFrame,
    positions: DataFrame,
    amendments: DataFrame,
    mapping: BoxMapping,
    groups: BankGroups,
) -> DataFrame:
    """Return the sums and dates whose values change when the amendments are applied.

    Each position counts once. Old and new amounts are computed in a single aggregation, so the
    amended position table is never materialized. A task holds one total per box, date and group,
    or a bounded subset of the sums, regardless of the number of banks and equations.
    """
    amendments = checkpoint_to_shared_folder(get_latest_amendments(amendments))
    columns = ("position_id", "box_code", "reporting_date", "bank", "position_value")
    unique_positions, possible_duplicates = (
        mapping.tag(df).select(*columns) for df in split_unique_positions(positions)
    )
    changes = broadcast_if_fits(
        amendments.select("position_id", "change_kind"), amendments.count()
    )
    existing = (
        unique_positions.unionByName(possible_duplicates.distinct())
        .join(changes, "position_id", "left")
        .selectExpr(*columns, "true AS in_old", "change_kind IS NULL AS in_new")
    )
    upserts = mapping.tag(amendments.filter("change_kind = 'upsert'")).selectExpr(
        *columns, "false AS in_old", "true AS in_new"
    )
    totals_df = (
        groups.scope_positions(
            existing.unionByName(upserts).filter("reporting_date IS NOT NULL")
        )
        .groupBy(*TOTAL_KEYS)
        .agg(
            expr("sum(if(in_old, position_value, NULL)) AS old"),
            expr("sum(if(in_new, position_value, NULL)) AS new"),
        )
    )
    dates = get_reporting_dates(
        positions.select("reporting_date").union(amendments.select("reporting_date"))
    )
    # Repartition explicitly: Spark sizes tasks by the terms' bytes before they fan out per date.
    terms = written_out(terms.select("aggregate_name", "bank_group", "box_code"))
    parallelism = terms.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        terms.count() * len(dates) // _DATED_TERMS_PER_TASK + 1, parallelism
    )
    return (
        Totals(totals_df, mapping, groups, dates)
        .attach(terms.repartition(num_partitions, "aggregate_name"))
        .groupBy("aggregate_name", "reporting_date")
        .agg(money_sum("old").alias("old_result"), money_sum("new").alias("new_result"))
        .filter("old_result IS DISTINCT FROM new_result")
        .withColumn("revision", money_difference("new_result", "old_result"))
    )
