"""Compute transaction flows: the change in a stock, net of breaks and revaluations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when, zeroifnull

from boxtally.functions.periods import FREQUENCY_MONTHS
from boxtally.operators.groups import BankGroups
from boxtally.scaling import skew_safe_join
from boxtally.schemas import MONEY_TYPE

# Maps each output column to its ``adjustment_kind`` value.
ADJUSTMENT_KINDS = {"breaks": "break", "revaluations": "revaluation"}


def aggregate_adjustments_by_period(
    adjustments: DataFrame, groups: BankGroups
) -> DataFrame:
    """Sum breaks and revaluations per box, bank group, ``frequency`` and period end date.

    Each adjustment is counted once, in the first period that ends on or after its date.
    """
    sums_by_kind = (
        F.sum(when(col("adjustment_kind") == kind, col("adjustment_value"))).alias(name)
        for name, kind in ADJUSTMENT_KINDS.items()
    )
    bank_adjustments = (
        adjustments.filter(col("adjustment_kind").isin(*ADJUSTMENT_KINDS.values()))
        .dropna(subset=["box_code", "reporting_date"])
        .distinct()
        .groupBy(
            "bank", "box_code", expr("last_day(reporting_date - 1) + 1").alias("due")
        )
        .agg(*sums_by_kind)
    )
    period_lengths_sql = ", ".join(
        f"'{code}', {months}" for code, months in FREQUENCY_MONTHS.items()
    )
    return (
        groups.scope(bank_adjustments)
        .selectExpr("*", f"explode(map({period_lengths_sql})) AS (frequency, months)")
        .withColumn(
            "reporting_date", expr("add_months(due, pmod(-month(due), months))")
        )
        .groupBy("box_code", "bank_group", "frequency", "reporting_date")
        .agg(*(F.sum(name).alias(name) for name in ADJUSTMENT_KINDS))
    )


def transaction_flows(
    changes: DataFrame, terms: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Decompose each aggregate's change into breaks, revaluations and ``transactions``.

    ``adjustments`` is the output of ``aggregate_adjustments_by_period``. The change and the
    transactions are null if the amount at either end of the period is missing.
    """
    keys = ["aggregate_name", "reporting_date"]
    reference_key = struct("box_code", "bank_group", "frequency").alias("reference")
    keyed_adjustments = adjustments.select(
        reference_key, "reporting_date", *ADJUSTMENT_KINDS
    )
    keyed_terms = terms.select("aggregate_name", reference_key)
    adjustment_totals = (
        skew_safe_join(
            keyed_terms, keyed_adjustments, ["reference"], spread_by="aggregate_name"
        )
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in ADJUSTMENT_KINDS))
    )
    return (
        changes.join(adjustment_totals, keys, "left")
        .withColumns(
            {name: zeroifnull(name).cast(MONEY_TYPE) for name in ADJUSTMENT_KINDS}
        )
        .withColumn(
            "transactions",
            expr("change_amount - breaks - revaluations").cast(MONEY_TYPE),
        )
        .select(*keys, "frequency", "change_amount", *ADJUSTMENT_KINDS, "transactions")
    )
