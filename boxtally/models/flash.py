"""Flash estimates that impute outstanding bank returns with forecasts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from boxtally.functions.columns import money_sum
from boxtally.models.forecast import forecast_bank_positions
from boxtally.operators.groups import BankGroups
from boxtally.operators.mapping import BoxMapping
from boxtally.operators.positions import received_before
from boxtally.operators.totals import Totals, filter_reporting_date, sum_by_scope
from boxtally.scaling import checkpoint_to_shared_folder
from boxtally.schemas import MONEY_TYPE


def estimate_flash_aggregates(
    terms: DataFrame,
    positions: DataFrame,
    mapping: BoxMapping,
    groups: BankGroups,
    month: date,
    cutoff: datetime,
) -> DataFrame:
    """Return each aggregate as reported by ``cutoff`` and as estimated with missing values imputed.

    A bank's box is missing if the bank reported it recently and another bank has reported it for
    this month, which shows that the form is due. ``stand_ins`` counts the imputed values.
    Positions received at or after ``cutoff`` are ignored.
    """
    received_positions = positions.filter(received_before(cutoff))
    reported_totals = checkpoint_to_shared_folder(
        mapping.tag(
            filter_reporting_date(received_positions, month).filter(
                "position_value IS NOT NULL"
            )
        )
        .groupBy("bank", "box_code")
        .agg(money_sum("position_value").alias("reported"))
    )
    imputed_totals = (
        forecast_bank_positions(received_positions, mapping, month)
        .join(reported_totals, ["bank", "box_code"], "left_anti")
        .join(mapping.lookup(reported_totals.select("box_code").distinct()), "box_code")
        .select(
            "bank",
            "box_code",
            col("predicted_total").try_cast(MONEY_TYPE).alias("predicted"),
        )
    )
    scoped_totals = sum_by_scope(
        reported_totals.unionByName(
            imputed_totals, allowMissingColumns=True
        ).withColumn("reporting_date", lit(month)),
        groups,
        flash=col("reported"),
        estimated=coalesce("reported", "predicted"),
        stand_ins=col("predicted").isNotNull().cast("int"),
    )
    return (
        Totals(scoped_totals, mapping, groups, [month])
        .attach(terms)
        .groupBy("aggregate_name")
        .agg(
            money_sum("flash").alias("flash_result"),
            money_sum("estimated").alias("estimated_result"),
            zeroifnull(F.sum("stand_ins")).alias("stand_ins"),
        )
    )
