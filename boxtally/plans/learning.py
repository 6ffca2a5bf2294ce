"""Machine learning jobs that train on historical data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boxtally.functions.periods import flash_cutoff
from boxtally.models import flash, forecast, peer_groups, rejection
from boxtally.plans.defaults import FLASH_DAYS, QUARTER, REPORTING_DATE
from boxtally.plans.inputs import Inputs
from boxtally.sources.tables import read_table


def forecast_bank_positions(
    spark: SparkSession, data_dir: str, *, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Forecast each bank's box totals, used to impute returns that miss the flash cutoff."""
    inputs = Inputs(spark, data_dir)
    return forecast.forecast_bank_positions(
        inputs.positions, inputs.mapping, reporting_date
    )


def estimate_flash_aggregates(
    spark: SparkSession,
    data_dir: str,
    *,
    reporting_date: date = REPORTING_DATE,
    flash_days: int = FLASH_DAYS,
) -> DataFrame:
    """Compute each sum's flash figure and an estimate that imputes late returns from forecasts."""
    inputs = Inputs(spark, data_dir)
    cutoff = flash_cutoff(reporting_date, flash_days)
    return flash.estimate_flash_aggregates(
        inputs.sum_terms(),
        inputs.positions,
        inputs.mapping,
        inputs.groups,
        reporting_date,
        cutoff,
    )


def cluster_banks(
    spark: SparkSession, data_dir: str, *, clusters: int = 8
) -> DataFrame:
    """Cluster banks into peer groups by the forms they file, as candidates for new bank groups."""
    inputs = Inputs(spark, data_dir)
    profiles = peer_groups.build_bank_profiles(
        inputs.table("banks"), inputs.positions, inputs.mapping
    )
    return peer_groups.cluster_banks(profiles, clusters)


def predict_script_rejection(
    spark: SparkSession, data_dir: str, *, score_from: date = QUARTER[0]
) -> DataFrame:
    """Score the rejection risk of each recent script to prioritize the review queue."""
    scripts = read_table(spark, data_dir, "stored_scripts")
    return rejection.predict_script_rejection(scripts, score_from)
