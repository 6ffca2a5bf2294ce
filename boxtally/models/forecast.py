"""Forecast each bank's box totals for a month whose returns have not been received.

Totals follow the trend and seasonality of their form. The model estimates growth rates from the
same months a year earlier, applies them to each of a bank's recent totals, and takes the median of
the projections. Medians at every step make it robust to unit errors and duplicate submissions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    median,
    min_by,
    months_between,
    percentile_approx,
)

from boxtally.functions.periods import subtract_months
from boxtally.operators.mapping import BoxMapping
from boxtally.operators.totals import compute_bank_totals, filter_reporting_date
from boxtally.scaling import checkpoint_to_shared_folder

# Shrinkage prior: box-level and form-level growth get equal weight when a box has this many banks.
_PRIOR_BANKS = 10


def forecast_bank_positions(
    positions: DataFrame, mapping: BoxMapping, month: date, lookback_months: int = 3
) -> DataFrame:
    """Return ``last_total`` and ``predicted_total`` for each bank and box with a recent total.

    Positions dated ``month`` or later are never read.
    """
    if month.day != 1 or not 1 <= lookback_months < 12:
        raise ValueError("Forecast a month start, from between 1 and 11 recent months.")
    lags = [*range(1, lookback_months + 1), *range(12, 12 + lookback_months + 1)]
    history = filter_reporting_date(
        positions, *(subtract_months(month, lag) for lag in lags)
    )
    box_forms = mapping.rows.groupBy("box_code").agg(
        coalesce(F.min("table_code"), lit("")).alias("form")
    )
    totals = checkpoint_to_shared_folder(
        compute_bank_totals(history, mapping)
        .join(mapping.lookup(box_forms), "box_code")
        .withColumn("age", months_between(lit(month), "reporting_date").cast("int"))
    )

    form_rates, box_rates = _estimate_growth_rates(totals)
    log_growth = expr(f"""
        (coalesce(box_banks * box_growth, 0) + {_PRIOR_BANKS} * coalesce(form_growth, 0))
        / (coalesce(box_banks, 0) + {_PRIOR_BANKS})""")
    return (
        totals.filter(col("age") <= lookback_months)
        .join(
            mapping.lookup(form_rates, copies=lookback_months), ["form", "age"], "left"
        )
        .join(
            mapping.lookup(box_rates, copies=lookback_months),
            ["box_code", "age"],
            "left",
        )
        .groupBy("bank", "box_code")
        .agg(
            min_by("bank_total", "age").alias("last_total"),
            median(col("bank_total") * exp(log_growth)).alias("predicted_total"),
        )
    )


def _estimate_growth_rates(totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return median log growth per form and per box, over ``age`` months ending a year earlier."""
    prior_year_totals = totals.filter("age = 12").selectExpr(
        "bank", "box_code", "double(bank_total) AS outcome"
    )
    growth_samples = (
        totals.filter("age > 12")
        .join(prior_year_totals, ["bank", "box_code"])
        .filter("outcome * bank_total > 0")
        .selectExpr(
            "form", "box_code", "age - 12 AS age", "ln(outcome / bank_total) AS growth"
        )
    )

    def median_growth(alias: str) -> Column:
        return percentile_approx("growth", 0.5, 1000).alias(alias)

    return (
        growth_samples.groupBy("form", "age").agg(median_growth("form_growth")),
        growth_samples.groupBy("box_code", "age").agg(
            median_growth("box_growth"), count("*").alias("box_banks")
        ),
    )
