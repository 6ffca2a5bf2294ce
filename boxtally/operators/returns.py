"""Checks on bank filings: form rollups, missing returns, top contributors and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_except,
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    nullifzero,
    row_number,
    size,
    sort_array,
    struct,
    transform,
)

from boxtally.functions.columns import date_array, money_sum, ratio
from boxtally.operators.mapping import BoxMapping
from boxtally.operators.totals import compute_bank_totals, get_reporting_dates

_FORM_LOCATION_COLUMNS = ("table_code", "row_code", "column_code")


def form_rollup(positions: DataFrame, mapping: BoxMapping) -> DataFrame:
    """Aggregate all banks' forms per date at column, row and table ``grain``.

    The rollup is applied to the mapping rather than the amounts, so a position counts once in a
    subtotal even if it maps to several form locations within it.
    """
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'column' WHEN 1 THEN 'row' ELSE 'table' END"
    )
    keys = ("cell", *_FORM_LOCATION_COLUMNS)
    form_locations = (
        mapping.rows.dropna(subset=["box_code", *_FORM_LOCATION_COLUMNS])
        .select(mapping.cell, *_FORM_LOCATION_COLUMNS)
        .groupingSets([keys, keys[:3], keys[:2]], *keys)
        .agg(grain.alias("grain"))
    )
    return (
        positions.filter("reporting_date IS NOT NULL")
        .withColumn("cell", mapping.cell)
        .join(mapping.lookup(form_locations, copies=3), "cell")
        .groupBy("reporting_date", "grain", *_FORM_LOCATION_COLUMNS)
        .agg(
            count("*").alias("position_rows"),
            money_sum("position_value").alias("total_value"),
        )
    )


def missing_returns(
    positions: DataFrame, mapping: BoxMapping, months_back: int = 3
) -> DataFrame:
    """Find form tables a bank omitted for a month start but filed ``months_back`` months before."""
    filings = (
        mapping.tag(positions.filter("bank IS NOT NULL"), "table_code")
        .groupBy("bank", "table_code")
        .agg(collect_set("reporting_date").alias("filed"))
    )
    month_starts = date_array(
        day for day in get_reporting_dates(positions) if day.day == 1
    )
    missing_dates = F.filter(
        array_except(month_starts, "filed"),
        lambda day: array_contains("filed", add_months(day, -months_back)),
    )
    last_filed = array_max(F.filter("filed", lambda day: day < col("reporting_date")))
    return filings.withColumn("reporting_date", explode(missing_dates)).select(
        "reporting_date", "bank", "table_code", last_filed.alias("last_filed")
    )


def top_box_contributors(
    positions: DataFrame, mapping: BoxMapping, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` banks by absolute total per box and date, with their ``share``.

    Spark applies the rank filter before the window's shuffle, and the share denominator comes from
    an aggregation, so no task receives all the banks of a box.
    """
    keys = ["box_code", "reporting_date"]
    totals = compute_bank_totals(positions, mapping)
    abs_total = F.abs("bank_total")
    rank_window = Window.partitionBy(*keys).orderBy(abs_total.desc(), "bank")
    return (
        totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(
            totals.groupBy(*keys).agg(F.sum(abs_total).alias("gross")).hint("merge"),
            keys,
        )
        .select(
            *keys,
            "place",
            "bank",
            "bank_total",
            ratio(abs_total, col("gross")).alias("share"),
        )
    )


def position_outliers(
    positions: DataFrame,
    mapping: BoxMapping,
    min_dates: int = 6,
    mad_threshold: int = 10,
) -> DataFrame:
    """Find outliers in each bank's box totals using the median absolute deviation (MAD).

    An outlier is more than ``mad_threshold`` MADs from the median for its bank and box. Each
    history has one total per date, so it fits in a single row. Medians are stored doubled, as the
    sum of the two middle values, to keep the comparison in exact decimal arithmetic.
    """
    histories = (
        compute_bank_totals(positions, mapping)
        .groupBy("bank", "box_code")
        .agg(collect_list(struct("reporting_date", "bank_total")).alias("history"))
        .filter(size("history") >= min_dates)
    )

    def doubled_deviation(total: Column) -> Column:
        return F.abs(total + total - col("doubled_median"))

    def doubled_median(sorted_col: str) -> Column:
        return expr(
            f"{sorted_col}[(size(history) - 1) DIV 2] + {sorted_col}[size(history) DIV 2]"
        )

    quadrupled_mad = col("quadrupled_deviation")
    return (
        histories.withColumn("totals", sort_array("history.bank_total"))
        .withColumn("doubled_median", doubled_median("totals"))
        .withColumn("distances", sort_array(transform("totals", doubled_deviation)))
        .withColumn("quadrupled_deviation", doubled_median("distances"))
        .select("bank", "box_code", "doubled_median", quadrupled_mad, inline("history"))
        .filter(
            2 * doubled_deviation(col("bank_total"))
            > mad_threshold * nullifzero(quadrupled_mad)
        )
        .select(
            "bank",
            "box_code",
            "reporting_date",
            "bank_total",
            (col("doubled_median").cast("double") / 2).alias("median_total"),
            (quadrupled_mad.cast("double") / 4).alias("median_deviation"),
        )
    )
