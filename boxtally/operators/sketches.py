"""Approximate aggregations using mergeable sketches, whose size does not grow with the positions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    octet_length,
    xxhash64,
    zeroifnull,
)

from boxtally.operators.groups import BankGroups
from boxtally.operators.mapping import BoxMapping
from boxtally.operators.totals import TOTAL_KEYS, Totals, filter_reporting_date
from boxtally.scaling import ROW_BYTES, checkpoint_to_shared_folder

# 2^12 HyperLogLog registers give a standard error of about 1.6% in at most 4 KB.
_HLL_BITS = 12
# A KLL sketch of this size keeps the rank error near 0.15%.
_KLL_SIZE = 2048

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def approx_contributor_counts(
    terms: DataFrame,
    positions: DataFrame,
    mapping: BoxMapping,
    groups: BankGroups,
    day: date,
) -> DataFrame:
    """Estimate the number of distinct banks that report a value for each sum.

    One sketch of banks is built per box and group, and each sum merges the sketches of its terms.
    An exact count would need a row for every (sum, bank) pair.
    """
    reported_positions = filter_reporting_date(positions, day).filter(
        "bank IS NOT NULL AND position_value IS NOT NULL"
    )
    sketches = checkpoint_to_shared_folder(
        groups.scope(
            mapping.tag(reported_positions)
            .select("box_code", "reporting_date", "bank")
            .distinct()
        ).groupBy(*TOTAL_KEYS)
        # Hash the bank code because the sketch ignores empty strings.
        .agg(hll_sketch_agg(xxhash64("bank"), _HLL_BITS).alias("banks"))
    )
    # Most sketches are far from full, so their measured size decides whether they are broadcast.
    sketch_bytes = sketches.select(F.sum(octet_length("banks"))).first()[0] or 0
    max_rows = max(mapping.size * (groups.size + 1), 1)
    totals = Totals(
        sketches, mapping, groups, [day], row_bytes=ROW_BYTES + sketch_bytes // max_rows
    )
    # A groupBy would sort the terms with their sketches attached. row_number sorts them before the
    # sketches are joined, and the window then merges the sketches one sum at a time.
    aggregate_window = Window.partitionBy("aggregate_name")
    row_number = F.row_number().over(aggregate_window.orderBy("ref_no"))
    estimate = zeroifnull(hll_sketch_estimate("banks"))
    return (
        totals.attach(totals.on_each_date(terms).withColumn("place", row_number))
        .withColumn("banks", hll_union_agg("banks").over(aggregate_window))
        .filter("place = 1")
        .select("aggregate_name", estimate.alias("contributors"))
    )


def approx_box_quantiles(positions: DataFrame, mapping: BoxMapping) -> DataFrame:
    """Count the values in each box and estimate their ``QUANTILES``.

    Amounts are sketched as integer cents, so each estimate is exactly one of the reported values.
    """
    cents = (col("position_value") * 100).cast("bigint")
    sketches = (
        mapping.tag(positions.filter("position_value IS NOT NULL"))
        .groupBy("box_code")
        .agg(
            count("*").alias("value_count"),
            kll_sketch_agg_bigint(cents, _KLL_SIZE).alias("sketch"),
        )
    )
    estimates = [
        f"cast(kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.01 AS decimal(18,2)) AS {name}"
        for name, rank in QUANTILES.items()
    ]
    return sketches.selectExpr("box_code", "value_count", *estimates)
