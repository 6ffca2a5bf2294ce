"""Match, validate and amend reported positions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    day,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from boxtally.functions.columns import money_sum
from boxtally.operators.mapping import BoxMapping
from boxtally.scaling import (
    fits_broadcast,
    get_shuffle_partitions,
    skew_safe_join,
    written_out,
)

# Supported amendment types.
CHANGE_KINDS = ("upsert", "delete")

_COPIES_PER_CHUNK = 50_000

# Estimated size of one ID in a broadcast table.
_ID_BYTES = 64


def received_before(cutoff: datetime) -> Column:
    """Check whether a row arrived before a UTC cutoff, regardless of the session time zone."""
    return col("received_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")


def match_positions_exact(positions: DataFrame, mapping: BoxMapping) -> DataFrame:
    """Join each position to every box with a mapping row that matches on all dimensions."""
    return mapping.tag(positions).select(
        "position_id", "box_code", "bank", "reporting_date", "position_value"
    )


def unmapped_positions(positions: DataFrame, mapping: BoxMapping) -> DataFrame:
    """Return counts, total value and date range for each reported cell not mapped to a box."""
    return (
        positions.withColumn("cell", mapping.cell)
        .join(mapping.lookup(mapping.cells()), "cell", "left_anti")
        .groupBy(*mapping.dimensions)
        .agg(
            count("*").alias("position_rows"),
            count_distinct("bank").alias("bank_count"),
            money_sum("position_value").alias("total_value"),
            F.min("reporting_date").alias("first_date"),
            F.max("reporting_date").alias("last_date"),
        )
    )


def split_unique_positions(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split positions into rows with a known unique ``position_id`` and possible duplicates.

    Only the IDs are shuffled. If there are too many duplicate IDs to broadcast, all rows are
    treated as possible duplicates.
    """
    counts = positions.groupBy("position_id").count()
    duplicate_ids = written_out(
        counts.filter("count > 1").selectExpr("position_id AS repeated_id")
    )
    if not fits_broadcast(positions.sparkSession, duplicate_ids.count() * _ID_BYTES):
        return positions.limit(0), positions
    flagged = positions.join(
        broadcast(duplicate_ids), expr("position_id = repeated_id"), "left"
    )
    is_unique = expr("repeated_id IS NULL AND position_id IS NOT NULL")
    return flagged.filter(is_unique).drop("repeated_id"), flagged.filter(
        ~is_unique
    ).drop("repeated_id")


def deduplicate_positions(positions: DataFrame) -> DataFrame:
    """Deduplicate positions, recording each one's input row count in ``copies``.

    Rows sharing a ``position_id`` are exact duplicates, so any of them can be kept. Known unique
    rows skip the shuffle, and heavily duplicated ones are partially aggregated before it.
    """
    unique_positions, possible_duplicates = split_unique_positions(positions)
    row = any_value(struct(*positions.drop("position_id").columns)).alias("row")
    deduplicated = possible_duplicates.groupBy("position_id").agg(
        row, count("*").alias("copies")
    )
    return deduplicated.select("position_id", "row.*", "copies").unionByName(
        unique_positions.selectExpr("*", "1L AS copies")
    )


def screen_positions(
    positions: DataFrame, banks: DataFrame, mapping: BoxMapping
) -> DataFrame:
    """Deduplicate and validate positions, adding ``status`` and the ``copies`` count."""
    mapped_cells = mapping.cells().select("cell", lit(True).alias("mapped")).distinct()
    status = (
        when(col("reporting_date").isNull(), "no_date")
        .when(day("reporting_date") != 1, "off_calendar")
        .when(col("registered").isNull(), "unknown_bank")
        .when(col("position_value").isNull(), "no_value")
        .when(col("mapped").isNull(), "unmapped")
        .otherwise("accepted")
    )
    deduplicated = deduplicate_positions(positions)
    registered_banks = banks.selectExpr("bank", "true AS registered")
    return (
        skew_safe_join(
            deduplicated,
            registered_banks,
            ["bank"],
            spread_by="position_id",
            how="left",
        )
        .withColumn("cell", mapping.cell)
        .join(mapping.lookup(mapped_cells), "cell", "left")
        .select(*positions.columns, status.alias("status"), "copies")
    )


def restore_duplicates(screened: DataFrame) -> DataFrame:
    """Return the screened rows plus their removed duplicates, which get status ``repeat``.

    Duplicates are generated in chunks distributed across tasks, however many a position has. Each
    date's first chunks use at most one task per core, which limits the number of output files.
    """
    num_cores = screened.sparkSession.sparkContext.defaultParallelism
    salt = pmod(xxhash64("position_id"), lit(num_cores))
    chunk_start = expr(f"explode(sequence(1L, copies - 1, {_COPIES_PER_CHUNK}L))")
    copy_index = expr(
        f"explode(sequence(start, least(start + {_COPIES_PER_CHUNK}, copies) - 1))"
    )
    duplicates = (
        screened.filter("copies > 1")
        .withColumn("start", chunk_start)
        .repartition(get_shuffle_partitions(screened), "reporting_date", salt, "start")
        .withColumn("copy", copy_index)
        .withColumn("status", lit("repeat"))
        .drop("start", "copy")
    )
    return screened.unionByName(duplicates).drop("copies")


def is_applicable_amendment() -> Column:
    """Check whether an amendment has a supported ``change_kind``. Never returns null."""
    return coalesce(col("change_kind").isin(*CHANGE_KINDS), lit(False))


def get_latest_amendments(amendments: DataFrame) -> DataFrame:
    """Return the last received applicable amendment per position, breaking ties by highest ID.

    The ``amendments`` column counts the position's applicable rows. Supports streaming input.
    """
    value_columns = [name for name in amendments.columns if name != "position_id"]
    latest_amendment = max_by(
        struct(*value_columns), struct("received_at", "amendment_id")
    )
    return (
        amendments.filter(is_applicable_amendment())
        .groupBy("position_id")
        .agg(latest_amendment.alias("winner"), count("*").alias("amendments"))
        .select("position_id", "winner.*", "amendments")
    )
