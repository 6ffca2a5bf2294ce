"""Deduplicate, filter, diff and upsert aggregate definitions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    expr,
    lag,
    max_by,
    sort_array,
    struct,
    when,
)

from boxtally.functions import notation
from boxtally.scaling import compute_quantile_boundaries, get_shuffle_partitions
from boxtally.schemas import DEFINITION_FIELDS


def get_latest_definitions(equations: DataFrame) -> DataFrame:
    """Return the latest definition for each non-null name, with its count of ``versions``.

    The row with the highest ``seq`` is kept. Without ``seq`` there is no insertion order, so the
    greatest equation text is used as a deterministic fallback. Unlike a window, an aggregation
    reduces a name with many versions before the shuffle, and also works on a streaming DataFrame.
    """
    fields = [name for name in equations.columns if name != "aggregate_name"]
    sort_key = (
        col("seq")
        if "seq" in fields
        else struct(col("equation").alias("text"), *fields)
    )
    return (
        equations.filter(col("aggregate_name").isNotNull())
        .groupBy("aggregate_name")
        .agg(
            *(max_by(name, sort_key).alias(name) for name in fields),
            count("*").alias("versions"),
        )
    )


def limit_equations(equations: DataFrame, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` definitions, ordered by ``seq``."""
    return equations.orderBy("seq").limit(num_rows)


def filter_by_name(df: DataFrame, names: Sequence[str] | DataFrame) -> DataFrame:
    """Keep the named aggregates. For many names, pass a DataFrame with ``aggregate_name``."""
    if isinstance(names, DataFrame):
        return df.join(
            names.select("aggregate_name").distinct(), "aggregate_name", "left_semi"
        )
    return df.filter(col("aggregate_name").isin(list(names)))


def filter_with_constants(equations: DataFrame) -> DataFrame:
    """Keep the equations that contain a standalone decimal constant."""
    return equations.filter(notation.has_decimal_constant("equation"))


def diff_definition_versions(equations: DataFrame) -> DataFrame:
    """Compare each version with the previous one, reporting text changes and added/removed boxes."""
    codes = notation.box_codes("equation")
    previous_codes = notation.box_codes("previous.equation")
    return _with_previous_version(equations).select(
        "seq",
        "aggregate_name",
        col("previous.seq").alias("previous_seq"),
        expr("equation IS DISTINCT FROM previous.equation").alias("text_changed"),
        sort_array(array_except(codes, previous_codes)).alias("added_boxes"),
        sort_array(array_except(previous_codes, codes)).alias("removed_boxes"),
    )


def _with_previous_version(equations: DataFrame) -> DataFrame:
    """Add each version's predecessor as ``previous``, dropping versions that have none.

    Partitioning the window by name alone would send all versions of a skewed name to one task.
    Versions are bucketed by ``seq`` instead, and a second window links the first version in each
    bucket to the last version in the preceding bucket.
    """
    versions = equations.filter(col("aggregate_name").isNotNull())
    boundaries = compute_quantile_boundaries(
        equations, "seq", 4 * get_shuffle_partitions(equations)
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="seq", outputCol="block"
    )
    bucket_window = Window.partitionBy("aggregate_name", "block").orderBy("version.seq")
    lagged_versions = (
        bucketizer.transform(versions)
        .select(
            "aggregate_name",
            col("block").cast("int"),
            struct("seq", "equation").alias("version"),
        )
        .withColumn("previous", lag("version").over(bucket_window))
    )
    bucket_starts = (
        lagged_versions.groupBy("aggregate_name", "block")
        .agg(F.min("version").alias("version"), F.max("version").alias("last"))
        .withColumn(
            "previous",
            lag("last").over(Window.partitionBy("aggregate_name").orderBy("block")),
        )
    )
    return (
        lagged_versions.unionByName(bucket_starts.drop("last"))
        .filter(col("previous").isNotNull())
        .select("aggregate_name", "version.*", "previous")
    )


def find_invalid_uploads(records: DataFrame) -> DataFrame:
    """Return the uploaded records that are malformed or have no name, with the ``reason``."""
    reason = when(col("bad_record").isNotNull(), "field_count").when(
        col("aggregate_name").isNull(), "no_name"
    )
    return records.withColumn("reason", reason).filter(col("reason").isNotNull())


def get_latest_uploads(records: DataFrame) -> DataFrame:
    """Return the latest valid record for each name, ordered by ``file_id`` and ``record_no``."""
    latest_record = max_by(
        struct(*DEFINITION_FIELDS[1:], "file_id"), struct("file_id", "record_no")
    )
    return (
        records.filter("bad_record IS NULL AND aggregate_name IS NOT NULL")
        .groupBy("aggregate_name")
        .agg(latest_record.alias("winner"))
        .select("aggregate_name", "winner.*")
    )


def upsert_definitions(definitions: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``definitions`` with the latest upload for each name upserted."""
    latest_uploads = get_latest_uploads(records).select(*DEFINITION_FIELDS)
    unmatched_definitions = definitions.join(
        latest_uploads, "aggregate_name", "left_anti"
    )
    return unmatched_definitions.select(*DEFINITION_FIELDS).union(latest_uploads)


def classify_upload_outcomes(uploads: DataFrame, definitions: DataFrame) -> DataFrame:
    """Label each row of ``get_latest_uploads`` as inserted, unchanged or updated."""
    fields = struct(*DEFINITION_FIELDS[1:])
    existing_definitions = definitions.select("aggregate_name", fields.alias("stored"))
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored") == fields, "unchanged")
        .otherwise("updated")
    )
    return uploads.join(existing_definitions, "aggregate_name", "left").select(
        *DEFINITION_FIELDS, outcome.alias("outcome"), "file_id"
    )
