"""Streaming file sources. A feed is a folder where an input table's rows land as Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from boxtally.schemas import TABLE_SCHEMAS
from boxtally.sources.tables import CATALOG_PREFIX, read_table, table_path
from boxtally.sources.warehouse import Warehouse

_MIN_BATCHES = 3
_MAX_FILES_PER_BATCH = 1000


def _create_stream_reader(spark: SparkSession, table: str) -> DataStreamReader:
    # By default Spark skips files that are more than a week older than the newest file.
    return spark.readStream.schema(TABLE_SCHEMAS[table]).option("maxFileAge", "36500d")


def read_feed(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = 16 * 2**30
) -> DataFrame:
    """Stream a feed in size-limited micro-batches, using the table's declared schema."""
    return (
        _create_stream_reader(spark, table)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, warehouse: Warehouse
) -> DataFrame:
    """Read a stored input table as a stream of several micro-batches.

    A folder of files is streamed directly. A stream can neither split a single file nor convert a
    catalog table's columns, so those sources are staged once to a folder in the warehouse.
    """
    df, folder = read_table(spark, data_dir, table), table_path(data_dir, table)
    staging_table = f"{table}_feed"
    in_catalog = str(data_dir).startswith(CATALOG_PREFIX)
    if in_catalog or any(
        file.endswith(f"/{table}.parquet") for file in df.inputFiles()
    ):
        if not warehouse.exists(staging_table):
            num_files = _MIN_BATCHES * math.ceil(
                spark.sparkContext.defaultParallelism / 2
            )
            warehouse.replace(
                staging_table, df.repartitionByRange(num_files, df.columns[0])
            )
        df, folder = warehouse.read(staging_table), warehouse.folder_of(staging_table)
    max_files = min(len(df.inputFiles()) // _MIN_BATCHES or 1, _MAX_FILES_PER_BATCH)
    return (
        _create_stream_reader(spark, table)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )
