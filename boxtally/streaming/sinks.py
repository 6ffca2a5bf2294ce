"""Helpers for writing streams to warehouse tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from boxtally.session import default_settings
from boxtally.sources.warehouse import Warehouse

# Late rows are never dropped, so state is never evicted and must be stored off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Renames on a mounted file system are already atomic, so avoid the default manager's shell calls.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def start(
    writer: DataStreamWriter, warehouse: Warehouse, table: str, every: str | None
) -> StreamingQuery:
    """Start the streaming query that maintains ``table``, resuming from its checkpoint.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is None, the query processes
    all available data and stops. State store settings already set on the session take precedence.
    """
    writer = writer.option(
        "checkpointLocation", f"{warehouse.location}/_checkpoints/{table}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    is_local = warehouse.location.startswith("file:")
    with default_settings(
        warehouse.spark,
        _STATE_STORE_SETTINGS | (_LOCAL_CHECKPOINT_SETTINGS if is_local else {}),
    ):
        return writer.start()


def foreach_update_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each batch's new or updated rows and id."""
    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Emit each key once, in the batch where it first occurs, with that batch's ``aggregations``.

    ``dropDuplicates`` would shuffle all rows of a key to one task, whereas an aggregation combines
    them map-side. A key is new if all its rows so far have the same batch timestamp. Spark
    checkpoints that timestamp, so a replayed batch produces the same rows. Write the result with
    ``foreach_update_batch``.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(is_new.alias("is_new"), *aggregations)
        .filter("is_new")
        .drop("is_new")
    )


def max_batch_id() -> Column:
    """Return the aggregation that preserves ``batch_id`` in the ``merge_fn`` of ``merge_batch``."""
    return F.max("batch_id").alias("batch_id")


def merge_batch(
    warehouse: Warehouse,
    table: str,
    batch_df: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite ``table`` with ``merge_fn`` applied to the union of its rows and ``batch_df``.

    Use this for tables whose size is bounded by the reporting forms and dates; unbounded tables
    need a ``ChangeLog``. Each row records the last batch merged into it. The overwrite is atomic,
    so any row with this ``batch_id`` means the whole batch was committed, and a replayed batch is
    not applied twice.
    """
    rows = batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
    if warehouse.exists(table):
        existing_rows = warehouse.read(table)
        is_committed = existing_rows.agg(
            count_if(col("batch_id") == batch_id) > 0
        ).scalar()
        rows = existing_rows.unionByName(rows.filter(~is_committed))
    warehouse.replace(table, merge_fn(rows))
