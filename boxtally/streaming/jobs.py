"""Incremental streaming jobs that process all available input, stop, and return their table.

Each job processes the files that have arrived since its last run in the same warehouse, reading
from the ``feed`` folder if given, or otherwise from the input table. Schedule it according to how
fresh the output needs to be.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boxtally.functions.columns import join_lists
from boxtally.plans.inputs import Inputs
from boxtally.scaling import checkpoint_to_shared_folder
from boxtally.sources.warehouse import Warehouse
from boxtally.streaming import positions, texts
from boxtally.streaming.change_log import ChangeLog
from boxtally.streaming.feeds import read_feed, stream_table


def _run_until_caught_up(
    start_query: Callable[[DataFrame, Warehouse], StreamingQuery],
    inputs: Inputs,
    source: str,
    target: ChangeLog | str,
    feed: str | None,
    warehouse: Warehouse | None,
) -> DataFrame:
    """Stream all available ``source`` data into ``target`` and return the target's contents."""
    spark = inputs.spark
    warehouse = warehouse or Warehouse.scratch(spark)
    if feed:
        stream = read_feed(spark, feed, source)
    else:
        stream = stream_table(spark, inputs.data_dir, source, warehouse)
    start_query(stream, warehouse).awaitTermination()
    if isinstance(target, ChangeLog):
        return target.read(warehouse)
    spark.catalog.refreshTable(warehouse.name(target))
    return warehouse.read(target).drop("batch_id")


def stream_box_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Update box totals as positions arrive, deduplicating redelivered rows."""
    inputs = Inputs(spark, data_dir)

    def start_query(stream: DataFrame, sink: Warehouse) -> StreamingQuery:
        return positions.track_box_totals(stream, inputs.mapping, sink)

    return _run_until_caught_up(
        start_query,
        inputs,
        "bank_positions",
        positions.BOX_TOTALS_TABLE,
        feed,
        warehouse,
    )


def stream_flash_aggregates(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Update the flash estimate of each simple-sum aggregate as positions arrive."""
    inputs = Inputs(spark, data_dir)
    terms = checkpoint_to_shared_folder(
        inputs.sum_terms().select("aggregate_name", "bank_group", "box_code")
    )

    def start_query(stream: DataFrame, sink: Warehouse) -> StreamingQuery:
        return positions.track_flash_aggregates(
            stream, terms, inputs.mapping, inputs.groups, sink
        )

    aggregates = _run_until_caught_up(
        start_query,
        inputs,
        "bank_positions",
        positions.FLASH_AGGREGATES_LOG,
        feed,
        warehouse,
    )
    return aggregates.select(
        "aggregate_name", "reporting_date", "aggregate_result", "as_of"
    )


def stream_arrival_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Track daily arrivals per reporting date to show when a flash estimate is ready."""
    inputs = Inputs(spark, data_dir)
    return _run_until_caught_up(
        positions.track_arrivals,
        inputs,
        "bank_positions",
        positions.ARRIVALS_TABLE,
        feed,
        warehouse,
    )


def stream_submissions(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Sessionize each bank's incoming positions into submissions, split by inactivity gaps."""
    inputs = Inputs(spark, data_dir)
    return _run_until_caught_up(
        positions.track_submissions,
        inputs,
        "bank_positions",
        positions.build_submissions_log(),
        feed,
        warehouse,
    )


def stream_position_amendments(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Maintain the latest correction for each position from an out-of-order amendment feed."""
    inputs = Inputs(spark, data_dir)

    def start_query(stream: DataFrame, sink: Warehouse) -> StreamingQuery:
        return positions.track_corrections(stream, inputs.positions, sink)

    corrections = _run_until_caught_up(
        start_query,
        inputs,
        "position_amendments",
        positions.CORRECTIONS_LOG,
        feed,
        warehouse,
    )
    return corrections.selectExpr(
        "position_id",
        "amendment_id",
        "change_kind",
        "known",
        "old_value",
        "if(change_kind = 'upsert', position_value, NULL) AS new_value",
        "amendments",
    )


def stream_equation_metadata(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Update the metadata of current definitions as equations arrive."""
    inputs = Inputs(spark, data_dir)
    metadata = _run_until_caught_up(
        texts.track_equation_metadata,
        inputs,
        "equations",
        texts.METADATA_LOG,
        feed,
        warehouse,
    )
    return join_lists(metadata).select(
        "aggregate_name",
        "seq",
        "original_equation",
        "box_codes",
        "execution_order",
        "versions",
    )


def stream_extract_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Extract statements from model replies as they arrive, producing one record per aggregate."""
    inputs = Inputs(spark, data_dir)
    return _run_until_caught_up(
        texts.track_statements,
        inputs,
        "model_replies",
        texts.STATEMENTS_TABLE,
        feed,
        warehouse,
    )
