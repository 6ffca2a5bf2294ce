"""Streaming queries over incoming equations and model replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import StreamingQuery

from boxtally.operators.definitions import get_latest_definitions
from boxtally.operators.metadata import extract_equation_metadata
from boxtally.operators.replies import STATEMENT_COLUMNS, extract_statements
from boxtally.sources.warehouse import Warehouse
from boxtally.streaming.change_log import ChangeLog
from boxtally.streaming.sinks import foreach_update_batch, start

STATEMENTS_TABLE = "drafted_statements"


def _merge_latest_metadata(rows: DataFrame) -> DataFrame:
    value_columns = (
        name for name in rows.columns if name not in ("aggregate_name", "versions")
    )
    return rows.groupBy("aggregate_name").agg(
        *(max_by(name, "seq").alias(name) for name in value_columns),
        F.sum("versions").alias("versions"),
    )


METADATA_LOG = ChangeLog("metadata_changes", _merge_latest_metadata)


def track_equation_metadata(
    equations: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the metadata of each aggregate's latest definition.

    An older version that arrives late adds to the version count but does not replace the metadata.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = extract_equation_metadata(
            get_latest_definitions(batch_df), "seq", "versions"
        )
        METADATA_LOG.add(warehouse, changes, batch_id)

    return start(
        foreach_update_batch(equations, process_batch),
        warehouse,
        METADATA_LOG.table,
        every,
    )


def track_statements(
    replies: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each reply's statements. The file sink's commit log ensures exactly-once writes."""
    statements = extract_statements(replies).select(*STATEMENT_COLUMNS)
    output_path = f"{warehouse.location}/{STATEMENTS_TABLE}"
    writer = statements.writeStream.format("parquet").option("path", output_path)
    query = start(writer, warehouse, STATEMENTS_TABLE, every)
    warehouse.register(STATEMENTS_TABLE, output_path, statements.schema)
    return query
