"""Tests that streaming results match batch results despite out-of-order data, restarts and crashes."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from boxtally.jobs import JOBS
from boxtally.sources.warehouse import Warehouse
from boxtally.streaming import jobs, jobs_sql, positions
from boxtally.streaming.change_log import ChangeLog
from boxtally.streaming.feeds import read_feed
from tests.sql_checks import assert_result, assert_same_rows, run_sql
from tests.tables import RECEIVED_AT, position, write_table

SOURCE_TABLE_BY_STREAM = {
    "stream_box_totals": "bank_positions",
    "stream_flash_aggregates": "bank_positions",
    "stream_arrival_monitor": "bank_positions",
    "stream_submissions": "bank_positions",
    "stream_position_amendments": "position_amendments",
    "stream_equation_metadata": "equations",
}


class CrashingWarehouse(Warehouse):
    """Warehouse that writes a micro-batch, then fails before the checkpoint is committed."""

    def replace(self, *args):
        super().replace(*args)
        raise OSError("made-up crash")

    def replace_partitions(self, *args, **kwargs):
        super().replace_partitions(*args, **kwargs)
        raise OSError("made-up crash")


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_STREAM)
def test_stream_handles_out_of_order_data_and_crash(
    spark, edge_dir, tmp_path, warehouse, name
):
    rows = run_sql(
        f"SELECT * FROM {SOURCE_TABLE_BY_STREAM[name]}", edge_dir
    ).to_pylist()
    Random(5).shuffle(rows)

    def ingest_batch(index, sink):
        write_table(
            tmp_path / f"{index}.parquet", SOURCE_TABLE_BY_STREAM[name], rows[index::3]
        )
        return JOBS[name](spark, edge_dir, feed=str(tmp_path), warehouse=sink)

    ingest_batch(0, warehouse)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        ingest_batch(1, CrashingWarehouse(spark, warehouse.namespace))
    assert_same_rows(
        ingest_batch(2, warehouse).toArrow(),
        run_sql(getattr(jobs_sql, name.upper()), edge_dir),
    )


def test_statements_are_appended_exactly_once_across_restarts(
    spark, edge_dir, tmp_path, warehouse
):
    replies = run_sql("SELECT * FROM model_replies", edge_dir).to_pylist()
    for index, batch in enumerate([replies[60:], [], replies[:60]]):
        write_table(tmp_path / f"{index}.parquet", "model_replies", batch)
        jobs.stream_extract_statements(
            spark, edge_dir, feed=str(tmp_path), warehouse=warehouse
        ).count()
    result = jobs.stream_extract_statements(
        spark, edge_dir, feed=str(tmp_path), warehouse=warehouse
    )
    assert_same_rows(
        result.toArrow(), run_sql(jobs_sql.STREAM_EXTRACT_STATEMENTS, edge_dir)
    )


def test_late_row_merges_submission_sessions_in_running_stream(
    spark, tmp_path, warehouse
):
    def ts(minutes):
        return RECEIVED_AT + timedelta(minutes=minutes)

    def ingest_batch(*minutes):
        staging_path = tmp_path / ".incoming"
        write_table(
            staging_path,
            "bank_positions",
            [position(minute, "A", 1, received_at=ts(minute)) for minute in minutes],
        )
        staging_path.rename(tmp_path / f"{minutes[0]}.parquet")
        query.processAllAvailable()
        submissions_df = positions.build_submissions_log().read(warehouse)
        return submissions_df.select("first_received", "last_received", "position_rows")

    query = positions.track_submissions(
        read_feed(spark, str(tmp_path), "bank_positions"), warehouse, every="0 seconds"
    )
    try:
        assert_result(
            ingest_batch(0, 60, 91),
            [(ts(0), ts(0), 1), (ts(60), ts(60), 1), (ts(91), ts(91), 1)],
        )
        assert_result(ingest_batch(30), [(ts(0), ts(60), 3), (ts(91), ts(91), 1)])
    finally:
        query.stop()


def test_backfill_is_idempotent(spark, edge_dir, warehouse):
    row_count = jobs.stream_extract_statements(
        spark, edge_dir, warehouse=warehouse
    ).count()
    assert (
        jobs.stream_extract_statements(spark, edge_dir, warehouse=warehouse).count()
        == row_count
    )


def test_streams_directory_in_place_and_writes_only_changed_keys(
    spark, tmp_path, warehouse
):
    def ingest_batch(file_name, bank_count):
        rows = [position(bank, "A", 1, bank=f"B{bank}") for bank in range(bank_count)]
        write_table(
            tmp_path / "bank_positions.parquet" / file_name, "bank_positions", rows
        )
        return jobs.stream_submissions(spark, str(tmp_path), warehouse=warehouse)

    ingest_batch("large.parquet", 5000)
    submissions_df = ingest_batch("small.parquet", 50)
    assert_result(submissions_df.groupBy("position_rows").count(), [(1, 4950), (2, 50)])
    batch_counts_df = warehouse.read("submission_changes").groupBy("batch_id").count()
    assert_result(batch_counts_df, [(0, 5000), (1, 50)])
    assert not warehouse.exists("bank_positions_feed")


def test_change_log_compacts_and_applies_replayed_batches_once(spark, warehouse):
    log = ChangeLog("sums", lambda df: df.selectExpr("sum(n) AS n"), fan_in=2)
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        log.add(warehouse, spark.sql(f"SELECT {10**batch_id}L AS n"), batch_id)
        assert log.read(warehouse).first().n == int("1" * (batch_id + 1))
    assert warehouse.partition_labels("sums") == {"3", "4"}
