"""Streaming queries over incoming positions and amendments.

Each ``track_*`` function starts a query that maintains one warehouse table and resumes from its
own checkpoint. Results are independent of arrival order and micro-batch boundaries, and replaying
a batch after a failure is idempotent.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, pmod, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from boxtally.functions.columns import money_sum
from boxtally.operators.groups import BankGroups
from boxtally.operators.mapping import BoxMapping
from boxtally.operators.positions import is_applicable_amendment, get_latest_amendments
from boxtally.operators.totals import aggregate_by_bank_and_scope
from boxtally.scaling import broadcast_if_fits, skew_safe_join, written_out
from boxtally.sources.warehouse import Warehouse, get_partition_values
from boxtally.streaming.change_log import ChangeLog
from boxtally.streaming.sinks import (
    deduplicate_stream,
    merge_batch,
    max_batch_id,
    foreach_update_batch,
    start,
)

BOX_TOTALS_TABLE = "live_box_totals"
ARRIVALS_TABLE = "daily_arrivals"
ORIGINAL_VALUES_TABLE = "original_values"

# Session gap: a longer interval between a bank's positions starts a new submission.
SUBMISSION_GAP = timedelta(minutes=30)

_AMENDMENT_FIELDS = ("amendment_id", "change_kind", "position_value", "received_at")
_IDS_PER_BUCKET = 1 << 16
_MAX_BUCKETS = 1 << 14


def track_box_totals(
    positions: DataFrame,
    mapping: BoxMapping,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain totals per box and date, dropping duplicate positions however late they arrive."""
    tagged = mapping.tag(positions.filter("reporting_date IS NOT NULL")).drop("bank")

    def merge_totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy("box_code", "reporting_date").agg(
            F.sum("position_count").alias("position_count"),
            money_sum("box_total").alias("box_total"),
            F.max("last_received").alias("last_received"),
            max_batch_id(),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.selectExpr(
            "box_code",
            "reporting_date",
            "1L AS position_count",
            "position_value AS box_total",
            "received_at AS last_received",
        )
        merge_batch(warehouse, BOX_TOTALS_TABLE, changes, batch_id, merge_totals)

    value_columns = ("reporting_date", "position_value", "received_at")
    aggregations = (F.max(name).alias(name) for name in value_columns)
    deduplicated = deduplicate_stream(
        tagged, ["position_id", "box_code"], *aggregations
    )
    return start(
        foreach_update_batch(deduplicated, process_batch),
        warehouse,
        BOX_TOTALS_TABLE,
        every,
    )


def track_arrivals(
    positions: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain row, duplicate and bank counts and total value per arrival day and reporting date.

    Distinct values are counted on first occurrence, which needs one small state entry per value
    rather than one large set per day. Row counts and amounts are additive and bypass the state store.
    """
    keys = ["arrival_day", "reporting_date"]
    arrivals = positions.withColumn("arrival_day", to_date("received_at"))
    occurrences = arrivals.selectExpr(
        *keys, "stack(2, position_id, NULL, NULL, bank) AS (position_id, bank)"
    )
    # Every row adds 1 to the duplicate count, and the first occurrence of each id subtracts 1.
    distinct_deltas = deduplicate_stream(occurrences, occurrences.columns).selectExpr(
        *keys,
        "-bigint(position_id IS NOT NULL) AS repeated_rows",
        "bigint(bank IS NOT NULL) AS bank_count",
    )
    changes = arrivals.selectExpr(
        *keys,
        "1L AS position_rows",
        "1L AS repeated_rows",
        "0L AS bank_count",
        "position_value AS total_value",
    ).unionByName(distinct_deltas, allowMissingColumns=True)

    def merge_metrics(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            *(
                F.sum(name).alias(name)
                for name in ("position_rows", "repeated_rows", "bank_count")
            ),
            money_sum("total_value").alias("total_value"),
            max_batch_id(),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(warehouse, ARRIVALS_TABLE, batch_df, batch_id, merge_metrics)

    return start(
        foreach_update_batch(changes, process_batch), warehouse, ARRIVALS_TABLE, every
    )


def _merge_aggregate_values(rows: DataFrame) -> DataFrame:
    return rows.groupBy("aggregate_name", "reporting_date").agg(
        *_value_as_of_aggregations()
    )


def _value_as_of_aggregations() -> tuple[Column, Column]:
    return money_sum("aggregate_result").alias("aggregate_result"), F.max(
        "as_of"
    ).alias("as_of")


FLASH_AGGREGATES_LOG = ChangeLog("flash_aggregate_changes", _merge_aggregate_values)


def track_flash_aggregates(
    positions: DataFrame,
    terms: DataFrame,
    mapping: BoxMapping,
    groups: BankGroups,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each sum from ``extract_plain_sum_terms`` per date, as of its latest position.

    Sums are additive, so each batch writes only its deltas for the affected sums and dates.
    """
    reference_key = struct("box_code", "bank_group").alias("reference")
    keyed_terms = terms.select("aggregate_name", reference_key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_positions = batch_df.filter(
            "reporting_date IS NOT NULL AND position_value IS NOT NULL"
        )
        tagged = mapping.tag(valid_positions).withColumnsRenamed(
            {"position_value": "aggregate_result", "received_at": "as_of"}
        )
        bank_totals = aggregate_by_bank_and_scope(
            tagged, groups, *_value_as_of_aggregations()
        )
        totals = written_out(
            bank_totals.groupBy(reference_key, "reporting_date").agg(
                *_value_as_of_aggregations()
            )
        )
        row_count = totals.count()
        changes = skew_safe_join(
            keyed_terms, totals, ["reference"], "aggregate_name", max_rows=row_count
        )
        FLASH_AGGREGATES_LOG.add(warehouse, changes.drop("reference"), batch_id)

    return start(
        foreach_update_batch(positions, process_batch),
        warehouse,
        FLASH_AGGREGATES_LOG.table,
        every,
    )


def _merge_spans(rows: DataFrame, group_key: str) -> DataFrame:
    spans = rows.groupBy("bank", group_key).agg(
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.sum("position_rows").alias("position_rows"),
        money_sum("total_value").alias("total_value"),
    )
    return spans.drop(group_key)


def build_submissions_log(gap: timedelta = SUBMISSION_GAP) -> ChangeLog:
    """Build the submissions change log, which merges time spans at most ``gap`` apart."""

    def sessionize(spans: DataFrame) -> DataFrame:
        bank_window = Window.partitionBy("bank").orderBy(
            "first_received", "last_received"
        )
        preceding_window = bank_window.rowsBetween(Window.unboundedPreceding, -1)
        is_new_session = col("first_received") > F.max("last_received").over(
            preceding_window
        ) + lit(gap)
        sessionized = spans.withColumn("after_pause", is_new_session).withColumn(
            "submission", count_if("after_pause").over(bank_window)
        )
        return _merge_spans(sessionized, "submission")

    return ChangeLog("submission_changes", sessionize)


def track_submissions(
    positions: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    gap: timedelta = SUBMISSION_GAP,
) -> StreamingQuery:
    """Sessionize each bank's positions into submissions, split by inactivity longer than ``gap``.

    Each batch is pre-aggregated to one span per bank and tumbling window, which avoids skew from
    large banks. Spans are merged across batches, so a late row can bridge two submissions.
    """
    change_log = build_submissions_log(gap)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = batch_df.filter("bank IS NOT NULL").selectExpr(
            "bank",
            f"window(received_at, '{gap.total_seconds()} seconds') AS slot",
            "received_at AS first_received",
            "received_at AS last_received",
            "1 AS position_rows",
            "position_value AS total_value",
        )
        change_log.add(warehouse, _merge_spans(events, "slot"), batch_id)

    return start(
        foreach_update_batch(positions, process_batch),
        warehouse,
        change_log.table,
        every,
    )


def _merge_corrections(rows: DataFrame) -> DataFrame:
    latest_amendment = max_by(
        struct(*_AMENDMENT_FIELDS), struct("received_at", "amendment_id")
    )
    merged = rows.groupBy("position_id").agg(
        latest_amendment.alias("winner"),
        F.max("known").alias("known"),
        F.max("old_value").alias("old_value"),
        F.sum("amendments").alias("amendments"),
    )
    return merged.select("*", "winner.*").drop("winner")


CORRECTIONS_LOG = ChangeLog("correction_changes", _merge_corrections)


def track_corrections(
    amendments: DataFrame,
    positions: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each position's latest amendment alongside its original value in ``positions``.

    A delete is retained as a tombstone, so an older upsert that arrives late cannot undo it. The
    first run copies position values into hash buckets by id, and each batch reads only the buckets
    that contain its ids.
    """
    if not warehouse.exists(ORIGINAL_VALUES_TABLE):
        target_buckets = min(
            math.ceil(positions.count() / _IDS_PER_BUCKET) or 1, _MAX_BUCKETS
        )
        position_values = positions.groupBy("position_id").agg(
            F.max("position_value").alias("old_value")
        )
        warehouse.replace_partitions(
            ORIGINAL_VALUES_TABLE,
            _with_bucket(position_values, target_buckets),
            "bucket",
            range(target_buckets),
        )
    num_buckets = len(warehouse.partition_labels(ORIGINAL_VALUES_TABLE))
    applicable = amendments.filter(is_applicable_amendment())
    deduplicated = deduplicate_stream(applicable, ["position_id", *_AMENDMENT_FIELDS])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_amendments = written_out(get_latest_amendments(batch_df))
        affected_buckets = get_partition_values(
            _with_bucket(latest_amendments, num_buckets), "bucket"
        )
        amended_ids = broadcast_if_fits(
            latest_amendments.select("position_id"), latest_amendments.count()
        )
        original_values = (
            warehouse.read(ORIGINAL_VALUES_TABLE, "bucket", affected_buckets)
            .join(amended_ids, "position_id", "left_semi")
            .selectExpr("position_id", "true AS known", "old_value")
        )
        changes = latest_amendments.join(original_values, "position_id", "left").fillna(
            {"known": False}
        )
        CORRECTIONS_LOG.add(warehouse, changes, batch_id)

    return start(
        foreach_update_batch(deduplicated, process_batch),
        warehouse,
        CORRECTIONS_LOG.table,
        every,
    )


def _with_bucket(rows: DataFrame, num_buckets: int) -> DataFrame:
    return rows.withColumn("bucket", pmod(F.hash("position_id"), lit(num_buckets)))
