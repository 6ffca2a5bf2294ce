"""Change log tables that a stream updates at a cost proportional to the micro-batch size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from boxtally.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ChangeLog:
    """A table partitioned by ``batch_id``, to which each micro-batch writes only its own changes.

    ``combine`` reduces rows to one per key, preserving the schema. It is used both to merge on
    read and for tiered compaction: every ``fan_in``-th batch compacts the batches since the last
    compaction, every ``fan_in``-th compaction merges the previous ones, and so on. Write
    amplification and the number of partitions read are both logarithmic in the number of batches.
    """

    table: str
    combine: Callable[[DataFrame], DataFrame]
    fan_in: int = 8

    def add(self, warehouse: Warehouse, changes: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently: a retry overwrites the previous attempt."""
        live_before = self._live(batch_id - 1)
        live_after = self._live(batch_id)
        if compacted_ids := live_before - live_after:
            changes = changes.unionByName(self._rows(warehouse, compacted_ids))
        combined = self.combine(changes).withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        # Retain the partitions compacted here until the next batch, because a retry needs them.
        stale_ids = self._live(batch_id - 2) - live_before
        warehouse.replace_partitions(
            self.table, combined, "batch_id", [batch_id], forget=stale_ids
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the merged state as of the latest stored batch."""
        last_batch_id = max(map(int, warehouse.partition_labels(self.table)))
        return self.combine(self._rows(warehouse, self._live(last_batch_id)))

    def _rows(self, warehouse: Warehouse, batch_ids: set[int]) -> DataFrame:
        return warehouse.read(self.table, "batch_id", batch_ids).drop("batch_id")

    def _live(self, last_batch_id: int) -> set[int]:
        """Return the partitions that cover each batch through ``last_batch_id`` exactly once."""
        live_ids = set()
        remaining = last_batch_id + 1
        span = 1
        while remaining > 0:
            while remaining % (span * self.fan_in) == 0:
                span *= self.fan_in
            live_ids.add(remaining - 1)
            remaining -= span
        return live_ids
