"""Curriculum data mixing with source weights that vary over a training run.

Training time is normalized to [0, 1]. The integral of a source's weight schedule determines its
share of the budget, and the integral up to time t determines its cumulative demand at t. A document
is scheduled when that demand reaches its midpoint, and its position is the cumulative demand of all
sources at that time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    regexp_count,
    transform,
    when,
    xxhash64,
)

from boxtally.llm.corpus import WORD, PassthroughColumns, text_or_empty
from boxtally.scaling import broadcast_if_fits, written_out

# Each source has its own schedule, so sources are treated as configuration rather than data.
MAX_SOURCES = 100_000

_RESULT_COLUMNS = ("size", "source_size", "target", "taken", "positions")


@dataclass(frozen=True)
class WeightSchedule:
    """A piecewise-linear schedule that interpolates ``weights`` at ``times`` from 0 to 1."""

    weights: Sequence[float]
    times: Sequence[float] = (0.0, 1.0)

    def __post_init__(self) -> None:
        if len(self.times) != len(self.weights) or min(self.weights) < 0:
            raise ValueError("A schedule needs a weight of 0 or more for each time.")
        ascending = all(start < end for start, end in pairwise(self.times))
        if not (ascending and self.times[0] == 0 and self.times[-1] == 1):
            raise ValueError("A schedule's times must ascend from 0 to 1.")

    def _pieces(self) -> tuple[np.ndarray, ...]:
        """Return each segment's start time, start weight, slope and integral up to its start."""
        times = np.asarray(self.times, float)
        weights = np.asarray(self.weights, float)
        areas = np.diff(times) * (weights[:-1] + weights[1:]) / 2
        slopes = np.diff(weights) / np.diff(times)
        return (
            times[:-1],
            weights[:-1],
            slopes,
            np.concatenate([[0], np.cumsum(areas)[:-1]]),
        )

    def integral(self, until: np.ndarray | float = 1.0) -> np.ndarray:
        """Return the area under the schedule from time 0 to ``until``."""
        starts, weights, slopes, cum_areas = self._pieces()
        segment = np.searchsorted(starts, until, side="right") - 1
        elapsed = until - starts[segment]
        return cum_areas[segment] + elapsed * (
            weights[segment] + slopes[segment] * elapsed / 2
        )

    def time_of(self, fractions: np.ndarray) -> np.ndarray:
        """Return when the integral first reaches each of the positive ``fractions`` of its total."""
        starts, weights, slopes, cum_areas = self._pieces()
        areas = fractions * self.integral()
        segment = np.searchsorted(cum_areas, areas) - 1
        remaining = areas - cum_areas[segment]
        weight = weights[segment]
        # This form of the quadratic formula also works for segments with zero slope.
        root = np.sqrt(np.maximum(weight**2 + 2 * slopes[segment] * remaining, 0))
        return np.minimum(starts[segment] + 2 * remaining / (weight + root), 1.0)


def allocate_budget(
    budget: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate ``budget`` by weight, redistributing any excess over a cap proportionally."""
    targets = [0.0] * len(weights)
    active_sources = [source for source, weight in enumerate(weights) if weight > 0]
    remaining_weight = math.fsum(weights)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        share = weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(caps[source], budget * share))
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def plan_mix(
    docs: DataFrame,
    schedule_fn: Callable[[int, str | None], WeightSchedule],
    *,
    budget: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Plan how many times, and at which positions, each document appears in training.

    ``schedule_fn`` receives a source's rank (in code point order, nulls last) and its name. The
    total allocation is ``budget`` times the corpus word count, and each source is capped at
    ``max_repeats`` times its own word count. Each source cycles through its documents in a seeded
    order and ends within half a document of its target. Documents are never truncated.

    Returns every input row with the following columns, overwriting any of the same name:
    ``size`` and ``source_size`` (in words), the source's ``target``, ``taken`` (words used,
    including repeats) and ``positions`` (the training word offset of each occurrence's midpoint).

    A null source is treated as a separate source. Null or empty text has size 0 and is never
    sampled. Duplicate rows and rows with null ids are treated as ordinary documents. Empty input
    produces empty output.
    """
    if budget < 0 or max_repeats < 1:
        raise ValueError("The budget must be 0 or more, and max_repeats 1 or more.")
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    names, bucketed, n_buckets = _bucket_by_source(passthrough.frame, seed)
    buckets = written_out(
        bucketed.groupBy("rank", "slice").agg(F.sum("size").alias("words"))
    )
    sizes = [
        size
        for _, size in sorted(buckets.groupBy("rank").agg(F.sum("words")).collect())
    ]

    schedules = [schedule_fn(rank, name) for rank, name in enumerate(names)]
    targets = allocate_budget(
        budget * sum(sizes),
        [float(schedule.integral()) for schedule in schedules],
        [max_repeats * size for size in sizes],
    )
    sources = docs.sparkSession.createDataFrame(
        pa.table({"rank": range(len(sizes)), "source_size": sizes, "target": targets}),
        "rank int, source_size long, target double",
    )
    bucket_start = F.sum("words").over(
        Window.partitionBy("rank").orderBy("slice")
    ) - col("words")
    offsets = buckets.withColumn("slice_start", bucket_start).join(
        broadcast(sources), "rank"
    )

    bucket_window = (
        Window.partitionBy("rank", "slice")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    midpoint = col("slice_start") + F.sum("size").over(bucket_window) - col("size") / 2
    n_uses = ceil((col("target") - col("middle")) / col("source_size"))
    fractions = transform(
        array_repeat("middle", col("uses").cast("int")),
        lambda midpoint, epoch: (midpoint + epoch * col("source_size")) / col("target"),
    )
    plan = (
        bucketed.join(broadcast_if_fits(offsets, n_buckets), ["rank", "slice"])
        .withColumn("middle", midpoint)
        .withColumn("uses", when(col("size") > 0, n_uses).otherwise(0))
        .withColumn("taken", col("uses") * col("size"))
        .withColumn("positions", _positions(col("rank"), fractions, schedules, targets))
    )
    return passthrough.restore(plan, *_RESULT_COLUMNS)


def _bucket_by_source(
    docs: DataFrame, seed: int
) -> tuple[list[str | None], DataFrame, int]:
    """Hash each source's documents into buckets, identified by the ``slice`` column.

    Returns the sorted source names, the bucketed documents and the total number of buckets.

    A source with n documents gets about sqrt(n) buckets. This keeps the running-sum windows small,
    both within and across buckets, even if a single source contains the whole corpus.
    """
    counts = (
        docs.groupBy(col("source").cast("string"))
        .count()
        .orderBy(asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(counts) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources. Group them before mixing."
        )
    names = [name for name, _ in counts]
    bucket_counts = [math.isqrt(count) for _, count in counts]
    sources = docs.sparkSession.createDataFrame(
        pa.table({"name": names, "rank": range(len(names)), "slices": bucket_counts}),
        "name string, rank int, slices long",
    )
    bucketed = (
        docs.join(
            broadcast(sources), col("source").cast("string").eqNullSafe(col("name"))
        )
        .withColumn("size", regexp_count(text_or_empty(), lit(WORD)).cast("long"))
        .withColumn("draw", xxhash64(lit(seed), "doc_id", "text"))
        .withColumn("slice", pmod("draw", "slices"))
    )
    return names, bucketed, sum(bucket_counts)


def _positions(
    rank: Column,
    fractions: Column,
    schedules: Sequence[WeightSchedule],
    targets: Sequence[float],
) -> Column:
    """Convert fractions of a source's target to cumulative word offsets across all sources."""
    times = sorted(
        {0.0, 1.0, *(time for schedule in schedules for time in schedule.times)}
    )
    rates = np.zeros(len(times))
    for schedule, target in zip(schedules, targets):
        if target:
            weights = np.interp(times, schedule.times, schedule.weights)
            rates += weights * target / schedule.integral()
    combined_schedule = WeightSchedule(rates, times)

    @arrow_udf("array<double>")
    def compute_positions(ranks: pa.Array, fraction_lists: pa.Array) -> pa.Array:
        flat_ranks = ranks.to_numpy()[fraction_lists.value_parent_indices().to_numpy()]
        values = fraction_lists.flatten().to_numpy().copy()
        for source in np.unique(flat_ranks):
            values[flat_ranks == source] = schedules[source].time_of(
                values[flat_ranks == source]
            )
        return pa.ListArray.from_arrays(
            fraction_lists.offsets, combined_schedule.integral(values)
        )

    return compute_positions(rank, fractions)


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per document occurrence, globally sorted by ``position``.

    Ties are broken by ascending ``doc_id``. The result is range-partitioned, so reading the
    written files in name order gives the training order.
    """
    occurrences = plan.withColumn("position", explode("positions")).drop("positions")
    return occurrences.orderBy("position", asc_nulls_last("doc_id"))
