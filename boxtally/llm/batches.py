"""Helpers for vectorized text processing on executors, in chunks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from boxtally.llm.corpus import text_or_empty

Built = TypeVar("Built")

CHUNK_BYTES = 1 << 20


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of about ``chunk_bytes`` bytes from non-null texts, never splitting a text."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy() + 1) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in pairwise([*starts, len(texts)]):
        yield texts[start:end]


def sanitize_text(text: Column | str = "text") -> Column:
    """Make text safe for Python UDFs: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty(text))


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused and would otherwise retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(function: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``function`` to chunks of the ``text`` column using an Arrow UDF."""

    @arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for batch in batches:
            yield from map(function, chunk_texts(batch))
            release_memory()

    return map_batches(sanitize_text())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets of each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. Several times faster than ``np.unique`` on random integers."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], Built], vocabulary: bytes
) -> Callable[[], Built]:
    """Return a getter that lazily caches ``factory(vocabulary)`` once per Python worker.

    The vocabulary is broadcast, so executors do not need a copy of its file. The cached object,
    including any cache it has populated, is released along with the broadcast.
    """
    broadcast_state = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["vocabulary"])
        return state["built"]

    return get_or_create
