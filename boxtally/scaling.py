"""Utilities for large and skewed inputs: checkpointing, size-checked broadcasts and salting."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from boxtally.session import default_settings

BROADCAST_LIMIT_SETTING = "spark.boxtally.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024

# Conservative size estimate for a broadcast row containing a few codes and numbers.
ROW_BYTES = 128

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session without the setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="boxtally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpoint_to_shared_folder(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def new_shared_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``prefix`` in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}/{uuid.uuid4().hex}"


def written_out(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet and read it back.

    Use instead of ``checkpoint_to_shared_folder`` for large intermediate results and loop state.
    A checkpoint inherits its plan's size estimate, which self-joins multiply on every iteration
    until the optimizer spends minutes computing statistics. Parquet files report their actual
    size. The shuffle files are not needed after the write, so they are cleaned up immediately.
    """
    spark = frame.sparkSession
    folder = new_shared_folder_path(spark, "passes")
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the ``with`` block without truncating its lineage."""
    frame.persist(level)
    try:
        yield frame
    finally:
        frame.unpersist()


def fits_broadcast(spark: SparkSession, max_bytes: int) -> bool:
    """Return whether the known size bound ``max_bytes`` is below the broadcast limit."""
    return max_bytes < int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )


def broadcast_if_fits(
    frame: DataFrame, max_rows: int, row_bytes: int = ROW_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``frame`` if its known maximum size is below the broadcast limit.

    Otherwise, return it unchanged, so joins with it shuffle as usual.
    """
    return (
        broadcast(frame)
        if fits_broadcast(frame.sparkSession, max_rows * row_bytes)
        else frame
    )


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for ``frame``'s session."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parallelism(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table with fewer files than cores, round-robin or by unique ``keys``.

    Spark sizes tasks by bytes, but even a few megabytes of equations or scripts are CPU-intensive
    to process. A table with enough files is returned unchanged, so this adds no shuffle at scale.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(2 * cores, *keys)
        if 0 < len(frame.inputFiles()) < cores
        else frame
    )


def salted_join(
    left: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left shuffle join, using salting to handle skewed keys in ``left``.

    Each key's rows are salted across all partitions by the hash of ``spread_by``. Lookup rows are
    replicated only for the salt values that occur for their key, which avoids needless copies for
    rare keys. For a lookup with many rows per key, use ``many_to_many_join``.
    """
    salt = pmod(xxhash64(spread_by), lit(get_shuffle_partitions(left)))
    salted = left.withColumn("salt", salt)
    replicated = salted.select(*join_keys, "salt").distinct().join(lookup, join_keys)
    return salted.join(replicated, [*join_keys, "salt"], how).drop("salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, join_keys: list[str], spread_by: str
) -> DataFrame:
    """Perform a many-to-many inner join, salting only the hot keys.

    A key is hot if it has more rows in ``left`` than the average partition, and its number of
    salts is proportional to its row count. There are always fewer hot keys than partitions, and
    only their rows are replicated. Materialize ``left`` first, as it is scanned multiple times.
    """
    key_hash = xxhash64(*join_keys)
    rows_per_partition = max(left.count() / get_shuffle_partitions(left), 1)
    num_salts = lit(1)
    if (
        hot_keys := left.groupBy(key_hash)
        .count()
        .filter(col("count") > rows_per_partition)
        .collect()
    ):
        hashes = lit([hot_key_hash for hot_key_hash, _ in hot_keys]).cast(
            "array<bigint>"
        )
        salt_counts = lit(
            [math.ceil(count / rows_per_partition) for _, count in hot_keys]
        )
        num_salts = coalesce(
            try_element_at(map_from_arrays(hashes, salt_counts), key_hash), num_salts
        )
    salted = left.withColumn("salt", pmod(F.hash(spread_by), num_salts))
    replicated = right.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*join_keys, "salt"]).drop("salt")


def skew_safe_join(
    left: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    spread_by: str,
    how: str = "inner",
    *,
    max_rows: int | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` fits the limit, otherwise fall back to ``salted_join``.

    ``max_rows`` is a known upper bound on the lookup's row count and assumes narrow rows. If it is
    omitted, the lookup is checkpointed and its size is measured.
    """
    if max_rows is None:
        lookup = checkpoint_to_shared_folder(lookup)
        size = lookup.selectExpr(
            f"sum(octet_length(string(struct(*))) + {ROW_BYTES})"
        ).first()[0]
    else:
        size = max_rows * ROW_BYTES
    if fits_broadcast(left.sparkSession, size or 0):
        return left.join(broadcast(lookup), join_keys, how)
    return salted_join(left, lookup, join_keys, spread_by, how)


def compute_quantile_boundaries(
    frame: DataFrame, column: str, num_buckets: int
) -> list[float]:
    """Return sorted boundaries for up to ``num_buckets`` quantile buckets of a numeric column."""
    probs = [i / num_buckets for i in range(1, num_buckets)]
    return (
        sorted(set(frame.approxQuantile(column, probs, 0.1 / num_buckets)))
        if probs
        else []
    )
