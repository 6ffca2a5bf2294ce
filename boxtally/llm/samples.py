"""Bounded, deterministic document samples for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64

from boxtally.scaling import broadcast_if_fits

_SAMPLE_HASH_RANGE = 1 << 62
_ROWS_PER_FITTING_TASK = 10_000


def sample_documents(docs: DataFrame, max_rows: int) -> DataFrame:
    """Return ``doc_id`` and ``text`` for at most ``max_rows`` documents, sampled by id hash."""
    return _join_texts(docs, docs.select("doc_id").dropna().distinct(), max_rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``. Null ids and labels other than 0 and 1 are ignored.
    Rows are deduplicated by id, keeping the maximum label and the minimum text.
    """
    valid_labels_df = (
        labels.select("doc_id", col("label").cast("double"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return _join_texts(docs, valid_labels_df, max_rows)


def _join_texts(docs: DataFrame, ids_df: DataFrame, max_rows: int) -> DataFrame:
    sample_key = pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
    # Pre-filter so that only keys likely to be among the lowest reach the single top-k task.
    candidates_df = ids_df.filter(
        sample_key < (2 * max_rows + 100) / max(ids_df.count(), 1)
    )
    sampled_ids_df = broadcast_if_fits(
        candidates_df.orderBy(sample_key, "doc_id").limit(max_rows), max_rows
    )
    texts_df = docs.select("doc_id", "text").join(sampled_ids_df, "doc_id")
    return texts_df.groupBy(*ids_df.columns).agg(F.min("text").alias("text"))


def count_by_class(sample_df: DataFrame) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    return tuple(
        sample_df.select(*(count_if(col("label") == value) for value in (0, 1))).first()
    )


def prepare_training_data(features_df: DataFrame, n_rows: int) -> DataFrame:
    """Sort a sample into a few partitions, so that training is fast and reproducible.

    The limit drops no rows. It makes Spark sort the bounded sample in a single partition, so the
    round-robin repartition gives the same result regardless of the input partitioning.
    """
    n_partitions = 1 + n_rows // _ROWS_PER_FITTING_TASK
    repartitioned_df = (
        features_df.orderBy("doc_id").limit(n_rows).repartition(n_partitions)
    )
    return repartitioned_df.sortWithinPartitions("doc_id")
