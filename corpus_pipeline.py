"""Pipeline that converts raw documents to token ids in training order.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns, regardless of name. Every stage returns an
empty output for an empty input, and texts are never truncated.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
    when,
)

from boxtally.llm import jobs
from boxtally.llm.corpus import PassthroughColumns, read_corpus_table
from boxtally.llm.curriculum import build_training_order
from boxtally.llm.jaccard_join import drop_near_duplicates
from boxtally.llm.line_dedup import dedup_lines
from boxtally.llm.sentence_pieces import encode_pieces
from boxtally.llm.toxicity import drop_toxic
from boxtally.scaling import written_out
from boxtally.session import build_session


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts score as non-toxic. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(
        docs, jobs.train_toxicity_model(spark, sf_dir), jobs.DECISION_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents with no lines left.

    ``n_chars`` is recomputed when the text changes. Null and empty texts pass through unchanged,
    and duplicate rows get the same result.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", "n_chars")
    is_modified = col("n_removed") > 0
    deduplicated = dedup_lines(passthrough.frame).filter(
        ~is_modified | (col("n_removed") < col("n_lines"))
    )
    if "n_chars" in deduplicated.columns:
        deduplicated = deduplicated.withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(deduplicated.n_chars)
        )
    return passthrough.restore(deduplicated)


def drop_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest id in each cluster.

    Documents match at a Jaccard similarity threshold of 0.8 over five-word shingles. Null and empty
    texts never match and are retained. Duplicate rows are collapsed to one.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled up to twice according to the curriculum.

    Null and empty texts are excluded. A null source is its own group, and ties go to the lower id.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    return passthrough.restore(
        build_training_order(jobs.plan_curriculum(passthrough.frame))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece.

    Returns only ``doc_id``, ``source``, ``sequence``, ``ids``, ``n_tokens`` and ``round_trip``.
    Sorting by ``sequence`` restores the input order. Null and empty texts produce no token ids, and
    duplicate rows are each encoded.
    """
    sequenced_docs = docs.select(
        "doc_id", "source", _write_order_key(docs).alias("sequence"), "text"
    )
    return encode_pieces(
        sequenced_docs, jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)
    ).drop("text")


def _write_order_key(docs: DataFrame) -> Column:
    """Return a sort key that recovers write order, since Spark reads files in order of size."""
    try:
        file_metadata = docs.metadataColumn("_metadata")
        docs.select(file_metadata["row_index"])
    except AnalysisException:
        return monotonically_increasing_id()
    part_number = regexp_extract(
        file_metadata["file_name"], r"^part-(\d+)", 1
    ).try_cast("long")
    return shiftleft(coalesce(part_number, lit(0)), 33) + file_metadata["row_index"]


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_similar_documents),
    ("mixing", mix_by_curriculum),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written_out(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into token ids for training."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
