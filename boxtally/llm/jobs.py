"""Jobs that run the operators with production settings on a directory of tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    sha2,
    size,
    transform,
)

from boxtally.llm.corpus import read_corpus_table
from boxtally.llm.curriculum import WeightSchedule, plan_mix
from boxtally.llm.embedding_dedup import cluster_by_cosine
from boxtally.llm.jaccard_join import cluster_by_jaccard
from boxtally.llm.line_dedup import dedup_lines
from boxtally.llm.pii import find_pii, fit_pii_tagger, label_by_patterns
from boxtally.llm.pii_patterns import PII_KINDS
from boxtally.llm.quality_rules import assess_quality
from boxtally.llm.rule_ensemble import fit_rule_ensemble, score_quality
from boxtally.llm.samples import sample_documents
from boxtally.llm.sentence_pieces import encode_pieces
from boxtally.llm.token_files import audit_token_files, write_token_files
from boxtally.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from boxtally.scaling import new_shared_folder_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# Minimum classifier score for predicting label 1.
DECISION_THRESHOLD = 0.7

# Maximum number of documents used to fit any model.
MAX_TRAINING_ROWS = 20_000

# Schedules are assigned to sources round-robin. Their average weights are 5, 2 and 1: the first
# dominates early, the second peaks mid-run and the third ramps up toward the end.
CURRICULUM = (
    WeightSchedule((7, 3)),
    WeightSchedule((1, 3, 1), (0, 0.5, 1)),
    WeightSchedule((0.25, 1.75)),
)


@dataclass(frozen=True)
class HoldoutSplit:
    """A deterministic split that holds out rows where ``crc32(doc_id) % modulus == remainder``."""

    modulus: int
    remainder: int

    def column(self) -> Column:
        """Return whether each row is held out. Rows with null ids are not, and have no label."""
        checksum = crc32(col("doc_id").cast("string"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)

    def training_labels(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Select ``doc_id`` and ``label_col``, aliased to ``label``, for the training split."""
        return labels.filter(~self.column()).select(
            "doc_id", col(label_col).alias("label")
        )

    def report(self, scored: DataFrame) -> DataFrame:
        """Return each document's ``held_out`` flag, ``score`` and ``predicted`` label."""
        predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
        return scored.select(
            "doc_id", self.column().alias("held_out"), "score", predicted
        )


TOXICITY_HOLDOUT = HoldoutSplit(modulus=3, remainder=1)
QUALITY_HOLDOUT = HoldoutSplit(modulus=4, remainder=2)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tagger = fit_pii_tagger(
        label_by_patterns(sample_documents(docs, MAX_TRAINING_ROWS))
    )
    rule_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_pii(docs, tagger).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        (size("spans") - size(rule_spans)).cast("long").alias("n_learned"),
    )


def cluster_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_by_jaccard(docs, width=4, threshold=0.85)


def plan_curriculum(docs: DataFrame) -> DataFrame:
    """Plan a ``CURRICULUM`` run of 1.5 times the corpus size, using each document at most twice."""
    return plan_mix(
        docs,
        lambda rank, _: CURRICULUM[rank % len(CURRICULUM)],
        budget=1.5,
        max_repeats=2,
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and positions, ordered by first occurrence."""
    plan = plan_curriculum(read_corpus_table(spark, data_dir, "documents"))
    report = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
    return report.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and the result of the weighted quality rules."""
    results, _ = assess_quality(read_corpus_table(spark, data_dir, "documents"))
    return results.drop("votes")


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least 0.8 with an earlier line."""
    return dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def encode_sentence_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether its text round-trips."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encoded.select("doc_id", "n_tokens", "ids", "round_trip")


def cluster_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95."""
    return cluster_by_cosine(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return per-document checksums.

    ``folder`` defaults to a new directory under the shared folder.
    """
    folder = folder or new_shared_folder_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(docs, folder, tokenizer_path, end_id=EOS_TOKEN_ID, by_word=True)
    return audit_token_files(spark, folder)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents outside the holdout set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_labels = TOXICITY_HOLDOUT.training_labels(labels, "toxic")
    return fit_toxicity(docs, train_labels, max_rows=MAX_TRAINING_ROWS)


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return TOXICITY_HOLDOUT.report(
        score_toxicity(docs, train_toxicity_model(spark, data_dir))
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_labels = QUALITY_HOLDOUT.training_labels(labels, "quality")
    model = fit_rule_ensemble(docs, train_labels, max_rows=MAX_TRAINING_ROWS)
    return QUALITY_HOLDOUT.report(score_quality(docs, model))
