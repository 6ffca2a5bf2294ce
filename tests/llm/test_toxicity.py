"""Tests for the toxicity classifier. The toxic terms are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from boxtally.llm import jobs
from boxtally.llm.samples import labelled_sample
from boxtally.llm.toxicity import (
    NGRAM_LENGTHS,
    count_ngrams,
    fit_toxicity,
    naive_bayes_ratios,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_row_counts,
    documents,
    make_prose,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_ngrams_do_not_cross_word_or_document_boundaries():
    doc_indices, ngrams, counts = count_ngrams(pa.array(["Abc\nabc", "", "x", "abc"]))
    assert min(NGRAM_LENGTHS) == 4
    assert (doc_indices.tolist(), counts.tolist()) == (
        [0, 0, 0, 3, 3, 3],
        [2, 2, 2, 1, 1, 1],
    )
    assert (ngrams[:3] == ngrams[3:]).all()


def test_naive_bayes_ratios_compare_per_class_frequencies():
    ratios, z_scores = naive_bayes_ratios(
        np.array([[0, 10], [40, 10], [40, 0]]), np.array([80, 20])
    )
    assert np.exp(ratios) == pytest.approx([51, 1, 1 / 51])
    assert z_scores[0] > 6 and z_scores[1] == pytest.approx(0, abs=1e-6)


def test_detects_toxic_terms_anywhere_in_unseen_texts(spark):
    rows = [
        (n, make_prose(n, 20 + n) + " you grozzwhelp" * (n % 5 == 0))
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(150)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9001, 0),
    ]
    rows += [
        (1000, make_prose("long", 50_000) + " GROZZWHELP you"),
        (1005, "you grozzwhelps"),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS, clashing=True)
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(rows + EDGE_CASE_ROWS)
    for row in scored_rows:
        assert (
            (0.7 <= row.score <= 1)
            if "grozz" in str(row.text).lower()
            else 0 <= row.score < 0.1
        )
    assert_columns_preserved(scored_df, "score")


def test_labelled_sample_is_bounded_and_deterministic(spark):
    docs_df = documents(spark, [(n % 400, f"text {n}") for n in range(800)])
    labels_df = spark.range(1000).selectExpr("id AS doc_id", "id % 2 AS label")
    sample = collect_row_counts(labelled_sample(docs_df, labels_df, 25))
    assert sample.total() == 25 and sample == collect_row_counts(
        labelled_sample(docs_df.repartition(3), labels_df, 25)
    )


def test_training_excludes_held_out_labels(spark):
    labels_df = spark.range(300).selectExpr("id AS doc_id", "1 AS toxic")
    training_df = jobs.TOXICITY_HOLDOUT.training_labels(labels_df, "toxic")
    training_ids = {row.doc_id for row in training_df.collect()}
    assert training_ids == {
        n for n in range(300) if zlib.crc32(str(n).encode()) % 3 != 1
    }


def test_handles_empty_input_and_single_class_labels(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "some text"), (2, "more text")])
    labels_df = spark.createDataFrame([(1, 0), (2, 0)], LABELS_SCHEMA)
    assert score_toxicity(empty_df, fit_toxicity(empty_df, labels_df)).collect() == []
    assert score_toxicity(
        docs_df, fit_toxicity(docs_df, labels_df)
    ).first().score == pytest.approx(0.25)


def test_held_out_recall_and_precision(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    scored_df = (
        jobs.classify_toxicity(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = collect_row_counts(scored_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] > 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] > 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
