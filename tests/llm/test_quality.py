"""Tests for text statistics, voting rules and the rule ensemble. Low-quality text is synthetic."""

import random
import re
from collections import Counter

import pytest

from boxtally.llm import jobs
from boxtally.llm.quality_rules import assess_quality, fit_label_model
from boxtally.llm.rule_ensemble import (
    Condition,
    fit_rule_ensemble,
    score_quality,
    parse_tree_paths,
)
from boxtally.scaling import written_out
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_row_counts,
    documents,
    get_executed_plan,
    make_prose,
    words_of,
)

LABELS_SCHEMA = "doc_id long, label int"


def reference_counts(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def make_mixed_corpus():
    def make_text(n):
        clean = make_prose(n, 40 + n % 50)
        noisy = {0: clean.replace(" ", "### "), 1: clean.upper().replace(" ", "!! ")}
        return noisy.get(n % 10, clean)

    return [(n, make_text(n)) for n in range(300)]


def test_text_statistics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "\n", "<é😀> ", "\r\n", "a b a b a b a b "]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ] + EDGE_CASE_ROWS
    rows.append((500, "same " * 50_000))
    quality_df, _ = assess_quality(documents(spark, rows, clashing=True))
    assert collect_row_counts(quality_df, *quality_df.columns[:7]) == Counter(
        reference_counts(*row) for row in rows
    )
    assert quality_df.filter("base_failed AND kept OR kept IS NULL").count() == 0


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(2)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def sample_vote(label, accuracy):
        return 0 if rng.random() < 0.3 else label if rng.random() < accuracy else -label

    true_labels = rng.choices([1, -1], [7, 3], k=40_000)
    model = fit_label_model(
        Counter(tuple(sample_vote(y, a) for a in accuracies) for y in true_labels), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)
    # One high-accuracy rule outweighs two low-accuracy rules.
    assert model.posteriors([(1, 0, 0, -1, -1)])[0] > 0.9


def test_rejects_low_quality_text_but_tolerates_one_failed_rule(spark):
    price_doc = (
        1000,
        make_prose("prices", 100) + " for $five" * 3 + " <a> <b> <c> <d> <e> <f>",
    )
    quality_df, model = assess_quality(
        documents(spark, [*make_mixed_corpus(), price_doc])
    )
    rows = {row.doc_id: row for row in quality_df.collect()}
    assert all(rows[n].kept == (n % 10 > 1) for n in range(300))
    assert -1 in rows[1000].votes and rows[1000].kept
    assert model.posteriors([rows[1000].votes]) == pytest.approx(
        [rows[1000].quality_probability]
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    quality_df, _ = assess_quality(
        documents(spark, [(n, make_prose(n, 20 + n)) for n in range(200)])
    )
    assert collect_row_counts(quality_df, "kept") == {(True,): 200}


def test_parses_one_rule_per_non_root_tree_node():
    tree = (
        "A tree\n  If (feature 0 <= 9.5)\n   If (feature 0 <= 1.0E-4)\n    Predict: 0.0\n"
        "   Else (feature 0 > 1.0E-4)\n    Predict: 1.0\n"
        "  Else (feature 0 > 9.5)\n   Predict: 0.0\n"
    )
    is_short = Condition("n_words", False, 9.5)
    assert list(parse_tree_paths(tree)) == [
        (is_short,),
        (Condition("n_words", False, 1e-4),),
        (is_short, Condition("n_words", True, 1e-4)),
        (Condition("n_words", True, 9.5),),
    ]


def test_ensemble_scores_unseen_texts_in_jvm(spark):
    docs_df = written_out(
        documents(spark, make_mixed_corpus() + EDGE_CASE_ROWS, clashing=True)
    )
    labels = [(n, int(n % 10 > 1)) for n in range(200)] + [
        (5, 1),
        (6, None),
        (None, 0),
        (9001, 0),
    ]
    model = fit_rule_ensemble(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_rows=150
    )
    scored_df = score_quality(docs_df, model)
    unseen_rows = scored_df.filter("doc_id BETWEEN 200 AND 299").collect()
    assert all((row.score >= 0.7) == (row.doc_id % 10 > 1) for row in unseen_rows)
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == docs_df.count()
    assert len(str(model).splitlines()) == len(model.weights) + 1
    assert not re.search("Python|Exchange", get_executed_plan(scored_df))
    assert_columns_preserved(scored_df, "score")


def test_handles_empty_input_and_single_class_labels(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "a"), (2, "b")])
    labels_df = spark.createDataFrame([(1, 1), (2, 1)], LABELS_SCHEMA)
    assert assess_quality(empty_df)[0].collect() == []
    assert (
        score_quality(empty_df, fit_rule_ensemble(empty_df, labels_df)).collect() == []
    )
    assert score_quality(
        docs_df, fit_rule_ensemble(docs_df, labels_df)
    ).first().score == pytest.approx(0.75)


def test_ensemble_and_voting_rules_match_unseen_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    ensemble_df = (
        jobs.classify_quality(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    voting_df = jobs.apply_quality_rules(spark, medium_dir).join(labels_df, "doc_id")
    assert ensemble_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.97
    length_filtered_df = voting_df.filter("n_words >= 20")
    assert (
        length_filtered_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.97
    )
