"""End-to-end tests for the pipeline from documents to token ids. The toxic terms are synthetic."""

from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline
from boxtally.llm import jobs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_row_counts,
    documents,
    make_prose,
)

BANNER = "Sign up for our letter today"
STORY_WORDS = make_prose("story", 200).split()


def wrap_words(words, words_per_line):
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, len(words), words_per_line)
    )


CLEAN_ROWS = [(n, make_prose(n, 300 + n), f"source {n % 3}") for n in range(100)]
TOXIC_ROWS = [
    (n, make_prose(n, 40) + " grozzwhelp", "source 0") for n in range(100, 130)
]
PLANTED_ROWS = [
    (200, f"{BANNER}\n{make_prose(200, 30)}"),
    (201, f"{make_prose(201, 30)}\n{BANNER} please"),
    (202, CLEAN_ROWS[0][1]),
    (203, wrap_words(STORY_WORDS, 10)),
    (204, wrap_words(STORY_WORDS, 25)),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(
        spark, CLEAN_ROWS + TOXIC_ROWS + PLANTED_ROWS + EDGE_CASE_ROWS, clashing=True
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.range(125).selectExpr("id AS doc_id", "int(id >= 100) AS toxic")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, settings, tables, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"})
    input_docs = docs = spark.read.parquet(f"{tables}/documents.parquet")
    stage_outputs, materialized = {}, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        assert_columns_preserved(docs)
        stage_outputs[name] = stage(spark, docs, tables)
        stage_outputs[name].write.parquet(f"{tmp_path}/{name}")
        materialized[name] = docs = spark.read.parquet(f"{tmp_path}/{name}")

    def collect_texts(name):
        return collect_row_counts(materialized[name], "doc_id", "text")

    non_toxic = Counter(row[:2] for row in CLEAN_ROWS + PLANTED_ROWS + EDGE_CASE_ROWS)
    assert collect_texts("toxicity") == non_toxic
    line_deduped = (
        non_toxic - Counter(PLANTED_ROWS[1:3]) + Counter([(201, make_prose(201, 30))])
    )
    assert collect_texts("line_dedup") == line_deduped
    assert materialized["line_dedup"].filter("n_chars != length(text)").count() == 0
    doc_deduped = Counter(set(line_deduped) - {PLANTED_ROWS[4]})
    assert collect_texts("jaccard_join") == doc_deduped
    assert set(collect_texts("mixing")) < set(doc_deduped) and set(
        collect_texts("mixing").values()
    ) == {1, 2}

    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)
    )
    expected = [
        (row.doc_id, reference_tokenizer.encode(row.text))
        for row in stage_outputs["mixing"].collect()
    ]
    assert len(materialized["mixing"].inputFiles()) > 1
    assert docs.orderBy("sequence").select("doc_id", "ids").collect() == expected


def test_empty_input(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        empty_df = spark.read.parquet(f"{tables}/{name}.parquet").limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
