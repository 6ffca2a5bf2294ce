"""Tests for streaming Viterbi segmentation against brute force and the sentencepiece library."""

import itertools
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from boxtally.llm import jobs
from boxtally.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_pieces,
    encode_pieces,
)
from boxtally.llm.viterbi import BoundedCache, Segmenter
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_prose,
)


@pytest.fixture(scope="module")
def model_file():
    return jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def codec(model_file):
    return SentencePieceCodec(Path(model_file).read_bytes())


@pytest.mark.parametrize("seed", range(10))
def test_unigram_segmentation_maximizes_score(seed):
    rng = random.Random(seed)
    pieces = [
        *"abc",
        *("".join(rng.choices("abc", k=rng.randint(2, 6))) for _ in range(40)),
    ]
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}
    text = "".join(rng.choices("abc", k=700))
    best_scores = [0.0]
    for end in range(1, len(text) + 1):
        best_scores.append(
            max(
                best_scores[-len(p)] + s
                for p, s in scores.items()
                if text[:end].endswith(p)
            )
        )
    path = list(Segmenter(scores, merging=False).segment(text))
    assert "".join(path) == text
    assert sum(map(scores.get, path)) == pytest.approx(best_scores[-1])


def test_segments_unbounded_stream_incrementally():
    read_counter = itertools.count()
    chars = (char for char, _ in zip(itertools.cycle("abcab?"), read_counter))
    segmenter = Segmenter(
        {"a": -2, "b": -2, "c": -2, "ab": -1, "abc": -1}, merging=False
    )
    assert (
        list(itertools.islice(segmenter.segment(chars), 3000))
        == ["abc", "ab", "?"] * 1000
    )
    assert next(read_counter) < 6100


def test_bounded_cache_respects_size_limit():
    squares = BoundedCache(lambda n: n * n, limit=3)
    assert [squares[n] for n in range(10)][-1] == 81 and len(squares) <= 3


TEXT_FRAGMENTS = st.sampled_from(
    [" ", " " * 17, "\n", "the", "ing", "a" * 40, "==", "▁", "<s>", "日本"]
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXT_FRAGMENTS | st.text(max_size=5), max_size=20).map("".join))
def test_codec_matches_sentencepiece_library(codec, library, text):
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text)]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ")]


def test_edge_case_rows_round_trip(spark, model_file, library):
    rows = [
        *EDGE_CASE_ROWS,
        (1, make_prose("unbroken", 5000).replace(" ", "")),
        (2, "a" * 50_001),
    ]
    encoded_df = encode_pieces(documents(spark, rows, clashing=True), model_file)
    for row in encoded_df.collect():
        assert row.ids == library.encode(row.text or "")
        assert row.round_trip and row.n_tokens == len(row.ids)
    decoded_rows = decode_pieces(encoded_df.select("ids"), model_file).collect()
    assert [row.text for row in decoded_rows] == [text or "" for _, text in rows]
    assert_columns_preserved(encoded_df, "ids")


def test_invalid_ids_decode_to_placeholders(spark, model_file, library):
    lead_byte_id = library.piece_to_id("<0xE2>")
    id_lists = [None, [], [1, *library.encode("Hi"), 2], [None, 10**6], [lead_byte_id]]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    texts = [row.text for row in decode_pieces(ids_df, model_file).collect()]
    assert texts == ["", "", "Hi", "⁇  ⁇ ", "�"]


def test_handles_empty_input(spark, model_file):
    encoded_df = encode_pieces(documents(spark, []), model_file)
    assert decode_pieces(encoded_df, model_file).collect() == []
