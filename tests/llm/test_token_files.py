"""Tests for patched frame-of-reference (PFOR) blocks, shard files and corpus directories."""

import struct
import zlib

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from boxtally.llm import jobs, pfor
from boxtally.llm.shard_file import ShardReader, ShardWriter
from boxtally.llm.token_files import TextEncoder, read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_prose

VALUES = st.integers(0, 20) | st.integers(0, 2**32 - 1) | st.just(2**32 - 1)
PERCENTILES = st.sampled_from([0.1, 50, 90, 100])


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TextEncoder(tokenizer.to_str().encode(), by_word=True)


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(st.lists(VALUES, min_size=1), st.integers(1, 9), PERCENTILES)
def test_pfor_blocks_round_trip(values, repeats, percentile):
    values = values * repeats
    assert (
        pfor.unpack(*pfor.pack(np.array(values), percentile))[: len(values)].tolist()
        == values
    )


def test_outliers_do_not_increase_block_bit_width():
    values = 1000 + np.arange(256) % 8
    values[[5, 77]] = 1000 + 2**19
    data, index = pfor.pack(values, 90)
    # 128 values of 3 bits, and two exceptions of 7 + 17 bits.
    assert index.tolist() == [(0, 1000, 3, 2, 17), (48 + 6, 1000, 3, 0, 0)]
    assert len(data) == 54 + 48


def test_shard_reader_reads_ranges_and_rejects_truncated_files():
    ids = np.random.default_rng(0).zipf(1.5, 1000).astype(np.uint32)
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, 90)
    writer.append(pa.array([4]), ids[:100], np.array([100]))
    writer.append(pa.array([7, None]), ids[100:], np.array([800, 100]))
    writer.finish()
    content = stream.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    assert reader.documents.tolist() == [
        (4, False, 100),
        (7, False, 800),
        (0, True, 100),
    ]
    for start, end in [(0, 1000), (127, 129), (128, 256), (999, 1000), (5, 5)]:
        assert reader.read(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError, match="complete shard"):
        ShardReader(pa.BufferReader(content[:-1]))


TEXT_FRAGMENTS = st.sampled_from(
    [*" \n\t\x0b\x1c\x85\xa0'.,Σ́", "s", "It", "Word", "!", "*", "Ll"]
)
SPECIAL_TOKENS = st.sampled_from(["<|endoftext|>", "<|Endoftext|>"])
TEXTS = st.lists(TEXT_FRAGMENTS | SPECIAL_TOKENS | st.text(max_size=3)).map("".join)


@hypothesis.settings(max_examples=300, deadline=None, database=None)
@hypothesis.given(st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


def test_store_token_ids_round_trips_documents_in_order(
    spark, settings, tmp_path, tokenizer
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(n * 37 % 101, make_prose(n, n)) for n in range(101)] + EDGE_CASE_ROWS
    documents(spark, rows, clashing=True).write.parquet(f"{tmp_path}/documents.parquet")
    expected, start = [], 0
    for doc_id, text in sorted(
        rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    result_df = jobs.store_token_ids(spark, str(tmp_path), folder=f"{tmp_path}/ids")
    assert len(list(tmp_path.glob("ids/*.pfor"))) > 1
    # Simulate a partial shard file left by a failed task.
    (tmp_path / "ids" / "shard-000000-lost.pfor").write_bytes(b"half")
    assert result_df.orderBy("start").collect() == expected


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark, tmp_path):
    tokenizer_path = jobs.resolve_tokenizer_path("byte_bpe_50k.json")
    text = "Two  words\n"
    tokenizer = Tokenizer.from_file(tokenizer_path)
    write_token_files(
        documents(spark, [(1, text)]), tmp_path.as_uri(), tokenizer_path, end_id=9
    )
    stored_rows = read_token_files(spark, tmp_path.as_uri()).collect()
    assert stored_rows == [(1, 0, [*tokenizer.encode(text).ids, 9])]
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(tokenizer.to_str().encode(), by_word=True)


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER),
    )
    write_token_files(*args, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*args, end_id=2)
