"""Write a corpus as compressed token IDs and read it back.

An output folder contains shards in the ``shard_file`` format and a Parquet table, ``manifest``,
that lists them in order. Each task attempt writes its own file, and Spark commits the manifest
last. Files from failed attempts are never listed, and a folder without a manifest is incomplete.
"""

import os
import string
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, substring
from tokenizers import Tokenizer

from boxtally.llm.batches import (
    lengths_to_offsets,
    cache_per_worker,
    sanitize_text,
    find_run_starts,
    chunk_texts,
)
from boxtally.llm.shard_file import ShardReader, ShardWriter

_WORD_CACHE_SIZE = 1_200_000
_WORDS_PER_CALL = 256
_TEXT_BYTES_PER_BATCH = 2 << 20
_IDS_PER_BATCH = 1 << 16

# Pre-tokenization splits before ASCII whitespace, and between a letter and these punctuation marks.
_WHITESPACE_MASK = np.isin(np.arange(256), list(string.whitespace.encode()))
_PUNCTUATION_MASK = np.isin(np.arange(256), list(b".,;:!?#$%&*"))
_LETTER_MASK = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_VALIDATION_TEXT = " It's one,  Two\tor\r\n3 words. A; b: c! d? e# f$ g% h& i* "


class TextEncoder:
    """Wraps a Hugging Face ``tokenizers`` tokenizer for use in a Spark task.

    With ``by_word``, each distinct word is encoded once and cached, which is several times faster.
    The IDs are identical if the tokenizer ignores case, drops whitespace and splits between letters
    and punctuation. Raises ``ValueError`` if the two modes disagree on a validation text.
    """

    def __init__(self, tokenizer_json: bytes, by_word: bool) -> None:
        # Spark already runs one task per core, so extra threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model_alone = Tokenizer(self._tokenizer.model)
        self._known: dict[str, bytes] = {}
        self.encode = self._encode_words if by_word else self._encode_whole
        sample = pa.array([_VALIDATION_TEXT])
        if not np.array_equal(self.encode(sample)[0], self._encode_whole(sample)[0]):
            raise ValueError(
                "This tokenizer minds case or white space, so it cannot go by word."
            )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offset of each text."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, lengths_to_offsets(list(map(len, encodings)))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        id_bytes = np.fromiter(
            map(self._known.get, unique_words), object, len(unique_words)
        )
        cache_misses = np.flatnonzero(np.equal(id_bytes, None))
        # Words of only lowercase letters need no normalisation or splitting; call the model directly.
        trimmed = pc.utf8_ltrim(dict_encoded.dictionary.take(cache_misses), " ")
        is_lowercase = pc.match_substring_regex(trimmed, "^[a-z]+$").to_numpy(
            zero_copy_only=False
        )
        for tokenizer, mask in (
            (self._model_alone, is_lowercase),
            (self._tokenizer, ~is_lowercase),
        ):
            encoded = _encode_words_to_bytes(
                tokenizer, trimmed.filter(mask).to_numpy(zero_copy_only=False)
            )
            id_bytes[cache_misses[mask]] = np.fromiter(encoded, object)
        self._known.update(zip(unique_words[cache_misses], id_bytes[cache_misses]))
        packed = pa.array(id_bytes, pa.binary()).take(dict_encoded.indices)
        offsets = (
            lengths_to_offsets(pc.binary_length(packed).to_numpy())[word_offsets] // 4
        )
        return np.frombuffer(packed.buffers()[2], np.uint32, offsets[-1]), offsets


def _encode_words_to_bytes(tokenizer: Tokenizer, words: np.ndarray) -> Iterator[bytes]:
    """Yield each word's token IDs as packed uint32 bytes."""
    for batch_start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[batch_start : batch_start + _WORDS_PER_CALL].tolist()
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        id_bytes = np.array(encoding.ids, np.uint32).tobytes()
        byte_offsets = 4 * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
        yield from [
            id_bytes[start:end] for start, end in pairwise(byte_offsets.tolist())
        ]


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and punctuation, and return these with the offset of each text.

    Words are normalised to a leading space and a lowercase first letter, so that a word has the
    same cache key wherever it appears.
    """
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    data = np.frombuffer(bytearray(b" ").join([b"", *raw, b" "]), np.uint8)
    candidates = np.flatnonzero(data[:-1] < ord("A"))
    is_whitespace = _WHITESPACE_MASK[data[candidates]]
    splits = candidates[
        is_whitespace
        | _PUNCTUATION_MASK[data[candidates]] & _LETTER_MASK[data[candidates - 1]]
    ]
    space_indices = candidates[is_whitespace]
    data[space_indices] = ord(" ")
    data[space_indices[_LETTER_MASK[data[space_indices + 1]]] + 1] |= ord("a") - ord(
        "A"
    )
    words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return words, np.searchsorted(
        splits, lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    by_word: bool = False,
    percentile: float = 90.0,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the IDs in ``doc_id`` order.

    ``folder`` is an absolute path or a URI that Spark and pyarrow can access from all executors.
    The write fails if it already contains a manifest. Each range partition becomes one shard.
    ``tokenizer_file`` is read on the driver. See ``TextEncoder`` for ``by_word`` and ``pfor.pack``
    for ``percentile``.

    A null or empty text is stored as just ``end_id``. Null ``doc_id`` values sort last, ties are
    ordered by the text's code points, and duplicate rows are kept. Other columns are ignored, and
    empty input produces an empty manifest.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100.")
    encoder_factory = partial(TextEncoder, by_word=by_word)
    get_encoder = cache_per_worker(
        docs.sparkSession, encoder_factory, Path(tokenizer_file).read_bytes()
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"shard-{partition_id:06d}-{uuid.uuid4().hex}.pfor"
        fs, root = FileSystem.from_uri(folder)
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{file_name}") as stream:
            writer = ShardWriter(stream, percentile)
            for batch in chain([first_batch], batches):
                doc_ids = batch["doc_id"]
                for texts in chunk_texts(batch["text"], _TEXT_BYTES_PER_BATCH):
                    ids, offsets = get_encoder().encode(texts)
                    terminated_ids = np.insert(ids, offsets[1:], end_id)
                    writer.append(
                        doc_ids[: len(texts)], terminated_ids, np.diff(offsets) + 1
                    )
                    doc_ids = doc_ids[len(texts) :]
            lengths = writer.finish()["n_tokens"]
        entry = {
            "part": partition_id,
            "file": file_name,
            "n_docs": len(lengths),
            "n_tokens": int(lengths.sum()),
        }
        yield pa.RecordBatch.from_pylist([entry])

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    # Range partitioning samples its keys, so use a text prefix there and the full text only to
    # break ties within a partition.
    shards = (
        texts.repartitionByRange(asc_nulls_last("doc_id"), substring("text", 1, 32))
        .sortWithinPartitions(asc_nulls_last("doc_id"), "text")
        .mapInArrow(
            write_partition, "part long, file string, n_docs long, n_tokens long"
        )
    )
    # There is only one row per task, so an unpartitioned window is cheap.
    start_offset = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    shards.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, token ``ids`` and global token offset ``start``."""
    return _read_shards(spark, folder, lambda batch: batch, "ids array<int>")


def audit_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every document and return its ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum covers the token IDs as little-endian 32-bit integers. It is computed inside the
    reading task, so the IDs themselves are never transferred.
    """

    def compute_checksums(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch["ids"].values.to_numpy()
        offsets = batch["ids"].offsets.to_numpy()
        checksums = [
            zlib.crc32(ids[start:end].astype("<u4")) for start, end in pairwise(offsets)
        ]
        lengths = pa.array(np.diff(offsets), pa.int64())
        summary = batch.drop_columns("ids").append_column("n_tokens", lengths)
        return summary.append_column("ids_crc32", pa.array(checksums))

    return _read_shards(
        spark, folder, compute_checksums, "n_tokens long, ids_crc32 long"
    )


def _read_shards(
    spark: SparkSession, folder: str, transform: Callable, extra_schema: str
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                yield from map(
                    transform, _iter_document_batches(ShardReader(file), entry["start"])
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return partitioned_manifest.mapInArrow(
        read_partition, f"doc_id long, start long, {extra_schema}"
    )


def _iter_document_batches(
    reader: ShardReader, shard_start: int
) -> Iterator[pa.RecordBatch]:
    offsets = lengths_to_offsets(reader.documents["n_tokens"])
    batch_starts = find_run_starts(offsets[1:] // _IDS_PER_BATCH)
    for start, end in pairwise([*batch_starts, len(reader.documents)]):
        documents = reader.documents[start:end]
        batch_offsets = offsets[start : end + 1]
        ids = reader.read(batch_offsets[0], batch_offsets[-1]).view(np.int32)
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["null_id"].copy()
                ),
                "start": shard_start + batch_offsets[:-1],
                "ids": pa.ListArray.from_arrays(batch_offsets - batch_offsets[0], ids),
            }
        )
