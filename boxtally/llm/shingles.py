"""Word shingles of documents, ordered by document frequency across the corpus.

Documents are hash-partitioned into shards of bounded size. Each shard counts its shingles locally
and sends the counts, as packed arrays, to the buckets that own their hash ranges. A bucket sums the
counts and returns only the shingles that occur more than once. A shingle present in every document
therefore costs one entry per shard, and the many unique shingles are never shuffled back.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from boxtally.llm.batches import (
    lengths_to_offsets,
    sanitize_text,
    find_run_starts,
    sorted_unique,
    chunk_texts,
)
from boxtally.llm.corpus import build_row_key

_SHARD_BYTES = 4 << 20
_ROW_BYTES = 64
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Shingles are counted by their bucket and the next 32 bits of their hash. A rare collision inflates
# a shingle's frequency in every shard alike, which changes the token order but not the results.
_KEY_BITS = 32

_MESSAGES = "shard long, bucket long, keys array<int>, values array<byte>"
_PROFILES = pa.schema(
    {
        "identity": pa.struct(
            {"unnamed": pa.bool_(), "id": pa.int64(), "content": pa.int64()}
        ),
        "size": pa.int64(),
        "digest": pa.binary(),
        "tokens": pa.list_(pa.int64()),
        "prefix_size": pa.int32(),
        "anchor": pa.int64(),
    }
)


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces one shingle, or
    none if it is empty.
    """
    for chunk in chunk_texts(texts):
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(chunk))
        is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
        text_indices = word_lists.value_parent_indices().to_numpy()[is_word]
        dict_encoded = word_lists.flatten().filter(is_word).dictionary_encode()
        unique_words = dict_encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )

        # Zero padding separates consecutive texts and completes the single shingle of a short text.
        word_counts = np.bincount(text_indices, minlength=len(chunk))
        starts = lengths_to_offsets(word_counts + width)
        padded_hashes = np.zeros(starts[-1], np.uint64)
        padded_hashes[np.arange(len(text_indices)) + text_indices * width] = hashes[
            dict_encoded.indices.to_numpy()
        ]
        shingles = padded_hashes
        for step in range(1, width):
            shingles = (shingles ^ (shingles >> 29))[:-1] * _MULTIPLIER + padded_hashes[
                step:
            ]
        for start, count in zip(starts, word_counts):
            yield sorted_unique(
                shingles[start : start + max(count - width + 1, min(count, 1))]
            )


def build_shingle_profiles(
    docs: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Return each row's ``identity``, shingle set ``size``, and the columns for a prefix join.

    ``tokens`` are the shingles shared with other documents, rarest first; the first ``prefix_size``
    of them are in the prefix. ``anchor`` is the prefix token that near-duplicates are most likely
    to share, and identical sets have the same ``digest``. These four columns are null if the prefix
    contains only shingles unique to the document, since no other can then reach ``similarity``.
    """
    texts = docs.select(
        build_row_key("doc_id", "text").alias("identity"), sanitize_text().alias("text")
    )
    total_bytes = texts.select(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    n_shards = math.ceil(total_bytes / _SHARD_BYTES)
    key_shift = np.uint64(64 - _KEY_BITS - n_shards.bit_length())

    def iter_shingle_sets(shard: pa.Table) -> Iterator[np.ndarray]:
        for chunk in shard["text"].chunks:
            yield from compute_shingle_sets(chunk, width)

    def count_shingles(shard: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate(list(iter_shingle_sets(shard))) >> key_shift)
        starts = find_run_starts(keys)
        counts = np.minimum(np.diff(starts, append=len(keys)), np.iinfo(np.int8).max)
        buckets, packed = _pack_messages(
            keys[starts] >> _KEY_BITS, keys[starts], counts
        )
        shard_ids = pa.repeat(shard["shard"][0], len(buckets))
        return pa.table({"shard": shard_ids, "bucket": buckets, **packed})

    def build_shard_profiles(shard: pa.Table, frequency_levels: pa.Table) -> pa.Table:
        buckets, keys, levels = _unpack_messages(
            frequency_levels.sort_by("bucket"), "bucket"
        )
        shared_keys = np.append(
            buckets.astype(np.uint64) << _KEY_BITS | keys, ~np.uint64(0)
        )
        levels = np.append(levels, 0)
        rows = []
        for shingles in iter_shingle_sets(shard):
            positions = np.searchsorted(shared_keys, shingles >> key_shift)
            shingle_levels = np.where(
                shared_keys[positions] == shingles >> key_shift, levels[positions], 0
            )
            rows.append(
                (len(shingles), *_build_profile(shingles, shingle_levels, similarity))
            )
        columns = [
            shard["identity"].cast(_PROFILES.field("identity").type),
            *map(list, zip(*rows)),
        ]
        return pa.table(columns, schema=_PROFILES)

    def assign_shards() -> DataFrame:
        return texts.withColumn("shard", pmod(xxhash64("identity"), lit(n_shards)))

    counts = assign_shards().groupBy("shard").applyInArrow(count_shingles, _MESSAGES)
    frequency_levels = counts.groupBy("bucket").applyInArrow(
        _compute_frequency_levels, _MESSAGES
    )
    cogrouped = (
        assign_shards().groupBy("shard").cogroup(frequency_levels.groupBy("shard"))
    )
    return cogrouped.applyInArrow(build_shard_profiles, from_arrow_schema(_PROFILES))


def _compute_frequency_levels(bucket: pa.Table) -> pa.Table:
    """Return the frequency level, floor(log2(total count)), of each shard's non-unique keys."""
    shards, keys, counts = _unpack_messages(bucket, "shard")
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
    levels = np.empty(len(keys), np.int8)
    levels[order] = np.repeat(
        np.log2(totals).astype(np.int8), np.diff(starts, append=len(keys))
    )
    is_shared = levels > 0
    shards, packed = _pack_messages(
        shards[is_shared], keys[is_shared], levels[is_shared]
    )
    bucket_ids = pa.repeat(bucket["bucket"][0], len(shards))
    return pa.table({"shard": shards, "bucket": bucket_ids, **packed})


def _pack_messages(
    receivers: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Pack each run of equal receivers into one message, keeping the low 32 bits of each key."""
    starts = find_run_starts(receivers)
    offsets = np.append(starts, len(receivers))
    return receivers[starts].astype(np.int64), {
        "keys": pa.ListArray.from_arrays(
            offsets, keys.astype(np.uint32).view(np.int32)
        ),
        "values": pa.ListArray.from_arrays(offsets, values.astype(np.int8)),
    }


def _unpack_messages(
    messages: pa.Table, sender_col: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, values = (messages[name].combine_chunks() for name in ("keys", "values"))
    senders = np.repeat(
        messages[sender_col].to_numpy(), keys.value_lengths().to_numpy()
    )
    return (
        senders,
        keys.flatten().to_numpy().view(np.uint32),
        values.flatten().to_numpy(),
    )


def _build_profile(
    shingles: np.ndarray, levels: np.ndarray, similarity: Fraction
) -> tuple:
    """Return the digest, tokens, prefix size and anchor of a shingle set."""
    shared_indices = np.flatnonzero(levels)
    prefix_size = len(shared_indices) - math.ceil(similarity * len(shingles)) + 1
    if prefix_size < 1 or not len(shared_indices):
        return None, None, None, None
    order = shared_indices[np.argsort(levels[shared_indices], kind="stable")]
    tokens = shingles[order].view(np.int64)
    levels = levels[order]
    anchor = tokens[np.searchsorted(levels, levels[prefix_size - 1])]
    return xxhash.xxh3_128_digest(shingles), tokens, prefix_size, anchor
