"""Near-duplicate embedding detection using cross-polytope LSH and exact cosine verification."""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    col,
    exists,
    forall,
    greatest,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from boxtally.llm import tiles
from boxtally.llm.corpus import get_id_from_key, build_row_key
from boxtally.llm.cross_polytope import (
    SKETCH_BITS,
    CrossPolytopeHash,
    padded_width,
    max_hamming_distance,
)
from boxtally.scaling import written_out

_VECTORS_PER_BATCH = 1024


def cluster_by_cosine(
    embeddings: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.999,
    probes: int = 4,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``embedding`` vectors by linking pairs with cosine similarity >= ``threshold``.

    Similarity is computed in double precision, and pairs below the threshold are never linked. A
    pair exactly at the threshold is found with probability of about ``recall`` regardless of
    dataset size, and more similar pairs with higher probability. ``block_size`` limits how many
    vectors a task holds in memory at once.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the minimum id in the connected component) and ``kept`` (whether ``vec_id``
    equals ``component_id``).

    Vectors that are null, empty or all zero, or that contain a null or non-finite value, are never
    linked. Neither are vectors of different lengths. Repeated rows count as duplicates of each
    other. ``component_id`` is null only if the component has no non-null id. Other columns are
    ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    rows = _with_digests(embeddings)
    width = greatest(F.pow(2, F.length(F.bin(size("vector") - 1))), lit(SKETCH_BITS))
    width_counts = (
        rows.dropna(subset="digest").groupBy(width.cast("int")).count().collect()
    )
    hash_families = {
        width: CrossPolytopeHash.tuned(width, count, threshold, recall, probes, seed)
        for width, count in width_counts
    }
    hashes = _compute_lsh_hashes(hash_families)
    nodes = written_out(
        tiles.deduplicate_by_digest(rows, "vector").withColumns(
            {
                "keys": hashes["keys"],
                "sketch": hashes["sketch"],
                "anchor": hashes["keys"][0],
            }
        )
    )

    members = tiles.with_blocks(nodes, lit(1 / block_size)).withColumn(
        "group", col("node")
    )
    postings = members.select("*", posexplode("keys").alias("probe", "key"))
    summary = struct(
        bool_or(col("probe") % probes == 0).alias("at_home"),
        bit_and("sketch").alias("in_all"),
        bit_or("sketch").alias("in_any"),
    )
    tolerance = max_hamming_distance(threshold, (1 - recall) / 10)
    candidates = tiles.find_candidate_tiles(
        members, postings, summary, partial(_is_candidate_block_pair, tolerance)
    )
    links = tiles.verify_tiles(
        candidates, members, partial(_compare_cosine, threshold), "vector"
    )
    vec_id = get_id_from_key(col("identity"))
    return tiles.with_clusters(rows.drop("vector"), nodes, links).select(
        vec_id.alias("vec_id"),
        "n_links",
        "component_id",
        vec_id.eqNullSafe(col("component_id")).alias("kept"),
    )


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Select ``identity``, ``vector`` and, for finite non-zero vectors, a 128-bit ``digest``."""
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    digest = struct(
        *(xxhash64(lit(half), vector).alias(half) for half in ("high", "low"))
    )
    return embeddings.select(
        build_row_key("vec_id", "embedding").alias("identity"),
        vector.alias("vector"),
        when(is_valid, digest).alias("digest"),
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_lsh_hashes(hash_families: Mapping[int, CrossPolytopeHash]) -> Column:
    """Compute a struct of the LSH bucket ``keys`` and ``sketch`` for the ``vector`` column."""

    def hash_batch(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        chunks = []
        for length in np.unique(lengths).tolist():
            family = hash_families[padded_width(length)]
            matrix = _to_scaled_matrix(vectors.filter(lengths == length))
            keys = pa.array(list(family.buckets(matrix).reshape(len(matrix), -1)))
            fields = {"keys": keys, "sketch": family.sketches(matrix)}
            chunks.append(pa.record_batch(fields).to_struct_array())
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(lengths, kind="stable"))
        )

    @arrow_udf("keys array<long>, sketch long")
    def hash_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                yield hash_batch(batch.slice(start, _VECTORS_PER_BATCH))

    return hash_vectors("vector")


def _is_candidate_block_pair(tolerance: int, a: Column, b: Column) -> Column:
    """Check whether two blocks that share an LSH bucket should be compared.

    The bucket must be a primary probe for at least one block, and the lower bound on the Hamming
    distance between their sketches must not exceed ``tolerance``.
    """

    def count_exclusive_bits(block: Column, other: Column) -> Column:
        return bit_count(block["in_all"].bitwiseAND(bitwise_not(other["in_any"])))

    return (a["at_home"] | b["at_home"]) & (
        count_exclusive_bits(a, b) + count_exclusive_bits(b, a) <= tolerance
    )


def _compare_cosine(threshold: float, left: pa.Table, right: pa.Table) -> np.ndarray:
    left_matrix, right_matrix = (
        _to_scaled_matrix(side["vector"].combine_chunks()) for side in (left, right)
    )
    if left_matrix.shape[1] != right_matrix.shape[1]:
        return np.zeros((len(left_matrix), len(right_matrix)), bool)
    norms = np.outer(
        np.linalg.norm(left_matrix, axis=1), np.linalg.norm(right_matrix, axis=1)
    )
    return left_matrix @ right_matrix.T / norms >= threshold
