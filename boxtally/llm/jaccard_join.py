"""Exact Jaccard similarity join on document word shingles, using grouped prefix filtering.

Two similar sets must share at least one of their rarest shingles. As in GroupJoin (Bouros, Ge and
Mamoulis, 2012), documents with the same size and prefix form a group that is indexed and filtered
once. Only the group pairs that pass the filters are expanded to their members and verified.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    xxhash64,
)

from boxtally.llm import tiles
from boxtally.llm.batches import sorted_unique
from boxtally.llm.corpus import (
    PassthroughColumns,
    threshold_to_fraction,
    get_id_from_key,
    build_row_key,
)
from boxtally.llm.shingles import build_shingle_profiles
from boxtally.scaling import written_out

_BLOCK_TOKENS = 1 << 19
_MATRIX_CELLS = 1 << 20


def cluster_by_jaccard(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8, block_size: int = 512
) -> DataFrame:
    """Cluster documents by linking pairs with shingle Jaccard similarity >= ``threshold``.

    Shingles are the distinct ``width``-word n-grams of the full text, with ASCII letters
    lowercased, and are compared by 64-bit hash. A text with fewer words forms a single shingle.
    ``block_size`` limits how many sets a task holds in memory at once and does not affect results.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    the connected component) and ``n_links`` (the number of directly linked rows).

    Null or empty texts are never linked. Repeated rows count as duplicates of each other, while
    rows that share only an id are separate documents. ``component_id`` is null only if the
    component has no non-null id. Other columns are ignored, and empty input produces empty output.
    """
    return _compute_clusters(docs, width, threshold, block_size).select(
        get_id_from_key(col("identity")).alias("doc_id"),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8, block_size: int = 512
) -> DataFrame:
    """Keep the lowest-id row of each ``cluster_by_jaccard`` component, with columns unchanged.

    Ties on id are broken by the lower text hash. Rows with the same id and text are kept only once.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    clusters = _compute_clusters(passthrough.frame, width, threshold, block_size)
    representatives = written_out(
        clusters.filter("identity = leader").select("identity")
    )
    dedup_window = Window.partitionBy("identity").orderBy(
        struct(*passthrough.frame.drop("text").columns).cast("string")
    )
    deduplicated = (
        passthrough.frame.withColumn("identity", build_row_key("doc_id", "text"))
        .join(representatives, "identity", "left_semi")
        .withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") == 1)
    )
    return passthrough.restore(deduplicated)


def _compute_clusters(
    docs: DataFrame, width: int, threshold: float, block_size: int
) -> DataFrame:
    similarity = threshold_to_fraction(threshold)
    profiles = written_out(build_shingle_profiles(docs, width, similarity))
    nodes = written_out(
        tiles.deduplicate_by_digest(profiles, "size", "tokens", "prefix_size", "anchor")
    )

    # Groups that are too large for one block are split across several.
    load = greatest(lit(1 / block_size), size("tokens") / _BLOCK_TOKENS)
    members = (
        tiles.with_blocks(nodes, load)
        .withColumn("prefix", F.slice("tokens", 1, col("prefix_size")))
        .withColumn("group", xxhash64("block", "size", "prefix"))
    )
    groups = members.select(
        "group", "block", "size", "prefix", size("tokens").alias("n_tokens")
    ).distinct()
    postings = groups.select("*", posexplode("prefix").alias("position", "key"))
    summary = struct(
        F.min("size").alias("least"),
        F.max("size").alias("most"),
        F.max(col("n_tokens") - col("position")).cast("long").alias("rest"),
    )
    candidates = tiles.find_candidate_tiles(
        members, postings, summary, partial(_is_candidate_block_pair, similarity)
    )
    compare_fn = partial(_compare_jaccard, similarity)
    links = tiles.verify_tiles(
        candidates, members, compare_fn, "size", "prefix", "tokens"
    )
    return tiles.with_clusters(
        profiles.select("identity", "size", "digest"), nodes, links
    )


def _is_candidate_block_pair(similarity: Fraction, a: Column, b: Column) -> Column:
    """Apply the length and positional filters to two blocks' group summaries for a shared token."""
    num = similarity.numerator
    denom = similarity.denominator
    length_filter = (a["most"] * denom >= b["least"] * num) & (
        b["most"] * denom >= a["least"] * num
    )
    positional_filter = (
        least(a["rest"], b["rest"]) * (denom + num) >= (a["least"] + b["least"]) * num
    )
    return length_filter & positional_filter


def _compare_jaccard(
    similarity: Fraction, left: pa.Table, right: pa.Table
) -> np.ndarray:
    """Prefix-filter a tile's group pairs, then verify the members of the remaining pairs."""
    (left_groups, left_inverse), (right_groups, right_inverse) = (
        np.unique(side["group"].to_numpy(), return_index=True, return_inverse=True)[1:]
        for side in (left, right)
    )
    prefixes_overlap = (
        _compute_intersection_sizes(
            left["prefix"].take(left_groups), right["prefix"].take(right_groups)
        )
        > 0
    )
    matches = prefixes_overlap[np.ix_(left_inverse, right_inverse)]

    rows = np.flatnonzero(matches.any(axis=1))
    columns = np.flatnonzero(matches.any(axis=0))
    overlap = _compute_intersection_sizes(
        left["tokens"].take(rows), right["tokens"].take(columns)
    )
    union = (
        left["size"].to_numpy()[rows, None]
        + right["size"].to_numpy()[columns]
        - overlap
    )
    matches[np.ix_(rows, columns)] &= (
        overlap * similarity.denominator >= union * similarity.numerator
    )
    return matches


def _compute_intersection_sizes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Count the tokens shared by each left and right set by multiplying binary matrices."""
    sides = [sets.combine_chunks() for sets in (left, right)]
    tokens = [sets.flatten().to_numpy() for sets in sides]
    vocabulary = sorted_unique(np.concatenate(tokens))
    coordinates = [
        (
            sets.value_parent_indices().to_numpy(),
            np.searchsorted(vocabulary, side_tokens),
        )
        for sets, side_tokens in zip(sides, tokens)
    ]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    step = max(min(_MATRIX_CELLS // max(len(left), len(right), 1), len(vocabulary)), 1)
    for start in range(0, len(vocabulary), step):
        left_matrix, right_matrix = matrices = [
            np.zeros((len(sets), step), np.float32) for sets in sides
        ]
        for matrix, (rows, columns) in zip(matrices, coordinates):
            in_chunk = (columns >= start) & (columns < start + step)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlaps
