"""Tests for the grouped prefix-filtering join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import pytest

from boxtally.llm import shingles
from boxtally.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from boxtally.scaling import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_row_counts,
    brute_force_clusters,
    documents,
    apply_random_edits,
    make_random_words,
    make_prose,
    words_of,
)


def brute_force(rows, width, percent):
    def make_shingles(text):
        words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    def is_match(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    ids = [row[0] for row in rows]
    shingle_sets = [make_shingles(row[1]) for row in rows]
    return Counter(
        (i, len(s), *c)
        for i, s, c in zip(ids, shingle_sets, brute_force_clusters(ids, is_match))
    )


def make_corpus():
    rng = random.Random(3)
    shared_prefix, cluster_words, chain_words = (
        make_random_words(rng, size) for size in (60, 120, 100)
    )
    texts = [
        apply_random_edits(rng, cluster_words, rng.randint(0, 4)) for _ in range(150)
    ]
    texts += [
        shared_prefix + make_random_words(rng, rng.randint(0, 25)) for _ in range(60)
    ]
    texts += [chain_words := apply_random_edits(rng, chain_words, 1) for _ in range(40)]
    for size in range(1, 60):
        words = make_random_words(rng, size)
        texts += [words, apply_random_edits(rng, words, 1)]
    # This pair shares 17 of 20 four-word shingles, a Jaccard similarity of exactly 85%.
    boundary_words = [f"w{n}" for n in range(23)]
    texts += [boundary_words, boundary_words[:20], ["É", "A"], ["É", "a"], ["é", "a"]]
    rng.shuffle(texts)
    long_near_duplicate = (8000, make_prose("long", 30_000) + " and more")
    return [
        *enumerate(map(" ".join, texts)),
        *EDGE_CASE_ROWS,
        long_near_duplicate,
        (None, " ".join(cluster_words)),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "block_size", "broadcast_bytes"),
    [(4, 85, 512, 10**8), (5, 80, 16, 0)],
)
def test_match_counts_and_clusters_equal_brute_force(
    spark, settings, monkeypatch, width, percent, block_size, broadcast_bytes
):
    settings({BROADCAST_LIMIT_SETTING: str(broadcast_bytes)})
    monkeypatch.setattr(shingles, "_SHARD_BYTES", 50_000)
    docs = documents(spark, make_corpus(), clashing=True)
    result = cluster_by_jaccard(
        docs, width=width, threshold=percent / 100, block_size=block_size
    )
    assert collect_row_counts(result) == brute_force(make_corpus(), width, percent)


def test_keeps_one_document_per_cluster(spark):
    text = make_prose("shared", 100)
    docs = documents(
        spark,
        [(3, text), (2, text + " too"), (None, text), *EDGE_CASE_ROWS],
        clashing=True,
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_row_counts(deduplicated, "doc_id", "text") == Counter(
        {(2, text + " too"), *EDGE_CASE_ROWS}
    )
    assert_columns_preserved(deduplicated)


def test_empty_input(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_by_jaccard(documents(spark, []), threshold=85)
