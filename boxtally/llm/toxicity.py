"""Toxicity scoring with a linear model over naive Bayes-weighted character n-grams.

The method follows Wang and Manning (2012). Each n-gram produces two features, presence and density,
both scaled by its log-count ratio. An unambiguous insult therefore counts in a text of any length,
while a word that is sometimes harmless must occur repeatedly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, udf

from boxtally.llm.batches import (
    to_code_points,
    map_texts,
    lengths_to_offsets,
    sanitize_text,
    find_run_starts,
    chunk_texts,
)
from boxtally.llm.samples import count_by_class, labelled_sample, prepare_training_data
from boxtally.scaling import written_out

NGRAM_LENGTHS = range(4, 9)

_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PAGES = 64
_BYTES_PER_COUNT_BATCH = 1 << 17


def count_ngrams(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each n-gram, limited to ``vocabulary`` if given.

    N-grams are extracted within lowercased words, each padded with a space on both sides.
    """
    code_points, offsets = to_code_points(
        [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    )
    code_points = np.maximum(code_points, ord(" "))
    in_vocabulary = np.full(1 << _HASH_BITS, vocabulary is None)
    if vocabulary is not None:
        in_vocabulary[vocabulary] = True

    key_arrays = []
    hashes = code_points * _HASH_MULTIPLIER
    in_word = np.ones(len(code_points), bool)
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[length - 1 :]
        ) * _HASH_MULTIPLIER
        in_word = in_word[:-1] & (
            (code_points[length - 2 : -1] != ord(" ")) | (length == 2)
        )
        if length in NGRAM_LENGTHS:
            ngrams = hashes >> (32 - _HASH_BITS)
            starts = np.flatnonzero(in_vocabulary.take(ngrams) & in_word)
            text_indices = np.repeat(
                np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
            )
            key_arrays.append(text_indices << _HASH_BITS | ngrams[starts])
    keys = np.sort(np.concatenate(key_arrays))
    starts = find_run_starts(keys)
    return *np.divmod(keys[starts], 1 << _HASH_BITS), np.diff(starts, append=len(keys))


def compute_scaled_features(
    ngrams: np.ndarray, ratios: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-zero features as COO (row, column, value) arrays, in row-major order."""
    text_indices, matched_ngrams, counts = count_ngrams(texts, ngrams)
    vocab_indices = np.searchsorted(ngrams, matched_ngrams)
    density = counts / (
        counts + 1 + pc.utf8_length(texts).to_numpy()[text_indices] / 1000
    )
    values = ratios[vocab_indices, None] * np.stack(
        [np.ones(len(vocab_indices)), 2 * density], axis=1
    )
    return (
        text_indices.repeat(2),
        (2 * vocab_indices[:, None] + [0, 1]).ravel(),
        values.ravel(),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-gram hashes, their log-count ratios, and the linear model's parameters."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        rows, columns, values = compute_scaled_features(self.ngrams, self.ratios, texts)
        log_odds = self.intercept + np.bincount(
            rows, self.weights[columns] * values, len(texts)
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    max_ngrams: int = 50_000,
    min_z: float = 4.5,
    penalty: float = 0.3,
) -> ToxicityModel:
    """Train the model on a sample of at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic); see ``samples.labelled_sample`` for how
    nulls and duplicates are handled. Up to ``max_ngrams`` n-grams are selected, each positively
    associated with toxicity at a z-score of at least ``min_z``. This keeps noise from accumulating
    over long texts and harmless words from masking toxic ones. ``penalty`` is the L2 regularization
    strength relative to the summed loss. If there is only one class or no n-gram qualifies, the
    model predicts the smoothed toxic class prior for every text.
    """
    sample = written_out(labelled_sample(docs, labels, max_rows))
    n_clean, n_toxic = class_counts = count_by_class(sample)
    ranked = _compute_log_count_ratios(sample, class_counts, min_z).orderBy(
        desc("z"), "ngram"
    )
    selected = sorted(ranked.take(max_ngrams)) if all(class_counts) else []
    ngrams = np.array([row.ngram for row in selected], np.int64)
    ratios = np.array([row.ratio for row in selected])
    if not selected:
        return ToxicityModel(
            ngrams, ratios, ratios, math.log((n_toxic + 1) / (n_clean + 1))
        )

    features = map_texts(
        partial(_build_sparse_rows, ngrams, ratios),
        "columns array<long>, values array<double>",
    )
    to_vector = udf(
        lambda row: SparseVector(2 * len(ngrams), *row), VectorUDT(), useArrow=False
    )
    train_df = written_out(sample.select("doc_id", "label", features.alias("features")))
    lr = LogisticRegression(
        regParam=penalty / sum(class_counts), standardization=False, maxIter=40
    )
    lr_model = lr.fit(
        prepare_training_data(train_df, sum(class_counts)).withColumn(
            "features", to_vector("features")
        )
    )
    return ToxicityModel(
        ngrams, ratios, lr_model.coefficients.toArray(), lr_model.intercept
    )


def _build_sparse_rows(
    ngrams: np.ndarray, ratios: np.ndarray, texts: pa.Array
) -> pa.Array:
    rows, *flat_arrays = compute_scaled_features(ngrams, ratios, texts)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    list_arrays = [pa.ListArray.from_arrays(offsets, array) for array in flat_arrays]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _compute_log_count_ratios(
    sample: DataFrame, class_counts: tuple[int, int], min_z: float
) -> DataFrame:
    """Return ``ngram``, ``ratio`` and ``z`` for n-grams significantly more common in toxic texts.

    Each task pre-aggregates document frequencies in a dense array indexed by hash and label. The
    arrays are then split into hash ranges (pages) and summed per page.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(2 << _HASH_BITS, np.int32)
        for batch in batches:
            for label in (0, 1):
                class_texts = batch["text"].filter(pc.equal(batch["label"], label))
                for texts in chunk_texts(class_texts, _BYTES_PER_COUNT_BATCH):
                    np.add.at(
                        doc_freqs, 2 * count_ngrams(texts)[1] + label, np.int32(1)
                    )
        for page, counts in enumerate(np.split(doc_freqs, _PAGES)):
            yield pa.record_batch({"page": [page], "counts": [counts.tobytes()]})

    def select_significant_ngrams(partial_counts: pa.Table) -> pa.Table:
        pages = (
            np.frombuffer(page.as_buffer(), np.int32)
            for page in partial_counts["counts"]
        )
        counts = sum(pages).reshape(-1, 2)
        ratios, z = naive_bayes_ratios(counts, np.array(class_counts))
        selected = np.flatnonzero((ratios > 0) & (z >= min_z))
        ngrams = partial_counts["page"][0].as_py() * len(counts) + selected
        return pa.table({"ngram": ngrams, "ratio": ratios[selected], "z": z[selected]})

    texts = sample.select("label", sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "page long, counts binary")
    return partial_counts.groupBy("page").applyInArrow(
        select_significant_ngrams, "ngram long, ratio double, z double"
    )


def naive_bayes_ratios(
    counts: np.ndarray, class_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's log-count ratio and z-score from its clean and toxic document counts.

    Both class rates are smoothed by the same amount, equivalent to one document in total. The
    z-score is the square root of the likelihood-ratio statistic, which is reliable even for rare
    n-grams.
    """

    def log_likelihood(hits: np.ndarray, total: np.ndarray) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / total)
            for count in (hits, total - hits)
        )

    clean_rate, toxic_rate = (counts / class_counts + 1 / class_counts.sum()).T
    pooled_log_likelihood = log_likelihood(counts.sum(axis=1), class_counts.sum())
    log_likelihood_ratio = (
        log_likelihood(counts, class_counts).sum(axis=1) - pooled_log_likelihood
    )
    return np.log(toxic_rate / clean_rate), np.sqrt(
        2 * np.maximum(log_likelihood_ratio, 0)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, without a shuffle.

    A null or empty text has no n-grams and gets the same baseline score as any harmless text. All
    rows and columns are preserved, including duplicates and nulls, except that an existing
    ``score`` column is overwritten.
    """
    return docs.withColumn("score", map_texts(model.probabilities, "double"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, with the schema unchanged."""
    return docs.filter(map_texts(model.probabilities, "double") < threshold)
