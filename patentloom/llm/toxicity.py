"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation provides confirmed toxic examples but no verified clean ones. Unlabelled text is a
mixture with a known toxic fraction, the class prior, so the risk on clean text can be estimated as
the risk on unlabelled text minus the prior-weighted toxic term. A flexible model can overfit and
drive that estimate below zero; non-negative PU learning (Kiryo et al., 2017) then applies gradient
ascent to correct it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log, when, xxhash64

from patentloom.llm.arrays import (
    GOLDEN_GAMMA,
    find,
    list_array,
    counts_to_offsets,
    offsets_to_row_indices,
)
from patentloom.llm.documents import select_id_and_text, labelled_sample, score_column
from patentloom.llm.learning import Adam, sigmoid
from patentloom.llm.texts import (
    SPLIT_AT_PUNCTUATION,
    Texts,
    row_slices,
    hash_stems,
    words_of,
)
from patentloom.scratch import materialize

# Word prefixes of these byte lengths are features alongside whole words, to cover inflected forms.
_STEM_PREFIX_LENGTHS = (4, 5, 6, 7)
# Cap on a feature's count per text. Abusive terms tend to repeat, while incidental ones do not.
_MAX_FEATURE_COUNT = 3
# Keep features whose likelihood-ratio statistic exceeds the chi-squared critical value at p = 0.001.
_G_TEST_THRESHOLD = 10.8
_FILTER_BITS = 18

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
# L1 penalty per unit of weight, as a fraction of the loss from missing one confirmed example.
_SPARSITY_PENALTY = 0.02


class ToxicityModel(NamedTuple):
    """A linear model: sorted feature hashes, their per-occurrence weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_toxic: int = 3_000,
    max_unlabelled: int = 12_000,
    max_features: int = 2_048,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model with the ``confirmed`` document ids as positives and all ``docs`` as unlabelled.

    ``prior`` is the assumed toxic fraction of ``docs``. Training samples at most ``max_toxic``
    positive and ``max_unlabelled`` unlabelled whole documents, and selects the ``max_features``
    words and stems most significantly overrepresented in the positives. If either table is empty or
    no feature is significant, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must lie between 0 and 1.")

    def sample_docs(ids: DataFrame, is_positive: bool, size: int) -> DataFrame:
        labels = ids.select("doc_id", lit(is_positive).alias("label"))
        return labelled_sample(docs, labels, size, seed + is_positive)

    sample = materialize(
        sample_docs(confirmed, True, max_toxic).union(
            sample_docs(docs, False, max_unlabelled)
        )
    )
    features = _select_features(sample, max_features)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in row_slices(batches):
            row_idx, feature_idx = _match_features(texts, features)
            feature_lists = list_array(
                feature_idx.astype(np.int32),
                np.searchsorted(row_idx, range(len(rows) + 1)),
            )
            yield rows.select(["draw", "label"]).append_column("present", feature_lists)

    table = (
        sample.withColumn("draw", xxhash64("text"))
        .mapInArrow(featurize, "draw long, label boolean, present array<int>")
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
    )
    feature_lists = table["present"].combine_chunks()
    row_idx = offsets_to_row_indices(
        counts_to_offsets(feature_lists.value_lengths().to_numpy())
    )
    is_positive = table["label"].to_numpy()
    return ToxicityModel(
        features,
        *_train(row_idx, feature_lists.flatten().to_numpy(), is_positive, prior),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` between 0 and 1 for every row, including duplicates.

    Each feature counts at most three times, regardless of position, so a long text neither dilutes
    toxic terms nor inflates its score by repeating a benign word. Null or empty text scores the same
    as any text with no matching features. Null ids pass through, other columns are ignored, and
    empty input gives an empty result.
    """

    def score_texts(texts: Texts) -> np.ndarray:
        row_idx, feature_idx = _match_features(texts, model.features)
        weight_sums = np.bincount(
            row_idx, model.weights[feature_idx], len(texts.offsets) - 1
        )
        return sigmoid(model.bias + weight_sums)

    return select_id_and_text(docs).select(
        "doc_id", score_column(score_texts).alias("score")
    )


def _hash_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem."""
    words = words_of(texts, SPLIT_AT_PUNCTUATION)
    word_idx, stem_hashes = zip(
        *(hash_stems(words, length) for length in _STEM_PREFIX_LENGTHS)
    )
    row_idx = offsets_to_row_indices(words.offsets)
    return np.append(row_idx, row_idx[np.concatenate(word_idx)]), np.concatenate(
        [words.hashes, *stem_hashes]
    )


def _match_features(
    texts: Texts, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature index of each match, capped per row and feature.

    A bitmap prefilter avoids most lookups.
    """
    row_idx, hashes = _hash_features(texts)
    bitmap = np.zeros(1 << _FILTER_BITS, bool)
    bitmap[features >> (64 - _FILTER_BITS)] = True
    candidates = np.flatnonzero(bitmap[hashes >> (64 - _FILTER_BITS)])
    matches, feature_idx = find(features, hashes[candidates])
    row_idx = row_idx[candidates[matches]]
    capped_idx = _capped_indices(row_idx * len(features) + feature_idx)
    return row_idx[capped_idx], feature_idx[capped_idx]


def _capped_indices(keys: np.ndarray) -> np.ndarray:
    """Return the first index of each distinct key, in key order, repeated by its capped count."""
    _, first_idx, counts = np.unique(keys, return_index=True, return_counts=True)
    return np.repeat(first_idx, np.minimum(counts, _MAX_FEATURE_COUNT))


def _select_features(sample: DataFrame, limit: int) -> np.ndarray:
    """Select the features significantly overrepresented in toxic documents, using a G-test."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in row_slices(batches):
            row_idx, hashes = _hash_features(texts)
            capped_idx = _capped_indices(
                hashes + row_idx.view(np.uint64) * GOLDEN_GAMMA
            )
            features, feature_idx = np.unique(hashes[capped_idx], return_inverse=True)
            is_positive = rows["label"].to_numpy(zero_copy_only=False)[
                row_idx[capped_idx]
            ]
            toxic_counts = np.bincount(
                feature_idx[is_positive], minlength=len(features)
            )
            total_counts = np.bincount(feature_idx)
            yield pa.record_batch(
                {
                    "feature": features.view(np.int64),
                    "toxic": toxic_counts,
                    "all": total_counts,
                }
            )

    def log_likelihood(hits: Column, n_docs: int) -> Column:
        trials = n_docs * _MAX_FEATURE_COUNT
        return sum(
            when(n > 0, n * log(n / trials)).otherwise(0) for n in (hits, trials - hits)
        )

    n_positive, n_total = sample.agg(count_if("label"), count("*")).first()
    if n_positive in (0, n_total):
        return np.empty(0, np.uint64)
    toxic_count = col("toxic")
    total_count = col("all")
    g_statistic = 2 * (
        log_likelihood(toxic_count, n_positive)
        + log_likelihood(total_count - toxic_count, n_total - n_positive)
        - log_likelihood(total_count, n_total)
    )
    top_features = (
        sample.mapInArrow(count_features, "feature long, toxic long, all long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
        .filter(
            (toxic_count * n_total > total_count * n_positive)
            & (g_statistic > _G_TEST_THRESHOLD)
        )
        .orderBy(g_statistic.desc(), "feature")
        .limit(limit)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy().view(np.uint64))


def risk_gradients(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the non-negative PU gradient for each example's margin, under the sigmoid loss.

    The risk is ``prior * R_toxic + R_clean``, where ``R_clean`` is the loss of classifying the
    unlabelled examples as clean, minus ``prior`` times the same loss on the positives. If
    ``R_clean`` is negative, return the gradient of ``-R_clean`` so that the next step increases it.
    """
    toxic_weights = is_positive * prior / is_positive.sum()
    clean_weights = ~is_positive / (~is_positive).sum() - toxic_weights
    clean_loss = sigmoid(margins)
    sigmoid_grad = clean_loss * (1 - clean_loss)
    if clean_weights @ clean_loss < 0:
        return -clean_weights * sigmoid_grad
    return (clean_weights - toxic_weights) * sigmoid_grad


def _train(
    row_idx: np.ndarray, feature_idx: np.ndarray, is_positive: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Fit by projected gradient descent. Weights stay non-negative, so no word lowers a score."""
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    bias = np.array([np.log(prior / (1 - prior))])
    weights = np.zeros(feature_idx.max(initial=-1) + 1)
    if not len(weights):
        return weights, float(bias[0])
    optimizer = Adam([weights, bias], _LEARNING_RATE, _TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        margins = bias + np.bincount(row_idx, weights[feature_idx], len(is_positive))
        grads = risk_gradients(margins, is_positive, prior)
        penalty = _SPARSITY_PENALTY * prior / is_positive.sum()
        optimizer.step(
            [
                np.bincount(feature_idx, grads[row_idx]) + penalty,
                grads.sum(keepdims=True),
            ]
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])
