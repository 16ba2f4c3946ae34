"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

The CRF (Lafferty, McCallum and Pereira, 2001) labels each line good or bad. A line's emission score
is linear in its own features and those of the previous and next lines, and a transition matrix
links adjacent labels. Forward-backward gives each line's marginal probability of being good, and a
document's score is the length-weighted mean of these probabilities.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from patentloom.llm.arrays import (
    list_array,
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from patentloom.llm.documents import select_id_and_text, labelled_sample, score_column
from patentloom.llm.learning import Adam, sigmoid
from patentloom.llm.line_features import NUM_FEATURES, line_features, split_lines
from patentloom.llm.texts import Texts, row_slices

DEFAULT_THRESHOLD = 0.3

_TRAINING_STEPS = 250
_LEARNING_RATE = 0.3
# Gaussian prior precision for the weights of the current, previous and next line's features.
_PRIOR_PRECISION = np.array([0.02, 0.5, 0.5])
# Regularize transition scores: labels inherited from documents change less often than true ones.
_TRANSITION_DECAY = 0.01


class QualityModel(NamedTuple):
    """CRF parameters. ``weights`` columns are the current, previous and next line; 0 labels bad."""

    weights: np.ndarray
    transitions: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6_000,
    max_lines: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Fit the CRF on ``labels``, which has ``doc_id`` and a ``label`` of 1 (good) or 0 (bad).

    Training samples at most ``max_documents`` documents and crops longer ones to ``max_lines``
    consecutive lines at a random offset. Lines inherit their document's label. Documents are
    concatenated in pairs so that the CRF also sees label transitions. With no labels, the model
    gives every line a probability of 0.5.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in row_slices(batches):
            lines, offsets = split_lines(texts)
            line_counts = np.minimum(np.diff(offsets), max_lines)
            starts = offsets[:-1] + batch["draw"].to_numpy() % (
                np.diff(offsets) - line_counts + 1
            )
            features = line_features(lines)[0][concat_ranges(starts, line_counts)]
            feature_lists = list_array(
                features.ravel(), counts_to_offsets(line_counts) * NUM_FEATURES
            )
            yield batch.select(["draw", "good"]).append_column(
                "features", feature_lists
            )

    sample = (
        labelled_sample(docs, labels, max_documents, seed)
        .select(
            "text", xxhash64("text").alias("draw"), (col("label") > 0).alias("good")
        )
        .mapInArrow(extract_features, "draw long, good boolean, features array<double>")
        .toArrow()
        .sort_by([("draw", "ascending"), ("good", "ascending")])
    )
    feature_lists = sample["features"].combine_chunks()
    line_counts = feature_lists.value_lengths().to_numpy() // NUM_FEATURES
    features = feature_lists.flatten().to_numpy().reshape(-1, NUM_FEATURES)
    sequence_offsets = np.append(counts_to_offsets(line_counts)[:-1:2], len(features))
    return train_crf(
        features, np.repeat(sample["good"].to_numpy(), line_counts), sequence_offsets
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, including duplicates.

    Null, empty or blank text scores 0. Null ids are passed through, other columns are ignored,
    and empty input gives an empty result.
    """
    score = score_column(lambda texts: _score_texts(texts, model))
    return select_id_and_text(docs).select("doc_id", score.alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(
        score_column(lambda texts: _score_texts(texts, model)) >= threshold
    )


def label_lines(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return one row per line with ``doc_id``, the zero-based ``line`` number and ``p_good``."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in row_slices(batches):
            p_good, _, offsets = _line_probabilities(texts, model)
            doc_ids = batch["doc_id"].take(offsets_to_row_indices(offsets))
            line_numbers = concat_ranges(0, np.diff(offsets))
            yield pa.record_batch(
                {"doc_id": doc_ids, "line": line_numbers, "p_good": p_good}
            )

    return select_id_and_text(docs).mapInArrow(
        label_batches, "doc_id long, line long, p_good double"
    )


def _line_probabilities(texts: Texts, model: QualityModel) -> tuple[np.ndarray, ...]:
    lines, offsets = split_lines(texts)
    features, lengths = line_features(lines)
    emissions = _emission_scores(
        features, _lines_with_successor(offsets), model.weights
    )
    forward, backward = forward_backward(emissions, offsets, model.transitions)
    return sigmoid(forward + backward - emissions), lengths, offsets


def _score_texts(texts: Texts, model: QualityModel) -> np.ndarray:
    p_good, lengths, offsets = _line_probabilities(texts, model)
    doc_indices = offsets_to_row_indices(offsets)
    num_docs = len(offsets) - 1
    return np.bincount(doc_indices, p_good * lengths, num_docs) / np.bincount(
        doc_indices, lengths, num_docs
    ).clip(1)


def _lines_with_successor(offsets: np.ndarray) -> np.ndarray:
    """Return the indices of all lines except the last of each sequence."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - 1, 0))


def _emission_scores(
    features: np.ndarray, pair_starts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    scores, prev_scores, next_scores = (features @ weights).T
    scores[pair_starts + 1] += prev_scores[pair_starts]
    scores[pair_starts] += next_scores[pair_starts + 1]
    return scores


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's forward and backward log-odds of being good.

    These condition on the sequence up to the line and from the line onward, so both include the
    line's own emission score. All sequences are processed together, sorted longest first.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths)
    active_counts = np.searchsorted(
        -lengths[order], -np.arange(1, lengths.max(initial=0))
    )

    def run_pass(
        start_lines: np.ndarray, direction: int, scores: np.ndarray
    ) -> np.ndarray:
        log_odds = emissions.copy()
        for step, num_active in enumerate(active_counts):
            lines = start_lines[:num_active] + direction * step
            log_bad, log_good = np.logaddexp(
                scores[0][:, None], scores[1][:, None] + log_odds[lines]
            )
            log_odds[lines + direction] += log_good - log_bad
        return log_odds

    first_lines = offsets[:-1][order]
    last_lines = offsets[1:][order] - 1
    return run_pass(first_lines, 1, transitions), run_pass(
        last_lines, -1, transitions.T
    )


def train_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> QualityModel:
    """Maximise the conditional likelihood of labelled line sequences under a Gaussian prior."""
    model = QualityModel(np.zeros((features.shape[1], 3)), np.zeros((2, 2)))
    pair_starts = _lines_with_successor(offsets)
    observed_counts = np.bincount(
        2 * labels[pair_starts] + labels[pair_starts + 1], minlength=4
    ).reshape(2, 2)
    prev_features = features[pair_starts].T
    next_features = features[pair_starts + 1].T
    optimizer = Adam(model, _LEARNING_RATE, _TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        emissions = _emission_scores(features, pair_starts, model.weights)
        forward, backward = forward_backward(emissions, offsets, model.transitions)
        error = sigmoid(forward + backward - emissions) - labels
        weight_grads = [
            features.T @ error,
            prev_features @ error[pair_starts + 1],
            next_features @ error[pair_starts],
        ]

        pair_scores = np.repeat(model.transitions[:, :, None], len(pair_starts), axis=2)
        pair_scores[1, :] += forward[pair_starts]
        pair_scores[:, 1] += backward[pair_starts + 1]
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=(0, 1)))
        expected_counts = (pair_scores / pair_scores.sum(axis=(0, 1))).sum(axis=2)
        optimizer.step(
            [
                np.column_stack(weight_grads) + _PRIOR_PRECISION * model.weights,
                expected_counts
                - observed_counts
                + _TRANSITION_DECAY * len(pair_starts) * model.transitions,
            ]
        )
    return model
