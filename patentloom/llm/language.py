"""Language identification with a byte-level bidirectional recurrent network.

Each text is split into windows that the network processes in batches. The network predicts language
probabilities for every byte, which are mean-pooled over the bytes of the document's letters.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    when,
    xxhash64,
)

from patentloom.llm.arrays import (
    list_array,
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from patentloom.llm.documents import select_id_and_text, labelled_sample
from patentloom.llm.learning import Adam
from patentloom.llm.recurrent import (
    PAD,
    BiGRU,
    compute_gradients,
    predict_positions,
    init_network,
)
from patentloom.llm.texts import SLICE_BYTES, Texts, row_slices, to_texts

UNDETERMINED = "und"

_WINDOW_BYTES = 128
_WINDOWS_PER_BATCH = 1_024
_TRAINING_WINDOW_BYTES = 32
_TRAINING_BATCH_SIZE = 96
_LEARNING_RATE = 0.03


class LanguageModel(NamedTuple):
    """Sorted language labels and a network with one output class per language."""

    languages: list[str]
    network: BiGRU


def fit_languages(
    docs: DataFrame,
    max_documents: int = 8_000,
    excerpt_chars: int = 1_000,
    hidden_size: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on ``doc_id, text, lang``, skipping rows with nulls or without letters.

    Training uses a class-balanced sample of at most ``max_documents`` documents, taking
    ``excerpt_chars`` characters from a random offset in each. Increase ``hidden_size`` and
    ``steps`` for more than a few languages; time per byte grows with ``hidden_size``. With no
    usable training data, the model predicts every text as undetermined.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    max_offset = greatest(F.length("text") - excerpt_chars, lit(0))
    start = (pmod(xxhash64("text"), max_offset + 1) + 1).cast("int")
    sample = (
        labelled_sample(docs, labels, max_documents, seed, balanced=True)
        .filter(_has_letter())
        .select("label", col("text").substr(start, lit(excerpt_chars)).alias("text"))
        .toArrow()
        .sort_by([("label", "ascending"), ("text", "ascending")])
    )
    languages, class_counts = np.unique(sample["label"].to_numpy(), return_counts=True)
    rng = np.random.default_rng(seed)
    network = init_network(hidden_size, max(len(languages), 1), rng)
    if len(languages) > 1:
        texts = to_texts(sample["text"])
        optimizer = Adam(network, _LEARNING_RATE, steps)
        for _ in range(steps):
            optimizer.step(
                compute_gradients(
                    network, *_sample_training_batch(texts, class_counts, rng)
                )
            )
    return LanguageModel(languages.tolist() or [UNDETERMINED], network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score, probabilities`` for every row, including duplicates.

    The score is the probability of the predicted language, with ties broken by label order. A text
    that is null or has no letters gets ``und``, a score of 0 and null probabilities. Null ids are
    passed through, other columns are ignored, and empty input gives an empty result.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in row_slices(batches, 8 * SLICE_BYTES):
            pooled = _pooled_probabilities(texts, model.network)
            pooled_lists = list_array(
                pooled.ravel(), np.arange(len(rows) + 1) * pooled.shape[1]
            )
            yield rows.select(["doc_id", "readable"]).append_column(
                "pooled", pooled_lists
            )

    languages = lit(model.languages)
    is_classifiable = col("readable")
    max_prob = array_max("pooled")
    prediction = element_at(languages, array_position("pooled", max_prob).cast("int"))
    return (
        select_id_and_text(docs)
        .withColumn("readable", _has_letter() & lit(model.languages != [UNDETERMINED]))
        .mapInArrow(
            predict_batches, "doc_id long, readable boolean, pooled array<double>"
        )
        .select(
            "doc_id",
            when(is_classifiable, prediction)
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            when(is_classifiable, max_prob).otherwise(0.0).alias("score"),
            when(is_classifiable, map_from_arrays(languages, "pooled")).alias(
                "probabilities"
            ),
        )
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _extract_windows(
    texts: Texts, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a ``(length, len(starts))`` array of byte tokens, padded from ``ends`` onward."""
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, texts.data.take(positions, mode="clip").astype(np.int64), PAD
    )


def _sample_training_batch(
    texts: Texts, class_counts: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample random windows uniformly across languages and return them with per-byte labels.

    About half of the windows are spliced with another window at a random position. This trains the
    network to rely on local context, so a line in another language does not bias the text after it.
    """
    classes = rng.integers(len(class_counts), size=_TRAINING_BATCH_SIZE)
    rows = counts_to_offsets(class_counts)[classes] + rng.integers(
        class_counts[classes]
    )
    text_starts = texts.offsets[rows]
    text_ends = texts.offsets[rows + 1]
    starts = rng.integers(
        text_starts,
        np.maximum(text_ends - _TRAINING_WINDOW_BYTES, text_starts),
        endpoint=True,
    )
    tokens = _extract_windows(texts, starts, text_ends, _TRAINING_WINDOW_BYTES)
    before_splice = np.arange(_TRAINING_WINDOW_BYTES)[:, None] < rng.integers(
        2 * _TRAINING_WINDOW_BYTES, size=len(rows)
    )
    return (
        np.where(before_splice, tokens, np.roll(tokens, 1, axis=1)),
        np.where(before_splice, classes, np.roll(classes, 1)),
    )


def _pooled_probabilities(texts: Texts, network: BiGRU) -> np.ndarray:
    """Mean-pool each text's class probabilities over its ASCII letters and non-ASCII bytes."""
    pooling_mask = np.zeros(PAD + 1, np.float32)
    pooling_mask[[*string.ascii_letters.encode(), *range(128, PAD)]] = 1
    window_counts = -(-np.diff(texts.offsets) // _WINDOW_BYTES)
    rows = offsets_to_row_indices(counts_to_offsets(window_counts))
    starts = texts.offsets[rows] + _WINDOW_BYTES * concat_ranges(0, window_counts)
    ends = texts.offsets[rows + 1]

    totals = np.zeros((len(window_counts), len(network.bias)))
    for batch_start in range(0, len(rows), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        tokens = _extract_windows(texts, starts[batch], ends[batch], _WINDOW_BYTES)
        sums = (predict_positions(network, tokens) * pooling_mask[tokens][:, None]).sum(
            axis=0
        )
        np.add.at(totals, rows[batch], sums.T)
    return totals / totals.sum(axis=1, keepdims=True).clip(1e-30)
