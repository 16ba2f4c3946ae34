"""Task-local helpers that convert Arrow text columns to bytes, words and shingles.

Words and shingles are represented as 64-bit hashes, so two distinct values collide with a
probability of about 2^-64.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from patentloom.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_per_row,
    mix64,
    counts_to_offsets,
    chunk_row_ranges,
    concat_ranges,
    row_sums,
)

# Text is processed in slices of this size, regardless of Spark's Arrow batch size.
SLICE_BYTES = 1 << 19

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps ``separators`` to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


SPLIT_AT_SPACE = _build_translation_table(string.whitespace)
SPLIT_AT_PUNCTUATION = _build_translation_table(string.whitespace + string.punctuation)


class Texts(NamedTuple):
    """A batch of texts as concatenated bytes and row offsets. Nulls are stored as empty texts."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """The words of a batch in order: hashes, byte lengths, first eight bytes and row offsets."""

    hashes: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    offsets: np.ndarray


def to_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """View a string or binary column as bytes."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Yield a column's texts in order, in slices of about ``size`` bytes. No text is split."""
    data, offsets = to_texts(column)
    for start, end in chunk_row_ranges(offsets, size):
        yield Texts(
            data[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )


def row_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield the :func:`text_slices` of the ``text`` column, each paired with its source rows."""
    for batch in batches:
        start = 0
        for texts in text_slices(batch["text"], size):
            rows = batch.slice(start, len(texts.offsets) - 1)
            start += len(rows)
            yield rows, texts


def words_of(texts: Texts, folding: bytes = SPLIT_AT_SPACE) -> Words:
    """Split the texts into words and hash each word in eight-byte chunks."""
    size = len(texts.data)
    normalized = texts.data.tobytes().translate(folding) + bytes(8)
    in_word = np.zeros(size + 2, bool)
    np.not_equal(np.frombuffer(normalized, np.uint8, size), _SPACE, out=in_word[1:-1])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    lengths = np.flatnonzero(is_boundary & in_word[:-1]) - starts

    windows = np.ndarray(size + 1, "<u8", normalized, strides=(1,))
    heads = windows[starts]
    hashes = _hash_word_chunk(heads, lengths)
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, tail_counts)
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = _hash_word_chunk(
        windows[starts[word_idx] + tail_offsets], lengths[word_idx] - tail_offsets
    )
    hashes[long_words] += row_sums(tail_hashes, counts_to_offsets(tail_counts))
    return Words(hashes, lengths, heads, np.searchsorted(starts, texts.offsets))


def _hash_word_chunk(chunks: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Hash a chunk of up to eight bytes per word, together with the word's remaining length."""
    chunks = chunks & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return mix64(mix64(chunks) + remaining.view(np.uint64) * GOLDEN_GAMMA)


def hash_stems(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and prefix hashes of words with a ``length``-byte prefix (at most 8)."""
    indices = np.flatnonzero(words.lengths >= length)
    return indices, mix64(words.heads[indices] & _LOW_BYTE_MASKS[length])


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted hashes, plus row offsets.

    A text with fewer than ``width`` words forms a single shingle; a text with no words has none.
    """
    counts = np.diff(words.offsets)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(counts))
    n_positions = len(words.hashes) + (width - 1) * len(counts)
    padded = np.zeros(n_positions + width, np.uint64)
    padded[concat_ranges(starts, counts)] = words.hashes

    hashes = padded[:n_positions].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : n_positions + shift]
    n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return distinct_per_row(
        mix64(hashes[concat_ranges(starts, n_shingles)]), counts_to_offsets(n_shingles)
    )
