"""SentencePiece encoding with seeded BPE dropout, and lossless decoding."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    xxhash64,
)

from patentloom.llm.arrays import (
    binary_array,
    list_array,
    mix64,
    counts_to_offsets,
    chunk_row_ranges,
    concat_ranges,
    row_sums,
)
from patentloom.llm.documents import select_id_and_text
from patentloom.llm.merging import apply_bpe_merges
from patentloom.llm.texts import SLICE_BYTES, Texts, row_slices
from patentloom.llm.vocabulary import Vocabulary

_SPACE = ord(" ")
_STRETCH_BYTES = 2 * SLICE_BYTES
_LOOK_AHEAD = 1_024


def encode(
    docs: DataFrame, vocabulary: Vocabulary, dropout: float = 0.0, seed: int = 0
) -> DataFrame:
    """Tokenize each row into ``doc_id, token_ids, n_tokens`` and a ``lossless`` round-trip flag.

    Without ``dropout`` the ids match SentencePiece's. Otherwise each merge is skipped with that
    probability, based on a hash of the seed, document id, text position and piece. Reruns and task
    retries therefore produce the same ids, while a different seed gives a different segmentation.

    Null text gives null ids and empty text gives an empty array. SentencePiece's whitespace marker
    is encoded as raw bytes, so it also round-trips. Invalid UTF-8 is replaced with U+FFFD, the only
    case where ``lossless`` is false. Duplicate rows get identical ids; other columns are ignored.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout must lie between 0 and 1.")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in row_slices(batches):
            keys = rows["key"].to_numpy().view(np.uint64)
            ids, offsets = encode_texts(texts, keys, vocabulary, dropout)
            decoded = binary_array(*decode_ids(ids, offsets, vocabulary))
            null_mask = rows["text"].is_null()
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "token_ids": list_array(ids, offsets, null_mask),
                    "n_tokens": np.diff(offsets),
                    "lossless": pc.and_(
                        pc.equal(decoded, binary_array(*texts)), rows["valid"]
                    ),
                }
            )

    keyed_df = select_id_and_text(docs).select(
        "doc_id",
        xxhash64("doc_id", lit(seed)).alias("key"),
        make_valid_utf8("text").alias("text"),
        coalesce(is_valid_utf8("text"), lit(True)).alias("valid"),
    )
    schema = "doc_id long, token_ids array<int>, n_tokens long, lossless boolean"
    return keyed_df.mapInArrow(encode_batches, schema)


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``doc_id, token_ids`` rows into ``doc_id, text``, regardless of segmentation.

    Null ids give null text. Control ids, null elements and out-of-vocabulary ids are skipped, and
    invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            for start, end in chunk_row_ranges(counts_to_offsets(counts), SLICE_BYTES):
                rows = batch.slice(start, end - start)
                ids = rows["token_ids"].flatten().fill_null(-1).to_numpy()
                texts = binary_array(
                    *decode_ids(ids, counts_to_offsets(counts[start:end]), vocabulary)
                )
                texts = pc.if_else(rows["token_ids"].is_valid(), texts, None)
                yield pa.record_batch({"doc_id": rows["doc_id"], "text": texts})

    typed_df = tokens.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<int>")
    )
    decoded_df = typed_df.mapInArrow(decode_batches, "doc_id long, text binary")
    return decoded_df.withColumn("text", make_valid_utf8(col("text").cast("string")))


def encode_texts(
    texts: Texts, keys: np.ndarray, vocabulary: Vocabulary, dropout: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode UTF-8 texts into token ids and row offsets, using one random key per text.

    Each non-empty text is prefixed with an unmergeable separator and the model's leading space.
    """
    non_empty = np.flatnonzero(np.diff(texts.offsets))
    prefix_len = 1 + vocabulary.leading_space
    data = np.insert(
        texts.data, np.repeat(texts.offsets[non_empty], prefix_len), _SPACE
    )
    separators = texts.offsets[non_empty] + prefix_len * np.arange(len(non_empty))

    id_chunks = [np.empty(0, np.int32)]
    counts = np.zeros(len(keys), np.int64)
    for start, end in pairwise(_safe_split_points(data, vocabulary)):
        ids, chunk_counts = _encode_chunk(
            data[start:end], separators - start, keys[non_empty], vocabulary, dropout
        )
        id_chunks.append(ids)
        counts[non_empty] += chunk_counts
    return np.concatenate(id_chunks), counts_to_offsets(counts)


def _char_pieces(
    data: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece id of each character, and the characters' byte offsets."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return vocabulary.character_ids(code_points), offsets


def _safe_split_points(data: np.ndarray, vocabulary: Vocabulary) -> Iterator[int]:
    """Yield both ends and split points that no piece can span, to limit memory on long texts."""
    yield 0
    for target in range(_STRETCH_BYTES, len(data) - _LOOK_AHEAD, _STRETCH_BYTES):
        starts = target + np.flatnonzero(
            data[target : target + _LOOK_AHEAD] & 0xC0 != 0x80
        )
        can_split = vocabulary.apart(
            _char_pieces(data[starts[0] : starts[-1]], vocabulary)[0]
        )
        if can_split.any():
            yield starts[1 + can_split.argmax()]
    yield len(data)


def _encode_chunk(
    data: np.ndarray,
    separators: np.ndarray,
    keys: np.ndarray,
    vocabulary: Vocabulary,
    dropout: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's token ids and per-text token counts. Separators may lie outside the chunk."""
    symbols, char_offsets = _char_pieces(data, vocabulary)
    bounds = np.append(np.searchsorted(char_offsets[:-1], separators), len(symbols))
    separator_idx = bounds[:-1][(separators >= 0) & (separators < len(data))]
    symbols[separator_idx] = vocabulary.size
    position_keys = (
        np.repeat(keys.view(np.int64) - separators, np.diff(bounds)) + char_offsets[:-1]
    )
    pieces = apply_bpe_merges(
        symbols, mix64(position_keys.view(np.uint64)), vocabulary, dropout
    )
    pieces[separator_idx] = -1

    starts = np.flatnonzero(pieces >= 0)
    pieces = pieces[starts]
    oov_idx = np.flatnonzero(pieces == vocabulary.size)
    oov_offsets = char_offsets[starts[oov_idx]]
    id_counts = np.ones(len(pieces), np.int64)
    id_counts[oov_idx] = char_offsets[starts[oov_idx] + 1] - oov_offsets
    ids = np.repeat(pieces, id_counts)
    ids[ids == vocabulary.size] = vocabulary.byte_ids[
        data[concat_ranges(oov_offsets, id_counts[oov_idx])]
    ]
    return ids, row_sums(id_counts, np.searchsorted(starts, bounds))


def decode_ids(ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> Texts:
    """Decode rows of token ids into bytes, stripping the model's leading space."""
    ids = np.minimum(ids.view(np.uint32), vocabulary.size)
    lengths = np.diff(vocabulary.offsets)[ids]
    data = vocabulary.spellings[concat_ranges(vocabulary.offsets[ids], lengths)]
    offsets = counts_to_offsets(row_sums(lengths, offsets))
    if not vocabulary.leading_space:
        return Texts(data, offsets)
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    leading_spaces = text_starts[data[text_starts] == _SPACE]
    return Texts(
        np.delete(data, leading_spaces),
        offsets - np.searchsorted(leading_spaces, offsets),
    )
