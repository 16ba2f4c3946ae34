"""A SentencePiece BPE vocabulary stored as NumPy arrays for vectorized lookups."""

import os
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import sentencepiece

from patentloom.llm.arrays import GOLDEN_GAMMA, mix64, counts_to_offsets

# SentencePiece's whitespace marker.
_SPACE_MARK = "\u2581"
# This text only survives an encode/decode round trip if the model neither normalizes nor trims.
_ROUND_TRIP_PROBE = " \ufb01  A\te\u0301\U0010ffff "

_MAX_EVICTIONS = 100


class PairTable(NamedTuple):
    """A cuckoo hash table mapping symbol pairs to symbols. All symbol ids must be below 2^20."""

    entries: np.ndarray
    multipliers: np.ndarray
    absent: int

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the value of each pair, returning ``absent`` for pairs not in the table."""
        keys = left.astype(np.int64) << 20 | right
        values = self.absent
        for multiplier in self.multipliers:
            entries = self.entries[_hash_slots(keys, multiplier, len(self.entries))]
            values = np.minimum(values, entries ^ (keys << 20))
        return values


def _hash_slots(keys: np.ndarray, multiplier: np.uint64, size: int) -> np.ndarray:
    return (keys.view(np.uint64) * multiplier >> (65 - size.bit_length())).view(
        np.int64
    )


def _build_pair_table(values: Mapping[tuple[int, int], int], absent: int) -> PairTable:
    """Build a cuckoo hash table, evicting the existing entry to its alternate slot on collision."""
    keys = np.array([left << 20 | right for left, right in values], np.int64)
    entries = np.append(keys << 20 | np.fromiter(values.values(), np.int64), 1 << 62)
    size, multipliers = 2 << len(keys).bit_length(), np.array([1, 2], np.uint64)
    while True:
        multipliers = mix64(multipliers + GOLDEN_GAMMA) | 1
        first, second = (
            _hash_slots(keys, multiplier, size).tolist() for multiplier in multipliers
        )
        slots = [-1] * size
        for entry, slot in enumerate(first):
            for _ in range(_MAX_EVICTIONS):
                slots[slot], entry = entry, slots[slot]
                if entry < 0:
                    break
                slot = first[entry] + second[entry] - slot
        if size - slots.count(-1) == len(keys):
            return PairTable(entries[slots], multipliers, absent)
        size *= 2


class Vocabulary(NamedTuple):
    """BPE lookup tables keyed by piece id, with ``size`` as the sentinel id for a missing piece.

    ``ranks`` holds the merge priority (lowest merges first). ``merges`` maps a pair of pieces to
    the merged piece, and ``neighbours`` holds the character pairs that are adjacent in some piece.
    ``spellings`` is the concatenated bytes of all pieces, indexed by ``offsets``.
    """

    size: int
    characters: np.ndarray
    byte_ids: np.ndarray
    ranks: np.ndarray
    merges: PairTable
    neighbours: PairTable
    spellings: np.ndarray
    offsets: np.ndarray
    leading_space: bool

    def character_ids(self, code_points: np.ndarray) -> np.ndarray:
        """Map each code point to the id of its single-character piece."""
        return self.characters.take(code_points, mode="clip")

    def apart(self, char_ids: np.ndarray) -> np.ndarray:
        """Return a mask that is true for each adjacent character pair that no piece contains."""
        return self.neighbours.get(char_ids[:-1], char_ids[1:]) == self.size


def default_model_path() -> str:
    """Return the path of the 32k byte-fallback model in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Pass the path of a SentencePiece model, or set TOKENIZER_DIR."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a byte-fallback BPE model, rejecting one that cannot round-trip text losslessly."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=model_path or default_model_path()
    )
    size = model.get_piece_size()
    if (
        model.decode(model.encode(_ROUND_TRIP_PROBE)) != _ROUND_TRIP_PROBE
        or size >= 1 << 20
    ):
        raise ValueError(
            "The model must have byte fallback, no normalisation and under 2^20 ids."
        )

    ids = {}
    piece_bytes = [b""] * size
    byte_ids = np.zeros(256, np.int32)
    for index, piece in enumerate(model.id_to_piece(list(range(size)))):
        if model.is_byte(index):
            piece_bytes[index] = bytes.fromhex(
                piece.removeprefix("<0x").removesuffix(">")
            )
            byte_ids[piece_bytes[index][0]] = index
        elif not (
            model.is_control(index) or model.is_unknown(index) or model.is_unused(index)
        ):
            piece = piece.replace(_SPACE_MARK, " ")
            ids[piece], piece_bytes[index] = index, piece.encode()

    single_char_ids = {
        ord(piece): index for piece, index in ids.items() if len(piece) == 1
    }
    characters = np.full(max(single_char_ids) + 2, size, np.int32)
    characters[list(single_char_ids)] = list(single_char_ids.values())

    merges, adjacent_pairs = {}, set()
    for piece, index in ids.items():
        for split in range(1, len(piece)):
            if piece[:split] in ids and piece[split:] in ids:
                merges[ids[piece[:split]], ids[piece[split:]]] = index
                adjacent_pairs.add(
                    (ids.get(piece[split - 1], size), ids.get(piece[split], size))
                )

    scores = np.array([*model.get_score(list(range(size))), -np.inf])
    return Vocabulary(
        size,
        characters,
        byte_ids,
        np.unique(-scores, return_inverse=True)[1].astype(np.int32),
        _build_pair_table(merges, size),
        _build_pair_table(
            {pair: 0 for pair in adjacent_pairs if size not in pair}, size
        ),
        np.frombuffer(b"".join(piece_bytes), np.uint8),
        counts_to_offsets(np.array([*map(len, piece_bytes), 0])),
        model.encode("x", out_type=str)[0].startswith(_SPACE_MARK),
    )
