"""Task-local byte-pair encoding (BPE) merges with BPE-dropout (Provilkov et al., 2020).

Every adjacent symbol pair that forms a token enters a priority queue, ordered by token rank and
then by position. When a pair is popped, a hash of its position key and token id decides whether it
is merged or skipped. A skipped pair stays unmerged, but either symbol may still join another merge.

A token cannot span two characters that are never adjacent in the vocabulary, so text splits into
short *segments*, roughly words, that can be merged independently. Segments of similar length are
vectorized together, one merge per step; the rare long segment uses its own heap. Both paths give
the same result.
"""

import heapq

import numpy as np

from patentloom.llm.arrays import GOLDEN_GAMMA
from patentloom.llm.vocabulary import Vocabulary

# Segments of up to 2**_PLACE_BITS characters use the vectorized path.
_PLACE_BITS = 7


def apply_bpe_merges(
    symbols: np.ndarray, keys: np.ndarray, vocabulary: Vocabulary, dropout: float
) -> np.ndarray:
    """Return the id of the token starting at each character, or -1 inside a token.

    ``symbols`` holds each character's initial token id and ``keys`` a random 64-bit value per
    position.
    """
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = vocabulary.apart(symbols)
    bounds = np.flatnonzero(is_boundary)
    starts, lengths = bounds[:-1], np.diff(bounds)
    limit = round(dropout * 2**32)

    tokens = symbols.copy()
    length_buckets = np.frexp(lengths - 1)[1]
    for bucket in range(1, _PLACE_BITS + 1):
        segments = np.flatnonzero(length_buckets == bucket)
        if len(segments):
            _merge_vectorized(
                tokens, starts[segments], lengths[segments], keys, vocabulary, limit
            )
    long_segments = np.flatnonzero(length_buckets > _PLACE_BITS)
    if len(long_segments):
        entries = vocabulary.merges.entries
        merges = dict(zip((entries >> 20).tolist(), (entries % (1 << 20)).tolist()))
        for segment in (
            slice(bounds[index], bounds[index + 1]) for index in long_segments
        ):
            tokens[segment] = _merge_single_unit(
                tokens[segment], keys[segment], merges, vocabulary.ranks, limit
            )
    return tokens


def _merge_vectorized(
    tokens: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    keys: np.ndarray,
    vocabulary: Vocabulary,
    limit: int,
) -> None:
    """Merge short segments of ``tokens`` in place, one per column between two padding rows."""
    num_segments = len(starts)
    max_length = int(lengths.max())
    pad_id = vocabulary.size
    positions = np.arange(max_length, dtype=np.int32)[:, None]
    valid_mask = positions < lengths
    source_indices = (starts + positions)[valid_mask]
    grid = np.full((max_length + 2, num_segments), pad_id, np.int32)
    grid[1:-1][valid_mask] = tokens[source_indices]

    candidates = np.full_like(grid, pad_id)
    candidates[1:-2] = vocabulary.merges.get(grid[1:-2], grid[2:-1])
    priorities = vocabulary.ranks << _PLACE_BITS
    queue = priorities[candidates]
    no_merge = priorities[pad_id]
    queue[1:-1] |= positions
    flat_grid = grid.ravel()
    flat_candidates = candidates.ravel()
    flat_queue = queue.ravel()
    next_cell = np.arange(num_segments, grid.size + num_segments)
    prev_cell = next_cell - 2 * num_segments

    while True:
        best = queue[1:-2].min(axis=0)
        active = np.flatnonzero(best < no_merge)
        if not len(active):
            break
        position = (best[active] & ((1 << _PLACE_BITS) - 1)).astype(np.int64)
        cell = (position + 1) * num_segments + active
        token = flat_candidates[cell]
        flat_queue[cell] = no_merge
        if limit:
            hashes = (
                keys[starts[active] + position] ^ token.astype(np.uint64)
            ) * GOLDEN_GAMMA
            accepted = np.flatnonzero(
                (hashes ^ hashes >> 32) * GOLDEN_GAMMA >> 32 >= limit
            )
            cell = cell[accepted]
            token = token[accepted]
            position = position[accepted]

        removed = next_cell[cell]
        left, right = prev_cell[cell], next_cell[removed]
        flat_grid[cell], flat_grid[removed], flat_queue[removed] = token, -1, no_merge
        next_cell[cell], prev_cell[right] = right, cell
        flat_candidates[cell] = candidate = vocabulary.merges.get(
            token, flat_grid[right]
        )
        flat_queue[cell] = priorities[candidate] | position
        flat_candidates[left] = candidate = vocabulary.merges.get(
            flat_grid[left], token
        )
        flat_queue[left] = priorities[candidate] | (left // num_segments - 1)
    tokens[source_indices] = grid[1:-1][valid_mask]


def _merge_single_unit(
    segment: np.ndarray,
    keys: np.ndarray,
    merges: dict[int, int],
    ranks: np.ndarray,
    limit: int,
) -> list[int]:
    """Merge one segment of any length. A heap entry is stale if either symbol has changed."""
    symbols = segment.tolist()
    length = len(segment)
    gamma = int(GOLDEN_GAMMA)
    next_index = list(range(1, length + 1))
    prev_index = list(range(-1, length))
    heap: list[tuple[int, ...]] = []

    def push_candidate(left: int, right: int) -> None:
        if left >= 0 and right < length:
            pair = symbols[left] << 20 | symbols[right]
            if pair in merges:
                heapq.heappush(heap, (int(ranks[merges[pair]]), left, right, pair))

    for position in range(length - 1):
        push_candidate(position, position + 1)
    while heap:
        _, left, right, pair = heapq.heappop(heap)
        if symbols[left] << 20 | symbols[right] != pair:
            continue
        hash_value = (int(keys[left]) ^ merges[pair]) * gamma % 2**64
        if (hash_value ^ hash_value >> 32) * gamma % 2**64 >> 32 < limit:
            continue
        symbols[left], symbols[right] = merges[pair], -1
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        push_candidate(prev_index[left], left)
        push_candidate(left, next_index[left])
    return symbols
