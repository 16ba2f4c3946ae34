"""Task-local search for maximal repeats in text segments, using an enhanced suffix array.

Follows Abouelhoda, Kurtz and Ohlebusch (2004): suffixes with a common prefix form an LCP interval
of the suffix array, the intervals nest as a tree, and a single stack-based scan traverses the tree
bottom-up. An interval is a maximal repeat if its suffixes are not all preceded by the same byte.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from patentloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    chunk_row_ranges,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
)
from patentloom.llm.texts import Texts

# Sentinel for a segment start or differing preceding bytes: the match cannot be extended left.
_LEFT_DIVERSE = -1
_SLAB_BYTES = 1 << 15
_SUFFIXES_PER_BATCH = 20_000


class Repeats(NamedTuple):
    """A slice of a suffix array and the maximal repeats it contains.

    The suffix at each rank starts at offset ``starts[rank]`` of segment ``pieces[rank]``. Each
    repeat is ``(start rank, end rank, length)`` and occurs at every rank in that half-open range.
    Nested intervals are listed before their parents.
    """

    pieces: np.ndarray
    starts: np.ndarray
    suffixes: list[bytes]
    intervals: list[tuple[int, int, int]]


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from size 1 to ``width`` by repeated doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def window_keys(data: np.ndarray, width: int, ngram_size: int) -> Iterator[np.ndarray]:
    """Yield the minimizer (lowest byte n-gram hash) of every sliding window of ``width`` bytes.

    Identical windows get identical keys. Keys are yielded in order, in chunks that fit the CPU cache.
    """
    multipliers = mix64(np.arange(1, 65, dtype=np.uint64) * GOLDEN_GAMMA) | 1
    for start in range(0, len(data) - width + 1, _SLAB_BYTES):
        keys = data[start : start + _SLAB_BYTES + width - 1].astype(np.uint64)
        for step, multiplier in zip(_doubling_steps(ngram_size), multipliers):
            keys = keys[:-step] * multiplier + keys[step:]
        keys *= GOLDEN_GAMMA
        for step in _doubling_steps(width - ngram_size + 1):
            keys = np.minimum(keys[:-step], keys[step:])
        yield keys


def maximal_repeats(
    segments: Texts, is_duplicated: np.ndarray, min_length: int
) -> Iterator[Repeats]:
    """Yield the repeats of at least ``min_length`` bytes that cannot be extended in their segments.

    Every segment must be at least that long. A segment flagged in ``is_duplicated`` represents
    several identical segments and is therefore itself a repeat; its first suffix is listed twice.
    """
    segment_ids, positions, prev_bytes, bucket_offsets = _candidate_suffixes(
        segments, is_duplicated, min_length
    )
    data = segments.data.tobytes()
    for start_bucket, end_bucket in chunk_row_ranges(
        bucket_offsets, _SUFFIXES_PER_BATCH
    ):
        indices = np.arange(bucket_offsets[start_bucket], bucket_offsets[end_bucket])
        bounds = zip(
            positions[indices].tolist(),
            segments.offsets[segment_ids[indices] + 1].tolist(),
        )
        suffixes = [data[start:stop] for start, stop in bounds]
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        suffixes, indices = [suffixes[index] for index in order], indices[order]
        lcp = _common_prefix_lengths(suffixes)
        intervals = left_diverse_intervals(
            lcp, prev_bytes[indices].tolist(), min_length
        )
        starts = positions[indices] - segments.offsets[segment_ids[indices]]
        yield Repeats(segment_ids[indices], starts, suffixes, intervals)


def _candidate_suffixes(
    segments: Texts, is_duplicated: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return each candidate suffix's segment, position and preceding byte, plus bucket offsets.

    Suffixes are bucketed by a hash of their first ``min_length`` bytes. A bucket is dropped if it
    has a single suffix or all its suffixes follow the same byte, since it cannot contain a maximal
    repeat. Hash collisions only add extra candidates.
    """
    counts = np.diff(segments.offsets) - min_length + 1
    segment_ids = np.append(
        offsets_to_row_indices(counts_to_offsets(counts)), np.flatnonzero(is_duplicated)
    )
    positions = np.append(
        concat_ranges(segments.offsets[:-1], counts),
        segments.offsets[:-1][is_duplicated],
    )
    prev_bytes = segments.data[positions - 1].astype(np.int16)
    prev_bytes[positions == segments.offsets[segment_ids]] = _LEFT_DIVERSE

    hashes = np.concatenate(list(window_keys(segments.data, min_length, min_length)))[
        positions
    ]
    order = np.argsort(hashes)
    bucket_starts = np.flatnonzero(run_start_mask(hashes[order]))
    sizes = np.diff(bucket_starts, append=len(order))
    min_byte, max_byte = (
        ufunc.reduceat(prev_bytes[order], bucket_starts)
        for ufunc in (np.minimum, np.maximum)
    )
    is_candidate = (sizes > 1) & ((min_byte != max_byte) | (min_byte == _LEFT_DIVERSE))
    selected = order[np.repeat(is_candidate, sizes)]
    return (
        segment_ids[selected],
        positions[selected],
        prev_bytes[selected],
        counts_to_offsets(sizes[is_candidate]),
    )


def _common_prefix_lengths(suffixes: Sequence[bytes]) -> list[int]:
    """Return the LCP length of each adjacent suffix pair, from the highest set bit of their XOR."""
    lengths = []
    for first, second in pairwise(suffixes):
        length = min(len(first), len(second))
        if not second.startswith(first):
            difference = int.from_bytes(first[:length]) ^ int.from_bytes(
                second[:length]
            )
            length -= (difference.bit_length() + 7) // 8
        lengths.append(length)
    return lengths


def left_diverse_intervals(
    lcp: Sequence[int], prev_bytes: Sequence[int], min_length: int
) -> list[tuple[int, int, int]]:
    """Scan the LCP interval tree and return ``(start rank, end rank, length)`` per maximal repeat.

    ``lcp[rank]`` is the length of the prefix shared with the next rank, and ``prev_bytes[rank]`` is
    the preceding byte. Each stack entry is an open interval,
    ``[length, start rank, byte preceding all its suffixes]``.
    """
    intervals, stack = [], [[0, 0, _LEFT_DIVERSE]]
    for rank, (prefix_len, prev_byte) in enumerate(zip([*lcp, 0], prev_bytes)):
        prefix_len = prefix_len if prefix_len >= min_length else 0
        start_rank = rank
        while prefix_len < stack[-1][0]:
            length, start_rank, interval_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_byte else _LEFT_DIVERSE
            if prev_byte == _LEFT_DIVERSE:
                intervals.append((start_rank, rank + 1, length))
        if prefix_len > stack[-1][0]:
            stack.append([prefix_len, start_rank, prev_byte])
        elif prev_byte != stack[-1][2]:
            stack[-1][2] = _LEFT_DIVERSE
    return intervals
