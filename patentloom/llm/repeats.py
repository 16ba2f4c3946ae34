"""Exact substring deduplication: find and remove long repeats with distributed suffix arrays.

The corpus's suffix array is too large for one task, so it is built in partitions. Each window of
``min_length`` bytes gets a content-defined key, which adjacent windows usually share. This splits
the texts into overlapping *pieces*, such that identical windows lie in pieces with the same key.
Pieces with a unique key are dropped unless they may repeat internally, identical pieces are
deduplicated, and the rest are partitioned by key and searched with
:mod:`patentloom.llm.suffix_array`. The pieces of a hot key are split again with more selective keys.

Texts are UTF-8 bytes, and a repeat never crosses a document boundary. Null text is treated as
empty, and text shorter than ``min_length`` has no repeats. Null and duplicate ids are handled by
:func:`deduplicate_by_id`, so a row delivered twice does not count as a repeat of itself. Empty
input gives an empty result.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from patentloom.llm.arrays import binary_array, concat_ranges, run_start_mask
from patentloom.llm.documents import join_details, select_id_and_text, deduplicate_by_id
from patentloom.llm.extension import (
    slice_bytes,
    merge_intervals,
    extend_to_maximal_groups,
)
from patentloom.llm.suffix_array import Repeats, maximal_repeats, window_keys
from patentloom.llm.texts import Texts, row_slices, text_slices, to_texts, words_of
from patentloom.operators.joins import size_aware_join, skew_join
from patentloom.scratch import materialize_compacted, materialize, release_materialized

MIN_LENGTH = 400
MIN_WORDS = 51

# Keys with more distinct pieces than this are split before they are shuffled to a single task.
HOT_KEY_THRESHOLD = 1_024

_WINDOWS_PER_PIECE = 512
_REFINEMENT_FACTOR = 8
_PROBE_BYTES = 32
_HASH_BYTES = 8


class _ReportSpec(NamedTuple):
    """Search output spec: integer ``columns`` and a ``rows`` function that yields their arrays."""

    columns: tuple[str, ...]
    rows: Callable[[Texts, Iterator[Repeats]], Iterator[tuple[np.ndarray, ...]]]


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return all occurrences of maximal repeats as ``doc_id, start, length, group_id``.

    ``start`` is a zero-based byte offset. No group can be extended at either end, and together they
    cover every repeated byte. A long repeat may be omitted if each of its pieces belongs to a group
    with more occurrences, and occurrences in a long periodic run are counted per piece.
    """
    report_spec = _ReportSpec(("start", "length", "group_id"), _all_occurrences)
    docs = deduplicate_by_id(select_id_and_text(docs))
    return extend_to_maximal_groups(
        _search_documents(docs, min_length, hot_key_threshold, report_spec), docs
    )


def extract_repeat_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return each document's ``n_bytes``, repeated ``spans`` and remaining bytes (``kept``).

    A byte is covered if it lies in a window of ``min_length`` bytes that also occurs elsewhere, in
    any document. Spans are the maximal covered runs, as ``start, end`` in ascending order.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    texts = docs.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("data")
    )
    return join_details(
        texts, _find_spans(docs, min_length, hot_key_threshold), docs.count()
    ).select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        _bytes_outside_spans(whole_characters=False).alias("kept"),
    )


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by :func:`extract_repeat_spans` from each document's ``text``.

    A character split by a span boundary is removed too, and fully covered documents are dropped.
    Other documents and all other columns, whatever their names, are unchanged.
    """
    docs = deduplicate_by_id(docs)
    row_struct = struct("*").withField("text", lit("")).alias("row")
    packed_docs = docs.select(
        "doc_id", col("text").cast("binary").alias("data"), row_struct
    )
    is_fully_covered = exists(
        "spans", lambda span: span["end"] - span["start"] == F.length("data")
    )
    cleaned_text = _bytes_outside_spans(whole_characters=True).cast("string")
    return (
        join_details(
            packed_docs,
            _find_spans(select_id_and_text(docs), min_length, HOT_KEY_THRESHOLD),
            docs.count(),
        )
        .filter(isnull("spans") | ~is_fully_covered)
        .select(col("row").withField("text", cleaned_text).alias("row"))
        .select("row.*")
    )


def find_repeated_word_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id, spans`` for documents with repeats of at least ``min_words`` words.

    Spans are as in :func:`extract_repeat_spans`, but use word offsets and have no minimum byte
    length. Words are split on ASCII whitespace and compared ignoring ASCII case. The search runs on
    fixed-width word hashes.
    """

    @arrow_udf("binary")
    def hash_words(texts: pa.Array) -> pa.Array:
        word_batches = map(words_of, text_slices(texts))
        hashes = (binary_array(words.hashes, words.offsets) for words in word_batches)
        return pa.concat_arrays([pa.array([], pa.binary()), *hashes])

    def to_word_span(span: Column) -> Column:
        """Round inward to word offsets, as bytes of the adjacent hashes can match by chance."""
        start = ceil(span["start"] / _HASH_BYTES)
        end = floor(span["end"] / _HASH_BYTES)
        return struct(start.alias("start"), end.alias("end"))

    hashed_docs = deduplicate_by_id(select_id_and_text(docs)).withColumn(
        "text", hash_words("text")
    )
    spans = _find_spans(hashed_docs, min_words * _HASH_BYTES, hot_key_threshold)
    return spans.withColumn("spans", transform("spans", to_word_span))


def _bytes_outside_spans(whole_characters: bool) -> Column:
    """Concatenate the bytes of ``data`` before, between and after its ``spans``."""
    data, spans = col("data"), col("spans")

    def align_offset(offset: Column, direction: int) -> Column:
        """Move to the nearest UTF-8 character boundary in ``direction`` if ``whole_characters``."""
        candidates = [
            offset + direction * step for step in range(4 if whole_characters else 0)
        ]
        continuation_flags = (
            slice_bytes(data, pos, pos + 1).between(b"\x80", b"\xbf")
            for pos in candidates
        )
        return coalesce(
            *(
                when(~is_continuation, pos)
                for is_continuation, pos in zip(continuation_flags, candidates)
            ),
            offset,
        )

    def slice_gap(start: Column, end: Column) -> Column:
        return slice_bytes(data, align_offset(start, 1), align_offset(end, -1)).cast(
            "string"
        )

    gap_starts = array_prepend(spans["end"], lit(0).cast("long"))
    gap_ends = array_append(spans["start"], F.length(data).cast("long"))
    return coalesce(
        array_join(zip_with(gap_starts, gap_ends, slice_gap), "").cast("binary"), data
    )


def _find_spans(docs: DataFrame, min_length: int, hot_key_threshold: int) -> DataFrame:
    """Return ``doc_id, spans`` for documents with at least one repeated span."""
    runs = _search_documents(
        docs,
        min_length,
        hot_key_threshold,
        _ReportSpec(("start", "length"), _covered_runs),
    )
    spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    return merge_intervals(runs, "doc_id").groupBy("doc_id").agg(spans)


def _search_documents(
    docs: DataFrame, min_length: int, hot_key_threshold: int, report_spec: _ReportSpec
) -> DataFrame:
    if min_length < 1:
        raise ValueError("A repeat must be at least one byte long.")
    texts = docs.select(
        "doc_id", col("text").cast("binary"), lit(False).alias("copied")
    )
    return _search_repeats(
        texts, min_length, min_length - min_length // 4, hot_key_threshold, report_spec
    )


def _search_repeats(
    texts: DataFrame,
    min_length: int,
    num_ngrams: int,
    hot_key_threshold: int,
    report_spec: _ReportSpec,
) -> DataFrame:
    """Find repeats in ``doc_id, text, copied`` rows, keying each window by its minimizer.

    The minimizer is the smallest of the window's ``num_ngrams`` n-gram hashes. Fewer n-grams give
    shorter pieces and more selective keys. With one, the key is a hash of the whole window.
    """
    all_occurrences = materialize(
        _split_into_pieces(texts, min_length, min_length - num_ngrams + 1)
    )
    has_duplicates = (count("*") > 1) | bool_or("copied")
    may_repeat = (has_duplicates | bool_or("periodic")).alias("repeats")
    candidate_keys = (
        all_occurrences.groupBy("key").agg(may_repeat).filter("repeats").select("key")
    )
    occurrences = materialize_compacted(
        skew_join(all_occurrences, candidate_keys, "key", "left_semi"),
        all_occurrences.count(),
    )
    release_materialized(all_occurrences)

    # Sorting makes piece ids deterministic, so a retried task assigns the same ones.
    num_occurrences = occurrences.count()
    pieces = materialize_compacted(
        occurrences.groupBy("key", "digest", "length")
        .agg(
            has_duplicates.alias("copied"),
            F.min(struct("doc_id", "start")).alias("place"),
        )
        .sortWithinPartitions("key", "digest", "length")
        .withColumn("piece", monotonically_increasing_id()),
        num_occurrences,
    )
    key_counts = pieces.groupBy("key").count()
    hot_keys = materialize_compacted(
        key_counts.filter(col("count") > hot_key_threshold).select("key"),
        num_occurrences // hot_key_threshold,
    )
    num_hot_keys = hot_keys.count()

    piece_texts = _with_piece_bytes(pieces, texts)
    if num_hot_keys and num_ngrams > 1:
        piece_texts = materialize(piece_texts)
        cold_pieces = size_aware_join(
            piece_texts, hot_keys, num_hot_keys, "key", "left_anti"
        )
        hot_pieces = size_aware_join(
            piece_texts, hot_keys, num_hot_keys, "key", "left_semi"
        )
        hot_pieces = hot_pieces.select(col("piece").alias("doc_id"), "text", "copied")
        hot_matches = _search_repeats(
            hot_pieces,
            min_length,
            max(num_ngrams // _REFINEMENT_FACTOR, 1),
            hot_key_threshold,
            report_spec,
        )
        matches = _scan_pieces(cold_pieces, min_length, report_spec).union(hot_matches)
    else:
        matches = _scan_pieces(piece_texts, min_length, report_spec)

    piece_locations = skew_join(
        occurrences, pieces.select("key", "digest", "piece"), ["key", "digest"]
    )
    piece_locations = piece_locations.select(
        "piece", "doc_id", col("start").alias("piece_start")
    )
    return (
        skew_join(piece_locations, matches, "piece")
        .withColumn("start", col("piece_start") + col("start"))
        .select("doc_id", *report_spec.columns)
    )


def _split_into_pieces(texts: DataFrame, min_length: int, ngram_size: int) -> DataFrame:
    """Return each piece's location, key, content digest and whether it may repeat internally.

    Unless a piece is very long, the first bytes of its last window lie in all its windows. So if
    two of its windows are equal, those bytes occur again later in the piece.
    """
    probe_length = min(ngram_size, _PROBE_BYTES)

    def may_be_periodic(piece: bytes) -> bool:
        last_start = len(piece) - min_length
        return (
            last_start + probe_length > min_length
            or piece.find(piece[last_start : last_start + probe_length], last_start + 1)
            > 0
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in row_slices(batches):
            if len(batch_texts.data) < min_length:
                continue
            row_indices, starts, ends, keys = _piece_bounds(
                batch_texts, min_length, ngram_size
            )
            data, bounds = batch_texts.data.tobytes(), zip(
                starts.tolist(), ends.tolist()
            )
            pieces = [data[start:end] for start, end in bounds]
            digests = np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "copied": batch["copied"].take(row_indices),
                    "start": starts - batch_texts.offsets[row_indices],
                    "length": ends - starts,
                    "key": keys.view(np.int64),
                    "digest": digests.view(np.int64),
                    "periodic": np.fromiter(map(may_be_periodic, pieces), bool),
                }
            )

    location_schema = "doc_id long, copied boolean, start long, length long"
    return texts.mapInArrow(
        split_batches, f"{location_schema}, key long, digest long, periodic boolean"
    )


def _piece_bounds(
    texts: Texts, min_length: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start, end and key of each run of same-key windows within a text."""
    run_starts, keys, offset = [], [], 0
    for block_keys in window_keys(texts.data, min_length, ngram_size):
        block_run_starts = np.flatnonzero(run_start_mask(block_keys))
        run_starts.append(block_run_starts + offset)
        keys.append(block_keys[block_run_starts])
        offset += len(block_keys)
    run_starts = np.concatenate(run_starts)
    keys = np.concatenate(keys)

    past_last_window = np.maximum(
        texts.offsets[1:] - min_length + 1, texts.offsets[:-1]
    )
    bounds = np.unique(
        np.concatenate(
            [run_starts[run_start_mask(keys)], texts.offsets, past_last_window]
        )
    )
    row_indices = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
    has_window = bounds[:-1] < past_last_window[row_indices]
    piece_counts = np.where(has_window, -(-np.diff(bounds) // _WINDOWS_PER_PIECE), 0)
    starts = np.repeat(bounds[:-1], piece_counts) + _WINDOWS_PER_PIECE * concat_ranges(
        0, piece_counts
    )
    ends = (
        np.minimum(starts + _WINDOWS_PER_PIECE, np.repeat(bounds[1:], piece_counts))
        + min_length
        - 1
    )
    return (
        np.repeat(row_indices, piece_counts),
        starts,
        ends,
        keys[np.searchsorted(run_starts, starts, "right") - 1],
    )


def _with_piece_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``piece, key, copied, text``, reading each piece's bytes from one occurrence."""
    pieces_by_doc = pieces.groupBy(col("place.doc_id").alias("doc_id")).agg(
        collect_list(struct("piece", "key", "copied", "place.start", "length")).alias(
            "wanted"
        )
    )

    def attach_text(piece: Column) -> Column:
        text = slice_bytes(
            col("text"), piece["start"], piece["start"] + piece["length"]
        )
        fields = (piece[name].alias(name) for name in ("piece", "key", "copied"))
        return struct(*fields, text.alias("text"))

    source_docs = join_details(texts, pieces_by_doc, pieces.count()).filter(
        isnotnull("wanted")
    )
    return source_docs.select(inline(transform("wanted", attach_text)))


def _scan_pieces(
    pieces: DataFrame, min_length: int, report_spec: _ReportSpec
) -> DataFrame:
    """Repartition pieces by key and report their maximal repeats."""
    column_names = ["piece", *report_spec.columns]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_key(batches):
            texts = to_texts(table["text"])
            piece_ids = table["piece"].to_numpy()
            repeats = maximal_repeats(texts, table["copied"].to_numpy(), min_length)
            for piece_indices, *columns in report_spec.rows(texts, repeats):
                yield pa.record_batch(
                    [piece_ids[piece_indices], *columns], names=column_names
                )

    partitioned_pieces = pieces.repartition("key").sortWithinPartitions("key")
    return partitioned_pieces.mapInArrow(
        scan_partition, ", ".join(f"{name} long" for name in column_names)
    )


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` into small tables, keeping each key in a single table."""
    buffered: list[pa.RecordBatch] = []
    for batch, _ in row_slices(batches):
        keys = batch["key"].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_key_start)])
            buffered = []
        elif buffered and buffered[-1]["key"][0].as_py() != keys[0]:
            yield pa.Table.from_batches(buffered)
            buffered = []
        buffered.append(batch.slice(last_key_start))
    if buffered:
        yield pa.Table.from_batches(buffered)


def _all_occurrences(
    _: Texts, parts: Iterator[Repeats]
) -> Iterator[tuple[np.ndarray, ...]]:
    for repeats in parts:
        if not repeats.intervals:
            continue
        substrings = (
            repeats.suffixes[first][:length] for first, _, length in repeats.intervals
        )
        group_ids = np.array(
            list(map(xxhash.xxh3_64_intdigest, substrings)), np.uint64
        ).view(np.int64)
        first, end, length = np.array(repeats.intervals).T
        ranks = concat_ranges(first, end - first)
        group_indices = np.repeat(np.arange(len(group_ids)), end - first)
        occurrences = np.stack(
            [
                repeats.pieces[ranks],
                repeats.starts[ranks],
                length[group_indices],
                group_ids[group_indices],
            ]
        )
        yield tuple(np.ascontiguousarray(np.unique(occurrences, axis=1)))


def _covered_runs(
    pieces: Texts, parts: Iterator[Repeats]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Merge the occurrences in each piece into runs, using the longest repeat at each offset."""
    max_lengths = np.zeros(len(pieces.data), np.int64)
    for repeats in parts:
        lengths_by_rank = np.zeros(len(repeats.starts), np.int64)
        for first, end, length in reversed(repeats.intervals):
            lengths_by_rank[first:end] = length
        max_lengths[pieces.offsets[repeats.pieces] + repeats.starts] = lengths_by_rank

    starts = np.flatnonzero(max_lengths)
    piece_indices = np.searchsorted(pieces.offsets, starts, "right") - 1
    max_ends = np.maximum.accumulate(starts + max_lengths[starts])
    is_run_start = run_start_mask(piece_indices)
    is_run_start[1:] |= starts[1:] > max_ends[:-1]
    starts = starts[is_run_start]
    piece_indices = piece_indices[is_run_start]
    ends = max_ends[np.roll(is_run_start, -1)]
    yield piece_indices, starts - pieces.offsets[piece_indices], ends - starts
