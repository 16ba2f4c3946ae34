"""Benchmark contamination detection using MinHash containment search.

A benchmark item is much smaller than a document that quotes it, so Jaccard similarity is not a
useful measure. This module uses containment instead: the fraction of the item's shingles that occur
in the document. An item's lowest hashes (its bottom-k sketch) are a random sample of its shingles,
so the number of sketch hits estimates containment regardless of document length.

Items are partitioned by size. Each partition uses the shortest sketch whose false negative
probability is at most ``miss_rate``, and document shingles above the partition's maximum hash skip
the lookup. Every candidate is then verified against its full shingle set.

An item with fewer words than the shingle width becomes a single shorter shingle. These items are
partitioned by word count, and each such partition is probed with document shingles of that width.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, octet_length, pmod, xxhash64

from patentloom.llm.arrays import find, counts_to_offsets, concat_ranges, row_sums
from patentloom.llm.documents import select_id_and_text, score_column
from patentloom.llm.texts import (
    SPLIT_AT_PUNCTUATION,
    Texts,
    Words,
    row_slices,
    shingle_sets,
    to_texts,
    words_of,
)
from patentloom.scratch import materialize, create_scratch_dir

# Limit on the amount of benchmark text that is indexed and broadcast at once.
INDEX_BYTES = 16 << 20

# Number of an item's sketch hashes a document must contain for the pair to become a candidate.
_MIN_SKETCH_HITS = 2

_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\P{P}]|[^\x00-\x7f\P{Z}]|[\x{85}\x{200b}]"

# These scripts do not separate words with spaces, so each character is tokenized as a word.
_UNSPACED_SCRIPTS = (
    "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tibetan "
    "Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Javanese Balinese Buginese Batak"
).split()
_UNSPACED_CHARACTER = "[%s]" % "".join(
    rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS
)

_MATCH_SCHEMA = "doc_id long, item_id long, shared long, item_shingles long"


class _SketchPartition(NamedTuple):
    """Sketches of similarly sized items, stored as sorted ``hashes`` and parallel ``items``."""

    hashes: np.ndarray
    items: np.ndarray
    hits: int
    least_overlap: int
    shingle_words: int


class _BenchmarkIndex(NamedTuple):
    """Benchmark items with their shingle sets, minimum overlaps (``needs``) and sketches."""

    item_ids: pa.Array
    shingles: np.ndarray
    offsets: np.ndarray
    needs: np.ndarray
    partitions: list[_SketchPartition]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    miss_rate: float = 1e-9,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Match each document row to the benchmark items (``item_id, text``) that it contains.

    Returns ``doc_id, item_id, shared, item_shingles, containment``, where containment is exact and
    at least ``threshold``. Matching ignores punctuation, whitespace and ASCII letter case. In
    scripts written without spaces, such as Chinese, Japanese and Thai, each character is a word.

    Null texts and texts without words never match. An item shorter than ``shingle_words`` matches
    every document that contains its words consecutively, however common they are. Duplicate
    document rows produce duplicate results, benchmark items are deduplicated, null ids are passed
    through, and other columns are ignored. A benchmark larger than ``index_bytes`` is searched in
    blocks, each requiring one scan of the documents and no shuffle.
    """
    spark = docs.sparkSession
    scratch_dir = create_scratch_dir(spark, "contamination")
    for index in _build_indexes(
        benchmark, threshold, shingle_words, miss_rate, index_bytes
    ):
        _search_index(select_id_and_text(docs), index).write.parquet(
            scratch_dir, "append"
        )
    matches = spark.read.schema(_MATCH_SCHEMA).parquet(scratch_dir)
    return matches.withColumn("containment", col("shared") / col("item_shingles"))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    miss_rate: float = 1e-9,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would match, preserving all columns."""
    indexes = _build_indexes(
        benchmark, threshold, shingle_words, miss_rate, index_bytes
    )
    for block_id, index in enumerate(indexes):
        docs = _drop_contaminated(materialize(docs) if block_id else docs, index)
    return docs


def _search_index(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in row_slices(batches):
            for row, items, overlaps in _find_matches(index, texts):
                yield pa.record_batch(
                    {
                        "doc_id": pa.repeat(rows["doc_id"][row], len(items)),
                        "item_id": index.item_ids.take(items),
                        "shared": overlaps,
                        "item_shingles": index.offsets[items + 1]
                        - index.offsets[items],
                    }
                )

    return docs.mapInArrow(search_batches, _MATCH_SCHEMA)


def _drop_contaminated(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    def flag_contaminated(texts: Texts) -> np.ndarray:
        flags = np.zeros(len(texts.offsets) - 1)
        flags[[row for row, _, _ in _find_matches(index, texts)]] = 1
        return flags

    return docs.filter(score_column(flag_contaminated) == 0)


def _build_indexes(
    benchmark: DataFrame,
    threshold: float,
    width: int,
    miss_rate: float,
    index_bytes: int,
) -> Iterator[_BenchmarkIndex]:
    """Measure the benchmark's size, hash-partition it into blocks and yield an index per block."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    min_containment = Fraction(threshold).limit_denominator(10_000)
    items = benchmark.select(col("item_id").cast("long"), col("text").cast("string"))
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    num_blocks = math.ceil(total_bytes / index_bytes)
    for block_id in range(num_blocks):
        in_block = pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        table = items.filter(in_block & isnotnull("text")).distinct().toArrow()
        shingles, offsets, widths = _item_shingle_sets(
            _tokenize(to_texts(table["text"])), width
        )
        min_overlaps = -(
            -np.diff(offsets) * min_containment.numerator // min_containment.denominator
        )
        partitions = list(
            _build_sketch_partitions(shingles, offsets, widths, min_overlaps, miss_rate)
        )
        yield _BenchmarkIndex(
            table["item_id"].combine_chunks(),
            shingles,
            offsets,
            min_overlaps,
            partitions,
        )


def _tokenize(texts: Texts) -> Words:
    if texts.data.max(initial=0) > 0x7F:
        buffers = [None, pa.py_buffer(texts.offsets), pa.py_buffer(texts.data)]
        column = pa.Array.from_buffers(
            pa.large_string(), len(texts.offsets) - 1, buffers
        )
        column = pc.replace_substring_regex(column, _NON_ASCII_SEPARATOR, " ")
        texts = to_texts(
            pc.replace_substring_regex(column, _UNSPACED_CHARACTER, r" \0 ")
        )
    return words_of(texts, SPLIT_AT_PUNCTUATION)


def _item_shingle_sets(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the items' shingle sets, their offsets and each item's shingle width in words."""
    shingles, offsets = shingle_sets(words, width)
    widths = np.minimum(np.diff(words.offsets), width)
    for short_width in np.setdiff1d(widths, [0, width]).tolist():
        items = np.flatnonzero(widths == short_width)
        short_shingles, short_offsets = shingle_sets(words, short_width)
        shingles[offsets[items]] = short_shingles[short_offsets[items]]
    return shingles, offsets, widths


def _build_sketch_partitions(
    shingles: np.ndarray,
    offsets: np.ndarray,
    widths: np.ndarray,
    min_overlaps: np.ndarray,
    miss_rate: float,
) -> Iterator[_SketchPartition]:
    """Yield partitions ordered by shingle width. Item sizes within each differ by less than 2x."""
    sizes = np.diff(offsets)
    size_buckets = np.frexp(sizes)[1]
    for width, bucket in sorted(
        set(zip(widths[sizes > 0].tolist(), size_buckets[sizes > 0].tolist()))
    ):
        items = np.flatnonzero((widths == width) & (size_buckets == bucket))
        min_overlap = int(min_overlaps[items].min())
        min_hits = min(_MIN_SKETCH_HITS, min_overlap)
        size_overlap_pairs = set(
            zip(sizes[items].tolist(), min_overlaps[items].tolist())
        )
        length = max(
            sketch_length(size, overlap, min_hits, miss_rate)
            for size, overlap in size_overlap_pairs
        )
        lengths = np.minimum(sizes[items], length)
        hashes = shingles[concat_ranges(offsets[items], lengths)]
        order = np.argsort(hashes)
        item_indices = np.repeat(items, lengths)
        yield _SketchPartition(
            hashes[order], item_indices[order], min_hits, min_overlap, width
        )


def sketch_length(size: int, overlap: int, min_hits: int, miss_rate: float) -> int:
    """Return the shortest sketch length whose false negative probability is at most ``miss_rate``.

    For an item with ``size`` shingles, ``overlap`` of which occur in the document, the number of
    sketch hits is hypergeometric. A false negative is a sketch with fewer than ``min_hits`` hits.
    """
    for length in range(min_hits, size):
        miss_combinations = sum(
            math.comb(overlap, hits) * math.comb(size - overlap, length - hits)
            for hits in range(min_hits)
        )
        if Fraction(miss_combinations, math.comb(size, length)) <= miss_rate:
            return length
    return size


def _find_matches(
    index: _BenchmarkIndex, texts: Texts
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield verified matches as (row index, contained items, exact shingle overlap per item)."""
    words = _tokenize(texts)
    for width, partitions in groupby(
        index.partitions, lambda partition: partition.shingle_words
    ):
        shingles, offsets = shingle_sets(words, width)
        for partition in partitions:
            for row, items in _find_candidates(partition, shingles, offsets):
                sizes = index.offsets[items + 1] - index.offsets[items]
                item_shingles = index.shingles[
                    concat_ranges(index.offsets[items], sizes)
                ]
                is_present = np.zeros(len(item_shingles), bool)
                is_present[
                    find(shingles[offsets[row] : offsets[row + 1]], item_shingles)[0]
                ] = True
                overlaps = row_sums(is_present, counts_to_offsets(sizes))
                is_contained = overlaps >= index.needs[items]
                if is_contained.any():
                    yield row, items[is_contained], overlaps[is_contained]


def _find_candidates(
    partition: _SketchPartition, shingles: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row index, candidate items) for each row with enough sketch hits on some item."""
    probe_indices = np.flatnonzero(shingles <= partition.hashes[-1])
    matched, match_starts = find(partition.hashes, shingles[probe_indices])
    counts = (
        np.searchsorted(partition.hashes, partition.hashes[match_starts], "right")
        - match_starts
    )
    hit_offsets = np.searchsorted(probe_indices[matched], offsets)
    is_eligible = (np.diff(hit_offsets) >= partition.hits) & (
        np.diff(offsets) >= partition.least_overlap
    )
    for row in np.flatnonzero(is_eligible).tolist():
        row_slice = slice(hit_offsets[row], hit_offsets[row + 1])
        hit_items = partition.items[
            concat_ranges(match_starts[row_slice], counts[row_slice])
        ]
        items, hits = np.unique(hit_items, return_counts=True)
        if (hits >= partition.hits).any():
            yield row, items[hits >= partition.hits]
