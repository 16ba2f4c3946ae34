"""Exact Jaccard similarity self-join on word shingles, as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, ``A @ A.T`` contains all pairwise overlaps. A set
of n shingles needs an overlap of at least ``threshold * n`` to be linked to another, and this bound
is used to prune the product in four steps:

1. Identical rows are deduplicated, and rows with too little overlap with the corpus are dropped.
2. Single-entry columns are dropped, and identical columns are merged into one weighted column.
   Rows that become identical, such as texts generated from the same template, are merged too.
3. Rows are partitioned into blocks. Two blocks form a tile only if they share one of their rows'
   rarest columns and their set sizes can meet the threshold.
4. Each tile accumulates its overlaps and emits link counts and connected components, never pairs.

No step introduces false negatives. A cluster that still has m distinct rows costs O(m^2) because
every link is counted, but that work is distributed over tiles of bounded size.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from patentloom.llm.arrays import (
    binary_array,
    list_array,
    mix64,
    concat_ranges,
    row_sums,
    run_start_mask,
)
from patentloom.llm.documents import select_id_and_text, deduplicate_by_id, exclude_ids
from patentloom.llm.texts import row_slices, shingle_sets, to_texts, words_of
from patentloom.llm.tiles import unpack_block, tile_links
from patentloom.operators.joins import size_aware_join, skew_join
from patentloom.operators.network.components import connected_components
from patentloom.scratch import materialize_compacted, materialize

# The prefix filter extends each prefix by the required overlap divided by this value.
_SCREEN_PREFIX_DIVISOR = 5
# Text slices the prefix filter batches before a shuffle, and the target size of its column blocks.
_SLICES_PER_BATCH = 16
_ENTRIES_PER_COLUMN_BLOCK = 250_000
# A row with more entries than this counts as multiple rows when sizing its block.
_ENTRIES_PER_ROW = 256
_MATRIX_ROWS_PER_FILE = 5_000


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_rows: int = 512,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Text is split into words on ASCII whitespace, with A to Z lowercased. Two documents are linked
    if the Jaccard similarity of their shingle sets is at least ``threshold``. The component id is
    the smallest ``doc_id`` in the document's connected component, including the document itself.

    A text shorter than ``shingle_words`` forms a single shingle. A null or blank text has no
    shingles and no links. Null and duplicate ids are handled by :func:`deduplicate_by_id`, other
    columns are ignored, and empty input gives an empty result. ``block_rows`` only affects task
    size.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    docs = deduplicate_by_id(select_id_and_text(docs))

    fingerprints = materialize(_fingerprint_sets(docs, shingle_words))
    fingerprint_cols = ["n_shingles", "sum", "mixed_sum"]
    num_docs, total_shingles = fingerprints.agg(
        count("*"), zeroifnull(F.sum("n_shingles"))
    ).first()
    distinct_sets = materialize_compacted(
        fingerprints.filter("n_shingles > 0")
        .groupBy(fingerprint_cols)
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies")),
        num_docs,
    )
    candidates = materialize_compacted(
        _prefix_filter(docs, distinct_sets, total_shingles, min_jaccard, shingle_words),
        num_docs,
    )
    num_candidates = candidates.count()
    texts = size_aware_join(
        docs, candidates.select("doc_id"), num_candidates, "doc_id", "left_semi"
    )
    rows = _build_matrix_rows(texts, candidates, min_jaccard, shingle_words)
    rows = materialize_compacted(rows, num_candidates, _MATRIX_ROWS_PER_FILE)

    results = distinct_sets.join(
        _link_rows(rows, min_jaccard, block_rows), "doc_id", "left"
    ).select(
        *fingerprint_cols,
        coalesce("component_id", "doc_id").alias("component_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    return skew_join(
        fingerprints, results.filter("n_links > 0"), fingerprint_cols, "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_components` component as is."""
    docs = deduplicate_by_id(docs)
    components = jaccard_components(docs, threshold, shingle_words)
    return exclude_ids(docs, components.filter("doc_id != component_id"))


def _meets_threshold(value: Column, total: Column, threshold: Fraction) -> Column:
    return value * threshold.denominator >= total * threshold.numerator


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for rows, texts in row_slices(batches):
        yield rows["doc_id"].to_numpy(), *shingle_sets(words_of(texts), width)


def _fingerprint_sets(docs: DataFrame, width: int) -> DataFrame:
    """Compute each shingle set's size and a 128-bit fingerprint for exact deduplication."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, shingles, offsets in _iter_shingle_sets(batches, width):
            yield pa.record_batch(
                {
                    "doc_id": ids,
                    "n_shingles": np.diff(offsets),
                    "sum": row_sums(shingles, offsets).view(np.int64),
                    "mixed_sum": row_sums(mix64(shingles), offsets).view(np.int64),
                }
            )

    return docs.mapInArrow(
        fingerprint_batches, "doc_id long, n_shingles long, sum long, mixed_sum long"
    )


def _prefix_filter(
    docs: DataFrame,
    distinct_sets: DataFrame,
    total_shingles: int,
    min_jaccard: Fraction,
    width: int,
) -> DataFrame:
    """Keep the ``distinct_sets`` whose prefix overlaps other documents enough to allow a link.

    A set of size n has at most ``n - ceil(min_jaccard * n)`` shingles that a linked set lacks. Each
    prefix consists of that many of the set's lowest hashes plus a margin, so the prefixes of two
    linked sets overlap by at least the smaller of their margins.
    """
    prefix_fraction = 1 - min_jaccard + min_jaccard / _SCREEN_PREFIX_DIVISOR
    num_blocks = max(
        math.ceil(total_shingles * prefix_fraction / _ENTRIES_PER_COLUMN_BLOCK),
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def iter_prefixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for ids, shingles, offsets in _iter_shingle_sets(batches, width):
            sizes = np.diff(offsets)
            min_overlaps = -(-sizes * min_jaccard.numerator // min_jaccard.denominator)
            prefix_lengths = (
                sizes - min_overlaps + -(-min_overlaps // _SCREEN_PREFIX_DIVISOR)
            )
            yield shingles[concat_ranges(offsets[:-1], prefix_lengths)], np.repeat(
                ids, prefix_lengths
            )

    def partition_prefixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for prefix_batch in batched(iter_prefixes(batches), _SLICES_PER_BATCH):
            yield _pack_by_column_block(
                *map(np.concatenate, zip(*prefix_batch)), num_blocks
            )

    shared_counts = (
        docs.mapInArrow(partition_prefixes, "block long, keys binary, owners binary")
        .groupBy("block")
        .applyInArrow(_count_shared, "doc_id long, shared long")
        .groupBy("doc_id")
        .agg(F.sum("shared").alias("shared"))
    )
    is_candidate = _meets_threshold(
        col("shared"),
        col("n_shingles"),
        min_jaccard * min_jaccard / _SCREEN_PREFIX_DIVISOR,
    )
    return (
        distinct_sets.join(shared_counts, "doc_id")
        .filter(is_candidate)
        .select("doc_id", "n_shingles", "copies")
    )


def _find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of duplicated values and the indices of all but one occurrence of each."""
    order = np.argsort(values)
    repeat_positions = np.flatnonzero(~run_start_mask(values[order]))
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[repeat_positions]] = is_duplicate[
        order[repeat_positions - 1]
    ] = True
    return is_duplicate, order[repeat_positions]


def _pack_by_column_block(
    shingles: np.ndarray, doc_ids: np.ndarray, num_blocks: int
) -> pa.RecordBatch:
    """Pack entries by block, keyed by 31 bits of the shingle hash and a known-duplicate flag bit.

    When a shingle is duplicated within this batch, one entry is enough to match other batches. The
    rest are salted so that frequent shingles do not skew a block. Collisions between truncated keys
    can only cause false positives in the prefix filter.
    """
    is_duplicate, salt_indices = _find_duplicates(shingles)
    shingles[salt_indices] = mix64(
        shingles[salt_indices] + doc_ids[salt_indices].view(np.uint64)
    )
    keys = (shingles << 1).astype(np.uint32) | is_duplicate
    block_ids = ((shingles >> 31) % num_blocks).astype(np.min_scalar_type(num_blocks))
    order = np.argsort(block_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(block_ids[order]))
    offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "block": block_ids[order[starts]].astype(np.int64),
            "keys": binary_array(keys[order], offsets),
            "owners": binary_array(doc_ids[order], offsets),
        }
    )


def _count_shared(block: pa.Table) -> pa.Table:
    keys = to_texts(block["keys"]).data.view(np.uint32)
    doc_ids = to_texts(block["owners"]).data.view(np.int64)
    ids, counts = np.unique(
        doc_ids[_find_duplicates(keys >> 1)[0] | (keys & 1 > 0)], return_counts=True
    )
    return pa.table({"doc_id": ids, "shared": counts})


def _build_matrix_rows(
    texts: DataFrame, candidates: DataFrame, min_jaccard: Fraction, width: int
) -> DataFrame:
    """Build each candidate's weighted ``entries``, ``leading`` (prefix) columns and ``anchor``.

    With columns ordered by ascending frequency, the first column that two linked rows share must
    have enough weight from there on to reach the required overlap. Columns that do are the leading
    columns. The anchor, used as the blocking key, is the smallest ``doc_id`` in any of them, so
    near-duplicates usually have the same anchor.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingles, offsets in _iter_shingle_sets(batches, width):
            shingle_lists = list_array(shingles.view(np.int64), offsets)
            yield pa.record_batch({"doc_id": ids, "shingles": shingle_lists})

    incidence = texts.mapInArrow(
        shingle_batches, "doc_id long, shingles array<long>"
    ).select("doc_id", explode("shingles").alias("shingle"))
    column_stats = incidence.groupBy("shingle").agg(
        bit_xor(xxhash64("doc_id")).alias("column"),
        count("*").alias("height"),
        F.min("doc_id").alias("first_id"),
    )
    suffix_window = Window.partitionBy("doc_id").orderBy(desc("height"), desc("column"))
    is_leading = _meets_threshold(
        F.sum("weight").over(suffix_window), col("n_shingles"), min_jaccard
    )
    return (
        skew_join(incidence, column_stats.filter("height > 1"), "shingle")
        .groupBy("doc_id", "column", "height", "first_id")
        .agg(count("*").alias("weight"))
        .join(candidates, "doc_id")
        .withColumn("leads", is_leading)
        .groupBy("doc_id", "n_shingles", "copies")
        .agg(
            collect_list(struct("column", "weight")).alias("entries"),
            collect_list(when(col("leads"), col("column"))).alias("leading"),
            F.min(when(col("leads"), col("first_id"))).alias("anchor"),
            F.sum("weight").alias("shared"),
            bit_xor(xxhash64("column")).alias("shape"),
        )
        .filter(isnotnull("anchor"))
    )


def _link_rows(rows: DataFrame, min_jaccard: Fraction, block_rows: int) -> DataFrame:
    """Count each row's ``links`` to other rows' documents and assign a ``component_id`` if linked.

    Rows with the same size and entries are grouped. They have the same neighbours, so only one
    representative per group is multiplied. Within a group, either all pairs are linked or none are.
    """
    group_cols = ["anchor", "n_shingles", "shape"]
    num_rows = rows.count()
    min_id = F.min("doc_id").alias("first")
    total_copies = F.sum("copies").alias("together")
    groups = materialize_compacted(
        rows.groupBy(group_cols).agg(min_id, total_copies), num_rows
    )
    representatives = groups.select(
        col("first").alias("doc_id"), col("together").alias("copies")
    )
    distinct_rows = materialize_compacted(
        rows.drop("copies").join(representatives, "doc_id"),
        num_rows,
        _MATRIX_ROWS_PER_FILE,
    )
    links = materialize_compacted(
        _multiply_tiles(
            _candidate_tiles(distinct_rows, num_rows, min_jaccard, block_rows),
            min_jaccard,
        ),
        num_rows,
    )
    groups = groups.join(
        _resolve_components(links).withColumnRenamed("doc_id", "first"), "first", "left"
    )

    is_clique = _meets_threshold(
        col("shared"), 2 * col("n_shingles") - col("shared"), min_jaccard
    )
    intra_group_links = when(is_clique, col("together") - col("copies")).otherwise(0)
    return skew_join(rows, groups, group_cols).select(
        "doc_id",
        coalesce("component_id", when(is_clique, col("first"))).alias("component_id"),
        (zeroifnull("links") + intra_group_links).alias("links"),
    )


def _candidate_tiles(
    rows: DataFrame, num_rows: int, min_jaccard: Fraction, block_rows: int
) -> DataFrame:
    """Return each unordered pair of blocks (``left``, ``right``) that may contain a link."""
    weighted_row_count = F.sum(ceil(size("entries") / _ENTRIES_PER_ROW))
    block_counts = rows.groupBy("anchor").agg(
        ceil(weighted_row_count / block_rows).alias("parts")
    )
    row_struct = struct("doc_id", "n_shingles", "copies", "entries")
    blocks = materialize_compacted(
        skew_join(rows, block_counts, "anchor")
        .groupBy("anchor", pmod(xxhash64("doc_id"), col("parts")).alias("part"))
        .agg(
            sort_array(collect_list(row_struct)).alias("rows"),
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
        )
        .select("anchor", struct("part", "rows", "smallest", "largest").alias("block")),
        num_rows,
        _MATRIX_ROWS_PER_FILE,
    )
    leading_columns = rows.select(
        explode("leading").alias("column"), "anchor"
    ).distinct()
    anchor_pairs = (
        skew_join(leading_columns, leading_columns.toDF("column", "other"), "column")
        .filter("anchor <= other")
        .select("anchor", "other")
        .distinct()
    )
    tiles = skew_join(anchor_pairs, blocks.toDF("anchor", "left"), "anchor")
    return (
        skew_join(tiles, blocks.toDF("other", "right"), "other")
        .filter(
            (col("anchor") < col("other")) | (col("left.part") <= col("right.part"))
        )
        .filter(
            _meets_threshold(col("left.largest"), col("right.smallest"), min_jaccard)
        )
        .filter(
            _meets_threshold(col("right.largest"), col("left.smallest"), min_jaccard)
        )
        .select(col("left.rows").alias("left"), col("right.rows").alias("right"))
    )


def _multiply_tiles(tiles: DataFrame, min_jaccard: Fraction) -> DataFrame:
    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_results = [
                tile_links(
                    unpack_block(left.values), unpack_block(right.values), min_jaccard
                )
                for left, right in zip(batch["left"], batch["right"])
            ]
            columns = np.ascontiguousarray(np.hstack(tile_results))
            yield pa.record_batch(list(columns), names=["doc_id", "root", "links"])

    return tiles.mapInArrow(multiply_batches, "doc_id long, root long, links long")


def _resolve_components(links: DataFrame) -> DataFrame:
    """Combine per-tile results into a global ``component_id`` and total ``links`` per id."""
    edges = links.select("doc_id", "root").toDF("a", "b")
    num_edges = links.count()
    members = materialize_compacted(connected_components(edges, num_edges), num_edges)
    component_ids = members.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    doc_components = skew_join(members, component_ids, "component").withColumnRenamed(
        "node", "doc_id"
    )
    return (
        links.groupBy("doc_id")
        .agg(F.sum("links").alias("links"))
        .join(doc_components, "doc_id")
    )
