"""Exact top-k maximum inner product search, with norm ordering and Cauchy-Schwarz pruning.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is one task. A task
scans candidates by descending norm, as in LEMP (Teflioudi et al., 2015), and accumulates inner
products in the SVD basis of the candidate table, as in FEXIPRO (Li et al., 2017), so the leading
dimensions contribute most of each sum. A pair is pruned once its partial sum plus the product of
the two residual norms falls below the query's k-th score. The rest are scored exactly in integers.

The candidates with the largest norms are searched first. This gives each query a score floor (a
lower bound on its k-th score) that every task starts from. Candidates whose norm is too small to
reach any query's floor are filtered out before the shuffle.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from patentloom.llm.arrays import concat_ranges, run_start_mask
from patentloom.scratch import materialize

# Inner products fit in 64 bits if both squared norms are below this limit.
_LONGEST_SQUARED = 2.0**62
# Tolerance added to bounds, relative to the product of the norms; far above any rounding error.
_ROUNDING = 1e-9
# Partial sums are checked after these fractions of the dimensions, until few pairs remain.
_STOPS = (0.25, 0.5, 0.75, 0.875, 1.0)
_FEW_LEFT = 0.01
# Number of largest-norm vectors used to compute score floors, as a fraction of a block.
_LONGEST_SHARE = 0.125
_PANEL_ROWS = 256
_NO_SCORE = np.iinfo(np.int64).min + 1


class _Vectors(NamedTuple):
    """Integer vectors with their rotated form, norms, and residual norms at each checkpoint."""

    ids: np.ndarray
    exact: np.ndarray
    rotated: np.ndarray
    lengths: np.ndarray
    remaining: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "_Vectors":
        return _Vectors(*(field[rows] for field in self))


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Map each component to ``floor(scale * x)``, or null if it is null, NaN or out of range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer array ``vector``, as produced by :func:`quantize`;
    other columns are ignored. Ranks start at 1, and ties are broken by the smaller id. Rows are
    dropped if the id, the vector or any component is null, or if their scores could overflow.
    Vectors with fewer dimensions are zero-padded. Duplicate id pairs are deduplicated, keeping the
    highest score. Empty input gives an empty result. Each block holds about ``block_values``
    components.
    """
    queries, candidates = materialize(
        _filter_valid_vectors(queries)
    ), _filter_valid_vectors(candidates)
    agg_exprs = count("*"), F.max(size("vector"))
    shapes = [df.agg(*agg_exprs).first() for df in (queries, candidates)]
    dim = max(1, *(max_dim or 0 for _, max_dim in shapes))
    query_blocks, candidate_blocks = (
        max(1, math.ceil(n_rows * dim / block_values)) for n_rows, _ in shapes
    )
    rotation = _singular_vectors(candidates, dim)
    top_norm_vectors = _top_by_norm(
        candidates, max(k + 1, int(_LONGEST_SHARE * block_values / dim)), rotation
    )
    queries = materialize(
        _with_score_floors(queries, top_norm_vectors, rotation, k, skip_own_id)
    )
    candidates = _prune_by_norm(candidates, queries)

    def search_block_pair(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        query_vecs = _prepare_vectors(query_rows, rotation)
        candidate_vecs = _prepare_vectors(candidate_rows, rotation)
        ids, scores = _search_tile(
            query_vecs, candidate_vecs, k, skip_own_id, query_rows["floor"].to_numpy()
        )
        has_score = scores != _NO_SCORE
        query_ids = np.repeat(query_vecs.ids, has_score.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": ids[has_score],
                "score": scores[has_score],
            }
        )

    tile_keys = ("query_block", "block")
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        _dealt(queries, "query_block", query_blocks, "block", candidate_blocks)
        .groupBy(*tile_keys)
        .cogroup(
            _dealt(
                candidates, "block", candidate_blocks, "query_block", query_blocks
            ).groupBy(*tile_keys)
        )
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score long")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows with nulls or overflow risk. A null component makes the squared norm null."""
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed_df.filter(isnotnull("vec_id") & (_squared_norm() < _LONGEST_SQUARED))


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _top_by_norm(vectors: DataFrame, limit: int, rotation: np.ndarray) -> _Vectors:
    norms_df = vectors.select("*", _squared_norm()).toDF("id", "values", "squared")
    return _prepare_vectors(
        norms_df.orderBy(desc("squared"), "id").limit(limit).toArrow(), rotation
    )


def _with_score_floors(
    queries: DataFrame,
    top_norm_vectors: _Vectors,
    rotation: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> DataFrame:
    """Add ``floor``, each query's k-th score in ``top_norm_vectors``: a lower bound on its top k."""

    def add_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_vecs = _prepare_vectors(
                pa.table(batch.columns, names=["id", "values"]), rotation
            )
            _, scores = _search_tile(query_vecs, top_norm_vectors, k, skip_own_id)
            yield batch.append_column("floor", pa.array(scores[:, -1]))

    return queries.mapInArrow(add_floors, "vec_id long, vector array<long>, floor long")


def _prune_by_norm(candidates: DataFrame, queries: DataFrame) -> DataFrame:
    """Keep the candidates whose Cauchy-Schwarz bound reaches at least one query's score floor."""
    required_norm = zeroifnull(try_divide("floor", sqrt(_squared_norm())))
    min_norm = queries.agg(F.min(required_norm)).first()[0] or 0
    if min_norm <= 0:
        return candidates
    return candidates.filter(sqrt(_squared_norm()) * (1 + _ROUNDING) >= min_norm)


def _dealt(
    vectors: DataFrame, own: str, blocks: int, other: str, other_blocks: int
) -> DataFrame:
    """Hash each distinct row to an ``own`` block and replicate it for every ``other`` block."""
    distinct_df = vectors.distinct().withColumnsRenamed(
        {"vec_id": "id", "vector": "values"}
    )
    return distinct_df.select(
        pmod(xxhash64("id", "values"), lit(blocks)).cast("int").alias(own),
        explode(sequence(lit(0), lit(other_blocks - 1))).alias(other),
        "*",
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _singular_vectors(vectors: DataFrame, dim: int) -> np.ndarray:
    """Return right singular vectors as columns, by descending singular value, via the Gram matrix."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dim).astype(float)
            partial_gram += matrix.T @ matrix
        cells = np.flatnonzero(partial_gram)
        yield pa.record_batch({"cell": cells, "value": partial_gram.ravel()[cells]})

    partials_df = vectors.mapInArrow(compute_partial_gram, "cell long, value double")
    sums = partials_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(dim * dim)
    gram[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return np.linalg.svd(gram.reshape(dim, dim), hermitian=True).U


def _pruning_checkpoints(dim: int) -> list[int]:
    return sorted({math.ceil(fraction * dim) for fraction in _STOPS})


def _prepare_vectors(rows: pa.Table, rotation: np.ndarray) -> _Vectors:
    exact = _to_matrix(rows["values"].combine_chunks(), len(rotation))
    rotated = exact @ rotation
    residual_norms = [
        np.linalg.norm(rotated[:, stop:], axis=1)
        for stop in _pruning_checkpoints(len(rotation))
    ]
    norms = np.linalg.norm(rotated, axis=1)
    return _Vectors(
        rows["id"].to_numpy(), exact, rotated, norms, np.stack(residual_norms, axis=1)
    )


def _search_tile(
    queries: _Vectors,
    candidates: _Vectors,
    k: int,
    skip_own_id: bool,
    floors: np.ndarray | int = _NO_SCORE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of each query's top candidates as two ``k``-column matrices.

    Candidates scoring below the query's floor may be omitted.
    """
    floors = np.broadcast_to(floors, len(queries.ids))
    candidates = candidates.take(np.argsort(-candidates.lengths))
    ids = np.zeros((len(queries.ids), k), np.int64)
    scores = np.full_like(ids, _NO_SCORE)
    for query_start in range(0, len(ids), _PANEL_ROWS):
        active = np.arange(query_start, min(query_start + _PANEL_ROWS, len(ids)))
        for panel_start in range(0, len(candidates.ids), _PANEL_ROWS):
            panel = candidates.take(slice(panel_start, panel_start + _PANEL_ROWS))
            upper_bounds = queries.lengths[active] * panel.lengths[0] * (1 + _ROUNDING)
            thresholds = np.maximum(scores[active, -1], floors[active])
            active = active[upper_bounds >= thresholds]
            thresholds = thresholds[upper_bounds >= thresholds]
            if not len(active):
                break
            query_idx, candidate_idx = _prune_pairs(
                queries.take(active), panel, thresholds
            )
            query_idx = active[query_idx]
            if skip_own_id:
                not_self = queries.ids[query_idx] != panel.ids[candidate_idx]
                query_idx = query_idx[not_self]
                candidate_idx = candidate_idx[not_self]
            pair_scores = _exact_scores(
                queries.exact, query_idx, panel.exact, candidate_idx
            )
            _merge_top_k(ids, scores, query_idx, panel.ids[candidate_idx], pair_scores)
    return ids, scores


def _prune_pairs(
    queries: _Vectors, panel: _Vectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs whose upper bound reaches the query's threshold."""
    cutoffs = (thresholds - _ROUNDING * queries.lengths * panel.lengths[0])[:, None]
    partial_sums, keep_mask, start = 0.0, True, 0
    for index, stop in enumerate(_pruning_checkpoints(panel.exact.shape[1])):
        partial_sums += queries.rotated[:, start:stop] @ panel.rotated[:, start:stop].T
        keep_mask &= (
            partial_sums
            + np.outer(queries.remaining[:, index], panel.remaining[:, index])
            >= cutoffs
        )
        if keep_mask.mean() <= _FEW_LEFT:
            break
        start = stop
    return np.nonzero(keep_mask)


def _exact_scores(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(left_rows), np.int64)
    for start in range(0, len(scores), 8 * _PANEL_ROWS):
        chunk = slice(start, start + 8 * _PANEL_ROWS)
        scores[chunk] = np.einsum(
            "ij,ij->i", left[left_rows[chunk]], right[right_rows[chunk]]
        )
    return scores


def _merge_top_k(
    ids: np.ndarray,
    scores: np.ndarray,
    query: np.ndarray,
    new_ids: np.ndarray,
    new_scores: np.ndarray,
) -> None:
    """Merge new pairs into each query's top-k ``ids`` and ``scores`` in place, deduplicated by id."""
    k, affected_rows = ids.shape[1], np.unique(query)
    query = np.append(np.repeat(affected_rows, k), query)
    new_ids = np.append(ids[affected_rows], new_ids)
    new_scores = np.append(scores[affected_rows], new_scores)

    order = np.lexsort((-new_scores, new_ids, query))
    order = order[run_start_mask(query[order]) | run_start_mask(new_ids[order])]
    order = order[np.lexsort((-new_scores[order], query[order]))]
    rank = concat_ranges(0, np.unique(query[order], return_counts=True)[1])
    order, rank = order[rank < k], rank[rank < k]
    ids[query[order], rank], scores[query[order], rank] = (
        new_ids[order],
        new_scores[order],
    )
