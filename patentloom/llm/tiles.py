"""Task-local computation of one tile of a sparse incidence matrix times its transpose."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from patentloom.llm.arrays import find, counts_to_offsets, concat_ranges

# Number of columns multiplied at a time, which bounds a tile's working memory.
_PANEL_WIDTH = 512


class Block(NamedTuple):
    """A row block in COO format. The first three fields are per row, the rest per nonzero entry."""

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray


def unpack_block(rows: pa.StructArray) -> Block:
    """Unpack ``doc_id, n_shingles, copies, entries`` structs into a :class:`Block`."""
    entries = rows.field("entries")
    return Block(
        *(rows.field(name).to_numpy() for name in ("doc_id", "n_shingles", "copies")),
        np.repeat(np.arange(len(rows)), entries.value_lengths().to_numpy()),
        *(field.to_numpy() for field in entries.flatten().flatten()),
    )


def compute_overlaps(left: Block, right: Block) -> np.ndarray:
    """Return the total weight of shared columns for every pair of ``left`` and ``right`` rows."""
    shared_columns = np.intersect1d(left.columns, right.columns)
    left = _reindex_by_column(left, shared_columns)
    right = _reindex_by_column(right, shared_columns)
    overlaps = np.zeros((len(left.ids), len(right.ids)))
    for start in range(0, len(shared_columns), _PANEL_WIDTH):
        overlaps += _panel_product(
            _slice_panel(left, start), _slice_panel(right, start)
        )
    return overlaps.astype(np.int64)


def _reindex_by_column(block: Block, shared_columns: np.ndarray) -> Block:
    """Keep the entries in ``shared_columns``, reindexed by position in it and sorted by column."""
    entries, columns = find(shared_columns, block.columns)
    order = np.argsort(columns)
    entries = entries[order]
    return block._replace(
        rows=block.rows[entries], columns=columns[order], weights=block.weights[entries]
    )


def _slice_panel(block: Block, start: int) -> Block:
    span = slice(*np.searchsorted(block.columns, [start, start + _PANEL_WIDTH]))
    return block._replace(
        rows=block.rows[span],
        columns=block.columns[span] - start,
        weights=block.weights[span],
    )


def _panel_product(left: Block, right: Block) -> np.ndarray:
    """Multiply two panels by scatter-add, or densely if the products outnumber the output cells."""
    shape = len(left.ids), len(right.ids)
    column_counts = np.bincount(right.columns, minlength=_PANEL_WIDTH)
    match_counts = column_counts[left.columns]
    if match_counts.sum() <= shape[0] * shape[1]:
        right_rows = right.rows[
            concat_ranges(counts_to_offsets(column_counts)[left.columns], match_counts)
        ]
        cells = np.repeat(left.rows, match_counts) * shape[1] + right_rows
        sums = np.bincount(
            cells, np.repeat(left.weights, match_counts), shape[0] * shape[1]
        )
        return sums.reshape(shape)
    left_dense = np.zeros((shape[0], _PANEL_WIDTH))
    right_dense = np.zeros((_PANEL_WIDTH, shape[1]))
    left_dense[left.rows, left.columns] = left.weights
    right_dense[right.columns, right.rows] = 1
    return left_dense @ right_dense


def tile_links(left: Block, right: Block, threshold: Fraction) -> np.ndarray:
    """Link documents whose Jaccard similarity is at least ``threshold``.

    Returns three rows: the linked ids, the root id of each one's connected component, and their
    degrees. This preserves the connectivity of the full edge list with one entry per document.
    """
    intersection = compute_overlaps(left, right)
    union = left.sizes[:, None] + right.sizes - intersection
    is_linked = intersection * threshold.denominator >= union * threshold.numerator
    if left.ids[0] == right.ids[0]:
        ids, copies = left.ids, left.copies
        edges = np.stack(np.nonzero(np.triu(is_linked, 1)))
    else:
        ids = np.append(left.ids, right.ids)
        copies = np.append(left.copies, right.copies)
        edges = np.stack(np.nonzero(is_linked)) + [[0], [len(left.ids)]]
    degrees = np.bincount(edges.ravel(), copies[edges[::-1].ravel()], len(ids)).astype(
        np.int64
    )
    return np.stack([ids, ids[_component_roots(edges, len(ids))], degrees])[
        :, degrees > 0
    ]


def _component_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
