"""Candidate filtering and verification for the Jaccard join, one bounded-size tile at a time."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from retailflow.llm.batches import lengths_to_offsets, concat_ranges

_COLUMNS_PER_BATCH = 4096


def find_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Find the links within one block of sets, or between two blocks.

    A pair is verified only if it passes the size filter and its prefix overlap reaches the lower of
    the two `matches` values. Pairs stay local to the task. Returns one row per linked set: its
    `node`, the `root` of its component, and the number of documents it links to in this tile
    (`links`).
    """
    node, block, size, copies, matches, prefix_length = (
        tile[name].to_numpy()
        for name in ("node", "block", "size", "copies", "matches", "prefix_length")
    )
    sets = tile["shingles"].combine_chunks()
    shingles = sets.flatten().to_numpy()
    lengths = sets.value_lengths().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]

    join_sides = node if (block == block[0]).all() else block
    passes_size_filter = (
        size[:, None] * threshold.denominator >= size * threshold.numerator
    )
    candidates = (
        (join_sides[:, None] != join_sides)
        & passes_size_filter
        & passes_size_filter.T
        & (
            _count_pairwise_overlaps(shingles, starts, prefix_length)
            >= np.minimum.outer(matches, matches)
        )
    )
    overlaps = _count_pairwise_overlaps(
        shingles, starts, lengths * candidates.any(axis=1)
    )
    union_sizes = np.add.outer(size, size) - overlaps
    adjacency = candidates & (
        overlaps * threshold.denominator >= union_sizes * threshold.numerator
    )
    links = pa.table(
        {
            "node": node,
            "root": node[_find_component_roots(adjacency, node)],
            "links": adjacency @ copies,
        }
    )
    return links.filter(adjacency.any(axis=1))


def _count_pairwise_overlaps(
    shingles: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets `shingles[start:start + length]`."""
    values = shingles[concat_ranges(starts, lengths)]
    sort_order = np.argsort(values)
    values = values[sort_order]
    rows = np.repeat(np.arange(len(starts)), lengths)[sort_order]
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    rows = rows[is_shared]
    columns = np.cumsum(is_boundary[:-1][is_shared]) - 1

    overlaps = np.zeros((len(starts), len(starts)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    for batch_start in range(0, n_columns, _COLUMNS_PER_BATCH):
        batch = slice(
            *np.searchsorted(columns, [batch_start, batch_start + _COLUMNS_PER_BATCH])
        )
        incidence = np.zeros(
            (len(starts), min(n_columns - batch_start, _COLUMNS_PER_BATCH)), np.float32
        )
        incidence[rows[batch], columns[batch] - batch_start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the row index of the smallest node in each row's connected component."""
    sort_order = np.argsort(nodes)
    labels = np.argsort(sort_order)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return sort_order[labels]
        labels = min_labels[sort_order[min_labels]]
