"""Histogram statistics for finding tree splits, which Spark can aggregate across shards.

A histogram cell is a (node, input, bin) combination. Each row adds integer statistics to its cells:
a target, a weight and, for forests, a count. Integer sums are order-independent, so the splits
don't depend on the sharding. A node's value is ``target / (weight + ridge)`` and its score is
``target**2 / (weight + ridge)``, which gives both the Gini gain for forests (Breiman, 2001) and the
second-order gain for boosting (Chen and Guestrin, 2016).
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

N_BINS = 64
# A node key holds the tree ID above these bits and the node index within them: 1 for the root,
# 2n and 2n + 1 for the children of node n.
TREE_SHIFT = 32
NODE_INDEX_MASK = (1 << TREE_SHIFT) - 1
# Maximum number of histograms of the same nodes to merge at once; more are merged in stages.
FAN_IN = 16
# Trees up to the first size are always evaluated node by node; above the second, child indices
# would overflow a byte.
_SWEPT_NODES = 16, 128
_ROWS_PER_SWEPT_NODE = 128

SPLIT_TYPES = {
    "key": pa.int64(),
    "input": pa.int16(),
    "bin": pa.int8(),
    "gain": pa.float64(),
    "values": pa.float64(),
    "sizes": pa.int64(),
}
# The columns needed to route a row to its leaf value.
ROUTING_FIELDS = ("key", "input", "bin", "values")
SPLIT_SCHEMA = pa.schema(
    {"model": pa.int32(), "part": pa.int32()}
    | {name: pa.list_(dtype) for name, dtype in SPLIT_TYPES.items()}
)

# A sparse histogram: the non-empty cells in ascending order, and one row of sums per statistic.
Histogram = tuple[np.ndarray, np.ndarray]


class Splits(NamedTuple):
    """Split nodes that route a row left if its binned ``input`` is at most ``bin``.

    ``values`` and ``sizes`` hold two entries per node, for its left and right child. A child that
    can't be split further has size 0. A node with zero ``gain`` routes all rows to its left child,
    which holds the node's own value.
    """

    key: np.ndarray
    input: np.ndarray
    bin: np.ndarray
    gain: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Splits":
        """Read all nodes from a table with ``SPLIT_SCHEMA``, sorted by key."""
        return cls.joined(
            [[np.asarray(pc.list_flatten(table[name])) for name in cls._fields]]
        )

    @classmethod
    def for_scoring(cls, table: pa.Table) -> "Splits":
        """Like :meth:`of`, but read only ``ROUTING_FIELDS`` and set gains and sizes to 0."""
        key, input_idx, threshold, values = (
            np.asarray(pc.list_flatten(table[name])) for name in ROUTING_FIELDS
        )
        zeros = np.zeros(len(values), np.int8)
        splits = cls(
            key, input_idx.astype(np.intp), threshold, zeros[::2], values, zeros
        )
        return splits.take(np.argsort(key))

    @classmethod
    def joined(cls, levels: Iterable[Sequence[np.ndarray]]) -> "Splits":
        """Concatenate the nodes of all ``levels`` and sort them by key."""
        empty_columns = [np.empty(0, np.int64)] * len(cls._fields)
        splits = cls(*map(np.concatenate, zip(empty_columns, *levels)))
        return splits.take(np.argsort(splits.key))

    def take(self, nodes: np.ndarray | slice) -> "Splits":
        *node_columns, values, sizes = self
        child_columns = (
            column.reshape(-1, 2)[nodes].ravel() for column in (values, sizes)
        )
        return self._make([*(column[nodes] for column in node_columns), *child_columns])

    def children(self) -> np.ndarray:
        """Return the key of every left and right child, including leaves."""
        return ((self.key + (self.key & NODE_INDEX_MASK))[:, None] + (0, 1)).ravel()

    def above(self, depth: int | np.ndarray) -> np.ndarray:
        """Return a mask of the children that are shallower than ``depth``."""
        return self.children() & NODE_INDEX_MASK < 1 << depth

    def descend(self, bins: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Yield each tree's ID and, for each level, the index of the child every row reaches."""
        child_nodes = _find_sorted_indices(self.key, self.children())
        rows = np.arange(bins.shape[1])
        left = np.where(child_nodes < 0, np.arange(len(child_nodes)), 2 * child_nodes)
        thresholds = np.where(child_nodes < 0, N_BINS, self.bin[child_nodes]).astype(
            np.int8
        )
        offsets = self.input[child_nodes] * len(rows)
        roots = np.flatnonzero(is_root(self.key))
        deepest_nodes = self.key[np.roll(roots, -1) - 1] & NODE_INDEX_MASK
        for root, deepest_node in zip(roots.tolist(), deepest_nodes.tolist()):
            levels = [2 * root + (bins[self.input[root]] > int(self.bin[root]))]
            for _ in range(deepest_node.bit_length() - 1):
                prev = levels[-1]
                levels.append(
                    left.take(prev)
                    + (bins.take(offsets.take(prev) + rows) > thresholds.take(prev))
                )
            yield int(self.key[root]) >> TREE_SHIFT, levels

    def reach(self, bins: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each tree's ID and the index of the leaf every row reaches.

        For small trees, one vectorised byte comparison per node is faster than per-row lookups.
        """
        roots = np.flatnonzero(is_root(self.key)).tolist()
        max_sweep_nodes = np.clip(bins.shape[1] // _ROWS_PER_SWEPT_NODE, *_SWEPT_NODES)
        for root, end in pairwise([*roots, len(self.key)]):
            tree = self.take(slice(root, end))
            leaves = (
                tree._sweep(bins)
                if end - root <= max_sweep_nodes
                else tree._follow(bins)
            )
            yield int(self.key[root]) >> TREE_SHIFT, np.add(
                leaves, 2 * root, dtype=np.intp
            )

    def locate(
        self, keys: np.ndarray, bins: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each tree's ID and the index of every row's node in the unsplit ``keys``, or -1."""
        for node in np.flatnonzero(is_root(keys)):
            yield keys[node] >> TREE_SHIFT, np.full(bins.shape[1], node)
        active_trees = self.take(
            _find_sorted_indices(keys >> TREE_SHIFT, self.key >> TREE_SHIFT) >= 0
        )
        child_to_node = _find_sorted_indices(keys, active_trees.children())
        for tree_id, leaves in active_trees.reach(bins):
            yield tree_id, child_to_node.take(leaves)

    def _follow(self, bins: np.ndarray) -> np.ndarray:
        ((_, levels),) = self.descend(bins)
        return levels[-1]

    def _sweep(self, bins: np.ndarray) -> np.ndarray:
        row_positions = np.zeros(bins.shape[1], np.uint8)
        node_positions = self.children().searchsorted(self.key)
        nodes = zip(node_positions.tolist(), self.input.tolist(), self.bin.tolist())
        for node, (position, input_idx, threshold) in enumerate(nodes):
            child_offset = (bins[input_idx] > threshold).view(np.uint8) + (
                2 * node - position
            )
            row_positions += (row_positions == position).view(np.uint8) * child_offset
        return row_positions


def root_keys(tree_ids: np.ndarray) -> np.ndarray:
    return tree_ids << TREE_SHIFT | 1


def is_root(keys: np.ndarray) -> np.ndarray:
    return keys & NODE_INDEX_MASK == 1


def build_split_row(model: int, part: int, splits: Splits) -> pa.Table:
    """Build a single-row table with ``SPLIT_SCHEMA``."""
    list_arrays = (
        pa.ListArray.from_arrays([0, len(column)], column) for column in splits
    )
    return pa.table([[model], [part], *list_arrays], SPLIT_SCHEMA.names).cast(
        SPLIT_SCHEMA
    )


def build_histogram(cells: np.ndarray, stats: np.ndarray, n_cells: int) -> Histogram:
    """Build a histogram, adding each column of ``stats`` to the cells in that column of ``cells``."""
    if n_cells > 8 * cells.size:
        return _build_histogram_by_sorting(cells, stats)
    tiled_stats = (np.tile(stat.astype(float), len(cells)) for stat in stats)
    sums = [np.bincount(cells.ravel(), stat, n_cells) for stat in tiled_stats]
    nonempty_cells = np.flatnonzero(sums[1] > 0)
    return nonempty_cells, np.array(
        [stat_sums[nonempty_cells] for stat_sums in sums], np.int64
    )


def merge_histograms(*histograms: Histogram) -> Histogram:
    """Sum histograms of the same nodes and downcast to the smallest integer types that fit."""
    cells, sums = (np.concatenate(arrays, axis=-1) for arrays in zip(*histograms))
    if len(histograms) > 1:
        cells, sums = _build_histogram_by_sorting(cells.astype(np.int64)[None], sums)
    return _downcast_integers(cells), _downcast_integers(sums)


def find_best_splits(
    keys: np.ndarray,
    histogram: Histogram,
    n_inputs: int,
    ridge: int,
    min_child_size: int,
) -> tuple[Splits, np.ndarray]:
    """Return the best split for each node and the summed statistics of its children.

    The last statistic must sum to at least ``min_child_size`` in both children. The histogram must
    cover all rows of its nodes; nodes missing from it are omitted. Ties go to the first cell.
    """
    cells, sums = (np.asarray(array, np.int64) for array in histogram)
    input_starts = np.flatnonzero(np.diff(cells // N_BINS, prepend=-1))
    lengths = np.diff(input_starts, append=len(cells))
    totals = np.add.reduceat(sums, input_starts, axis=1)
    sums_with_resets = sums.copy()
    sums_with_resets[:, input_starts[1:]] -= totals[:, :-1]
    left = sums_with_resets.cumsum(axis=1)
    right = np.repeat(totals, lengths, axis=1) - left

    def score_node(node_sums: np.ndarray) -> np.ndarray:
        return node_sums[0].astype(float) ** 2 / np.maximum(node_sums[1] + ridge, 1)

    scores = (score_node(left) + score_node(right)) * (
        np.minimum(left[-1], right[-1]) >= min_child_size
    )
    node_starts = input_starts[
        np.flatnonzero(np.diff(cells[input_starts] // (n_inputs * N_BINS), prepend=-1))
    ]
    max_score = np.maximum.reduceat(scores, node_starts)
    max_indices = np.flatnonzero(
        scores == np.repeat(max_score, np.diff(node_starts, append=len(cells)))
    )
    best = max_indices[max_indices.searchsorted(node_starts)]

    parent_sums = left[:, best] + right[:, best]
    has_gain = max_score > score_node(parent_sums) * (1 + 1e-12)
    node, split_idx = np.divmod(cells[best], n_inputs * N_BINS)
    left_sums = np.where(has_gain, left[:, best], parent_sums)
    child_sums = np.stack([left_sums, parent_sums - left_sums], axis=2).reshape(
        len(sums), -1
    )
    threshold = np.where(has_gain, split_idx % N_BINS, N_BINS)
    values = child_sums[0] / np.maximum(child_sums[1] + ridge, 1)
    sizes = child_sums[-1] * np.repeat(has_gain, 2)
    gain = (max_score - score_node(parent_sums)) * has_gain
    return (
        Splits(keys[node], split_idx // N_BINS, threshold, gain, values, sizes),
        child_sums,
    )


def probability(log_odds: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _build_histogram_by_sorting(cells: np.ndarray, stats: np.ndarray) -> Histogram:
    # Sorting integers that pack the cell and entry index is several times faster than an argsort.
    index_bits = cells.shape[1].bit_length()
    packed = np.sort(cells << index_bits | np.arange(cells.shape[1]), axis=None)
    cells = packed >> index_bits
    indices = packed & (1 << index_bits) - 1
    cell_starts = np.flatnonzero(np.diff(cells, prepend=-1))
    return cells[cell_starts], np.add.reduceat(
        stats.take(indices, axis=1), cell_starts, 1, np.int64
    )


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(-1 - int(np.abs(values).max(initial=0))))


def _find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is not found."""
    indices = sorted_values.searchsorted(targets)
    return np.where(np.append(sorted_values, -1)[indices] == targets, indices, -1)
