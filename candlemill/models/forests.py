"""Train random forests for many pairs, folds and hyperparameters in shared Spark passes.

The binned shards stay cached on the executors, and no state is stored per row and tree: a row's
node is derived from the existing splits, while bootstrap weights and per-node feature subsets come
from seeded hashes. In each pass, every shard builds histograms for one level of all trees, which
are aggregated by model and part to find the best splits. The top levels and all large nodes are
trained this way. Small, deep nodes are too numerous for distributed histograms, so their rows are
shuffled once into size-bounded buckets, where the remaining subtrees are trained locally.

A model's splits so far are materialized level by level and joined to its shards as the ``crown``
column, so splits are never collected to the driver.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.models.binning import ModelBatch, unpack_shard
from candlemill.models.candidates import RandomForest
from candlemill.models.splits import (
    FAN_IN,
    N_BINS,
    SPLIT_SCHEMA,
    TREE_SHIFT,
    Splits,
    Histogram,
    build_histogram,
    find_best_splits,
    merge_histograms,
    probability,
    root_keys,
    build_split_row,
)
from candlemill.session import cached
from candlemill.sources.folders import LARGE_ROW_PARQUET_OPTIONS, materialize

TREES_PER_PART = 25
SUMMED_LEVELS = 5
# Maximum rows in a locally trained node. A bucket holds fewer than twice this many.
LOT_ROWS = 65_536
# Maximum distributed splits per model batch, which bounds the histograms shuffled in a pass.
_MAX_SPLITS_PER_BATCH = 2**22
_BUCKETS_PER_TASK = 64
_ENTRY_BATCH_SIZE = 65_536
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])

_PACKET_SCHEMA = pa.schema(
    {
        "model": pa.int32(),
        "part": pa.int32(),
        "group": pa.int64(),
        "packet": pa.binary(),
    }
)
_LEVEL_SCHEMA = SPLIT_SCHEMA.append(pa.field("goes_on", pa.bool_()))


@dataclass(frozen=True)
class ForestPart:
    """A range of ``trees`` shared by ``members``, forests with the same minimum leaf size.

    An *entry* is a row in a tree's bootstrap sample. It consists of the row index, its node and
    its statistics (weighted label, weight and count).
    """

    members: dict[int, RandomForest]
    trees: range
    depth: int
    leaf: int
    seed: int

    def draws(self, tree: int, row_keys: np.ndarray) -> np.ndarray:
        """Return each row's Poisson-distributed bootstrap weight for the tree."""
        (hashes,) = _hash_key_pairs(self.seed, root_keys(np.array([tree])), row_keys)
        return _POISSON_CDF.searchsorted(hashes / 2.0**64)

    def tried(self, keys: np.ndarray, n_features: int) -> np.ndarray:
        """Sample the subset of features that each node may split on."""
        return _hash_key_pairs(~self.seed, keys, np.arange(n_features)).argsort()[
            :, : math.isqrt(n_features)
        ]

    def entries(
        self, top_splits: Splits, keys: np.ndarray, shard: tuple
    ) -> list[np.ndarray]:
        """Return the rows, nodes and statistics of a shard's entries in unsplit nodes ``keys``."""
        (bins, labels, row_keys), tree_entries = shard, []
        for tree, nodes in top_splits.locate(keys, bins):
            rows = np.flatnonzero(nodes >= 0)
            tree_weights = self.draws(tree, row_keys[rows]).astype(np.int8)
            in_bag = np.flatnonzero(tree_weights > 0)
            tree_entries.append(
                (rows[in_bag], nodes[rows[in_bag]], tree_weights[in_bag])
            )
        rows, nodes, weights = map(np.concatenate, zip(*tree_entries))
        return [
            rows,
            nodes,
            np.array([weights * labels[rows], weights, np.ones_like(weights)]),
        ]

    def tally(
        self, keys: np.ndarray, bins: np.ndarray, entries: Sequence[np.ndarray]
    ) -> Histogram:
        (rows, nodes, stats), (n_features, n_rows) = entries, bins.shape
        features = self.tried(keys, n_features).T.take(nodes, axis=1)
        cells = (nodes * n_features + features) * N_BINS + bins.take(
            features * n_rows + rows
        )
        return build_histogram(cells, stats, len(keys) * n_features * N_BINS)

    def tally_shard(
        self, top_splits: Splits, keys: np.ndarray, shard: tuple
    ) -> Histogram:
        """Build a shard's histogram for the unsplit nodes ``keys``, a few trees at a time."""
        bins = shard[0]
        tree_ids = keys >> TREE_SHIFT
        histograms = []
        chunk_ids = (tree_ids - tree_ids[0]) // max(
            _ENTRY_BATCH_SIZE // bins.shape[1], 1
        )
        for start, stop in pairwise(
            [*np.unique(chunk_ids, return_index=True)[1], len(keys)]
        ):
            chunk_keys = keys[start:stop]
            cells, sums = self.tally(
                chunk_keys, bins, self.entries(top_splits, chunk_keys, shard)
            )
            histograms.append((cells + start * len(bins) * N_BINS, sums))
        return tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*histograms))

    def choose(self, keys: np.ndarray, histogram: Histogram, n_features: int) -> Splits:
        """Find the best splits for one level.

        Up to the depth limit, a child is split further if it contains both classes and enough
        rows for two leaves.
        """
        splits, child_stats = find_best_splits(
            keys, histogram, n_features, 0, self.leaf
        )
        is_splittable = (
            (0 < child_stats[0])
            & (child_stats[0] < child_stats[1])
            & (child_stats[2] >= 2 * self.leaf)
        )
        return splits._replace(
            sizes=splits.sizes * (is_splittable & splits.above(self.depth))
        )

    def finish(
        self, node_keys: np.ndarray, bins: np.ndarray, stats: np.ndarray
    ) -> Splits:
        """Train small nodes' subtrees from the keys, bins and statistics of all their entries."""
        keys, nodes = np.unique(node_keys, return_inverse=True)
        rows, levels = np.arange(len(nodes)), []
        while len(rows):
            level = self.choose(
                keys, self.tally(keys, bins, (rows, nodes, stats)), len(bins)
            )
            row_bins = bins.take(level.input[nodes] * bins.shape[1] + rows)
            child_idx = 2 * nodes + (row_bins > level.bin[nodes])
            is_splittable = level.sizes > 0
            active_idx = np.flatnonzero(is_splittable[child_idx])
            keys = level.children()[is_splittable]
            nodes = (np.cumsum(is_splittable) - 1)[child_idx[active_idx]]
            rows = rows[active_idx]
            stats = stats.take(active_idx, axis=1)
            levels.append(level)
        return Splits.joined(levels)

    def scores(
        self, splits: Splits, bins: np.ndarray, prior: float
    ) -> dict[int, np.ndarray]:
        """Return this part's contribution to each member's predicted probability for every row.

        Trees are truncated to each member's depth. A tree with an empty bootstrap sample predicts
        the prior probability.
        """
        votes = {
            forest.depth: np.zeros(bins.shape[1]) for forest in self.members.values()
        }
        n_empty_trees = len(self.trees)
        for _, levels in splits.descend(bins):
            n_empty_trees -= 1
            for depth, total in votes.items():
                total += splits.values.take(levels[:depth][-1])
        prior_votes = n_empty_trees * probability(prior)
        return {
            idx: (votes[member.depth] + prior_votes) / member.n_estimators
            for idx, member in self.members.items()
        }


class ForestLearner:
    """Trains shared trees once, deriving smaller and shallower forests by truncating larger ones."""

    def __init__(self, candidates: Sequence[RandomForest], seed: int):
        candidates_by_leaf_size = defaultdict(dict)
        self.parts = []
        for idx, candidate in enumerate(candidates):
            candidates_by_leaf_size[candidate.min_samples_leaf][idx] = candidate
        for leaf_size, members in candidates_by_leaf_size.items():
            tree_counts = {member.n_estimators for member in members.values()}
            for start, stop in pairwise(
                sorted({*range(0, max(tree_counts), TREES_PER_PART), *tree_counts})
            ):
                part_members = {
                    i: member
                    for i, member in members.items()
                    if member.n_estimators >= stop
                }
                depth = max(member.depth for member in part_members.values())
                self.parts.append(
                    ForestPart(part_members, range(start, stop), depth, leaf_size, seed)
                )

    def load(self, n_rows: int, n_features: int) -> float:
        """Estimate the fraction of a batch's distributed split budget that one model can use."""
        n_nodes = sum(
            len(part.trees)
            * min(2**part.depth, 2**SUMMED_LEVELS + part.depth * n_rows // LOT_ROWS)
            for part in self.parts
        )
        return n_nodes / _MAX_SPLITS_PER_BATCH

    def grow(self, model_batch: ModelBatch) -> DataFrame:
        """Train a batch of models and return the splits for every ``model`` and ``part``."""
        top_levels = _TopLevels(
            self.parts, model_batch.width, LOT_ROWS, SPLIT_SCHEMA.empty_table()
        )
        top_splits_df = None
        with cached(model_batch.shards):
            while True:
                level_df = materialize(
                    _grow_next_level(model_batch, top_levels, top_splits_df),
                    "splits",
                    **LARGE_ROW_PARQUET_OPTIONS,
                )
                splits_df = level_df.drop("goes_on")
                top_splits_df = (
                    splits_df
                    if top_splits_df is None
                    else top_splits_df.unionByName(splits_df)
                )
                if not level_df.agg(F.bool_or("goes_on")).first()[0]:
                    break
        if max(part.depth for part in self.parts) <= SUMMED_LEVELS:
            return top_splits_df
        return top_splits_df.unionByName(
            _grow_subtrees(model_batch, top_levels, top_splits_df)
        )


@dataclass
class _TopLevels:
    """The ``splits`` from distributed passes so far, and the executor steps that extend them.

    A ``place`` argument is an index into ``parts``.
    """

    parts: Sequence[ForestPart]
    width: int
    lot_rows: int
    splits: pa.Table

    def is_summed(self, splits: Splits) -> np.ndarray:
        """Return a mask of the child nodes that are split in a distributed pass."""
        return splits.sizes > np.where(splits.above(SUMMED_LEVELS), 0, self.lot_rows)

    def tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the next level's histogram for each shard and part."""
        for model, shard_id, shard in _shards(batches):
            for part_idx, part in enumerate(self.parts):
                top_splits, keys = self._open_nodes(model, part_idx)
                if len(keys):
                    histogram = part.tally_shard(top_splits, keys, shard)
                    yield _serialize_packets(
                        model,
                        part_idx,
                        {shard_id // FAN_IN: merge_histograms(histogram)},
                    )

    def choose(self, histograms: pa.Table) -> pa.Table:
        """Find the next level's splits for one model and part."""
        model, part_idx = _get_model_and_part(histograms)
        _, keys = self._open_nodes(model, part_idx)
        level = self.parts[part_idx].choose(
            keys, merge_histograms(*_deserialize_packets(histograms)), self.width
        )
        return build_split_row(model, part_idx, level)

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield small nodes' entries, with their node keys and bins, per shard, part and bucket."""
        for model, _, unsorted_shard in _shards(batches):
            # Sorting gives correlated features long runs of equal values, which compress very well.
            row_order = np.lexsort(unsorted_shard[0][::-1])
            shard = tuple(column.take(row_order, axis=-1) for column in unsorted_shard)
            for part_idx, part in enumerate(self.parts):
                top_splits = self._upper(model, part_idx)
                is_small = (top_splits.sizes > 0) & ~self.is_summed(top_splits)
                keys, sizes = (
                    top_splits.children()[is_small],
                    top_splits.sizes[is_small],
                )
                if not len(keys):
                    continue
                rows, nodes, stats = part.entries(top_splits, keys, shard)
                entry_order = np.argsort(
                    nodes.astype(np.min_scalar_type(len(keys))), kind="stable"
                )
                node_to_bucket = (np.cumsum(sizes) - sizes) // self.lot_rows
                bucket_ids, bucket_starts = np.unique(
                    node_to_bucket[nodes[entry_order]], return_index=True
                )
                payloads = (
                    _compress_entries(
                        keys[nodes[entry_idx]],
                        shard[0].take(rows[entry_idx], 1),
                        stats.take(entry_idx, 1),
                    )
                    for entry_idx in np.split(entry_order, bucket_starts[1:])
                )
                yield _serialize_packets(
                    model, part_idx, dict(zip(bucket_ids.tolist(), payloads))
                )

    def finish(self, bucket: pa.Table) -> pa.Table:
        """Train the subtrees in one bucket and return their splits."""
        model, part_idx = _get_model_and_part(bucket)
        shard_entries = (
            _decompress_entries(*payload) for payload in _deserialize_packets(bucket)
        )
        entries = (np.concatenate(arrays, axis=-1) for arrays in zip(*shard_entries))
        return build_split_row(model, part_idx, self.parts[part_idx].finish(*entries))

    def _upper(self, model: int, place: int) -> Splits:
        mask = pc.and_(
            pc.equal(self.splits["model"], model), pc.equal(self.splits["part"], place)
        )
        return Splits.of(self.splits.filter(mask))

    def _open_nodes(self, model: int, place: int) -> tuple[Splits, np.ndarray]:
        top_splits = self._upper(model, place)
        if not len(self.splits):
            return top_splits, root_keys(np.array(self.parts[place].trees))
        return top_splits, np.setdiff1d(
            top_splits.children()[self.is_summed(top_splits)], top_splits.key
        )


def _map_shards(
    step: Callable,
    model_batch: ModelBatch,
    top_levels: _TopLevels,
    top_splits_df: DataFrame | None,
) -> DataFrame:
    """Map each shard to packets with a :class:`_TopLevels` method, given its model's splits."""
    shard_cols = ["model", "shard", "rows"]
    schema = from_arrow_schema(_PACKET_SCHEMA)
    if top_splits_df is None:
        return model_batch.shards.select(shard_cols).mapInArrow(
            lambda batches: step(top_levels, batches), schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            splits = pa.Table.from_struct_array(shard["crown"].flatten())
            yield from step(
                replace(top_levels, splits=splits), [shard.select(shard_cols)]
            )

    model_splits_df = top_splits_df.groupBy("model").agg(
        F.collect_list(F.struct(*SPLIT_SCHEMA.names)).alias("crown")
    )
    replicated_df = model_splits_df.join(
        F.broadcast(model_batch.shards.select("model", "task").distinct()), "model"
    )
    # Co-partition with the shards to avoid shuffling them. The hint prevents a broadcast join.
    copartitioned_df = replicated_df.repartitionById(model_batch.n_tasks, "task").hint(
        "shuffle_hash"
    )
    return model_batch.shards.join(
        copartitioned_df, ["task", "model"], "left"
    ).mapInArrow(process_partition, schema)


def _grow_next_level(
    model_batch: ModelBatch, top_levels: _TopLevels, top_splits_df: DataFrame | None
) -> DataFrame:
    """Run one distributed pass and return the next level's splits.

    The ``goes_on`` column flags splits whose children need another pass. Each model's histograms
    are merged by tree aggregation with bounded fan-in.
    """

    def merge_group(group: pa.Table) -> pa.Table:
        merged = {
            group["group"][0].as_py()
            // FAN_IN: merge_histograms(*_deserialize_packets(group))
        }
        return pa.table(_serialize_packets(*_get_model_and_part(group), merged))

    def find_splits(group: pa.Table, top_splits: pa.Table) -> pa.Table:
        if not len(group):
            return _LEVEL_SCHEMA.empty_table()
        level = replace(top_levels, splits=top_splits).choose(group)
        return level.append_column(
            "goes_on", [[top_levels.is_summed(Splits.of(level)).any()]]
        )

    histograms_df = _map_shards(
        _TopLevels.tally, model_batch, top_levels, top_splits_df
    )
    n_histograms = model_batch.most_shards
    while n_histograms > FAN_IN:
        histograms_df = histograms_df.groupBy("model", "part", "group").applyInArrow(
            merge_group, histograms_df.schema
        )
        n_histograms = math.ceil(n_histograms / FAN_IN)
    grouped = histograms_df.groupBy("model", "part")
    schema = from_arrow_schema(_LEVEL_SCHEMA)
    if top_splits_df is None:
        return grouped.applyInArrow(
            lambda group: find_splits(group, top_levels.splits), schema
        )
    return grouped.cogroup(top_splits_df.groupBy("model", "part")).applyInArrow(
        find_splits, schema
    )


def _grow_subtrees(
    model_batch: ModelBatch, top_levels: _TopLevels, top_splits_df: DataFrame
) -> DataFrame:
    # Buckets are compute-heavy for their size, so size partitions by bucket count, not by bytes.
    n_buckets = (
        model_batch.n_rows
        * sum(len(part.trees) for part in top_levels.parts)
        // top_levels.lot_rows
    )
    n_partitions = 3 * model_batch.n_tasks + n_buckets // _BUCKETS_PER_TASK
    entries_df = _map_shards(_TopLevels.deal, model_batch, top_levels, top_splits_df)
    buckets = entries_df.repartition(n_partitions, "model", "part", "group").groupBy(
        "model", "part", "group"
    )
    return buckets.applyInArrow(
        lambda bucket: top_levels.finish(bucket), from_arrow_schema(SPLIT_SCHEMA)
    )


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, tuple]]:
    for batch in batches:
        for model, shard_id, payload in zip(*batch.columns):
            yield model.as_py(), shard_id.as_py(), unpack_shard(payload.as_py())


def _serialize_packets(
    model: int, place: int, payloads_by_group: dict[int, tuple]
) -> pa.RecordBatch:
    rows = [
        {"model": model, "part": place, "group": group, "packet": pickle.dumps(payload)}
        for group, payload in payloads_by_group.items()
        if len(payload[0])
    ]
    return pa.RecordBatch.from_pylist(rows, _PACKET_SCHEMA)


def _compress_entries(
    node_keys: np.ndarray, bins: np.ndarray, stats: np.ndarray
) -> tuple:
    """Compress entries sorted by node, using run-length encoding for keys and zstd for the rest."""
    run_starts = np.flatnonzero(np.diff(node_keys, prepend=-1))
    matrix = np.vstack([bins, 2 * stats[1] + (stats[0] > 0)], dtype=np.int8)
    compressed = pa.compress(matrix.tobytes(), "zstd", asbytes=True)
    counts = np.diff(run_starts, append=len(node_keys))
    return node_keys[run_starts].tolist(), counts.tolist(), len(matrix), compressed


def _decompress_entries(
    keys: list[int], counts: list[int], n_fields: int, compressed: bytes
) -> tuple:
    """Restore the node keys, bins and statistics encoded by :func:`_compress_entries`."""
    buffer = pa.decompress(compressed, n_fields * sum(counts), "zstd")
    matrix = np.frombuffer(buffer, np.int8).reshape(n_fields, -1)
    weights, labels = matrix[-1] >> 1, matrix[-1] & 1
    stats = np.array([weights * labels, weights, np.ones_like(weights)])
    return np.repeat(keys, counts), matrix[:-1], stats


def _deserialize_packets(packets: pa.Table) -> list[tuple]:
    return [pickle.loads(packet.as_py()) for packet in packets["packet"]]


def _get_model_and_part(packets: pa.Table) -> tuple[int, int]:
    return packets["model"][0].as_py(), packets["part"][0].as_py()


def _hash_key_pairs(
    seed: int, left_keys: np.ndarray, right_keys: np.ndarray
) -> np.ndarray:
    """Return a seeded 64-bit hash for every combination of a left key and a right key."""
    salted = _split_mix(_split_mix(np.array([seed])) ^ left_keys.astype(np.uint64))
    return _split_mix(salted[:, None] ^ right_keys.astype(np.uint64))


def _split_mix(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator (Steele, Lea and Flood, 2014)."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31
