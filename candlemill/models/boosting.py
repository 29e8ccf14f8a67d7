"""Train gradient-boosted trees for many pairs, folds and hyperparameters in shared Spark passes.

The binned shards stay cached on the executors. In each pass, a task assigns its rows to nodes using
the existing splits and builds histograms for one level of every configuration's current tree. The
histograms are aggregated per model on the executors, and only the best splits are collected to the
driver. Row margins are updated with the finished trees every few passes, and checkpointed every
few rounds.

A grid search takes over a thousand short passes. Like MLlib's iterative algorithms, they use RDDs,
because planning a query per pass would cost more than building one level's histograms for a
hundred thousand rows.
"""

import gc
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame

from candlemill.models.binning import ModelBatch, unpack_shard
from candlemill.models.candidates import BoostedTrees
from candlemill.models.splits import (
    FAN_IN,
    N_BINS,
    TREE_SHIFT,
    Splits,
    Histogram,
    find_best_splits,
    merge_histograms,
    probability,
    root_keys,
    build_split_row,
)
from candlemill.sources.folders import rolling_checkpoint

# Maximum histogram cells per pass, which bounds each task's memory use and shuffle output.
CELLS_PER_PASS = 2**22
_NODES_PER_TASK = 128
_PASSES_PER_REFRESH = 12
_REFRESHES_PER_CHECKPOINT = 4
# Fixed-point scale for gradients. A leaf's L2 penalty and minimum Hessian sum are both 1.
_FIXED_POINT_SCALE = 2**20
_OBJECT_COUNT_THRESHOLD = 20_000

# A shard as ((model, bins, labels), margins). Margins are log odds, shaped (n_parts, n_rows).
_Rows = tuple[tuple[int, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class BoostingPart:
    """A boosting run shared by ``members``, candidates that differ only in ``n_estimators``."""

    members: dict[int, BoostedTrees]
    rounds: int
    depth: int
    rate: float

    def scores(
        self, splits: Splits, bins: np.ndarray, prior: float
    ) -> dict[int, np.ndarray]:
        """Predict each member's probabilities from the prior log odds and its prefix of trees."""
        tree_sum = 0.0
        probs_by_round = dict.fromkeys(
            member.n_estimators for member in self.members.values()
        )
        for tree, levels in splits.descend(bins):
            tree_sum = tree_sum + splits.values.take(levels[-1])
            if tree + 1 in probs_by_round:
                probs_by_round[tree + 1] = probability(prior + tree_sum)
        return {
            idx: probs_by_round[member.n_estimators]
            for idx, member in self.members.items()
        }


class BoostingPlan:
    """Deduplicated boosting runs for a set of candidates: short models are prefixes of long ones."""

    def __init__(self, candidates: Sequence[BoostedTrees]):
        candidates_by_params = defaultdict(dict)
        for idx, candidate in enumerate(candidates):
            candidates_by_params[candidate.max_depth, candidate.learning_rate][
                idx
            ] = candidate
        self.parts = [
            BoostingPart(
                members,
                max(member.n_estimators for member in members.values()),
                *params,
            )
            for params, members in candidates_by_params.items()
        ]

    def load(self, n_rows: int, width: int) -> float:
        """Estimate the fraction of ``CELLS_PER_PASS`` that one model's widest levels can use."""
        n_nodes = sum(min(2 ** max(part.depth - 2, 0), n_rows) for part in self.parts)
        return n_nodes * width * N_BINS / CELLS_PER_PASS

    def grow(self, model_batch: ModelBatch) -> DataFrame:
        """Train a batch of models and return the splits for every ``model`` and ``part``."""
        spark = model_batch.shards.sparkSession
        frontier = _Frontier(model_batch, self.parts)
        priors = model_batch.priors
        n_parts = len(self.parts)
        build_histograms = _pickle_once(_LevelState.tallies_of)
        find_splits = _pickle_once(_find_partition_splits)
        with rolling_checkpoint(spark) as checkpoint, ExitStack() as cleanup:
            shards = _cache_unbatched(
                model_batch.shards.rdd.map(
                    lambda row: (row[0], *unpack_shard(row[2])[:2])
                )
            )
            margins = _cache_unbatched(
                shards.map(
                    lambda shard: np.full((n_parts, len(shard[2])), priors[shard[0]])
                )
            )
            cleanup.callback(shards.unpersist)
            cleanup.callback(lambda: margins.unpersist())
            for refresh in count(1):
                rows = shards.zip(margins)
                for _ in range(_PASSES_PER_REFRESH):
                    level = frontier.next_level()
                    histograms = rows.mapPartitionsWithIndex(
                        partial(build_histograms, level.as_data())
                    )
                    partitioned = _partition_by_model(
                        histograms, model_batch, len(level.keys)
                    )
                    best_splits = partitioned.mapPartitions(
                        partial(find_splits, level.keys, model_batch.width)
                    )
                    frontier.split(level.keys, Splits.joined(best_splits.collect()))
                    if frontier.is_done:
                        return spark.createDataFrame(frontier.table())
                stale_margins, margins = margins, _cache_unbatched(
                    rows.map(frontier.retire().margins)
                )
                if refresh % _REFRESHES_PER_CHECKPOINT:
                    margins.count()
                else:
                    checkpoint(margins)
                stale_margins.unpersist()


class _LevelState(NamedTuple):
    """Per-pass task state: nodes to split, their trees, and finished trees not yet in the margins.

    Tree IDs encode the model, part and round, with ``stride`` IDs reserved per model and part.
    """

    keys: np.ndarray
    growing: Splits
    finished: Splits
    n_parts: int
    stride: int
    width: int

    def as_data(self) -> tuple:
        """Convert the state to plain tuples, which serialize without their class definitions."""
        keys, growing, finished, *dimensions = self
        return keys, tuple(growing), tuple(finished), *dimensions

    @classmethod
    def tallies_of(
        cls, data: tuple, partition_id: int, shards: Iterable[_Rows]
    ) -> Iterator[tuple]:
        """Rebuild the state from the output of :meth:`as_data` and call :meth:`tallies`."""
        keys, growing, finished, *dimensions = data
        return cls(keys, Splits(*growing), Splits(*finished), *dimensions).tallies(
            partition_id, shards
        )

    def margins(self, rows: _Rows) -> np.ndarray:
        """Return a shard's margins with the finished trees' predictions added."""
        (model, bins, _), margins = rows
        margins = margins.copy()
        trees = self.finished.take(self._span(self.finished.key, model))
        for tree, levels in trees.descend(bins):
            margins[self._part(tree)] += trees.values.take(levels[-1])
        return margins

    def tallies(
        self, partition_id: int, shards: Iterable[_Rows]
    ) -> Iterator[tuple[tuple, Histogram]]:
        """Yield one histogram per model with shards in this partition and nodes in this level."""
        _freeze_gc()
        for model, model_shards in groupby(shards, lambda rows: rows[0][0]):
            span = self._span(self.keys, model)
            if span.start < span.stop:
                yield (model, partition_id), _delta_encode(
                    self._tally(model_shards, span)
                )

    def _tally(self, shards: Iterator[_Rows], span: slice) -> Histogram:
        keys = self.keys[span]
        sums = np.zeros((self.width, 1 + len(keys), N_BINS), complex)
        for shard in shards:
            self._add(shard, keys, sums.reshape(self.width, -1))
        node_sums = sums[:, 1:].swapaxes(0, 1).ravel()
        nonempty_cells = np.flatnonzero(node_sums.imag > 0)
        stats = np.array(
            [node_sums.real[nonempty_cells], node_sums.imag[nonempty_cells]], np.int64
        )
        return merge_histograms(
            (nonempty_cells + span.start * self.width * N_BINS, stats)
        )

    def _add(self, shard: _Rows, keys: np.ndarray, sums: np.ndarray) -> None:
        """Accumulate a shard's gradients and Hessians into ``sums`` by feature, node and bin.

        Rows outside the nodes in ``keys`` go to a dummy node at index 0. Each gradient and Hessian
        is packed into one complex number, so a single operation sums both.
        """
        (model, bins, labels), margins = shard[0], self.margins(shard)
        trees = self.growing.take(self._span(self.growing.key, model))
        grad_hess = np.empty(len(labels), complex)
        cells = np.empty(len(labels), np.intp)
        for tree, nodes in trees.locate(keys, bins):
            p = probability(margins[self._part(tree)])
            grad_hess.real = np.rint((labels - p) * _FIXED_POINT_SCALE)
            grad_hess.imag = np.floor(p * (1 - p) * _FIXED_POINT_SCALE + 1)
            # Process one feature at a time so the arrays fit in the CPU cache.
            node_offsets = (nodes + 1) * N_BINS
            for feature_sums, feature_bins in zip(sums, bins):
                np.add.at(
                    feature_sums,
                    np.add(node_offsets, feature_bins, out=cells),
                    grad_hess,
                )

    def _part(self, tree: int) -> int:
        return tree // self.stride % self.n_parts

    def _span(self, keys: np.ndarray, model: int) -> slice:
        keys_per_model = self.n_parts * self.stride << TREE_SHIFT
        return slice(
            *keys.searchsorted([model * keys_per_model, (model + 1) * keys_per_model])
        )


class _Frontier:
    """Driver-side training state: the splits found so far and the nodes still to be split."""

    def __init__(self, model_batch: ModelBatch, parts: Sequence[BoostingPart]):
        runs = [(part.rounds, part.depth, part.rate) for part in parts] * len(
            model_batch.priors
        )
        self._rounds, self._depth, self._rate = map(np.array, zip(*runs))
        self._n_parts, self._stride, self._width = (
            len(parts),
            int(self._rounds.max()),
            model_batch.width,
        )
        self._waiting = root_keys(np.arange(len(runs)) * self._stride)
        self._growing = self._finished = Splits.joined([])
        self._retired = []

    @property
    def is_done(self) -> bool:
        return not len(self._waiting)

    def next_level(self) -> _LevelState:
        """Return the state for the most recently queued nodes.

        Depth-first order keeps the number of pending nodes small, even in very deep trees.
        """
        max_nodes = math.ceil(CELLS_PER_PASS / (self._width * N_BINS))
        keys = np.sort(self._waiting[-max_nodes:])
        return _LevelState(
            keys,
            self._growing,
            self._finished,
            self._n_parts,
            self._stride,
            self._width,
        )

    def retire(self) -> _LevelState:
        """Archive the finished trees and return the last state that includes them.

        Later passes rely on the margins computed from that state instead of on these trees.
        """
        level = self.next_level()
        self._retired.append(self._finished)
        self._finished = Splits.joined([])
        return level

    def split(self, processed_keys: np.ndarray, level: Splits) -> None:
        """Record the processed nodes' splits and queue the children that can be split further."""
        run_ids = (level.children() >> TREE_SHIFT) // self._stride
        is_splittable = (level.sizes >= 2 * _FIXED_POINT_SCALE) & level.above(
            self._depth[run_ids]
        )
        self._waiting = np.append(
            self._waiting[: -len(processed_keys)], level.children()[is_splittable]
        )
        scaled_splits = level._replace(
            values=self._rate[run_ids] * level.values, sizes=level.sizes * is_splittable
        )
        self._finish_trees(Splits.joined([self._growing, scaled_splits]))

    def table(self) -> pa.Table:
        """Return one row of splits per model and part, with trees indexed by boosting round."""
        splits = Splits.joined([*self._retired, self._finished])
        run_ids, local_keys = np.divmod(splits.key, self._stride << TREE_SHIFT)
        splits, run_offsets = splits._replace(key=local_keys), run_ids.searchsorted(
            range(len(self._rounds) + 1)
        )
        return pa.concat_tables(
            build_split_row(*divmod(run_id, self._n_parts), splits.take(slice(*span)))
            for run_id, span in enumerate(pairwise(run_offsets))
        )

    def _finish_trees(self, splits: Splits) -> None:
        """Mark trees with no pending nodes as finished and queue the next round's root nodes."""
        tree_ids = splits.key >> TREE_SHIFT
        is_growing = np.isin(tree_ids, self._waiting >> TREE_SHIFT)
        self._growing = splits.take(is_growing)
        self._finished = Splits.joined([self._finished, splits.take(~is_growing)])
        finished_ids = np.unique(tree_ids[~is_growing])
        next_ids = (
            finished_ids[
                finished_ids % self._stride + 1
                < self._rounds[finished_ids // self._stride]
            ]
            + 1
        )
        self._waiting = np.append(self._waiting, root_keys(next_ids))


def _pickle_once(func: Callable) -> Callable:
    """Wrap ``func`` so that it is pickled once up front instead of on every pass."""
    pickled_func = cloudpickle.dumps(func)
    return lambda *args: pickle.loads(pickled_func)(*args)


def _freeze_gc() -> None:
    """Exclude long-lived objects from garbage collection.

    Workers run a full collection after every task, and scanning their loaded modules takes longer
    than the pass itself.
    """
    if len(gc.get_objects(generation=2)) > _OBJECT_COUNT_THRESHOLD:
        gc.freeze()


def _cache_unbatched(rdd: RDD) -> RDD:
    """Cache an RDD unbatched, so zipping two such RDDs avoids reserializing them in Python."""
    return rdd._reserialize(CPickleSerializer()).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _delta_encode(histogram: Histogram) -> Histogram:
    """Delta-encode a histogram's cell indices so they compress far better in the shuffle."""
    return np.ediff1d(histogram[0], to_begin=histogram[0][:1]), histogram[1]


def _sum_encoded_histograms(encoded: Iterable[Histogram]) -> Histogram:
    """Decode and sum histograms encoded by :func:`_delta_encode`."""
    return merge_histograms(*((deltas.cumsum(), sums) for deltas, sums in encoded))


def _partition_by_model(tallies: RDD, model_batch: ModelBatch, n_nodes: int) -> RDD:
    """Pre-aggregate to at most about ``FAN_IN`` histograms per model, then partition by model."""
    n_histograms = model_batch.most_tasks
    while n_histograms > FAN_IN:
        n_histograms = math.ceil(n_histograms / FAN_IN)
        rekeyed = tallies.map(lambda kv: ((kv[0][0], kv[0][1] // FAN_IN), kv[1]))
        tallies = rekeyed.reduceByKey(
            lambda *encoded: _delta_encode(_sum_encoded_histograms(encoded)),
            n_histograms,
        )
    n_partitions = min(
        len(model_batch.priors),
        model_batch.n_tasks,
        math.ceil(n_nodes / _NODES_PER_TASK),
    )
    return tallies.partitionBy(n_partitions, itemgetter(0))


def _find_partition_splits(
    keys: np.ndarray, width: int, tallies: Iterable[tuple[tuple, Histogram]]
) -> Iterator[tuple]:
    """Find the best splits for the models in a partition and yield them as one plain tuple."""
    histograms_by_model = defaultdict(list)
    for (model, _), histogram in tallies:
        histograms_by_model[model].append(histogram)
    best_splits = (
        find_best_splits(
            keys,
            _sum_encoded_histograms(histograms),
            width,
            _FIXED_POINT_SCALE,
            _FIXED_POINT_SCALE,
        )[0]
        for histograms in histograms_by_model.values()
    )
    node_keys, features, split_bins, *stats = Splits.joined(best_splits)
    yield node_keys, features.astype(np.int16), split_bins.astype(np.int8), *stats
