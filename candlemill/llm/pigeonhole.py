"""Hamming distance self-join using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into ``m`` partitions and assign thresholds that sum to ``radius - m + 1``, where -1
skips a partition. Any two fingerprints within the radius are then within the threshold on at least
one partition, for any choice of partitions and thresholds. Both can therefore be tuned to minimise
candidates: partitions are derived from bit correlations, and thresholds are chosen per fingerprint.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import slice_by_size
from candlemill.llm.components import sparsify_edges
from candlemill.llm.fingerprints import FINGERPRINT_BITS, bit_mask
from candlemill.llm.skew import SLICE_MEMBERS, probe_buckets
from candlemill.llm.staging import materialise

# Each probe is a shuffled row, which costs about as much as verifying this many candidates.
PROBE_COST = 20
_HISTOGRAM_BITS = 11
_CANDIDATE_BATCH_SIZE = 500_000


@dataclass(frozen=True)
class BitPartition:
    """A subset of fingerprint bits, with statistics for estimating candidate counts.

    The bits are split into small groups. ``shares[g][value, d]`` is the fraction of fingerprints
    that differ from ``value`` in exactly ``d`` bits of group ``g``.
    """

    bits: tuple[int, ...]
    shares: tuple[np.ndarray, ...]

    def costs(
        self, fingerprints: np.ndarray, n_fingerprints: int, radius: int
    ) -> np.ndarray:
        """Estimate the cost of thresholds -1, 0, ..., ``radius`` for each fingerprint."""
        distances = range(radius + 1)
        distance_counts = np.zeros((len(fingerprints), radius + 1))
        distance_counts[:, 0] = n_fingerprints
        for group, shares in zip(batched(self.bits, _HISTOGRAM_BITS), self.shares):
            probs = shares[_project(fingerprints, group)]
            convolved = [
                np.vecdot(distance_counts[:, : d + 1], probs[:, d::-1])
                for d in distances
            ]
            distance_counts = np.column_stack(convolved)
        n_probes = np.array([comb(len(self.bits), d) for d in distances], float)
        return np.pad(
            np.cumsum(distance_counts + PROBE_COST * n_probes, axis=1), ((0, 0), (1, 0))
        )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    n_partitions: int | None = None,
    slice_members: int = SLICE_MEMBERS,
) -> DataFrame:
    """Return edges (``node``, ``parent``) with the same connectivity as all pairs within ``radius``.

    ``fingerprints`` must be materialised and deduplicated. Each task verifies its candidates and
    keeps a spanning forest, so the edge count of a dense cluster is linear in its size. The number
    of bit partitions only affects performance; by default it is derived from the fingerprint count.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the radius must lie between 0 and {FINGERPRINT_BITS - 1}")
    n_fingerprints = fingerprints.count()
    groups = group_bits(
        _bit_correlation(fingerprints, n_fingerprints),
        n_partitions or _choose_partition_count(n_fingerprints, radius),
    )
    partitions = _compute_partition_stats(fingerprints, groups, n_fingerprints, radius)
    masks = np.array([bit_mask(partition.bits) for partition in partitions])

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["fingerprint"].to_numpy()
            costs = [
                partition.costs(hashes, n_fingerprints, radius)
                for partition in partitions
            ]
            for part_id, thresholds in enumerate(allocate_thresholds(costs, radius)):
                for n_flipped in range(thresholds.max(initial=-1) + 1):
                    queries = hashes[thresholds >= n_flipped]
                    for bits in combinations(partitions[part_id].bits, n_flipped):
                        signature = (queries ^ bit_mask(bits)) & masks[part_id]
                        columns = [
                            queries,
                            np.full(len(queries), part_id, np.int32),
                            signature,
                        ]
                        yield pa.record_batch(
                            columns, ["fingerprint", "part", "signature"]
                        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = (
            pairs
            for batch in batches
            for pairs in _verify_candidate_pairs(batch, radius)
        )
        return (
            pa.record_batch(list(forest), ["node", "parent"])
            for forest in sparsify_edges(edges)
        )

    def bucket_key(signature: Column) -> Column:
        return F.xxhash64("part", signature).alias("bucket")

    fingerprint = F.col("fingerprint")
    exploded_masks = F.posexplode(F.lit(masks.tolist()).cast("array<long>")).alias(
        "part", "mask"
    )
    index = fingerprints.select(fingerprint, exploded_masks).select(
        bucket_key(fingerprint.bitwiseAND(F.col("mask"))), fingerprint.alias("member")
    )
    probes = fingerprints.mapInArrow(
        generate_probes, "fingerprint long, part int, signature long"
    ).select(bucket_key(F.col("signature")), "fingerprint")
    candidates = probe_buckets(index, probes, slice_members).drop("bucket")
    pruned = candidates.where(F.array_min("members") < fingerprint)
    # A retried task may produce a different forest, so commit each task's edges atomically
    # instead of shuffling them.
    return materialise(
        pruned.mapInArrow(verify_candidates, "node long, parent long"), "forests"
    )


def group_bits(correlation: np.ndarray, n_groups: int) -> list[tuple[int, ...]]:
    """Split bits into near-equal groups, greedily adding the most correlated unassigned bit to each.

    This confines skew to a few partitions, which threshold allocation can then skip.
    """
    abs_corr = np.abs(correlation) * (1 - np.eye(len(correlation)))
    remaining = list(range(len(correlation)))
    groups = []
    for size in map(len, np.array_split(remaining, n_groups)):
        group = [
            remaining.pop(abs_corr[np.ix_(remaining, remaining)].sum(axis=1).argmax())
        ]
        while len(group) < size:
            group.append(
                remaining.pop(abs_corr[np.ix_(remaining, group)].sum(axis=1).argmax())
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray], radius: int) -> np.ndarray:
    """Return the minimum-cost valid thresholds: one row per partition, one column per fingerprint.

    ``costs[p][f, t + 1]`` is the cost of threshold ``t``. This is a small knapsack problem in which
    threshold ``t`` uses ``t + 1`` units and the partitions must use ``radius + 1`` units in total.
    """
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[:, units::-1] + cost[:, : units + 1]
            for units in range(radius + 2)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    remaining = np.full(len(min_costs), radius + 1)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[np.arange(len(remaining)), remaining])
        remaining = remaining - allocated[-1]
    return np.array([remaining, *reversed(allocated)]) - 1


def _choose_partition_count(n_fingerprints: int, radius: int) -> int:
    """Return the lowest-cost partition count, assuming uniformly distributed fingerprints."""

    def estimate_cost(n_partitions: int) -> float:
        width = FINGERPRINT_BITS // n_partitions
        units = map(len, np.array_split(range(radius + 1), n_partitions))
        n_probes = sum(comb(width, n_flipped) for n in units for n_flipped in range(n))
        return n_probes * (PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, radius + 2), key=estimate_cost)


def _bit_correlation(fingerprints: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Compute the pairwise bit correlation matrix over all fingerprints."""

    def count_cooccurrences(hashes: np.ndarray) -> np.ndarray:
        bits = (hashes[:, None] >> np.arange(FINGERPRINT_BITS) & 1).astype(float)
        return bits.T @ bits

    joint_probs = _sum_over_batches(
        fingerprints, count_cooccurrences, (FINGERPRINT_BITS, FINGERPRINT_BITS)
    ) / max(n_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return covariance / np.outer(stddev, stddev)


def _compute_partition_stats(
    fingerprints: DataFrame,
    partitions: Sequence[tuple[int, ...]],
    n_fingerprints: int,
    radius: int,
) -> list[BitPartition]:
    groups = [group for bits in partitions for group in batched(bits, _HISTOGRAM_BITS)]
    values = np.arange(2**_HISTOGRAM_BITS, dtype=np.uint16)

    def build_histograms(hashes: np.ndarray) -> np.ndarray:
        return np.array(
            [np.bincount(_project(hashes, g), minlength=len(values)) for g in groups]
        )

    histograms = _sum_over_batches(
        fingerprints, build_histograms, (len(groups), len(values))
    ) / max(n_fingerprints, 1)
    distances = np.bitwise_count(values[:, None] ^ values)
    distance_probs = np.stack(
        [histograms @ (distances == d) for d in range(radius + 1)], axis=2
    )
    shares = dict(zip(groups, distance_probs))
    return [
        BitPartition(
            bits, tuple(shares[group] for group in batched(bits, _HISTOGRAM_BITS))
        )
        for bits in partitions
    ]


def _sum_over_batches(
    fingerprints: DataFrame, statistic, shape: tuple[int, int]
) -> np.ndarray:
    """Apply ``statistic`` to each batch and sum the resulting arrays of the given ``shape``."""

    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_stats = (statistic(batch["fingerprint"].to_numpy()) for batch in batches)
        total = sum(batch_stats, np.zeros(shape)).ravel()
        yield pa.record_batch([np.arange(total.size), total], ["cell", "amount"])

    partials = fingerprints.mapInArrow(partial_sum, "cell long, amount double")
    cells = partials.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    total = np.zeros(shape)
    total.flat[cells["cell"].to_numpy()] = cells["amount"].to_numpy()
    return total


def _project(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _verify_candidate_pairs(
    candidates: pa.RecordBatch, radius: int
) -> Iterator[np.ndarray]:
    """Yield pairs of each probe fingerprint and its smaller ``members`` within the radius."""
    sizes = pc.list_value_length(candidates["members"]).to_numpy()
    for span in slice_by_size(sizes, _CANDIDATE_BATCH_SIZE):
        queries = np.repeat(candidates["fingerprint"][span].to_numpy(), sizes[span])
        members = candidates["members"][span].flatten().to_numpy()
        is_match = (members < queries) & (
            np.bitwise_count((queries ^ members).view(np.uint64)) <= radius
        )
        yield np.stack([queries[is_match], members[is_match]])
