"""Exact top-k search by integer inner product, with the threshold algorithm of Fagin et al. (2003).

Spark partitions the rows into shards and the queries into blocks, and a task searches one shard for
one block. It scans the shard's sorted per-dimension lists from both ends, fully scores each new
row, and terminates a query early once no unseen row can match its k-th result.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

QUANTISATION_SCALE = 256
SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096
# Above this vector length, shards and blocks hold proportionally fewer vectors.
_TYPICAL_VECTOR_LENGTH = 128
_MAX_ROWS_PER_STEP = 1_024
_NO_SCORE = np.iinfo(np.int64).min


def nearest_by_inner_product(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 5,
    scale: float = QUANTISATION_SCALE,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` rows.

    Both inputs have a ``vec_id`` and an ``embedding``, whose components are quantised to
    ``floor(scale * x)``. Ties go to the smaller id, and a query never matches its own id.

    A row is excluded if its id or vector is null, or a component is null, not finite or too large
    for 64 bits; scores are clamped to that range. Shorter vectors are zero-padded, duplicate ids
    are deduplicated by keeping the greatest vector, and other columns are ignored. Vectors are
    bucketed by length, so an unusually long one doesn't enlarge the tiles of the others.
    """
    if k < 1:
        raise ValueError("k must be positive")
    shards, n_shards = _bucket_vectors(rows, scale, shard_rows)
    blocks, n_blocks = _bucket_vectors(queries, scale, block_queries)

    def group_by_tile(
        df: DataFrame, bucket_col: str, other_col: str, n_other: int
    ) -> GroupedData:
        replicated = df.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        )
        return replicated.withColumnRenamed("lot", bucket_col).groupBy("shard", "block")

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids = block["vec_id"].to_numpy()
        ids = shard["vec_id"].to_numpy()
        # Drop dimensions present on only one side, as they would be multiplied by zero.
        width = min(_lengths(side["vector"]).max(initial=1) for side in (block, shard))
        index = SortedLists(ids, _matrix(shard["vector"], width))
        top_ids, scores, _ = index.search(query_ids, _matrix(block["vector"], width), k)
        has_score = scores != _NO_SCORE
        columns = [
            query_ids[has_score.nonzero()[0]],
            top_ids[has_score],
            scores[has_score],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    tiles = group_by_tile(blocks, "block", "shard", n_shards).cogroup(
        group_by_tile(shards, "shard", "block", n_blocks)
    )
    hits = tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class SortedLists:
    """Per-dimension sorted lists of a shard's vectors, with the rows stored in scan order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(vectors, axis=0)
        self._lists = np.take_along_axis(vectors, order, axis=0)
        depth_by_rank = np.minimum(np.arange(len(ids)), np.arange(len(ids))[::-1])
        depths = np.empty_like(order)
        np.put_along_axis(depths, order, depth_by_rank[:, None], axis=0)
        min_depths = depths.min(axis=1)
        scan_order = np.argsort(min_depths, kind="stable")
        self._ids = ids[scan_order]
        self._vectors = vectors[scan_order]
        self._depths = min_depths[scan_order]

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top ``k`` ids, their scores and the number of rows scored for each query."""
        top_ids = np.zeros((len(queries), k), np.int64)
        top_scores = np.full((len(queries), k), _NO_SCORE)
        n_scored = np.zeros(len(queries), np.int64)
        active, n_seen = np.arange(len(queries)), 0
        while len(active) and n_seen < len(self._ids):
            batch = slice(n_seen, n_seen + min(max(n_seen, 2 * k), _MAX_ROWS_PER_STEP))
            ids = self._ids[batch]
            scores = _exact_matmul(queries[active], self._vectors[batch].T)
            scores[query_ids[active, None] == ids] = _NO_SCORE
            top_ids[active], top_scores[active] = _merge_top_k(
                top_ids[active], top_scores[active], ids, scores
            )
            n_seen += len(ids)
            n_scored[active] = n_seen
            if n_seen < len(self._ids):
                # Keep scanning on equality: an unseen row could still win the tie-break on id.
                upper_bound = self._threshold(queries[active], self._depths[n_seen])
                active = active[upper_bound >= top_scores[active, -1]]
        return top_ids, top_scores, n_scored

    def _threshold(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return the score upper bound for rows at least ``depth`` from both ends of every list."""
        by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        return _exact_matmul(
            by_sign, np.hstack([self._lists[-1 - depth], self._lists[depth]])
        )


def _merge_top_k(
    top_ids: np.ndarray, top_scores: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the candidate ``ids`` and their ``scores`` into each query's current top k."""
    n_queries, k = top_scores.shape
    kth_score = top_scores[:, -1:]
    kth_id = top_ids[:, -1:]
    query_idx, row_idx = np.nonzero(
        (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
    )
    all_query_idx = np.concatenate([np.repeat(np.arange(n_queries), k), query_idx])
    all_ids = np.concatenate([top_ids.ravel(), ids[row_idx]])
    all_scores = np.concatenate([top_scores.ravel(), scores[query_idx, row_idx]])
    order = np.lexsort((all_ids, ~all_scores, all_query_idx))
    selected = order[
        np.searchsorted(all_query_idx[order], np.arange(n_queries))[:, None]
        + np.arange(k)
    ]
    return all_ids[selected], all_scores[selected]


def _exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply integer matrices, using float64 as a fast path when it loses no precision."""
    upper_bound = int(np.abs(left).max()) * int(np.abs(right).max()) * len(right)
    if upper_bound < 2**53:
        return (left.astype(float) @ right.astype(float)).astype(np.int64)
    product = left.astype(object) @ right.astype(object)
    return product.clip(_NO_SCORE + 1, ~_NO_SCORE).astype(np.int64)


def _lengths(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(vectors).to_numpy()


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    truncated = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < _lengths(truncated)[:, None]] = pc.list_flatten(truncated)
    return matrix


def _bucket_vectors(
    table: DataFrame, scale: float, lot_rows: int
) -> tuple[DataFrame, int]:
    """Return the quantised vectors in buckets (``lot``) of similar length, and the bucket count."""

    def size_class(column: str) -> Column:
        return F.ceil(
            F.log2(F.greatest(F.size(column) / _TYPICAL_VECTOR_LENGTH, F.lit(1)))
        ).cast("int")

    counts = dict(table.groupBy(size_class("embedding")).count().collect())
    size_classes = range(max(counts, default=0) + 1)
    bucket_counts = [
        math.ceil(counts.get(n, 0) / max(lot_rows >> n, 1)) for n in size_classes
    ]
    offset, n_buckets = (
        F.lit(values)[size_class("vector")]
        for values in ([0, *accumulate(bucket_counts)], bucket_counts)
    )
    bucket = offset + F.pmod(F.hash("vec_id"), n_buckets)
    return _quantise_vectors(table, scale).withColumn("lot", bucket), max(
        sum(bucket_counts), 1
    )


def _quantise_vectors(table: DataFrame, scale: float) -> DataFrame:
    """Drop invalid rows and return one quantised integer ``vector`` per ``vec_id``."""
    fits_int64 = F.forall(
        "embedding", lambda x: F.abs(x.cast("double") * scale) < 2.0**63
    )
    valid_rows = table.where(F.col("vec_id").isNotNull() & fits_int64)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )
