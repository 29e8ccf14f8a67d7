"""Connected components of a graph with 64-bit node ids."""

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.skew import join_salted
from candlemill.llm.staging import materialise

_MAX_EDGES_IN_MEMORY = 500_000


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return np.stack([nodes[is_child], nodes[parent[is_child]]])


def sparsify_edges(edge_batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Reduce a task's edge stream to far fewer edges while preserving connectivity."""
    buffer, n_buffered = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        n_buffered += edges.shape[1]
        if n_buffered > _MAX_EDGES_IN_MEMORY:
            yield contract_to_stars(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield contract_to_stars(np.hstack(buffer))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each input edge points from a ``node`` to a smaller ``parent``. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until the graph is a star forest. Every step is materialised in
    the shared folder, so losing an executor requires recomputing at most that step.
    """
    edges_df = materialise(edges_df.distinct(), "links")
    while not _is_star_forest(edges_df):
        min_parents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
        large_star_df = join_salted(edges_df, min_parents_df, "parent", "left")
        parent = F.coalesce("lowest", "parent").alias("parent")
        edges_df = materialise(large_star_df.select("node", parent), "links")

        small_star_df = join_salted(edges_df, _get_min_parents(edges_df), "node")
        child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges_df = materialise(
            small_star_df.select(child, "lowest").toDF("node", "parent").distinct(),
            "links",
        )
    return edges_df.withColumnRenamed("parent", "root")


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a parent appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) as (node, is_child)"
    )
    flagged_df = endpoints_df.groupBy("node").agg(
        (F.some("is_child") & (F.count("*") > 1)).alias("tangled")
    )
    return flagged_df.where("tangled").count() == 0
