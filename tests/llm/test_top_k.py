"""Test the top-k threshold algorithm against brute-force search."""

import math

import duckdb
import numpy as np
import pytest

from candlemill.llm import queries, queries_sql, top_k
from candlemill.llm.top_k import SortedLists, nearest_by_inner_product
from tests.llm.corpus import sort_rows, collect_sorted_tuples
from tests.support import assert_same_rows, make_dataframe

EMBEDDINGS_SCHEMA = (
    "vec_id long, embedding array<float>, score string, shard string, vector string"
)


def reference_top_k(rows, k):
    vectors = {
        vec_id: [math.floor(256 * float(np.float32(x))) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and abs(x) < 1e20 for x in vector)
    }
    for query_id, query in vectors.items():
        scores = [
            (-sum(map(math.prod, zip(query, v))), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(("shard_rows", "block_queries"), [(1_000, 1_000), (20, 40)])
def test_results_are_exact_with_ties_and_edge_case_vectors(
    spark, shard_rows, block_queries
):
    quantised = np.random.default_rng(0).integers(-2, 3, (90, 4)) / 3
    edge_cases = [
        None,
        [],
        [1.0],
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [1e30],
        [0.0] * 4,
        [7e6, -3e6],
    ]
    rows = list(
        enumerate(
            [*quantised.tolist(), *edge_cases, [7e6, -3e6, 0.01], [0, 0, 0, 1e9]],
            start=-10,
        )
    )
    rows += [rows[0], (None, [9.0] * 4)]
    df = make_dataframe(spark, rows, EMBEDDINGS_SCHEMA)
    result = nearest_by_inner_product(df, df, 5, 256, shard_rows, block_queries)
    assert collect_sorted_tuples(result) == sort_rows(reference_top_k(rows, 5))


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_returns_all_neighbours_when_fewer_than_k(spark, n_rows):
    rows = [(n, [n - 1.0, 0.5]) for n in range(n_rows)]
    df = make_dataframe(spark, rows, EMBEDDINGS_SCHEMA)
    result = nearest_by_inner_product(df, df, shard_rows=1, block_queries=1)
    assert collect_sorted_tuples(result) == sort_rows(reference_top_k(rows, 5))


def test_oversized_vectors_are_scored_without_enlarging_other_tiles(spark, monkeypatch):
    def build_size_checked_matrix(vectors, width, build_matrix=top_k._matrix):
        assert len(vectors) * width <= 40_000
        return build_matrix(vectors, width)

    monkeypatch.setattr(top_k, "_matrix", build_size_checked_matrix)
    rng = np.random.default_rng(0)
    rows = [
        (vec_id, rng.normal(size=size).tolist())
        for vec_id, size in enumerate([20_000] * 2 + [64] * 40)
    ]
    df = make_dataframe(spark, rows, EMBEDDINGS_SCHEMA)
    assert collect_sorted_tuples(nearest_by_inner_product(df, df)) == sort_rows(
        reference_top_k(rows, 5)
    )


def test_threshold_algorithm_terminates_early():
    vectors = np.random.default_rng(1).normal(0, 100, (5_000, 3)).astype(np.int64)
    query_vectors = vectors[:20]
    _, scores, n_scored = SortedLists(np.arange(5_000), vectors).search(
        np.full(20, -1), query_vectors, 5
    )
    assert (scores == -np.sort(-(query_vectors @ vectors.T))[:, :5]).all()
    assert n_scored.max() < 2_000


def test_stored_embedding_neighbours_match_duckdb(spark, data_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'")
        expected = conn.sql(queries_sql.NEAREST_VECTORS).to_arrow_table()
    assert_same_rows(queries.nearest_vectors(spark, data_dir), expected)
