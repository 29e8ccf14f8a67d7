"""Test blocked-index BM25 search against brute-force scoring of every document."""

import math
import re
from collections import Counter
from unittest.mock import patch

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import blocked_index, lexical_search, queries, queries_sql
from candlemill.llm.blocked_index import BlockedIndex, Ranking
from candlemill.llm.lexical_search import Bm25, search_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import make_dataframe

QUERIES_SCHEMA = "query_id long, text string, doc_id string"


def extract_terms(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))


def reference_bm25_search(rows, query_rows, k, k1=8, b=90):
    docs = [
        (doc_id, Counter(terms))
        for doc_id, text, *_ in rows
        if (terms := extract_terms(text))
    ]
    n_terms = sum(counts.total() for _, counts in docs)
    doc_freq = Counter(term for _, counts in docs for term in counts)

    def score(counts, terms):
        length_norm = 100 - b + b * counts.total() * len(docs) // n_terms
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in terms & counts.keys()
        )

    for query_id, text in set(query_rows):
        terms = set(extract_terms(text))
        hits = [
            (doc_id, doc_score)
            for doc_id, counts in docs
            if (doc_score := score(counts, terms))
        ]
        hits.sort(key=lambda hit: (-hit[1], math.inf if hit[0] is None else hit[0]))
        yield from ((query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))


def search(spark, rows, query_rows, *options):
    queries_df = make_dataframe(
        spark, [(*query, "clash") for query in query_rows], QUERIES_SCHEMA
    )
    return collect_sorted_tuples(
        search_documents(documents(spark, rows, clashing=True), queries_df, *options)
    )


def test_benchmark_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = conn.sql(queries_sql.BENCHMARK_MATCHES).fetchall()
    assert expected and collect_sorted_tuples(
        queries.benchmark_matches(spark, data_dir)
    ) == sort_rows(expected)


def test_edge_cases_match_reference_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_CELLS", 100_000)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 3_000)
    long_text = " ".join(f"w{n}" for n in range(5_000))
    texts = [
        long_text,
        *(generate_text(5 + n % 60, n) for n in range(300)),
        *[generate_text(30, 3)] * 40,
    ]
    rows = make_edge_case_rows() + make_document_rows(texts, 2**62)
    query_rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, long_text, *(generate_text(n, n) for n in range(1, 30))]
        )
    ]
    query_rows += [
        query_rows[-1],
        (None, generate_text(30, 3)),
        (99, generate_text(40, 2)),
        (99, "W1-w7;absent"),
    ]
    assert search(spark, rows, query_rows, 10) == sort_rows(
        reference_bm25_search(rows, query_rows, 10)
    )


def test_custom_bm25_parameters_with_fewer_than_k_hits(spark):
    rows = make_edge_case_rows() + make_document_rows([generate_text(30, 3)], 500)
    query_rows = [(1, generate_text(30, 3)), (2, "ÉCOLE")]
    actual = search(spark, rows, query_rows, 50, Bm25(k1_tenths=0, b_percent=75))
    assert actual == sort_rows(reference_bm25_search(rows, query_rows, 50, 0, 75))


def test_empty_inputs_and_zero_idf_terms_return_no_rows(spark):
    assert (
        search(spark, [], [(1, "word")])
        == search(spark, make_edge_case_rows(), [])
        == []
    )
    assert (
        search(spark, make_document_rows(["everywhere"] * 600), [(1, "everywhere")])
        == []
    )


def test_clustered_blocks_prune_most_postings_and_preserve_top_k():
    # Each document contains term 0 plus the five terms of one of twenty topics.
    rng, n_docs = np.random.default_rng(0), 2_000
    impacts = np.zeros((n_docs, 101), np.int64)
    topics = 1 + 5 * rng.integers(20, size=(n_docs, 1)) + np.arange(5)
    np.put_along_axis(
        impacts, topics, rng.integers(500_000, 10**6, (n_docs, 5)), axis=1
    )
    impacts[:, 0] = rng.integers(1, 10**6, n_docs)
    terms = np.array([0, 6, 7, 8, 50])
    weights = np.array([9, 8, 7, 6, 5])
    scores = impacts[:, terms] @ weights

    ranking, n_scored = Ranking(terms, weights, 5), []
    for ids in np.split(np.arange(n_docs), 2):
        postings = *impacts[ids].nonzero(), impacts[ids][impacts[ids] > 0]
        n_scored.append(BlockedIndex(ids, postings, 101).search(ranking))
    assert ranking.best == [(scores[doc], doc) for doc in np.argsort(-scores)[:5]]
    assert n_scored[0] == 1_000 and n_scored[1] < 100


@settings(max_examples=300, deadline=None)
@given(st.integers(0), st.integers(1, 8), st.integers(1, 5), st.integers(1, 12))
def test_block_skipping_preserves_top_k_and_ties_for_any_layout(
    seed, k, block_docs, n_coordinates
):
    # A few distinct impacts around the summary quantisation step force ties and tight bounds.
    rng = np.random.default_rng(seed)
    impacts = rng.choice([0, 0, 0, 1, 4_095, 4_096, 4_097, 10**6], (45, 12))
    ids = rng.permutation(45)
    terms = np.unique(rng.integers(12, size=rng.integers(1, 7)))
    weights = rng.integers(3, size=len(terms))

    ranking = Ranking(terms, weights, k)
    with patch.object(blocked_index, "_OWN_COORDINATES", n_coordinates):
        for shard_doc_ids, shard in zip(np.split(ids, 3), np.split(impacts, 3)):
            BlockedIndex(
                shard_doc_ids, (*shard.nonzero(), shard[shard > 0]), 12, block_docs
            ).search(ranking)
    scores = impacts[:, terms] @ weights
    top_k = np.lexsort([ids, -scores])[:k]
    assert ranking.best == [(scores[doc], ids[doc]) for doc in top_k if scores[doc]]


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="must"):
        Bm25(b_percent=101)
    with pytest.raises(ValueError, match="must"):
        search(spark, [], [], 0)
