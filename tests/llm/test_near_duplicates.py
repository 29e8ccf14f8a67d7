"""Test pigeonhole search and connected components against brute-force pairwise comparison."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from candlemill.llm import queries
from candlemill.llm.components import connected_components, contract_to_stars
from candlemill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from candlemill.llm.pigeonhole import (
    BitPartition,
    allocate_thresholds,
    find_near_duplicate_edges,
    group_bits,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_document_rows,
    documents,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    collect_sorted_tuples,
)
from tests.llm.test_fingerprints import (
    hamming_distance,
    make_clustered_fingerprints,
    reference_simhash,
)
from tests.support import make_dataframe


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_components_within_radius(fingerprints, radius):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(a, b) <= radius
    )
    return reference_connected_components(fingerprints, edges)


def reference_duplicate_groups(rows):
    doc_hashes = {
        (n, reference_simhash(lower_ascii(text), 4, lambda _: 1))
        for n, text, *_ in rows
    }
    roots = find_components_within_radius(
        {fingerprint for _, fingerprint in doc_hashes}, 4
    )
    docs_with_ids = sorted(
        (entry for entry in doc_hashes if entry[0] is not None), reverse=True
    )
    canonical_ids = {
        roots[fingerprint]: doc_id for doc_id, fingerprint in docs_with_ids
    }
    return [
        (doc_id, simhash, canonical_ids.get(roots[simhash]))
        for doc_id, simhash in doc_hashes
    ]


def make_near_duplicate_rows():
    text = generate_text(3_000, 9, n_kinds=50_000)
    duplicates = [text, text.upper(), f"{text} the end", *[generate_text(50, 8)] * 250]
    return make_edge_case_rows() + make_document_rows(duplicates, first_id=100)


@pytest.mark.parametrize(
    ("radius", "n_partitions", "slice_members"), [(4, 2, 512), (4, 3, 2), (6, None, 5)]
)
def test_edges_connect_all_fingerprints_within_radius(
    spark, radius, n_partitions, slice_members
):
    fingerprints = make_clustered_fingerprints(8, 50)
    df = make_dataframe(spark, zip(fingerprints), "fingerprint long").coalesce(2)
    edges = collect_sorted_tuples(
        find_near_duplicate_edges(df, radius, n_partitions, slice_members)
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == find_components_within_radius(fingerprints, radius)


def test_thresholds_minimise_cost_under_sum_constraint():
    costs = [np.random.default_rng(n).random((30, 6)).cumsum(axis=1) for n in range(3)]
    valid = [ts for ts in product(range(-1, 5), repeat=3) if sum(ts) == 4 - 3 + 1]
    for row, allocation in enumerate(allocate_thresholds(costs, 4).T):
        totals = {
            ts: sum(cost[row, t + 1] for cost, t in zip(costs, ts)) for ts in valid
        }
        assert tuple(allocation) == min(totals, key=totals.get)


def test_skips_bit_partition_identical_across_fingerprints():
    constant = BitPartition((0, 1), (np.array([[1.0, 0], [0, 1], [0, 1], [0, 0]]),))
    sparse = BitPartition((2, 3), (np.full((4, 2), 1e-6),))
    costs = [
        partition.costs(np.array([0]), 10**6, 1) for partition in (constant, sparse)
    ]
    assert allocate_thresholds(costs, 1).ravel().tolist() == [-1, 1]


def test_correlated_bits_share_a_partition():
    correlation = 0.9 * (np.arange(9)[:, None] % 3 == np.arange(9) % 3)
    assert sorted(map(sorted, group_bits(correlation, 3))) == [
        [0, 3, 6],
        [1, 4, 7],
        [2, 5, 8],
    ]


@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20)), min_size=1))
def test_star_contraction_maps_nodes_to_component_roots(edges):
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = {node: root for node, root in roots.items() if node != root}
    assert dict(contract_to_stars(np.array(edges).T).T.tolist()) == expected


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = np.random.default_rng(0).permutation(24).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(leaf, 100) for leaf in range(101, 400)] + [(100, 99)]
    actual = collect_sorted_tuples(
        connected_components(make_dataframe(spark, edges, "node long, parent long"))
    )
    assert dict(actual) == dict.fromkeys(range(1, 24), 0) | dict.fromkeys(
        range(100, 400), 99
    )
    assert len(actual) == 23 + 300


def test_duplicate_groups_match_reference_on_edge_cases(spark):
    rows = make_near_duplicate_rows()
    actual = collect_sorted_tuples(
        near_duplicate_groups(documents(spark, rows, clashing=True))
    )
    assert actual == sort_rows(reference_duplicate_groups(rows))
    assert {
        canonical_id for doc_id, _, canonical_id in actual if doc_id in (100, 101, 102)
    } == {100}


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = make_near_duplicate_rows()
    canonical_ids = {
        doc_id
        for doc_id, _, canonical_id in reference_duplicate_groups(rows)
        if doc_id == canonical_id
    }
    deduped_df = drop_near_duplicates(documents(spark, rows + rows[:5], clashing=True))
    assert collect_sorted_tuples(deduped_df) == sort_rows(
        {(*row, *CONFLICTING_COLUMNS) for row in rows if row[0] in canonical_ids}
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicates_query_matches_reference(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    groups = reference_duplicate_groups(
        [tuple(row.values()) for row in read_parquet_rows(input_dir)]
    )
    expected = [
        (doc_id, f"{simhash % 2**64:016x}", canonical_id)
        for doc_id, simhash, canonical_id in groups
    ]
    assert collect_sorted_tuples(
        queries.near_duplicates(spark, input_dir)
    ) == sort_rows(expected)
