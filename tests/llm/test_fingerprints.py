"""Test SimHash fingerprints and block tables against brute-force reference implementations."""

import random
from hashlib import sha256

import pytest
import xxhash

from candlemill.llm.fingerprints import (
    count_neighbours,
    fingerprint_documents,
    find_within_radius,
)
from candlemill.llm.queries import compare_edits
from candlemill.llm.skew import HOT_KEY_ROWS
from tests.llm.corpus import (
    make_document_rows,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    collect_sorted_tuples,
    split_words,
)
from tests.support import make_dataframe


def reference_simhash(text, shingle_size, weight_fn):
    words = split_words(text)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    shingles = [
        " ".join(words[start : start + shingle_size]).encode() for start in starts
    ]
    hashes = [
        (xxhash.xxh64_intdigest(shingle, 42), weight_fn(shingle))
        for shingle in shingles
    ]
    set_bits = (
        bit
        for bit in range(64)
        if sum(w if h >> bit & 1 else -w for h, w in hashes) > 0
    )
    return signed(sum(1 << bit for bit in set_bits))


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def make_clustered_fingerprints(n_clusters, size, seed=0):
    """Generate clusters by flipping a few bits per step, with pairs on both sides of any radius."""
    rng = random.Random(seed)
    fingerprints = {0, -1, -(2**63)}
    for _ in range(n_clusters):
        cluster = [rng.getrandbits(64)]
        for _ in range(size):
            flipped_bits = rng.sample(range(64), rng.randint(1, 6))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        fingerprints.update(map(signed, cluster))
    return sorted(fingerprints)


def test_fingerprints_match_reference_simhash(spark):
    rows = make_edge_case_rows()
    result_df = fingerprint_documents(documents(spark, rows, clashing=True))
    expected = {
        (
            doc_id,
            reference_simhash(
                (text or "").lower(), 2, lambda shingle: min(len(shingle), 24)
            ),
        )
        for doc_id, text, *_ in rows
    }
    assert collect_sorted_tuples(result_df) == sort_rows(expected)
    assert not uses_python_udf(result_df)


def test_hamming_distance_separates_small_edits_from_unrelated_texts(spark):
    text = generate_text(400, 1, n_kinds=50_000)
    texts = [text, f"{text} and so on", generate_text(400, 2, n_kinds=50_000)]
    actual = dict(
        collect_sorted_tuples(
            fingerprint_documents(documents(spark, make_document_rows(texts)))
        )
    )
    assert (
        hamming_distance(actual[0], actual[1]) <= 6
        and hamming_distance(actual[0], actual[2]) >= 20
    )


@pytest.mark.parametrize(
    ("radius", "key_blocks", "slice_members"), [(3, 3, 512), (5, 1, 3), (0, 1, 9)]
)
def test_find_within_radius_returns_each_match_once(
    spark, radius, key_blocks, slice_members
):
    fingerprints = make_clustered_fingerprints(6, 40)
    df = make_dataframe(spark, [(None,), *zip(fingerprints)], "fingerprint long")
    rows = find_within_radius(df, df, radius, key_blocks, slice_members).collect()
    actual = sorted(
        (row.fingerprint, match.fingerprint) for row in rows for match in row.matches
    )
    assert actual == [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(a, b) <= radius
    ]


def test_neighbour_counts_include_duplicates(spark):
    rows = list(enumerate([0b1] * 300 + [0b1111, 0b11111, -1, None]))
    df = make_dataframe(spark, rows, "id long, fingerprint long")
    counts = dict(collect_sorted_tuples(count_neighbours(df), "id", "n_neighbours"))
    assert counts == dict.fromkeys(range(300), 300) | {300: 301, 301: 1, 302: 0, 303: 0}


@pytest.mark.parametrize("n_copies", [HOT_KEY_ROWS, HOT_KEY_ROWS + 1])
def test_count_neighbours_preserves_columns_with_and_without_salting(spark, n_copies):
    extra_columns = "'mine' as _salt", "'a' as `meta.url`", "map('k', id) as row"
    df = spark.range(n_copies).selectExpr("7L as fingerprint", *extra_columns)
    result_df = count_neighbours(df)
    assert result_df.columns == [*df.columns, "n_neighbours"]
    expected = [(7, "mine", "a", {"k": n}, n_copies - 1) for n in range(n_copies)]
    assert collect_sorted_tuples(result_df) == sorted(expected, key=repr)


def test_compare_edits_matches_reference_simhash(spark):
    rows = [(1, generate_text(50, 1), 2, generate_text(45, 1)), (2, "É b", 1, "")]
    edits = make_dataframe(
        spark, rows, "doc_id long, text string, next_id long, edited string"
    )
    for (_, text, next_id, edited), actual in zip(
        rows, collect_sorted_tuples(compare_edits(edits)), strict=True
    ):
        base_hash, *other_hashes = (
            reference_simhash(
                doc_text.lower(), 2, lambda shingle: min(len(shingle), 24)
            )
            % 2**64
            for doc_text in (text, edited, rows[next_id - 1][1])
        )
        digests = (
            sha256(edited.encode()).hexdigest(),
            f"{base_hash:016x}",
            f"{other_hashes[0]:016x}",
        )
        assert actual[1:] == (
            len(text),
            *digests,
            *(1 - hamming_distance(base_hash, h) / 64 for h in other_hashes),
            0,
        )


def test_empty_input_yields_no_fingerprints_or_neighbours(spark):
    assert count_neighbours(fingerprint_documents(documents(spark, []))).isEmpty()
