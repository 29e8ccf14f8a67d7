"""Test token encoding, decoding and counting against tiktoken and Hugging Face tokenizers."""

import json
import time
from hashlib import sha256
from itertools import pairwise

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm import pre_tokens, queries
from candlemill.llm.byte_pair import decode_documents, encode_documents, round_trip
from candlemill.llm.merging import merger
from candlemill.llm.pre_tokens import SPLIT_PATTERN, PreTokenCache, make_splitter
from candlemill.llm.token_counts import count_tokens, find_single_token_strings
from candlemill.llm.vocabularies import Vocabulary, resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    read_parquet_rows,
    collect_sorted_tuples,
)
from tests.support import make_dataframe


@pytest.fixture(scope="module")
def ranked():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def merge(ranked):
    return ranked.merger()


@pytest.fixture(scope="module")
def encode(ranked):
    ranks = {token: rank for rank, token in enumerate(ranked.tokens)}
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def counting():
    return Vocabulary.from_json(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(queries.COUNTING_TOKENIZER)))


def reference_token_count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2)),
    st.dictionaries(
        st.tuples(*[st.integers(0, 4)] * 2), st.integers(0, 999), min_size=8
    ),
)
def test_merges_apply_by_lowest_rank_then_leftmost(ids, ranks):
    merged_ids = [rank % 5 for rank in range(1_000)]
    pre_token = bytes(ids)
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(ids)) if pair in ranks
    ]:
        rank, pos = min(candidates)
        ids[pos : pos + 2] = [merged_ids[rank]]
    assert merger(range(256), ranks, merged_ids)(pre_token) == ids


def test_newly_formed_lower_rank_pair_merges_first():
    a, aa, aaa = ord("a"), 257, 256
    assert merger(range(256), {(a, a): aa, (aa, a): aaa}, range(258))(b"aaaa") == [
        aaa,
        a,
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.text("aeinrst", min_size=20)
    | st.text(st.characters(categories=["Ll"]), min_size=20)
)
def test_merging_matches_tiktoken(merge, encode, word):
    assert merge(word.encode()) == encode(word)


def test_long_pre_token_merges_in_near_linear_time(ranked, merge):
    def time_merge(length):
        start_time = time.process_time()
        pre_token = b"ab" * length + b"a" * length
        assert (
            b"".join(ranked.tokens[token_id] for token_id in merge(pre_token))
            == pre_token
        )
        return time.process_time() - start_time

    assert time_merge(100_000) < 40 * time_merge(10_000)


def test_splitter_matches_huggingface_across_code_points(library):
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x40000, 7)]
    split = make_splitter(SPLIT_PATTERN)
    reference_split = library.pre_tokenizer.pre_tokenize_str
    for text in (
        f"a{chr(code_point)}1 {chr(code_point)}" for code_point in code_points
    ):
        assert split(text) == [
            text[slice(*offsets)] for _, offsets in reference_split(text)
        ]


def test_full_cache_resets_to_preloaded_entries(monkeypatch):
    monkeypatch.setattr(pre_tokens, "_MEMO_ENTRIES", 3)
    cache = PreTokenCache(len, {"known": 1})
    assert [cache["x" * n] for n in range(60)] == list(range(60))
    assert len(cache) <= 4 and cache["known"] == 1


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, ranked, encode):
    rows = make_edge_case_rows()
    docs = documents(spark, rows, clashing=True)
    result = decode_documents(encode_documents(docs, ranked), ranked)
    assert result.columns == docs.columns
    expected = [
        (doc_id, encode(text), (text or "").encode()) for doc_id, text, *_ in rows
    ]
    for df in (result, round_trip(docs, ranked)):
        assert collect_sorted_tuples(df, "doc_id", "token_ids", "decoded") == sort_rows(
            expected
        )


def test_invalid_utf8_encodes_as_replacement_character(spark, ranked, encode):
    docs = spark.sql("SELECT cast(x'61ff62' AS string) AS text")
    assert encode_documents(docs, ranked).first().token_ids == encode("a\ufffdb")


def test_invalid_token_ids_decode_to_null(spark, ranked):
    token_id_lists = [[0], None, [], [0, None], [-1], [0, 10**6]]
    encoded_df = make_dataframe(
        spark, enumerate(token_id_lists), "n int, token_ids array<int>"
    ).coalesce(1)
    decoded_df = decode_documents(encoded_df, ranked)
    assert [row.decoded for row in decoded_df.collect()] == [
        b"!",
        None,
        b"",
        None,
        None,
        None,
    ]


def test_single_token_strings_exclude_tokens_unreachable_by_merges():
    a, b, c = b"abc"
    tokens = [bytes([byte]) for byte in range(256)] + [b"bc", b"ab", b"abc"]
    single_tokens = find_single_token_strings(
        Vocabulary(tokens, {(b, c): 0, (a, b): 1, (257, c): 2}, [256, 257, 258])
    )
    assert {"a", "ab", "bc"} < single_tokens and "abc" not in single_tokens


def test_edge_case_token_counts_match_huggingface(spark, counting, library):
    rows = make_edge_case_rows()
    counts_df = count_tokens(documents(spark, rows, clashing=True), counting)
    expected = [
        (doc_id, reference_token_count(library, text)) for doc_id, text, *_ in rows
    ]
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens") == sort_rows(expected)


def test_rejects_unsupported_tokenizer_type(tmp_path):
    spec = {"model": {"type": "WordPiece"}, "added_tokens": []}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(tmp_path / "other.json")


def test_empty_input_returns_no_rows(spark, ranked):
    assert queries.round_trip_digests(documents(spark, []), ranked).isEmpty()
    assert count_tokens(documents(spark, []), ranked).isEmpty()


def test_stored_document_digests_match_tiktoken(spark, data_dir, encode):
    def compute_count_and_digests(text):
        serialised = ",".join(map(str, ids := encode(text)))
        return len(ids), *(
            sha256((part or "").encode()).hexdigest() for part in (serialised, text)
        )

    expected = [
        (row["doc_id"], *compute_count_and_digests(row["text"]))
        for row in read_parquet_rows(data_dir)
    ]
    assert collect_sorted_tuples(
        queries.byte_pair_round_trip(spark, data_dir)
    ) == sort_rows(expected)


def test_stored_document_token_counts_match_huggingface(spark, data_dir, library):
    rows_with_counts = [
        (row, reference_token_count(library, row["text"]))
        for row in read_parquet_rows(data_dir)
    ]
    expected = [
        (r["doc_id"], len((r["text"] or "").encode()), n, n > 512)
        for r, n in rows_with_counts
    ]
    assert collect_sorted_tuples(queries.token_counts(spark, data_dir)) == sort_rows(
        expected
    )
