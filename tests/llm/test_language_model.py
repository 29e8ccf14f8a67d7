"""Test the Elias-Fano trie and trigram model against dictionary-based reference implementations."""

import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.llm import language_model, queries, routing, trigrams
from candlemill.llm.batches import pack, unpack
from candlemill.llm.elias_fano import EliasFano, Trie
from candlemill.llm.language_model import TrigramModel, fit_and_score
from tests.llm.corpus import (
    make_document_rows,
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    collect_sorted_tuples,
    split_words,
)

numbers = st.integers(0, 40) | st.integers(0, 2**45)
grams = st.lists(
    st.tuples(*[st.integers(0, 3) | st.integers(0, 2**33)] * 3), min_size=1
)


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


class ReferenceModel:
    def __init__(self, texts):
        self.words, self.grams = Counter(), Counter()
        for text in texts:
            self.words.update(tokens := tokenize(text))
            history = [None, *tokens]
            self.grams.update(
                [*zip(history, tokens), *zip(history, tokens, tokens[1:])]
            )
        self.n = self.words.total()

    def probability(self, w, context=()):
        if not context:
            return (self.words[w] + 0.1) / (self.n + 0.1 * (len(self.words) + 1))
        observed = expected = self.words[context[-1]]
        weight = trigrams.BIGRAM_PRIOR
        if len(context) == 2:
            observed, expected = (
                self.grams[context],
                observed * self.words[context[0]] / self.n,
            )
            weight = trigrams.TRIGRAM_PRIOR
        prior = weight * (1 + expected) ** trigrams.PRIOR_GROWTH
        return (self.grams[*context, w] + prior * self.probability(w, context[1:])) / (
            observed + prior
        )

    def assert_scored(self, row, text):
        tokens = tokenize(text)
        history = [None, *tokens]
        contexts = (tuple(history[max(i - 1, 0) : i + 1]) for i in range(len(tokens)))
        exact = sum(
            log10(self.probability(w, context)) for w, context in zip(tokens, contexts)
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(w in self.words for w in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(log10(self.probability(w)) for w in tokens)
        )
        assert abs(row.score - exact) <= len(tokens) * 0.5 / trigrams.STEPS_PER_DECADE


@given(st.lists(st.tuples(numbers, st.integers(-(2**62), 2**61)), min_size=1))
def test_pack_unpack_round_trip(rows):
    assert unpack(pack(*np.array(rows).T)).T.tolist() == [list(row) for row in rows]


@settings(deadline=None)
@given(st.lists(numbers, min_size=1, max_size=300), st.lists(numbers))
def test_elias_fano_random_access_and_successor_lookup(values, extra_targets):
    values = np.sort(values)
    sequence = EliasFano(EliasFano.encode(values))
    targets = np.array([*values, *extra_targets])
    indices, is_match = sequence.successors(targets)
    assert (sequence[np.arange(len(values))] == values).all()
    assert (indices == np.searchsorted(values, targets)).all()
    assert (is_match == np.isin(targets, values)).all()


@settings(deadline=None)
@given(grams, grams)
def test_trie_returns_longest_prefix_match(keys, lookups):
    keys, lookups = sorted(set(keys)), keys + lookups
    values = {gram[:n]: hash(gram[:n]) % 999 - 500 for gram in keys for n in (1, 2, 3)}
    columns = [np.array([values[gram[:n]] for gram in keys]) for n in (1, 2, 3)]
    trie = Trie(Trie.encode(np.array(keys).T, columns))
    actual = trie.longest_match(
        np.array(lookups).T, np.full(len(lookups), 777), shortest=2
    )
    assert actual.tolist() == [
        values.get(gram, values.get(gram[:2], 777)) for gram in lookups
    ]


@given(grams)
def test_sum_by_key_sorts_and_aggregates_small_and_large_ids(keys):
    counts = routing.sum_by_key(np.array([(*gram, 1) for gram in keys]).T)
    assert counts.T.tolist() == [
        [*gram, n] for gram, n in sorted(Counter(keys).items())
    ]


def test_scores_match_reference_regardless_of_sharding(spark, tmp_path, monkeypatch):
    texts = [generate_text(60, seed, n_kinds=900) for seed in range(20, 60)] + [
        "hot pair " * 2_000
    ]
    rows = make_edge_case_rows() + make_document_rows(texts, 100)
    docs = documents(spark, rows, clashing=True)
    is_train = F.col("doc_id") % 3 != 1
    reference = ReferenceModel(
        text for n, text, *_ in rows if n is not None and (n < 0 or n % 3 != 1)
    )
    text_by_id = {doc_id: text for doc_id, text, *_ in rows}

    monkeypatch.setattr(routing, "FAN_OUT", 5)
    _, scores = fit_and_score(
        docs, is_train, str(tmp_path / "many shards"), shard_tokens=400
    )
    assert len(list((tmp_path / "many shards" / "tries").iterdir())) > 50
    assert scores.count() == len(rows)
    for row in scores.collect():
        reference.assert_scored(row, text_by_id[row.doc_id])

    TrigramModel.fit(docs.where(is_train), str(tmp_path / "one"))
    reloaded = TrigramModel.load(spark, str(tmp_path / "one"))
    assert collect_sorted_tuples(
        reloaded.score(docs.repartition(7))
    ) == collect_sorted_tuples(scores.drop("learned"))


def test_reference_probabilities_sum_to_one():
    reference = ReferenceModel(generate_text(40, seed, n_kinds=12) for seed in range(9))
    for context in [
        (None,),
        (None, "w0"),
        ("w0", "w1"),
        ("w11", "w11"),
        ("unseen", "w2"),
    ]:
        total = sum(
            reference.probability(w, context) for w in [*reference.words, "unseen"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("texts", [[], ["some words", None]])
def test_all_tokens_are_unknown_without_training_rows(spark, output, texts):
    _, scores = fit_and_score(
        documents(spark, make_document_rows(texts)), F.lit(False), output
    )
    assert collect_sorted_tuples(scores, "n_known", "base_score", "score") == [
        (0, 0.0, 0.0)
    ] * len(texts)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    text_by_id = {row["doc_id"]: row["text"] for row in read_parquet_rows(data_dir)}
    held_out_ids = {n for n in text_by_id if zlib.crc32(str(n).encode()) % 10 == 0}
    reference = ReferenceModel(
        text for n, text in text_by_id.items() if n not in held_out_ids
    )
    rows = queries.language_model_scores(spark, data_dir).collect()
    held_out_rows = [row for row in rows if row.held_out]
    assert len(rows) == len(text_by_id) and {row.train_tokens for row in rows} == {
        reference.n
    }
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    for row in held_out_rows + rows[:50]:
        reference.assert_scored(row, text_by_id[row.doc_id])
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_token_chunks_preserve_document_boundaries(monkeypatch):
    monkeypatch.setattr(language_model, "_TOKENS_AT_ONCE", 3)
    block = {"tokens": pack(np.arange(9)), "lengths": [2, 1, 5, 1]}
    chunks = [
        (t.tolist(), doc_indices.tolist())
        for t, doc_indices in language_model._iter_token_chunks(block)
    ]
    assert chunks == [([0, 1, 2], [0, 0, 1]), ([3, 4, 5, 6, 7], [2] * 5), ([8], [3])]
