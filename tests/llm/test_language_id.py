"""Test the segmentation lattice against brute-force enumeration, and held-out accuracy."""

import random
import tracemalloc
import zlib
from math import prod

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm import queries
from candlemill.llm.language_id import LanguageIdentifier
from candlemill.llm.lattice import Lattice, PieceIndex, piece_counts, word_likelihoods
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_document_rows,
    documents,
    make_edge_case_rows,
    read_parquet_rows,
    collect_sorted_tuples,
)

PIECES = [bytes([byte]) for byte in range(256)]
PIECES += [b"ab", b"ba", b"aba", b"abab", b" a", b"\xc3\xa9", b"xyz"]
WORDS = ["a", "ababab", " abéa", "xy", "baba", "xyzab"]


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefix_ids = (n for n, piece in enumerate(PIECES) if word.startswith(piece))
    return [
        [n, *rest]
        for n in prefix_ids
        for rest in enumerate_segmentations(word[len(PIECES[n]) :])
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    """Fit an identifier on three synthetic languages, two with identical training text."""
    rows = make_document_rows(["Abab aba ba.", "ab abab", None, ""], lang="ab")
    rows += make_document_rows(["xyz zyx xyz"], 10, "xy") + make_document_rows(
        ["xyz zyx xyz"], 20, "yx"
    )
    rows += make_document_rows(["qqq qqq"] * 5, 30, lang=None)
    return LanguageIdentifier.fit(documents(spark, rows, clashing=True), PIECES)


def test_forward_algorithm_sums_over_all_segmentations():
    weights = np.random.default_rng(0).random((len(PIECES), 2))
    actual = Lattice(PieceIndex(PIECES), pa.array(WORDS)).log_likelihoods(
        np.log(weights)
    )
    expected = [
        sum(prod(weights[seg]) for seg in enumerate_segmentations(word.encode()))
        for word in WORDS
    ]
    np.testing.assert_allclose(np.exp(actual), expected)


def test_expected_counts_weight_segmentations_by_probability():
    weights = np.random.default_rng(1).random(len(PIECES))
    expected = np.zeros(len(PIECES))
    for frequency, word in enumerate(WORDS, start=1):
        segmentations = enumerate_segmentations(word.encode())
        probs = np.array([prod(weights[seg]) for seg in segmentations])
        for seg, posterior in zip(segmentations, probs / probs.sum()):
            np.add.at(expected, seg, frequency * posterior)
    lattice = Lattice(PieceIndex(PIECES), pa.array(WORDS))
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(weights), np.arange(1, 7)), expected
    )


def test_windowed_long_words_match_full_lattice():
    rng, index = random.Random(0), PieceIndex(PIECES)
    long_words = [
        "ab" * 900,
        "".join(rng.choices(["a", "b", "ab", "xyz", "é"], k=14_000)),
    ]
    words = pa.array([*WORDS, *long_words])
    frequencies = np.arange(1, 9)
    weights = np.log(np.random.default_rng(0).random((len(PIECES), 2)))
    full_lattice = Lattice(index, words)
    likelihoods = word_likelihoods(index, words, weights)
    np.testing.assert_allclose(likelihoods, full_lattice.log_likelihoods(weights))
    counts = piece_counts(index, words, weights[:, 0], frequencies)
    np.testing.assert_allclose(
        counts, full_lattice.expected_counts(weights[:, 0], frequencies)
    )


def test_peak_memory_is_bounded_for_text_without_spaces():
    word = "".join(random.Random(0).choices("abxyz", k=300_000))
    tracemalloc.start()
    word_likelihoods(
        PieceIndex(PIECES), pa.array([word]), np.full((len(PIECES), 4), -5.0)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 15_000_000


def test_weights_and_scores_match_reference_expectation_maximisation(spark, identifier):
    def score_segmentations(word, weights):
        segmentations = enumerate_segmentations(f" {word}".encode())
        return segmentations, np.array([prod(weights[seg]) for seg in segmentations])

    def fit_weights(words):
        weights = np.full(len(PIECES), 1 / len(PIECES))
        for _ in range(3):
            counts = np.full(len(PIECES), 0.01)
            for segmentations, probs in (
                score_segmentations(word, weights) for word in words.split()
            ):
                for seg, posterior in zip(segmentations, probs / probs.sum()):
                    np.add.at(counts, seg, posterior)
            weights = counts / counts.sum()
        return weights

    models = [
        fit_weights(words)
        for words in ("abab aba ba ab abab", "xyz zyx xyz", "xyz zyx xyz")
    ]
    np.testing.assert_allclose(
        identifier.log_probabilities, np.log(models).T, rtol=1e-5
    )
    joint = [
        prior
        * score_segmentations("ba", weights)[1].sum()
        * score_segmentations("x", weights)[1].sum()
        for prior, weights in zip((4, 1, 1), models)
    ]
    (row,) = identifier.predict(
        documents(spark, make_document_rows(["Ba, x!"]))
    ).collect()
    assert (
        row.score == pytest.approx(max(joint) / sum(joint), rel=1e-4)
        and row.score < 0.99
    )


def test_predict_uses_full_text_and_ignores_non_letters(spark, identifier):
    texts = [
        "ABA, ba!",
        "zyx",
        None,
        "12 ?! ́",
        "zyx " * 500 + "abab " * 9_000,
        "ab" * 5_000,
    ]
    rows = make_document_rows(texts, 100, lang="wrong") + make_edge_case_rows()
    predictions = identifier.predict(documents(spark, rows, clashing=True)).collect()
    predictions_by_id = {
        row.doc_id: (row.lang_pred, round(row.score, 2)) for row in predictions
    }
    expected = [("ab", 1), ("xy", 0.5), ("und", 0), ("und", 0), ("ab", 1), ("ab", 1)]
    assert [predictions_by_id[doc_id] for doc_id in range(100, 106)] == expected
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_keep_identified_filters_by_confidence_and_language(spark, identifier):
    rows = make_document_rows(["aba", "zyx", "42", None], lang=None)
    docs = documents(spark, rows, clashing=True)
    assert collect_sorted_tuples(identifier.keep_identified(docs, 0.9)) == [
        (*rows[0], *CONFLICTING_COLUMNS)
    ]
    assert collect_sorted_tuples(
        identifier.keep_identified(docs, 0, ["xy", "und"]), "doc_id"
    ) == [(1,)]


def test_predicts_undetermined_without_training_labels(spark):
    empty_model = LanguageIdentifier.fit(documents(spark, []), PIECES)
    predictions_df = empty_model.predict(
        documents(spark, make_document_rows(["words"]))
    )
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [("und", 0.0)]
    assert empty_model.keep_identified(documents(spark, [])).isEmpty()


def test_accuracy_on_held_out_documents(spark, data_dir):
    docs_by_id = {row["doc_id"]: row for row in read_parquet_rows(data_dir)}
    rows = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs_by_id)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out = [(row, docs_by_id[row.doc_id]) for row in rows if row.held_out]
    correct = [
        row.lang_pred == doc["lang"]
        for row, doc in held_out
        if doc["lang"] and doc["text"]
    ]
    assert np.mean(correct) > 0.98
