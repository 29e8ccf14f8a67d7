"""Test minimizer-based periodic run detection against a brute-force search over all periods."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.periodic_runs import analyse_periodic_runs, find_periodic_runs
from candlemill.llm.queries import summarise_periodic_runs
from tests.llm.corpus import (
    make_document_rows,
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
    split_words,
)


def reference_runs(words, min_repeats=4, min_words=6):
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = {}
    for period in range(1, len(words) // min_repeats + 1):
        breaks = np.flatnonzero(
            np.r_[True, word_ids[period:] != word_ids[:-period], True]
        )
        lengths = np.diff(breaks) - 1 + period
        for n in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            runs.setdefault((int(breaks[n]), int(lengths[n])), period)
    return sorted(
        ((*span, period) for span, period in runs.items()), key=lambda r: (r[0], r[2])
    )


def reference_collapse_runs(words, runs):
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(word for n, word in enumerate(words) if n not in dropped)


def reference_digests(doc_id, words):
    runs = reference_runs(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    texts = "".join("{},{},{}\n".format(*run) for run in runs), reference_collapse_runs(
        words, runs
    )
    run_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    return (
        doc_id,
        len(runs),
        *run_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def assert_matches_reference(sequences, *thresholds):
    thresholds = thresholds or (4, 6)
    texts = [" ".join(map(str, sequence)) for sequence in sequences]
    for text, actual in zip(
        texts,
        analyse_periodic_runs(pa.array(texts), *thresholds).to_pylist(),
        strict=True,
    ):
        runs = reference_runs(text.split(), *thresholds)
        assert [tuple(run.values()) for run in actual["runs"]] == runs
        assert actual["collapsed"] == reference_collapse_runs(text.split(), runs)


def repeated(parts):
    patterns = st.lists(parts, min_size=1, max_size=3).map(
        lambda chunks: sum(chunks, [])
    )
    repeats = st.floats(1, 5.5)
    return st.builds(
        lambda pattern, n: (pattern * 6)[: min(int(len(pattern) * n), 3_000)],
        patterns,
        repeats,
    )


NESTED = st.recursive(st.lists(st.integers(0, 2), max_size=12), repeated)


@settings(max_examples=150, deadline=None)
@given(st.lists(NESTED, min_size=1, max_size=3), st.integers(4, 5), st.integers(1, 40))
def test_nested_repeats_match_reference(sequences, min_repeats, min_words):
    assert_matches_reference(sequences, min_repeats, min_words)


@pytest.mark.parametrize("n_kinds", [2, 1_000])
def test_runs_at_and_just_below_min_repeats_across_periods(n_kinds):
    rng = random.Random(n_kinds)

    def make_padded_run(period, length):
        pattern = rng.choices(range(n_kinds), k=period)
        return (
            ["a", "b"][: rng.randrange(3)]
            + (pattern * 4)[:length]
            + ["c"] * rng.randrange(2)
        )

    for period in [*range(1, 140), 255, 256, 257, 1_023, 1_024]:
        assert_matches_reference(
            [
                make_padded_run(period, 4 * period),
                make_padded_run(period, 4 * period - 1),
            ]
        )


def test_self_similar_sequences_and_identical_adjacent_documents():
    fibonacci, previous = [0, 1], [0]
    while len(fibonacci) < 3_000:
        fibonacci, previous = fibonacci + previous, fibonacci
    thue_morse = [n.bit_count() % 2 for n in range(2_048)]
    nearly_constant = ([0] * 99 + [1]) * 5
    assert_matches_reference(
        [fibonacci, thue_morse * 4, nearly_constant, [7] * 5, [7] * 5, [], [7] * 6]
    )


def test_detects_and_collapses_run_with_very_long_period():
    pattern = " ".join(f"w{n}" for n in range(70_001))
    (actual,) = analyse_periodic_runs(
        pa.array([f"x {' '.join([pattern] * 5)} w0 y"]), 4, 6
    ).to_pylist()
    assert actual["runs"] == [{"start": 1, "length": 350_006, "period": 70_001}]
    assert actual["collapsed"] == f"x {pattern} y"


def test_preserves_columns_on_edge_cases_and_breaks_length_ties_by_start(spark):
    repetitive_texts = [
        "a a a a a a a a b c\tb\nc b  c b c",
        "ß 漢 🙂 " * 9,
        "Go go Go go Go go Go",
    ]
    rows = make_edge_case_rows() + make_document_rows(repetitive_texts, 100)
    docs = documents(spark, rows, clashing=True)
    runs_df = find_periodic_runs(docs)
    assert runs_df.columns == docs.columns
    expected = (
        reference_digests(doc_id, split_words(text)) for doc_id, text, *_ in rows
    )
    assert collect_sorted_tuples(summarise_periodic_runs(runs_df)) == sort_rows(
        expected
    )


def test_handles_empty_input_and_rejects_invalid_min_repeats(spark):
    assert find_periodic_runs(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="repeats"):
        find_periodic_runs(documents(spark, []), min_repeats=3)
