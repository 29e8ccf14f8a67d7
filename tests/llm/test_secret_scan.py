"""Test secret spans against Python regexes, and the Markov chains on held-out strings.

All credentials in this file are synthetic.
"""

import ast
import asyncio
import errno
import logging
import math
import random
import re
import socket
import string
import unittest
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from candlemill.llm import queries
from candlemill.llm.randomness import (
    ALPHABET,
    RandomnessModel,
    generate_labelled_samples,
)
from candlemill.llm.secret_scan import find_secrets
from tests.llm.corpus import (
    make_document_rows,
    documents,
    make_edge_case_rows,
    uses_python_udf,
    read_parquet_rows,
)
from tests.support import make_dataframe

KEYWORD = "(?ai)(password|passwd|secret|token|api_?key)"
RULES = [
    ("assign", KEYWORD + """["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

SYNTHETIC_TEXTS = [
    "🙂é漢 PassWord\" :  'not.a-real_one' and APIKEY=12345 api_key=123456",
    "token=token = swallowed_by_a_short_match secret=secret=overlapping",
    "toKen=kelvin_sign ſecret=long_s_here password\t= tabbed_away",
    f"AKIA{'X' * 15} xAKIA{'0' * 16}y AKIAAKIA{'Z' * 12} token:AKIA{'1' * 30}",
    f"{'a' * 23} {'0f' * 12} g{'9' * 40}G passwd={'c3' * 20}",
    "".join(f"é token={n:06d} " for n in range(4_097)),
    "Zq3" * 100_000,
]


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return RandomnessModel.fit(
        generate_labelled_samples(queries.read_corpus(spark, data_dir))
    )


def reference_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_detection_rate(spark, model, tokens):
    secrets_df = find_secrets(
        documents(spark, make_document_rows(f"é {t}, so" for t in tokens)), model
    )
    spans = (
        ([secret[:3] for secret in row.secrets], len(row.text))
        for row in secrets_df.collect()
    )
    return sum(
        ("random", 2, length - 4) in doc_spans for doc_spans, length in spans
    ) / len(tokens)


def test_query_reports_known_patterns_and_no_spans_for_clean_documents(spark, data_dir):
    result = queries.secret_spans(spark, data_dir)
    assert not uses_python_udf(result)
    texts = {row["doc_id"]: row["text"] for row in read_parquet_rows(data_dir)}
    n_random = 0
    for doc_id, *counts, digest, spans in result.collect():
        expected = reference_spans(texts.pop(doc_id), whole_matches=True)
        serialised = ",".join("{}:{}:{}".format(*span) for span in expected)
        assert counts == [
            sum(span[0] == rule[0] for span in expected) for rule in RULES
        ]
        assert digest == sha256(serialised.encode()).hexdigest() and bool(
            spans
        ) == bool(expected)
        assert (
            ",".join(s for s in spans.split(",") if not s.startswith("random"))
            == serialised
        )
        n_random += spans.count("random")
    assert n_random and not texts


def test_query_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [f"🙂 Token = '{'0f' * 12}'", f"secret={'-' * 6} token=short", None]
    documents(spark, make_document_rows(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = [b"assign:2:35,hex:11:35", b"assign:0:13", b""]
    assert [row.base_sha256 for row in result] == [
        sha256(spans).hexdigest() for spans in expected
    ]


def test_edge_case_spans_match_regex_reference(spark, model):
    rows = make_edge_case_rows() + make_document_rows(SYNTHETIC_TEXTS, 100)
    docs = documents(spark, rows, clashing=True)
    secrets_df = find_secrets(docs, model)
    assert secrets_df.columns == docs.columns
    for input_row, row in zip(rows, secrets_df.collect(), strict=True):
        assert [s[:3] for s in row.secrets if s.kind != "random"] == reference_spans(
            input_row[1]
        )


def test_log_odds_match_reference_markov_chains(spark):
    samples = [
        ("getName", False),
        ("get_age", False),
        ("x9Qé2+", True),
        ("x9Qé2+", True),
    ]
    invalid_samples = [(None, True), ("", False), ("unlabelled", None)]
    labelled_df = make_dataframe(
        spark, samples + invalid_samples, "sample string, is_random boolean"
    )
    fitted_model = RandomnessModel.fit(labelled_df)

    def get_bigrams(text):
        return list(pairwise(c if c in ALPHABET else "^" for c in "^" + text))

    def log_likelihood(text, label):
        counts = Counter(
            bigram
            for sample, is_random in samples
            if is_random == label
            for bigram in get_bigrams(sample)
        )
        totals = Counter(bigram[0] for bigram in counts.elements())
        uniform_prob = 1 / (len(ALPHABET) + 1)
        probs = (
            (counts[bigram] + uniform_prob) / (totals[bigram[0]] + 1)
            for bigram in get_bigrams(text)
        )
        return sum(math.log(0.95 * prob + 0.05 * uniform_prob) for prob in probs)

    texts_df = make_dataframe(spark, [("getAge",), ("x9Q2+é",), ("",)], "text string")
    for text, log_odds in texts_df.select(
        "text", fitted_model.log_odds(F.col("text"))
    ).collect():
        assert log_odds == pytest.approx(
            log_likelihood(text, True) - log_likelihood(text, False)
        )


def test_detects_random_tokens_without_keyword(spark, model):
    letters = string.ascii_letters
    digits = string.digits
    rng = random.Random(0)
    alphabets = [
        letters + digits + "+/",
        letters,
        letters[26:] + "234567",
        letters[:26] + digits,
    ]
    for alphabet in [*alphabets, digits + "ABCDEF"]:
        tokens = [
            "".join(rng.choices(alphabet, k=rng.randrange(20, 64))) for _ in range(300)
        ]
        assert compute_detection_rate(spark, model, tokens) > 0.95, alphabet


def test_low_false_positive_rate_on_identifiers_and_numbers(spark, model):
    namespaces = (
        ast,
        asyncio,
        errno,
        logging,
        socket,
        unittest.TestCase,
        F,
        type(spark.range(0)),
    )
    names = sorted(
        {name for namespace in namespaces for name in dir(namespace) if len(name) >= 16}
    )
    assert len(names) > 200 and compute_detection_rate(spark, model, names) < 0.01
    non_secrets = [
        "2024-03-05-14-07-59",
        "4000123412341234",
        "docs/user-guide/getting_started",
    ]
    assert (
        compute_detection_rate(
            spark, model, [*non_secrets, "Donaudampfschifffahrt", "-" * 60, "_" * 60]
        )
        == 0
    )


def test_empty_corpus_yields_usable_model_and_no_rows(spark):
    docs = documents(spark, [], clashing=True)
    fitted_model = RandomnessModel.fit(generate_labelled_samples(docs))
    assert find_secrets(docs, fitted_model).isEmpty()
    assert (
        compute_detection_rate(
            spark, fitted_model, ["q7ZxW0pL9vKs2YbN4tRj", "readConfigFromFile"]
        )
        == 0.5
    )
