"""Tests for permutation feature importance across model types."""

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes

from candlemill.models.candidates import RandomForest
from candlemill.models.classifiers import FittedClassifier
from candlemill.models.logistic import LogisticModels
from candlemill.models.permutation import (
    BASELINE_INPUT_NO,
    predict_variants,
    build_permuted_variants,
)
from candlemill.models.tree_table import TreeTable
from candlemill.operators.features import feature_vectors
from candlemill.operators.metrics import matthews_correlation
from candlemill.plans.input_value import AUC_SCORER, rank_inputs_on_holdout
from candlemill.schemas import OHLCV_COLUMNS, FEATURES
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_synthetic_features,
    to_pandas,
)

INPUTS = ["sma_12", "log_return", "obv"]


@pytest.fixture(scope="module")
def train(spark):
    return make_synthetic_features(spark, 400)


@pytest.fixture(scope="module")
def test(spark):
    return make_synthetic_features(spark, 200, split="test", seed=1)


def couples_won(rows):
    positive_scores, negative_scores = (
        rows["score"][rows["label"] == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_variant_permutes_one_input_within_symbol_regardless_of_partitioning(
    spark, test
):
    features_df = test.union(make_synthetic_features(spark, 1, "LONE", "test", seed=2))
    variants = to_pandas(
        build_permuted_variants(features_df, INPUTS, 2, lot_rows=30), ["symbol", "time"]
    )
    assert_same_rows(
        build_permuted_variants(features_df.repartition(5), INPUTS, 2, lot_rows=30),
        variants,
    )
    original = to_pandas(features_df, ["symbol", "time"])
    variant_groups = variants.groupby(["repeat", "input_no"])
    assert len(variant_groups) == 1 + 2 * len(INPUTS)
    for (_, input_no), variant in variant_groups:
        variant = variant[original.columns].reset_index(drop=True)
        changed_columns = [
            name for name in original if not variant[name].equals(original[name])
        ]
        assert changed_columns == (
            [] if input_no == BASELINE_INPUT_NO else [INPUTS[input_no]]
        )
        for name in changed_columns:
            assert sorted(variant[name]) == sorted(original[name])
            assert (variant[name] == original[name]).equals(
                original["symbol"] == "LONE"
            )


def test_importance_equals_mean_auc_decrease(spark, train, test, output):
    single_row_df, unseen_symbol_df = (
        make_synthetic_features(spark, 1, symbol, "test") for symbol in ("LONE", "NEW")
    )
    model = LogisticModels.fit(train.union(make_synthetic_features(spark, 50, "LONE")))
    features_df = train.union(test).union(single_row_df).union(unseen_symbol_df)
    ranked = to_pandas(
        rank_inputs_on_holdout(model, features_df, output, inputs=INPUTS), ["input_no"]
    )

    predictions = to_pandas(
        predict_variants(model, build_permuted_variants(test, INPUTS))
    )
    aucs = predictions.groupby(["input_no", "repeat"])[["label", "score"]].apply(
        couples_won
    )
    auc_decreases = (aucs[BASELINE_INPUT_NO, 0] - aucs.drop(BASELINE_INPUT_NO)).groupby(
        "input_no"
    )
    symbol_ranking = ranked.query("symbol == 'AB'")
    np.testing.assert_allclose(
        symbol_ranking["importance"], auc_decreases.mean(), atol=1e-9
    )
    np.testing.assert_allclose(
        symbol_ranking["spread"], auc_decreases.std(ddof=0), atol=1e-9
    )
    assert symbol_ranking.query("rank == 1 and importance > 0.3")[
        "feature"
    ].tolist() == ["log_return"]
    assert set(ranked["symbol"]) == {"AB", "LONE"}
    assert (
        ranked.query("symbol == 'LONE'")[["importance", "rank"]].isna().all(axis=None)
    )


def test_auc_scorer_shuffles_scores_once_and_counts_ties_as_half(spark, capsys):
    rows = [(n % 3, int(n % 7 < 3), n % 11 / 10) for n in range(200)]
    predictions_df = make_dataframe(
        spark, rows, "input_no int, label int, score double"
    )
    auc_df = AUC_SCORER(predictions_df, ["input_no"])
    auc_df.explain()
    # The second exchange shuffles only the partial sums for each score range.
    assert capsys.readouterr().out.count("Exchange") == 2
    expected = (
        to_pandas(predictions_df)
        .groupby("input_no")[["label", "score"]]
        .apply(couples_won)
    )
    np.testing.assert_allclose(
        to_pandas(auc_df, ["input_no"])["score"], expected, atol=1e-12
    )


def forest(train):
    return TreeTable.fit(train, RandomForest(n_estimators=10), inputs=FEATURES)


def naive_bayes(train):
    model = NaiveBayes(modelType="gaussian").fit(feature_vectors(train, OHLCV_COLUMNS))
    return FittedClassifier.of(model, FEATURES)


@pytest.mark.parametrize("fit", [forest, naive_bayes])
def test_predictive_input_ranks_first_and_unused_input_has_zero_importance(
    train, test, output, fit
):
    inputs = ["volume", *INPUTS]
    ranked_df = rank_inputs_on_holdout(
        fit(train), test, output, matthews_correlation, inputs
    )
    importances = to_pandas(ranked_df, ["rank"]).set_index("feature")["importance"]
    assert (
        importances.index[0] == "log_return"
        and importances["log_return"] > 0.3
        and importances["volume"] == 0
    )
