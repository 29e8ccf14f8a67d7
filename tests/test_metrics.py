"""Tests for classification metrics and model selection."""

import numpy as np
import pytest

from candlemill import schemas
from candlemill.operators import metrics
from tests import plain
from tests.support import make_dataframe, to_pandas

SCORES_SCHEMA = "name string, label int, score double"


def make_scores_df(spark, **groups):
    rows = [
        (name, *example) for name, examples in groups.items() for example in examples
    ]
    return make_dataframe(spark, rows, SCORES_SCHEMA)


def test_auc_and_macro_f1_match_known_values(spark):
    scores_df = make_scores_df(
        spark, g=[(0, 0.1), (0, 0.2), (0, 0.4), (1, 0.4), (0, 0.6), (1, 0.8)]
    )
    assert metrics.roc_auc(scores_df, ["name"]).first() == ("g", 2, 4, 0.8125)
    assert metrics.macro_f1(scores_df, ["name"]).first() == ("g", 1, 1, 1, 3, 0.625)


def test_degenerate_groups(spark):
    scores_df = make_scores_df(
        spark,
        constant=[(0, 0.5), (1, 0.5)],
        one_class=[(1, 0.7), (1, 0.9)],
        unscored=[(1, None)],
    )
    result = to_pandas(metrics.evaluate(scores_df, ["name"]))
    np.testing.assert_array_equal(result["auc"], [0.5, np.nan, np.nan])
    np.testing.assert_allclose(result["macro_f1"], [1 / 3, 1, np.nan])
    assert result["n_positive"].tolist() == [1, 2, 0]


@pytest.fixture
def many_stretches(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("spread", [0.1, 1e-12])
def test_metrics_match_reference_when_group_spans_partitions(
    spark, many_stretches, spread
):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=6_000)
    scores = 0.5 + spread * (rng.normal(size=6_000) + labels / 2).round(2)
    scores[:2_000], scores[-1] = 0.5, 0.99
    scores_df = make_scores_df(spark, g=zip(labels, scores))
    result = metrics.evaluate(scores_df, ["name"]).first()
    expected_auc = plain.area_under_curve(labels, scores)
    assert result.auc == pytest.approx(expected_auc, rel=1e-12)
    assert result.macro_f1 == pytest.approx(plain.macro_f1(labels, scores), rel=1e-12)
    assert result.log_loss == pytest.approx(plain.log_loss(labels, scores), rel=1e-12)
    assert metrics.approx_roc_auc(scores_df, ["name"]).first().auc == pytest.approx(
        expected_auc, abs=0.002
    )


def test_candidate_with_failed_fold_has_null_mean_and_is_not_selected(spark):
    def make_predictions(candidate, separation, folds=range(5)):
        return [
            (
                label,
                "AB",
                "logistic",
                candidate,
                fold,
                label,
                separation and 0.1 + 0.8 * label * separation,
            )
            for fold in folds
            for label in (0, 1)
        ]

    failed_candidate_rows = (
        make_predictions(0, 1.0, range(4))
        + make_predictions(0, np.nan, [4])
        + make_predictions(0, 1.0, [5])
    )
    rows = (
        failed_candidate_rows + make_predictions(1, 0.1) + make_predictions(2, 0.1) * 2
    )
    cleaned_df = metrics.clean_predictions(
        make_dataframe(spark, rows, schemas.FOLD_PREDICTIONS)
    )
    summary = metrics.cv_summary(cleaned_df).orderBy("candidate").first()
    assert summary[3:] == (4, [1, 1, 1, 1, None], None, None)
    best = metrics.best_candidate(
        metrics.macro_f1(cleaned_df, metrics.FOLD_KEYS)
    ).first()
    assert (best.candidate, best.n_eligible) == (1, 2)
