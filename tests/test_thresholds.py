"""Test decision threshold tuning, which must use only earlier folds."""

import numpy as np
import pytest

from candlemill.operators.thresholds import threshold_sweep, tuned_thresholds
from tests.support import make_dataframe, to_pandas

PREDICTIONS_SCHEMA = (
    "symbol string, family string, candidate int, fold int, label int, score double"
)
LOW_SCORE_PREDICTIONS = [(0, 0.1), (0, 0.2), (1, 0.33), (1, 0.4)]
HIGH_SCORE_PREDICTIONS = [(0, 0.7), (1, 0.9)] * 50


def run_threshold_tuning(spark, *folds):
    rows = [
        ("AB", "logistic", 0, fold, *example)
        for fold, examples in enumerate(folds)
        for example in examples
    ]
    return to_pandas(
        tuned_thresholds(make_dataframe(spark, rows, PREDICTIONS_SCHEMA)), ["fold"]
    )


def test_sweep_matches_reference_confusion_matrix_including_boundary_scores(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=500)
    scores = rng.integers(41, size=500) / 40
    df = make_dataframe(
        spark, [*zip(labels, scores), (1, None)], "label int, score double"
    )
    sweep = threshold_sweep(df, []).collect()
    assert [row.threshold for row in sweep] == [step / 20 for step in range(1, 20)]
    for row in sweep:
        counts = np.bincount(2 * (scores > row.threshold) + labels, minlength=4)
        assert [row.tn, row.fn, row.fp, row.tp] == counts.tolist()


def test_tuning_improves_f1_for_low_scores_without_leaking_current_fold(spark):
    result = run_threshold_tuning(
        spark,
        LOW_SCORE_PREDICTIONS,
        LOW_SCORE_PREDICTIONS,
        HIGH_SCORE_PREDICTIONS,
        HIGH_SCORE_PREDICTIONS,
    )
    assert result["threshold"].tolist() == [0.5, 0.3, 0.3, 0.7]
    np.testing.assert_allclose(result["tuned_f1"], [1 / 3, 1, 1 / 3, 1])
    np.testing.assert_allclose(result["default_f1"], 1 / 3)


def test_folds_without_earlier_examples_use_default_threshold(spark):
    result = run_threshold_tuning(spark, [(1, None)], LOW_SCORE_PREDICTIONS)
    assert (
        result["threshold"].tolist() == [0.5, 0.5] and result["earlier_f1"].isna().all()
    )


def test_sweep_rejects_odd_step_count(spark):
    with pytest.raises(ValueError, match="even"):
        threshold_sweep(
            make_dataframe(spark, [], PREDICTIONS_SCHEMA), ["symbol"], n_steps=5
        )
