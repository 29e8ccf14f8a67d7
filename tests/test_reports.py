"""Tests for bar and feature reports against hand-computed values and pandas, using synthetic data."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from candlemill.operators import quality
from candlemill.queries import features, indicators, signals
from candlemill.schemas import BAR_KEYS, BARS, FEATURES, MODEL_INPUTS
from tests import plain
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    random_walk,
    make_bar_rows,
    to_pandas,
    utc,
    write_data_folder,
)

FEATURES = list(FEATURES)
_EVEN_RANGES = [
    *make_bar_rows(random_walk(160), minutes=np.arange(160) ** 2 * 3),
    *make_bar_rows(
        random_walk(70, 1, level=110),
        split="test",
        minutes=np.arange(158, 228) ** 2 * 3,
    ),
]
ROWS = [(*row[:-1], row[-1] + i * i % 17 / 10) for i, row in enumerate(_EVEN_RANGES)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("reports"), bars=ROWS + ROWS[::9])


@pytest.fixture(scope="module")
def bars():
    return to_pandas(make_arrow_table(ROWS, BARS), BAR_KEYS)


@pytest.fixture(scope="module")
def unscaled(bars):
    return plain.apply_per_series(bars, plain.with_forward_return)


@pytest.fixture(scope="module")
def scaled(unscaled):
    return plain.scale_and_label(unscaled, unscaled.query("split == 'train'"))


def assert_rows(result, expected_rows, atol=1e-9):
    assert_same_rows(result, pd.DataFrame(expected_rows, columns=result.columns), atol)


def test_split_overlap_counts_only_holdout_bars_in_training_range(spark):
    rows = make_bar_rows([1, 2], minutes=[0, 10], start=utc(2024, 12, 1))
    rows += make_bar_rows([1] * 5, split="test", start=utc(2024, 10, 1))
    rows += make_bar_rows([1, 2], "CD", minutes=[1, 3]) + make_bar_rows(
        [1] * 5, "CD", "test"
    )
    overlap_df = quality.split_overlap(make_dataframe(spark, rows)).select(
        "symbol", "n_test", "n_overlapping"
    )
    assert sorted(overlap_df.collect()) == [("AB", 5, 0), ("CD", 5, 3)]


def test_series_quality_counts_each_issue_type(spark):
    rows = make_bar_rows([5] * 17 + [0, np.nan, 7, 8])
    rows[19] = (*rows[19][:5], 0.0, 9.0, 9.5)
    report_df = quality.series_quality(
        make_dataframe(spark, rows + rows[:2] + rows[:1])
    )
    assert report_df.drop("first_time", "last_time").first().asDict() == {
        "symbol": "AB",
        "split": "train",
        "n_rows": 24,
        "n_repeats": 3,
        "n_incomplete": 1,
        "n_bad_close": 1,
        "n_inconsistent": 1,
        "n_zero_volume": 1,
        "n_flat": 3,
    }


def test_drift_is_measured_in_training_standard_deviations(spark, folder, scaled):
    z_scores = scaled.dropna().query("split == 'test'")
    expected_rows = [
        (
            "AB",
            f,
            50,
            z_scores[f].mean(),
            z_scores[f].std(ddof=0),
            z_scores[f].abs().gt(3).mean(),
        )
        for f in FEATURES
    ]
    assert_rows(features.feature_drift(spark, folder), expected_rows)


def test_lagged_features_match_previous_bars(spark, folder, scaled):
    lags = pd.concat(
        [scaled.groupby("split")[FEATURES].shift(lag) for lag in range(4)], axis=1
    )
    lagged_pdf = scaled.assign(features=list(lags.to_numpy()))[
        lags.notna().all(axis=1)
    ].dropna()
    expected = lagged_pdf[[*BAR_KEYS, "features", "forward_return", "label"]]
    assert_same_rows(features.lagged_features(spark, folder), expected, atol=1e-9)


def test_labels_are_counted_at_each_commission(spark, folder, scaled):
    expected_rows = []
    for split, group in scaled.dropna(subset="forward_return").groupby("split"):
        for commission_bps in (1, 5, 10, 20, 50):
            labels, raw_labels = (
                group[f"{prefix}forward_return"] > commission_bps / 1e4
                for prefix in ("", "raw_")
            )
            expected_rows.append(
                (
                    "AB",
                    split,
                    commission_bps,
                    len(group),
                    labels.sum(),
                    raw_labels.sum(),
                    (labels != raw_labels).sum(),
                )
            )
    assert_rows(features.label_balance_by_commission(spark, folder), expected_rows)


def test_fold_scalers_exclude_future_rows(spark, folder, unscaled):
    train = unscaled.query("split == 'train'")
    # After 19 warm-up bars, the 140 usable rows split into a first segment of 25 and five of 23.
    fold_train_values = {
        (i, f): train[f][: 19 + 25 + 23 * i].dropna()
        for i in range(5)
        for f in FEATURES
    }
    expected_rows = [
        ("AB", *key, len(x), x.mean(), x.std(ddof=0))
        for key, x in fold_train_values.items()
    ]
    assert_rows(features.fold_scaler_fit(spark, folder), expected_rows)


def test_indicators_are_ranked_by_training_correlation(spark, folder, scaled):
    test_corr, train_corr = (
        group[FEATURES].corrwith(group["forward_return"])
        for _, group in scaled.dropna().groupby("split")
    )
    ranks = train_corr.abs().rank(ascending=False)
    expected_rows = [
        ("AB", f, 140, 50, train_corr[f], test_corr[f], int(ranks[f])) for f in FEATURES
    ]
    assert_rows(signals.indicator_ranking(spark, folder), expected_rows)


def test_feature_correlation_covers_all_input_pairs(spark, folder, scaled):
    train = scaled.dropna().query("split == 'train'")
    expected_rows = [
        ("AB", a, b, 140, train[a].corr(train[b]))
        for a, b in combinations(MODEL_INPUTS, 2)
    ]
    assert_rows(signals.feature_correlation(spark, folder), expected_rows)


def test_window_sweep_correlates_indicators_with_forward_return(
    spark, folder, unscaled
):
    train = unscaled.query("split == 'train'")
    expected_rows = []
    close = train["close"]
    change = train["close"].diff()
    forward_returns = train["raw_forward_return"]
    for n in (6, 50):
        indicator_values = {
            "sma_gap": close - close.rolling(n).mean(),
            "ema_gap": close - close.ewm(span=n, adjust=False).mean(),
            "rsi": 100
            * change.clip(0).rolling(n).sum()
            / change.abs().rolling(n).sum(),
        }
        expected_rows += [
            ("AB", name, n, (x + forward_returns).count(), x.corr(forward_returns))
            for name, x in indicator_values.items()
        ]
    assert_rows(signals.indicator_window_sweep(spark, folder, (6, 50)), expected_rows)


def test_volatility_is_measured_at_every_frequency(spark, folder, bars):
    close = bars.query("split == 'train'").set_index("time")["close"]
    resample_rules = {
        "Minutely": "min",
        "15Minutely": "15min",
        "Hourly": "h",
        "Daily": "D",
    }
    resample_rules |= {"Weekly": "W-SUN", "Monthly": "MS", "Yearly": "YS"}
    closes = {
        name: close.resample(rule).last().dropna()
        for name, rule in resample_rules.items()
    }
    expected_rows = [
        ("AB", name, len(x), len(x) - 1, x.pct_change().std())
        for name, x in closes.items()
    ]
    assert_rows(indicators.volatility_by_frequency(spark, folder), expected_rows)


def test_bars_join_indicators_from_last_completed_hour(spark, folder, bars):
    def join_hourly_indicators(series):
        hourly_bars = (
            series.set_index("time").resample("h").last().dropna().reset_index()
        )
        columns = ["time", "close", "sma_12", "ema_12", "rsi_14", "macd_hist"]
        hourly_indicators = plain.indicators(hourly_bars)[columns]
        completed_hours = hourly_indicators.add_prefix("hour_").assign(
            time=hourly_bars["time"] + pd.Timedelta(hours=1)
        )
        minute_bars = series[[*BAR_KEYS, "close"]]
        return pd.merge_asof(
            minute_bars,
            completed_hours.astype({"time": minute_bars["time"].dtype}),
            on="time",
        )

    result = indicators.multi_frequency_features(spark, folder)
    assert_same_rows(
        result, plain.apply_per_series(bars, join_hourly_indicators), atol=1e-9
    )
