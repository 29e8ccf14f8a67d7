"""Test approximations, least-squares blends and strategy selection against brute-force results."""

from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlemill.operators import strategies
from candlemill.operators.lead_lag import lead_lag
from candlemill.operators.portfolio import portfolio_equity
from candlemill.plans.fitting import blend_indicators
from candlemill.queries import (
    features_sql,
    indicators,
    indicators_sql,
    ingest,
    ingest_sql,
    metrics,
    metrics_sql,
    signals,
)
from candlemill.queries.standing import read_clean_bars
from candlemill.schemas import FEATURES
from tests import plain
from tests.support import (
    assert_same_rows,
    make_dataframe,
    random_walk,
    run_sql,
    make_bar_rows,
    to_pandas,
)


def assert_ranks(values, percentiles, estimates, rank_error):
    values = np.sort(values)
    quantiles = np.asarray(percentiles) / 100
    assert (
        values.searchsorted(estimates - 1e-9)
        <= (quantiles + rank_error) * len(values) + 1
    ).all()
    assert (
        values.searchsorted(estimates + 1e-9)
        >= (quantiles - rank_error) * len(values) - 1
    ).all()
    assert estimates.is_monotonic_increasing


def least_squares(x, y):
    design = np.column_stack([x, np.ones(len(y))])
    return design @ np.linalg.lstsq(design, y, 1e-9)[0]


def test_approx_return_quantiles_are_within_rank_error(spark, data_dir):
    price_changes = to_pandas(
        run_sql(indicators_sql.BAR_PRICE_CHANGES, data_dir)
    ).query("split == 'train'")
    returns = price_changes.dropna(subset="pct_returns").groupby("symbol")[
        "pct_returns"
    ]
    result = to_pandas(indicators.approx_return_quantiles(spark, data_dir))
    assert result["n_returns"].tolist() == np.repeat(returns.size(), 7).tolist()
    for symbol, group in result.groupby("symbol"):
        assert_ranks(
            returns.get_group(symbol), group["percentile"], group["return_value"], 0.001
        )


def test_approx_feature_quantiles_are_within_rank_error(spark, data_dir):
    train = to_pandas(run_sql(features_sql.TRAINING_FEATURES, data_dir))
    result = to_pandas(signals.approx_feature_quantiles(spark, data_dir))
    assert result["n_rows"].tolist() == [len(train)] * 990
    for feature, group in result.groupby("feature"):
        assert_ranks(train[feature], group["percentile"], group["cut_value"], 0.002)


def test_approx_landed_coverage_is_within_tolerance(spark, data_dir):
    result = to_pandas(ingest.approx_landed_coverage(spark, data_dir))
    exact = to_pandas(run_sql(ingest_sql.EXACT_COVERAGE, data_dir))
    assert_same_rows(result.drop(columns="n_minutes"), exact.drop(columns="n_minutes"))
    np.testing.assert_allclose(result["n_minutes"], exact["n_minutes"], rtol=0.05)


def test_approx_pooled_auc_is_within_tolerance(spark, data_dir):
    exact = run_sql(metrics_sql.EXACT_POOLED_AUC, data_dir)
    assert_same_rows(metrics.approx_roc_auc(spark, data_dir), exact, atol=0.002)


def test_approx_latest_indicators_are_within_tolerance(spark, data_dir):
    result = to_pandas(indicators.approx_latest_indicators(spark, data_dir))
    exact = to_pandas(run_sql(indicators_sql.LATEST_INDICATORS, data_dir))
    approx_cols = ["ema_12", "macd_hist"]
    assert_same_rows(
        result.drop(columns=approx_cols), exact.drop(columns=approx_cols), atol=1e-12
    )
    assert (
        (result[approx_cols] - exact[approx_cols])
        .abs()
        .le(1e-7 * exact["ema_12"], 0)
        .all(axis=None)
    )


def test_forward_selection_matches_refitting_every_candidate(spark, data_dir):
    train = to_pandas(run_sql(features_sql.TRAINING_FEATURES, data_dir))
    expected = []
    for symbol, group in train.groupby("symbol"):
        y, selected = group["forward_return"].to_numpy(), []
        for step in range(1, 6) if len(group) >= 50 and y.std() > 1e-9 else ():
            r2_scores = {
                name: 1
                - np.var(y - least_squares(group[[*selected, name]], y)) / np.var(y)
                for name in FEATURES
                if name not in selected
            }
            selected.append(
                next(
                    name
                    for name in r2_scores
                    if r2_scores[name] >= max(r2_scores.values()) - 1e-9
                )
            )
            expected.append(
                (symbol, step, selected[-1], r2_scores[selected[-1]], len(group))
            )
    result = signals.indicator_forward_selection(spark, data_dir)
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns), atol=1e-8)


def test_composite_matches_least_squares_fit_on_training_data(spark, data_dir, output):
    result = to_pandas(blend_indicators(read_clean_bars(spark, data_dir), output))
    rows = to_pandas(run_sql(features_sql.FEATURES_WITH_LAGS, data_dir))
    x = np.stack(rows["features"])
    y = rows["forward_return"]
    is_train = rows["split"] == "train"
    weights = to_pandas(spark.read.parquet(f"{output}/weights"))["weight"].to_numpy()
    np.testing.assert_allclose(
        result["composite"], x @ weights[:-1] + weights[-1], atol=1e-6
    )
    best_correlation = np.corrcoef(
        least_squares(x[is_train], y[is_train]), y[is_train]
    )[0, 1]
    assert result["composite"][is_train].corr(y[is_train]) == pytest.approx(
        best_correlation, abs=1e-6
    )


def compute_target_positions(period_bars, signal_names, style, sides):
    conditions = [strategies.SIGNALS[name] for name in signal_names]
    signal_values = [
        period_bars.eval(up).astype(int) - period_bars.eval(down)
        for up, down in conditions
    ]
    positions = np.sign(sum(signal_values)).to_numpy() * (
        1 if style == "follow" else -1
    )
    return positions.clip(0) if sides == "long_only" else positions


def reference_backtest(period_bars, signal_names, style, sides, commission):
    """Compute one strategy's net return over one period, bar by bar."""
    positions = compute_target_positions(period_bars, signal_names, style, sides)
    closes = period_bars["close"].to_numpy()
    prev_position = 0
    net_return = 0.0
    for position, close, next_close in zip(positions, closes, closes[1:]):
        net_return += (
            position * np.log(next_close / close)
            - abs(position - prev_position) * commission
        )
        prev_position = position
    return net_return - abs(prev_position) * commission


def test_strategy_returns_match_reference_backtest(spark):
    bars = make_dataframe(
        spark, make_bar_rows(random_walk(240), minutes=np.arange(240) * 500)
    )
    rows = plain.indicators(to_pandas(bars))
    signal_sets = [
        names
        for size in range(1, 6)
        for names in combinations(strategies.SIGNALS, size)
    ]
    expected = pd.DataFrame(
        [
            (
                period,
                "+".join(names),
                *variant,
                reference_backtest(period_bars, names, *variant, 0.001),
            )
            for period, period_bars in rows.groupby(
                rows["time"].dt.to_period("M").dt.start_time
            )
            for names, *variant in product(
                signal_sets, ["follow", "fade"], ["long_only", "long_short"]
            )
        ],
        columns=["period", "indicators", "style", "sides", "net_return"],
    )
    results = strategies.backtest(bars).checkpoint()
    assert_same_rows(results.select(*expected.columns), expected, atol=1e-12)

    selected = to_pandas(strategies.select_strategies(results))
    np.testing.assert_allclose(
        selected["net_return"], expected.groupby("period")["net_return"].max()
    )
    next_period_returns = expected.rename(
        columns={"period": "next_period", "net_return": "earned"}
    )
    joined = selected.merge(next_period_returns, "left")
    np.testing.assert_allclose(joined["next_net_return"], joined["earned"], atol=1e-12)


def test_selects_fade_strategy_for_alternating_prices(spark):
    bars = make_dataframe(spark, make_bar_rows([100, 102] * 40))
    selected = strategies.select_strategies(strategies.backtest(bars))
    actual = selected.select("indicators", "style", "sides", "worth_trading").collect()
    assert actual == [("momentum", "fade", "long_short", True)]


def test_selects_no_strategy_for_period_without_trades(spark):
    selected = strategies.select_strategies(
        strategies.backtest(make_dataframe(spark, make_bar_rows([5] * 30)))
    )
    actual = selected.select(
        "n_bars", "indicators", "n_trades", "net_return", "worth_trading"
    )
    assert actual.collect() == [(30, None, 0, 0, False)]


def test_portfolio_equity_matches_per_symbol_backtests(spark):
    rows = make_bar_rows([5] * 9, "FLAT") + make_bar_rows(
        random_walk(9), "FLAT", "test", range(-9, 0)
    )
    for seed, (symbol, offset) in enumerate({"AB": 100, "CD": 30}.items()):
        minutes = np.arange(200) * 500
        rows += make_bar_rows(
            random_walk(150, seed) ** (seed + 1), symbol, "train", minutes
        )
        rows += make_bar_rows(
            random_walk(200, seed + 5), symbol, "test", offset * 500 + minutes
        )
    bars = make_dataframe(spark, rows)
    selected = to_pandas(strategies.select_strategies(strategies.backtest(bars)))
    selected = selected.sort_values(["period", "split"], ascending=[True, False])
    features = plain.apply_per_series(
        to_pandas(bars).query("symbol != 'FLAT'"), plain.with_forward_return
    )

    def backtest_period(symbol, period_bars):
        period_start = period_bars["time"].iloc[0].to_period("M").start_time
        positions = np.zeros(len(period_bars), int)
        prior_strategies = selected[
            (selected["symbol"] == symbol) & (selected["period"] < period_start)
        ]
        for strategy in prior_strategies[-1:].itertuples():
            positions = compute_target_positions(
                period_bars,
                strategy.indicators.split("+"),
                strategy.style,
                strategy.sides,
            )
        positions = np.pad(positions[:-1], (1, 2))
        n_trades = np.abs(positions[1:-1]) * (
            1 * (positions[1:-1] != positions[:-2]) + (positions[1:-1] != positions[2:])
        )
        gross_return = positions[1:-1] * period_bars["raw_forward_return"].fillna(0)
        net_return = gross_return - 0.001 * n_trades
        return period_bars.assign(
            n_trades=n_trades, net=net_return, day=period_bars["time"].dt.date
        )

    test, train = (group for _, group in features.groupby("split"))
    monthly_groups = test.groupby(["symbol", test["time"].dt.month])
    bar_returns = pd.concat(
        backtest_period(symbol, period_bars)
        for (symbol, _), period_bars in monthly_groups
    )
    inverse_vol = 1 / train.groupby("symbol")["close"].agg(
        lambda close: close.pct_change().std()
    )
    growth = np.exp(
        bar_returns.pivot_table("net", "day", "symbol", "sum", fill_value=0).cumsum()
    )
    expected = (
        bar_returns.groupby("day")[["n_trades"]]
        .sum()
        .assign(equity=growth @ inverse_vol / inverse_vol.sum())
    )
    expected["drawdown"] = 1 - expected["equity"] / expected["equity"].cummax().clip(1)
    assert expected["n_trades"].sum() > 20
    assert_same_rows(portfolio_equity(bars), expected.reset_index(), atol=1e-10)


def test_lead_lag_detects_one_bar_lag(spark):
    closes = random_walk(60)
    rows = make_bar_rows(closes, "LEAD") + make_bar_rows(
        3 * closes, "LAG", minutes=range(1, 61)
    )
    rows += make_bar_rows(1.01 ** np.arange(60), "STEADY") + make_bar_rows(
        closes[:9], "SHORT"
    )
    rows += make_bar_rows(closes, "GAPPY", minutes=range(0, 120, 2))
    bars = make_dataframe(spark, rows).withColumn("frequency", F.lit("Minutely"))
    result = to_pandas(lead_lag(bars))
    assert_same_rows(lead_lag(bars, group_pairs=1, block_bars=7), result, atol=1e-9)
    actual = result.set_index(["symbol_a", "symbol_b", "lag_bars"])
    assert len(actual) == 4 * 3 * 2 and actual["correlation"].count() == 4
    assert actual.loc["LEAD", "LAG", 1].tolist() == ["Minutely", 59, pytest.approx(1)]
    assert abs(actual.loc["LAG", "LEAD", 1]["correlation"]) < 0.5
