"""Tests for the entry/exit level backtest against a row-by-row reference implementation."""

import itertools

import numpy as np
import pandas as pd
import pytest

from candlemill.operators.levels import LevelGrid
from candlemill.plans.composite_trading import backtest_signal_levels
from candlemill.queries import features_sql, signals
from candlemill.schemas import BAR_KEYS
from tests import plain
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_dataframe,
    run_sql,
    to_pandas,
)

SIGNALS_SCHEMA = "symbol string, split string, time timestamp, composite double, raw_forward_return double"


def with_signal(pdf):
    train_by_symbol = pdf[pdf["split"] == "train"].groupby("symbol")["composite"]
    scale = train_by_symbol.std(ddof=0).where(lambda std: std > 1e-12, 1)
    signal = (pdf["composite"] - pdf["symbol"].map(train_by_symbol.mean())) / pdf[
        "symbol"
    ].map(scale)
    return (
        pdf.assign(signal=signal.round(13)).dropna(subset="signal").sort_values("time")
    )


def reference_results(pdf, levels, commission):
    results = []
    for (symbol, split), series in with_signal(pdf).groupby(["symbol", "split"]):
        forward_returns = series["raw_forward_return"].to_numpy()
        for candidate, (entry_level, exit_level) in enumerate(
            itertools.product(levels.entries, levels.exits)
        ):
            in_position = plain.compute_position_mask(
                series["signal"], entry_level, exit_level
            )
            n_trades = np.count_nonzero(np.diff([0, *in_position.astype(int), 0]))
            returns = (
                forward_returns[in_position].sum() - commission * n_trades,
                forward_returns.sum() - 2 * commission,
            )
            counts = len(in_position), in_position.sum(), n_trades
            results.append(
                (symbol, split, candidate, entry_level, exit_level, *counts, *returns)
            )
    column_names = (
        "symbol split candidate entry_level exit_level n_rows n_held n_trades"
    )
    table = pd.DataFrame(
        results, columns=[*column_names.split(), "net_return", "hold_return"]
    )
    best_by_symbol = {
        symbol: np.argmax(net_returns >= net_returns.max() - 1e-9)
        for symbol, net_returns in table[table["split"] == "train"].groupby("symbol")[
            "net_return"
        ]
    }
    return table.assign(
        is_best=table["candidate"] == table["symbol"].map(best_by_symbol)
    )


def make_synthetic_rows(holdout_seed=1):
    """Build rows five days apart, so positions span several blocks with no entry or exit signal."""

    def make_series(symbol, split, values, seed=0):
        returns = np.random.default_rng(seed).normal(0, 0.01, len(values)).tolist()
        return [
            (symbol, split, timestamp_at(7_200 * i), value, returns[i])
            for i, value in enumerate(values)
        ]

    def make_noise(seed):
        return np.random.default_rng(seed + 10).normal(3, 2, 300).tolist()

    return [
        *make_series("AB", "train", make_noise(0)),
        *make_series("AB", "test", make_noise(holdout_seed), holdout_seed),
        *make_series("ON_LEVELS", "train", [1.0, -1.0] * 10),
        *make_series("FLAT", "train", [0.1] * 30),
        *make_series("FLAT", "test", [0.1, 0.7, 0.1, -3.0]),
        *make_series("UNTRAINED", "test", make_noise(2)),
    ]


def test_composite_strategy_matches_reference(spark, data_dir):
    returns = to_pandas(run_sql(features_sql.DIRECTION_LABELS, data_dir))
    signals_pdf = to_pandas(signals.composite_indicator(spark, data_dir)).merge(
        returns, on=list(BAR_KEYS)
    )
    expected = reference_results(signals_pdf, LevelGrid(), 0.001)
    assert_same_rows(signals.composite_strategy(spark, data_dir), expected, atol=1e-10)


def test_positions_carry_across_blocks_and_level_selection_ignores_holdout(
    spark, output
):
    levels = LevelGrid([0.0, 1.0, 2.0], [0.0, -1.0, -2.5, -9.0])
    selected_levels = []
    for holdout_seed in (1, 5):
        signals_df = make_dataframe(
            spark, make_synthetic_rows(holdout_seed), SIGNALS_SCHEMA
        )
        expected = reference_results(to_pandas(signals_df), levels, 0.004)
        assert_same_rows(
            backtest_signal_levels(signals_df, output, levels, 0.004),
            expected,
            atol=1e-12,
        )
        selected_levels.append(
            to_pandas(spark.read.parquet(f"{output}/levels")).set_index("symbol")
        )
    assert selected_levels[0].equals(selected_levels[1]) and list(
        selected_levels[0].index
    ) == ["AB", "FLAT", "ON_LEVELS"]

    positions = to_pandas(spark.read.parquet(f"{output}/positions"), ["time"])
    expected_signals = with_signal(to_pandas(signals_df))[[*BAR_KEYS, "signal"]]
    assert_same_rows(positions.drop(columns="held"), expected_signals, atol=1e-12)
    for (symbol, _), series in positions.groupby(["symbol", "split"]):
        symbol_levels = selected_levels[0].loc[symbol, ["entry_level", "exit_level"]]
        assert (
            series["held"].tolist()
            == plain.compute_position_mask(series["signal"], *symbol_levels).tolist()
        )


@pytest.mark.parametrize("levels", [([], [0.0]), ([0.0], []), ([0.0], [0.5])])
def test_rejects_invalid_levels(levels):
    with pytest.raises(ValueError, match="levels"):
        LevelGrid(*levels)
