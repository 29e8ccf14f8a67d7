"""Tests for indicator values on synthetic series and their invariance to block partitioning."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.operators import indicators
from candlemill.operators.calculation import combine_calculations
from candlemill.operators.indicators import technical_indicators
from candlemill.operators.returns import forward_return, price_diff, return_volatility
from candlemill.operators.selection import clean_bars
from candlemill.operators.series import Series, with_row_position
from candlemill.schemas import FEATURES
from tests import plain
from tests.support import (
    GOLDEN_CLOSES,
    assert_same_rows,
    make_dataframe,
    random_walk,
    make_bar_rows,
    to_pandas,
)

NAN = np.nan
# Expected feature values at rows 0, 1, 14, 19 and 29.
GOLDEN = {
    "log_return": [NAN, 0.009950, 0.045670, 0.036040, 0.018019],
    "sma_12": [NAN, NAN, 106.166667, 107.416667, 109.583333],
    "ema_12": [100, 100.153846, 105.722262, 107.708069, 109.593181],
    "rsi_14": [NAN, NAN, 65, 62.162162, 55.882353],
    "volatility_12": [NAN, NAN, 0.032602, 0.031838, 0.028708],
    "atr_12": [NAN, NAN, 3, 3, 3],
    "obv": [0, 11, 51, 57, 70],
    "macd_hist": [0, 0.063818, 0.412047, 0.436800, 0.089359],
    "bb_upper": [NAN, NAN, NAN, 113.206912, 115.082584],
    "bb_lower": [NAN, NAN, NAN, 99.093088, 101.417416],
}


def test_indicators_match_golden_values(spark):
    bars_df = make_dataframe(spark, make_bar_rows(GOLDEN_CLOSES))
    result = to_pandas(bars_df.transform(technical_indicators()))
    for name in FEATURES:
        np.testing.assert_allclose(
            result[name][[0, 1, 14, 19, 29]], GOLDEN[name], atol=1e-6
        )
    assert return_volatility(bars_df).first().volatility == pytest.approx(
        0.028953, abs=1e-6
    )


def test_monotonic_and_constant_series(spark):
    closes = {"UP": range(1, 31), "DOWN": range(30, 0, -1), "FLAT": [0.1] * 30}
    rows = [
        row
        for symbol, values in closes.items()
        for row in make_bar_rows(values, symbol)
    ]
    result = to_pandas(
        make_dataframe(spark, rows).transform(technical_indicators())
    ).set_index("symbol")
    assert result.loc["UP", "rsi_14"].dropna().tolist() == [100] * 16
    assert result.loc["DOWN", "rsi_14"].dropna().tolist() == [0] * 16
    flat = result.loc["FLAT"]
    assert flat["rsi_14"].isna().all()
    assert (flat[["obv", "macd_hist"]] == 0).all(axis=None)
    assert (flat["ema_12"] == 0.1).all()
    assert flat["volatility_12"].dropna().tolist() == [0] * 18


def test_zero_close_nulls_only_adjacent_returns(spark):
    closes = [*range(1, 21), 0, *range(1, 21)]
    result = to_pandas(
        make_dataframe(spark, make_bar_rows(closes)).transform(technical_indicators())
    )
    assert result.index[result["log_return"].isna()].tolist() == [0, 20, 21]
    assert result.index[result["volatility_12"].isna()].tolist() == [
        *range(12),
        *range(20, 33),
    ]
    assert result["sma_12"][11:].notna().all()


def test_first_row_has_null_gain_and_loss_and_zero_direction(spark):
    result = to_pandas(
        make_dataframe(spark, make_bar_rows([5, 7, 7, 4])).transform(price_diff())
    )
    np.testing.assert_array_equal(result["gain"], [NAN, 2, 0, 0])
    np.testing.assert_array_equal(result["loss"], [NAN, 0, 0, 3])
    assert result["direction"].tolist() == [0, 1, 0, -1]


def test_clean_bars_drops_duplicate_and_incomplete_bars(spark):
    valid_rows = make_bar_rows([1, 2, 3, 4, 5])
    invalid_rows = [
        (*row[:5], value, *row[6:])
        for row, value in zip(valid_rows, [None, NAN, -np.inf])
    ]
    assert_same_rows(
        clean_bars(make_dataframe(spark, invalid_rows + valid_rows[3:] * 3)),
        make_dataframe(spark, valid_rows[3:]),
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    steps=st.lists(
        st.sampled_from([1, 1, 1, 1, 2, 45, 5_000]), min_size=60, max_size=300
    ),
    block_minutes=st.sampled_from([1, 3, 19, 20, 21, 22, 64, 1_000]),
)
def test_indicators_are_invariant_to_block_size_gaps_and_row_order(
    spark, steps, block_minutes
):
    closes = random_walk(len(steps), seed=block_minutes).round(0)
    closes[len(steps) // 2] = 0
    rows = make_bar_rows(closes, minutes=np.cumsum(steps) - 2_000)
    rows += make_bar_rows(random_walk(70), split="test") + make_bar_rows(
        [3], symbol="ONE"
    )
    bars_df = make_dataframe(spark, rows[::-1])

    def compute_expected(series):
        indicators_pdf = plain.indicators(series)
        return indicators_pdf.assign(
            raw_forward_return=indicators_pdf["log_return"].shift(-1)
        )

    calculation = combine_calculations(technical_indicators(), forward_return())
    result = calculation(bars_df, Series(block_minutes=block_minutes))
    assert_same_rows(
        result, plain.apply_per_series(to_pandas(bars_df), compute_expected), atol=1e-10
    )


@pytest.mark.parametrize("block_minutes", [7, 700, 5_000, 10**7])
def test_ema_matches_reference_across_spans_on_long_series(spark, block_minutes):
    closes = random_walk(20_000)
    spans = (1, 2, 12, 200, 5_000)
    calculation = combine_calculations(*map(indicators.ema, spans))
    bars_df = make_dataframe(spark, make_bar_rows(closes))
    result = to_pandas(calculation(bars_df, Series(block_minutes=block_minutes)))
    for span in spans:
        expected = plain.exponential_average(closes, span)
        np.testing.assert_allclose(result[f"ema_{span}"], expected, rtol=1e-11)


@pytest.mark.parametrize("n", [2, 20, 21, 60])
def test_short_and_long_window_frames_match_reference(spark, n):
    closes = random_walk(200)
    closes[100] = 0
    calculation = combine_calculations(
        indicators.bollinger_bands(n, 1), indicators.rolling_volatility(n)
    )
    result = to_pandas(
        calculation(
            make_dataframe(spark, make_bar_rows(closes)), Series(block_minutes=25)
        )
    )
    upper_band = plain.rolling(
        closes, n, lambda values: values.mean() + values.std(ddof=1)
    )
    volatility = (
        plain.rolling(plain.indicators(result)["log_return"].values, n, np.cov) ** 0.5
    )
    np.testing.assert_allclose(result["bb_upper"], upper_band, rtol=1e-12)
    np.testing.assert_allclose(result[f"volatility_{n}"], volatility, rtol=1e-9)


@pytest.mark.parametrize(
    ("fast", "slow", "signal"), [(5, 35, 5), (3, 10, 16), (1, 4, 2)]
)
def test_macd_with_custom_spans(spark, fast, slow, signal):
    closes = random_walk(300)
    macd_line = plain.exponential_average(closes, fast) - plain.exponential_average(
        closes, slow
    )
    bars_df = make_dataframe(spark, make_bar_rows(closes))
    result = indicators.macd_hist(fast, slow, signal)(bars_df, Series(block_minutes=50))
    expected = to_pandas(bars_df).assign(
        macd_hist=macd_line - plain.exponential_average(macd_line, signal)
    )
    assert_same_rows(result, expected, atol=1e-11)


def test_latest_indicators_stay_within_tolerance_with_duplicates(spark):
    closes = np.concatenate(
        [np.full(700, 1e6), random_walk(indicators.SCREENING_BARS - 1)]
    )
    rows = make_bar_rows(closes)
    latest = indicators.latest_indicators(
        make_dataframe(spark, rows + rows[-1:] * 999)
    ).collect()
    expected = plain.indicators(to_pandas(make_dataframe(spark, rows))).iloc[-1]
    assert len(latest) == 1
    for name in ("ema_12", "macd_hist"):
        assert latest[0][name] == pytest.approx(expected[name], abs=1e-7 * closes.max())
    for name in ("sma_12", "rsi_14", "volatility_12", "atr_12", "bb_upper", "bb_lower"):
        assert latest[0][name] == pytest.approx(expected[name], rel=1e-9)


def test_row_positions_are_contiguous_across_blocks(spark):
    bars_df = make_dataframe(
        spark,
        make_bar_rows(range(50), minutes=np.arange(50) ** 2) + make_bar_rows([1], "Z"),
    )
    result = to_pandas(with_row_position(bars_df, Series(block_minutes=100)))
    assert result["pos"].tolist() == [*range(50), 0]
    assert result["n_rows"].tolist() == [50] * 50 + [1]


@pytest.mark.parametrize("indicator", [indicators.sma, indicators.ema, indicators.rsi])
def test_window_length_must_be_positive(spark, indicator):
    with pytest.raises(ValueError, match="at least 1"):
        indicator(0)
