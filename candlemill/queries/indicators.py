"""Queries for returns, volatility and the unscaled technical indicators of every series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.times import FREQUENCIES, utc_midnight
from candlemill.operators import indicators, returns
from candlemill.operators.bars import ohlcv_resample
from candlemill.operators.calculation import Calculation, combine_calculations
from candlemill.operators.features import with_hourly_context
from candlemill.operators.selection import drop_incomplete, time_slices, training
from candlemill.operators.series import Series
from candlemill.plans.incremental import IndicatorTable
from candlemill.queries.standing import read_clean_bars
from candlemill.schemas import BAR_KEYS, FEATURES
from candlemill.sources.folders import new_workspace
from candlemill.sources.tables import read_table


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's price change, gain, loss, direction, simple return and log return."""
    calculation = combine_calculations(
        returns.price_diff(), returns.pct_returns(), returns.log_return()
    )
    return _compute_per_bar(spark, data_dir, calculation)


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's return volatility over its training range at the stored frequency."""
    return returns.return_volatility(training(read_clean_bars(spark, data_dir)))


def volatility_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training volatility per pair and frequency, to help choose a trading frequency."""
    # Duplicates can't change a bucket's close, so skip deduplication to avoid a shuffle.
    bars = training(drop_incomplete(read_table(spark, data_dir, "bars")))
    resampled = ohlcv_resample(bars, FREQUENCIES, ["symbol"])
    volatility = returns.return_volatility(
        resampled, Series(keys=("symbol", "frequency"))
    )
    return volatility.withColumnRenamed("n_bars", "n_buckets")


def approx_return_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate quantiles of each pair's training returns, for comparison with commissions."""
    bars = training(read_clean_bars(spark, data_dir))
    return returns.return_quantiles(bars, percentiles, rank_error=0.001)


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-bar simple moving average of the close."""
    return _compute_per_bar(spark, data_dir, indicators.sma())


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the span-12 exponential moving average of the close over each series' full history."""
    return _compute_per_bar(spark, data_dir, indicators.ema())


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index."""
    return _compute_per_bar(spark, data_dir, indicators.rsi())


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-bar sample standard deviation of log returns."""
    return _compute_per_bar(spark, data_dir, indicators.rolling_volatility())


def atr_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-bar mean of the high-low range."""
    return _compute_per_bar(spark, data_dir, indicators.atr_proxy())


def obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume over each series' full history."""
    return _compute_per_bar(spark, data_dir, indicators.obv())


def macd_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD histogram with spans 12, 26 and 9."""
    return _compute_per_bar(spark, data_dir, indicators.macd_hist())


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands two standard deviations above and below the 20-bar mean."""
    return _compute_per_bar(spark, data_dir, indicators.bollinger_bands())


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all ten unscaled features for every bar, including warm-up rows."""
    return _compute_per_bar(spark, data_dir, indicators.technical_indicators())


def approx_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the indicators at each series' latest bar for screening, using only recent bars."""
    latest = indicators.latest_indicators(
        drop_incomplete(read_table(spark, data_dir, "bars"))
    )
    rolling_columns = (
        "sma_12",
        "rsi_14",
        "volatility_12",
        "atr_12",
        "bb_upper",
        "bb_lower",
    )
    return latest.select(*BAR_KEYS, "close", *rolling_columns, "ema_12", "macd_hist")


def multi_frequency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each minute bar with the indicators of the latest completed hour."""
    return with_hourly_context(read_clean_bars(spark, data_dir))


def indicators_incremental_update(
    spark: SparkSession,
    data_dir: str,
    load_dates: Sequence[date] = (date(2024, 3, 1), date(2024, 11, 1)),
) -> DataFrame:
    """Build the indicator table incrementally, starting a new load at each of ``load_dates``."""
    cutoffs = [utc_midnight(day) for day in load_dates]
    loads = time_slices(read_table(spark, data_dir, "bars"), "time", cutoffs)
    table = IndicatorTable(spark, new_workspace(spark, "indicators"))
    for load_no, load in enumerate(loads, start=1):
        table.append(load, load_no)
    return table.read().select(*BAR_KEYS, "load_no", *FEATURES)


def _compute_per_bar(
    spark: SparkSession, data_dir: str, calculation: Calculation
) -> DataFrame:
    bars = read_clean_bars(spark, data_dir).select(*BAR_KEYS, *calculation.inputs)
    return calculation(bars).drop(*calculation.inputs)
