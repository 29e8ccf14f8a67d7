"""Queries that evaluate indicators as signals, combine them and backtest strategies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlemill.models.linear import forward_selection
from candlemill.operators import correlation, strategies
from candlemill.operators.bars import clean_trades, ohlcv_bars
from candlemill.operators.features import feature_quantiles, feature_table
from candlemill.operators.lead_lag import lead_lag
from candlemill.operators.portfolio import portfolio_equity
from candlemill.operators.selection import training
from candlemill.plans.composite_trading import backtest_composite
from candlemill.plans.fitting import blend_indicators
from candlemill.queries.standing import read_clean_bars
from candlemill.sources.folders import new_workspace
from candlemill.sources.tables import read_table


def indicator_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each pair's indicators by correlation with the forward return, reported per split."""
    return correlation.indicator_ranking(
        feature_table(read_clean_bars(spark, data_dir))
    )


def indicator_window_sweep(
    spark: SparkSession,
    data_dir: str,
    lengths: Sequence[int] = (6, 12, 14, 20, 26, 50, 200),
) -> DataFrame:
    """Correlate three indicators with the forward return at each window length."""
    return correlation.window_sweep(training(read_clean_bars(spark, data_dir)), lengths)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of model inputs per symbol to find redundant features."""
    return correlation.feature_correlation(_build_training_features(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each standardised feature's percentiles over all pairs, as outlier thresholds."""
    return feature_quantiles(
        _build_training_features(spark, data_dir), range(1, 100), rank_error=0.002
    )


def indicator_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use forward selection to choose five indicators that predict each pair's next return."""
    return forward_selection(_build_training_features(spark, data_dir))


def composite_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a composite predictor of the forward return from the ten indicators and their lags."""
    bars = read_clean_bars(spark, data_dir)
    output_dir = new_workspace(spark, "composite")
    return blend_indicators(bars, output_dir).drop("raw_forward_return")


def composite_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each pair's composite entry and exit levels on training data; backtest on holdouts."""
    return backtest_composite(
        read_clean_bars(spark, data_dir), new_workspace(spark, "strategy")
    )


def strategy_selection(
    spark: SparkSession, data_dir: str, period: str = "Monthly"
) -> DataFrame:
    """Select the best indicators and trading strategy per series and period, net of commission."""
    return strategies.select_strategies(
        strategies.backtest(read_clean_bars(spark, data_dir), period)
    )


def strategy_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily portfolio equity and drawdown across all holdout series.

    Each series is traded with its best strategy from the previous month.
    """
    return portfolio_equity(read_clean_bars(spark, data_dir))


def cross_pair_lead_lag(
    spark: SparkSession,
    data_dir: str,
    frequencies: Sequence[str] = ("Minutely", "Hourly", "Daily"),
) -> DataFrame:
    """Cross-correlate trade bar returns between all symbols at lags of zero and one bar."""
    return lead_lag(
        ohlcv_bars(clean_trades(read_table(spark, data_dir, "trades")), frequencies)
    )


def _build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(training(read_clean_bars(spark, data_dir)))
