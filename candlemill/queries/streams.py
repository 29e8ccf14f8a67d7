"""Queries that backfill the streaming jobs from stored tables and return their final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlemill import schemas
from candlemill.operators.features import feature_rows, unscaled_features
from candlemill.operators.indicators import technical_indicators
from candlemill.operators.selection import filter_holdout, training
from candlemill.plans.features import load_scaler, save_scaler
from candlemill.plans.fitting import fit_logistic
from candlemill.plans.incremental import IndicatorTable
from candlemill.queries.standing import (
    read_raw_klines,
    read_clean_bars,
    read_watchlist_pairs,
)
from candlemill.sources.folders import new_workspace
from candlemill.sources.tables import read_table
from candlemill.streaming.bars import (
    direction_score_table,
    follow,
    labelled_feature_table,
)
from candlemill.streaming.feeds import replay
from candlemill.streaming.klines import HourlyRollup, KlineIngest, LiveVolatility
from candlemill.streaming.trades import TradeBars

# A backfill's batches span months to years, so its tables are partitioned more coarsely than
# those of a live feed.
_BACKFILL_PERIOD = "Monthly"


def stream_kline_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert minute bars for the watchlist pairs, including corrections and late klines."""
    output_dir = new_workspace(spark, "stream")
    job = KlineIngest(
        spark, output_dir, read_watchlist_pairs(spark, data_dir), _BACKFILL_PERIOD
    )
    _replay_klines(job, data_dir)
    return job.minutes.read().drop("fetched_at")


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up streamed minute klines into hourly bars; corrections replace earlier versions."""
    job = HourlyRollup(spark, new_workspace(spark, "stream"), period=_BACKFILL_PERIOD)
    _replay_klines(job, data_dir)
    return job.hours.read()


def stream_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each pair's return volatility, updating it when late klines change past returns."""
    job = LiveVolatility(spark, new_workspace(spark, "stream"), period=_BACKFILL_PERIOD)
    _replay_klines(job, data_dir)
    return job.volatility()


def stream_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed trades into minute bars, dropping duplicates and overly late trades."""
    job = TradeBars(spark, new_workspace(spark, "stream"), period=_BACKFILL_PERIOD)
    replay(
        read_table(spark, data_dir, "trades"), schemas.TRADES, "received_at", job.start
    )
    return job.bars()


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all ten indicators incrementally, preserving state across batches and restarts."""
    table = IndicatorTable(spark, new_workspace(spark, "stream"))
    return _replay_bars(table, read_table(spark, data_dir, "bars"))


def stream_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream labelled holdout features using a pre-fitted scaler; labels lag by one bar."""
    output_dir = new_workspace(spark, "stream")
    save_scaler(
        training(read_clean_bars(spark, data_dir)).transform(technical_indicators()),
        output_dir,
    )
    table = labelled_feature_table(spark, output_dir, load_scaler(spark, output_dir))
    return _replay_bars(
        table, filter_holdout(read_table(spark, data_dir, "bars"))
    ).drop("split")


def stream_direction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout bars as they arrive, using each pair's saved scaler and logistic model."""
    output_dir = new_workspace(spark, "stream")
    unscaled = unscaled_features(training(read_clean_bars(spark, data_dir)))
    save_scaler(unscaled, output_dir)
    scaler = load_scaler(spark, output_dir)
    models = fit_logistic(feature_rows(unscaled, scaler), output_dir)
    table = direction_score_table(spark, output_dir, scaler, models)
    return _replay_bars(table, filter_holdout(read_table(spark, data_dir, "bars")))


def _replay_klines(job: KlineIngest, data_dir: str) -> None:
    replay(
        read_raw_klines(job.spark, data_dir),
        schemas.KLINE_LINES,
        "fetched_at",
        job.start,
    )


def _replay_bars(table: IndicatorTable, bars: DataFrame) -> DataFrame:
    replay(bars, schemas.BARS, "time", partial(follow, table))
    return table.read().drop("load_no")
