"""Queries that inspect raw klines and run the ingest jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.quality import landed_coverage
from candlemill.plans import ingest
from candlemill.queries.standing import (
    TRAIN_END,
    load_ingest_settings,
    read_raw_klines,
    read_clean_bars,
    read_watchlist_pairs,
)
from candlemill.sources import klines
from candlemill.sources.folders import new_workspace
from candlemill.sources.series_store import SeriesStore
from candlemill.sources.tables import read_table, table_path


def kline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw klines into named, typed columns, including the fields that ingestion drops."""
    return klines.kline_scan(read_raw_klines(spark, data_dir))


def kline_quarantine(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid lines with a rejection reason; ``strict`` fails on malformed numbers."""
    output_dir = new_workspace(spark, "quarantine")
    return ingest.quarantine_klines(
        read_raw_klines(spark, data_dir), output_dir, strict
    )


def kline_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated, partial and corrected klines to the latest bar per pair and minute."""
    return klines.latest_versions(_load_kline_versions(spark, data_dir)).drop(
        "fetched_at"
    )


def approx_landed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct minutes landed per pair and month, to detect incomplete downloads."""
    return landed_coverage(_load_kline_versions(spark, data_dir))


def ingest_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest training and holdout bars for watchlist pairs into a new CSV store."""
    settings = load_ingest_settings(spark, data_dir)
    landing_path = table_path(data_dir, "kline_lines")
    return ingest.ingest_bars(
        spark, settings, landing_path, new_workspace(spark, "ingest")
    ).bars


def ingest_configured_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bars for each valid run in the settings table, using its frequency and date range."""
    runs = read_table(spark, data_dir, "run_settings")
    lines = read_raw_klines(spark, data_dir)
    return ingest.ingest_runs(runs, lines, new_workspace(spark, "runs")).bars


def ingest_missing_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing watchlist series into a copy of the bar store; return one row per series."""
    store = _copy_bar_store(read_table(spark, data_dir, "bars"))
    return ingest.top_up(
        store, read_raw_klines(spark, data_dir), load_ingest_settings(spark, data_dir)
    )


def holdout_refresh(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 11)
) -> DataFrame:
    """Refresh the watchlist pairs' holdouts for a new run date in a copy of the bar store."""
    store = _copy_bar_store(read_clean_bars(spark, data_dir))
    lines = read_raw_klines(spark, data_dir)
    return ingest.refresh_holdouts(
        store, lines, read_watchlist_pairs(spark, data_dir), as_of
    )


def bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw klines into a copy of the bar store and return every bar with its outcome."""
    table = ingest.create_bar_table(
        read_clean_bars(spark, data_dir), new_workspace(spark, "store")
    )
    return ingest.upsert_klines(table, read_raw_klines(spark, data_dir), TRAIN_END)


def _load_kline_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return klines.accepted(klines.check_lines(read_raw_klines(spark, data_dir)))


def _copy_bar_store(bars: DataFrame) -> SeriesStore:
    """Copy the bar store for jobs that modify it, since the data directory is read-only."""
    store = SeriesStore(
        bars.sparkSession, new_workspace(bars.sparkSession, "store"), "parquet"
    )
    store.replace(bars)
    return store
