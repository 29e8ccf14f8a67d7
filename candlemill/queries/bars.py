"""Queries that build, import, export, extract and inspect price bars."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.times import FREQUENCIES
from candlemill.operators import quality
from candlemill.operators.bars import clean_trades, ohlcv_bars, ohlcv_resample
from candlemill.operators.selection import clean_bars, filter_date_range, filter_symbols
from candlemill.operators.series import with_row_position
from candlemill.plans.files import export_bar_files, scan_bar_files
from candlemill.queries.standing import (
    restore_bar_folder,
    read_clean_bars,
    read_watchlist_pairs,
)
from candlemill.sources.folders import new_workspace
from candlemill.sources.tables import read_table


def trades_to_bars(
    spark: SparkSession, data_dir: str, frequencies: Sequence[str] = FREQUENCIES
) -> DataFrame:
    """Aggregate individual trades into OHLCV bars at each frequency."""
    return ohlcv_bars(clean_trades(read_table(spark, data_dir, "trades")), frequencies)


def bars_resample(
    spark: SparkSession, data_dir: str, frequencies: Sequence[str] = FREQUENCIES[1:]
) -> DataFrame:
    """Resample the stored minute bars to each coarser frequency."""
    return ohlcv_resample(read_clean_bars(spark, data_dir), frequencies)


def bars_range_extract(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 6, 1),
    end: date = date(2024, 10, 1),
) -> DataFrame:
    """Return bars for watchlist pairs in a date range, numbered in time order per series."""
    in_range = filter_date_range(read_table(spark, data_dir, "bars"), start, end)
    return with_row_position(
        clean_bars(filter_symbols(in_range, read_watchlist_pairs(spark, data_dir)))
    ).drop("n_rows")


def bars_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all bar CSV files into one typed table, parsing pair and split from the file name."""
    return scan_bar_files(
        spark, restore_bar_folder(spark, data_dir), new_workspace(spark, "scan")
    )


def bars_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bar store as CSV with headers, one file per pair and split, and read it back."""
    return export_bar_files(
        read_clean_bars(spark, data_dir), new_workspace(spark, "export")
    )


def series_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, incomplete bars, invalid prices and flat periods per stored series."""
    return quality.series_quality(read_table(spark, data_dir, "bars"))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time gaps to backfill, which row-based indicators would otherwise silently span."""
    return quality.bar_gaps(read_clean_bars(spark, data_dir))


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's holdout bars that fall within its training range, to detect leakage."""
    return quality.split_overlap(read_clean_bars(spark, data_dir))
