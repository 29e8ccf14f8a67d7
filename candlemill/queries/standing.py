"""Default settings and shared input readers for the named queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.selection import clean_bars, watched_pairs
from candlemill.settings import IngestSettings
from candlemill.sources.bar_files import unpack_lines
from candlemill.sources.folders import new_workspace
from candlemill.sources.klines import read_landed
from candlemill.sources.tables import read_table, table_path

# Default pair for single-pair research queries.
RESEARCH_PAIR = "ZORVDUXT"

TRAIN_START = date(2012, 1, 1)
TRAIN_END = date(2024, 9, 1)
RUN_DATE = date(2025, 1, 10)


def read_watchlist_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pairs on the watchlist."""
    return watched_pairs(read_table(spark, data_dir, "watchlist"))


def load_ingest_settings(spark: SparkSession, data_dir: str) -> IngestSettings:
    """Return the default ingest settings: minute bars for the watchlist pairs."""
    dates = TRAIN_START, TRAIN_END, RUN_DATE
    return IngestSettings(
        read_watchlist_pairs(spark, data_dir), "Minutely", *dates, idle_if_empty=True
    )


def read_raw_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw klines from the landing table."""
    return read_landed(spark, table_path(data_dir, "kline_lines"))


def read_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the stored bars."""
    return clean_bars(read_table(spark, data_dir, "bars"))


def restore_bar_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived bar files to a new directory and return its path."""
    output_dir = new_workspace(spark, "bar-files")
    unpack_lines(read_table(spark, data_dir, "bar_file_lines"), output_dir)
    return output_dir
