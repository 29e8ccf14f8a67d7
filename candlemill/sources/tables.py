"""Read input tables from a data directory and write plain Parquet output tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlemill import schemas
from candlemill.functions.times import MINUTES_PER_DAY, period_number
from candlemill.sources.folders import exists, parquet_writer

INPUT_SCHEMAS = {
    "bars": schemas.BARS,
    "kline_lines": schemas.KLINE_LINES,
    "bar_file_lines": schemas.BAR_FILE_LINES,
    "trades": schemas.TRADES,
    "fold_predictions": schemas.FOLD_PREDICTIONS,
    "watchlist": schemas.WATCHLIST,
    "run_settings": schemas.RUN_SETTINGS,
}
_MINUTES_PER_WRITER = 365 * MINUTES_PER_DAY


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def save_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` to the table ``name`` in a job's output directory and read it back.

    Rerunning the job overwrites that table without affecting the rest of the directory.
    """
    parquet_writer(rows).save(f"{folder}/{name}", mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")


def append_missing_rows(
    rows: DataFrame, folder: str, name: str, keys: Sequence[str]
) -> None:
    """Append the rows whose ``keys`` are not already in the output table ``name``."""
    spark = rows.sparkSession
    path = f"{folder}/{name}"
    if not exists(spark, f"{path}/_SUCCESS"):
        save_table(rows, folder, name)
        return
    missing_df = rows.join(
        spark.read.schema(rows.schema).parquet(path), list(keys), "anti"
    )
    if not missing_df.isEmpty():
        parquet_writer(missing_df).save(path, mode="append")


def restore_empty_partition_values(rows: DataFrame) -> DataFrame:
    """Restore empty-string symbol and split partition values, which Spark reads back as null."""
    return rows.fillna(
        "", subset=[name for name in schemas.SERIES_KEYS if name in rows.columns]
    )


def in_file_order(
    rows: DataFrame, folders: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Rebalance rows for a write partitioned by the ``folders`` columns and sorted by ``order``.

    Each table partition is distributed by ``time`` in roughly one-year buckets, so a short series
    produces one file and a long one is written by many tasks. Rebalancing splits oversized buckets.
    """
    bucketed_df = rows.withColumn(
        "_stretch", period_number("time", _MINUTES_PER_WRITER)
    )
    rebalanced_df = bucketed_df.hint("rebalance", *folders, "_stretch").drop("_stretch")
    return rebalanced_df.sortWithinPartitions(*folders, *order)


def write_by_folder(
    rows: DataFrame,
    path: str,
    folders: Sequence[str],
    order: Sequence[str],
    keep_others: bool,
    grouped: bool = False,
) -> None:
    """Overwrite a partitioned Parquet table, using dynamic partition overwrite if ``keep_others``.

    Set ``grouped`` to skip the shuffle when rows are already clustered by the ``folders`` columns.
    """
    if grouped:
        sorted_df = rows.sortWithinPartitions(*folders, *order)
    else:
        sorted_df = in_file_order(rows, folders, order)
    writer = parquet_writer(sorted_df).partitionBy(*folders)
    overwrite_mode = "dynamic" if keep_others else "static"
    writer.option("partitionOverwriteMode", overwrite_mode).save(path, mode="overwrite")
