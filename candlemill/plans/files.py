"""Jobs that import and export bars as a folder of CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.lookups import Lookup
from candlemill.operators.selection import (
    Pairs,
    filter_holdout,
    filter_symbols,
    training,
    with_returns,
)
from candlemill.schemas import BAR_COLUMNS, BAR_KEYS, OHLCV_COLUMNS, TEST, TRAIN
from candlemill.session import run_concurrently
from candlemill.sources import bar_files
from candlemill.sources.folders import materialize
from candlemill.sources.tables import save_table

_MAX_FILTER_PAIRS = 10_000


def export_bar_files(bars: DataFrame, output: str) -> DataFrame:
    """Write clean bars to ``bar_files`` under ``output`` and read them back.

    Holdouts are written with returns, dropping bars without one. A holdout whose file name collides
    with a training file is skipped and listed in ``name_taken``. A rerun overwrites both tables.
    """
    spark = bars.sparkSession
    folder = f"{output}/bar_files"
    train_names = training(bars).select(bar_files.file_name(TRAIN))
    colliding_names = train_names.where(
        F.col("file_name").endswith(bar_files.ENDINGS[TEST])
    ).distinct()
    collisions = Lookup.computed(
        colliding_names.select(bar_files.file_symbol(), "file_name")
    )
    test = with_returns(collisions.join(filter_holdout(bars), ["symbol"], "anti"))
    skipped = collisions.join(
        filter_holdout(bars).select("symbol"), ["symbol"]
    ).distinct()
    run_concurrently(
        spark,
        partial(bar_files.write_bar_files, training(bars), test, folder),
        partial(
            save_table,
            skipped if collisions.n_rows else collisions.table,
            output,
            "name_taken",
        ),
    )
    return bar_files.read_bar_files(spark, folder)


def scan_bar_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Return all parseable bars in a folder, including duplicates, and write ``file_report``."""
    parsed = _parse_folder(spark, folder)
    save_table(_build_file_report(parsed), output, "file_report")
    return parsed.where("is_bar").select(*BAR_COLUMNS, "pct_returns")


def load_bar_files(
    spark: SparkSession, folder: str, output: str, pairs: Pairs | None = None
) -> DataFrame:
    """Load clean bars for ``pairs`` (default: all), and write ``file_report`` and ``quarantine``.

    Identical lines are deduplicated. Lines with the same key but different values cannot be
    resolved, so all are quarantined as ``conflicting``, alongside the ``unreadable`` ones.
    """
    parsed = _parse_folder(spark, folder, pairs)
    valid_lines = parsed.where("is_bar")
    has_conflict = F.greatest(*(F.min(name) != F.max(name) for name in OHLCV_COLUMNS))
    ohlcv = (F.min(name).alias(name) for name in OHLCV_COLUMNS)
    bars = materialize(
        valid_lines.groupBy(*BAR_KEYS).agg(*ohlcv, has_conflict.alias("differ")), "bars"
    )
    quarantined = parsed.where("not is_bar and not is_header").unionByName(
        valid_lines.join(bars.where("differ"), list(BAR_KEYS), "semi")
    )
    reason = (
        F.when(F.col("is_bar"), "conflicting").otherwise("unreadable").alias("reason")
    )
    run_concurrently(
        spark,
        partial(
            save_table,
            quarantined.select("file_name", reason, "line"),
            output,
            "quarantine",
        ),
        partial(save_table, _build_file_report(parsed), output, "file_report"),
    )
    return bars.where("not differ").select(*BAR_COLUMNS)


def _parse_folder(
    spark: SparkSession, folder: str, pairs: Pairs | None = None
) -> DataFrame:
    """Parse only the lines for ``pairs``. For a small set of pairs, other files are pruned."""
    if isinstance(pairs, DataFrame):
        symbol_rows = pairs.select("symbol").distinct().take(_MAX_FILTER_PAIRS + 1)
        pairs = (
            pairs
            if len(symbol_rows) > _MAX_FILTER_PAIRS
            else [symbol for (symbol,) in symbol_rows]
        )
    lines = bar_files.read_lines(spark, folder).select("*", bar_files.file_symbol())
    filtered = filter_symbols(lines, pairs).drop("symbol")
    return materialize(bar_files.check_bar_lines(filtered), "lines")


def _build_file_report(parsed: DataFrame) -> DataFrame:
    """Count total, rejected and header lines per file. The rejected count includes headers."""
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(~F.col("is_bar")).alias("n_rejected"),
        F.count_if("is_header").alias("n_headers"),
    )
