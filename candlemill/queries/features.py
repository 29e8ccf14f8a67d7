"""Queries for scaled and labelled features and their cross-validation folds."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators import features, folds, quality
from candlemill.operators.indicators import technical_indicators
from candlemill.operators.selection import training
from candlemill.operators.series import first_rows
from candlemill.plans import features as jobs
from candlemill.plans.research import report_folds
from candlemill.plans.restatement import RestatedFeatures
from candlemill.queries.standing import (
    TRAIN_END,
    restore_bar_folder,
    load_ingest_settings,
    read_raw_klines,
    read_clean_bars,
)
from candlemill.schemas import BAR_KEYS, FEATURE_TABLE_COLUMNS, FEATURES
from candlemill.sources.folders import new_workspace
from candlemill.sources.tables import read_table, table_path


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table: ten standardised indicators, a forward return and a label."""
    store_path = table_path(data_dir, "bars")
    return jobs.features_from_store(spark, store_path, new_workspace(spark, "features"))


def features_from_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from a directory of per-pair training and holdout CSV files."""
    csv_dir = restore_bar_folder(spark, data_dir)
    return jobs.features_from_files(spark, csv_dir, new_workspace(spark, "features"))


def klines_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw klines into the CSV bar store and build the feature table in one run."""
    settings = load_ingest_settings(spark, data_dir)
    landing_path = table_path(data_dir, "kline_lines")
    return jobs.features_from_klines(
        spark, settings, landing_path, new_workspace(spark, "features")
    )


def trades_to_features(
    spark: SparkSession, data_dir: str, train_end: date = date(2024, 12, 28)
) -> DataFrame:
    """Aggregate individual trades into hourly bars and build the feature table."""
    trades = read_table(spark, data_dir, "trades")
    return jobs.features_from_trades(
        trades, train_end, new_workspace(spark, "features")
    )


def feature_restatement(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 11, 1, tzinfo=UTC),
) -> DataFrame:
    """Apply two batches of late and corrected klines and report each feature row's outcome."""
    table = RestatedFeatures(spark, new_workspace(spark, "restated"), TRAIN_END)
    lines = read_raw_klines(spark, data_dir)
    is_before_cutoff = F.col("fetched_at") < cutoff
    table.start(read_clean_bars(spark, data_dir))
    table.deliver(1, lines.where(is_before_cutoff))
    table.deliver(2, lines.where(~is_before_cutoff))
    return table.changes()


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each pair's mean and scale for the ten features, using its training rows."""
    indicators = training(read_clean_bars(spark, data_dir)).transform(
        technical_indicators()
    )
    return jobs.save_scaler(indicators, new_workspace(spark, "scaler"))


def scaler_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each bar's ten features with its pair's saved training statistics."""
    unscaled = features.unscaled_features(read_clean_bars(spark, data_dir))
    output_dir = new_workspace(spark, "scaler")
    jobs.save_scaler(unscaled, output_dir)
    return jobs.load_scaler(spark, output_dir).apply(
        unscaled.select(*BAR_KEYS, *FEATURES)
    )


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether each bar's standardised and raw forward returns exceed the commission tolerance."""
    return features.direction_labels(read_clean_bars(spark, data_dir))


def label_balance_by_commission(
    spark: SparkSession,
    data_dir: str,
    commissions_bp: Sequence[int] = (1, 5, 10, 20, 50),
) -> DataFrame:
    """Report class balance and mismatches between standardised and raw labels per commission."""
    return features.label_balance(direction_labels(spark, data_dir), commissions_bp)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 model inputs and the label for each row of the feature table."""
    return features.feature_matrix(
        features.feature_table(read_clean_bars(spark, data_dir))
    )


def feature_preview(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return each pair's first training feature rows as a sanity check before modelling."""
    features_df = features.feature_table(training(read_clean_bars(spark, data_dir)))
    return first_rows(features_df, n_rows, ["symbol"]).select(
        "symbol", "pos", *FEATURE_TABLE_COLUMNS[2:]
    )


def lagged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the standardised indicators of the previous three bars to each labelled row."""
    return features.lagged_features(read_clean_bars(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between each pair's training and holdout data."""
    return quality.feature_drift(
        features.feature_table(read_clean_bars(spark, data_dir))
    )


def time_series_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to segments; fold i trains on segments 0 to i and validates on i + 1."""
    features_df = features.feature_table(training(read_clean_bars(spark, data_dir)))
    return folds.time_series_split(features_df.select("symbol", "time", "label"))


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sizes, class counts and time bounds for each pair's five expanding-window folds."""
    features_df = features.feature_table(training(read_clean_bars(spark, data_dir)))
    return report_folds(
        features_df, read_table(spark, data_dir, "bars"), new_workspace(spark, "folds")
    )


def fold_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on each fold's training rows to avoid leaking validation data."""
    unscaled = features.unscaled_features(training(read_clean_bars(spark, data_dir)))
    features_df = features.feature_rows(
        unscaled, features.fit_training_scaler(unscaled)
    )
    labels_df = features_df.select("symbol", "time", "label")
    return folds.fit_fold_scalers(
        unscaled, folds.describe_folds(folds.time_series_split(labels_df))
    )
