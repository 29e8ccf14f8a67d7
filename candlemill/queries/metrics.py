"""Queries that compute metrics from the validation predictions of previous model searches."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import metrics
from candlemill.operators.metrics import FOLD_KEYS
from candlemill.operators.thresholds import tuned_thresholds
from candlemill.sources.tables import read_table


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per pair, candidate and fold."""
    return metrics.roc_auc(
        _read_clean_predictions(spark, data_dir),
        FOLD_KEYS,
        _compute_score_bin_edges(spark, data_dir),
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a candidate leaderboard of approximate ROC AUC, pooled over all pairs and folds."""
    return metrics.approx_roc_auc(
        _read_clean_predictions(spark, data_dir), ["family", "candidate"]
    )


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts and macro F1 per pair, candidate and fold."""
    return metrics.macro_f1(_read_clean_predictions(spark, data_dir), FOLD_KEYS)


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's per-fold AUC, mean AUC and mean macro F1."""
    return metrics.cv_summary(
        _read_clean_predictions(spark, data_dir),
        cuts=_compute_score_bin_edges(spark, data_dir),
    )


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best candidate per pair and model family by mean macro F1 over all five folds."""
    return metrics.best_candidate(macro_f1(spark, data_dir))


def decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-fold F1 at the default threshold and at one tuned on earlier folds."""
    return tuned_thresholds(_read_clean_predictions(spark, data_dir))


def _read_clean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.clean_predictions(read_table(spark, data_dir, "fold_predictions"))


def _compute_score_bin_edges(spark: SparkSession, data_dir: str) -> list[float]:
    return metrics.compute_score_boundaries(
        read_table(spark, data_dir, "fold_predictions")
    )
