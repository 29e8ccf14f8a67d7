"""Queries that fit, validate and tune direction models."""

from collections.abc import Sequence

from pyspark.ml.classification import LinearSVC, NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.models.candidates import (
    BOOSTED_GRID,
    FOREST_GRID,
    LOGISTIC_GRID,
    BoostedTrees,
    Candidate,
    Logistic,
    RandomForest,
)
from candlemill.models.classifiers import Classifier
from candlemill.models.search import candidate_params_json
from candlemill.operators.features import feature_table
from candlemill.operators.indicators import sma
from candlemill.operators.metrics import matthews_correlation
from candlemill.operators.selection import filter_symbols, training
from candlemill.plans import fitting, research
from candlemill.plans.classifier_search import search_classifiers
from candlemill.plans.input_value import rank_inputs_on_holdout
from candlemill.plans.research import Study
from candlemill.plans.walk_forward import retrain_monthly
from candlemill.queries.standing import (
    RESEARCH_PAIR,
    restore_bar_folder,
    load_ingest_settings,
    read_clean_bars,
    read_watchlist_pairs,
)
from candlemill.schemas import OHLCV_COLUMNS
from candlemill.sources.folders import new_workspace
from candlemill.sources.tables import read_table, table_path


def logistic_fit(
    spark: SparkSession, data_dir: str, pair: str = RESEARCH_PAIR
) -> DataFrame:
    """Return the baseline L2 logistic regression coefficients for one pair's training data."""
    features = _build_training_features(spark, data_dir, pair)
    output_dir = new_workspace(spark, "logistic")
    terms = fitting.fit_logistic(features, output_dir).terms()
    return terms.select("term", "input_no", "n_train", "coefficient")


def logistic_l1_selection(
    spark: SparkSession, data_dir: str, pair: str = RESEARCH_PAIR
) -> DataFrame:
    """Report which features L1 regularisation selects at each strength in the grid."""
    l1_grid = [candidate for candidate in LOGISTIC_GRID if candidate.penalty == "l1"]
    output_dir = new_workspace(spark, "logistic")
    terms = fitting.fit_logistic(
        _build_training_features(spark, data_dir, pair), output_dir, l1_grid
    ).terms()
    return terms.select(
        F.col("candidate").alias("c_no"),
        "term",
        F.get(F.lit([candidate.c for candidate in l1_grid]), "candidate").alias("c"),
        "n_train",
        "coefficient",
        (F.col("coefficient") != 0).alias("selected"),
    )


def random_forest_fit(
    spark: SparkSession, data_dir: str, pair: str = RESEARCH_PAIR
) -> DataFrame:
    """Fit a random forest on one pair's training bars and score both splits."""
    features = _build_pair_features(spark, data_dir, pair)
    output_dir = new_workspace(spark, "forest")
    return fitting.fit_and_score(features, RandomForest(), output_dir).drop("symbol")


def boosted_trees_fit(
    spark: SparkSession, data_dir: str, pair: str = RESEARCH_PAIR
) -> DataFrame:
    """Fit boosted trees on one pair's training bars and score both splits."""
    features = _build_pair_features(spark, data_dir, pair)
    output_dir = new_workspace(spark, "boosted")
    return fitting.fit_and_score(features, BoostedTrees(), output_dir).drop("symbol")


def feature_importance(
    spark: SparkSession, data_dir: str, pair: str = RESEARCH_PAIR
) -> DataFrame:
    """Rank the 15 model inputs by importance in one pair's boosted trees and random forest."""
    return fitting.rank_inputs(
        _build_training_features(spark, data_dir, pair),
        [BoostedTrees(), RandomForest()],
    )


def baseline_cross_validation(
    spark: SparkSession, data_dir: str, pair: str = RESEARCH_PAIR
) -> DataFrame:
    """Cross-validate the logistic baseline on one pair and return per-fold and mean AUC."""
    return _cross_validate_baseline(
        _build_training_features(spark, data_dir, pair)
    ).drop("symbol")


def baseline_every_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the baseline on every pair to find where direction is predictable."""
    return _cross_validate_baseline(_build_training_features(spark, data_dir)).drop(
        "n_valid_positive"
    )


def grid_logistic(
    spark: SparkSession, data_dir: str, pair: str = RESEARCH_PAIR
) -> DataFrame:
    """Grid search 8 logistic regression candidates (strength, penalty) by macro F1."""
    return _run_grid_search(
        _build_training_features(spark, data_dir, pair), LOGISTIC_GRID
    )


def grid_random_forest(
    spark: SparkSession, data_dir: str, pair: str = RESEARCH_PAIR
) -> DataFrame:
    """Grid search 36 random forest candidates (depth, leaf size, tree count) by macro F1."""
    return _run_grid_search(
        _build_training_features(spark, data_dir, pair), FOREST_GRID
    )


def grid_boosted_trees(
    spark: SparkSession, data_dir: str, pair: str = RESEARCH_PAIR
) -> DataFrame:
    """Grid search 27 boosted tree candidates (learning rate, depth, rounds) by macro F1."""
    return _run_grid_search(
        _build_training_features(spark, data_dir, pair), BOOSTED_GRID
    )


def model_comparison(
    spark: SparkSession, data_dir: str, pair: str = RESEARCH_PAIR
) -> DataFrame:
    """Compare one pair's baseline with the best models of the three grids on the same folds."""
    features = _build_training_features(spark, data_dir, pair)
    output_dir = new_workspace(spark, "comparison")
    return research.compare_models(features, pair, output_dir)


def custom_classifier_search(
    spark: SparkSession, data_dir: str, pair: str = RESEARCH_PAIR
) -> DataFrame:
    """Compare naive Bayes and linear SVMs on a pair's scaled features by Matthews correlation."""
    svm = LinearSVC(standardization=False, tol=1e-4)
    classifiers = [
        Classifier("naive_bayes", NaiveBayes(modelType="gaussian")),
        Classifier(
            "linear_svm",
            svm,
            [{svm.regParam: reg_param} for reg_param in (0.01, 0.1, 1.0)],
        ),
    ]
    features = _build_training_features(spark, data_dir, pair)
    output_dir = new_workspace(spark, "classifiers")
    return search_classifiers(
        features,
        pair,
        classifiers,
        matthews_correlation,
        output_dir,
        exclude=OHLCV_COLUMNS,
    )


def klines_to_feature_ranking(
    spark: SparkSession, data_dir: str, pair: str = RESEARCH_PAIR
) -> DataFrame:
    """Ingest raw klines, tune boosted trees for one pair and rank the features."""
    settings = load_ingest_settings(spark, data_dir)
    landing_path = table_path(data_dir, "kline_lines")
    output_dir = new_workspace(spark, "research")
    return research.rank_inputs_from_klines(
        spark, settings, landing_path, pair, output_dir
    )


def family_choice_every_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each pair's best classifier family by validating one standard candidate of each."""
    return research.choose_families(
        _build_training_features(spark, data_dir), new_workspace(spark, "families")
    )


def csv_files_to_custom_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three model families on watchlist bar files with five inputs, one a new SMA."""
    return research.study_from_files(
        spark,
        restore_bar_folder(spark, data_dir),
        read_watchlist_pairs(spark, data_dir),
        new_workspace(spark, "study"),
        added=[sma(50)],
        inputs=["log_return", "rsi_14", "volatility_12", "macd_hist", "sma_50"],
        n_folds=3,
        max_iter=1_000,
    )


def walk_forward_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each holdout month with a scaler and model retrained on all earlier data."""
    return retrain_monthly(
        read_table(spark, data_dir, "bars"), new_workspace(spark, "retraining")
    )


def holdout_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair's holdout bars with its saved logistic model."""
    return fitting.score_holdouts(
        _build_pair_features(spark, data_dir), new_workspace(spark, "scoring")
    )


def holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each pair's logistic model on its holdout bars, net of commission."""
    bars = read_clean_bars(spark, data_dir)
    output_dir = new_workspace(spark, "backtest")
    return fitting.backtest_holdouts(bars, output_dir)


def holdout_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each pair's features by permutation importance, measured as the drop in holdout AUC."""
    features = _build_pair_features(spark, data_dir)
    output_dir = new_workspace(spark, "importance")
    return rank_inputs_on_holdout(
        fitting.fit_logistic(features, output_dir), features, output_dir
    )


def pooled_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one boosted model on all pairs and evaluate it per pair and split."""
    return fitting.fit_pooled_model(
        _build_pair_features(spark, data_dir), new_workspace(spark, "pooled")
    )


def _build_pair_features(
    spark: SparkSession, data_dir: str, pair: str | None = None
) -> DataFrame:
    return feature_table(filter_symbols(read_clean_bars(spark, data_dir), pair))


def _build_training_features(
    spark: SparkSession, data_dir: str, pair: str | None = None
) -> DataFrame:
    return feature_table(
        training(filter_symbols(read_clean_bars(spark, data_dir), pair))
    )


def _cross_validate_baseline(features: DataFrame) -> DataFrame:
    output_dir = new_workspace(features.sparkSession, "baseline")
    scores = Study(features).cross_validate([Logistic()], output_dir, "roc_auc")
    auc_scores = scores.withColumnsRenamed({"score": "auc", "mean_score": "mean_auc"})
    return auc_scores.drop("family", "candidate", "is_best")


def _run_grid_search(features: DataFrame, grid: Sequence[Candidate]) -> DataFrame:
    scores = Study(features).tune(grid, new_workspace(features.sparkSession, "search"))
    scores_with_params = scores.withColumn(
        "settings", F.from_json(candidate_params_json(grid), grid[0].schema)
    )
    return scores_with_params.select(
        "candidate",
        "fold",
        "settings.*",
        "n_train",
        "n_valid",
        "score",
        "mean_score",
        "is_best",
    )
