"""A common interface for cross-validating, refitting and saving candidates of any model family."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.functions.numbers import round_for_comparison
from candlemill.models import logistic
from candlemill.models.candidates import (
    DEFAULT_SEED,
    Candidate,
    Logistic,
    candidate_to_json,
)
from candlemill.models.classifiers import FittedClassifier
from candlemill.models.logistic import LogisticModels
from candlemill.models.tree_table import TreeFolds, TreeTable
from candlemill.operators import metrics
from candlemill.operators.folds import N_FOLDS
from candlemill.operators.metrics import FOLD_KEYS, Scorer
from candlemill.operators.series import UNBOUNDED_FRAME
from candlemill.schemas import MODEL_INPUTS
from candlemill.sources.folders import read_marker, create_local_dataframe, write_note

Model = LogisticModels | TreeTable | FittedClassifier

METRICS = ("macro_f1", "roc_auc")
# The model selection metric: a name from ``METRICS`` or a custom scorer.
Metric = str | Scorer
_MODEL_CLASSES = {
    cls.__name__: cls for cls in (LogisticModels, TreeTable, FittedClassifier)
}
_IMPORTANCE_SCHEMA = "feature string, input_no int, importance double, rank int"


def cross_predict(
    split_df: DataFrame,
    candidates: Sequence[Candidate],
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
    inputs: Sequence[str] = MODEL_INPUTS,
    max_iter: int | None = None,
    report_unconverged: Callable[[DataFrame], object] | None = None,
    tree_folds: TreeFolds | None = None,
) -> DataFrame:
    """Return out-of-fold predictions for one family's candidates on ``time_series_split`` output.

    A separate model is fitted per symbol, fold and candidate, using only that symbol's earlier
    rows. If these contain a single class, the model predicts that class. ``report_unconverged``
    receives the logistic fits that reached ``max_iter`` without converging. Searches over the same
    data can share ``tree_folds``.
    """
    if len({candidate.family for candidate in candidates}) != 1:
        raise ValueError("give one or more candidates, all of one family")
    if isinstance(candidates[0], Logistic):
        models = logistic.fit_folds(
            split_df, candidates, n_folds, inputs, max_iter=max_iter
        )
        if report_unconverged:
            report_unconverged(
                models.where("not converged").select(
                    "symbol", "fold", "candidate", "n_train"
                )
            )
        scores = logistic.score_validation(split_df, models, inputs)
    else:
        scores = (
            tree_folds or TreeFolds(split_df, n_folds, seed, inputs)
        ).cross_predict(candidates)
    predictions = scores.withColumn("family", F.lit(candidates[0].family))
    return predictions.select("sample_id", *FOLD_KEYS, "label", "score")


def score_folds(
    predictions: DataFrame, folds: DataFrame, metric: Metric = "macro_f1"
) -> DataFrame:
    """Compute ``score``, ``mean_score`` and ``is_best`` per candidate and ``describe_folds`` fold.

    ROC AUC is null if the training or validation data lacks a class, and the mean is null if any
    fold score is null. A custom scorer receives ``predictions`` with ``time`` and ``prediction``
    columns added. If it returns NaN or no row for a fold, that fold's score is null.
    """
    check_metric(metric)
    if callable(metric):
        metric_df = _score_validation_log(metric, predictions)
        score = F.col("score")
    elif metric == "roc_auc":
        metric_df = metrics.roc_auc(predictions, FOLD_KEYS)
        has_both_classes = F.col("n_train_positive").between(1, F.col("n_train") - 1)
        score = F.when(has_both_classes, F.col("auc"))
    else:
        metric_df = metrics.macro_f1(predictions, FOLD_KEYS)
        score = F.col("macro_f1")
    scores = metric_df.join(folds, ["symbol", "fold"]).select(
        *FOLD_KEYS, "n_train", "n_valid", "n_valid_positive", score.alias("score")
    )
    return rank_candidates(scores, ["symbol", "family"])


def check_metric(metric: Metric) -> None:
    """Raise ``ValueError`` unless ``metric`` is a supported name or a callable."""
    if not callable(metric) and metric not in METRICS:
        raise ValueError(f"metric must be one of {', '.join(METRICS)}, or a scorer")


def rank_candidates(fold_scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``mean_score`` per candidate (null if any ``score`` is null) and ``is_best`` per group."""
    window = (
        Window.partitionBy(*group_cols, "candidate")
        .orderBy("fold")
        .rowsBetween(*UNBOUNDED_FRAME)
    )
    has_all_scores = F.every(F.col("score").isNotNull()).over(window)
    averaged_df = fold_scores.repartition(*group_cols).withColumn(
        "mean_score",
        F.when(has_all_scores, round_for_comparison(F.avg("score").over(window))),
    )
    return metrics.mark_best(averaged_df, group_cols)


def candidate_params_json(candidates: Sequence[Candidate]) -> Column:
    """Return the JSON hyperparameters of the candidate indexed by the ``candidate`` column."""
    return F.get(
        F.lit([candidate_to_json(candidate) for candidate in candidates]), "candidate"
    )


def refit(
    df: DataFrame,
    candidate: Candidate,
    seed: int = DEFAULT_SEED,
    inputs: Sequence[str] = MODEL_INPUTS,
    max_iter: int | None = None,
    tree_folds: TreeFolds | None = None,
) -> Model | None:
    """Refit a candidate on all of one symbol's rows; return None for trees on single-class data."""
    if isinstance(candidate, Logistic):
        return LogisticModels.fit(df, [candidate], inputs, max_iter)
    return (
        tree_folds.refit(candidate)
        if tree_folds
        else TreeTable.fit(df, candidate, seed, inputs)
    )


def save_model(spark: SparkSession, model: Model | None, output_dir: str) -> None:
    """Save a model and its type as ``model`` under ``output_dir``; for None, save only the type."""
    if model:
        model.save(f"{output_dir}/model")
    write_note(spark, f"{output_dir}/model/_kind", type(model).__name__)


def load_model(spark: SparkSession, output_dir: str) -> Model | None:
    """Load the model saved under ``output_dir``, or return None if no model was fitted."""
    model_class = _MODEL_CLASSES.get(read_marker(spark, f"{output_dir}/model/_kind"))
    return model_class.load(spark, f"{output_dir}/model") if model_class else None


def feature_importance(
    spark: SparkSession, gain_shares: Mapping[str, float]
) -> DataFrame:
    """Rank inputs by share of split gain, rounded to four decimals, breaking ties by input order."""
    importances = [
        (name, i, round(share, 4))
        for i, (name, share) in enumerate(gain_shares.items())
    ]
    importances.sort(key=lambda entry: -entry[2])
    rows = [(*entry, rank) for rank, entry in enumerate(importances, start=1)]
    return create_local_dataframe(spark, rows, _IMPORTANCE_SCHEMA)


def _score_validation_log(scorer: Scorer, log_df: DataFrame) -> DataFrame:
    """Apply ``scorer`` to out-of-fold predictions for each symbol, candidate and fold."""
    keys = list(FOLD_KEYS)
    prediction = metrics.predicted_class("score")
    scorer_input = log_df.withColumns(
        {"time": F.timestamp_micros("sample_id"), "prediction": prediction}
    )
    scores = metrics.apply_scorer(scorer, scorer_input, keys).select(*keys, "score")
    return log_df.select(keys).distinct().join(scores, keys, "left")
