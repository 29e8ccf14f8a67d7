"""Hyperparameter search over user-supplied classifiers with a custom scorer."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.models import search
from candlemill.models.classifiers import (
    Classifier,
    FittedClassifier,
    classify,
    fit_candidates,
)
from candlemill.operators.features import feature_vectors, vector_names
from candlemill.operators.folds import N_FOLDS, describe_folds, time_series_split
from candlemill.operators.metrics import Scorer, apply_scorer
from candlemill.operators.selection import filter_symbols, training
from candlemill.session import run_concurrently
from candlemill.sources.folders import materialize, read_if_present, scratch_folder
from candlemill.sources.tables import save_table

_TRIAL_KEYS = ["candidate", "fold"]
_PREDICTION_SCHEMA = (
    "candidate int, fold int, symbol string, time timestamp, "
    "label int, prediction int, score double"
)


def search_classifiers(
    features: DataFrame,
    pair: str,
    classifiers: Sequence[Classifier],
    scorer: Scorer,
    output: str,
    exclude: Sequence[str] = (),
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Cross-validate every candidate on time-ordered folds of one pair's training rows.

    Candidates are numbered from 0 across the classifiers' grids. They are trained on all columns of
    the feature table except its keys, ``forward_return``, ``label`` and those in ``exclude``.

    The ``scorer`` receives the validation rows' ``symbol``, ``time``, ``label``, ``prediction`` and
    ``score`` (the confidence in label 1), and the grouping columns. The result has one row per
    candidate and fold, with the scorer's columns, ``mean_score`` and ``is_best``. A candidate with
    any null, NaN or missing score gets a null mean.

    Writes ``predictions``, ``scores`` and ``model``, the best candidate refitted on all training
    rows. A pair with too few rows for the folds produces an empty result and no model.
    """
    candidates = [
        candidate for classifier in classifiers for candidate in classifier.candidates()
    ]
    if not candidates:
        raise ValueError("give one or more classifiers with one or more settings")
    vectors = feature_vectors(training(filter_symbols(features, [pair])), exclude)
    inputs = vector_names(vectors)
    rows = materialize(time_series_split(vectors, n_folds), "folds")

    predictions = _cross_val_predict(rows, classifiers, n_folds, output)
    trial_metrics = apply_scorer(scorer, predictions, _TRIAL_KEYS)
    trials = describe_folds(rows).select(
        F.posexplode(F.lit([candidate.name for candidate in candidates])).alias(
            "candidate", "classifier"
        ),
        F.lit(inputs).alias("inputs"),
        *("fold", "n_train", "n_valid", "n_valid_positive", "symbol"),
    )
    scored = trials.join(trial_metrics, _TRIAL_KEYS, "left")
    scores = save_table(
        search.rank_candidates(scored, ["symbol"]).drop("symbol"), output, "scores"
    )

    model = None
    if best := scores.where("is_best").first():
        (best_model,) = fit_candidates(
            _select_examples(rows), [candidates[best.candidate]]
        )
        model = FittedClassifier.of(best_model, inputs)
    search.save_model(features.sparkSession, model, output)
    return scores


def _cross_val_predict(
    rows: DataFrame, classifiers: Sequence[Classifier], n_folds: int, output: str
) -> DataFrame:
    """Write out-of-fold ``predictions``. Folds run concurrently and release models when done."""
    spark = rows.sparkSession

    def validate_fold(fold: int, folder: str) -> None:
        models = fit_candidates(
            _select_examples(rows.where(F.col("segment") <= fold)), classifiers
        )
        validation_df = _select_examples(rows.where(F.col("segment") == fold + 1))
        candidate_predictions = (
            classify(model, validation_df).withColumns(
                {"candidate": F.lit(index), "fold": F.lit(fold)}
            )
            for index, model in enumerate(models)
        )
        prediction_log = reduce(
            DataFrame.unionByName, candidate_predictions
        ).withColumnRenamed("probability", "score")
        prediction_log.drop("features").write.parquet(f"{folder}/{fold}")

    with scratch_folder(spark, "validation") as temp_dir:
        folds = () if rows.isEmpty() else range(n_folds)
        run_concurrently(
            spark, *(partial(validate_fold, fold, temp_dir) for fold in folds)
        )
        predictions = read_if_present(spark, f"{temp_dir}/*", _PREDICTION_SCHEMA)
        return save_table(predictions, output, "predictions")


def _select_examples(rows: DataFrame) -> DataFrame:
    return rows.select("symbol", "time", "features", "label")
