"""Jobs that fit, save and apply models with fixed hyperparameters."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import COMMISSION_TOLERANCE
from candlemill.models import linear, search
from candlemill.models.candidates import DEFAULT_SEED, BoostedTrees, Ensemble, Logistic
from candlemill.models.logistic import LogisticModels
from candlemill.models.tree_table import TreeTable, fit_candidates
from candlemill.operators import metrics
from candlemill.operators.features import (
    feature_rows,
    lagged_features,
    lagged_names,
    fit_training_scaler,
    unscaled_features,
)
from candlemill.operators.selection import filter_holdout, training
from candlemill.operators.strategies import backtest_predictions
from candlemill.schemas import BAR_KEYS, FEATURES, MODEL_INPUTS, SERIES_KEYS
from candlemill.sources.folders import materialize, create_local_dataframe
from candlemill.sources.tables import save_table


def fit_logistic(
    features: DataFrame, output: str, candidates: Sequence[Logistic] = (Logistic(),)
) -> LogisticModels:
    """Fit each pair's models on its training rows, save them and return the reloaded models."""
    spark = features.sparkSession
    search.save_model(spark, LogisticModels.fit(training(features), candidates), output)
    return search.load_model(spark, output)


def score_holdouts(features: DataFrame, output: str) -> DataFrame:
    """Fit and save a logistic model per pair, score its holdout rows and write ``predictions``."""
    scored = fit_logistic(features, output).score(
        filter_holdout(features), keep_unmodelled=True
    )
    return _save_predictions(scored, ["symbol", "time", "n_train"], output)


def backtest_holdouts(
    bars: DataFrame, output: str, commission: float = COMMISSION_TOLERANCE
) -> DataFrame:
    """Backtest each pair's logistic model predictions on its holdout, net of commission."""
    unscaled = unscaled_features(bars)
    scaler = fit_training_scaler(unscaled)
    models = fit_logistic(feature_rows(unscaled, scaler, commission), output)
    scored = models.score(scaler.apply(filter_holdout(unscaled)))
    return backtest_predictions(scored, commission).drop("split")


def fit_and_score(
    features: DataFrame,
    candidate: Ensemble,
    output: str,
    seed: int = DEFAULT_SEED,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Fit one ensemble on all training rows, save it, and score every row with the reloaded model.

    Writes ``model`` and ``predictions``. If the training rows lack a class, nothing is scored.
    """
    spark = features.sparkSession
    fitted_model = TreeTable.fit(training(features), candidate, seed, inputs)
    search.save_model(spark, fitted_model, output)
    if loaded_model := search.load_model(spark, output):
        scored = loaded_model.score(features)
    else:
        scored = features.withColumn("probability", F.lit(0.0)).where(F.lit(False))
    return _save_predictions(scored, BAR_KEYS, output)


def fit_pooled_model(
    features: DataFrame,
    output: str,
    candidate: Ensemble = BoostedTrees(n_estimators=50),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit one model for all pairs on the ten standardised features; return metrics per series."""
    scored = fit_and_score(features, candidate, output, seed, FEATURES)
    metrics_df = metrics.evaluate(
        scored.withColumnRenamed("probability", "score"), SERIES_KEYS
    )
    n_rows = (F.col("n_positive") + F.col("n_negative")).alias("n_rows")
    return metrics_df.select(
        *SERIES_KEYS, n_rows, "n_positive", "auc", "macro_f1", "log_loss"
    )


def rank_inputs(
    features: DataFrame, candidates: Sequence[Ensemble], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit each candidate on the training rows and rank feature importances per ``family``."""
    spark = features.sparkSession
    models = fit_candidates(training(features), candidates, seed)

    def rank_features(candidate: Ensemble, model: TreeTable | None) -> DataFrame:
        ranking = search.feature_importance(spark, model.importances() if model else {})
        return ranking.select(F.lit(candidate.family).alias("family"), "*")

    return reduce(DataFrame.unionByName, map(rank_features, candidates, models))


def blend_indicators(bars: DataFrame, output: str, lags: int = 3) -> DataFrame:
    """Combine the ten features and their lags into one ``composite`` predictor of the next return.

    One set of least-squares weights is fitted on all pairs' training rows and written as
    ``weights``. The result includes the scaled and raw forward returns, and is empty if there are
    no training rows.
    """
    lagged = materialize(
        lagged_features(bars, lags, kept=["raw_forward_return"]), "lagged"
    )
    weights = linear.fit_composite(training(lagged), lagged_names(lags))
    weight_rows = [(index, *term) for index, term in enumerate(weights.items())]
    weights_df = create_local_dataframe(
        bars.sparkSession, weight_rows, "input_no int, term string, weight double"
    )
    save_table(weights_df.coalesce(1), output, "weights")
    composite = linear.composite(list(weights.values()) or [0.0]).alias("composite")
    composite_df = lagged.select(
        *BAR_KEYS, "forward_return", composite, "raw_forward_return"
    )
    return composite_df.where(F.lit(bool(weights)))


def _save_predictions(scored: DataFrame, keys: Sequence[str], output: str) -> DataFrame:
    prediction = metrics.predicted_class("probability").alias("prediction")
    predictions = scored.select(*keys, "label", "probability", prediction)
    return save_table(predictions, output, "predictions")
