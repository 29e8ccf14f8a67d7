"""Indicators, labelled features and model scores computed from a stream of bars.

Duplicates may arrive at any time; new bars that arrive out of order are quarantined. Each
micro-batch is appended to an :class:`~candlemill.plans.incremental.IndicatorTable`, which reuses
the batch jobs' indicator code and distributes a high-volume series across many tasks instead of
holding it in a single state store group.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.prices import COMMISSION_TOLERANCE
from candlemill.models.logistic import LogisticModels
from candlemill.operators.features import feature_rows
from candlemill.operators.metrics import predicted_class
from candlemill.operators.scaling import Scaler
from candlemill.plans.incremental import IndicatorTable
from candlemill.schemas import FEATURES
from candlemill.streaming.feeds import AVAILABLE_NOW_TRIGGER, Trigger, for_each_batch


def follow(
    table: IndicatorTable, bars: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Start or resume a streaming query that appends ``bars`` to ``table``."""
    return for_each_batch(bars, table.append, table.path, trigger)


def labelled_feature_table(
    spark: SparkSession,
    path: str,
    scaler: Scaler,
    commission_tol: float = COMMISSION_TOLERANCE,
) -> IndicatorTable:
    """Return a feature table using a pre-fitted scaler. A bar is emitted once the next arrives."""
    build_features = partial(feature_rows, scaler=scaler, commission_tol=commission_tol)
    return IndicatorTable(spark, path, build_features)


def direction_score_table(
    spark: SparkSession, path: str, scaler: Scaler, models: LogisticModels
) -> IndicatorTable:
    """Return a table of probabilities from pre-trained models. Each bar is scored on arrival."""

    def score_new_bars(df: DataFrame) -> DataFrame:
        scaled_df = scaler.apply(df.where("is_new")).dropna(subset=list(FEATURES))
        prediction = predicted_class("probability").alias("prediction")
        return models.score(scaled_df).select(
            "symbol", "time", "close", "probability", prediction
        )

    return IndicatorTable(spark, path, score_new_bars)
