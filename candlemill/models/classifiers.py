"""User-supplied classifiers: any ``pyspark.ml`` estimator with a parameter grid."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.models.examples import class_counts
from candlemill.session import cached, run_concurrently

_FEWEST_TASK_ROWS = 4_096
_MOST_TASK_ROWS = 500_000


@dataclass(frozen=True)
class Classifier:
    """An ``estimator`` or pipeline that learns ``label`` from ``features`` and adds ``prediction``.

    Each param map in ``grid``, as built by ``ParamGridBuilder``, defines one candidate.
    """

    name: str
    estimator: Estimator
    grid: Sequence[Mapping[Param, object]] = ({},)

    def candidates(self) -> list["Classifier"]:
        return [
            Classifier(self.name, self.estimator, [param_map])
            for param_map in self.grid
        ]


def fit_candidates(
    examples: DataFrame, classifiers: Sequence[Classifier]
) -> list[Transformer]:
    """Fit each candidate on all ``examples`` and return the models in candidate order.

    If the data has only one class, every model predicts that class. The examples are repartitioned
    and sorted by ``time``, with a partition count based on their row count, so the models don't
    depend on upstream partitioning or on other rows in the source data.
    """
    spark, (n_rows, n_positive) = examples.sparkSession, class_counts(examples)
    if n_positive in (0, n_rows):
        constant_label = float(n_positive > 0)
        constant_model = SQLTransformer(
            statement=f"SELECT *, {constant_label}d AS prediction FROM __THIS__"
        )
        return [constant_model for classifier in classifiers for _ in classifier.grid]

    def fit_next(
        classifier_idx: int, model_iter: Iterator[tuple[int, Transformer]]
    ) -> tuple[tuple, Transformer]:
        param_idx, model = next(model_iter)
        return (classifier_idx, param_idx), model

    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _FEWEST_TASK_ROWS)
    )
    repartitioned_df = examples.repartition(
        max(parallelism, math.ceil(n_rows / _MOST_TASK_ROWS)), "time"
    )
    with cached(repartitioned_df.sortWithinPartitions("time")) as train_df:
        jobs = []
        for classifier_idx, classifier in enumerate(classifiers):
            model_iter = classifier.estimator.fitMultiple(
                train_df, list(classifier.grid)
            )
            jobs += [partial(fit_next, classifier_idx, model_iter)] * len(
                classifier.grid
            )
        fitted_models = dict(run_concurrently(spark, *jobs))
    return [fitted_models[candidate_key] for candidate_key in sorted(fitted_models)]


def classify(model: Transformer, df: DataFrame) -> DataFrame:
    """Add the model's ``prediction`` and positive-class ``probability`` columns.

    If the model outputs no probabilities, use the sigmoid of its margin. If it has no margin
    either, use its prediction.
    """
    predictions_df = model.transform(df)

    def get_positive_score(col_name: str) -> Column:
        is_vector = isinstance(predictions_df.schema[col_name].dataType, VectorUDT)
        return (
            vector_to_array(F.col(col_name))[1]
            if is_vector
            else F.col(col_name).cast("double")
        )

    if "probability" in predictions_df.columns:
        probability = get_positive_score("probability")
    elif "rawPrediction" in predictions_df.columns:
        probability = 1 / (1 + F.exp(-get_positive_score("rawPrediction")))
    else:
        probability = get_positive_score("prediction")
    return predictions_df.select(
        *df.columns, probability.alias("probability"), F.col("prediction").cast("int")
    )


@dataclass(frozen=True)
class FittedClassifier:
    """A standard ``PipelineModel`` of a ``VectorAssembler`` followed by the fitted model."""

    pipeline: PipelineModel

    @classmethod
    def of(cls, model: Transformer, feature_cols: Sequence[str]) -> "FittedClassifier":
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        return cls(PipelineModel([assembler, model]))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FittedClassifier":
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.read().session(spark).load(f"{folder}/pipeline"))

    @property
    def inputs(self) -> list[str]:
        return self.pipeline.stages[0].getInputCols()

    def save(self, folder: str) -> None:
        """Save the model to the ``pipeline`` subdirectory of ``folder``."""
        self.pipeline.write().overwrite().save(f"{folder}/pipeline")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` columns to a feature table."""
        return classify(self.pipeline, df)
