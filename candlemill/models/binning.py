"""Binned training data, stored once in size-bounded shards and reused across tree models.

A model is identified by its ``owner``, usually a pair, and its ``fold``.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from candlemill.models.examples import input_matrix
from candlemill.models.splits import N_BINS
from candlemill.operators.lookups import Lookup
from candlemill.operators.quantiles import exact_quantiles
from candlemill.sources.folders import (
    LARGE_ROW_PARQUET_OPTIONS,
    materialize,
    create_local_dataframe,
)

MODEL_KEYS = ["owner", "fold"]
_FEWEST_SHARD_ROWS, _MOST_SHARD_ROWS = 256, 65_536
_MAX_ROWS_PER_TASK = 2**20
_PROBABILITY_EPSILON = 1e-15


class ModelBatch(NamedTuple):
    """Models trained in the same Spark passes, indexed from 0 in the ``model`` column.

    The ``shards`` are distributed evenly and in model order across ``n_tasks`` partitions, so each
    model spans at most ``most_tasks`` partitions. The ``task`` column is a shard's partition ID.
    """

    names: DataFrame
    shards: DataFrame
    priors: list[float]
    n_rows: int
    n_tasks: int
    most_tasks: int
    most_shards: int
    width: int


@dataclass(frozen=True)
class BinnedRows:
    """Binned ``shards``, plus a ``models`` table of bin ``edges`` and ``prior`` log odds."""

    models: DataFrame
    shards: DataFrame
    width: int

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        feature_cols: Sequence[str],
        rows_per_shard: int | None = None,
    ) -> "BinnedRows":
        """Bin the features of ``examples`` and pack the rows into shards.

        ``examples`` must contain the model keys, a ``row_key`` for sampling, a ``label`` and the
        feature columns. Bin edges are exact quantiles over all of a model's rows. By default,
        shards are small enough to use every core and hold at most about 65,536 rows. Shard size
        never affects the fitted model.
        """
        positive_rate = F.least(
            F.greatest(F.avg("label"), F.lit(_PROBABILITY_EPSILON)),
            F.lit(1 - _PROBABILITY_EPSILON),
        )
        agg_exprs = F.count("*").alias("n_train"), F.log(
            positive_rate / (1 - positive_rate)
        ).alias("prior")
        stats_df = materialize(
            examples.groupBy(MODEL_KEYS).agg(*agg_exprs), "model-sizes"
        )
        n_models, n_rows = stats_df.agg(
            F.count("*"), F.zeroifnull(F.sum("n_train"))
        ).first()
        target_rows = math.ceil(
            n_rows / (2 * examples.sparkSession.sparkContext.defaultParallelism)
        )
        rows_per_shard = rows_per_shard or min(
            max(target_rows, _FEWEST_SHARD_ROWS), _MOST_SHARD_ROWS
        )
        stats_df = stats_df.withColumn(
            "n_shards", F.ceil(F.col("n_train") / rows_per_shard)
        )
        models_df = materialize(
            stats_df.join(_bin_edges(examples, feature_cols), MODEL_KEYS), "bin-edges"
        )

        def pack_shard(rows: pa.Table, model: pa.Table) -> pa.Table:
            bins = to_bins(input_matrix(rows, feature_cols), model["edges"][0])
            labels = np.array(rows["label"], np.int8)
            row_keys = np.array(rows["row_key"])
            payload = pickle.dumps((bins, labels, row_keys))
            return model.select([*MODEL_KEYS, "shard"]).append_column(
                "rows", pa.array([payload])
            )

        with_stats_df = Lookup(stats_df, n_models).join(examples, MODEL_KEYS)
        with_shard_df = with_stats_df.select(
            *examples.columns, F.pmod("row_key", "n_shards").alias("shard")
        )
        replicated_models_df = models_df.withColumn(
            "shard", explode_range(F.col("n_shards"))
        )
        cogrouped = with_shard_df.groupBy(*MODEL_KEYS, "shard").cogroup(
            replicated_models_df.groupBy(*MODEL_KEYS, "shard")
        )
        shards_df = cogrouped.applyInArrow(
            pack_shard, "owner string, fold int, shard long, rows binary"
        )
        return cls(
            models_df,
            materialize(shards_df, "binned-shards", **LARGE_ROW_PARQUET_OPTIONS),
            len(feature_cols),
        )

    def where(self, condition: Column) -> "BinnedRows":
        """Filter the models and their shards by a condition on ``owner`` and ``fold``."""
        return BinnedRows(
            self.models.where(condition), self.shards.where(condition), self.width
        )

    def waves(self, estimate_load: Callable[[int], float]) -> Iterator[ModelBatch]:
        """Yield all models in batches with a total load of at most 1, estimated from row counts.

        A model whose load exceeds 1 gets its own batch.
        """
        batch_models, total_load = [], 0.0
        for model in self.models.select(
            *MODEL_KEYS, "n_train", "n_shards", "prior"
        ).toLocalIterator():
            if batch_models and total_load + estimate_load(model.n_train) > 1:
                yield self._wave(batch_models)
                batch_models, total_load = [], 0.0
            batch_models.append(model)
            total_load += estimate_load(model.n_train)
        if batch_models:
            yield self._wave(batch_models)

    def _wave(self, models: Sequence[Row]) -> ModelBatch:
        spark = self.shards.sparkSession
        *row_offsets, n_rows = np.cumsum(
            [0, *(model.n_train for model in models)]
        ).tolist()
        shard_counts = [model.n_shards for model in models]
        parallelism = min(spark.sparkContext.defaultParallelism, sum(shard_counts))
        n_tasks = max(parallelism, math.ceil(n_rows / _MAX_ROWS_PER_TASK))
        index_rows = [
            (*model[:4], model_idx, row_offsets[model_idx])
            for model_idx, model in enumerate(models)
        ]
        schema = "owner string, fold int, n_train long, n_shards long, model int, rows_before long"
        model_index_df = create_local_dataframe(spark, index_rows, schema)
        shard_midpoint = F.expr("rows_before + (shard + 0.5d) * n_train / n_shards")
        shards_df = (
            self.shards.join(F.broadcast(model_index_df), MODEL_KEYS)
            .select(
                "model",
                "shard",
                "rows",
                (shard_midpoint / n_rows * n_tasks).cast("int").alias("task"),
            )
            .repartitionById(n_tasks, "task")
            .sortWithinPartitions("model", "shard")
        )
        model_index_df = model_index_df.select(*MODEL_KEYS, "model")
        priors = [model.prior for model in models]
        max_model_rows = max(model.n_train for model in models)
        max_model_tasks = min(n_tasks, math.ceil(max_model_rows / n_rows * n_tasks) + 1)
        return ModelBatch(
            model_index_df,
            shards_df,
            priors,
            n_rows,
            n_tasks,
            max_model_tasks,
            max(shard_counts),
            self.width,
        )


def unpack_shard(payload: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize a shard into its bins, shaped ``(n_features, n_rows)``, labels and row keys."""
    return pickle.loads(payload)


def to_bins(x: np.ndarray, edges: pa.ListScalar) -> np.ndarray:
    """Map ``x`` to bin indices, shaped ``(n_features, n_rows)``, using a model's ``edges``."""
    edge_matrix = edges.values.to_numpy().reshape(x.shape[1], -1)
    return np.array(
        [
            feature_edges.searchsorted(column)
            for feature_edges, column in zip(edge_matrix, x.T)
        ],
        np.int8,
    )


def explode_range(n: Column) -> Column:
    """Generate one row for each integer from 0 to ``n - 1``."""
    return F.explode(F.sequence(F.lit(0), n - 1))


def _bin_edges(examples: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute one ``edges`` array per model, covering all features. Missing values sort last."""
    filled_cols = (F.expr(f"coalesce(`{name}`, float('NaN'))") for name in feature_cols)
    values_df = examples.select(
        *MODEL_KEYS, F.posexplode(F.array(*filled_cols)).alias("input", "value")
    )
    quantiles_df = exact_quantiles(values_df, [*MODEL_KEYS, "input"], N_BINS)
    sorted_edges = F.sort_array(F.collect_list(F.struct("input", "cut", "value")))
    return quantiles_df.groupBy(MODEL_KEYS).agg(sorted_edges["value"].alias("edges"))
