"""Logistic regressions for every symbol, fold and candidate, trained in shared Spark passes.

Each model is warm-started on a bounded-size shard sampled from its symbol's rows. For a symbol
with a single shard, this is the final fit. Rows of larger symbols are packed into blocks within
their existing partitions. Each further pass aggregates the loss and its derivatives over all
blocks and takes one Newton step per model. Model state stays in a DataFrame throughout, so there
is no limit on the number of models or the rows per symbol.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.models.candidates import Logistic
from candlemill.models.examples import Examples, as_single_segment, sample_id
from candlemill.models.newton import Descent, loss_sums
from candlemill.operators.lookups import Lookup
from candlemill.schemas import MODEL_INPUTS
from candlemill.session import cached
from candlemill.sources.folders import materialize
from candlemill.sources.tables import save_table

SHARD_ROWS = 32_768
_MAX_STEPS = 500
_PACK_BATCH_ROWS = 131_072

_MODEL_KEYS = ("symbol", "fold", "candidate")
_KEY_FIELDS = [("symbol", pa.string()), ("fold", pa.int32()), ("candidate", pa.int32())]
_VECTOR = pa.list_(pa.float64())
_SUMS_SCHEMA = pa.schema([*_KEY_FIELDS, ("sums", _VECTOR)])
_STATE_SCHEMA = pa.schema(
    [
        *_KEY_FIELDS,
        *(
            (name, pa.int64())
            for name in ("n_shards", "n_rows", "n_positive", "n_steps")
        ),
        *((name, pa.float64()) for name in ("c", "objective", "promised", "step")),
        *((name, _VECTOR) for name in ("centre", "weights", "direction")),
        *((name, pa.bool_()) for name in ("l1", "done")),
    ]
)


def fit_folds(
    split_df: DataFrame,
    candidates: Sequence[Logistic],
    n_folds: int,
    inputs: Sequence[str] = MODEL_INPUTS,
    shard_rows: int = SHARD_ROWS,
    max_iter: int | None = None,
) -> DataFrame:
    """Fit one model per symbol, fold and candidate.

    The result includes ``n_train``, ``has_both_classes`` and the fitted weights. With single-class
    data, ``coefficients`` are 0 and ``intercept`` is infinite, so that class is always predicted.

    ``max_iter`` caps ``n_steps`` and disables the warm start: each fit starts from zero and uses
    all its rows in every step, so the limit is independent of the shard count. Fits that reach it
    are kept with ``converged`` set to false. Without a limit, non-convergence fails the job.
    """
    if max_iter is not None and max_iter < 1:
        raise ValueError(f"the iteration limit must be positive, not {max_iter}")
    max_steps = max_iter or _MAX_STEPS
    n_shards = F.ceil(F.col("n_rows") / shard_rows)
    # Assign shards by hash so that the first shard is a sample of the whole history.
    shard = F.when(F.col("pos") == 0, 0).otherwise(F.pmod(F.xxhash64("time"), n_shards))
    train_df = split_df.where(F.col("segment") < n_folds)
    shards = train_df.withColumns({"shard": shard, "n_shards": n_shards}).select(
        "symbol", "shard", "n_shards", sample_id(), "segment", "label", *inputs
    )

    def init_models(first_shard: pa.Table) -> pa.Table:
        return _fit_initial_models(
            first_shard, candidates, inputs, max_steps, warm=max_iter is None
        )

    # Fitting is expensive relative to the data size, so Spark must not coalesce these partitions.
    n_partitions = split_df.sparkSession.sparkContext.defaultParallelism
    first_shards = (
        shards.where("shard = 0")
        .withColumn("fold", F.explode(F.sequence("segment", F.lit(n_folds - 1))))
        .repartition(n_partitions, "symbol", "fold")
        .groupBy("symbol", "fold")
    )
    models = materialize(
        first_shards.applyInArrow(init_models, from_arrow_schema(_STATE_SCHEMA)),
        "models",
    )

    if not models.where("not done").isEmpty():
        with cached(
            _blocks(shards.where("n_shards > 1"), inputs, shard_rows)
        ) as blocks:
            models = _run_newton_steps(models, blocks, max_steps)
        if max_iter is None and not models.where("not done").isEmpty():
            raise RuntimeError(
                f"logistic regression did not converge in {max_steps} steps"
            )
    return _select_coefficients(models, len(inputs))


def score_validation(
    split_df: DataFrame, models: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Compute each candidate's ``score`` per validation row using the :func:`fit_folds` models."""
    validation_df = split_df.withColumn("fold", F.col("segment") - 1)
    joined_df = Lookup.stored(models).join(validation_df, ["symbol", "fold"])
    return joined_df.select(
        sample_id(), *_MODEL_KEYS, "label", _probability(inputs).alias("score")
    )


@dataclass(frozen=True)
class LogisticModels:
    """Fitted models, stored in ``table`` with one row of weights per symbol and candidate."""

    table: DataFrame
    inputs: Sequence[str] = MODEL_INPUTS

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        candidates: Sequence[Logistic] = (Logistic(),),
        inputs: Sequence[str] = MODEL_INPUTS,
        max_iter: int | None = None,
    ) -> "LogisticModels":
        """Fit separate models for each symbol, using all of that symbol's rows."""
        models = fit_folds(
            as_single_segment(df), candidates, 1, inputs, max_iter=max_iter
        )
        return cls(models.drop("fold"), inputs)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LogisticModels":
        """Load models written by :meth:`save`."""
        table = spark.read.parquet(f"{folder}/coefficients")
        return cls(table, tuple(table.schema["coefficients"].metadata["inputs"]))

    def save(self, folder: str) -> None:
        """Write the table as ``coefficients`` in ``folder``, with input names as column metadata."""
        annotated_df = self.table.withMetadata(
            "coefficients", {"inputs": list(self.inputs)}
        )
        save_table(annotated_df, folder, "coefficients")

    def score(self, df: DataFrame, keep_unmodelled: bool = False) -> DataFrame:
        """Add ``n_train`` and the ``probability`` of label 1 to rows whose symbol has a model.

        A symbol has no model if its training data lacked a class. Its rows are dropped unless
        ``keep_unmodelled`` is set, in which case their probability is null.
        """
        joined_df = Lookup.stored(self.table).join(df, ["symbol"], "left")
        if not keep_unmodelled:
            joined_df = joined_df.where("has_both_classes")
        probability = F.when(F.col("has_both_classes"), _probability(self.inputs))
        n_train = F.zeroifnull("n_train").alias("n_train")
        return joined_df.select(
            *df.columns, "candidate", n_train, probability.alias("probability")
        )

    def terms(self) -> DataFrame:
        """Return one row per model and ``term``, indexed by ``input_no`` with the intercept last."""
        weights = F.posexplode(F.array_append("coefficients", F.col("intercept")))
        exploded_df = self.table.where("has_both_classes").select(
            "symbol", "candidate", "n_train", weights.alias("input_no", "coefficient")
        )
        return exploded_df.withColumn(
            "term", F.get(F.lit([*self.inputs, "intercept"]), "input_no")
        )


def _fit_initial_models(
    shard: pa.Table,
    candidates: Sequence[Logistic],
    inputs: Sequence[str],
    max_steps: int,
    warm: bool,
) -> pa.Table:
    """Fit a fold's models on its only shard or, if ``warm``, warm-start them on a sample shard."""
    (key,) = shard.select(["symbol", "fold", "n_shards"]).slice(0, 1).to_pylist()
    *_, x, y = Examples.of(shard, inputs)
    centre = x.mean(axis=0)
    zeros = np.zeros(len(inputs) + 1)
    models = []
    if key["n_shards"] > 1:
        max_steps = max_steps // 2 if warm else 0
    for candidate_idx, candidate in enumerate(candidates):
        l1 = candidate.penalty == "l1"
        descent = Descent.starting_at(candidate.c * key["n_shards"], l1, centre, zeros)
        while not descent.done and descent.n_steps < max_steps:
            descent.advance(loss_sums(x, y, centre, descent.trial))
        if key["n_shards"] > 1:
            descent = Descent.starting_at(
                candidate.c, l1, centre, descent.weights, descent.n_steps
            )
        models.append(asdict(descent) | key | {"candidate": candidate_idx})
    return pa.Table.from_pylist(models, _STATE_SCHEMA)


def _blocks(df: DataFrame, inputs: Sequence[str], block_rows: int) -> DataFrame:
    """Serialise each symbol's rows into ``examples`` matrix blocks, once for reuse in all passes."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            symbols = table["symbol"].combine_chunks().dictionary_encode()
            symbol_ids = symbols.indices.to_numpy()
            table = table.take(np.argsort(symbol_ids, kind="stable"))
            start = 0
            for symbol, n_rows in zip(
                symbols.dictionary.to_pylist(), np.bincount(symbol_ids).tolist()
            ):
                symbol_rows = table.slice(start, n_rows)
                start = start + n_rows
                for offset in range(0, n_rows, block_rows):
                    block = pickle.dumps(
                        tuple(
                            Examples.of(symbol_rows.slice(offset, block_rows), inputs)
                        )
                    )
                    yield pa.record_batch({"symbol": [symbol], "examples": [block]})

    examples = df.select("symbol", "sample_id", "segment", "label", *inputs)
    return examples.mapInArrow(pack_blocks, "symbol string, examples binary")


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches to avoid tiny blocks when many symbols are interleaved."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _PACK_BATCH_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _compute_block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute partial loss sums over the blocks for each of their symbol's ``open_models``."""
    for batch in batches:
        totals = defaultdict(float)
        for symbol, block, active_models in zip(*batch.columns):
            examples = Examples(*pickle.loads(block.as_buffer()))
            for model in active_models.as_py():
                *_, x, y = examples.training(model["fold"])
                sums = loss_sums(x, y, model["centre"], np.array(model["trial"]))
                totals[symbol.as_py(), model["fold"], model["candidate"]] += sums
        partial_sums = [
            dict(zip(_MODEL_KEYS, key), sums=sums) for key, sums in totals.items()
        ]
        yield pa.RecordBatch.from_pylist(partial_sums, _SUMS_SCHEMA)


def _run_newton_steps(
    models: DataFrame, blocks: DataFrame, max_steps: int
) -> DataFrame:
    """Run Newton steps over all blocks until each model is done or reaches ``max_steps``."""
    is_active = f"not done and n_steps < {max_steps}"
    trial = F.zip_with(
        "weights", "direction", lambda weight, delta: weight + F.col("step") * delta
    )
    model_list = F.collect_list(
        F.struct("fold", "candidate", "centre", trial.alias("trial"))
    )
    while n_active := models.where(is_active).count():
        models_by_symbol = (
            models.where(is_active)
            .groupBy("symbol")
            .agg(model_list.alias("open_models"))
        )
        joined_df = Lookup(models_by_symbol, n_active).join(blocks, ["symbol"])
        sums = _sum_vectors(
            joined_df.mapInArrow(_compute_block_sums, from_arrow_schema(_SUMS_SCHEMA))
        )
        updated_df = models.join(sums, list(_MODEL_KEYS), "left").mapInArrow(
            _apply_newton_step, models.schema
        )
        models = materialize(updated_df, "models")
    return models


def _sum_vectors(partial_sums: DataFrame) -> DataFrame:
    """Add ``sums`` element-wise per model, allowing partial aggregation before the shuffle."""
    exploded_df = partial_sums.select(*_MODEL_KEYS, F.posexplode("sums"))
    totals = exploded_df.groupBy(*_MODEL_KEYS, "pos").agg(F.sum("col").alias("total"))
    sorted_totals = F.sort_array(F.collect_list(F.struct("pos", "total")))
    return totals.groupBy(*_MODEL_KEYS).agg(sorted_totals["total"].alias("sums"))


def _apply_newton_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        models = batch.to_pylist()
        for model in models:
            if model["sums"] is not None:
                descent = _restore_descent(model)
                descent.advance(np.array(model["sums"]))
                model |= asdict(descent)
        yield pa.RecordBatch.from_pylist(models, _STATE_SCHEMA)


def _restore_descent(model: dict) -> Descent:
    return Descent(**{field.name: model[field.name] for field in fields(Descent)})


def _select_coefficients(models: DataFrame, n_inputs: int) -> DataFrame:
    centring_offset = " + ".join(f"weights[{i}] * centre[{i}]" for i in range(n_inputs))
    no_positive = F.col("n_positive") == 0
    no_negative = F.col("n_positive") == F.col("n_rows")
    intercept = (
        F.when(no_positive, -np.inf)
        .when(no_negative, np.inf)
        .otherwise(F.expr(f"weights[{n_inputs}] - ({centring_offset})"))
    )
    return models.select(
        *_MODEL_KEYS,
        F.col("n_rows").alias("n_train"),
        (~no_positive & ~no_negative).alias("has_both_classes"),
        (F.col("done") | no_positive | no_negative).alias("converged"),
        "n_steps",
        F.slice("weights", 1, n_inputs).alias("coefficients"),
        intercept.alias("intercept"),
    )


def _probability(inputs: Sequence[str]) -> Column:
    weighted_sum = " + ".join(
        f"coefficients[{i}] * `{name}`" for i, name in enumerate(inputs)
    )
    return F.expr(f"1 / (1 + exp(-(intercept + {weighted_sum})))")
