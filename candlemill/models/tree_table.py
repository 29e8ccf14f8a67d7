"""Tree ensembles stored as DataFrames of splits, so a model need not fit on one machine."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.functions.numbers import round_for_comparison
from candlemill.models.binning import MODEL_KEYS, BinnedRows, explode_range, to_bins
from candlemill.models.boosting import BoostingPlan
from candlemill.models.candidates import (
    DEFAULT_SEED,
    BoostedTrees,
    Ensemble,
    RandomForest,
)
from candlemill.models.examples import (
    class_counts,
    input_matrix,
    sample_id,
    tree_inputs,
)
from candlemill.models.forests import ForestLearner
from candlemill.models.splits import (
    ROUTING_FIELDS,
    SPLIT_SCHEMA,
    SPLIT_TYPES,
    TREE_SHIFT,
    Splits,
)
from candlemill.operators.lookups import Lookup
from candlemill.schemas import MODEL_INPUTS, SERIES_KEYS
from candlemill.sources.folders import (
    LARGE_ROW_PARQUET_OPTIONS,
    new_workspace,
    read_if_present,
    read_marker,
    write_note,
)
from candlemill.sources.tables import save_table

_TILE_ROWS = 131_072
_FAMILIES = {kind.family: kind for kind in (RandomForest, BoostedTrees)}


class TreeFolds:
    """Folds from ``time_series_split``, binned once and shared by forest and boosting searches.

    With ``refits``, an extra fold trains on all rows of the single symbol, with no validation set.
    """

    def __init__(
        self,
        segmented_df: DataFrame,
        n_folds: int,
        seed: int = DEFAULT_SEED,
        inputs: Sequence[str] = MODEL_INPUTS,
        refits: bool = False,
        shard_rows: int | None = None,
    ):
        base_columns = (
            F.col("symbol").alias("owner"),
            "segment",
            sample_id(),
            _row_key(),
            "label",
        )
        self._rows = segmented_df.select(*base_columns, *tree_inputs(inputs))
        self._seed = seed
        self._inputs = inputs
        self._shard_rows = shard_rows
        self._last_fold = n_folds - (not refits)
        self._is_refit = F.col("fold") == n_folds
        self._binned = None
        self._binning = Lock()
        self._refitted = {}

    def cross_predict(self, candidates: Sequence[Ensemble]) -> DataFrame:
        """Return each candidate's ``score`` per validation row, training only on earlier rows."""
        learner = _make_learner(candidates, self._seed)
        binned = self._shards()
        if isinstance(learner, BoostingPlan):
            # Refitting every candidate along with the folds is cheaper than a separate refit later.
            trees = _grow_trees(binned, learner)
            for part_index, part in enumerate(learner.parts):
                refit_trees = trees.where(
                    self._is_refit & (F.col("part") == part_index)
                )
                self._refitted |= dict.fromkeys(part.members.values(), refit_trees)
        else:
            trees = _grow_trees(binned.where(~self._is_refit), learner)
        validation_df = self._rows.where("segment > 0").withColumn(
            "fold", F.col("segment") - 1
        )
        scores = _score_rows(
            trees, learner, validation_df, ["sample_id", "label"], self._inputs
        )
        return scores.withColumnRenamed("owner", "symbol")

    def refit(self, candidate: Ensemble) -> "TreeTable | None":
        """Fit the candidate on all rows; return None if a class is missing. Requires ``refits``."""
        if not _has_both_classes(self._rows):
            return None
        if candidate in self._refitted:
            trees = _truncate_trees(self._refitted[candidate], candidate.n_estimators)
        else:
            trees = _grow_trees(
                self._shards().where(self._is_refit),
                _make_learner([candidate], self._seed),
            )
        return TreeTable(
            trees.withColumns(_single_model_keys()), candidate, self._inputs
        )

    def _shards(self) -> BinnedRows:
        with self._binning:
            if self._binned is None:
                folds = F.explode(F.sequence("segment", F.lit(self._last_fold)))
                train_df = self._rows.where(F.col("segment") <= self._last_fold)
                examples = train_df.withColumn("fold", folds).drop(
                    "segment", "sample_id"
                )
                self._binned = BinnedRows.of(examples, self._inputs, self._shard_rows)
            return self._binned


def fit_candidates(
    df: DataFrame,
    candidates: Sequence[Ensemble],
    seed: int = DEFAULT_SEED,
    inputs: Sequence[str] = MODEL_INPUTS,
    shard_rows: int | None = None,
) -> "list[TreeTable | None]":
    """Fit each candidate on shared shards of ``df``; return None for each if a class is missing."""
    if not _has_both_classes(df):
        return [None] * len(candidates)
    examples = df.select(_row_key(), "label", *tree_inputs(inputs)).withColumns(
        _single_model_keys()
    )
    binned = BinnedRows.of(examples, inputs, shard_rows)
    return [
        TreeTable(_grow_trees(binned, _make_learner([c], seed)), c, inputs)
        for c in candidates
    ]


@dataclass(frozen=True)
class TreeTable:
    """A random forest or boosted model: the ``trees`` of a ``candidate`` fitted on ``inputs``."""

    trees: DataFrame
    candidate: Ensemble
    inputs: Sequence[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        candidate: Ensemble,
        seed: int = DEFAULT_SEED,
        inputs: Sequence[str] = MODEL_INPUTS,
        shard_rows: int | None = None,
    ) -> "TreeTable | None":
        """Fit a single model on all of ``df``; return None if a class is missing."""
        return fit_candidates(df, [candidate], seed, inputs, shard_rows)[0]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TreeTable":
        """Load a model written by :meth:`save`."""
        metadata = json.loads(read_marker(spark, f"{folder}/trees/_about.json"))
        candidate = _FAMILIES[metadata["family"]](**metadata["settings"])
        return cls(spark.read.parquet(f"{folder}/trees"), candidate, metadata["inputs"])

    def save(self, folder: str) -> None:
        """Write the model and its metadata to the ``trees`` table in ``folder``."""
        save_table(self.trees, folder, "trees")
        settings = {"family": self.candidate.family, "settings": asdict(self.candidate)}
        metadata = json.dumps(settings | {"inputs": list(self.inputs)})
        write_note(self.trees.sparkSession, f"{folder}/trees/_about.json", metadata)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of label 1 to rows of a feature table."""
        keyed_df = df.select("*", sample_id())
        keys = [*SERIES_KEYS, "sample_id"]
        input_df = keyed_df.select(*keys, *tree_inputs(self.inputs)).withColumns(
            _single_model_keys()
        )
        scores = _score_rows(
            self.trees,
            _make_learner([self.candidate], seed=0),
            input_df,
            keys,
            self.inputs,
        )
        probabilities = scores.select(*keys, F.col("score").alias("probability"))
        return keyed_df.join(probabilities, keys).select(*df.columns, "probability")

    def importances(self) -> dict[str, float]:
        """Return normalised feature importances: mean split gain if boosted, else total gain."""
        splits = self.trees.select(F.inline(F.arrays_zip("input", "gain"))).where(
            "gain > 0"
        )
        gain_agg = (
            F.avg("gain") if isinstance(self.candidate, BoostedTrees) else F.sum("gain")
        )
        gains = dict(splits.groupBy("input").agg(gain_agg).collect())
        total = sum(gains.values()) or 1.0
        return {
            name: gains.get(index, 0.0) / total
            for index, name in enumerate(self.inputs)
        }


def _make_learner(
    candidates: Sequence[Ensemble], seed: int
) -> ForestLearner | BoostingPlan:
    if isinstance(candidates[0], BoostedTrees):
        return BoostingPlan(candidates)
    return ForestLearner(candidates, seed)


def _grow_trees(binned: BinnedRows, learner: ForestLearner | BoostingPlan) -> DataFrame:
    """Train trees and return their splits per model and ``part``, with ``edges`` and ``prior``."""
    spark = binned.models.sparkSession
    metadata_df = binned.models.select(*MODEL_KEYS, "prior", "edges")
    path = new_workspace(spark, "trees")
    for batch in binned.waves(lambda n_rows: learner.load(n_rows, binned.width)):
        splits = learner.grow(batch).join(F.broadcast(batch.names), "model")
        splits.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(path, "append")
    schema = f"owner string, fold int, {from_arrow_schema(SPLIT_SCHEMA).toDDL()}"
    return (
        read_if_present(spark, path, schema).drop("model").join(metadata_df, MODEL_KEYS)
    )


def _truncate_trees(boosted_df: DataFrame, n_trees: int) -> DataFrame:
    """Truncate a boosting part, stored as a single row, to its first ``n_trees`` rounds."""
    n_nodes = F.array_size(F.filter("key", lambda key: key < n_trees << TREE_SHIFT))
    lengths = {
        name: n_nodes * (2 if name in ("values", "sizes") else 1)
        for name in SPLIT_TYPES
    }
    sliced_columns = {
        name: F.slice(name, 1, length) for name, length in lengths.items()
    }
    return boosted_df.withColumns(sliced_columns | {"part": F.lit(0)})


def _score_rows(
    trees: DataFrame,
    learner: ForestLearner | BoostingPlan,
    df: DataFrame,
    keys: list[str],
    inputs: Sequence[str],
) -> DataFrame:
    """Return a ``score`` for each row, identified by ``keys``, and ``candidate`` of its model.

    Each task scores one tile of rows against one part of the ensemble, and Spark sums the partial
    scores. Candidates stay in wide format until then, so a row's keys are shuffled once per part.
    """
    parts = learner.parts
    id_columns = [*MODEL_KEYS, *keys]
    cogroup_keys = [*MODEL_KEYS, "part", "tile"]
    n_candidates = len({index for part in parts for index in part.members})
    score_columns = [f"_share_{index}" for index in range(n_candidates)]

    def score_tile(tile: pa.Table, part_trees: pa.Table) -> pa.Table:
        part = parts[part_trees["part"][0].as_py()]
        splits = Splits.for_scoring(part_trees)
        bins = to_bins(input_matrix(tile, inputs), part_trees["edges"][0])
        partial_scores = part.scores(splits, bins, part_trees["prior"][0].as_py())
        zeros = np.zeros(len(tile))
        columns = (partial_scores.get(index, zeros) for index in range(n_candidates))
        return pa.table(
            [*tile.select(id_columns).columns, *columns], [*id_columns, *score_columns]
        )

    n_tiles = F.ceil(F.count("*") / _TILE_ROWS).alias("n_tiles")
    tile_counts = Lookup.computed(df.groupBy(MODEL_KEYS).agg(n_tiles))
    tiles = tile_counts.join(df.select(*id_columns, *inputs), MODEL_KEYS).withColumns(
        {
            "tile": F.pmod(F.xxhash64(*keys), "n_tiles"),
            "part": explode_range(F.lit(len(parts))),
        }
    )
    routing_df = trees.select(*MODEL_KEYS, "part", "prior", "edges", *ROUTING_FIELDS)
    replicated_trees = tile_counts.join(routing_df, MODEL_KEYS).withColumn(
        "tile", explode_range(F.col("n_tiles"))
    )
    cogrouped = (
        tiles.drop("n_tiles")
        .groupBy(cogroup_keys)
        .cogroup(replicated_trees.drop("n_tiles").groupBy(cogroup_keys))
    )
    schema = ", ".join(
        [
            df.select(id_columns).schema.toDDL(),
            *(f"{name} double" for name in score_columns),
        ]
    )
    totals = F.array(*map(F.sum, score_columns)).alias("totals")
    totals_df = (
        cogrouped.applyInArrow(score_tile, schema).groupBy(id_columns).agg(totals)
    )
    scores = totals_df.select(
        *id_columns, F.posexplode("totals").alias("candidate", "score")
    )
    return scores.withColumn("score", round_for_comparison(F.col("score")))


def _has_both_classes(df: DataFrame) -> bool:
    n_rows, n_positive = class_counts(df)
    return 0 < n_positive < n_rows


def _row_key() -> Column:
    return F.xxhash64("symbol", "time").alias("row_key")


def _single_model_keys() -> dict[str, Column]:
    return {"owner": F.lit(""), "fold": F.lit(0)}
