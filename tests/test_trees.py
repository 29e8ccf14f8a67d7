"""Test forests and boosted trees against recursive reference trees and across partitionings."""

import pickle
import tracemalloc
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from candlemill.models import boosting, forests
from candlemill.models.binning import BinnedRows
from candlemill.models.candidates import BoostedTrees, RandomForest, grid
from candlemill.models.splits import SPLIT_SCHEMA, TREE_SHIFT
from candlemill.models.tree_table import TreeFolds, TreeTable
from candlemill.operators.folds import time_series_split
from candlemill.operators.quantiles import exact_quantiles
from candlemill.schemas import MODEL_INPUTS
from candlemill.session import cached
from candlemill.sources.folders import get_shared_dir
from tests import plain
from tests.support import (
    assert_same_rows,
    read_part_files,
    make_dataframe,
    make_synthetic_features,
    to_pandas,
)

FOREST_GRID = grid(
    RandomForest, max_depth=(2, None), min_samples_leaf=(1, 5), n_estimators=(2, 3)
)
BOOSTED_GRID = grid(
    BoostedTrees, learning_rate=(0.1, 0.5), max_depth=(1, 4), n_estimators=(1, 4)
)
SEED = 7


@pytest.fixture(scope="module")
def rows(spark):
    return make_synthetic_features(spark, 600)


@pytest.fixture(scope="module")
def pairs(spark, rows):
    """Two folds each for a long pair, a short pair, and a pair with only positive labels."""
    all_positive_df = rows.withColumns({"symbol": F.lit("UP"), "label": F.lit(1)})
    short_df = make_synthetic_features(spark, 90, "SHORT")
    return time_series_split(
        rows.union(short_df).union(all_positive_df), 2
    ).checkpoint()


@pytest.fixture(scope="module")
def logs(pairs):
    folds = TreeFolds(pairs, 2, SEED, shard_rows=1_000)
    return {
        candidates: to_pandas(folds.cross_predict(candidates), ["sample_id"])
        for candidates in (FOREST_GRID, BOOSTED_GRID)
    }


@pytest.fixture
def collected_bytes(monkeypatch):
    """Record the pickled size of every RDD.collect result during the test."""
    original_collect, sizes = RDD.collect, []

    def collect_and_record_size(rdd):
        result = original_collect(rdd)
        sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return sizes


def iter_folds(pairs, predictions):
    """Yield rows, bins, training mask and scores by candidate for each fold of the two-class pairs."""
    keyed_pdf = to_pandas(
        pairs.withColumn("row_key", F.xxhash64("symbol", "time")), ["time"]
    )
    for (symbol, fold), fold_predictions in predictions.query("symbol != 'UP'").groupby(
        ["symbol", "fold"]
    ):
        fold_pdf = keyed_pdf[
            (keyed_pdf["symbol"] == symbol) & (keyed_pdf["segment"] <= fold + 1)
        ]
        x = fold_pdf[list(MODEL_INPUTS)].to_numpy()
        is_train = (fold_pdf["segment"] <= fold).to_numpy()
        scores = {
            candidate_index: group["score"].to_numpy()
            for candidate_index, group in fold_predictions.groupby("candidate")
        }
        yield fold_pdf, plain.quantile_bins(x[is_train], x), is_train, scores


def test_cuts_are_exact_quantiles_of_all_rows_under_any_partitioning(spark):
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.normal(size=30_000),
        "narrow": 30_000 + rng.integers(400, size=12_000) / 64,
        "extreme": [0.0, -0.0, 1e-45, -1e-45, 3e38, -np.inf, np.inf, np.nan] * 9,
        "constant": [2.5] * 100,
        "two": [4, -1],
        "one": [7],
    }
    records = [
        (name, float(value))
        for name, values in groups.items()
        for value in np.float32(values)
    ]
    values_df = make_dataframe(spark, records, "name string, value float")
    for df in (values_df, values_df.repartition(7)):
        cuts = to_pandas(exact_quantiles(df, ["name"], 64), ["name", "cut"]).groupby(
            "name"
        )
        for name, values in groups.items():
            expected = np.sort(np.float32(values))[
                (len(values) - 1) * np.arange(1, 64) // 64
            ]
            np.testing.assert_array_equal(cuts.get_group(name)["value"], expected, name)


def test_boosted_scores_match_reference_implementation(pairs, logs):
    for fold_pdf, bins, is_train, scores in iter_folds(pairs, logs[BOOSTED_GRID]):
        y = fold_pdf["label"].to_numpy()
        for candidate_index, candidate in enumerate(BOOSTED_GRID):
            staged_probs = plain.boosted_probabilities(bins, y, is_train, candidate)
            np.testing.assert_allclose(
                scores[candidate_index], staged_probs[-1][~is_train], atol=1e-9
            )
            losses = [plain.log_loss(y[is_train], p[is_train]) for p in staged_probs]
            assert (
                np.diff([plain.log_loss(y[is_train], y[is_train].mean()), *losses]) < 0
            ).all()


def test_forest_scores_match_reference_on_same_bootstrap_samples(pairs, logs):
    (part,) = forests.ForestLearner(FOREST_GRID[:1], SEED).parts

    def predict_reference_tree(fold_pdf, bins, is_train, forest, tree_index):
        weight = part.draws(tree_index, fold_pdf["row_key"].to_numpy()) * is_train
        row_stats = np.column_stack(
            [weight * fold_pdf["label"], weight, weight > 0]
        ).astype(float)

        def get_node_features(node_id):
            return part.tried(np.array([tree_index << TREE_SHIFT | node_id]), 15)[0]

        return plain.fit_predict_tree(
            bins, row_stats, forest.depth, 0, forest.min_samples_leaf, get_node_features
        )

    for *fold_data, is_train, scores in iter_folds(pairs, logs[FOREST_GRID]):
        for candidate_index, forest in enumerate(FOREST_GRID):
            tree_scores = [
                predict_reference_tree(*fold_data, is_train, forest, n)
                for n in range(forest.n_estimators)
            ]
            np.testing.assert_allclose(
                scores[candidate_index],
                np.mean(tree_scores, axis=0)[~is_train],
                atol=1e-9,
            )


@pytest.mark.parametrize("depth", [1, 3, 7, 9])
def test_reach_finds_same_leaves_as_level_by_level_traversal(depth):
    rng, n_rows = np.random.default_rng(0), 20_000
    bins = rng.integers(64, size=(15, n_rows), dtype=np.int8)
    ones = np.ones(n_rows, np.int8)
    (part,) = forests.ForestLearner([RandomForest(depth, 1, 3)], SEED).parts
    root_keys = np.arange(n_rows) % 3 << TREE_SHIFT | 1
    trees = part.finish(root_keys, bins, np.array([bins.sum(axis=0) > 472, ones, ones]))
    for (tree, leaves), (expected_tree, levels) in zip(
        trees.reach(bins), trees.descend(bins), strict=True
    ):
        assert tree == expected_tree and (leaves == levels[-1]).all()


def test_sampling_uses_poisson_bootstrap_and_three_features_per_node():
    (part,) = forests.ForestLearner(FOREST_GRID[:1], SEED).parts
    weights = np.array(
        [part.draws(tree_index, np.arange(100_000)) for tree_index in (0, 1)]
    )
    np.testing.assert_allclose(
        [weights.mean(), (weights == 0).mean()], [1, np.exp(-1)], atol=0.01
    )
    np.testing.assert_allclose(np.cov(weights), np.eye(2), atol=0.02)
    sampled_features = part.tried(np.arange(1, 30_001), 15)
    assert (
        sampled_features.shape[1] == 3
        and (np.diff(np.sort(sampled_features)) > 0).all()
    )
    np.testing.assert_allclose(np.bincount(sampled_features.ravel()), 6_000, rtol=0.05)


@pytest.mark.parametrize(
    "candidates", [FOREST_GRID, BOOSTED_GRID], ids=["forests", "boosted"]
)
def test_predictions_are_independent_of_partitioning_and_batching(
    pairs, logs, monkeypatch, candidates
):
    # These limits force two batches of models and two-stage histogram aggregation,
    # and make even deep nodes count as large.
    monkeypatch.setattr(boosting, "CELLS_PER_PASS", 35 * 15 * 64)
    monkeypatch.setattr(forests, "LOT_ROWS", 40)
    for module in (boosting, forests):
        monkeypatch.setattr(module, "FAN_IN", 4)
    predictions = TreeFolds(pairs.repartition(5), 2, SEED, shard_rows=70).cross_predict(
        candidates
    )
    assert_same_rows(predictions, logs[candidates], rtol=0)
    row_counts = logs[candidates].query("candidate == 0")["symbol"].value_counts()
    assert row_counts.to_dict() == {"AB": 400, "UP": 400, "SHORT": 60}
    assert (logs[candidates].query("symbol == 'UP'")["score"] == 1).all()


def test_boosting_recovers_from_cache_eviction_and_checkpoints_only_margins(
    spark, rows, monkeypatch
):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    original_split = boosting._Frontier.split
    file_snapshots = []
    block_manager_master = spark.sparkContext._jsc.sc().env().blockManager().master()

    def split_with_cache_eviction(frontier, *args):
        file_snapshots.append(set(read_part_files(shared_dir)))
        if len(file_snapshots) == 8:
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                block_manager_master.removeRdd(rdd_id, True)
        original_split(frontier, *args)

    # Each pass fits only two nodes, so the widest level needs a second pass.
    monkeypatch.setattr(boosting, "CELLS_PER_PASS", 2 * 15 * 64)
    monkeypatch.setattr(boosting, "_PASSES_PER_REFRESH", 2)
    monkeypatch.setattr(boosting, "_REFRESHES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting._Frontier, "split", split_with_cache_eviction)
    candidate = BoostedTrees(0.3, 4, 3)
    scored_pdf = to_pandas(TreeTable.fit(rows, candidate).score(rows), ["time"])

    x = scored_pdf[list(MODEL_INPUTS)].to_numpy()
    y = scored_pdf["label"].to_numpy()
    expected = plain.boosted_probabilities(
        plain.quantile_bins(x, x), y, y >= 0, candidate
    )[-1]
    np.testing.assert_allclose(scored_pdf["probability"], expected, atol=1e-9)
    written_files = set().union(*file_snapshots) - file_snapshots[0]
    assert (
        len(file_snapshots) > 12
        and written_files
        and not any(path.exists() for path in written_files)
    )
    assert all(path.parent.name.startswith("rdd-") for path in written_files)


def test_boosting_collects_splits_but_not_histograms(rows, collected_bytes):
    TreeTable.fit(rows, BoostedTrees(0.3, 3, 2), shard_rows=100)
    assert len(collected_bytes) >= 6 and max(collected_bytes) < 1_500


def test_histograms_are_delta_encoded_and_sum_exactly():
    first = np.array([70_000, 70_001, 70_003], np.int32), np.array(
        [[1, -2, 3], [4, 5, 6]], np.int8
    )
    second = np.array([70_001], np.int32), np.array([[2**40], [125]])
    encoded = [boosting._delta_encode(histogram) for histogram in (first, second)]
    cells, sums = boosting._sum_encoded_histograms(encoded)
    assert (
        encoded[0][0].tolist() == [70_000, 1, 2] and cells.tolist() == first[0].tolist()
    )
    assert sums.tolist() == [[1, 2**40 - 2, 3], [4, 130, 6]]


def test_multi_pair_boosting_collect_size_is_independent_of_shard_count(
    pairs, collected_bytes
):
    def measure_collected_bytes(shard_rows):
        collected_bytes.clear()
        TreeFolds(pairs, 2, SEED, shard_rows=shard_rows).cross_predict(
            [BoostedTrees(0.1, 2, 1)]
        )
        return sum(collected_bytes)

    assert 0 < measure_collected_bytes(20) == measure_collected_bytes(1_000) < 4_000


def test_forest_training_does_not_collect_splits(pairs, logs):
    folds = TreeFolds(pairs, 2, SEED, shard_rows=1_000)
    dataframe_cls = type(pairs)
    with patch.object(
        dataframe_cls,
        "_collect_as_arrow",
        side_effect=AssertionError("splits collected"),
    ):
        predictions = folds.cross_predict(FOREST_GRID)
    assert_same_rows(predictions, logs[FOREST_GRID], rtol=0)


def test_top_levels_join_shards_without_broadcast_or_shard_shuffle(pairs, capsys):
    learner = forests.ForestLearner([RandomForest(2, 1, 2)], SEED)
    (model_batch,) = (
        TreeFolds(pairs, 2, SEED, shard_rows=100)._shards().waves(lambda n_rows: 0)
    )
    top_levels = forests._TopLevels(
        learner.parts, model_batch.width, forests.LOT_ROWS, SPLIT_SCHEMA.empty_table()
    )
    with cached(model_batch.shards):
        root_splits_df = (
            forests._grow_next_level(model_batch, top_levels, None)
            .drop("goes_on")
            .checkpoint()
        )
        histograms_df = forests._map_shards(
            forests._TopLevels.tally, model_batch, top_levels, root_splits_df
        )
        assert histograms_df.collect()
        histograms_df.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin [task" in plan and "hashpartitioning(task" not in plan


def test_shards_are_reused_across_model_families_and_refits(rows):
    folds = TreeFolds(time_series_split(rows, 2).checkpoint(), 2, SEED, refits=True)
    boosted_candidates = grid(BoostedTrees, max_depth=(1, 2), n_estimators=(2, 3))
    with patch.object(BinnedRows, "of", wraps=BinnedRows.of) as binning_spy:
        folds.cross_predict(boosted_candidates)
        folds.cross_predict(FOREST_GRID[:2])
        refitted = {
            candidate: folds.refit(candidate)
            for candidate in (boosted_candidates[2], FOREST_GRID[1])
        }
    assert binning_spy.call_count == 1
    for candidate, model in refitted.items():
        standalone_model = TreeTable.fit(rows, candidate, SEED)
        assert_same_rows(model.score(rows), standalone_model.score(rows), rtol=0)
        assert model.importances() == pytest.approx(standalone_model.importances())


def make_random_shard(n_rows):
    rng = np.random.default_rng(0)
    bins = rng.integers(64, size=(15, n_rows), dtype=np.int8)
    serialized_rows = pickle.dumps(
        (bins, rng.integers(2, size=n_rows, dtype=np.int8), np.arange(n_rows))
    )
    return pa.record_batch({"model": [0], "shard": [0], "rows": [serialized_rows]})


def make_empty_top_levels(forest):
    parts = forests.ForestLearner([forest], SEED).parts
    return forests._TopLevels(parts, 15, forests.LOT_ROWS, SPLIT_SCHEMA.empty_table())


def test_building_histograms_for_full_shard_has_low_peak_memory():
    top_levels = make_empty_top_levels(RandomForest(n_estimators=25))
    shard = make_random_shard(65_536)
    tracemalloc.start()
    try:
        (histograms,) = top_levels.tally([shard])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(top_levels.choose(pa.table(histograms))["key"][0]) == 25 and peak < 20e6


def test_small_node_rows_serialize_to_less_than_one_byte_per_feature():
    top_levels = make_empty_top_levels(RandomForest(None, 1, 4))
    shard = make_random_shard(10_000)
    for _ in range(forests.SUMMED_LEVELS):
        level_splits = top_levels.choose(
            pa.Table.from_batches(top_levels.tally([shard]))
        )
        top_levels.splits = pa.concat_tables([top_levels.splits, level_splits])
    shuffle_payloads = pa.Table.from_batches(top_levels.deal([shard]))
    assert (
        0
        < shuffle_payloads["packet"].nbytes
        < 15 * sum(level_splits["sizes"][0].as_py())
    )
