"""Test the model jobs on stored bars against their persisted outputs and NumPy references."""

import json
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.models import search
from candlemill.models.candidates import (
    BOOSTED_GRID,
    BoostedTrees,
    Logistic,
    RandomForest,
    grid,
)
from candlemill.plans import fitting
from candlemill.queries import features_sql, models, streams
from candlemill.queries.standing import RESEARCH_PAIR
from candlemill.schemas import KLINE_LINES, MODEL_INPUTS
from tests import plain
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_synthetic_features,
    random_walk,
    run_sql,
    make_bar_rows,
    to_pandas,
)

SMALL_GRIDS = (
    grid(Logistic, c=(1e-6, 1.0), penalty=("l1",)),
    grid(RandomForest, max_depth=(1, None), n_estimators=(5, 20)),
    grid(BoostedTrees, max_depth=(2,), n_estimators=(1, 20)),
)


@pytest.fixture(scope="module")
def table(data_dir):
    return to_pandas(
        run_sql(features_sql.FEATURES_OF_BARS, data_dir), ["symbol", "split", "time"]
    )


@pytest.fixture(scope="module")
def folds(data_dir):
    return to_pandas(run_sql(features_sql.FOLDS, data_dir))


@pytest.fixture
def written(spark, monkeypatch, output):
    """Redirect model query output to a known directory and return a reader for its tables."""
    monkeypatch.setattr(models, "new_workspace", lambda *_: output)
    return lambda name: to_pandas(spark.read.parquet(f"{output}/{name}"))


def get_features_and_labels(table, symbol=RESEARCH_PAIR, split="train"):
    rows = table[(table["symbol"] == symbol) & (table["split"] == split)]
    return rows[list(MODEL_INPUTS)].to_numpy(), rows["label"].to_numpy()


def compute_metric_per_group(predictions, keys, metric, score_col="score"):
    return [
        metric(group["label"], group[score_col])
        for _, group in predictions.groupby(keys)
    ]


def test_baseline_fit_minimises_logistic_objective(spark, data_dir, table):
    terms, (x, y) = to_pandas(
        models.logistic_fit(spark, data_dir), ["input_no"]
    ), get_features_and_labels(table)
    assert terms["term"].tolist() == [*MODEL_INPUTS, "intercept"]
    assert set(terms["n_train"]) == {len(y)}
    objective = plain.logistic_objective(
        x, y, terms["coefficient"].to_numpy(), Logistic()
    )
    assert objective == pytest.approx(
        plain.minimise_logistic_objective(x, y, Logistic()), rel=1e-5
    )


def test_weaker_l1_penalty_selects_more_features(spark, data_dir, table):
    l1_path, (x, y) = to_pandas(
        models.logistic_l1_selection(spark, data_dir)
    ), get_features_and_labels(table)
    for c, terms in l1_path.groupby("c"):
        weights = terms.set_index("term")["coefficient"][
            [*MODEL_INPUTS, "intercept"]
        ].to_numpy()
        objective = plain.logistic_objective(x, y, weights, Logistic(c, "l1"))
        assert objective <= plain.minimise_logistic_objective(
            x, y, Logistic(c, "l1")
        ) * (1 + 1e-5)
    n_selected = l1_path.groupby("c_no")["selected"].sum()
    assert len(l1_path) == 64 and n_selected[0] < n_selected[3]


def test_baseline_reports_auc_per_symbol_and_fold(spark, data_dir, folds, written):
    result = to_pandas(models.baseline_every_pair(spark, data_dir))
    aucs = compute_metric_per_group(
        written("predictions"), ["symbol", "fold"], plain.area_under_curve
    )
    has_both_classes = folds["n_train_positive"].between(1, folds["n_train"] - 1)
    fold_sizes = folds[["symbol", "fold", "n_train", "n_valid"]]
    expected = fold_sizes.assign(auc=np.where(has_both_classes, aucs, np.nan))
    means = expected.groupby("symbol")["auc"].transform(
        lambda auc: auc.mean(skipna=False)
    )
    assert_same_rows(result, expected.assign(mean_auc=means))
    single_pair_df = models.baseline_cross_validation(spark, data_dir).drop(
        "n_valid_positive"
    )
    assert_same_rows(
        single_pair_df, result[result["symbol"] == RESEARCH_PAIR].drop(columns="symbol")
    )


@pytest.mark.parametrize(
    ("query", "size"),
    [
        (models.grid_logistic, 8),
        (models.grid_random_forest, 36),
        (models.grid_boosted_trees, 27),
    ],
)
def test_grid_search_scores_match_saved_predictions(
    spark, data_dir, folds, written, output, query, size
):
    result = to_pandas(query(spark, data_dir), ["candidate", "fold"])
    scores = compute_metric_per_group(
        written("predictions"), ["candidate", "fold"], plain.macro_f1
    )
    means = np.reshape(scores, (size, 5)).mean(axis=1)
    np.testing.assert_allclose(result["score"], scores)
    np.testing.assert_allclose(result["mean_score"], np.repeat(means, 5))
    assert (
        result.loc[result["is_best"], "candidate"].tolist()
        == [means.round(12).argmax()] * 5
    )
    pair_folds = folds[folds["symbol"] == RESEARCH_PAIR]
    assert result["n_train"].tolist() == pair_folds["n_train"].tolist() * size
    assert search.load_model(spark, output)


def test_model_comparison_reports_best_candidate_per_family(
    spark, data_dir, table, written, output
):
    result = to_pandas(models.model_comparison(spark, data_dir)).set_index("family")
    grid_sizes = {
        "baseline": 1,
        "boosted_trees": 27,
        "logistic": 8,
        "random_forest": 36,
    }
    assert result["n_candidates"].to_dict() == grid_sizes
    assert set(result["n_rows"]) == {len(get_features_and_labels(table)[1])}
    for family, row in result.iterrows():
        metric = plain.area_under_curve if family == "baseline" else plain.macro_f1
        scores = compute_metric_per_group(
            written(f"{family}/predictions"), ["candidate", "fold"], metric
        )
        scores = np.reshape(scores, (-1, 5))
        assert row["best_candidate"] == scores.mean(axis=1).round(12).argmax()
        np.testing.assert_allclose(row["fold_scores"], scores[row["best_candidate"]])
        assert row["mean_score"] == pytest.approx(row["fold_scores"].mean())
        assert family == "baseline" or search.load_model(spark, f"{output}/{family}")
    assert sorted(written("importances")["rank"]) == list(range(1, 16))


def test_research_pipeline_ranks_features_of_best_model(
    spark, data_dir, written, output
):
    result = to_pandas(models.klines_to_feature_ranking(spark, data_dir), ["rank"])
    _, labels = get_features_and_labels(
        to_pandas(run_sql(features_sql.FEATURES_OF_KLINES, data_dir))
    )
    scores = compute_metric_per_group(
        written("search/predictions"), ["candidate", "fold"], plain.macro_f1
    )
    best_candidate = np.reshape(scores, (27, 5)).mean(axis=1).round(12).argmax()
    assert (
        result[["n_rows", "best_candidate"]].values.tolist()
        == [[len(labels), best_candidate]] * 15
    )
    assert result["feature"].tolist() == [
        MODEL_INPUTS[index] for index in result["input_no"]
    ]
    assert result["importance"].is_monotonic_decreasing
    assert result["importance"].sum() == pytest.approx(1, abs=0.001)
    assert (
        search.load_model(spark, f"{output}/search").candidate
        == BOOSTED_GRID[best_candidate]
    )


def test_custom_study_cross_validates_watchlist_symbols_on_three_folds(
    spark, data_dir, written
):
    result = to_pandas(models.csv_files_to_custom_study(spark, data_dir))
    watchlist_sql = "SELECT ticker || base_currency AS symbol FROM watchlist"
    watchlist = to_pandas(run_sql(watchlist_sql, data_dir))
    standard_features = to_pandas(run_sql(features_sql.FEATURES_OF_FILES, data_dir))
    train = written("features").query("split == 'train'").sort_values("time")
    assert (
        set(train["symbol"]) <= set(watchlist["symbol"])
        and train["sma_50"].notna().all()
    )
    assert (
        len(train.merge(standard_features, on=["symbol", "split", "time", "label"]))
        == len(train)
        > 0
    )

    fold_sizes = [
        (
            symbol,
            fold,
            start,
            len(group) // 4,
            group["label"][start : start + len(group) // 4].sum(),
        )
        for symbol, group in train.groupby("symbol")
        for fold, start in enumerate(
            len(group) - np.arange(3, 0, -1) * (len(group) // 4)
        )
        if len(group) >= 4
    ]
    assert result["family"].nunique() == 3
    for family, group in result.groupby("family"):
        scores = compute_metric_per_group(
            written(f"{family}/predictions"), ["symbol", "fold"], plain.macro_f1
        )
        assert (
            list(group.drop(columns="family").iloc[:, :5].itertuples(index=False))
            == fold_sizes
        )
        np.testing.assert_allclose(group["score"], scores)
        np.testing.assert_allclose(
            group["mean_score"][::3], np.reshape(scores, (-1, 3)).mean(axis=1)
        )
    assert written("logistic/unconverged").empty


def test_selects_family_with_best_mean_score_per_symbol(
    spark, data_dir, folds, written
):
    result = to_pandas(models.family_choice_every_pair(spark, data_dir))
    families = ["logistic", "random_forest", "boosted_trees"]
    for family in families:
        scores = compute_metric_per_group(
            written(f"{family}/predictions"), ["symbol", "fold"], plain.macro_f1
        )
        reported = result.loc[result["family"] == family, "fold_scores"]
        np.testing.assert_allclose(np.concatenate(reported.tolist()), scores)
    means = result.pivot(index="symbol", columns="family", values="mean_score")[
        families
    ]
    assert means.index.tolist() == folds["symbol"].unique().tolist()
    best_families = means.round(12).idxmax(axis=1)
    assert result.loc[result["is_best"], "family"].tolist() == best_families.tolist()


@pytest.mark.parametrize("query", [models.random_forest_fit, models.boosted_trees_fit])
def test_ensemble_beats_base_rate_on_training_data(spark, data_dir, table, query):
    result = to_pandas(query(spark, data_dir))
    keys = ["split", "time", "label"]
    assert_same_rows(result[keys], table.loc[table["symbol"] == RESEARCH_PAIR, keys])
    assert (result["prediction"] == (result["probability"] > 0.5)).all()
    train = result[result["split"] == "train"]
    loss = partial(plain.log_loss, train["label"])
    assert loss(train["probability"]) < loss(train["label"].mean())


def test_feature_importances_are_ranked_and_sum_to_one(spark, data_dir):
    result = to_pandas(models.feature_importance(spark, data_dir), ["family", "rank"])
    assert result["rank"].tolist() == [*range(1, 16)] * 2
    assert result["feature"].tolist() == [
        MODEL_INPUTS[index] for index in result["input_no"]
    ]
    for _, importances in result.groupby("family")["importance"]:
        assert (
            importances.is_monotonic_decreasing
            and importances.sum() == pytest.approx(1, abs=0.001)
        )


def test_pooled_model_metrics_match_saved_predictions(spark, data_dir, table, written):
    result = to_pandas(models.pooled_direction_model(spark, data_dir))
    predictions = written("predictions")
    assert (
        result["n_rows"].tolist() == table.groupby(["symbol", "split"]).size().tolist()
    )
    metrics = plain.area_under_curve, plain.macro_f1, plain.log_loss
    for name, metric in zip(["auc", "macro_f1", "log_loss"], metrics):
        expected = compute_metric_per_group(
            predictions, ["symbol", "split"], metric, "probability"
        )
        np.testing.assert_allclose(result[name], expected)


def test_holdout_scores_match_saved_coefficients(spark, data_dir, table, written):
    result = to_pandas(models.holdout_scoring(spark, data_dir))
    saved_models = (
        written("model/coefficients").query("has_both_classes").set_index("symbol")
    )
    assert len(result) == (table["split"] == "test").sum()
    for symbol, group in result.groupby("symbol"):
        expected, (x, y) = np.nan, get_features_and_labels(table, symbol)
        if symbol in saved_models.index:
            coefficients, intercept = saved_models.loc[
                symbol, ["coefficients", "intercept"]
            ]
            expected = plain.sigmoid(
                get_features_and_labels(table, symbol, "test")[0] @ coefficients
                + intercept
            )
            objective = plain.logistic_objective(
                x, y, [*coefficients, intercept], Logistic()
            )
            assert objective <= plain.minimise_logistic_objective(x, y, Logistic()) * (
                1 + 1e-5
            )
        np.testing.assert_allclose(group["probability"], expected, atol=1e-9)
        assert set(group["n_train"]) == {len(y)}

    stream_scores = to_pandas(streams.stream_direction_scores(spark, data_dir))
    joined = result.dropna().merge(stream_scores, "left", ["symbol", "time"])
    np.testing.assert_allclose(
        joined["probability_x"], joined["probability_y"], atol=1e-6
    )
    post_warmup = to_pandas(run_sql(features_sql.SCALED_INDICATORS, data_dir)).dropna()
    scorable = post_warmup[
        (post_warmup["split"] == "test")
        & post_warmup["symbol"].isin(saved_models.index)
    ]
    assert_same_rows(stream_scores[["symbol", "time"]], scorable[["symbol", "time"]])


def test_backtest_of_perfect_model_captures_all_positive_returns(spark, output):
    closes = np.tile([100, 102], 60) * (1 + random_walk(120) / 1e4)
    bars = make_dataframe(
        spark, make_bar_rows(closes) + make_bar_rows(closes[:41], split="test")
    )
    (result,) = fitting.backtest_holdouts(bars, output, commission=0.002).collect()
    positive_returns = np.diff(np.log(closes[:41]))[20::2]
    assert (result.n_bars, result.n_long, result.n_trades) == (41, 10, 20)
    assert result.net_return == pytest.approx(positive_returns.sum() - 20 * 0.002)
    assert result.market_return == pytest.approx(np.log(closes[40] / closes[0]))


def test_single_class_training_data_produces_no_model(spark, output):
    df = make_synthetic_features(spark, 40).withColumn("label", F.lit(1))
    assert fitting.fit_logistic(df, output).terms().isEmpty()
    assert fitting.fit_and_score(df, RandomForest(), output).isEmpty()
    assert fitting.rank_inputs(df, [BoostedTrees()]).isEmpty()
    assert search.load_model(spark, output) is None
