"""Tests for classifier search with custom estimators, input features and scorers."""

import numpy as np
import pytest
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, NaiveBayes
from pyspark.ml.feature import SQLTransformer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import functions as F

from candlemill.models import search
from candlemill.models.classifiers import Classifier
from candlemill.operators import metrics
from candlemill.operators.features import feature_matrix, feature_vectors, vector_names
from candlemill.plans import classifier_search
from candlemill.plans.classifier_search import search_classifiers
from candlemill.queries import features_sql, models
from candlemill.queries.standing import RESEARCH_PAIR
from candlemill.schemas import OHLCV_COLUMNS, FEATURES, MODEL_INPUTS
from tests import plain
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_synthetic_features,
    run_sql,
    to_pandas,
)

MATTHEWS = metrics.matthews_correlation


class MajorityClassifier(Estimator):
    """Custom estimator that predicts the majority class, without probabilities or margins."""

    def _fit(self, dataset):
        majority_label = dataset.agg(F.mode("label", deterministic=True)).first()[0]
        return SQLTransformer(
            statement=f"SELECT *, {majority_label} AS prediction FROM __THIS__"
        )


@pytest.fixture(scope="module")
def rows(spark):
    return make_synthetic_features(spark, 300)


@pytest.fixture
def bayes(spark):
    return Classifier("bayes", NaiveBayes(modelType="gaussian"))


def read_predictions(spark, output_dir):
    return to_pandas(
        spark.read.parquet(f"{output_dir}/predictions"), ["candidate", "fold", "time"]
    )


def test_feature_vectors_match_feature_matrix_values_and_names(rows):
    vectors_df = feature_vectors(rows)
    assert vector_names(vectors_df) == list(MODEL_INPUTS)
    arrays_df = vectors_df.withColumn("features", vector_to_array("features"))
    assert_same_rows(arrays_df, feature_matrix(rows).drop("pos"), rtol=0)
    extended_df = rows.selectExpr(
        "*", "close > open as is_up", "forward_return as raw_forward_return"
    )
    assert vector_names(feature_vectors(extended_df, OHLCV_COLUMNS)) == [
        *FEATURES,
        "is_up",
    ]


@pytest.mark.parametrize("exclude", [["clsoe"], MODEL_INPUTS], ids=["unknown", "all"])
def test_rejects_invalid_exclusions(rows, exclude):
    with pytest.raises(ValueError, match="unknown columns|no inputs"):
        feature_vectors(rows, exclude)


def test_classifier_search_query_matches_reference_fits(
    spark, data_dir, output, monkeypatch
):
    fit_candidates = classifier_search.fit_candidates
    models_by_train_size = {}

    def fit_and_record(train_df, classifiers):
        return models_by_train_size.setdefault(
            train_df.count(), fit_candidates(train_df, classifiers)
        )

    monkeypatch.setattr(classifier_search, "fit_candidates", fit_and_record)
    monkeypatch.setattr(models, "new_workspace", lambda *_: output)
    result = to_pandas(
        models.custom_classifier_search(spark, data_dir), ["candidate", "fold"]
    )
    table = to_pandas(run_sql(features_sql.FEATURES_OF_BARS, data_dir), ["time"])
    table = table[(table["symbol"] == RESEARCH_PAIR) & (table["split"] == "train")]
    x = table[list(FEATURES)].to_numpy()
    y = table["label"].to_numpy()

    predictions_by_trial = read_predictions(spark, output).groupby(
        ["candidate", "fold"]
    )
    for trial, (_, predictions) in zip(
        result.itertuples(), predictions_by_trial, strict=True
    ):
        train = slice(trial.n_train)
        valid = slice(trial.n_train, trial.n_train + trial.n_valid)
        if trial.candidate == 0:
            y_pred = plain.fit_predict_gaussian_nb(x[train], y[train], x[valid])
        else:
            svm = models_by_train_size[trial.n_train][trial.candidate]
            reg_param = 10.0 ** (trial.candidate - 3)
            weights = np.append(svm.coefficients.toArray(), svm.intercept)
            objective = plain.hinge_objective(x[train], y[train], weights, reg_param)
            assert objective < 1.005 * plain.minimise_hinge_objective(
                x[train], y[train], reg_param
            )
            y_pred = (x[valid] @ weights[:-1] + weights[-1] > 0).astype(int)
        assert predictions["prediction"].tolist() == y_pred.tolist() and list(
            trial.inputs
        ) == list(FEATURES)
        confusion_counts = np.bincount(2 * y_pred + y[valid], minlength=4).tolist()
        assert [trial.tn, trial.fn, trial.fp, trial.tp] == confusion_counts
        correlation = (
            np.corrcoef(y_pred, y[valid])[0, 1] if y_pred.std() * y[valid].std() else 0
        )
        assert trial.score == pytest.approx(correlation, abs=1e-12)

    mean_scores = result.groupby("candidate")["score"].mean()
    np.testing.assert_allclose(
        result["mean_score"], np.repeat(mean_scores, 5), atol=1e-11
    )
    assert (
        result.loc[result["is_best"], "candidate"].tolist()
        == [mean_scores.round(12).idxmax()] * 5
    )
    assert result["classifier"].tolist() == ["naive_bayes"] * 5 + ["linear_svm"] * 15
    assert (
        search.load_model(spark, output).inputs == list(FEATURES)
        and len(models_by_train_size[len(y)]) == 1
    )


def test_search_with_custom_estimators_and_scorer_saves_best_model(spark, rows, output):
    tree = DecisionTreeClassifier(featuresCol="chosen", maxDepth=2)
    slicer = VectorSlicer(inputCol="features", outputCol="chosen")
    param_grid = (
        ParamGridBuilder().addGrid(slicer.names, [["obv"], ["log_return"]]).build()
    )
    classifiers = [
        Classifier("majority", MajorityClassifier()),
        Classifier("tree", Pipeline(stages=[slicer, tree]), param_grid),
    ]
    scorer = metrics.make_scorer(metrics.roc_auc, "auc")
    result_df = search_classifiers(rows, "AB", classifiers, scorer, output, n_folds=2)
    result = to_pandas(result_df, ["candidate", "fold"])
    predictions = read_predictions(spark, output)

    trials = predictions.groupby(["candidate", "fold"])
    expected_aucs = [
        plain.area_under_curve(group["label"], group["score"]) for _, group in trials
    ]
    np.testing.assert_allclose(result["score"], expected_aucs)
    assert result["is_best"].tolist() == [False] * 4 + [True] * 2
    scored = to_pandas(
        search.load_model(spark, output).score(
            make_synthetic_features(spark, 200, seed=9)
        )
    )
    assert plain.area_under_curve(scored["label"], scored["probability"]) > 0.8


def test_future_rows_holdouts_and_other_symbols_do_not_leak_into_fold(
    spark, rows, bayes, tmp_path
):
    is_future = F.col("time") >= timestamp_at(200)
    modified_df = rows.withColumns(
        {
            "label": F.when(
                F.col("time") >= timestamp_at(100), 1 - F.col("label")
            ).otherwise(F.col("label")),
            "obv": F.when(is_future, 1e6).otherwise(F.col("obv")),
        }
    )
    unrelated_df = make_synthetic_features(spark, 50, "OTHER").union(
        make_synthetic_features(spark, 50, split="test")
    )

    def predict_first_fold(features_df, run_name):
        classifiers = [bayes, Classifier("svm", LinearSVC(maxIter=3))]
        output_dir = str(tmp_path / run_name)
        search_classifiers(
            features_df,
            "AB",
            classifiers,
            MATTHEWS,
            output_dir,
            OHLCV_COLUMNS,
            n_folds=2,
        )
        return (
            read_predictions(spark, output_dir).query("fold == 0").drop(columns="label")
        )

    after = predict_first_fold(modified_df.union(unrelated_df).repartition(5), "after")
    assert len(after) == 200
    assert_same_rows(after, predict_first_fold(rows, "before"), rtol=0)


def test_single_class_is_predicted_and_undefined_scores_select_no_model(
    spark, rows, bayes, output
):
    all_positive_df = rows.withColumn("label", F.lit(1))
    result = to_pandas(
        search_classifiers(all_positive_df, "AB", [bayes], MATTHEWS, output, n_folds=2)
    )
    assert result[["tp", "score", "is_best"]].values.tolist() == [[100, 0.0, True]] * 2
    assert (
        search.load_model(spark, output).score(rows).where("prediction = 1").count()
        == 300
    )

    auc_scorer = metrics.make_scorer(metrics.roc_auc, "auc")
    result = to_pandas(
        search_classifiers(
            all_positive_df, "AB", [bayes], auc_scorer, output, n_folds=2
        )
    )
    assert result["mean_score"].isna().all() and not result["is_best"].any()
    assert search.load_model(spark, output) is None
