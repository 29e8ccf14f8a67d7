"""Test physical query plans and task distribution when data is skewed towards one series."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from candlemill.operators import lookups
from candlemill.operators.indicators import technical_indicators
from candlemill.operators.selection import filter_symbols, training
from candlemill.operators.series import Series, with_row_position
from candlemill.queries import (
    bars,
    features,
    features_sql,
    indicators,
    ingest,
    ingest_sql,
    metrics,
    signals,
    streams,
)
from candlemill.queries.standing import read_clean_bars
from candlemill.session import setting
from candlemill.sources.folders import new_workspace, get_shared_dir
from tests.support import (
    assert_same_rows,
    make_dataframe,
    random_walk,
    run_sql,
    make_bar_rows,
)


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "query",
    [
        ingest.kline_latest_bars,
        bars.trades_to_bars,
        bars.series_quality_report,
        indicators.technical_indicators,
        indicators.volatility_by_frequency,
        indicators.multi_frequency_features,
        metrics.cv_summary,
        signals.strategy_selection,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_single_scan_and_no_python_or_unscalable_operators(
    spark, data_dir, final_plan, query
):
    plan = final_plan(query(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_json_payload_is_parsed_once(spark, data_dir, final_plan):
    assert final_plan(ingest.kline_latest_bars(spark, data_dir)).count("from_json") == 1


def test_indicators_share_one_shuffle_of_bars(spark, data_dir, final_plan):
    plan = final_plan(indicators.technical_indicators(spark, data_dir))
    # The second exchange on the block key shuffles only the padding rows.
    assert len(re.findall(r"- Exchange hashpartitioning\(_block", plan)) == 2
    assert "ReusedExchange" in plan


def test_roc_auc_uses_three_shuffles_plus_one_to_merge_sums(
    spark, data_dir, final_plan
):
    plan = final_plan(metrics.roc_auc(spark, data_dir))
    assert re.findall(r"- Exchange (\w+)", plan) == ["hashpartitioning"] * 4


def test_indicator_codegen_stays_below_jit_method_size_limit(spark, data_dir, capsys):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        indicators.technical_indicators(spark, data_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000


def test_symbol_split_and_date_filters_are_pushed_down(spark, data_dir, capsys):
    training(filter_symbols(read_clean_bars(spark, data_dir), ["AB"])).explain(
        "formatted"
    )
    bars.bars_range_extract(spark, data_dir).explain("formatted")
    pushed_filters = " ".join(re.findall("PushedFilters.*", capsys.readouterr().out))
    for expected in (
        "EqualTo(symbol,AB)",
        "EqualTo(split,train)",
        "GreaterThanOrEqual(time",
    ):
        assert expected in pushed_filters


def test_single_long_series_is_distributed_across_partitions(spark):
    df = make_dataframe(spark, make_bar_rows(random_walk(20_000)))
    series_spec = Series(block_minutes=200)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        for result in (
            technical_indicators()(df, series_spec),
            with_row_position(df, series_spec),
        ):
            partition_ids = result.withColumn(
                "task", F.spark_partition_id()
            ).toPandas()["task"]
            assert partition_ids.value_counts(normalize=True).max() < 0.25


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (features.klines_to_features, features_sql.FEATURES_OF_KLINES),
        (streams.stream_kline_ingest, ingest_sql.WATCHLIST_BARS),
    ],
    ids=["batch", "stream"],
)
def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, data_root, monkeypatch, query, sql
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", -1)
    small_data_dir = str(data_root / "sf0.001")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert_same_rows(
            query(spark, small_data_dir), run_sql(sql, small_data_dir), atol=1e-7
        )


def test_workspace_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_workspace(spark, "test")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
