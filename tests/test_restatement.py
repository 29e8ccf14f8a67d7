"""Test feature table restatement: selective recomputation, idempotency and restart recovery."""

from datetime import date
from unittest.mock import patch

import pytest

from candlemill.operators.features import feature_table
from candlemill.plans import restatement
from candlemill.plans.restatement import RestatedFeatures
from candlemill.schemas import BAR_COLUMNS, KLINE_LINES
from candlemill.session import setting
from candlemill.sources import tables
from tests.support import (
    assert_same_rows,
    read_part_files,
    make_dataframe,
    make_kline_rows,
    random_walk,
    make_bar_rows,
    stopping,
    to_pandas,
    utc,
)

HOLDOUT_START = utc(2024, 10, 1)


@pytest.fixture
def table(spark, output):
    bars = [
        bar
        for seed, symbol in enumerate(["AB", "CD", "EF"])
        for split, start in (("train", utc(2024, 1, 1)), ("test", HOLDOUT_START))
        for bar in make_bar_rows(random_walk(40, seed), symbol, split, start=start)
    ]
    table = RestatedFeatures(spark, output, date(2024, 9, 1))
    table.start(make_dataframe(spark, bars))
    return table


@pytest.fixture
def corrections(spark):
    """Return one updated AB training bar, plus a zero close and two late bars for CD's holdout."""
    rows = make_kline_rows([150.0], "AB", minutes=[30])
    rows += make_kline_rows(
        [0.0, 90.0, 91.0], "CD", HOLDOUT_START, 10, minutes=[20, 40, 41]
    )
    return make_dataframe(spark, rows, KLINE_LINES)


def test_restatement_recomputes_only_affected_series_and_is_idempotent(
    table, corrections, output
):
    files_before = read_part_files(f"{output}/features")
    table.deliver(1, corrections)
    files_after = read_part_files(f"{output}/features")
    assert files_before.items() < files_after.items()
    updated_partitions = {
        "/".join(path.parts[-3:-1]) for path in files_after.keys() - files_before.keys()
    }
    assert updated_partitions == {
        "symbol=AB/split=train",
        "symbol=AB/split=test",
        "symbol=CD/split=test",
    }

    table.deliver(1, corrections)
    table.deliver(2, corrections)
    assert table.revision == 2 and read_part_files(f"{output}/features") == files_after
    recomputed_df = feature_table(table.bars.read().select(*BAR_COLUMNS))
    assert_same_rows(table.read().drop("revision"), recomputed_df, atol=1e-12)

    changes = to_pandas(table.changes(), ["time"]).groupby(["symbol", "split"])
    assert changes["revision"].unique().map(list).tolist() == [
        [1],
        [1],
        [1],
        [0],
        [0],
        [0],
    ]
    outcomes = changes["outcome"].agg(set)
    assert (
        "relabelled" in outcomes["AB", "train"]
        and {"added", "removed"} < outcomes["CD", "test"]
    )
    assert outcomes["CD", "train"] == outcomes["EF", "test"] == {"retained"}
    with pytest.raises(ValueError, match="can't follow"):
        table.deliver(4, corrections)


def test_multi_year_series_writes_few_files_and_shuffles_only_bars(spark, output):
    bars = [
        bar
        for year in range(2005, 2024)
        for bar in make_bar_rows(
            random_walk(5, year), "AB", "train", start=utc(year, 6, 1)
        )
    ]
    table = RestatedFeatures(spark, output, date(2024, 9, 1))
    with patch.object(
        tables, "in_file_order", wraps=tables.in_file_order
    ) as shuffle_spy:
        table.start(make_dataframe(spark, bars))
    assert [call.args[1] for call in shuffle_spy.call_args_list] == [["period"]]
    assert (
        sum(path.suffix == ".parquet" for path in read_part_files(f"{output}/features"))
        <= 6
    )
    assert_same_rows(
        table.read().drop("revision"),
        feature_table(make_dataframe(spark, bars)),
        atol=1e-12,
    )


def test_restatement_sets_and_restores_huge_method_limit(spark, table, corrections):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    limits = []

    def record_limit(original, *args, **kwargs):
        limits.append(spark.conf.get(conf_key))

    with setting(spark, conf_key, 60_000):
        with stopping(restatement, "write_by_folder", record_limit):
            table.deliver(1, corrections)
        assert limits == ["8000"] and spark.conf.get(conf_key) == "60000"


def test_partial_write_is_not_visible_and_retry_completes_it(table, corrections):
    def write_partial(original, df, *args, **kwargs):
        original(df.limit(7), *args, **kwargs)

    initial_snapshot = to_pandas(table.read())
    with stopping(restatement, "write_by_folder", write_partial):
        table.deliver(1, corrections)
    assert table.revision == 0
    assert_same_rows(table.read(), initial_snapshot)

    table.deliver(1, corrections)
    assert table.bars.read().count() == 242
    recomputed_df = feature_table(table.bars.read().select(*BAR_COLUMNS))
    assert_same_rows(table.read().drop("revision"), recomputed_df, atol=1e-12)
    assert_same_rows(table.read(0), initial_snapshot)
