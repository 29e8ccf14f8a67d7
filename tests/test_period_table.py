"""Tests for PeriodPartitionedTable merges and read consistency after an interrupted write."""

import pytest

from candlemill import schemas
from candlemill.sources import period_table
from candlemill.sources.period_table import PeriodPartitionedTable, keep_latest_by
from tests.support import read_part_files, make_dataframe, make_bar_rows, stopping


@pytest.fixture
def table(spark, output):
    table = PeriodPartitionedTable(
        spark, output, schemas.BARS, keep_latest_by("symbol", "time"), "Daily"
    )
    table.merge(
        "first",
        make_dataframe(spark, make_bar_rows([1, 2, 3]) + make_bar_rows([7] * 50, "CD")),
    )
    return table


def read_closes(table):
    return [
        row.close
        for row in table.read().where("symbol = 'AB'").orderBy("time").collect()
    ]


def test_single_row_upsert_does_not_rewrite_existing_files(spark, table, output):
    files_before = read_part_files(output)
    assert table.merge("one", make_dataframe(spark, make_bar_rows([9]))) == [
        "2024-01-01"
    ]
    files_after = read_part_files(output)
    assert files_before.items() < files_after.items()
    assert (
        spark.read.parquet(*map(str, files_after.keys() - files_before.keys())).count()
        == 1
    )
    assert read_closes(table) == [9, 2, 3]


def test_interrupted_merge_keeps_reads_consistent_and_retry_is_idempotent(spark, table):
    def write_truncated(write, session, path, text):
        write(session, path, text[: len(text) // 2])

    updates_df = make_dataframe(spark, make_bar_rows([8, 9], minutes=[2, 2_000]))
    with stopping(period_table, "write_note", write_truncated):
        table.merge("second", updates_df)
    assert read_closes(table) == [1, 2, 3] and table.read().count() == 53
    for _ in range(2):
        assert table.merge("second", updates_df) == ["2024-01-01", "2024-01-02"]
    assert read_closes(table) == [1, 2, 8, 9]


def test_compacting_small_layers_keeps_latest_version(spark, table, monkeypatch):
    monkeypatch.setattr(period_table, "FAN_IN", 2)
    for close in (4, 5, 6, 7):
        table.merge(
            str(close),
            make_dataframe(spark, make_bar_rows([close], minutes=[close % 2])),
        )
    assert read_closes(table) == [6, 7, 3]
    assert len(table.read().inputFiles()) == 2 and table.read().count() == 53
