"""Test time bucketing, date range filtering, and bar file ingestion and export."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from candlemill.functions.times import FREQUENCIES, time_bucket, format_utc_time
from candlemill.operators.selection import filter_date_range, trailing_holdout
from candlemill.plans.files import export_bar_files, load_bar_files, scan_bar_files
from candlemill.schemas import TRADES
from tests.support import (
    START,
    assert_same_rows,
    timestamp_at,
    make_dataframe,
    make_bar_rows,
    utc,
)

HEADER = "Time,Open,Close,Volume,Low,High"


@pytest.mark.parametrize(
    ("instant", "starts"),
    [
        (
            utc(2025, 1, 1, 1, 44, 59, 999_999),
            ["01-01 01:44", "01-01 01:30", "01-01 01:00", "01-01 00:00", "12-30 00:00"],
        ),
        (
            utc(1969, 12, 31, 23, 59, 30),
            ["12-31 23:59", "12-31 23:45", "12-31 23:00", "12-31 00:00", "12-29 00:00"],
        ),
    ],
)
def test_time_buckets_align_to_utc_calendar(spark, instant, starts):
    buckets = [
        format_utc_time(time_bucket(F.lit(instant), frequency))
        for frequency in FREQUENCIES
    ]
    *sub_monthly, month, year = spark.range(1).select(*buckets).first()
    assert [text[5:16] for text in sub_monthly] == starts
    assert (month, year) == (
        f"{instant:%Y-%m}-01 00:00:00",
        f"{instant:%Y}-01-01 00:00:00",
    )


def test_date_ranges_use_inclusive_midnight_bounds(spark):
    bars = make_dataframe(
        spark, make_bar_rows([1, 2, 0, 4, 8, 6], minutes=[-1, 0, 1, 2, 1_440, 1_441])
    )
    in_range_df = filter_date_range(bars, date(2024, 1, 1), date(2024, 1, 2))
    assert sorted(row.close for row in in_range_df.collect()) == [0, 2, 4, 8]
    holdout_df = trailing_holdout(bars, date(2024, 1, 2), days=1).select(
        "close", "pct_returns"
    )
    assert sorted(holdout_df.collect()) == [(0, -1), (8, 1)]


@pytest.fixture
def folder(tmp_path):
    # The malformed lines are synthetic test data.
    files = {
        "Ab.csv": [
            HEADER,
            "2024-01-01,1,2,3,4,5e-7",
            "2024-01-01 00:00:00,1,2,3,4,5e-7",
            "2024-01-02,1,2,3,4,5",
            "2024-01-02,1,9,3,4,5",
            HEADER,
            "",
            "2023-02-29,1,2,3,4,5",
            "2024-01-03 24:00:00,1,2,3,4,5",
            "2024-01-03,1,2,#ERR,4,5",
            "2024-01-03,1,2",
        ],
        "Ab_testing.csv": ["2024-02-01 10:30:00,1,2,3,4,5,junk,more"],
        "CD_TESTING.csv": ["2024-02-01,1,2,3,4,5,0.25"],
        "Ab.csv.bak": ["2020-01-01,1,2,3,4,5"],
    }
    (tmp_path / "files").mkdir()
    for name, lines in files.items():
        (tmp_path / "files" / name).write_text("\r\n".join(lines) + "\r\n")
    return str(tmp_path / "files")


def test_scan_keeps_duplicates_and_counts_rejected_lines(spark, folder, output):
    scanned_df = scan_bar_files(spark, folder, output)
    assert set(
        scanned_df.groupBy("symbol", "split", "pct_returns").count().collect()
    ) == {
        ("Ab", "train", None, 4),
        ("Ab", "test", None, 1),
        ("CD", "test", 0.25, 1),
    }
    assert ("Ab.csv", 11, 7, 2) in spark.read.parquet(f"{output}/file_report").collect()


def test_load_quarantines_conflicting_and_malformed_lines(spark, folder, output):
    loaded_df = load_bar_files(spark, folder, output).where("split = 'train'")
    assert_same_rows(
        loaded_df, make_dataframe(spark, [("Ab", "train", START, 1, 2, 3, 4, 5e-7)])
    )
    reason_counts_df = (
        spark.read.parquet(f"{output}/quarantine").groupBy("reason").count()
    )
    assert dict(reason_counts_df.collect()) == {"conflicting": 2, "unreadable": 5}


def test_export_is_sorted_lossless_and_idempotent_with_headers(spark, tmp_path):
    edge_case_rows = [
        ("AB", "train", timestamp_at(-0.123), 5e-324, 0.1 + 0.2, 1.7e308, 2.2e-5, 1 / 3)
    ]
    train_rows = edge_case_rows + make_bar_rows([3, 2, 1], minutes=[2, 1, 0])
    bars = make_dataframe(
        spark,
        train_rows
        + make_bar_rows([2, 3], split="test")
        + make_bar_rows([1], split="other"),
    )
    export_bar_files(bars, str(tmp_path))
    exported_df = export_bar_files(bars, str(tmp_path))
    exported_train_df = exported_df.where("file_name = 'AB.csv'").drop(
        "file_name", "pct_returns"
    )
    assert_same_rows(
        exported_train_df,
        make_dataframe(spark, train_rows).drop("symbol", "split"),
        rtol=0,
    )
    assert exported_df.count() == 5

    def read_lines(name):
        (part_file,) = (tmp_path / "bar_files" / f"file_name={name}").glob("part-*")
        return part_file.read_text().splitlines()

    assert read_lines("AB.csv") == [HEADER, *sorted(read_lines("AB.csv")[1:])]
    assert read_lines("AB_TESTING.csv") == [
        f"{HEADER},PCT_Returns",
        "2024-01-01 00:01:00,2.5,3.0,11.0,2.0,5.0,0.5",
    ]


def test_reexport_removes_stale_files(spark, output):
    train_rows = make_bar_rows([1, 2])
    stale_rows = make_bar_rows([3], "CD") + make_bar_rows([4, 5], split="test")
    export_bar_files(make_dataframe(spark, train_rows + stale_rows), output)
    reexported_df = export_bar_files(make_dataframe(spark, train_rows), output)
    assert sorted(reexported_df.select("file_name", "close").collect()) == [
        ("AB.csv", 1),
        ("AB.csv", 2),
    ]


def test_file_name_collision_prefers_training_series_over_holdout(spark, output):
    rows = make_bar_rows([1], "X_TESTING") + make_bar_rows([2], "Y_TESTING")
    rows += make_bar_rows([3, 6], "X", "test") + make_bar_rows([4, 8], "Z", "test")
    exported_df = export_bar_files(make_dataframe(spark, rows), output)
    actual_df = exported_df.select("file_name", "close", "pct_returns")
    expected = [
        ("X_TESTING.csv", 1, None),
        ("Y_TESTING.csv", 2, None),
        ("Z_TESTING.csv", 8, 1),
    ]
    assert sorted(actual_df.collect()) == expected
    assert spark.read.parquet(f"{output}/name_taken").collect() == [
        ("X", "X_TESTING.csv")
    ]
