"""CLI tests, from ingesting landed klines through model comparison."""

import numpy as np
import pytest

from candlemill.cli import main
from tests.support import (
    make_kline_rows,
    random_walk,
    make_bar_rows,
    utc,
    write_data_folder,
)

DATE_ARGS = [
    "--start-date",
    "2024-01-01",
    "--end-date",
    "2024-01-31",
    "--as-of",
    "2024-06-02",
]
PAIR_ARGS = ["--tickers", "A", "--base-currency", "B"]


def test_features_and_compare_commands_end_to_end(spark, tmp_path, output, capsys):
    closes = random_walk(80).tolist()
    kline_rows = make_kline_rows(closes) + make_kline_rows(
        closes, start=utc(2024, 6, 1), first_id=100
    )
    landing_path = (
        f"{write_data_folder(tmp_path, kline_lines=kline_rows)}/kline_lines.parquet"
    )
    main(
        [
            "features",
            "--landing",
            landing_path,
            "--output",
            output,
            *PAIR_ARGS,
            *DATE_ARGS,
        ]
    )
    assert "|AB    |train|60   |" in capsys.readouterr().out

    model_args = ["--output", str(tmp_path / "models"), "--families", "logistic"]
    main(["compare", "--features", output, "--pair", "AB", *model_args])
    assert "|logistic|macro_f1|60    |8 " in capsys.readouterr().out


def test_query_command_writes_to_directory_named_after_query(spark, tmp_path, output):
    input_dir = write_data_folder(tmp_path, bars=make_bar_rows([1, 2], minutes=[0, 5]))
    main(["query", "bar_gaps", "--data", input_dir, "--output", output])
    assert spark.read.parquet(f"{output}/bar_gaps").first().missing_minutes == 4


def test_invalid_settings_exit_before_reading_input(output, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "ingest",
                "--landing",
                "nowhere",
                "--output",
                output,
                *PAIR_ARGS,
                *DATE_ARGS[:-1],
                "soon",
            ]
        )
    assert "as_of must be a real date" in capsys.readouterr().err
