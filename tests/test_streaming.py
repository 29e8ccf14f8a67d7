"""Test streaming jobs with late, duplicate or invalid rows and failures between write and commit."""

from functools import partial

import numpy as np
import pytest

from candlemill import schemas
from candlemill.models.logistic import LogisticModels
from candlemill.operators.features import (
    feature_rows,
    feature_table,
    fit_training_scaler,
    unscaled_features,
)
from candlemill.operators.indicators import technical_indicators
from candlemill.plans import incremental
from candlemill.plans.incremental import IndicatorTable
from candlemill.sources.period_table import PeriodPartitionedTable
from candlemill.streaming.bars import (
    direction_score_table,
    follow,
    labelled_feature_table,
)
from candlemill.streaming.feeds import read_parquet_stream
from candlemill.streaming.klines import HourlyRollup, KlineIngest, LiveVolatility
from candlemill.streaming.trades import TradeBars
from tests import plain
from tests.support import (
    START,
    assert_same_rows,
    timestamp_at,
    read_part_files,
    make_dataframe,
    make_kline_rows,
    make_kline_payload,
    random_walk,
    make_bar_rows,
    stopping,
    then_stop,
    to_pandas,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends source rows and runs a job from its checkpoint to completion."""

    def append_and_process(schema, start_query, rows):
        source_dir = str(tmp_path / "inbox")
        make_dataframe(spark, rows, schema).coalesce(2).write.parquet(
            source_dir, "append"
        )
        start_query(read_parquet_stream(spark, source_dir, schema)).awaitTermination()

    return append_and_process


def test_older_version_does_not_overwrite_newer_version(spark, deliver, output):
    job = KlineIngest(spark, output, ["AB"])
    send = partial(deliver, schemas.KLINE_LINES, job.start)
    with stopping(KlineIngest, "_apply", then_stop):
        send(
            [
                (1, "AB", timestamp_at(9), make_kline_payload(START, 2)),
                (2, "AB", timestamp_at(9), "{}"),
            ]
        )
    send(
        [
            (3, "AB", timestamp_at(1), make_kline_payload(START, 1)),
            (4, "UNWATCHED", timestamp_at(1), make_kline_payload(START, 1)),
        ]
    )
    assert job.minutes.read().select("symbol", "close", "line_id").collect() == [
        ("AB", 2, 1)
    ]
    assert job.quarantine().select("line_id", "reason").collect() == [(2, "not_array")]


def test_minute_correction_recomputes_hourly_rollup(spark, deliver, output):
    job = HourlyRollup(spark, output)
    send = partial(deliver, schemas.KLINE_LINES, job.start)
    spike = (
        9,
        "AB",
        timestamp_at(2),
        make_kline_payload(timestamp_at(1), 5, high=999, low=0.1, volume=50),
    )
    send([*make_kline_rows([4, 6, 7], minutes=[0, 2, 60]), spike])
    with stopping(PeriodPartitionedTable, "merge", then_stop):
        send([(10, "AB", timestamp_at(500), make_kline_payload(timestamp_at(1), 5))])
    send([])
    hourly_bars = job.hours.read().orderBy("time").drop("symbol", "time")
    assert hourly_bars.collect() == [(4, 6, 3, 4, 6, 3), (7, 7, 1, 7, 7, 1)]


def test_volatility_includes_late_candles_after_each_batch(spark, deliver, output):
    job = LiveVolatility(spark, output)
    closes = random_walk(40)
    closes[[7, 8]] = 0
    kline_rows = make_kline_rows(closes.tolist(), minutes=np.arange(40) * 500)
    received_indices = []
    for batch in np.array_split(np.random.default_rng(0).permutation(40), 3):
        deliver(schemas.KLINE_LINES, job.start, [kline_rows[index] for index in batch])
        received_indices = sorted([*received_indices, *batch])
        received_closes = closes[received_indices]
        returns = [
            curr / prev - 1
            for prev, curr in zip(received_closes, received_closes[1:])
            if prev
        ]
        (row,) = job.volatility().collect()
        assert (row.n_bars, row.volatility) == (
            len(received_closes),
            pytest.approx(np.std(returns, ddof=1)),
        )


def test_trades_are_counted_exactly_once_across_replays_and_restart(
    spark, deliver, output
):
    def make_trade(trade_id, event_minute, arrival_minute, price):
        return (
            trade_id,
            "AB",
            timestamp_at(event_minute),
            price,
            1.0,
            timestamp_at(arrival_minute),
        )

    job = TradeBars(spark, output)
    send = partial(deliver, schemas.TRADES, job.start)
    first_batch = [
        make_trade(2, 0.5, 1, 5.0),
        make_trade(3, 0.5, 1, None),
        make_trade(4, 9_000, 2, 8.0),
    ]
    second_batch = [make_trade(1, 0, 10, 4.0), make_trade(5, 0, 10.01, 99.0)]
    send(first_batch)
    with stopping(TradeBars, "_apply", then_stop):
        send(first_batch + second_batch)
    send([make_trade(6, 5_000, 5_000, 7.0)])
    for _ in range(3):
        send(first_batch + second_batch)
    bars = job.bars().orderBy("time").select("open", "close", "volume", "n_trades")
    assert bars.collect() == [(4, 5, 2, 2), (7, 7, 1, 1), (8, 8, 1, 1)]
    assert sorted(job.set_aside().select("trade_id", "reason").collect()) == [
        (3, "invalid"),
        (5, "late"),
    ]


def test_trades_are_processed_or_quarantined_regardless_of_arrival_order(
    spark, deliver, output
):
    def make_trade(trade_id, event_minute, arrival_minute):
        return (
            trade_id,
            "AB",
            timestamp_at(event_minute),
            5.0,
            1.0,
            timestamp_at(arrival_minute),
        )

    job = TradeBars(spark, output)
    send = partial(deliver, schemas.TRADES, job.start)
    send([make_trade(1, 9_000, 9_000)])
    send([make_trade(2, 9_001, 9_001)])
    send(
        [
            make_trade(3, 0, 1),
            make_trade(3, 0, 1),
            make_trade(4, 0, 30),
            make_trade(1, 9_000, 9_000),
        ]
    )
    assert [row.n_trades for row in job.bars().collect()] == [1, 1, 1]
    assert job.set_aside().select("trade_id", "reason").collect() == [(4, "late")]


def test_bars_are_processed_or_quarantined_regardless_of_arrival_order(
    spark, deliver, output
):
    bars = make_bar_rows([1, 2, 3, np.nan, 5])
    table = IndicatorTable(spark, output)
    for batch in ([bars[0], bars[2]], bars + bars):
        deliver(schemas.BARS, partial(follow, table), batch)
    assert table.read().count() == 3
    assert table.set_aside().orderBy("time").select(
        "volume", "reason", "load_no"
    ).collect() == [
        (11, "out_of_order", 1),
        (13, "incomplete", 1),
    ]


def test_bars_after_warmup_are_scored_exactly_once_across_restart(
    spark, deliver, output
):
    train = make_bar_rows(random_walk(80))
    test = make_bar_rows(random_walk(40, 1), split="test")
    unscaled = unscaled_features(make_dataframe(spark, train))
    scaler = fit_training_scaler(unscaled)
    models = LogisticModels.fit(feature_rows(unscaled, scaler))
    table = direction_score_table(spark, output, scaler, models)
    send = partial(deliver, schemas.BARS, partial(follow, table))
    send(test[:25] + make_bar_rows(random_walk(30), "UNTRAINED", "test"))
    with stopping(incremental, "write_note"):
        send(test[20:30])
    send(test)

    features = plain.apply_per_series(
        to_pandas(make_dataframe(spark, train + test)), plain.with_forward_return
    )
    test_rows, train_rows = (group for _, group in features.groupby("split"))
    scorable = plain.scale_and_label(test_rows, train_rows)[19:]
    model = models.table.first()
    p = plain.sigmoid(
        scorable[list(schemas.MODEL_INPUTS)] @ model.coefficients + model.intercept
    )
    expected = scorable[["symbol", "time", "close"]].assign(
        probability=p, prediction=(p > 0.5) * 1
    )
    assert_same_rows(table.read().drop("load_no"), expected, atol=1e-9)


def test_indicators_match_batch_results_across_gaps_duplicates_and_restarts(
    spark, deliver, output
):
    dense_bars = make_bar_rows(random_walk(90))
    sparse_bars = make_bar_rows(
        random_walk(30, 1), "QUIET", minutes=[0, 1, *range(62, 90)]
    )
    table = IndicatorTable(spark, output)
    send = partial(deliver, schemas.BARS, partial(follow, table))
    send(dense_bars[:5] + sparse_bars[:2])
    first_load_files = read_part_files(f"{output}/rows")
    with stopping(incremental, "write_note"):
        send(dense_bars[59:2:-1])
    assert table.read().count() == 7
    with stopping(incremental, "write_note", then_stop):
        send(dense_bars[60:61])
    send(dense_bars + sparse_bars)

    expected = make_dataframe(spark, dense_bars + sparse_bars).transform(
        technical_indicators()
    )
    assert_same_rows(
        table.read().drop("load_no"), expected.drop(*schemas.OHLCV_COLUMNS), atol=1e-10
    )
    assert first_load_files.items() < read_part_files(f"{output}/rows").items()


def test_label_is_emitted_when_next_bar_arrives(spark, deliver, output):
    train = make_bar_rows(random_walk(60))
    test = make_bar_rows(random_walk(40, 1), split="test")
    scaler = fit_training_scaler(unscaled_features(make_dataframe(spark, train)))
    table = labelled_feature_table(spark, output, scaler)
    for batch, expected_count in (
        (test[:20], 0),
        (test[20:21], 1),
        (test[:9], 1),
        (test[21:], 20),
    ):
        deliver(schemas.BARS, partial(follow, table), batch)
        assert table.read().count() == expected_count
    expected = feature_table(make_dataframe(spark, train + test)).where(
        "split = 'test'"
    )
    assert_same_rows(table.read().drop("load_no"), expected, atol=1e-9)
