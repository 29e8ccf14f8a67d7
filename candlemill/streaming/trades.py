"""Aggregate a stream of trades into minute bars."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.operators.bars import is_valid_trade, merge_partial_bars, partial_bars
from candlemill.schemas import OHLCV_COLUMNS, TRADES, double_columns_ddl
from candlemill.session import cached, run_concurrently
from candlemill.sources.folders import read_if_present
from candlemill.sources.period_table import PeriodPartitionedTable, unchanged
from candlemill.sources.tables import save_table
from candlemill.streaming.feeds import AVAILABLE_NOW_TRIGGER, Trigger, for_each_batch

_TRADE_STRUCT = "struct<ts: timestamp, trade_id: bigint, price: double>"
_OPEN_BARS_SCHEMA = (
    f"symbol string, time timestamp, {double_columns_ddl(OHLCV_COLUMNS)}, n_trades bigint, "
    f"first_trade {_TRADE_STRUCT}, last_trade {_TRADE_STRUCT}"
)
_SEEN_TRADES_SCHEMA = "symbol string, time timestamp, trade_id bigint, batch bigint"


@dataclass(frozen=True)
class TradeBars:
    """Maintains minute ``bars`` and quarantines late and invalid trades in ``set_aside``.

    A trade is late if it was received more than ``lateness`` after its event time. This depends
    only on the trade itself, so results are independent of batching and stream order, and every
    distinct trade ends up in one of the two tables. Redelivered trades are deduplicated against
    the IDs in ``seen``, which is partitioned by arrival time so a batch scans only its time range.
    """

    spark: SparkSession
    output: str
    lateness: timedelta = timedelta(minutes=10)
    period: str = "Daily"

    def bars(self) -> DataFrame:
        """Return all bars so far, including the latest minutes that are still incomplete."""
        return self._table.read().drop("first_trade", "last_trade")

    def set_aside(self) -> DataFrame:
        """Return the deduplicated quarantined trades with their rejection ``reason``."""
        schema = f"{TRADES}, reason string, batch bigint"
        return read_if_present(self.spark, f"{self.output}/set_aside", schema)

    def start(
        self, trades: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the query on a stream of trades."""
        is_late = F.col("received_at") > F.col("ts") + self.lateness
        reason = F.when(~is_valid_trade(), "invalid").when(is_late, "late")
        checked_df = trades.withColumn("reason", reason)
        return for_each_batch(checked_df, self._apply, self.output, trigger)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._first_sightings(batch_df, batch_id)) as new_trades:
            bars = merge_partial_bars(
                partial_bars(new_trades.where("reason is null"), "Minutely")
            )
            seen_df = new_trades.selectExpr(
                "*", "received_at as time", f"{batch_id}L as batch"
            )
            rejected_df = new_trades.where("reason is not null")
            run_concurrently(
                self.spark,
                partial(self._table.merge, str(batch_id), bars),
                partial(self._seen.merge, str(batch_id), seen_df),
                partial(
                    save_table,
                    rejected_df,
                    f"{self.output}/set_aside",
                    f"batch={batch_id}",
                ),
            )

    def _first_sightings(self, trades: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate trades within the batch and against earlier batches."""
        periods, min_arrival_micros = trades.agg(
            F.collect_set(self._seen.period_of("received_at")),
            F.min(F.unix_micros("received_at")),
        ).first()
        is_recent = F.col("time") >= F.timestamp_micros(F.lit(min_arrival_micros))
        seen_df = self._seen.read(periods).where(
            is_recent & (F.col("batch") < batch_id)
        )
        return trades.distinct().join(seen_df, ["trade_id", "symbol"], "anti")

    @property
    def _table(self) -> PeriodPartitionedTable:
        path = f"{self.output}/bars"
        return PeriodPartitionedTable(
            self.spark, path, _OPEN_BARS_SCHEMA, merge_partial_bars, self.period
        )

    @property
    def _seen(self) -> PeriodPartitionedTable:
        return PeriodPartitionedTable(
            self.spark,
            f"{self.output}/seen",
            _SEEN_TRADES_SCHEMA,
            unchanged,
            self.period,
        )
