"""Tables updated incrementally from a stream of raw klines.

A candle can be corrected days later, so no watermark could safely evict its state. Versions are
instead resolved in a table on shared storage, to which each micro-batch adds only its own rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.times import time_bucket
from candlemill.operators.bars import roll_up
from candlemill.operators.lookups import Lookup
from candlemill.operators.returns import (
    RETURN_MOMENTS_SCHEMA,
    return_moments,
    volatility_from_moments,
)
from candlemill.operators.selection import Pairs, filter_symbols
from candlemill.schemas import OHLCV_COLUMNS, double_columns_ddl
from candlemill.session import cached, run_concurrently
from candlemill.sources import klines
from candlemill.sources.folders import read_if_present
from candlemill.sources.period_table import (
    PeriodPartitionedTable,
    Transform,
    keep_latest_by,
)
from candlemill.sources.tables import save_table
from candlemill.streaming.feeds import AVAILABLE_NOW_TRIGGER, Trigger, for_each_batch

_BAR_SCHEMA = f"symbol string, time timestamp, {double_columns_ddl(OHLCV_COLUMNS)}"
_QUARANTINE_SCHEMA = (
    "line_id bigint, symbol string, reason string, payload string, batch bigint"
)
_VOLATILITY_SCHEMA = (
    "symbol string, n_bars bigint, last_time timestamp, volatility double"
)


@dataclass(frozen=True)
class KlineIngest:
    """Upserts each candle's latest version into ``minutes`` and quarantines invalid lines.

    Lines may arrive in any order or batch: an older version never overwrites a newer one.
    """

    spark: SparkSession
    output: str
    pairs: Pairs | None = None
    period: str = "Daily"

    @property
    def minutes(self) -> PeriodPartitionedTable:
        schema = f"{_BAR_SCHEMA}, line_id bigint, fetched_at timestamp"
        return self._table("minutes", schema, klines.latest_versions)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their rejection reason and batch ID."""
        return read_if_present(
            self.spark, f"{self.output}/quarantine", _QUARANTINE_SCHEMA
        )

    def start(
        self, lines: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw kline lines."""
        checked_df = klines.check_lines(filter_symbols(lines, self.pairs))
        pruned_df = klines.without_good_payloads(checked_df)
        return for_each_batch(pruned_df, self._apply, self.output, trigger)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            updates = klines.accepted(batch_df)
            quarantine_dir = f"{self.output}/quarantine"
            periods, _ = run_concurrently(
                self.spark,
                partial(
                    self.minutes.merge, str(batch_id), klines.latest_versions(updates)
                ),
                partial(
                    save_table,
                    klines.rejected(batch_df),
                    quarantine_dir,
                    f"batch={batch_id}",
                ),
            )
            if periods:
                self._derive(updates, periods, batch_id)

    def _derive(
        self, updates: DataFrame, periods: Sequence[str], batch_id: int
    ) -> None:
        """Refresh derived tables after a batch is merged into ``minutes``. Subclass hook."""

    def _table(
        self,
        name: str,
        schema: str,
        resolve: Transform = keep_latest_by("symbol", "time"),
    ) -> PeriodPartitionedTable:
        return PeriodPartitionedTable(
            self.spark, f"{self.output}/{name}", schema, resolve, self.period
        )

    def _changed_minutes(
        self, updates: DataFrame, periods: Sequence[str], freq: str
    ) -> DataFrame:
        """Return all minute bars in each updated (symbol, time bucket), at frequency ``freq``."""
        bucket = time_bucket("time", freq).alias("bucket")
        changed_buckets = Lookup.computed(updates.select("symbol", bucket).distinct())

        def filter_changed_buckets(df: DataFrame) -> DataFrame:
            return changed_buckets.join(
                df.select("*", bucket), ["symbol", "bucket"], "semi"
            )

        return self.minutes.read(periods, filter_changed_buckets)


class HourlyRollup(KlineIngest):
    """Also maintains ``hours``, fully recomputing changed hours to exclude superseded minutes."""

    @property
    def hours(self) -> PeriodPartitionedTable:
        return self._table("hours", f"{_BAR_SCHEMA}, n_bars bigint")

    def _derive(
        self, updates: DataFrame, periods: Sequence[str], batch_id: int
    ) -> None:
        minutes = self._changed_minutes(updates, periods, "Hourly")
        self.hours.merge(
            str(batch_id), roll_up(minutes, time_bucket("time", "Hourly"), ["symbol"])
        )


class LiveVolatility(KlineIngest):
    """Also maintains each pair's return ``volatility``.

    Returns are pre-aggregated per period in ``moments``. A late candle triggers recomputation of
    only its own pair and period, and volatility is then derived from the partial aggregates.
    """

    def volatility(self) -> DataFrame:
        """Return each pair's ``n_bars``, ``last_time`` and ``volatility`` as of the last batch."""
        return read_if_present(
            self.spark, f"{self.output}/volatility", _VOLATILITY_SCHEMA
        )

    def _derive(
        self, updates: DataFrame, periods: Sequence[str], batch_id: int
    ) -> None:
        moments = self._table("moments", RETURN_MOMENTS_SCHEMA)
        minutes = self._changed_minutes(updates, periods, self.period)
        moments.merge(str(batch_id), return_moments(minutes, self.period))
        save_table(volatility_from_moments(moments.read()), self.output, "volatility")
