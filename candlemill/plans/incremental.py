"""Incremental indicator updates that process new bars without rescanning series history."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions.numbers import all_finite
from candlemill.operators.calculation import Calculation, combine_calculations
from candlemill.operators.indicators import technical_indicators
from candlemill.operators.lookups import Lookup
from candlemill.operators.returns import forward_return
from candlemill.operators.selection import clean_bars
from candlemill.operators.series import last_rows
from candlemill.schemas import (
    BAR_COLUMNS,
    BAR_KEYS,
    OHLCV_COLUMNS,
    FEATURES,
    SERIES_KEYS,
    double_columns_ddl,
)
from candlemill.session import run_concurrently
from candlemill.sources.folders import read_marker, write_note
from candlemill.sources.tables import save_table

_SLOTS = ("a", "b")


@dataclass(frozen=True)
class IndicatorTable:
    """An append-only table partitioned as ``rows/load_no=<n>``, with per-series checkpoint state.

    The state holds each series' latest bars and running totals, so a load's cost scales with its
    own size. Checkpoints alternate between two folders, and writing a marker commits the load.
    An interrupted load is rerun from the previous checkpoint, and a committed load is skipped.

    If ``emit`` is set, its output is also stored as ``emitted`` and returned by :meth:`read`. The
    callback receives the load's bars, flagged ``is_new``, and the preceding bar of each series,
    all with their indicators and ``raw_forward_return``.
    """

    spark: SparkSession
    path: str
    emit: Callable[[DataFrame], DataFrame] | None = None

    def read(self) -> DataFrame:
        """Return the rows of all committed loads with their ``load_no``."""
        if self.emit:
            return self._finished("emitted")
        return (
            self._finished("rows")
            .where("age is null")
            .select(*BAR_KEYS, *FEATURES, "load_no")
        )

    def set_aside(self) -> DataFrame:
        """Return each load's quarantined bars with the rejection ``reason``.

        The reason is ``incomplete``, or ``out_of_order`` for an unseen bar older than the latest in
        its series. Rows are never updated, so build a new table from all bars to include late data.
        """
        return self._finished("set_aside")

    def append(self, bars: DataFrame, load_no: int) -> None:
        """Append a load of raw bars. Load numbers must be non-negative and increasing.

        Each bar is ingested, dropped as a duplicate or quarantined.
        """
        last_load, slot = self._latest()
        if load_no <= last_load:
            return
        totals = [total.name for total in technical_indicators().totals]
        state = self._read_state(slot, totals) if last_load >= 0 else None
        flagged = _mark_stale(bars.select(*BAR_COLUMNS), state)
        next_slot = next(other for other in _SLOTS if other != slot)
        run_concurrently(
            self.spark,
            partial(self._extend, flagged, state, load_no, next_slot),
            partial(self._set_aside, flagged, load_no),
        )
        write_note(self.spark, f"{self._state_path(next_slot)}/_load", str(load_no))

    def _extend(
        self, flagged: DataFrame, state: DataFrame | None, load_no: int, slot: str
    ) -> None:
        indicators = technical_indicators()
        totals = [total.name for total in indicators.totals]
        expose_totals = Calculation((), {name: F.col(name) for name in totals})
        new_bars = clean_bars(flagged.where("not is_stale").drop("is_stale"))
        rows = new_bars.withColumn("age", F.lit(None).cast("int"))
        if state is not None:
            rows = rows.unionByName(state, allowMissingColumns=True)

        calculation = combine_calculations(indicators, forward_return(), expose_totals)
        indicators_df = self._save(calculation(rows), "rows", load_no)
        next_state = _build_checkpoint_state(
            indicators_df, indicators.lookback + 1, totals
        )
        writes = [partial(save_table, next_state, f"{self.path}/state", slot)]
        if self.emit:
            emit_input = indicators_df.where("age is null or age = 0").withColumn(
                "is_new", F.isnull("age")
            )
            emitted = self.emit(emit_input.drop("age", *totals))
            writes.append(partial(self._save, emitted, "emitted", load_no))
        run_concurrently(self.spark, *writes)

    def _set_aside(self, flagged: DataFrame, load_no: int) -> None:
        """Quarantine rejected bars, reading history only for the time range of any stale bars."""
        is_complete = F.coalesce(all_finite(OHLCV_COLUMNS), F.lit(False))
        rejected = flagged.where(~is_complete)
        stale = flagged.where(is_complete & F.col("is_stale"))
        start, end = stale.agg(
            *(agg_fn(F.unix_micros("time")) for agg_fn in (F.min, F.max))
        ).first()
        if start is not None:
            in_range = F.col("time").between(
                *(F.timestamp_micros(F.lit(t)) for t in (start, end))
            )
            stored = self._finished("rows").where(in_range)
            rejected = rejected.unionByName(
                stale.distinct().join(stored, list(BAR_KEYS), "anti")
            )
        reason = (
            F.when(is_complete, "out_of_order").otherwise("incomplete").alias("reason")
        )
        self._save(
            rejected.select(*BAR_COLUMNS, reason).distinct(), "set_aside", load_no
        )

    def _save(self, rows: DataFrame, table: str, load_no: int) -> DataFrame:
        return save_table(rows, f"{self.path}/{table}", f"load_no={load_no}")

    def _finished(self, table: str) -> DataFrame:
        last_load, _ = self._latest()
        return self.spark.read.parquet(f"{self.path}/{table}").where(
            F.col("load_no") <= last_load
        )

    def _latest(self) -> tuple[int, str]:
        """Return the last committed load number (-1 if none) and its checkpoint slot."""
        return max(
            (
                int(read_marker(self.spark, f"{self._state_path(slot)}/_load") or -1),
                slot,
            )
            for slot in _SLOTS
        )

    def _read_state(self, slot: str, totals: list[str]) -> DataFrame:
        schema = f"{schemas.BARS}, age int, {double_columns_ddl(totals)}"
        return self.spark.read.schema(schema).parquet(self._state_path(slot))

    def _state_path(self, slot: str) -> str:
        return f"{self.path}/state/{slot}"


def _mark_stale(bars: DataFrame, state: DataFrame | None) -> DataFrame:
    """Add ``is_stale`` to flag bars at or before their series' high-water mark."""
    if state is None:
        return bars.withColumn("is_stale", F.lit(False))
    watermarks = state.where("age = 0").select(
        *SERIES_KEYS, F.col("time").alias("last_time")
    )
    joined = Lookup.stored(watermarks).join(bars, SERIES_KEYS, "left")
    return joined.selectExpr(
        *bars.columns, "coalesce(time <= last_time, false) as is_stale"
    )


def _build_checkpoint_state(
    indicators_df: DataFrame, n_bars: int, totals: list[str]
) -> DataFrame:
    """Return each series' last bars, zeroing all but the latest totals to avoid double counting."""
    tail = last_rows(indicators_df.select(*BAR_COLUMNS, *totals), n_bars)
    is_latest = F.col("age") == 0
    return tail.withColumns(
        {name: F.when(is_latest, F.col(name)).otherwise(0.0) for name in totals}
    )
