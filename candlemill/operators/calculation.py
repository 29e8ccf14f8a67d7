"""Window calculations over time series too large for a single task.

A window partitioned by series would send a symbol's whole history to one task. Instead, each series
is partitioned into calendar blocks and windows are evaluated per block. Dependencies between blocks
are resolved from the *boundary rows*, the few rows at the start and end of every block:

* rolling frames get the rows just before (and after) the block as temporary overlap rows;
* running totals get their value at the start of the block from the last preceding overlap row.

Overlap is measured in rows, not minutes, so it spans time gaps of any length, and the block length
only affects task size. Timestamps must be unique within a series.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.operators.series import (
    PRECEDING_FRAME,
    BY_SERIES,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    Series,
)

_MAX_UNROLLED_WINDOW = 20


@dataclass(frozen=True)
class Rolling:
    """An ``n``-row rolling window over an expression. Aggregates are null if any value is missing.

    Spark recomputes a sliding frame for every row, outside code generation. Short frames are
    therefore unrolled into arithmetic on lagged values, which is much faster. Intermediate
    missing values are encoded as NaN, which propagates through a sum without any null checks.
    """

    name: str
    value: Column
    n: int

    def sum(self) -> Column:
        if self.n > _MAX_UNROLLED_WINDOW:
            return self._of_frame("sum")
        return F.expr(f"nanvl({' + '.join(self._lagged())}, null)")

    def deviation(self) -> Column:
        """Return the sample standard deviation. Subtracts the latest value to keep squares small."""
        if self.n > _MAX_UNROLLED_WINDOW:
            return self._of_frame("stddev")
        current_name, *lag_names = self._lagged()
        diffs = [f"({name} - {current_name})" for name in lag_names] or ["0d"]
        sum_squares = " + ".join(f"{diff} * {diff}" for diff in diffs)
        sum_diffs = " + ".join(diffs)
        variance = (
            f"try_divide({sum_squares} - pow({sum_diffs}, 2) / {self.n}, {self.n - 1})"
        )
        return F.expr(f"nanvl(sqrt({variance}), null)")

    def current(self) -> dict[str, Column]:
        """Return the current-value column required by :meth:`windows`."""
        return {self._lagged()[0]: F.coalesce(self.value, F.lit(math.nan))}

    def windows(self, window: WindowSpec) -> dict[str, Column]:
        """Return the window columns required by :meth:`sum` and :meth:`deviation`."""
        current_name, *lag_names = self._lagged()
        values = F.col(current_name)
        if self.n <= _MAX_UNROLLED_WINDOW:
            return {
                c: F.lag(values, k, math.nan).over(window)
                for k, c in enumerate(lag_names, 1)
            }
        frame = window.rowsBetween(1 - self.n, 0)
        aggregates = {"sum": F.sum(values), "stddev": F.stddev_samp(values)}
        return {
            f"_{stat}_{self.name}_{self.n}": a.over(frame)
            for stat, a in aggregates.items()
        }

    def _lagged(self) -> list[str]:
        return [f"_{self.name}_{rows_back}" for rows_back in range(self.n)]

    def _of_frame(self, stat: str) -> Column:
        return F.expr(
            f"if(_position >= {self.n}, nanvl(_{stat}_{self.name}_{self.n}, null), null)"
        )


@dataclass(frozen=True)
class RunningTotal:
    """A cumulative sum per series: ``total = decay * previous total + step``; null steps are 0.

    ``decay`` must be in (0, 1]. If a row already has a value in a column called ``name``, that
    value replaces its step, which lets a series resume from saved totals.
    """

    name: str
    step: Column
    decay: float = 1.0

    @property
    def value(self) -> Column:
        return F.col(self.name)


@dataclass(frozen=True)
class Calculation:
    """A set of ``columns`` derived from neighbouring rows; apply it with ``DataFrame.transform``.

    The columns may reference the ``rolling`` aggregates and the ``totals``, as well as ``time`` and
    the ``inputs`` of the :func:`previous` ``lags`` rows and, if ``looks_ahead`` is set, of the
    :func:`following` row. Rolling values and steps may reference the immediately preceding row.
    Calculations in ``after`` are dependencies: they run in an earlier pass and supply inputs.
    """

    inputs: tuple[str, ...]
    columns: Mapping[str, Column]
    rolling: tuple[Rolling, ...] = ()
    totals: tuple[RunningTotal, ...] = ()
    lags: int = 1
    looks_ahead: bool = False
    after: tuple["Calculation", ...] = ()

    @property
    def lookback(self) -> int:
        """The maximum number of preceding rows required, excluding running totals."""
        return max(1, self.lags, *(frame.n for frame in self.rolling))

    def __call__(self, rows: DataFrame, series: Series = BY_SERIES) -> DataFrame:
        """Return ``rows`` with the calculated columns added."""
        input_columns = rows.columns
        if self.after:
            rows = combine_calculations(*self.after)(rows, series)
        totals = [_make_resumable(total, input_columns) for total in self.totals]

        blocks = series.deal(series.with_block(rows))
        boundary_df = _summarize_block_boundaries(blocks, series, self, totals)
        overlap_df = _build_overlap_rows(
            boundary_df, blocks.columns, series, self, totals
        )
        # Both sides of the union are co-partitioned, so the windows need no further shuffle.
        padded_df = blocks.withColumn("_own", F.lit(True)).unionByName(
            series.deal(overlap_df), allowMissingColumns=True
        )

        block_window = Window.partitionBy(*series.block_keys).orderBy("time")
        padded_df = padded_df.withColumns(
            _previous_row_columns(self.inputs, F.lag, block_window)
            | {"_position": F.row_number().over(block_window)}
        )
        padded_df = padded_df.withColumns(
            {n: c for r in self.rolling for n, c in r.current().items()}
        )
        seeded_totals = [
            replace(t, step=F.coalesce(f"_carried_{t.name}", t.step)) for t in totals
        ]
        windowed_df = _add_running_totals(
            padded_df, series.block_keys, seeded_totals, self._other_windows
        )
        return windowed_df.where("_own").select(
            *(name for name in input_columns if name not in self.columns),
            *(column.alias(name) for name, column in self.columns.items()),
        )

    def _other_windows(self, window: WindowSpec) -> dict[str, Column]:
        columns = {
            name: c
            for frame in self.rolling
            for name, c in frame.windows(window).items()
        }
        for name in ("time", *self.inputs):
            for rows_back in range(2, self.lags + 1):
                columns[f"_back_{rows_back}_{name}"] = F.lag(name, rows_back).over(
                    window
                )
            if self.looks_ahead:
                columns[f"_next_{name}"] = F.lead(name).over(window)
        return columns


def combine_calculations(*calculations: Calculation) -> Calculation:
    """Merge calculations so that all their columns are added with a single shuffle and sort."""
    return Calculation(
        inputs=tuple(
            dict.fromkeys(name for calc in calculations for name in calc.inputs)
        ),
        columns={
            name: column
            for calc in calculations
            for name, column in calc.columns.items()
        },
        rolling=tuple(
            {(r.name, r.n): r for calc in calculations for r in calc.rolling}.values()
        ),
        totals=tuple(
            {t.name: t for calc in calculations for t in calc.totals}.values()
        ),
        lags=max(calc.lags for calc in calculations),
        looks_ahead=any(calc.looks_ahead for calc in calculations),
        after=tuple(dependency for calc in calculations for dependency in calc.after),
    )


def previous(name: str, rows_back: int = 1) -> Column:
    """Reference a lagged ``time`` or input in a calculation; null before the series starts."""
    return F.col(f"_back_{rows_back}_{name}")


def following(name: str) -> Column:
    """Reference the next row's ``time`` or input in a calculation; null on a series' last row."""
    return F.col(f"_next_{name}")


def _previous_row_columns(
    inputs: Sequence[str], shift: Callable[[str], Column], window: WindowSpec
) -> dict[str, Column]:
    return {f"_back_1_{name}": shift(name).over(window) for name in ("time", *inputs)}


def _make_resumable(total: RunningTotal, input_columns: Sequence[str]) -> RunningTotal:
    saved_columns = [total.name] if total.name in input_columns else []
    return replace(total, step=F.coalesce(*saved_columns, total.step, F.lit(0.0)))


def _summarize_block_boundaries(
    blocks: DataFrame,
    series: Series,
    calculation: Calculation,
    totals: Sequence[RunningTotal],
) -> DataFrame:
    """Return each block's last ``lookback`` rows, plus its first if totals or lookahead need it.

    ``_inner_<name>`` is the block's contribution to a running total as of its last row. It
    excludes the first row, whose step depends on the previous block.
    """
    desc_window = Window.partitionBy(*series.block_keys).orderBy(F.desc("time"))
    ranked_df = blocks.withColumns(
        _previous_row_columns(calculation.inputs, F.lead, desc_window)
        | {"_from_end": F.row_number().over(desc_window)}
    )
    rows_to_end = F.col("_from_end") - 1
    is_block_start = previous("time").isNull()

    def decay_to_block_end(total: RunningTotal) -> Column:
        if total.decay == 1:
            return F.when(~is_block_start, total.step)
        contributes = ~is_block_start & (rows_to_end < _rescale_interval(total.decay))
        return F.when(contributes, total.step * _power(total.decay, rows_to_end))

    block_frame = desc_window.rowsBetween(*UNBOUNDED_FRAME)
    subtotals = {
        f"_inner_{t.name}": F.sum(decay_to_block_end(t)).over(block_frame)
        for t in totals
    }
    is_boundary = F.col("_from_end") <= calculation.lookback
    if totals or calculation.looks_ahead:
        is_boundary |= is_block_start
    return ranked_df.withColumns(subtotals | {"_opens_block": is_block_start}).where(
        is_boundary
    )


def _build_overlap_rows(
    boundary_df: DataFrame,
    columns: Sequence[str],
    series: Series,
    calculation: Calculation,
    totals: Sequence[RunningTotal],
) -> DataFrame:
    """Replicate each boundary row to every other block whose lookback or lookahead includes it."""
    series_window = Window.partitionBy(*series.keys).orderBy("time")
    overlap_frame = series_window.rowsBetween(
        -int(calculation.looks_ahead), calculation.lookback
    )
    from_end = F.col("_from_end")
    is_block_start = F.col("_opens_block")
    block_end_position = F.sum(F.when(is_block_start, from_end)).over(
        series_window.rowsBetween(*CUMULATIVE_FRAME)
    )
    windowed_df = boundary_df.withColumns(
        _previous_row_columns(calculation.inputs, F.lag, series_window)
        | {
            "_position": block_end_position - from_end,
            "_next_block": F.lead("_block").over(series_window),
            "_readers": F.array_remove(
                F.collect_set("_block").over(overlap_frame), F.col("_block")
            ),
        }
    )

    def build_boundary_step(total: RunningTotal) -> Column:
        subtotal = F.col(f"_inner_{total.name}")
        return (
            F.when(is_block_start, total.step)
            .when(from_end == 1, subtotal)
            .otherwise(0.0)
        )

    windowed_df = _add_running_totals(
        windowed_df,
        series.keys,
        [replace(t, step=build_boundary_step(t)) for t in totals],
    )
    is_last_before_block = F.col("_block") == F.col("_next_block")
    carried_totals = {
        t.name: F.when(is_last_before_block, t.value).otherwise(0.0) for t in totals
    }
    return windowed_df.withColumn("_block", F.explode("_readers")).select(
        *columns,
        F.lit(False).alias("_own"),
        *(value.alias(f"_carried_{name}") for name, value in carried_totals.items()),
    )


def _add_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    totals: Sequence[RunningTotal],
    other_windows: Callable[[WindowSpec], dict[str, Column]] = lambda _: {},
) -> DataFrame:
    """Add running totals and any other window columns per ``keys``. Requires ``_position``.

    A decaying total is a cumulative sum of ``step / decay**position``, rescaled afterwards. To
    avoid overflow, the weights reset every rescale interval, and each row adds the previous
    interval's final sum. Older intervals have weights below 1e-62, far below double precision.
    """
    interval_by_total = {
        total.name: _rescale_interval(total.decay)
        for total in totals
        if total.decay < 1
    }
    intervals = {
        f"_lap_{length}": length
        for length in sorted(set(interval_by_total.values()), reverse=True)
    }
    position = F.col("_position")
    rows = rows.withColumns(
        {interval: F.floor(position / length) for interval, length in intervals.items()}
    )
    # Interval indices increase with time, so ordering every window by them lets all share one sort.
    sort_keys = [*intervals, "time"]
    window = Window.partitionBy(*keys).orderBy(*sort_keys)
    cumulative_frame = window.rowsBetween(*CUMULATIVE_FRAME)
    preceding_frame = window.rowsBetween(*PRECEDING_FRAME)
    window_columns = {
        t.name: F.sum(t.step).over(cumulative_frame)
        for t in totals
        if t.name not in interval_by_total
    }

    rescaled_totals = {}
    for depth, (interval, length) in enumerate(intervals.items(), start=1):
        interval_totals = [
            total for total in totals if interval_by_total.get(total.name) == length
        ]
        interval_window = Window.partitionBy(*keys, *sort_keys[:depth]).orderBy(
            *sort_keys[depth:]
        )
        midpoint_offset = length // 2 - position % length
        rows = rows.withColumns(
            {
                f"_weight_{t.name}": _power(t.decay, midpoint_offset)
                for t in interval_totals
            }
        )
        sums = {
            f"_sum_{t.name}": F.sum(t.step * F.col(f"_weight_{t.name}"))
            for t in interval_totals
        }
        rows = rows.withColumns(
            {
                name: total.over(interval_window.rowsBetween(*CUMULATIVE_FRAME))
                for name, total in sums.items()
            }
            | {f"_ends{interval}": F.lead("time").over(interval_window).isNull()}
        )
        for name in (interval, *sums):
            final_value = F.when(F.col(f"_ends{interval}"), F.col(name))
            window_columns[f"_closing{name}"] = F.last(
                final_value, ignorenulls=True
            ).over(preceding_frame)
        is_adjacent = F.col(f"_closing{interval}") == F.col(interval) - 1
        for total, name in zip(interval_totals, sums):
            carryover = F.when(
                is_adjacent, F.col(f"_closing{name}") * total.decay**length
            )
            weight = F.col(f"_weight_{total.name}")
            rescaled_totals[total.name] = (
                F.col(name) + carryover.otherwise(0.0)
            ) / weight
    return rows.withColumns(window_columns | other_windows(window)).withColumns(
        rescaled_totals
    )


def _rescale_interval(decay: float) -> int:
    """Return a row count over which ``decay`` shrinks a value by 62 to 250 orders of magnitude.

    Rounding to 2 * 4**k lets similar decay factors share an interval, and therefore a window.
    """
    return 2 * 4 ** int(math.log(-125 / math.log10(decay), 4))


def _power(decay: float, exponent: Column) -> Column:
    return F.exp(exponent * math.log(decay))
