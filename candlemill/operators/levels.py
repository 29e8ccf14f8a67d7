"""Trade a signal with hysteresis: enter above the entry level and exit below the exit level.

A row's position can depend on an arbitrarily old row. The only state needed, however, is the last
time the signal breached each level, which is carried across blocks as a running maximum. No window
therefore contains a whole series, and one sort serves every combination of levels.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.prices import COMMISSION_TOLERANCE
from candlemill.operators.series import PRECEDING_FRAME, BY_SERIES, Series
from candlemill.schemas import SERIES_KEYS

CANDIDATE_COLUMNS = ("candidate", "entry_level", "exit_level")


@dataclass(frozen=True)
class LevelGrid:
    """A parameter grid of all entry and exit level combinations, with exits varying fastest."""

    entries: Sequence[float] = (0.0, 0.5, 1.0, 1.5, 2.0)
    exits: Sequence[float] = (0.0, -0.5, -1.0, -1.5, -2.0)

    def __post_init__(self) -> None:
        if not self.entries or not self.exits or min(self.entries) < max(self.exits):
            raise ValueError("give entry and exit levels, with no exit above an entry")

    def with_history(self, signals: DataFrame, series: Series = BY_SERIES) -> DataFrame:
        """Add ``passed``, the last prior time ``signal`` breached each level, entries first."""
        signal = F.col("signal")
        blocks = series.with_block(signals)
        breaches = [
            *(signal > level for level in self.entries),
            *(signal < level for level in self.exits),
        ]
        last_times = {
            f"_{i}": F.max(F.when(condition, F.col("time")))
            for i, condition in enumerate(breaches)
        }
        preceding_blocks = (
            Window.partitionBy(*series.keys)
            .orderBy("_block")
            .rowsBetween(*PRECEDING_FRAME)
        )
        preceding_rows = (
            Window.partitionBy(series.block_keys)
            .orderBy("time")
            .rowsBetween(*PRECEDING_FRAME)
        )
        prior_block_state = (
            blocks.groupBy(series.block_keys)
            .agg(*(time.alias(name) for name, time in last_times.items()))
            .withColumns(
                {name: F.max(name).over(preceding_blocks) for name in last_times}
            )
        )
        breach_times = (
            F.coalesce(time.over(preceding_rows), name)
            for name, time in last_times.items()
        )
        joined_df = blocks.join(prior_block_state, series.block_keys)
        return joined_df.select(
            *signals.columns, F.array(*breach_times).alias("passed")
        )

    def was_held(self) -> Column:
        """Return whether ``candidate`` held a position on the prior row. A series starts flat."""
        last_entry = F.get("passed", F.expr(f"int(candidate div {len(self.exits)})"))
        last_exit = F.get(
            "passed", F.col("candidate") % len(self.exits) + len(self.entries)
        )
        return F.coalesce(last_entry > last_exit, last_entry.isNotNull())

    def held(self) -> Column:
        """Return whether ``candidate`` holds a position, per ``entry_level`` and ``exit_level``."""
        remains_open = self.was_held() & (F.col("signal") >= F.col("exit_level"))
        return (F.col("signal") > F.col("entry_level")) | remains_open

    def backtest(
        self, history: DataFrame, commission: float = COMMISSION_TOLERANCE
    ) -> DataFrame:
        """Sum trades and log returns per series and candidate from :meth:`with_history` output.

        Rows with an open position earn their ``raw_forward_return``. Every position is closed, at
        the latest after the last row, and both entry and exit cost ``commission``. ``hold_return``
        is the buy-and-hold return.
        """
        candidates_sql = ", ".join(
            f"named_struct('candidate', {i}, 'entry_level', {entry_level}d, 'exit_level', {exit_level}d)"
            for i, (entry_level, exit_level) in enumerate(
                itertools.product(self.entries, self.exits)
            )
        )
        exploded_df = history.selectExpr("*", f"inline(array({candidates_sql}))")
        forward_return = F.col("raw_forward_return")
        is_held = self.held()
        n_trades = 2 * F.count_if(is_held & ~self.was_held())
        return exploded_df.groupBy(*SERIES_KEYS, *CANDIDATE_COLUMNS).agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_held).alias("n_held"),
            n_trades.alias("n_trades"),
            (
                F.zeroifnull(F.sum(F.when(is_held, forward_return)))
                - n_trades * commission
            ).alias("net_return"),
            (F.sum(forward_return) - 2 * commission).alias("hold_return"),
        )
