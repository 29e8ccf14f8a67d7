"""Time series partitioned into calendar blocks to bound the size of window partitions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.times import period_number
from candlemill.schemas import SERIES_KEYS

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Series:
    """The key columns of a series and the maximum time span of a window partition.

    The default block is about 23 days, or at most 32,768 minute bars. Shorten it for finer data.
    Up to ``blocks_together`` adjacent blocks of a series are assigned to the same task.
    """

    keys: tuple[str, ...] = SERIES_KEYS
    block_minutes: int = 32_768
    blocks_together: int = 1

    @property
    def block_keys(self) -> list[str]:
        return ["_block", *self.keys, *self._stretch()]

    def with_block(self, df: DataFrame) -> DataFrame:
        blocks = df.withColumn("_block", period_number("time", self.block_minutes))
        return blocks.withColumns(self._stretch())

    def deal(self, blocks: DataFrame) -> DataFrame:
        """Repartition to co-locate the rows of each series and ``_block``."""
        block_group = self._stretch()
        return blocks.withColumns(block_group).repartition(
            *(block_group or ["_block"]), *self.keys
        )

    def _stretch(self) -> dict[str, Column]:
        if self.blocks_together == 1:
            return {}
        return {"_stretch": F.floor(F.col("_block") / self.blocks_together)}


BY_SERIES = Series()
BY_SYMBOL = Series(keys=("symbol",))


def with_row_position(df: DataFrame, series: Series = BY_SERIES) -> DataFrame:
    """Add ``pos``, the zero-based row index in the series, and ``n_rows``, the series length."""
    blocks = series.with_block(df)
    series_window = Window.partitionBy(*series.keys).orderBy("_block")
    offsets = (
        blocks.groupBy(*series.block_keys)
        .count()
        .select(
            *series.block_keys,
            F.zeroifnull(
                F.sum("count").over(series_window.rowsBetween(*PRECEDING_FRAME))
            ).alias("pos"),
            F.sum("count")
            .over(series_window.rowsBetween(*UNBOUNDED_FRAME))
            .alias("n_rows"),
        )
    )
    block_window = Window.partitionBy(*series.block_keys).orderBy("time")
    return blocks.join(offsets, series.block_keys).select(
        *df.columns,
        (F.col("pos") + F.row_number().over(block_window) - 1).alias("pos"),
        "n_rows",
    )


def first_rows(df: DataFrame, n: int, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the earliest ``n`` rows of each series with a zero-based index, ``pos``."""
    return _top_rows(df, n, Window.partitionBy(*keys).orderBy("time"), "pos")


def last_rows(df: DataFrame, n: int, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the latest ``n`` rows of each series with their ``age`` in rows (0 is the latest)."""
    return _top_rows(df, n, Window.partitionBy(*keys).orderBy(F.desc("time")), "age")


def _top_rows(df: DataFrame, n: int, window: WindowSpec, rank_col: str) -> DataFrame:
    # Spark pushes a small rank limit below the shuffle, so no task receives a whole series.
    ranked = df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= n
    )
    return ranked.withColumn(rank_col, F.col(rank_col) - 1)
