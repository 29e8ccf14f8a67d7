"""Row filters for complete bars, requested pairs, date ranges and train/holdout splits."""

from collections.abc import Iterable, Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.numbers import all_finite
from candlemill.functions.prices import pair_symbol
from candlemill.functions.times import HOLDOUT_DAYS, holdout_bounds, utc_midnight
from candlemill.operators.lookups import Lookup
from candlemill.operators.returns import pct_returns
from candlemill.operators.series import BY_SYMBOL, Series
from candlemill.schemas import BAR_KEYS, OHLCV_COLUMNS, TEST, TRAIN
from candlemill.sources.folders import create_local_dataframe

Pairs = DataFrame | Iterable[str]


def drop_incomplete(df: DataFrame, subset: Sequence[str] = OHLCV_COLUMNS) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in ``subset``."""
    return df.where(all_finite(subset))


def clean_bars(bars: DataFrame) -> DataFrame:
    """Drop incomplete bars and deduplicate by symbol, split and time.

    Rows with the same key are assumed to be identical. Partial aggregation removes duplicates
    before the shuffle, so heavily duplicated bars do not cause skew.
    """
    return drop_incomplete(bars).dropDuplicates(list(BAR_KEYS))


def training(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.where(F.col("split") == TRAIN)


def filter_holdout(df: DataFrame) -> DataFrame:
    """Return the rows in the holdout split."""
    return df.where(F.col("split") == TEST)


def watched_pairs(watchlist: DataFrame) -> DataFrame:
    """Return the ``symbol`` of each watchlist entry with both a ticker and a base currency."""
    return watchlist.select(
        pair_symbol("ticker", "base_currency").alias("symbol")
    ).dropna()


def pair_table(spark: SparkSession, pairs: Pairs) -> DataFrame:
    """Convert ``pairs`` to a DataFrame with a ``symbol`` column."""
    if isinstance(pairs, DataFrame):
        return pairs.select("symbol")
    return create_local_dataframe(
        spark, zip([pairs] if isinstance(pairs, str) else pairs), "symbol string"
    )


def filter_symbols(df: DataFrame, pairs: Pairs | None) -> DataFrame:
    """Filter to ``pairs``: symbol names, a DataFrame with a ``symbol`` column, or None for all."""
    if pairs is None:
        return df
    if isinstance(pairs, DataFrame):
        symbol_lookup = Lookup.stored(pairs.select("symbol"))
        return symbol_lookup.join(df, ["symbol"], "semi").select(*df.columns)
    return df.where(
        F.col("symbol").isin([pairs] if isinstance(pairs, str) else list(pairs))
    )


def filter_date_range(
    bars: DataFrame, start: Column | date, end: Column | date
) -> DataFrame:
    """Keep bars that open between UTC midnight on ``start`` and on ``end``, inclusive."""
    return bars.where(F.col("time").between(utc_midnight(start), utc_midnight(end)))


def time_slices(
    df: DataFrame, column: str, boundaries: Sequence[Column]
) -> Iterator[DataFrame]:
    """Yield consecutive time slices covering ``df``; each ascending boundary starts a new slice."""
    for boundary in boundaries:
        yield df.where(F.col(column) < boundary)
        df = df.where(F.col(column) >= boundary)
    yield df


def with_returns(bars: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Add simple returns and drop bars without one, matching the holdout storage format."""
    return pct_returns()(bars, series).where(F.col("pct_returns").isNotNull())


def trailing_holdout(
    bars: DataFrame,
    as_of: Column | date,
    days: int = HOLDOUT_DAYS,
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Select bars from the ``days`` up to ``as_of`` that have a return within that range."""
    return with_returns(filter_date_range(bars, *holdout_bounds(as_of, days)), series)


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union training and holdout bars, tagging each with its ``split``."""
    return train.withColumn("split", F.lit(TRAIN)).unionByName(
        test.withColumn("split", F.lit(TEST)), allowMissingColumns=True
    )


def split_at(bars: DataFrame, train_end: date) -> DataFrame:
    """Tag bars up to the UTC midnight of ``train_end`` as training, and later ones as holdout."""
    is_training = F.col("time") <= utc_midnight(train_end)
    return bars.withColumn("split", F.when(is_training, TRAIN).otherwise(TEST))


def find_pairs_missing_splits(df: DataFrame) -> DataFrame:
    """Return pairs missing a split, with a presence flag for each split. Null matches neither."""
    split_flags = df.groupBy("symbol").agg(
        *(
            F.bool_or(F.col("split").eqNullSafe(name)).alias(f"has_{name}")
            for name in (TRAIN, TEST)
        )
    )
    return split_flags.where(~(F.col("has_train") & F.col("has_test")))
