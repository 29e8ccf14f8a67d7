"""Data quality reports for landed klines, stored series and their features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import all_finite
from candlemill.functions.prices import simple_return
from candlemill.functions.times import MICROS_PER_MINUTE, utc_date
from candlemill.operators.calculation import Calculation, Rolling, previous
from candlemill.operators.lookups import Lookup
from candlemill.operators.returns import CLOSE, change
from candlemill.operators.selection import filter_holdout, training
from candlemill.operators.series import Series
from candlemill.schemas import BAR_KEYS, OHLCV_COLUMNS, FEATURES, SERIES_KEYS

# 2**14 HyperLogLog registers give a standard error under 1%.
_COVERAGE_SKETCH_BITS = 14
_EXTREME_DEVIATIONS = 3


def series_quality(raw_bars: DataFrame, flat_lookback: int = 14) -> DataFrame:
    """Count, per series of raw bars, the quality issues that break or shorten the feature table.

    A bar is flat if its close hasn't changed in ``flat_lookback`` rows, which leaves RSI undefined.
    """
    open_, close, low, high = (F.col(name) for name in ("open", "close", "low", "high"))
    is_inconsistent = (low > F.least(open_, close)) | (high < F.greatest(open_, close))
    is_complete = F.col("complete")
    bars = (
        raw_bars.withColumn("complete", all_finite(OHLCV_COLUMNS).eqNullSafe(True))
        .groupBy(*BAR_KEYS, "complete")
        .agg(
            F.count("*").alias("copies"),
            F.max(close).alias("close"),
            F.max(is_inconsistent).alias("inconsistent"),
            F.max(F.col("volume") == 0).alias("no_volume"),
        )
    )
    abs_changes = Rolling("move", F.abs(change()), flat_lookback)
    flag_flat_bars = Calculation(
        CLOSE, {"flat": abs_changes.sum() == 0}, (abs_changes,)
    )
    # Treat incomplete bars as separate series so that all counts are computed in one pass.
    return (
        flag_flat_bars(bars, Series(keys=(*SERIES_KEYS, "complete")))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum("copies").alias("n_rows"),
            F.sum(F.col("copies") - 1).alias("n_repeats"),
            F.count_if(~is_complete).alias("n_incomplete"),
            F.count_if(is_complete & (close <= 0)).alias("n_bad_close"),
            F.count_if(is_complete & F.col("inconsistent")).alias("n_inconsistent"),
            F.count_if(is_complete & F.col("no_volume")).alias("n_zero_volume"),
            F.count_if(is_complete & F.col("flat")).alias("n_flat"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Find gaps in cleaned minute series, where consecutive bars are at least two minutes apart."""
    elapsed_micros = F.unix_micros("time") - F.unix_micros(previous("time"))
    columns = {
        "gap_after": previous("time"),
        "gap_before": F.col("time"),
        "missing_minutes": F.call_function(
            "div", elapsed_micros, F.lit(MICROS_PER_MINUTE)
        )
        - 1,
        "gap_return": simple_return(F.col("close"), previous("close")),
    }
    intervals = bars.select(*BAR_KEYS, "close").transform(Calculation(CLOSE, columns))
    return intervals.where(F.col("missing_minutes") > 0).drop("time", "close")


def split_overlap(bars: DataFrame) -> DataFrame:
    """Count the holdout bars within the training time range, for each symbol with both splits.

    These bars indicate data leakage, because the scaler and the models were fitted on that range.
    """
    bounds = F.min("time").alias("train_start"), F.max("time").alias("train_end")
    train_ranges = Lookup.computed(training(bars).groupBy("symbol").agg(*bounds))
    return (
        train_ranges.join(filter_holdout(bars), ["symbol"])
        .groupBy("symbol", "train_start", "train_end")
        .agg(
            F.min("time").alias("test_start"),
            F.count("*").alias("n_test"),
            F.count_if(F.expr("time between train_start and train_end")).alias(
                "n_overlapping"
            ),
        )
    )


def feature_drift(features: DataFrame) -> DataFrame:
    """Summarize holdout z-scores, relative to the training data, per symbol and feature.

    Without drift ``mean`` is near 0 and ``deviation`` near 1. ``share_extreme`` is the fraction of
    values beyond three standard deviations, where a model has almost no training data.
    """
    z_scores = filter_holdout(features).unpivot(
        ["symbol"], list(FEATURES), "feature", "z"
    )
    return z_scores.groupBy("symbol", "feature").agg(
        F.count("*").alias("n_rows"),
        F.avg("z").alias("mean"),
        F.stddev_pop("z").alias("deviation"),
        F.avg((F.abs("z") > _EXTREME_DEVIATIONS).cast("int")).alias("share_extreme"),
    )


def landed_coverage(versions: DataFrame) -> DataFrame:
    """Count landed lines and estimate their distinct timestamps, per symbol and month.

    Only fixed-size HyperLogLog sketches are shuffled, and duplicate candles don't change them.
    """
    sketch = F.hll_sketch_agg(F.unix_micros("time"), _COVERAGE_SKETCH_BITS)
    # A union is estimated from its registers alone, so the result is independent of row order.
    estimate = F.hll_sketch_estimate(F.hll_union(sketch, sketch))
    return versions.groupBy(
        "symbol", F.trunc(utc_date("time"), "month").alias("month_start")
    ).agg(
        F.count("*").alias("n_lines"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        estimate.alias("n_minutes"),
    )
