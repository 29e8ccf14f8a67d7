"""Correlations of indicators with each other and with the forward return."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.numbers import STANDARDISED_MAGNITUDE, has_variance
from candlemill.operators.calculation import combine_calculations
from candlemill.operators.comoments import compute_comoments
from candlemill.operators.indicators import ema, rsi, sma
from candlemill.operators.returns import forward_return
from candlemill.operators.series import BY_SYMBOL
from candlemill.schemas import OHLCV_COLUMNS, FEATURES, MODEL_INPUTS, TEST, TRAIN

# Minimum number of rows required to report a correlation.
MIN_ROWS = 20


def pearson(x: str, y: str, x_scale: Column | float, y_scale: Column | float) -> Column:
    """Aggregate two non-null columns into their Pearson correlation.

    The result is null if there are too few rows or either column is constant. Each scale is the
    magnitude of the column's source values, used to distinguish real variance from rounding error.
    """
    stddevs = F.stddev_pop(x), F.stddev_pop(y)
    is_defined = F.count("*") >= MIN_ROWS
    for name, stddev, scale in zip((x, y), stddevs, (x_scale, y_scale)):
        is_defined &= has_variance(stddev, F.greatest(F.abs(F.avg(name)), F.lit(scale)))
    return F.when(
        is_defined, _clip(F.try_divide(F.covar_pop(x, y), stddevs[0] * stddevs[1]))
    )


def indicator_ranking(features: DataFrame) -> DataFrame:
    """Rank each symbol's features by absolute training correlation with the forward return.

    The holdout correlation is also reported but does not affect the rank.
    """
    long_df = features.unpivot(
        ["symbol", "split", "forward_return"], list(FEATURES), "feature", "x"
    )
    correlation = pearson(
        "x", "forward_return", STANDARDISED_MAGNITUDE, STANDARDISED_MAGNITUDE
    )
    split_stats = long_df.groupBy("symbol", "feature", "split").agg(
        F.count("*").alias("n"), correlation.alias("corr")
    )

    def get_split_stat(split: str, name: str) -> Column:
        return F.max(F.when(F.col("split") == split, F.col(name)))

    pivoted_df = (
        split_stats.repartition("symbol")
        .groupBy("symbol", "feature")
        .agg(
            *(
                F.zeroifnull(get_split_stat(split, "n")).alias(f"n_{split}")
                for split in (TRAIN, TEST)
            ),
            *(
                get_split_stat(split, "corr").alias(f"{split}_corr")
                for split in (TRAIN, TEST)
            ),
        )
    )
    abs_corr_desc = F.round(F.abs("train_corr"), 6).desc_nulls_last()
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(abs_corr_desc, "feature")
    )
    return pivoted_df.where(F.col("n_train") >= MIN_ROWS).withColumn("rank", rank)


def window_sweep(bars: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Compute the correlation with the forward log return per symbol, indicator and window length.

    The indicators are close minus SMA, close minus EMA, and RSI. All lengths are computed in a
    single pass over one clean series per symbol.
    """
    indicators = combine_calculations(
        forward_return(), *(factory(n) for n in lengths for factory in (sma, ema, rsi))
    )
    wide_df = indicators(bars.select("symbol", "time", "close"), BY_SYMBOL)
    formulas = {
        "sma_gap": "close - sma_{}",
        "ema_gap": "close - ema_{}",
        "rsi": "rsi_{}",
    }
    param_grid = [(name, n) for name in formulas for n in lengths]
    values = F.posexplode(
        F.array(*(F.expr(formulas[name].format(n)) for name, n in param_grid))
    )
    long_df = wide_df.select(
        "symbol", "close", "raw_forward_return", values.alias("i", "x")
    )

    # Group rows with nulls separately so that symbols with no valid rows are still reported.
    is_valid = (F.isnotnull("x") & F.isnotnull("raw_forward_return")).alias("usable")
    correlation = pearson("x", "raw_forward_return", F.max(F.abs("close")), 1.0)
    stats_df = long_df.groupBy("symbol", "i", is_valid).agg(
        F.count("*").alias("n"), correlation.alias("corr")
    )
    merged_df = stats_df.groupBy("symbol", "i").agg(
        F.expr("max(if(usable, n, 0)) as n_rows"),
        F.expr("max(if(usable, corr, null)) as correlation"),
    )
    indicator, n_window = (
        F.get(F.lit(list(column)), "i") for column in zip(*param_grid)
    )
    return merged_df.select(
        "symbol",
        indicator.alias("indicator"),
        n_window.alias("n_window"),
        "n_rows",
        "correlation",
    )


def feature_correlation(
    df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Compute pairwise correlations per symbol with enough rows; null if an input is constant."""
    n_inputs = len(inputs)
    names = F.lit(list(inputs))
    scales = F.lit(
        [0.0 if name in OHLCV_COLUMNS else STANDARDISED_MAGNITUDE for name in inputs]
    )
    entries = (
        compute_comoments(df, inputs)
        .where(F.col("n_rows") >= MIN_ROWS)
        .select("*", F.posexplode("scatter").alias("entry", "product"))
    )
    a = F.floor(F.col("entry") / n_inputs).cast("int")
    b = F.col("entry") % n_inputs
    stddev_a, stddev_b = (
        F.sqrt(F.get("scatter", i * (n_inputs + 1)) / F.col("n_rows")) for i in (a, b)
    )
    scale_a, scale_b = (
        F.greatest(F.abs(F.get("mean", i)), F.get(scales, i)) for i in (a, b)
    )
    correlation = F.when(
        has_variance(stddev_a, scale_a) & has_variance(stddev_b, scale_b),
        _clip(F.try_divide(F.col("product") / F.col("n_rows"), stddev_a * stddev_b)),
    )
    return entries.where(a < b).select(
        "symbol",
        F.get(names, a).alias("feature_a"),
        F.get(names, b).alias("feature_b"),
        "n_rows",
        correlation.alias("correlation"),
    )


def _clip(correlation: Column) -> Column:
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
