"""Close-to-close price changes, returns and volatility."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.prices import (
    gain_loss,
    log_ratio,
    price_direction,
    simple_return,
)
from candlemill.functions.times import time_bucket
from candlemill.operators.calculation import Calculation, following, previous
from candlemill.operators.quantiles import approx_percentiles
from candlemill.operators.series import BY_SYMBOL, Series

CLOSE = ("close",)
RETURN_MOMENTS_SCHEMA = (
    "symbol string, time timestamp, n_bars bigint, last_time timestamp, first_close double, "
    "last_close double, n bigint, mean double, variance double"
)


def change(name: str = "close") -> Column:
    """Return an input column's difference from the previous row, for use inside a calculation."""
    return F.col(name) - previous(name)


def price_diff(name: str = "close") -> Calculation:
    """Compute ``price_diff`` from the previous row, with ``gain``, ``loss`` and ``direction``."""
    diff = change(name)
    gain, loss = gain_loss(diff)
    columns = {
        "price_diff": diff,
        "gain": gain,
        "loss": loss,
        "direction": price_direction(diff),
    }
    return Calculation((name,), columns)


def pct_returns() -> Calculation:
    """Compute ``pct_returns`` as a fraction; null on the first row and after a zero close."""
    return Calculation(
        CLOSE, {"pct_returns": simple_return(F.col("close"), previous("close"))}
    )


def log_return() -> Calculation:
    """Compute ``log_return``; null on the first row or if either close is not positive."""
    return Calculation(
        CLOSE, {"log_return": log_ratio(F.col("close"), previous("close"))}
    )


def forward_return() -> Calculation:
    """``raw_forward_return``: the next row's log return, the quantity that models predict."""
    next_return = log_ratio(following("close"), F.col("close"))
    return Calculation(CLOSE, {"raw_forward_return": next_return}, looks_ahead=True)


def return_volatility(bars: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Compute ``n_bars``, ``n_returns`` and the sample stddev of simple returns per series.

    The ``volatility`` is at the bars' own frequency, not annualised, and null with fewer than two
    returns.
    """
    returns = pct_returns()(bars.select(*series.keys, "time", "close"), series)
    return returns.groupBy(*series.keys).agg(
        F.count("*").alias("n_bars"),
        F.count("pct_returns").alias("n_returns"),
        F.stddev_samp("pct_returns").alias("volatility"),
    )


def return_moments(bars: DataFrame, period: str) -> DataFrame:
    """Compute first and last closes and intra-period return moments per symbol and calendar period."""
    bucketed_bars = bars.withColumn("period", time_bucket("time", period))
    period_window = Window.partitionBy("period", "symbol").orderBy("time")
    intra_period_return = simple_return(
        F.col("close"), F.lag("close").over(period_window)
    )
    return (
        bucketed_bars.withColumn("inside", intra_period_return)
        .groupBy("symbol", "period")
        .agg(
            F.count("*").alias("n_bars"),
            F.max("time").alias("last_time"),
            F.min_by("close", "time").alias("first_close"),
            F.max_by("close", "time").alias("last_close"),
            F.count("inside").alias("n"),
            F.avg("inside").alias("mean"),
            F.var_pop("inside").alias("variance"),
        )
        .withColumnRenamed("period", "time")
    )


def volatility_from_moments(moments: DataFrame) -> DataFrame:
    """Compute ``n_bars``, ``last_time`` and ``volatility`` per symbol from :func:`return_moments`.

    The return across each period boundary is included as an additional observation.
    """
    previous_close = F.lag("last_close").over(
        Window.partitionBy("symbol").orderBy("time")
    )
    with_boundary_df = moments.withColumn(
        "link", simple_return(F.col("first_close"), previous_close)
    )
    n = F.col("n")
    mean = F.col("mean")
    boundary_return = F.col("link")
    n_returns = n + boundary_return.isNotNull().cast("int")
    return_sum = F.zeroifnull(n * mean) + F.zeroifnull(boundary_return)
    symbol_window = Window.partitionBy("symbol")
    with_mean_df = with_boundary_df.withColumn(
        "centre",
        F.try_divide(
            F.sum(return_sum).over(symbol_window), F.sum(n_returns).over(symbol_window)
        ),
    )
    period_sum_squares = n * (F.col("variance") + (mean - F.col("centre")) ** 2)
    sum_squares = F.sum(
        F.zeroifnull(period_sum_squares)
        + F.zeroifnull((boundary_return - F.col("centre")) ** 2)
    )
    degrees_of_freedom = F.sum(n_returns) - 1
    return with_mean_df.groupBy("symbol").agg(
        F.sum("n_bars").alias("n_bars"),
        F.max("last_time").alias("last_time"),
        F.when(degrees_of_freedom > 0, F.sqrt(sum_squares / degrees_of_freedom)).alias(
            "volatility"
        ),
    )


def return_quantiles(
    bars: DataFrame,
    percentiles: Sequence[int],
    rank_error: float,
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Compute approximate percentiles of each series' simple returns."""
    returns = pct_returns()(bars.select(*series.keys, "time", "close"), series)
    estimates = approx_percentiles(
        returns, "pct_returns", series.keys, percentiles, rank_error
    )
    return estimates.withColumnsRenamed({"n": "n_returns", "estimate": "return_value"})
