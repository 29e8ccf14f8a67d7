"""Contemporaneous and lagged return correlations between symbols.

Matched rows are never materialized. Each task takes one time block and two bounded symbol groups,
and computes all pairwise sums with a few matrix products. Spark then aggregates across blocks.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import has_variance
from candlemill.functions.prices import log_ratio
from candlemill.schemas import double_columns_ddl
from candlemill.sources.folders import materialize

BAR_SECONDS = {"Minutely": 60, "15Minutely": 900, "Hourly": 3_600, "Daily": 86_400}
MIN_MATCHES = 20
PAIRS_PER_GROUP = 256
BARS_PER_BLOCK = 4_096

_LEAD_LAG_KEYS = ("frequency", "symbol_a", "symbol_b", "lag_bars")
# The exponents (p, q) of each sum of a**p * b**q over two symbols' matched returns.
_POWERS = {
    "n": (0, 0),
    "a": (1, 0),
    "b": (0, 1),
    "aa": (2, 0),
    "ab": (1, 1),
    "bb": (0, 2),
}
_SUMS_SCHEMA = f"frequency string, symbol_a string, symbol_b string, lag_bars int, {double_columns_ddl(_POWERS)}"
# A stddev from sums of squares has rounding error as if the values were this many times their mean.
_CANCELLATION_FACTOR = 1e6


def adjacent_returns(bars: DataFrame) -> DataFrame:
    """Compute the log return (``value``) between consecutive bars, keyed by time ``step``.

    Each bar's ``frequency`` must be in ``BAR_SECONDS``. Gaps are not filled, and no return spans one.
    """
    seconds = F.coalesce(
        *(F.when(F.col("frequency") == f, n) for f, n in BAR_SECONDS.items())
    )
    step = F.floor(F.unix_seconds("time") / seconds).alias("step")
    closes = materialize(bars.select("frequency", "symbol", step, "close"), "closes")
    previous_closes = closes.selectExpr(
        "frequency", "symbol", "step + 1 as step", "close as before"
    )
    value = log_ratio(F.col("close"), F.col("before")).alias("value")
    join_keys = ["frequency", "symbol", "step"]
    return closes.join(previous_closes, join_keys).select(*join_keys, value).dropna()


def lead_lag(
    bars: DataFrame,
    lags: Sequence[int] = (0, 1),
    group_pairs: int = PAIRS_PER_GROUP,
    block_bars: int = BARS_PER_BLOCK,
) -> DataFrame:
    """Compute the ``correlation`` of ``symbol_a``'s returns with ``symbol_b``'s ``lag_bars`` later.

    Returns one row per frequency, ordered pair of symbols and lag where ``n_matches`` is nonzero.
    The correlation is null with fewer than ``MIN_MATCHES`` matches, or if either side is constant.
    """
    returns = materialize(adjacent_returns(bars), "returns")
    n_groups = max(
        1, math.ceil(returns.select("symbol").distinct().count() / group_pairs)
    )

    def group_by_tile(df: DataFrame, group_col: str, other_group_col: str):
        replicated_df = df.select(
            "*",
            F.floor(F.col("step") / block_bars).alias("block"),
            F.pmod(F.hash("symbol"), F.lit(n_groups)).alias(group_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias(other_group_col),
        )
        return replicated_df.groupBy("frequency", "block", "group_a", "group_b")

    returns_by_lag = returns.withColumn("lag_bars", F.explode(F.lit(list(lags))))
    followers = returns_by_lag.withColumn("step", F.col("step") - F.col("lag_bars"))
    cogrouped = group_by_tile(returns, "group_a", "group_b").cogroup(
        group_by_tile(followers, "group_b", "group_a")
    )
    pairwise_sums = cogrouped.applyInArrow(_compute_pairwise_sums, _SUMS_SCHEMA).where(
        "symbol_a != symbol_b"
    )

    n, a, b, aa, ab, bb = (F.sum(name) for name in _POWERS)
    stddev_a, a_has_variance = _stddev_from_moments(a / n, aa / n)
    stddev_b, b_has_variance = _stddev_from_moments(b / n, bb / n)
    raw_correlation = F.try_divide(ab / n - a / n * b / n, stddev_a * stddev_b)
    clamped = F.least(F.greatest(raw_correlation, F.lit(-1.0)), F.lit(1.0))
    correlation = F.when((n >= MIN_MATCHES) & a_has_variance & b_has_variance, clamped)
    return pairwise_sums.groupBy(*_LEAD_LAG_KEYS).agg(
        n.cast("long").alias("n_matches"), correlation.alias("correlation")
    )


def _stddev_from_moments(mean: Column, mean_square: Column) -> tuple[Column, Column]:
    """Return the standard deviation and whether it exceeds floating-point rounding error."""
    stddev = F.sqrt(F.greatest(mean_square - mean**2, F.lit(0.0)))
    return stddev, has_variance(
        stddev, F.greatest(F.abs(mean) * _CANCELLATION_FACTOR, F.lit(1.0))
    )


def _compute_pairwise_sums(leaders: pa.Table, followers: pa.Table) -> pa.Table:
    steps = np.union1d(leaders["step"], followers["step"])
    leader_keys, x = _build_power_matrices(leaders, ["frequency", "symbol"], steps)
    follower_keys, y = _build_power_matrices(followers, ["symbol", "lag_bars"], steps)
    sums = [x[p].T @ y[q] for p, q in _POWERS.values()]
    i, j = sums[0].nonzero()
    columns = [*leader_keys.take(i), *follower_keys.take(j), *(s[i, j] for s in sums)]
    return pa.table(columns, [*_LEAD_LAG_KEYS, *_POWERS])


def _build_power_matrices(
    returns: pa.Table, keys: list[str], steps: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return the distinct ``keys`` and powers 0, 1 and 2 of their returns by step; 0 if missing."""
    series = returns.group_by(keys, use_threads=False).aggregate(
        [("step", "list"), ("value", "list")]
    )
    powers = np.zeros((3, len(steps), len(series)))
    for col_index, (series_steps, values) in enumerate(
        zip(series["step_list"], series["value_list"])
    ):
        row_indices = steps.searchsorted(series_steps.values)
        powers[:, row_indices, col_index] = (
            values.values.to_numpy() ** np.arange(3)[:, None]
        )
    return series.select(keys), powers
