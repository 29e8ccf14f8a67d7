"""Technical indicators, each a :class:`~candlemill.operators.calculation.Calculation`.

Apply one with ``bars.transform(sma(50))``, or several in one pass with
``bars.transform(combine_calculations(sma(50), rsi()))``. Rolling windows are row-based, ignore time
gaps, and return null until they are full. Every indicator is computed independently per series.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.prices import gain_loss, log_ratio, price_direction
from candlemill.operators.calculation import (
    Calculation,
    Rolling,
    RunningTotal,
    previous,
    combine_calculations,
)
from candlemill.operators.returns import CLOSE, change, log_return
from candlemill.operators.series import last_rows
from candlemill.schemas import BAR_KEYS, SERIES_KEYS

# After this many bars, the initial value's weight in the slowest standard EMA has decayed to 3e-9.
SCREENING_BARS = 256


def sma(n: int = 12) -> Calculation:
    """Compute ``sma_<n>``, the simple moving average of the last ``n`` closes."""
    closes = _rolling("close", F.col("close"), n)
    return Calculation(CLOSE, {f"sma_{n}": closes.sum() / n}, (closes,))


def ema(span: int = 12) -> Calculation:
    """Compute ``ema_<span>``, seeded with the first close and with alpha ``2 / (span + 1)``."""
    offset = _ema_offset("close", span)
    return Calculation(
        CLOSE, {f"ema_{span}": F.col("close") + offset.value}, totals=(offset,)
    )


def rsi(n: int = 14) -> Calculation:
    """Compute ``rsi_<n>``, gains as a percentage of the sum of the last ``n`` absolute changes.

    Gains and losses are simple sums, not smoothed. The RSI is null if the price did not change.
    """
    gain, _ = gain_loss(change())
    gains = _rolling("rise", gain, n)
    abs_changes = _rolling("move", F.abs(change()), n)
    rsi_value = F.try_divide(gains.sum(), abs_changes.sum()) * 100
    return Calculation(CLOSE, {f"rsi_{n}": rsi_value}, (gains, abs_changes))


def rolling_volatility(n: int = 12) -> Calculation:
    """Compute ``volatility_<n>``, the sample stddev of the last ``n`` log returns, if all exist."""
    returns = _rolling("log_return", log_ratio(F.col("close"), previous("close")), n)
    return Calculation(CLOSE, {f"volatility_{n}": returns.deviation()}, (returns,))


def atr_proxy(n: int = 12) -> Calculation:
    """Compute ``atr_<n>``, the mean high-low range. Unlike true ATR, it ignores the prior close."""
    ranges = _rolling("range", F.col("high") - F.col("low"), n)
    return Calculation(("low", "high"), {f"atr_{n}": ranges.sum() / n}, (ranges,))


def obv() -> Calculation:
    """Compute ``obv`` (on-balance volume), cumulative volume signed by the close's direction."""
    total = RunningTotal("signed_volume", price_direction(change()) * F.col("volume"))
    return Calculation(("close", "volume"), {"obv": total.value}, totals=(total,))


def macd_line(fast: int = 12, slow: int = 26) -> Calculation:
    """Compute ``macd_line``, the fast EMA of the close minus the slow EMA."""
    offsets = _ema_offset("close", fast), _ema_offset("close", slow)
    return Calculation(
        CLOSE, {"macd_line": offsets[0].value - offsets[1].value}, totals=offsets
    )


def macd_hist(fast: int = 12, slow: int = 26, signal: int = 9) -> Calculation:
    """Compute ``macd_hist``, the MACD line minus its own EMA of span ``signal``.

    For spans s != g, the span-g EMA of a span-s EMA is a linear combination of two single EMAs,
    ``((s - 1) * EMA(s) - (g - 1) * EMA(g)) / (s - g)``. One pass over the closes is therefore
    enough, unless ``signal`` equals one of the other spans.
    """
    if signal in (fast, slow):
        offset = _ema_offset("macd_line", signal)
        line = macd_line(fast, slow)
        histogram = {"macd_hist": 0.0 - offset.value}
        return Calculation(("macd_line",), histogram, totals=(offset,), after=(line,))

    offsets = {span: _ema_offset("close", span) for span in (fast, slow, signal)}

    def compute_histogram_term(span: int) -> Column:
        return (offsets[signal].value - offsets[span].value) * (
            (signal - 1) / (span - signal)
        )

    histogram = {
        "macd_hist": compute_histogram_term(fast) - compute_histogram_term(slow)
    }
    return Calculation(CLOSE, histogram, totals=tuple(offsets.values()))


def bollinger_bands(n: int = 20, k: float = 2.0) -> Calculation:
    """Compute ``bb_upper`` and ``bb_lower``, the mean of ``n`` closes +/- ``k`` sample stddevs."""
    closes = _rolling("close", F.col("close"), n)
    middle = closes.sum() / n
    width = closes.deviation() * k
    return Calculation(
        CLOSE, {"bb_upper": middle + width, "bb_lower": middle - width}, (closes,)
    )


def technical_indicators() -> Calculation:
    """Compute the ten standard features, in the order of :data:`candlemill.schemas.FEATURES`."""
    return combine_calculations(
        log_return(),
        sma(),
        ema(),
        rsi(),
        rolling_volatility(),
        atr_proxy(),
        obv(),
        macd_hist(),
        bollinger_bands(),
    )


def latest_indicators(bars: DataFrame, lookback: int = SCREENING_BARS) -> DataFrame:
    """Return each series' latest bar with indicators computed from its last ``lookback`` bars.

    Rolling indicators are exact and exponential ones nearly so. On-balance volume is omitted as it
    depends on the full history. ``bars`` must be complete but may contain duplicates. Each input
    partition is first filtered to its latest timestamps, so the full history is never shuffled.
    """
    partition_window = Window.partitionBy(*SERIES_KEYS, "_partition").orderBy(
        F.desc("time")
    )
    candidate_bars = (
        bars.withColumn("_partition", F.spark_partition_id())
        .withColumn("_rank", F.dense_rank().over(partition_window))
        .where(F.col("_rank") <= lookback)
        .select(*bars.columns)
        .dropDuplicates(list(BAR_KEYS))
    )
    recent_bars = last_rows(candidate_bars, lookback).transform(technical_indicators())
    return recent_bars.where(F.col("age") == 0).drop("age", "obv")


def _rolling(name: str, value: Column, n: int) -> Rolling:
    _check_length(n)
    return Rolling(name, value, n)


def _ema_offset(name: str, span: int) -> RunningTotal:
    """Build a running total equal to a column's EMA minus its current value.

    Summing differences rather than values needs no seed, and is exactly 0 for a constant series.
    """
    _check_length(span)
    total_name = f"{name}_ema_offset_{span}"
    if span == 1:
        return RunningTotal(total_name, F.lit(0.0))
    decay = (span - 1) / (span + 1)
    return RunningTotal(total_name, change(name) * -decay, decay)


def _check_length(n: int) -> None:
    if n < 1:
        raise ValueError(f"an indicator needs a length of at least 1, not {n}")
