"""Backtesting and selection of indicator strategies per series and period.

Each indicator gives an up, down or neutral signal per bar. A strategy takes the majority vote of a
set of indicators, follows or fades it, and trades long-only or long/short. Signals are packed into
two bitmasks, so bars can be aggregated by signal transition before any strategy is evaluated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.prices import COMMISSION_TOLERANCE
from candlemill.functions.times import time_bucket
from candlemill.operators.calculation import (
    Calculation,
    following,
    previous,
    combine_calculations,
)
from candlemill.operators.indicators import bollinger_bands, ema, macd_hist, rsi
from candlemill.operators.metrics import predicted_class
from candlemill.operators.returns import forward_return, log_return
from candlemill.schemas import BAR_KEYS, SERIES_KEYS

# The (up, down) conditions for each indicator, using only data available at the bar's close.
SIGNALS = {
    "momentum": ("log_return > 0", "log_return < 0"),
    "trend": ("close > ema_12", "close < ema_12"),
    "macd": ("macd_hist > 0", "macd_hist < 0"),
    "rsi": ("rsi_14 > 70", "rsi_14 < 30"),
    "bands": ("close > bb_upper", "close < bb_lower"),
}


def backtest(
    bars: DataFrame, period: str = "Monthly", commission: float = COMMISSION_TOLERANCE
) -> DataFrame:
    """Backtest every strategy on clean bars, summing log returns per series and period.

    A position is taken at a bar's close and earns the next bar's return, and each unit traded
    costs ``commission``. Every period starts and ends flat to avoid look-ahead across periods.
    """
    return backtest_signals(compute_signals(bars, period), commission)


def compute_signals(bars: DataFrame, period: str) -> DataFrame:
    """Compute the ``period``, forward return and up/down signal bitmasks for each clean bar."""
    next_time = Calculation((), {"next_time": following("time")}, looks_ahead=True)
    indicators = combine_calculations(
        log_return(),
        ema(),
        macd_hist(),
        rsi(),
        bollinger_bands(),
        forward_return(),
        next_time,
    )
    enriched = indicators(bars.select(*BAR_KEYS, "close"))
    enriched = enriched.withColumn("period", time_bucket("time", period))
    can_trade = (time_bucket("next_time", period) == F.col("period")) & (
        F.col("close") > 0
    )

    def build_mask(side: int) -> Column:
        bits = (
            f"if({conditions[side]}, {1 << bit}, 0)"
            for bit, conditions in enumerate(SIGNALS.values())
        )
        return F.when(can_trade, F.expr(" + ".join(bits))).otherwise(0)

    masks = build_mask(0).alias("ups"), build_mask(1).alias("downs")
    return enriched.select(*BAR_KEYS, "close", "period", "raw_forward_return", *masks)


def position(up_col: str, down_col: str) -> Column:
    """Return the position (-1, 0 or 1) of the row's ``strategy`` given the two signal bitmasks.

    A strategy ID encodes its sides in bit 0, its style in bit 1 and its indicators in higher bits.
    """
    indicator_mask, is_fade, is_long_only = _decode_strategy()
    votes = [
        F.bit_count(F.col(name).bitwiseAND(indicator_mask))
        for name in (up_col, down_col)
    ]
    side = F.signum(votes[0] - votes[1]).cast("int") * F.when(is_fade, -1).otherwise(1)
    return F.when(is_long_only, F.greatest(side, F.lit(0))).otherwise(side)


def backtest_signals(signals: DataFrame, commission: float) -> DataFrame:
    """Run the :func:`backtest` on precomputed signals from :func:`compute_signals`."""
    indicator_mask, is_fade, is_long_only = _decode_strategy()
    strategy_transitions = _aggregate_signal_transitions(signals).withColumn(
        "strategy", F.explode(F.sequence(F.lit(4), F.lit(4 * 2 ** len(SIGNALS) - 1)))
    )
    positions = strategy_transitions.withColumns(
        {
            "held": position("ups", "downs"),
            "was_held": position("ups_before", "downs_before"),
        }
    )
    results = positions.groupBy(*SERIES_KEYS, "period", "strategy").agg(
        F.sum("n_bars").alias("n_bars"),
        F.sum(F.abs(F.col("held") - F.col("was_held")) * F.col("n_bars")).alias(
            "n_trades"
        ),
        F.sum(F.col("held") * F.col("earned")).alias("gross_return"),
        F.sum("earned").alias("market_return"),
    )
    names = (
        F.when(F.getbit(indicator_mask, F.lit(bit)) == 1, name)
        for bit, name in enumerate(SIGNALS)
    )
    return results.withColumns(
        {
            "indicators": F.concat_ws("+", *names),
            "style": F.when(is_fade, "fade").otherwise("follow"),
            "sides": F.when(is_long_only, "long_only").otherwise("long_short"),
            "net_return": F.col("gross_return") - F.col("n_trades") * commission,
        }
    )


def get_best_strategies(results: DataFrame) -> DataFrame:
    """Return the best strategy that traded per series and period; ties go to fewer indicators.

    If no strategy traded, the period's row has null strategy columns.
    """
    has_trades = F.col("n_trades") > 0
    n_indicators = F.bit_count(F.shiftright("strategy", 2))
    rank_window = Window.partitionBy(*SERIES_KEYS, "period").orderBy(
        F.desc(has_trades),
        F.desc(F.rint(F.col("net_return") * 1e9)),
        n_indicators,
        "strategy",
    )
    best = results.withColumn("place", F.row_number().over(rank_window)).where(
        "place = 1"
    )
    strategy_columns = "strategy", "indicators", "style", "sides"
    return best.drop("place").withColumns(
        {name: F.when(has_trades, F.col(name)) for name in strategy_columns}
    )


def select_strategies(results: DataFrame) -> DataFrame:
    """Return the strategies from :func:`get_best_strategies` with their next-period returns.

    ``worth_trading`` flags a positive net return. ``net_return`` is in-sample, as the strategy is
    selected on it; ``next_net_return`` is the out-of-sample return from trading that strategy.
    """
    strategy_window = Window.partitionBy(*SERIES_KEYS, "strategy").orderBy("period")
    with_next_period = results.withColumns(
        {
            f"next_{name}": F.lead(name).over(strategy_window)
            for name in ("period", "net_return")
        }
    )
    return get_best_strategies(with_next_period).select(
        *SERIES_KEYS,
        "period",
        "n_bars",
        "indicators",
        "style",
        "sides",
        "n_trades",
        "gross_return",
        "net_return",
        "market_return",
        (F.col("net_return") > 0).alias("worth_trading"),
        "next_period",
        F.when(F.col("n_trades") > 0, F.col("next_net_return")).alias(
            "next_net_return"
        ),
    )


def backtest_predictions(
    scored: DataFrame, commission: float = COMMISSION_TOLERANCE
) -> DataFrame:
    """Backtest each series, holding a long position only while ``probability`` predicts a rise.

    ``scored`` must contain every bar of the series with its ``raw_forward_return``. No position is
    held on a bar that lacks either value, so the series ends flat. Returns are summed log returns.
    """
    next_return = F.col("raw_forward_return")
    long_position = F.zeroifnull(
        F.when(next_return.isNotNull(), predicted_class("probability"))
    ).alias("held")
    turnover = {"traded": F.abs(F.col("held") - F.zeroifnull(previous("held")))}
    positions = scored.select(*BAR_KEYS, next_return, long_position).transform(
        Calculation(("held",), turnover)
    )
    gross_return = F.zeroifnull(F.sum(F.col("held") * next_return))
    return positions.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n_bars"),
        F.sum("held").alias("n_long"),
        F.sum("traded").alias("n_trades"),
        gross_return.alias("gross_return"),
        (gross_return - F.sum("traded") * commission).alias("net_return"),
        F.zeroifnull(F.sum(next_return)).alias("market_return"),
    )


def _decode_strategy() -> tuple[Column, Column, Column]:
    strategy = F.col("strategy")
    return F.shiftright(strategy, 2), strategy % 4 >= 2, strategy % 2 == 0


def _aggregate_signal_transitions(signals: DataFrame) -> DataFrame:
    """Count bars and sum forward returns per series, period and signal transition."""
    lagged_masks = {
        f"{name}_before": F.zeroifnull(previous(name)) for name in ("ups", "downs")
    }
    transitions = signals.drop("close").transform(
        Calculation(("ups", "downs"), lagged_masks)
    )
    return transitions.groupBy(
        *SERIES_KEYS, "period", "ups", "downs", *lagged_masks
    ).agg(
        F.count("*").alias("n_bars"),
        F.zeroifnull(F.sum("raw_forward_return")).alias("earned"),
    )
