"""Walk-forward portfolio backtest on holdout data, using each symbol's previous best strategy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.prices import COMMISSION_TOLERANCE
from candlemill.functions.times import utc_date
from candlemill.operators import strategies
from candlemill.operators.calculation import Calculation, following, previous
from candlemill.operators.lookups import Lookup
from candlemill.operators.returns import return_volatility
from candlemill.operators.selection import filter_holdout, training
from candlemill.operators.series import CUMULATIVE_FRAME
from candlemill.schemas import BAR_KEYS, TEST, TRAIN
from candlemill.sources.folders import materialize

MIN_VOLATILITY = 1e-12


def portfolio_equity(
    bars: DataFrame, period: str = "Monthly", commission: float = COMMISSION_TOLERANCE
) -> DataFrame:
    """Compute ``n_trades``, ``equity`` and ``drawdown`` for each UTC ``day`` of the holdout data.

    An initial capital of 1 is allocated once across symbols, weighted by inverse training
    volatility. Each symbol trades its best strategy of the previous period to avoid look-ahead bias.
    """
    train_test_bars = bars.where(F.col("split").isin(TRAIN, TEST))
    signals = materialize(
        strategies.compute_signals(train_test_bars, period), "readings"
    )
    weights = Lookup.computed(_inverse_volatility_weights(signals))
    daily_results = weights.join(_daily_results(signals, commission), ["symbol"])

    symbol_window = (
        Window.partitionBy("symbol").orderBy("day").rowsBetween(*CUMULATIVE_FRAME)
    )
    symbol_equity = F.col("share") * F.exp(F.sum("net_return").over(symbol_window))
    gains = daily_results.withColumn(
        "gain", symbol_equity * -F.expm1(-F.col("net_return"))
    )
    daily_totals = gains.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in ("n_trades", "gain"))
    )

    # An unpartitioned window is safe here: only one row per calendar day remains.
    portfolio_window = Window.orderBy("day").rowsBetween(*CUMULATIVE_FRAME)
    equity_curve = daily_totals.select(
        "day", "n_trades", (1 + F.sum("gain").over(portfolio_window)).alias("equity")
    )
    peak = F.greatest(F.max("equity").over(portfolio_window), F.lit(1.0))
    return equity_curve.withColumn("drawdown", 1 - F.col("equity") / peak)


def _inverse_volatility_weights(bars: DataFrame) -> DataFrame:
    """Compute the weight (``share``) of each symbol with a holdout and nonzero training volatility."""
    volatilities = return_volatility(training(bars)).where(
        F.col("volatility") > MIN_VOLATILITY
    )
    constituents = volatilities.join(
        filter_holdout(bars).select("symbol").distinct(), "symbol"
    )
    inverse_vol = 1 / F.col("volatility")
    return constituents.select(
        "symbol",
        (inverse_vol / F.sum(inverse_vol).over(Window.partitionBy())).alias("share"),
    )


def _daily_results(signals: DataFrame, commission: float) -> DataFrame:
    """Count entries and exits and sum log returns net of commission, per symbol and holdout day."""
    best_strategies = strategies.get_best_strategies(
        strategies.backtest_signals(signals, commission)
    )
    strategy_lookup = Lookup.computed(_previous_best_strategies(best_strategies))
    position = F.zeroifnull(strategies.position("ups", "downs"))
    positions = strategy_lookup.join(
        filter_holdout(signals), ["symbol", "period"], "left"
    ).select(*BAR_KEYS, "raw_forward_return", position.alias("held"))
    held_position = F.col("held")
    is_entry, is_exit = (
        held_position != F.zeroifnull(shift("held")) for shift in (previous, following)
    )
    n_trades = F.abs(held_position) * (is_entry.cast("int") + is_exit.cast("int"))
    trades = Calculation(("held",), {"n_trades": n_trades}, looks_ahead=True)(positions)
    net_return = (
        held_position * F.zeroifnull("raw_forward_return")
        - F.col("n_trades") * commission
    )
    return trades.groupBy("symbol", utc_date("time").alias("day")).agg(
        F.sum("n_trades").alias("n_trades"), F.sum(net_return).alias("net_return")
    )


def _previous_best_strategies(best_strategies: DataFrame) -> DataFrame:
    """Return each symbol's best ``strategy`` from the previous period.

    If a period appears in both splits, the holdout's strategy takes precedence.
    """
    best_per_period = best_strategies.groupBy("symbol", "period").agg(
        F.max_by("strategy", F.col("split") == TEST).alias("strategy")
    )
    return best_per_period.withColumn(
        "strategy",
        F.lag("strategy").over(Window.partitionBy("symbol").orderBy("period")),
    )
