"""Jobs that backtest composite indicator strategies on stored bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import COMMISSION_TOLERANCE
from candlemill.operators.levels import CANDIDATE_COLUMNS, LevelGrid
from candlemill.operators.lookups import Lookup
from candlemill.operators.metrics import mark_best
from candlemill.operators.scaling import Scaler, fit_scaler
from candlemill.operators.selection import training
from candlemill.plans.fitting import blend_indicators
from candlemill.schemas import BAR_KEYS
from candlemill.sources.folders import materialize
from candlemill.sources.tables import save_table

# Net returns within this tolerance are tied; the lowest candidate number breaks the tie.
_TIE_TOLERANCE = 1e-9


def backtest_composite(
    bars: DataFrame,
    output: str,
    levels: LevelGrid = LevelGrid(),
    commission: float = COMMISSION_TOLERANCE,
) -> DataFrame:
    """Fit the composite on clean bars, write ``weights`` and run :func:`backtest_signal_levels`."""
    return backtest_signal_levels(
        blend_indicators(bars, output), output, levels, commission
    )


def backtest_signal_levels(
    df: DataFrame,
    output: str,
    levels: LevelGrid = LevelGrid(),
    commission: float = COMMISSION_TOLERANCE,
) -> DataFrame:
    """Backtest every candidate on each series' ``composite`` column, net of commission.

    The signal is the composite standardised on its pair's training rows. In every split,
    ``is_best`` flags the candidate with the highest training net return. Pairs without training
    rows are dropped.

    Writes ``signal_statistics`` and the selected ``levels`` per pair, ``positions`` (each row's
    signal and position under the selected levels) and ``strategies`` (the backtest results).
    """
    statistics = save_table(
        fit_scaler(training(df), ["composite"]), output, "signal_statistics"
    )
    scaled = Scaler(statistics, ["composite"]).apply(df, keep_unfitted=False)
    signals = scaled.select(
        *BAR_KEYS, F.col("composite").alias("signal"), "raw_forward_return"
    )
    history = materialize(levels.with_history(signals), "signals")

    results = materialize(levels.backtest(history, commission), "backtests")
    ranked = mark_best(
        training(results), ["symbol"], merit="net_return", tie=_TIE_TOLERANCE
    )
    best = save_table(
        ranked.where("is_best").select("symbol", *CANDIDATE_COLUMNS), output, "levels"
    )
    with_levels = Lookup.stored(best).join(history, ["symbol"])
    save_table(
        with_levels.select(*BAR_KEYS, "signal", levels.held().alias("held")),
        output,
        "positions",
    )

    joined = results.join(
        best.select("symbol", F.col("candidate").alias("chosen")), "symbol"
    )
    is_best = (F.col("candidate") == F.col("chosen")).alias("is_best")
    return save_table(joined.select(*results.columns, is_best), output, "strategies")
