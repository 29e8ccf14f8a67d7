"""DuckDB reference SQL for the return and indicator queries."""

from candlemill.queries.standing_sql import (
    CLEAN_BARS,
    SERIES_WINDOW,
    OHLCV_SQL,
    TRAINING_BARS,
    resample_sql,
    simple_return_sql,
)

FEATURE_COLUMNS = "log_return, sma_12, ema_12, rsi_14, volatility_12, atr_12, obv, macd_hist, bb_upper, bb_lower"


def with_price_changes(bars: str) -> str:
    """Return SQL that adds a 1-based row number ``n``, ``change`` and ``log_return`` to ``bars``."""
    return f"""
    SELECT *, row_number() OVER w AS n, close - lag(close) OVER w AS change,
        CASE WHEN close > 0 AND lag(close) OVER w > 0
             THEN ln(close / lag(close) OVER w) END AS log_return
    FROM ({bars}) WINDOW w AS ({SERIES_WINDOW})
    """


def with_indicators(bars: str) -> str:
    """Return SQL that adds the ten unscaled features to ``bars``."""
    return f"""
    WITH RECURSIVE moved AS MATERIALIZED ({with_price_changes(bars)}), averages AS (
        SELECT symbol, split, n, close AS fast, close AS slow, 0::DOUBLE AS signal
        FROM moved WHERE n = 1
        UNION ALL
        SELECT m.symbol, m.split, m.n,
            a.fast + (m.close - a.fast) * 2 / 13 AS next_fast,
            a.slow + (m.close - a.slow) * 2 / 27 AS next_slow,
            a.signal + (next_fast - next_slow - a.signal) * 2 / 10
        FROM averages a JOIN moved m ON m.symbol = a.symbol AND m.split = a.split AND m.n = a.n + 1
    )
    SELECT symbol, split, time, {OHLCV_SQL}, log_return,
        CASE WHEN n >= 12 THEN avg(close) OVER w12 END AS sma_12,
        fast AS ema_12,
        CASE WHEN n >= 15 THEN 100 * sum(greatest(change, 0)) OVER w14
            / nullif(sum(abs(change)) OVER w14, 0) END AS rsi_14,
        CASE WHEN count(log_return) OVER w12 = 12
             THEN stddev_samp(log_return) OVER w12 END AS volatility_12,
        CASE WHEN n >= 12 THEN avg(high - low) OVER w12 END AS atr_12,
        sum(coalesce(sign(change), 0) * volume) OVER w AS obv,
        fast - slow - signal AS macd_hist,
        CASE WHEN n >= 20
             THEN avg(close) OVER w20 + 2 * stddev_samp(close) OVER w20 END AS bb_upper,
        CASE WHEN n >= 20
             THEN avg(close) OVER w20 - 2 * stddev_samp(close) OVER w20 END AS bb_lower
    FROM moved JOIN averages USING (symbol, split, n)
    WINDOW w AS ({SERIES_WINDOW}), w12 AS (w ROWS 11 PRECEDING), w14 AS (w ROWS 13 PRECEDING),
        w20 AS (w ROWS 19 PRECEDING)
    """


def _indicators_sql(columns: str) -> str:
    return f"SELECT symbol, split, time, {columns} FROM ({with_indicators(CLEAN_BARS)})"


SIMPLE_AVERAGE = _indicators_sql("sma_12")
EXPONENTIAL_AVERAGE = _indicators_sql("ema_12")
RELATIVE_STRENGTH = _indicators_sql("rsi_14")
ROLLING_VOLATILITY = _indicators_sql("volatility_12")
AVERAGE_TRUE_RANGE = _indicators_sql("atr_12")
ON_BALANCE_VOLUME = _indicators_sql("obv")
MACD_HISTOGRAM = _indicators_sql("macd_hist")
BOLLINGER_BANDS = _indicators_sql("bb_upper, bb_lower")
ALL_INDICATORS = _indicators_sql(FEATURE_COLUMNS)

INDICATORS_BY_LOAD = _indicators_sql(f"""
CASE WHEN time < DATE '2024-03-01' THEN 1
     WHEN time < DATE '2024-11-01' THEN 2 ELSE 3 END AS load_no,
{FEATURE_COLUMNS}
""")

LATEST_INDICATORS = f"""
{_indicators_sql("close, sma_12, rsi_14, volatility_12, atr_12, bb_upper, bb_lower, ema_12, macd_hist")}
QUALIFY time = max(time) OVER (PARTITION BY symbol, split)
"""

BAR_PRICE_CHANGES = f"""
SELECT symbol, split, time, change AS price_diff,
    (abs(change) + change) / 2 AS gain, (abs(change) - change) / 2 AS loss,
    coalesce(sign(change), 0)::INT AS direction, {simple_return_sql(SERIES_WINDOW)} AS pct_returns,
    log_return
FROM ({with_price_changes(CLEAN_BARS)})
"""

TRAINING_VOLATILITY = f"""
SELECT symbol, count(*) AS n_bars, count(pct_returns) AS n_returns,
    stddev_samp(pct_returns) AS volatility
FROM ({BAR_PRICE_CHANGES}) WHERE split = 'train' GROUP BY ALL
"""

VOLATILITY_PER_FREQUENCY = f"""
SELECT symbol, frequency, count(*) AS n_buckets, count(moved) AS n_returns,
    stddev_samp(moved) AS volatility
FROM (SELECT *, {simple_return_sql("PARTITION BY symbol, frequency ORDER BY time")} AS moved
      FROM ({resample_sql(TRAINING_BARS, "symbol")}))
GROUP BY ALL
"""

_HOURLY_BARS = (
    f"FROM ({resample_sql(CLEAN_BARS, 'symbol, split')}) WHERE frequency = 'Hourly'"
)

HOURLY_CONTEXT = f"""
SELECT m.symbol, m.split, m.time, m.close, h.time AS hour_time, h.close AS hour_close,
    h.sma_12 AS hour_sma_12, h.ema_12 AS hour_ema_12, h.rsi_14 AS hour_rsi_14,
    h.macd_hist AS hour_macd_hist
FROM ({CLEAN_BARS}) m ASOF LEFT JOIN ({with_indicators(_HOURLY_BARS)}) h
    ON m.symbol = h.symbol AND m.split = h.split AND m.time >= h.time + INTERVAL 1 HOUR
"""
