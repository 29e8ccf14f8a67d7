"""DuckDB SQL fragments shared by the reference queries.

The reference SQL favours simplicity, using whole-series windows and row-by-row recursion.
It shares no code with the Spark jobs it is compared against. Timestamps are returned in UTC.
"""

OHLCV_SQL = "open, close, volume, low, high"
ALL_FINITE = " AND ".join(f"isfinite({name})" for name in OHLCV_SQL.split(", "))
FREQUENCY_LIST = (
    "['Minutely', '15Minutely', 'Hourly', 'Daily', 'Weekly', 'Monthly', 'Yearly']"
)
SERIES_WINDOW = "PARTITION BY symbol, split ORDER BY time"

STORED_BARS = "SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time) FROM bars"
CLEAN_BARS = f"SELECT DISTINCT * FROM ({STORED_BARS}) WHERE {ALL_FINITE}"
TRAINING_BARS = f"SELECT * FROM ({CLEAN_BARS}) WHERE split = 'train'"
WATCHLIST_PAIRS = "SELECT ticker || base_currency FROM watchlist"

CLEAN_TRADES = """
SELECT DISTINCT * REPLACE (
    make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(received_at)) AS received_at)
FROM trades WHERE isfinite(price) AND price > 0 AND isfinite(qty) AND qty >= 0
"""

TRADE_AGGREGATES = """
first(price ORDER BY ts, trade_id) AS open, last(price ORDER BY ts, trade_id) AS close,
sum(qty) AS volume, min(price) AS low, max(price) AS high, count(*) AS n_trades
"""

BAR_AGGREGATES = """
first(open ORDER BY time) AS open, last(close ORDER BY time) AS close,
sum(volume) AS volume, min(low) AS low, max(high) AS high, count(*) AS n_bars
"""


def time_bucket_sql(time_col: str) -> str:
    """Build SQL that truncates ``time_col`` to its bucket start at the row's ``frequency``."""
    return f"""CASE frequency
        WHEN 'Minutely' THEN date_trunc('minute', {time_col})
        WHEN '15Minutely' THEN time_bucket(INTERVAL 15 MINUTE, {time_col})
        WHEN 'Hourly' THEN date_trunc('hour', {time_col})
        WHEN 'Daily' THEN date_trunc('day', {time_col})
        WHEN 'Weekly' THEN date_trunc('week', {time_col})
        WHEN 'Monthly' THEN date_trunc('month', {time_col})
        WHEN 'Yearly' THEN date_trunc('year', {time_col}) END"""


def simple_return_sql(window: str) -> str:
    """Build SQL for the simple return from the previous close in ``window``."""
    return f"close / nullif(lag(close) OVER ({window}), 0) - 1"


def resample_sql(bars_sql: str, keys: str) -> str:
    """Build SQL that resamples the result of ``bars_sql`` to all seven frequencies."""
    return f"""
    SELECT frequency, {keys}, bucket AS time, {OHLCV_SQL}, n_bars FROM (
        SELECT frequency, {keys}, {time_bucket_sql("time")} AS bucket, {BAR_AGGREGATES}
        FROM (SELECT *, unnest({FREQUENCY_LIST}) AS frequency FROM ({bars_sql}))
        GROUP BY ALL)
    """
