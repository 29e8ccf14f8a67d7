"""Reference DuckDB SQL for the kline and ingest queries."""

from candlemill.queries.standing_sql import (
    CLEAN_BARS,
    FREQUENCY_LIST,
    SERIES_WINDOW,
    OHLCV_SQL,
    WATCHLIST_PAIRS,
    resample_sql,
    simple_return_sql,
)

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _parse_integer_sql(index: int) -> str:
    item = f"items[{index}]"
    return f"CASE WHEN regexp_full_match({item}, '{_INTEGER_PATTERN}') THEN try_cast({item} AS BIGINT) END"


def _parse_decimal_sql(index: int) -> str:
    item = f"items[{index}]"
    number = f"try_cast(items[{index}] AS DOUBLE)"
    is_valid = f"regexp_full_match({item}, '{_DECIMAL_PATTERN}') AND isfinite({number})"
    return f"CASE WHEN {is_valid} THEN {number} END"


def _holdout_sql(bars_sql: str, run_date: str, keys: str = "symbol") -> str:
    return f"""
    SELECT *, {simple_return_sql(f"PARTITION BY {keys} ORDER BY time")} AS pct_returns
    FROM ({bars_sql}) WHERE time BETWEEN {run_date} - INTERVAL 120 DAY AND {run_date}
    QUALIFY pct_returns IS NOT NULL
    """


_PARSED_LINES = f"""
SELECT *, epoch_ms({_parse_integer_sql(1)}) AS time, {_parse_decimal_sql(2)} AS open, {_parse_decimal_sql(3)} AS high,
    {_parse_decimal_sql(4)} AS low, {_parse_decimal_sql(5)} AS close, {_parse_decimal_sql(6)} AS volume
FROM (
    SELECT *, CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'ARRAY' THEN payload ->> '$[*]' END END AS items
    FROM kline_lines)
"""

TYPED_KLINES = f"""
SELECT line_id, symbol, time, open, high, low, close, volume,
    epoch_ms({_parse_integer_sql(7)}) AS close_time, {_parse_decimal_sql(8)} AS quote_asset_volume,
    {_parse_integer_sql(9)} AS number_of_trades, {_parse_decimal_sql(10)} AS taker_buy_base_volume,
    {_parse_decimal_sql(11)} AS taker_buy_quote_volume
FROM ({_PARSED_LINES}) WHERE len(items) = 12
"""

_VALIDATED_LINES = f"""
SELECT *,
    (time IS NOT NULL)::INT + list_count([open, high, low, close, volume]) AS n_read,
    len([item FOR item IN items[1:6]
         IF item IS NULL OR regexp_full_match(item, '(?i)[+-]?(nan|inf|infinity)')]) AS n_missing,
    CASE WHEN items IS NULL THEN 'not_array' WHEN len(items) <> 12 THEN 'field_count'
         WHEN n_read + n_missing < 6 THEN 'malformed'
         WHEN n_missing > 0 THEN 'missing' END AS reason
FROM ({_PARSED_LINES})
"""

REJECTED_LINES = f"""
SELECT line_id, symbol, reason, payload FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL
"""


def _latest_bars_sql(line_filter: str) -> str:
    return f"""
    SELECT symbol, time, {OHLCV_SQL}, line_id, count(*) OVER (PARTITION BY symbol, time) AS n_versions
    FROM ({_VALIDATED_LINES}) WHERE reason IS NULL AND {line_filter}
    QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY fetched_at DESC, line_id DESC) = 1
    """


def _delivery_sql(delivery_number: int, line_filter: str) -> str:
    return f"""
    SELECT symbol, if(time <= DATE '2024-09-01', 'train', 'test'), time, {OHLCV_SQL}, {delivery_number}
    FROM ({_latest_bars_sql(line_filter)})
    """


LATEST_BARS = _latest_bars_sql("true")

DELIVERED_BARS = f"""
SELECT symbol, split, time, {OHLCV_SQL}, 0 AS delivery FROM ({CLEAN_BARS})
UNION ALL {_delivery_sql(1, "epoch_us(fetched_at) < epoch_us(DATE '2024-11-01')")}
UNION ALL {_delivery_sql(2, "epoch_us(fetched_at) >= epoch_us(DATE '2024-11-01')")}
"""

EXACT_COVERAGE = f"""
SELECT symbol, date_trunc('month', time)::DATE AS month_start, sum(n_versions)::BIGINT AS n_lines,
    min(time) AS first_time, max(time) AS last_time, count(*) AS n_minutes
FROM ({LATEST_BARS}) GROUP BY ALL
"""

WATCHLIST_BARS = f"""
SELECT symbol, time, {OHLCV_SQL}, line_id FROM ({LATEST_BARS}) WHERE symbol IN ({WATCHLIST_PAIRS})
"""

INGESTED_BARS = f"""
WITH watched AS MATERIALIZED ({WATCHLIST_BARS})
SELECT symbol, 'train' AS split, time, {OHLCV_SQL}, NULL::DOUBLE AS pct_returns
FROM watched WHERE time BETWEEN DATE '2012-01-01' AND DATE '2024-09-01'
UNION ALL
SELECT symbol, 'test', time, {OHLCV_SQL}, pct_returns
FROM ({_holdout_sql("FROM watched", "DATE '2025-01-10'")})
"""

BARS_PER_RUN = rf"""
WITH requests AS (
    SELECT DISTINCT run_id, frequency, unnest(tickers) || base_currency AS symbol,
        try_cast(start_date AS DATE) AS first_day, try_cast(end_date AS DATE) AS last_day,
        make_timestamp(epoch_us(as_of))::DATE AS run_date
    FROM run_settings
    WHERE base_currency <> '' AND frequency IN {FREQUENCY_LIST}
        AND regexp_full_match(start_date, '\d{{4}}-\d\d-\d\d') AND first_day IS NOT NULL
        AND regexp_full_match(end_date, '\d{{4}}-\d\d-\d\d') AND last_day IS NOT NULL
), asked AS MATERIALIZED (
    FROM ({resample_sql(LATEST_BARS, "symbol")}) JOIN requests USING (symbol, frequency)
)
SELECT run_id, frequency, symbol, 'train' AS split, time, {OHLCV_SQL}, NULL::DOUBLE AS pct_returns
FROM asked WHERE time BETWEEN first_day AND last_day
UNION ALL
SELECT run_id, frequency, symbol, 'test', time, {OHLCV_SQL}, pct_returns
FROM ({_holdout_sql("FROM asked", "run_date", "run_id, symbol")})
"""

BACKFILLED_SERIES = f"""
WITH offered AS MATERIALIZED ({INGESTED_BARS}), statuses AS (
    SELECT symbol, split, CASE WHEN NOT bool_or(was_stored) THEN 'added'
        WHEN bool_and(was_stored) THEN 'kept' ELSE 'skipped' END AS status
    FROM (SELECT symbol, split, true AS was_stored FROM bars
          UNION ALL SELECT symbol, split, false FROM offered)
    GROUP BY ALL
), measured AS (
    SELECT symbol, split, time, {simple_return_sql(SERIES_WINDOW)} AS moved FROM (
        SELECT symbol, split, time, close FROM ({CLEAN_BARS})
        UNION ALL
        SELECT symbol, split, time, close FROM offered ANTI JOIN bars USING (symbol, split))
)
SELECT symbol, split, status, count(time) AS n_bars,
    stddev_samp(moved) FILTER (split = 'train') AS volatility
FROM statuses LEFT JOIN measured USING (symbol, split) GROUP BY symbol, split, status
"""

REFRESHED_HOLDOUTS = f"""
WITH fresh AS MATERIALIZED ({_holdout_sql(WATCHLIST_BARS, "DATE '2025-01-11'")})
SELECT symbol, time, {OHLCV_SQL}, pct_returns, true AS refreshed FROM fresh
UNION ALL
SELECT symbol, time, {OHLCV_SQL}, NULL, false
FROM ({CLEAN_BARS}) ANTI JOIN fresh USING (symbol) WHERE split = 'test'
"""

MERGED_BARS = f"""
SELECT symbol, split, time, {OHLCV_SQL},
    CASE WHEN count(*) OVER bar = 2 THEN 'replaced' WHEN incoming THEN 'inserted'
         ELSE 'kept' END AS outcome
FROM (
    SELECT symbol, split, time, {OHLCV_SQL}, false AS incoming FROM ({CLEAN_BARS})
    UNION ALL
    SELECT symbol, if(time <= DATE '2024-09-01', 'train', 'test'), time, {OHLCV_SQL}, true
    FROM ({LATEST_BARS}))
WINDOW bar AS (PARTITION BY symbol, split, time)
QUALIFY incoming = max(incoming) OVER bar
"""
