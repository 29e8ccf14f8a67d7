"""Reference DuckDB SQL for the correlation queries."""

from itertools import combinations

from candlemill.queries.bars_sql import TRADE_BARS
from candlemill.queries.features_sql import FEATURES_OF_BARS, TRAINING_FEATURES
from candlemill.queries.indicators_sql import FEATURE_COLUMNS, with_price_changes
from candlemill.queries.standing_sql import OHLCV_SQL, TRAINING_BARS


def _correlation_sql(predicate: str = "true", least_deviation: str = "1e-9") -> str:
    """Build SQL for ``corr(x, y)`` over matching rows; null for too few rows or constant input."""
    filter_clause = f"FILTER ({predicate})"
    return f"""CASE WHEN count(*) {filter_clause} >= 20 AND stddev_pop(x) {filter_clause} > {least_deviation}
        AND stddev_pop(y) {filter_clause} > 1e-12 THEN corr(x, y) {filter_clause} END"""


RANKED_INDICATORS = f"""
SELECT *, row_number() OVER (
    PARTITION BY symbol ORDER BY round(abs(train_corr), 6) DESC NULLS LAST, feature)::INT AS rank
FROM (
    SELECT symbol, feature, count(*) FILTER (split = 'train') AS n_train,
        count(*) FILTER (split = 'test') AS n_test,
        {_correlation_sql("split = 'train'")} AS train_corr,
        {_correlation_sql("split = 'test'")} AS test_corr
    FROM (SELECT *, forward_return AS y FROM ({FEATURES_OF_BARS}))
        UNPIVOT (x FOR feature IN ({FEATURE_COLUMNS}))
    GROUP BY ALL)
WHERE n_train >= 20
"""

_FEATURE_PAIRS = ", ".join(
    f"{{feature_a: '{a}', feature_b: '{b}', x: {a}, y: {b}}}"
    for a, b in combinations(f"{OHLCV_SQL}, {FEATURE_COLUMNS}".split(", "), 2)
)

INPUT_CORRELATIONS = f"""
SELECT symbol, feature_a, feature_b, count(*) AS n_rows,
    {_correlation_sql(least_deviation="1e-12")} AS correlation
FROM (SELECT symbol, unnest([{_FEATURE_PAIRS}], recursive := true) FROM ({TRAINING_FEATURES}))
GROUP BY ALL HAVING n_rows >= 20
"""

CORRELATION_PER_WINDOW = f"""
WITH RECURSIVE moved AS MATERIALIZED (
    SELECT *, unnest([6, 12, 14, 20, 26, 50, 200]) AS n_window FROM ({with_price_changes(TRAINING_BARS)})
), averages AS (
    SELECT symbol, n_window, n, close AS average FROM moved WHERE n = 1
    UNION ALL
    SELECT m.symbol, m.n_window, m.n, a.average + (m.close - a.average) * 2 / (m.n_window + 1)
    FROM averages a JOIN moved m
        ON m.symbol = a.symbol AND m.n_window = a.n_window AND m.n = a.n + 1
), readings AS (
    SELECT symbol, n_window, close, lead(log_return) OVER w AS y,
        CASE WHEN n >= n_window THEN close - avg(close) OVER frame END AS sma_gap,
        close - average AS ema_gap,
        CASE WHEN n > n_window THEN 100 * sum(greatest(change, 0)) OVER frame
            / nullif(sum(abs(change)) OVER frame, 0) END AS rsi
    FROM moved JOIN averages USING (symbol, n_window, n)
    WINDOW w AS (PARTITION BY symbol, n_window ORDER BY time),
        frame AS (w ROWS n_window - 1 PRECEDING)
)
SELECT symbol, indicator, n_window, count(x + y) AS n_rows,
    {_correlation_sql("x + y IS NOT NULL", "1e-12 * max(abs(close))")} AS correlation
FROM readings UNPIVOT INCLUDE NULLS (x FOR indicator IN (sma_gap, ema_gap, rsi))
GROUP BY ALL
"""

LEAD_LAG_CORRELATIONS = f"""
WITH closes AS (
    SELECT frequency, symbol, close, epoch(time)::BIGINT // seconds AS step
    FROM ({TRADE_BARS})
    JOIN (VALUES ('Minutely', 60), ('Hourly', 3600), ('Daily', 86400)) lengths(frequency, seconds)
        USING (frequency)
), returns AS MATERIALIZED (
    SELECT frequency, symbol, step, ln(close / lag(close) OVER w) AS value
    FROM closes WINDOW w AS (PARTITION BY frequency, symbol ORDER BY step)
    QUALIFY lag(step) OVER w = step - 1
)
SELECT a.frequency, a.symbol AS symbol_a, b.symbol AS symbol_b, lag_bars, count(*) AS n_matches,
    CASE WHEN count(*) >= 20 AND least(stddev_pop(a.value), stddev_pop(b.value)) > 1e-12
        THEN corr(a.value, b.value) END AS correlation
FROM (SELECT *, unnest([0, 1]) AS lag_bars FROM returns) a
JOIN returns b ON b.frequency = a.frequency AND b.step = a.step + lag_bars AND b.symbol != a.symbol
GROUP BY ALL
"""
