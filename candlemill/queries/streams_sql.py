"""Reference DuckDB SQL for the final output tables of the streaming jobs."""

from candlemill.queries.features_sql import FEATURES_OF_BARS
from candlemill.queries.ingest_sql import LATEST_BARS
from candlemill.queries.standing_sql import (
    CLEAN_TRADES,
    TRADE_AGGREGATES,
    resample_sql,
    simple_return_sql,
)

HOURLY_KLINE_BARS = f"""
SELECT * EXCLUDE frequency FROM ({resample_sql(LATEST_BARS, "symbol")}) WHERE frequency = 'Hourly'
"""

KLINE_VOLATILITY = f"""
SELECT symbol, count(*) AS n_bars, max(time) AS last_time, stddev_samp(moved) AS volatility
FROM (SELECT *, {simple_return_sql("PARTITION BY symbol ORDER BY time")} AS moved FROM ({LATEST_BARS}))
GROUP BY ALL
"""

ON_TIME_TRADE_BARS = f"""
SELECT symbol, date_trunc('minute', ts) AS time, {TRADE_AGGREGATES}
FROM ({CLEAN_TRADES}) WHERE received_at <= ts + INTERVAL 10 MINUTE GROUP BY ALL
"""

HOLDOUT_FEATURES = (
    f"SELECT * EXCLUDE split FROM ({FEATURES_OF_BARS}) WHERE split = 'test'"
)
