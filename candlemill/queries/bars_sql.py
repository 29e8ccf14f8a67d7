"""DuckDB reference SQL for the bar queries."""

from candlemill.queries.standing_sql import (
    CLEAN_BARS,
    CLEAN_TRADES,
    ALL_FINITE,
    FREQUENCY_LIST,
    SERIES_WINDOW,
    OHLCV_SQL,
    STORED_BARS,
    TRADE_AGGREGATES,
    WATCHLIST_PAIRS,
    time_bucket_sql,
    resample_sql,
    simple_return_sql,
)

TRADE_BARS = f"""
SELECT frequency, symbol, {time_bucket_sql("ts")} AS time, {TRADE_AGGREGATES}
FROM (SELECT *, unnest({FREQUENCY_LIST}) AS frequency FROM ({CLEAN_TRADES}))
GROUP BY ALL
"""

COARSER_BARS = (
    f"FROM ({resample_sql(CLEAN_BARS, 'symbol, split')}) WHERE frequency <> 'Minutely'"
)

BARS_IN_RANGE = f"""
SELECT *, row_number() OVER ({SERIES_WINDOW}) - 1 AS pos FROM ({CLEAN_BARS})
WHERE symbol IN ({WATCHLIST_PAIRS}) AND time BETWEEN DATE '2023-06-01' AND DATE '2024-10-01'
"""

FILE_BARS = rf"""
WITH fields AS (
    SELECT file_name, string_split(line, ',') AS texts,
        [CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
         FOR field IN texts] AS numbers
    FROM bar_file_lines WHERE file_name LIKE '%.csv'
), typed AS (
    SELECT regexp_replace(file_name, '(?i:_testing)?\.csv$', '') AS symbol,
        if(regexp_matches(file_name, '(?i)_testing\.csv$'), 'test', 'train') AS split,
        try_cast(texts[1] AS TIMESTAMP) AS time, numbers[2] AS open, numbers[3] AS close,
        numbers[4] AS volume, numbers[5] AS low, numbers[6] AS high, numbers[7] AS pct_returns
    FROM fields
    WHERE regexp_full_match(texts[1], '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
)
SELECT * FROM typed WHERE time IS NOT NULL AND {ALL_FINITE}
"""

EXPORTED_BARS = f"""
SELECT symbol || if(split = 'test', '_TESTING.csv', '.csv') AS file_name, time, {OHLCV_SQL},
    CASE WHEN split = 'test' THEN {simple_return_sql(SERIES_WINDOW)} END AS pct_returns
FROM ({CLEAN_BARS})
QUALIFY split = 'train'
    OR pct_returns IS NOT NULL AND bool_and(split != 'train') OVER (PARTITION BY file_name)
"""

SERIES_FAULTS = f"""
WITH stored AS (
    SELECT symbol, split, count(*) AS n_rows, count(*) - count(DISTINCT time) AS n_repeats,
        count(DISTINCT time) FILTER (({ALL_FINITE}) IS NOT TRUE) AS n_incomplete,
        min(time) AS first_time, max(time) AS last_time
    FROM ({STORED_BARS}) GROUP BY ALL
), complete AS (
    SELECT *, count(*) OVER w = 15 AND min(close) OVER w = max(close) OVER w AS flat
    FROM ({CLEAN_BARS}) WINDOW w AS ({SERIES_WINDOW} ROWS 14 PRECEDING)
)
SELECT symbol, split, n_rows, n_repeats, n_incomplete,
    count(*) FILTER (close <= 0) AS n_bad_close,
    count(*) FILTER (low > open OR low > close OR high < open OR high < close) AS n_inconsistent,
    count(*) FILTER (volume = 0) AS n_zero_volume, count(*) FILTER (flat) AS n_flat,
    first_time, last_time
FROM stored LEFT JOIN complete USING (symbol, split) GROUP BY ALL
"""

GAPS = f"""
SELECT symbol, split, lag(time) OVER ({SERIES_WINDOW}) AS gap_after, time AS gap_before,
    date_sub('minute', gap_after, time) - 1 AS missing_minutes,
    {simple_return_sql(SERIES_WINDOW)} AS gap_return
FROM ({CLEAN_BARS}) QUALIFY missing_minutes > 0
"""

OVERLAPS = f"""
SELECT symbol, train_start, train_end, min(time) AS test_start, count(*) AS n_test,
    count(*) FILTER (time BETWEEN train_start AND train_end) AS n_overlapping
FROM (SELECT *, min(time) FILTER (split = 'train') OVER pair AS train_start,
          max(time) FILTER (split = 'train') OVER pair AS train_end
      FROM ({CLEAN_BARS}) WINDOW pair AS (PARTITION BY symbol))
WHERE split = 'test' AND train_end IS NOT NULL GROUP BY ALL
"""
