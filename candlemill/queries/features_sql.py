"""DuckDB reference SQL for the feature queries."""

from candlemill.queries.bars_sql import FILE_BARS, TRADE_BARS
from candlemill.queries.indicators_sql import FEATURE_COLUMNS, with_indicators
from candlemill.queries.ingest_sql import DELIVERED_BARS, INGESTED_BARS
from candlemill.queries.standing_sql import (
    CLEAN_BARS,
    SERIES_WINDOW,
    OHLCV_SQL,
    TRAINING_BARS,
)


def _scale_sql(value: str, over: str = "") -> str:
    stddev = f"stddev_pop({value}) {over}"
    is_constant = f"{stddev} <= 1e-10 * abs(avg({value}) {over}) + 1e-15"
    return f"CASE WHEN {is_constant} THEN 1 ELSE {stddev} END"


def _scaler_statistics_sql(source_sql: str, group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, feature, count(x) AS n_values, avg(x) AS mean, {_scale_sql("x")} AS scale
    FROM ({source_sql}) UNPIVOT INCLUDE NULLS (x FOR feature IN ({FEATURE_COLUMNS})) GROUP BY ALL
    """


def _z_score_sql(feature: str) -> str:
    train_value = f"CASE WHEN split = 'train' THEN {feature} END"
    over = "OVER (PARTITION BY symbol)"
    return f"({feature} - avg({train_value}) {over}) / {_scale_sql(train_value, over)} AS {feature}"


def _labelled_rows_sql(bars: str) -> str:
    return f"""
    SELECT *, lead(log_return) OVER ({SERIES_WINDOW}) AS forward_return,
        coalesce(forward_return > 0.001, false)::INT AS label
    FROM (SELECT symbol, split, time, {OHLCV_SQL},
              lead(log_return) OVER ({SERIES_WINDOW}) AS raw_forward_return,
              {", ".join(map(_z_score_sql, FEATURE_COLUMNS.split(", ")))}
          FROM ({with_indicators(bars)}))
    """


def _feature_rows_sql(bars: str) -> str:
    return f"""
    SELECT * EXCLUDE raw_forward_return FROM ({_labelled_rows_sql(bars)})
    WHERE list_count([{FEATURE_COLUMNS}, forward_return]) = 11
    """


def _with_both_splits(bars: str) -> str:
    return f"FROM ({bars}) QUALIFY count(DISTINCT split) OVER (PARTITION BY symbol) = 2"


_CONFLICT_FREE_FILE_BARS = f"""
FROM (SELECT DISTINCT * EXCLUDE pct_returns FROM ({FILE_BARS}))
QUALIFY count(*) OVER (PARTITION BY symbol, split, time) = 1
"""

_HOURLY_TRADE_BARS = f"""
SELECT *, if(time <= DATE '2024-12-28', 'train', 'test') AS split
FROM ({TRADE_BARS}) WHERE frequency = 'Hourly'
"""

FEATURES_OF_BARS = _feature_rows_sql(CLEAN_BARS)
FEATURES_OF_FILES = _feature_rows_sql(_with_both_splits(_CONFLICT_FREE_FILE_BARS))
FEATURES_OF_KLINES = _feature_rows_sql(_with_both_splits(INGESTED_BARS))
FEATURES_OF_TRADES = _feature_rows_sql(_HOURLY_TRADE_BARS)
TRAINING_FEATURES = _feature_rows_sql(TRAINING_BARS)

_CORRECTED_BARS = f"""
FROM ({DELIVERED_BARS}) QUALIFY delivery = max(delivery) OVER (PARTITION BY symbol, split, time)
"""

RESTATED_FEATURES = f"""
WITH changes AS (
    FROM ({DELIVERED_BARS})
    QUALIFY [{OHLCV_SQL}] IS DISTINCT FROM
        lag([{OHLCV_SQL}]) OVER (PARTITION BY symbol, split, time ORDER BY delivery)
), series AS (
    SELECT symbol, split,
        greatest(own, max(own) FILTER (split = 'train') OVER (PARTITION BY symbol)) AS revision
    FROM (SELECT symbol, split, max(delivery) AS own FROM changes GROUP BY ALL)
)
SELECT symbol, split, time,
    CASE WHEN old_label IS NULL THEN 'added' WHEN label IS NULL THEN 'removed'
         WHEN old_label <> label THEN 'relabelled' ELSE 'retained' END AS outcome,
    revision, old_label,
    CASE WHEN label IS NOT NULL THEN [{OHLCV_SQL}, {FEATURE_COLUMNS}] END AS features,
    forward_return, label
FROM (
    FROM (SELECT symbol, split, time, label AS old_label FROM ({FEATURES_OF_BARS}))
    FULL JOIN ({_feature_rows_sql(_CORRECTED_BARS)}) USING (symbol, split, time)
) JOIN series USING (symbol, split)
"""

SCALER_STATISTICS = _scaler_statistics_sql(with_indicators(TRAINING_BARS), "symbol")
SCALED_INDICATORS = f"SELECT symbol, split, time, {FEATURE_COLUMNS} FROM ({_labelled_rows_sql(CLEAN_BARS)})"

DIRECTION_LABELS = f"""
SELECT symbol, split, time, raw_forward_return, forward_return, label,
    coalesce(raw_forward_return > 0.001, false)::INT AS raw_label
FROM ({_labelled_rows_sql(CLEAN_BARS)})
"""

LABEL_BALANCE = f"""
SELECT symbol, split, commission_bp, count(*) AS n_rows, count(*) FILTER (scaled_up) AS n_scaled_up,
    count(*) FILTER (raw_up) AS n_raw_up, count(*) FILTER (scaled_up <> raw_up) AS n_disagree
FROM (SELECT *, forward_return > commission_bp / 10000 AS scaled_up,
          raw_forward_return > commission_bp / 10000 AS raw_up
      FROM (SELECT *, unnest([1, 5, 10, 20, 50]) AS commission_bp FROM ({DIRECTION_LABELS})))
WHERE forward_return IS NOT NULL GROUP BY ALL
"""

MODEL_MATRIX = f"""
SELECT symbol, split, time, row_number() OVER ({SERIES_WINDOW}) - 1 AS pos,
    [{OHLCV_SQL}, {FEATURE_COLUMNS}] AS features, label
FROM ({FEATURES_OF_BARS})
"""

FIRST_FEATURE_ROWS = f"""
SELECT symbol, (row_number() OVER ({SERIES_WINDOW}) - 1)::INT AS pos, * EXCLUDE (symbol, split)
FROM ({TRAINING_FEATURES}) QUALIFY pos < 5
"""

FEATURES_WITH_LAGS = f"""
SELECT symbol, split, time,
    flatten([own, lag(own, 1) OVER w, lag(own, 2) OVER w, lag(own, 3) OVER w]) AS features,
    forward_return, label
FROM (SELECT *, [{FEATURE_COLUMNS}] AS own FROM ({_labelled_rows_sql(CLEAN_BARS)}))
WINDOW w AS ({SERIES_WINDOW})
QUALIFY list_count(features) = 40 AND forward_return IS NOT NULL
"""

HOLDOUT_DRIFT = f"""
SELECT symbol, feature, count(*) AS n_rows, avg(z) AS mean, stddev_pop(z) AS deviation,
    avg((abs(z) > 3)::INT) AS share_extreme
FROM ({FEATURES_OF_BARS}) UNPIVOT (z FOR feature IN ({FEATURE_COLUMNS}))
WHERE split = 'test' GROUP BY ALL
"""

SEGMENTS = f"""
SELECT *, len([i FOR i IN range(5) IF pos >= n_rows - (5 - i) * (n_rows // 6)])::INT AS segment
FROM (SELECT symbol, time, label, row_number() OVER ({SERIES_WINDOW}) - 1 AS pos,
          count(*) OVER (PARTITION BY symbol) AS n_rows
      FROM ({TRAINING_FEATURES}))
WHERE n_rows >= 6
"""

FOLDS = f"""
WITH placed AS (
    SELECT symbol, time, label, row_number() OVER ({SERIES_WINDOW}) - 1 AS pos,
        count(*) OVER (PARTITION BY symbol) AS n, unnest([0, 1, 2, 3, 4]) AS fold
    FROM ({TRAINING_FEATURES})
), cut AS (
    SELECT *, n - (5 - fold) * (n // 6) AS first_valid, pos < first_valid AS trains,
        pos >= first_valid AND pos < first_valid + n // 6 AS validates
    FROM placed WHERE n >= 6
)
SELECT symbol, fold, count(*) FILTER (trains) AS n_train, count(*) FILTER (validates) AS n_valid,
    count(*) FILTER (trains AND label = 1) AS n_train_positive,
    count(*) FILTER (validates AND label = 1) AS n_valid_positive,
    max(time) FILTER (trains) AS train_end, min(time) FILTER (validates) AS valid_start,
    max(time) FILTER (validates) AS valid_end
FROM cut GROUP BY ALL
"""

_ROWS_PER_FOLD = f"""
FROM ({with_indicators(TRAINING_BARS)}) JOIN ({FOLDS}) USING (symbol) WHERE time <= train_end
"""

SCALER_STATISTICS_PER_FOLD = _scaler_statistics_sql(_ROWS_PER_FOLD, "symbol, fold")
