"""Tests comparing every query expressible in SQL against its reference SQL on DuckDB."""

import pytest

from candlemill.queries import (
    bars,
    bars_sql,
    features,
    features_sql,
    indicators,
    indicators_sql,
    ingest,
    ingest_sql,
    metrics,
    metrics_sql,
    signals,
    signals_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, prefetch_query_results, run_sql

# Absolute tolerances for values that may be near zero, in addition to a relative tolerance of 1e-9.
EXACT, INDICATOR, STANDARDISED = 0.0, 1e-10, 1e-7

CASES = [
    (ingest.kline_scan, ingest_sql.TYPED_KLINES, EXACT),
    (ingest.kline_quarantine, ingest_sql.REJECTED_LINES, EXACT),
    (ingest.kline_latest_bars, ingest_sql.LATEST_BARS, EXACT),
    (ingest.ingest_minute_bars, ingest_sql.INGESTED_BARS, EXACT),
    (ingest.ingest_configured_runs, ingest_sql.BARS_PER_RUN, EXACT),
    (ingest.ingest_missing_series, ingest_sql.BACKFILLED_SERIES, EXACT),
    (ingest.holdout_refresh, ingest_sql.REFRESHED_HOLDOUTS, EXACT),
    (ingest.bars_upsert, ingest_sql.MERGED_BARS, EXACT),
    (bars.trades_to_bars, bars_sql.TRADE_BARS, EXACT),
    (bars.bars_resample, bars_sql.COARSER_BARS, EXACT),
    (bars.bars_range_extract, bars_sql.BARS_IN_RANGE, EXACT),
    (bars.bars_csv_scan, bars_sql.FILE_BARS, EXACT),
    (bars.bars_csv_export, bars_sql.EXPORTED_BARS, EXACT),
    (bars.series_quality_report, bars_sql.SERIES_FAULTS, EXACT),
    (bars.bar_gaps, bars_sql.GAPS, EXACT),
    (bars.split_overlap, bars_sql.OVERLAPS, EXACT),
    (indicators.bar_returns, indicators_sql.BAR_PRICE_CHANGES, EXACT),
    (indicators.return_volatility, indicators_sql.TRAINING_VOLATILITY, EXACT),
    (
        indicators.volatility_by_frequency,
        indicators_sql.VOLATILITY_PER_FREQUENCY,
        EXACT,
    ),
    (indicators.sma, indicators_sql.SIMPLE_AVERAGE, EXACT),
    (indicators.ema, indicators_sql.EXPONENTIAL_AVERAGE, EXACT),
    (indicators.rsi, indicators_sql.RELATIVE_STRENGTH, EXACT),
    (indicators.rolling_volatility, indicators_sql.ROLLING_VOLATILITY, EXACT),
    (indicators.atr_proxy, indicators_sql.AVERAGE_TRUE_RANGE, INDICATOR),
    (indicators.obv, indicators_sql.ON_BALANCE_VOLUME, INDICATOR),
    (indicators.macd_hist, indicators_sql.MACD_HISTOGRAM, INDICATOR),
    (indicators.bollinger_bands, indicators_sql.BOLLINGER_BANDS, EXACT),
    (indicators.technical_indicators, indicators_sql.ALL_INDICATORS, INDICATOR),
    (indicators.multi_frequency_features, indicators_sql.HOURLY_CONTEXT, INDICATOR),
    (
        indicators.indicators_incremental_update,
        indicators_sql.INDICATORS_BY_LOAD,
        INDICATOR,
    ),
    (features.feature_table, features_sql.FEATURES_OF_BARS, STANDARDISED),
    (features.features_from_csv_files, features_sql.FEATURES_OF_FILES, STANDARDISED),
    (features.klines_to_features, features_sql.FEATURES_OF_KLINES, STANDARDISED),
    (features.trades_to_features, features_sql.FEATURES_OF_TRADES, STANDARDISED),
    (features.feature_restatement, features_sql.RESTATED_FEATURES, STANDARDISED),
    (features.scaler_fit, features_sql.SCALER_STATISTICS, INDICATOR),
    (features.scaler_apply, features_sql.SCALED_INDICATORS, STANDARDISED),
    (features.direction_labels, features_sql.DIRECTION_LABELS, STANDARDISED),
    (features.label_balance_by_commission, features_sql.LABEL_BALANCE, EXACT),
    (features.feature_matrix, features_sql.MODEL_MATRIX, STANDARDISED),
    (features.feature_preview, features_sql.FIRST_FEATURE_ROWS, STANDARDISED),
    (features.lagged_features, features_sql.FEATURES_WITH_LAGS, STANDARDISED),
    (features.feature_drift, features_sql.HOLDOUT_DRIFT, STANDARDISED),
    (features.time_series_split, features_sql.SEGMENTS, EXACT),
    (features.time_series_folds, features_sql.FOLDS, EXACT),
    (features.fold_scaler_fit, features_sql.SCALER_STATISTICS_PER_FOLD, INDICATOR),
    (metrics.roc_auc, metrics_sql.AUC_PER_FOLD, EXACT),
    (metrics.macro_f1, metrics_sql.F1_PER_FOLD, EXACT),
    (metrics.cv_summary, metrics_sql.CANDIDATE_SUMMARY, EXACT),
    (metrics.best_candidate, metrics_sql.BEST_CANDIDATES, EXACT),
    (metrics.decision_thresholds, metrics_sql.TUNED_THRESHOLDS, EXACT),
    (signals.indicator_ranking, signals_sql.RANKED_INDICATORS, STANDARDISED),
    (signals.indicator_window_sweep, signals_sql.CORRELATION_PER_WINDOW, STANDARDISED),
    (signals.feature_correlation, signals_sql.INPUT_CORRELATIONS, STANDARDISED),
    (signals.cross_pair_lead_lag, signals_sql.LEAD_LAG_CORRELATIONS, STANDARDISED),
    (streams.stream_kline_ingest, ingest_sql.WATCHLIST_BARS, EXACT),
    (streams.stream_hourly_rollup, streams_sql.HOURLY_KLINE_BARS, EXACT),
    (streams.stream_return_volatility, streams_sql.KLINE_VOLATILITY, EXACT),
    (streams.stream_trade_bars, streams_sql.ON_TIME_TRADE_BARS, EXACT),
    (streams.stream_indicators, indicators_sql.ALL_INDICATORS, INDICATOR),
    (streams.stream_labelled_features, streams_sql.HOLDOUT_FEATURES, STANDARDISED),
]

parametrize_cases = pytest.mark.parametrize(
    ("query", "sql", "atol"), CASES, ids=[query.__name__ for query, *_ in CASES]
)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    yield from prefetch_query_results(request, spark, data_dir)


@parametrize_cases
def test_query_matches_reference_sql(results, data_dir, query, sql, atol):
    assert_same_rows(results[query].result(), run_sql(sql, data_dir), atol)
