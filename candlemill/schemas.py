"""Column names and declared schemas shared by all jobs."""

from collections.abc import Iterable

TRAIN = "train"
TEST = "test"

SERIES_KEYS = ("symbol", "split")
BAR_KEYS = (*SERIES_KEYS, "time")

# Model inputs are the five OHLCV columns followed by the ten technical features, in this order.
OHLCV_COLUMNS = ("open", "close", "volume", "low", "high")
FEATURES = (
    "log_return",
    "sma_12",
    "ema_12",
    "rsi_14",
    "volatility_12",
    "atr_12",
    "obv",
    "macd_hist",
    "bb_upper",
    "bb_lower",
)
MODEL_INPUTS = (*OHLCV_COLUMNS, *FEATURES)

BAR_COLUMNS = (*BAR_KEYS, *OHLCV_COLUMNS)
FEATURE_TABLE_COLUMNS = (*BAR_COLUMNS, *FEATURES, "forward_return", "label")


def double_columns_ddl(columns: Iterable[str]) -> str:
    """Return DDL that declares each of ``columns`` as a double."""
    return ", ".join(f"{name} double" for name in columns)


BARS = (
    f"symbol string, split string, time timestamp, {double_columns_ddl(OHLCV_COLUMNS)}"
)
KLINE_LINES = "line_id bigint, symbol string, fetched_at timestamp, payload string"
BAR_FILE_LINES = "line_id bigint, file_name string, line string"
TRADES = "trade_id bigint, symbol string, ts timestamp, price double, qty double, received_at timestamp"
FOLD_PREDICTIONS = (
    "sample_id bigint, symbol string, family string, candidate int, fold int, "
    "label int, score double"
)
WATCHLIST = "ticker string, base_currency string"
RUN_SETTINGS = (
    "run_id bigint, tickers array<string>, base_currency string, frequency string, "
    "start_date string, end_date string, as_of timestamp"
)
SCALER = "symbol string, feature string, n_values bigint, mean double, scale double"
FEATURE_TABLE = (
    f"{BARS}, {double_columns_ddl(FEATURES)}, forward_return double, label int"
)
