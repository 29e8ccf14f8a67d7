"""Feature engineering: build model features and labels from clean bars."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import COMMISSION_TOLERANCE, direction_label
from candlemill.functions.times import time_bucket
from candlemill.operators.calculation import Calculation, previous, combine_calculations
from candlemill.operators.indicators import (
    ema,
    macd_hist,
    rsi,
    sma,
    technical_indicators,
)
from candlemill.operators.quantiles import approx_percentiles
from candlemill.operators.returns import forward_return, log_return
from candlemill.operators.scaling import Scaler, fit_scaler
from candlemill.operators.selection import training
from candlemill.operators.series import BY_SERIES, Series, with_row_position
from candlemill.schemas import (
    BAR_COLUMNS,
    BAR_KEYS,
    FEATURE_TABLE_COLUMNS,
    FEATURES,
    MODEL_INPUTS,
    SERIES_KEYS,
)
from candlemill.sources.folders import materialize

# Maps each label source to the return column that is compared with the commission tolerance.
LABEL_SOURCES = {"scaled": "forward_return", "raw": "raw_forward_return"}


def feature_names(extra_indicators: Sequence[Calculation] = ()) -> list[str]:
    """Return the ten standard feature names, followed by any new ones from ``extra_indicators``."""
    return list(
        dict.fromkeys(
            [*FEATURES, *(name for calc in extra_indicators for name in calc.columns)]
        )
    )


def unscaled_features(
    bars: DataFrame,
    extra_indicators: Sequence[Calculation] = (),
    series: Series = BY_SERIES,
) -> DataFrame:
    """Every clean bar with its ten indicators, any ``added`` ones and ``raw_forward_return``.

    The result is materialized, because fitting the scaler and applying it both read it.
    """
    calculation = combine_calculations(
        technical_indicators(), *extra_indicators, forward_return()
    )
    return materialize(calculation(bars.select(*BAR_COLUMNS), series), "indicators")


def fit_training_scaler(
    unscaled: DataFrame, features: Sequence[str] = FEATURES
) -> Scaler:
    """Fit a scaler on the untrimmed training rows, excluding holdout rows to avoid leakage."""
    return Scaler(fit_scaler(training(unscaled), features), features)


def scale_and_label(
    unscaled: DataFrame,
    scaler: Scaler,
    commission_tol: float = COMMISSION_TOLERANCE,
    label_source: str = "scaled",
    keep_unfitted: bool = True,
) -> DataFrame:
    """Standardise the features, and add ``forward_return`` and ``label``.

    ``forward_return`` is the next bar's *standardised* log return and determines the label by
    default. With ``label_source="raw"``, the label is whether the raw return exceeds the commission.
    """
    if label_source not in LABEL_SOURCES:
        raise ValueError(f"label_source must be one of {', '.join(LABEL_SOURCES)}")
    df = unscaled.withColumn("forward_return", F.col("raw_forward_return"))
    scaled_df = scaler.apply(df, {"forward_return": "log_return"}, keep_unfitted)
    label = direction_label(F.col(LABEL_SOURCES[label_source]), commission_tol)
    return scaled_df.withColumn("label", label)


def drop_warmup_rows(
    unscaled: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Drop rows missing a feature or forward return: at least the first 19 and last per series."""
    return unscaled.dropna(subset=[*features, "raw_forward_return"])


def feature_rows(
    unscaled: DataFrame,
    scaler: Scaler,
    commission_tol: float = COMMISSION_TOLERANCE,
    label_source: str = "scaled",
) -> DataFrame:
    """Build the feature table with a fitted scaler, keeping rows that are complete once scaled."""
    trimmed_df = drop_warmup_rows(unscaled, scaler.features)
    labelled_df = scale_and_label(
        trimmed_df, scaler, commission_tol, label_source, keep_unfitted=False
    )
    return labelled_df.select(
        *dict.fromkeys([*FEATURE_TABLE_COLUMNS, *scaler.features])
    )


def feature_table(
    bars: DataFrame,
    commission_tol: float = COMMISSION_TOLERANCE,
    label_source: str = "scaled",
) -> DataFrame:
    """Return clean bars with their ten standardised features, forward return and label.

    The scaler is fitted before any rows are dropped.
    """
    unscaled = unscaled_features(bars)
    return feature_rows(
        unscaled, fit_training_scaler(unscaled), commission_tol, label_source
    )


def direction_labels(
    bars: DataFrame, commission_tol: float = COMMISSION_TOLERANCE
) -> DataFrame:
    """Return each clean bar's raw and standardised forward returns, with a label for each."""
    returns = combine_calculations(log_return(), forward_return())(
        bars.select(*BAR_KEYS, "close")
    )
    returns = materialize(returns.drop("close"), "returns")
    labelled_df = scale_and_label(
        returns, fit_training_scaler(returns, ["log_return"]), commission_tol
    )
    raw_label = direction_label(F.col("raw_forward_return"), commission_tol)
    return labelled_df.select(
        *BAR_KEYS,
        "raw_forward_return",
        "forward_return",
        "label",
        raw_label.alias("raw_label"),
    )


def label_balance(labels: DataFrame, commissions_bp: Sequence[int]) -> DataFrame:
    """Count scaled and raw positives and mismatches per series and commission (basis points)."""
    df = labels.dropna(subset=["forward_return"]).withColumn(
        "commission_bp", F.explode(F.lit(list(commissions_bp)))
    )
    tolerance = F.col("commission_bp") / 10_000
    scaled_up = F.col("forward_return") > tolerance
    raw_up = F.col("raw_forward_return") > tolerance
    return df.groupBy("symbol", "split", "commission_bp").agg(
        F.count("*").alias("n_rows"),
        F.count_if(scaled_up).alias("n_scaled_up"),
        F.count_if(raw_up).alias("n_raw_up"),
        F.count_if(scaled_up != raw_up).alias("n_disagree"),
    )


def feature_matrix(
    features: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return each row's ``inputs`` as an array, with its label and position in the series."""
    return with_row_position(features.select(*BAR_KEYS, *inputs, "label")).select(
        *BAR_KEYS, "pos", F.array(*inputs).alias("features"), "label"
    )


def get_input_columns(features: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return all column names except keys, columns that leak the label, and ``exclude``."""
    if unknown := [name for name in exclude if name not in features.columns]:
        raise ValueError(f"can't exclude unknown columns: {', '.join(unknown)}")
    excluded_columns = {*BAR_KEYS, *LABEL_SOURCES.values(), "label", *exclude}
    if inputs := [name for name in features.columns if name not in excluded_columns]:
        return inputs
    raise ValueError("no inputs are left")


def feature_vectors(features: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Assemble the columns from :func:`get_input_columns` into a ``pyspark.ml`` vector.

    The ``features`` column stores the input names in its metadata; see :func:`vector_names`.
    """
    assembler = VectorAssembler(
        inputCols=get_input_columns(features, exclude), outputCol="features"
    )
    return assembler.transform(features).select(*BAR_KEYS, "features", "label")


def vector_names(df: DataFrame, column: str = "features") -> list[str]:
    """Return the feature names from a vector column's metadata, in index order."""
    attr_groups = df.schema[column].metadata["ml_attr"]["attrs"].values()
    names_by_index = {
        attr["idx"]: attr["name"] for attrs in attr_groups for attr in attrs
    }
    return [names_by_index[index] for index in sorted(names_by_index)]


def feature_quantiles(
    features: DataFrame, percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Compute approximate percentiles of each of the ten features across all rows."""
    long_df = features.unpivot([], list(FEATURES), "feature", "value")
    estimates = approx_percentiles(
        long_df, "value", ["feature"], percentiles, rank_error
    )
    return estimates.withColumnsRenamed({"n": "n_rows", "estimate": "cut_value"})


def lagged_features(
    bars: DataFrame,
    lags: int = 3,
    commission_tol: float = COMMISSION_TOLERANCE,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Return labelled rows with an array of their ten features, then those of ``lags`` prior bars.

    Lags are computed before rows with missing values are dropped, so they never skip a bar.
    ``kept`` lists additional columns to pass through from the labelled rows.
    """
    unscaled = unscaled_features(bars)
    labelled_df = scale_and_label(
        unscaled, fit_training_scaler(unscaled), commission_tol
    )
    # An incomplete bar becomes a null array, and the null propagates through concat.
    is_complete = F.expr(" and ".join(f"{name} is not null" for name in FEATURES))
    bar_features = F.when(is_complete, F.array(*FEATURES)).alias("own")
    features = F.concat("own", *(previous("own", lag) for lag in range(1, lags + 1)))
    lagged_df = labelled_df.select(
        *BAR_KEYS, bar_features, "forward_return", "label", *kept
    ).transform(Calculation(("own",), {"features": features}, lags=lags))
    return lagged_df.dropna(subset=["features", "forward_return"]).select(
        *BAR_KEYS, "features", "forward_return", "label", *kept
    )


def lagged_names(lags: int = 3) -> list[str]:
    """Return the feature names for the array built by :func:`lagged_features`."""
    return [
        f"{name}_lag_{lag}" if lag else name
        for lag in range(lags + 1)
        for name in FEATURES
    ]


def with_hourly_context(bars: DataFrame) -> DataFrame:
    """Add the close and indicators of the series' latest completed hour to each clean bar.

    A bar's own hour always exists, so the latest completed hour is the preceding hourly row. This
    reduces an as-of join to a lag over hours and an equi-join with at most an hour of bars per key.
    """
    indicators = combine_calculations(sma(), ema(), rsi(), macd_hist())
    context_columns = ("close", "sma_12", "ema_12", "rsi_14", "macd_hist")
    previous_hour_columns = {
        f"hour_{name}": previous(name) for name in ("time", *context_columns)
    }
    hour_keys = [*SERIES_KEYS, "hour"]
    # Apply the join's null filter and partitioning up front so both sides reuse one shuffle.
    minute_bars = (
        bars.select(*BAR_KEYS, "close", time_bucket("time", "Hourly").alias("hour"))
        .where(" and ".join(f"{name} is not null" for name in SERIES_KEYS))
        .repartition(*hour_keys)
    )
    hourly_bars = minute_bars.groupBy(*hour_keys).agg(
        F.max_by("close", "time").alias("close")
    )
    context_df = (
        hourly_bars.withColumnRenamed("hour", "time")
        .transform(
            Calculation(context_columns, previous_hour_columns, after=(indicators,))
        )
        .select(*SERIES_KEYS, F.col("time").alias("hour"), *previous_hour_columns)
    )
    return minute_bars.join(context_df, hour_keys, "left").drop("hour")
