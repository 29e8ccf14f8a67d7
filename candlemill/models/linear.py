"""Least-squares models of the forward return, solved from co-moments aggregated in Spark."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from candlemill.functions.numbers import ROUNDING_TOLERANCE, STANDARDISED_MAGNITUDE
from candlemill.operators.comoments import compute_comoments
from candlemill.schemas import FEATURES

# R squared gains within this tolerance are tied; ties are broken by feature order.
_TIE_TOLERANCE = 1e-9
# A column is treated as collinear if less than this fraction of its variance is unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def forward_selection(
    df: DataFrame,
    n_steps: int = 5,
    min_rows: int = 50,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Select the standardised feature with the largest R squared gain per symbol and ``step``.

    Symbols with fewer than ``min_rows`` rows or a constant ``forward_return`` are excluded.
    """

    def select_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                (row.symbol, step, features[feature_idx], r_squared, row.n_rows)
                for row in batch.itertuples()
                for step, (feature_idx, r_squared) in zip(
                    range(1, n_steps + 1), _greedy_steps(row)
                )
            )

    moments = compute_comoments(df, [*features, "forward_return"]).where(
        F.col("n_rows") >= min_rows
    )
    return moments.mapInPandas(
        select_features,
        "symbol string, step int, feature string, r_squared double, n_rows bigint",
    )


def fit_composite(df: DataFrame, feature_names: Sequence[str]) -> dict[str, float]:
    """Regress ``forward_return`` on ``features``, pooling all symbols, and return the weights.

    ``feature_names`` labels the array elements; ``intercept`` comes last. Returns an empty dict
    for empty input.
    """
    feature_exprs = (
        f"features[{index}] as `{name}`" for index, name in enumerate(feature_names)
    )
    pooled_df = df.selectExpr("'' as symbol", *feature_exprs, "forward_return")
    moments = compute_comoments(pooled_df, [*feature_names, "forward_return"]).first()
    if moments is None:
        return {}
    correlation, scale = _correlation_matrix(moments)
    std_weights = np.linalg.lstsq(
        correlation[:-1, :-1], correlation[:-1, -1], _COLLINEARITY_TOLERANCE
    )[0]
    weights = std_weights * scale[-1] / scale[:-1]
    intercept = moments.mean[-1] - weights @ moments.mean[:-1]
    return dict(
        zip([*feature_names, "intercept"], [*weights.tolist(), float(intercept)])
    )


def composite(weights: Sequence[float]) -> Column:
    """Return the weighted sum of a row's ``features``, using the last weight as the intercept."""
    *slopes, intercept = weights
    terms = (f"features[{index}] * {weight!r}d" for index, weight in enumerate(slopes))
    return F.expr(" + ".join([f"{intercept!r}d", *terms]))


def _correlation_matrix(moments: Row) -> tuple[np.ndarray, np.ndarray]:
    """Return the correlation matrix and each column's scale (its standard deviation).

    Constant columns get zero correlations and a scale of 1.
    """
    covariance = np.reshape(moments.scatter, (len(moments.mean), -1)) / moments.n_rows
    stddev = np.sqrt(np.diag(covariance))
    has_variance = stddev > ROUNDING_TOLERANCE * np.maximum(
        np.abs(moments.mean), STANDARDISED_MAGNITUDE
    )
    scale = np.where(has_variance, stddev, 1.0)
    return covariance * np.outer(has_variance / scale, has_variance / scale), scale


def _greedy_steps(moments: Row) -> Iterator[tuple[int, float]]:
    """Yield the index of each greedily selected feature and the cumulative R squared.

    Each selected feature is regressed out of the remaining features and the target.
    """
    residual, _ = _correlation_matrix(moments)
    remaining = list(range(len(residual) - 1)) if residual[-1, -1] else []
    r_squared = 0.0
    while remaining:
        variance = np.diag(residual)[remaining]
        gains = residual[remaining, -1] ** 2 / np.where(
            variance > _COLLINEARITY_TOLERANCE, variance, np.inf
        )
        best = int(np.argmax(gains >= gains.max() - _TIE_TOLERANCE))
        selected = remaining.pop(best)
        if variance[best] > _COLLINEARITY_TOLERANCE:
            residual = (
                residual
                - np.outer(residual[selected], residual[selected]) / variance[best]
            )
        r_squared = min(r_squared + gains[best], 1.0)
        yield selected, r_squared
