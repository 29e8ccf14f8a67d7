"""Per-pair feature standardisation using statistics fitted on the training split."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import has_variance
from candlemill.operators.lookups import Lookup
from candlemill.schemas import FEATURES

# These features are differences of larger numbers, so their rounding error scales with the
# operands (a price, a price ratio or a price in ticks) rather than with the feature value.
_ROUNDING_MAGNITUDES = {
    "atr": "max(abs(close))",
    "macd_hist": "max(abs(close))",
    "log_return": "1d",
    "volatility": "1d",
    "rsi": "1e5d",
    "composite": "1d",
}


def fit_scaler(
    df: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Compute ``n_values``, ``mean`` and ``scale`` for each group and ``feature``.

    The scale is the population standard deviation, or 1 if the values are constant within rounding
    error. Nulls are ignored per feature; if all values are null, so are the mean and scale.
    The input must have a ``close`` column.
    """
    moments = [
        f"named_struct('feature', '{name}', 'n_values', count({name}), 'mean', avg({name}), "
        f"'deviation', stddev_pop({name}), 'largest', max({name}), "
        f"'size', {_ROUNDING_MAGNITUDES.get(name.rstrip('_0123456789'), '0d')})"
        for name in features
    ]
    moments_df = df.groupBy(*by).agg(
        F.expr(f"array({', '.join(moments)})").alias("moments")
    )
    is_varying = has_variance(F.col("deviation"), F.greatest(F.abs("mean"), "size"))
    return moments_df.select(*by, F.inline("moments")).select(
        *by,
        "feature",
        "n_values",
        # Long sums accumulate rounding error, so use a constant feature's value as its mean.
        F.when(is_varying, F.col("mean")).otherwise(F.col("largest")).alias("mean"),
        F.when(is_varying, F.col("deviation")).when(~is_varying, 1.0).alias("scale"),
    )


class Scaler:
    """Standardises features using per-pair statistics from :func:`fit_scaler`."""

    def __init__(self, statistics: DataFrame, features: Sequence[str] = FEATURES):
        self.features = tuple(features)
        pivot_exprs = [
            F.expr(f"max(if(feature = '{name}', {formula}, null)) as _{stat}_{name}")
            for name in self.features
            for stat, formula in (("mean", "mean"), ("factor", "1 / scale"))
        ]
        self._lookup = Lookup.computed(statistics.groupBy("symbol").agg(*pivot_exprs))

    def apply(
        self,
        df: DataFrame,
        extra_columns: Mapping[str, str] | None = None,
        keep_unfitted: bool = True,
    ) -> DataFrame:
        """Replace the features with their z-scores.

        ``extra_columns`` maps each additional column to the feature whose statistics scale it.
        Pairs with missing statistics get nulls, or are dropped if ``keep_unfitted`` is false.
        """
        if keep_unfitted:
            joined = self._lookup.join(df, ["symbol"], "left")
        else:
            joined = replace(self._lookup, table=self._lookup.table.dropna()).join(
                df, ["symbol"]
            )
        feature_by_column = {name: name for name in self.features} | dict(
            extra_columns or {}
        )
        scaled_columns = {
            column: F.expr(f"({column} - _mean_{feature}) * _factor_{feature}")
            for column, feature in feature_by_column.items()
        }
        return joined.withColumns(scaled_columns).select(*df.columns)


def apply_scaler(
    df: DataFrame, statistics: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Standardise the features of any split using each pair's ``statistics``."""
    return Scaler(statistics, features).apply(df)
