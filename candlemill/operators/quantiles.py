"""Approximate and exact quantiles per group, using partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.lookups import Lookup
from candlemill.operators.series import PRECEDING_FRAME, UNBOUNDED_FRAME
from candlemill.sources.folders import materialize

# Monotonic log-scale buckets 0.4% wide: at most 65,536 floats per bucket, and under 100,000 buckets.
_LOG_BUCKET_EXPR = (
    "float(coalesce(signum(value) * (rint(256 * ln(abs(value))) + 30000), 0))"
)


def approx_percentiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return an ``estimate`` and the exact non-null count ``n`` per group and ``percentile``.

    The estimate is one of the input values, and its rank is off by at most ``rank_error * n``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        value_col, fractions, accuracy=round(2 / rank_error)
    )
    estimate_map = F.map_from_arrays(F.lit(list(percentiles)), estimates).alias(
        "estimates"
    )
    aggregated_df = (
        df.dropna(subset=[value_col])
        .groupBy(*by)
        .agg(F.count("*").alias("n"), estimate_map)
    )
    exploded_df = aggregated_df.select(
        *by, "n", F.explode("estimates").alias("percentile", "estimate")
    )
    return exploded_df.select(*by, "percentile", "n", "estimate")


def exact_quantiles(df: DataFrame, by: Sequence[str], n_parts: int) -> DataFrame:
    """Compute exact quantiles of float ``value`` per group, for ``cut`` from 1 to ``n_parts - 1``.

    Each quantile is the value at zero-based rank ``(n - 1) * cut // n_parts``. The first scan builds
    a fine-grained histogram to find the buckets that contain a quantile, and the second counts each
    distinct value in those buckets. Both aggregates are bounded in size by the number of
    representable floats, regardless of the row count.
    """
    bucketed_df = df.select(*by, "value", F.expr(_LOG_BUCKET_EXPR).alias("band"))
    bucket_keys = [*by, "band"]

    def count_cuts_below(rank_expr: str) -> Column:
        n_cuts = F.expr(f"({n_parts} * ({rank_expr}) - 1) div greatest(n - 1, 1)")
        return F.least(F.greatest(n_cuts, F.lit(0)), F.lit(n_parts - 1))

    first_cut = count_cuts_below("before") + 1
    last_cut = count_cuts_below("before + count")
    group_window = Window.partitionBy(*by).orderBy("band")
    rank_columns = {
        "before": F.zeroifnull(
            F.sum("count").over(group_window.rowsBetween(*PRECEDING_FRAME))
        ),
        "n": F.sum("count").over(group_window.rowsBetween(*UNBOUNDED_FRAME)),
    }
    histogram = bucketed_df.groupBy(bucket_keys).count().withColumns(rank_columns)
    target_buckets = materialize(
        histogram.where(first_cut <= last_cut).drop("count"), "bands"
    )
    bucket_lookup = Lookup.stored(
        target_buckets.groupBy(*by).agg(F.collect_list("band").alias("wanted"))
    )
    filtered_df = bucket_lookup.join(bucketed_df, by).where(
        F.array_contains("wanted", F.col("band"))
    )
    bucket_window = (
        Window.partitionBy(bucket_keys).orderBy("value").rowsBetween(*PRECEDING_FRAME)
    )
    start_rank = F.col("before") + F.zeroifnull(F.sum("count").over(bucket_window))
    # The window sorts by bucket anyway, so broadcasting a row per group and cut would save nothing.
    value_counts = (
        filtered_df.groupBy(*bucket_keys, "value")
        .count()
        .join(target_buckets.hint("merge"), bucket_keys)
    )
    cut = F.explode(F.sequence(first_cut, last_cut)).alias("cut")
    return (
        value_counts.withColumn("before", start_rank)
        .where(first_cut <= last_cut)
        .select(*by, cut, "value")
    )
