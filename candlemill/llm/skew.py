"""Joins and running totals that keep partitions balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.llm.staging import materialise
from candlemill.operators.lookups import Lookup

HOT_KEY_ROWS = 200
SLICE_MEMBERS = 512
_MAX_HOT_KEYS = 1_000
_RANGES_PER_PARTITION = 8
_LEAST_STRETCH_ROWS = 2_000
_MOST_STRETCH_ROWS = 1_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table of any size that is unique on ``key``, salting hot keys.

    Up to 1,000 of the most frequent keys are salted; any key beyond that limit holds under 0.1% of
    the rows. ``df`` is scanned twice.
    """
    frequent = df.groupBy(key).count().where(F.col("count") > HOT_KEY_ROWS)
    hot_keys = [
        row[key]
        for row in frequent.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).collect()
    ]
    if not hot_keys:
        return df.join(lookup, key, how)
    n_salts = F.when(
        F.col(key).isin(hot_keys), get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    # Cast the row to a string so that columns of any name and type can be hashed.
    row_hash = F.when(n_salts > 1, F.hash(F.struct("*").cast("string"))).otherwise(0)
    salted = df.withColumn("_salt", F.pmod(row_hash, n_salts))
    replicated = lookup.withColumn("_salt", _explode_range(n_salts))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def probe_buckets(
    index: DataFrame, probes: DataFrame, slice_size: int = SLICE_MEMBERS
) -> DataFrame:
    """Join each probe to the ``members`` of its bucket in ``index`` (``bucket``, ``member``).

    An oversized bucket is split into slices of about ``slice_size`` members, and a probe gets one
    row per slice. Its probes are salted by the same factor, splitting the work into small tiles.
    """
    slice_counts = index.groupBy("bucket").agg(
        F.ceil(F.count("*") / slice_size).alias("_slices")
    )
    hot_buckets = Lookup.stored(
        materialise(slice_counts.where("_slices > 1"), "crowded-buckets")
    )
    n_slices = F.coalesce(F.col("_slices").cast("int"), F.lit(1))
    slices = (
        hot_buckets.join(index, ["bucket"], "left")
        .groupBy(
            "bucket", "_slices", F.pmod(F.hash("member"), n_slices).alias("_slice")
        )
        .agg(F.collect_list("member").alias("members"))
        .withColumn("_lane", _explode_range(n_slices))
    )
    salted_probes = (
        hot_buckets.join(probes, ["bucket"], "left")
        .withColumn("_lane", F.pmod(F.hash(*probes.columns), n_slices))
        .withColumn("_slice", _explode_range(n_slices))
    )
    join_keys = ["bucket", "_slice", "_lane"]
    return (
        salted_probes.drop("_slices")
        .join(slices, join_keys)
        .select(*probes.columns, "members")
    )


def choose_range_size(spark: SparkSession, n_rows: int) -> int:
    """Choose a range size for :func:`with_exclusive_prefix_sum` that balances the partitions."""
    target_rows = n_rows // (_RANGES_PER_PARTITION * get_shuffle_partitions(spark))
    return min(max(target_rows, _LEAST_STRETCH_ROWS), _MOST_STRETCH_ROWS)


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    range_id: Column,
    order_by: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the preceding rows of each ``group_by`` group.

    Rows are ordered by ``range_id`` and then ``order_by``. Each range is sorted and summed
    independently, and only the range totals are combined within a group. ``df`` is scanned twice.
    """
    keys = [*group_by, "_stretch"]
    with_range = df.withColumns({"_stretch": range_id, "_amount": value})

    def prefix_sum(partition_cols: Sequence[str], sort_cols: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        running_total = F.sum("_amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - F.col("_amount")

    totals = with_range.groupBy(keys).agg(F.sum("_amount").alias("_amount"))
    offsets = Lookup.computed(
        totals.select(*keys, prefix_sum(group_by, ["_stretch"]).alias("_offset"))
    )
    local_sums = offsets.join(
        with_range.withColumn("_local", prefix_sum(keys, order_by)), keys
    )
    return local_sums.select(
        *df.columns, (F.col("_offset") + F.col("_local")).alias("before")
    )


def _explode_range(n: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n - 1))
