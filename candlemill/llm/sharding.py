"""A seeded global shuffle of a corpus into equal-sized shards, using built-in DataFrame functions.

The first pass assigns records to small buckets by a seeded hash. The second applies a Fisher-Yates
shuffle to each bucket. The concatenated buckets form a uniform permutation, split into shards.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.skew import get_shuffle_partitions
from candlemill.llm.staging import freeing_shuffles, materialise
from candlemill.operators.lookups import Lookup

SEED = 42
BUCKET_BYTES = 16 * 2**20
BUCKET_ROWS = 512
_WRITER_BYTES = 128 * 2**20
_WRITER_ROWS = 1_000_000


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = SEED,
    keys: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to a new directory and read it back.

    The output is partitioned by ``shard``. Reading a shard's files in filename order returns its
    rows sorted by ``slot``.
    """
    shuffled = shuffle_into_shards(docs, n_shards, seed, keys)
    with freeing_shuffles(docs.sparkSession):
        shuffled.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = SEED,
    keys: Sequence[str] = ("doc_id", "text"),
    bucket_rows: int = BUCKET_ROWS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based index in that shard.

    Shard sizes differ by at most one row. The order depends only on the seed and the data, not on
    partitioning or the cluster. Texts cross the network once, and duplicate texts are placed
    independently.

    Nulls are treated as ordinary values. Rows with duplicate ``keys`` are all kept and distributed
    like any others, at the cost of two extra shuffles of the distinct rows among them. Existing
    ``shard`` and ``slot`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    records, sizes = _assign_shuffle_keys(docs.drop("shard", "slot"), seed, keys)
    n_rows, n_bytes = sizes.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    n_buckets = math.ceil(max(1, n_rows / bucket_rows, n_bytes / bucket_bytes))
    min_writers = max(n_bytes / _WRITER_BYTES, n_rows / _WRITER_ROWS)
    n_writers = min(
        n_buckets,
        max(get_shuffle_partitions(docs.sparkSession), math.ceil(min_writers)),
    )

    def assign_buckets(df: DataFrame) -> DataFrame:
        """Add ``bucket`` and ``writer``. Each writer gets contiguous buckets, and so slots."""
        bucketed = df.withColumn("bucket", F.pmod("draw", F.lit(n_buckets)))
        return bucketed.withColumn(
            "writer", F.expr(f"int(bucket * {n_writers} div {n_buckets})")
        )

    writer_counts = assign_buckets(sizes).groupBy("writer").count()
    offset = F.sum("count").over(Window.orderBy("writer")) - F.col("count")
    offsets = Lookup(writer_counts.select("writer", offset.alias("start")), n_writers)

    shuffled = _shuffle_buckets(
        assign_buckets(records).repartitionById(n_writers, "writer"), seed
    )
    tie_breakers = (F.col("row")[key] for key in keys)
    window = Window.partitionBy("writer").orderBy("bucket", "place", *tie_breakers)
    ranked = offsets.join(
        shuffled.withColumn("rank", F.row_number().over(window)), ["writer"]
    )
    position = "(start + rank - 1)"
    return (
        ranked.withColumn(
            "shard", F.expr(f"int({position} * {n_shards} div {max(n_rows, 1)})")
        )
        .withColumn(
            "first", F.expr(f"(shard * {n_rows}L + {n_shards - 1}) div {n_shards}")
        )
        .select("row.*", "shard", F.expr(f"{position} - first").alias("slot"))
    )


def fisher_yates(n: Column, *seeds: Column) -> Column:
    """Return a uniformly random permutation of 1 to ``n``, deterministic for the given ``seeds``.

    Step ``i`` appends element ``i`` and swaps it with a random one of the first ``i`` elements.
    """

    def random_index(i: Column) -> Column:
        return (F.pmod(F.xxhash64(*seeds, i), i) + 1).cast("int")

    def append_and_swap(acc: Column, j: Column) -> Column:
        i = F.size(acc) + 1
        between = F.slice(acc, j + 1, i)
        return F.concat(F.slice(acc, 1, j - 1), F.array(i), between, F.slice(acc, j, 1))

    swap_indices = F.transform(F.sequence(F.lit(1), n), random_index)
    return F.aggregate(swap_indices, F.array().cast("array<int>"), append_and_swap)


def _assign_shuffle_keys(
    docs: DataFrame, seed: int, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each ``row`` with its own shuffle key (``draw``), and the text ``size`` per key."""
    records = docs.select(
        F.xxhash64(F.lit(seed), *keys).alias("draw"), F.struct("*").alias("row")
    )
    size = F.octet_length("row.text").alias("size")
    sizes = materialise(records.select("draw", size), "record-sizes")
    duplicate_keys = sizes.groupBy("draw").count().where("count > 1").select("draw")
    duplicates = Lookup.stored(materialise(duplicate_keys, "shared-draws"))
    if not duplicates.n_rows:
        return records, sizes
    rekeyed = _rekey_by_full_row(duplicates.join(records, ["draw"], "semi"))
    return (
        duplicates.join(records, ["draw"], "anti").unionByName(rekeyed),
        duplicates.join(sizes, ["draw"], "anti").unionByName(
            rekeyed.select("draw", size)
        ),
    )


def _rekey_by_full_row(records: DataFrame) -> DataFrame:
    """Rehash each shuffle key with the full row and its index among identical rows.

    Duplicates are aggregated to a count before the shuffle and re-expanded in bucket-sized chunks,
    so a heavily duplicated row is not concentrated in a single task.
    """
    row_counts = records.groupBy("draw", "row").count()
    chunk_start = F.explode(F.sequence(F.lit(1), "count", F.lit(BUCKET_ROWS)))
    chunks = row_counts.withColumn("first", chunk_start)
    partitioned = chunks.repartition(
        get_shuffle_partitions(records.sparkSession), "draw", "first"
    )
    chunk_end = F.least(F.col("first") + BUCKET_ROWS - 1, F.col("count"))
    numbered = partitioned.withColumn("copy", F.explode(F.sequence("first", chunk_end)))
    # Cast the row to a string so that columns of any type can be hashed.
    shuffle_key = F.xxhash64("draw", F.col("row").cast("string"), "copy")
    return numbered.select(shuffle_key.alias("draw"), "row")


def _shuffle_buckets(df: DataFrame, seed: int) -> DataFrame:
    """Add ``place``, each record's position in a permutation computed on its bucket's first row."""
    window = Window.partitionBy("writer", "bucket").orderBy("draw")
    frame = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    permutation = fisher_yates(F.col("n_records"), F.lit(seed), F.col("bucket"))
    return (
        df.withColumn("record", F.dense_rank().over(window))
        .withColumn("is_first", F.row_number().over(window) == 1)
        .withColumn("n_records", F.max("record").over(frame))
        .withColumn(
            "places", F.first(F.when(F.col("is_first"), permutation), True).over(frame)
        )
        .select(*df.columns, F.element_at("places", F.col("record")).alias("place"))
    )
