"""SimHash document fingerprints and Hamming radius search.

The fingerprints follow Charikar (2002), and the permuted block tables follow Manku, Jain and Das
Sarma (2007). Only built-in DataFrame functions are used.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.skew import SLICE_MEMBERS, join_salted, probe_buckets
from candlemill.llm.staging import materialise
from candlemill.llm.text import shingles

FINGERPRINT_BITS = 64
TERM_WORDS = 2
MAX_TERM_WEIGHT = 24
HAMMING_RADIUS = 3
KEY_BLOCKS = 3


def compute_simhash(
    terms_df: DataFrame, keys: Sequence[str], term_col: str, weight: Column
) -> DataFrame:
    """Compute a ``fingerprint`` for each group of ``keys`` by weighted majority vote per bit.

    Each term adds its weight to the bits set in its XXH64 hash (seed 42) and subtracts it from
    the others. Null terms are ignored, and tied bits are 0.
    """
    term_weight = F.when(F.col(term_col).isNotNull(), weight).otherwise(0).cast("long")
    hashed_df = terms_df.select(
        *keys, F.xxhash64(term_col).alias("_hash"), term_weight.alias("_weight")
    )
    bit_exprs = (
        f"if(sum((shiftright(_hash, {bit}) & 1) * _weight) * 2 > sum(_weight),"
        f" shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    return hashed_df.groupBy(*keys).agg(
        F.expr(" | ".join(bit_exprs)).alias("fingerprint")
    )


def fingerprint_documents(
    docs_df: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    shingle_size: int = TERM_WORDS,
) -> DataFrame:
    """Return the ``keys`` and a 64-bit ``fingerprint`` of each document's full ``text``.

    Terms are shingles of ``shingle_size`` lower-cased words. Each occurrence is weighted by its
    byte length, capped at ``MAX_TERM_WEIGHT``, so short function words count least and no corpus
    statistics are needed: identical texts get identical fingerprints in any table.

    Text that is null or has no words produces 0. Rows with the same keys and text are deduplicated,
    null keys are treated like any other key, and other columns are ignored.
    """
    group_keys = [*keys, "_text_hash"]
    hashed_df = docs_df.withColumn("_text_hash", F.xxhash64("text"))
    terms_df = shingles(hashed_df, group_keys, F.lower("text"), shingle_size)
    weight = F.least(F.octet_length("_shingle"), F.lit(MAX_TERM_WEIGHT))
    return compute_simhash(terms_df, group_keys, "_shingle", weight).drop("_text_hash")


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the bits that differ between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints, about 0.5 for unrelated texts."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")


def bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given ``bits`` set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def find_within_radius(
    queries_df: DataFrame,
    stored_df: DataFrame,
    radius: int = HAMMING_RADIUS,
    key_blocks: int = KEY_BLOCKS,
    slice_size: int = SLICE_MEMBERS,
) -> DataFrame:
    """Return query ``fingerprint`` rows with ``matches``, the ``stored_df`` rows within ``radius``.

    Both inputs must hold distinct fingerprints; nulls never match. A query's matches are split
    across short lists, with each match in exactly one. The bits are partitioned into
    ``radius + key_blocks`` blocks, so matching fingerprints agree on at least ``key_blocks``.
    There is one table per combination of that many key blocks, and each match is reported only by
    the first table that can find it.
    """
    n_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or n_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"the radius and at least one key block must add up to at most {FINGERPRINT_BITS}"
        )
    block_masks = [
        bit_mask(range(block, FINGERPRINT_BITS, n_blocks)) for block in range(n_blocks)
    ]
    tables = list(combinations(range(n_blocks), key_blocks))
    key_masks = _long_array_literal(
        [sum(block_masks[block] for block in table) for table in tables]
    )
    skipped_masks = F.array(
        *(
            _long_array_literal(
                [block_masks[b] for b in range(table[-1]) if b not in table]
            )
            for table in tables
        )
    )

    def explode_to_buckets(df: DataFrame, *extra_cols: Column) -> DataFrame:
        non_null_df = df.where(F.col("fingerprint").isNotNull())
        exploded_df = non_null_df.select(
            "fingerprint", *extra_cols, F.posexplode(key_masks).alias("table", "mask")
        )
        bucket_key = F.xxhash64("table", F.col("fingerprint").bitwiseAND(F.col("mask")))
        return exploded_df.withColumn("bucket", bucket_key).drop("mask")

    def is_first_match(member: Column) -> Column:
        diff_bits = member["fingerprint"].bitwiseXOR(F.col("fingerprint"))
        table = F.col("table")
        return (
            (F.bit_count(diff_bits) <= radius)
            & (diff_bits.bitwiseAND(key_masks[table]) == 0)
            & F.forall(
                skipped_masks[table], lambda mask: diff_bits.bitwiseAND(mask) != 0
            )
        )

    index_df = explode_to_buckets(stored_df, F.struct("*").alias("member")).select(
        "bucket", "member"
    )
    candidates_df = probe_buckets(index_df, explode_to_buckets(queries_df), slice_size)
    matches = F.filter("members", is_first_match).alias("matches")
    return candidates_df.where(F.exists("members", is_first_match)).select(
        "fingerprint", matches
    )


def count_neighbours(
    fingerprints_df: DataFrame, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Add ``n_neighbours``, the number of other rows with a ``fingerprint`` within ``radius`` bits.

    Fingerprints are deduplicated before the search. A null fingerprint has no neighbours. All rows
    and columns are preserved regardless of name, except that an existing ``n_neighbours`` column is
    replaced. The input is scanned several times, so it should be materialised.
    """
    distinct_df = materialise(
        fingerprints_df.groupBy("fingerprint").count(), "distinct-fingerprints"
    )
    match_count = F.aggregate(
        "matches.count", F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    totals_df = (
        find_within_radius(distinct_df, distinct_df, radius)
        .groupBy("fingerprint")
        .agg((F.sum(match_count) - 1).alias("n_neighbours"))
    )
    nested_df = fingerprints_df.drop("n_neighbours").select(
        "fingerprint", F.struct("*").alias("row")
    )
    joined_df = join_salted(nested_df, totals_df, "fingerprint", "left")
    return joined_df.select("row.*", F.zeroifnull("n_neighbours").alias("n_neighbours"))


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.lit(list(values)).cast("array<long>")
