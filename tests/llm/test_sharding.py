"""Test that the external shuffle is uniform, evenly sharded and independent of partitioning."""

import math
import struct
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from candlemill.llm import queries
from candlemill.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from candlemill.session import setting
from tests.llm.corpus import (
    make_document_rows,
    documents,
    sort_rows,
    make_edge_case_rows,
    uses_python_udf,
    read_parquet_rows,
    collect_sorted_tuples,
)


def assert_shards_balanced_and_contiguous(shard_slots, n_shards):
    sizes = Counter(shard for shard, _ in shard_slots)
    assert sorted(shard_slots) == [
        (s, slot) for s in range(n_shards) for slot in range(sizes[s])
    ]
    assert np.ptp([sizes[shard] for shard in range(n_shards)]) <= 1


def ids_in_order(shuffled_df):
    return [
        doc_id
        for *_, doc_id in sorted(
            collect_sorted_tuples(shuffled_df, "shard", "slot", "doc_id")
        )
    ]


def chained_hash(*fields):
    """Compute Spark's signed XXH64, using each field's hash as the seed for the next."""
    value = 42
    for field in fields:
        value = xxhash.xxh64_intdigest(field, value)
    return value - (value >> 63 << 64)


def reference_shuffle(rows, seed, n_buckets):
    pack_int = struct.Struct("<i").pack
    pack_long = struct.Struct("<q").pack
    hashed_ids = [
        (chained_hash(pack_int(seed), pack_long(doc_id), text.encode()), doc_id)
        for doc_id, text, *_ in rows
    ]
    for bucket in range(n_buckets):
        ids = [
            doc_id
            for row_hash, doc_id in sorted(hashed_ids)
            if row_hash % n_buckets == bucket
        ]
        positions = list(range(len(ids)))
        for i in range(len(ids)):
            j = chained_hash(pack_int(seed), pack_long(bucket), pack_int(i + 1)) % (
                i + 1
            )
            positions[i], positions[j] = positions[j], positions[i]
        yield from (doc_id for _, doc_id in sorted(zip(positions, ids)))


def test_order_matches_reference_bucketed_fisher_yates(spark):
    rows = make_document_rows([f"text {n % 7}" for n in range(430)])
    shuffled_df = shuffle_into_shards(documents(spark, rows), 4, seed=5, bucket_rows=40)
    assert ids_in_order(shuffled_df) == list(
        reference_shuffle(rows, 5, math.ceil(430 / 40))
    )


def test_shuffle_does_not_cluster_duplicate_rows(spark):
    base_rows, (hot_row,) = make_document_rows(["twin"] * 1_100), make_document_rows(
        ["hot"], -1
    )
    docs = documents(spark, base_rows * 2 + [hot_row] * 1_100)
    tagged_df = docs.withColumn("tags", F.create_map(F.lit("lang"), "lang"))
    shuffled_df = shuffle_into_shards(tagged_df, 3)
    order = ids_in_order(shuffled_df)
    assert not uses_python_udf(shuffled_df)
    assert Counter(order) == {-1: 1_100} | dict.fromkeys(range(1_100), 2)
    assert sum(prev_id == next_id != -1 for prev_id, next_id in pairwise(order)) < 6
    assert all(
        70 < np.sum(chunk == -1) < 130 for chunk in np.split(np.array(order), 11)
    )
    assert ids_in_order(shuffle_into_shards(tagged_df.repartition(5), 3)) == order


def test_fisher_yates_permutations_are_uniform(spark):
    permutations_df = spark.range(12_000).select(
        fisher_yates(F.lit(4), F.col("id")).alias("order")
    )
    counts = permutations_df.groupBy("order").count().collect()
    assert len(counts) == 24 and all(
        sorted(order) == [1, 2, 3, 4] for order, _ in counts
    )
    assert all(420 < n < 580 for _, n in counts)


def test_shard_files_contain_all_rows_in_slot_order(spark, output):
    docs = documents(
        spark,
        make_edge_case_rows() + make_document_rows(["same"] * 3_000, 100),
        clashing=True,
    )
    shards_df = write_shards(docs, output, 7)
    data_columns = [name for name in docs.columns if name not in ("shard", "slot")]
    assert collect_sorted_tuples(shards_df, *data_columns) == collect_sorted_tuples(
        docs, *data_columns
    )
    assert_shards_balanced_and_contiguous(
        collect_sorted_tuples(shards_df, "shard", "slot"), 7
    )
    for shard_dir in Path(output).glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_order_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, make_document_rows(["text"] * 1_000))

    def get_shuffled_ids(df, seed):
        shuffled_df = shuffle_into_shards(df, 3, seed, bucket_rows=50)
        assert not uses_python_udf(shuffled_df)
        return ids_in_order(shuffled_df)

    baseline = get_shuffled_ids(docs, 1)
    with setting(spark, "spark.sql.shuffle.partitions", 3):
        assert get_shuffled_ids(docs.repartition(5), 1) == baseline
    assert get_shuffled_ids(docs, 2) != baseline
    assert abs(np.corrcoef(baseline, range(1_000))[0, 1]) < 0.1


@pytest.mark.parametrize("n_rows", [0, 3])
def test_handles_fewer_rows_than_shards(spark, output, n_rows):
    shards_df = write_shards(
        documents(spark, make_document_rows(["a"] * n_rows)), output, 8
    )
    shard_slots = collect_sorted_tuples(shards_df, "shard", "slot")
    assert len(shard_slots) == n_rows
    assert_shards_balanced_and_contiguous(shard_slots, 8)


def test_shard_report_matches_stored_documents(spark, data_dir):
    report_df = queries.shuffled_shards(spark, data_dir)
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_parquet_rows(data_dir)
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert collect_sorted_tuples(report_df.drop("shard", "slot")) == sort_rows(expected)
    assert_shards_balanced_and_contiguous(
        collect_sorted_tuples(report_df, "shard", "slot"), 8
    )
