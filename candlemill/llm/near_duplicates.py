"""Near-duplicate document clustering and deduplication using SimHash."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.components import connected_components
from candlemill.llm.fingerprints import compute_simhash
from candlemill.llm.pigeonhole import find_near_duplicate_edges
from candlemill.llm.skew import join_salted
from candlemill.llm.staging import materialise
from candlemill.llm.text import lower_ascii, shingles

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the component's minimum id).

    The fingerprint is the bitwise strict majority of the hashes of a text's ASCII-lowercased word
    shingles. Documents are connected when their fingerprints have a Hamming distance of at most
    ``max_distance``, and no such pair is missed. Fingerprints are deduplicated before the search.

    Null texts and texts without words have fingerprint 0 and are matched like any other. Rows with
    duplicate id and text produce one row. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "record.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row, with the minimum id, from each of the :func:`near_duplicate_groups`."""
    # Join on a string: Spark casts struct join keys, so the window would shuffle the texts again.
    join_key = F.col("record").cast("string").alias("key")
    canonical_keys = (
        _assign_components(docs, shingle_words, max_distance)
        .where("record = first")
        .select(join_key)
    )
    rows = docs.select(_record_key(), F.struct("*").alias("row")).select(
        join_key, "row"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    numbered = rows.join(canonical_keys, "key", "semi").withColumn("repeat", row_number)
    return numbered.where("repeat = 1").select("row.*")


def _record_key() -> Column:
    """Build a composite key that identifies a document and sorts by id with nulls last."""
    fields = (
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*fields).alias("record")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``record``, its ``fingerprint`` and its component's minimum record, ``first``."""
    records = docs.select(_record_key(), "text").select("record.*", "text")
    key_cols = records.columns[:-1]
    doc_shingles = shingles(records, key_cols, lower_ascii("text"), shingle_words)
    simhashes = compute_simhash(doc_shingles, key_cols, "_shingle", F.lit(1))
    fingerprints = materialise(
        simhashes.select(F.struct(*key_cols).alias("record"), "fingerprint"),
        "fingerprints",
    )

    unique_fingerprints = materialise(
        fingerprints.groupBy("fingerprint").agg(F.min("record").alias("first")),
        "copies",
    )
    roots = connected_components(
        find_near_duplicate_edges(
            unique_fingerprints.select("fingerprint"), max_distance
        )
    )
    joined = unique_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = materialise(
        joined.withColumn("root", F.coalesce("root", "fingerprint")), "roots"
    )

    canonical_by_root = components.groupBy("root").agg(F.min("first").alias("first"))
    canonical_by_fingerprint = join_salted(
        components.drop("first"), canonical_by_root, "root"
    ).drop("root")
    return join_salted(fingerprints, canonical_by_fingerprint, "fingerprint")
