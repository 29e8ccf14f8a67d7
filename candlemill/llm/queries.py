"""Queries that run the corpus operators with default settings on a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a compact report covering the whole table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.byte_pair import round_trip
from candlemill.llm.fingerprints import (
    as_hex,
    count_neighbours,
    fingerprint_documents,
    hamming_similarity,
)
from candlemill.llm.language_id import LanguageIdentifier
from candlemill.llm.language_model import fit_and_score
from candlemill.llm.lexical_search import search_documents
from candlemill.llm.main_text import extract_main_text
from candlemill.llm.mixing import Mixture, round_robin_weights, plan_mixture
from candlemill.llm.near_duplicates import near_duplicate_groups
from candlemill.llm.randomness import RandomnessModel, generate_labelled_samples
from candlemill.llm.secret_scan import RANDOM_KIND, SECRET_RULES, find_secrets
from candlemill.llm.sharding import write_shards
from candlemill.llm.staging import materialise
from candlemill.llm.text import doc_id_hash_bucket, null_to_empty
from candlemill.llm.token_counts import count_tokens
from candlemill.llm.top_k import nearest_by_inner_product
from candlemill.llm.vocabularies import Vocabulary, resolve_tokenizer_path
from candlemill.sources.folders import new_workspace, repartition_if_small
from candlemill.sources.tables import table_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
N_SHARDS = 8
CONTEXT_TOKENS = 512


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning across all cores if it is one small file."""
    path = table_path(data_dir, name)
    return repartition_if_small(spark.read.parquet(path), path)


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used for text encoding and language identification."""
    return Vocabulary.from_ranks(
        resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )


def plan_default_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture of 1.5x the word count, with round-robin weights 5, 2, 1 and up to 2 epochs."""
    return plan_mixture(docs, round_robin_weights((5, 2, 1)), share=1.5, max_epochs=2)


def round_trip_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's ``token_ids``, token count, and SHA-256 of the IDs and decoded text."""
    ids_text = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return round_trip(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def compare_edits(edits: DataFrame) -> DataFrame:
    """Compare each ``text`` with its ``edited`` version and another document by fingerprint.

    ``doc_id`` must be unique, and ``next_id`` identifies the other document. ``n_neighbours`` counts
    the other documents that the block tables find within Hamming distance 3.
    """
    # A third version with null text carries the digest through fingerprinting, avoiding a rescan.
    metadata_expr = "struct(next_id, bigint(length(text)) as n_chars, sha2(edited, 256) as edited_sha256)"
    stack_expr = f"stack(3, 0, text, null, 1, edited, null, 2, null, {metadata_expr})"
    versions = edits.selectExpr("doc_id", f"{stack_expr} as (version, text, about)")
    fingerprints = fingerprint_documents(versions, ["doc_id", "version", "about"])
    original, edited = (
        F.min(F.when(F.col("version") == n, F.col("fingerprint"))) for n in (0, 1)
    )
    agg_exprs = (
        original.alias("fingerprint"),
        edited.alias("edited"),
        F.max("about").alias("about"),
    )
    pivoted = materialise(
        fingerprints.groupBy("doc_id").agg(*agg_exprs), "edited-fingerprints"
    )
    next_fingerprints = pivoted.selectExpr("doc_id as next_id", "fingerprint as next")
    neighbour_counts = count_neighbours(
        pivoted.select("doc_id", "fingerprint", "edited", "about.*")
    )
    return neighbour_counts.join(next_fingerprints, "next_id").select(
        *("doc_id", "n_chars", "edited_sha256"),
        as_hex("fingerprint").alias("fingerprint"),
        as_hex("edited").alias("edited_fingerprint"),
        hamming_similarity(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
        hamming_similarity(F.col("fingerprint"), F.col("next")).alias("near_next"),
        "n_neighbours",
    )


def summarise_periodic_runs(runs_df: DataFrame) -> DataFrame:
    """Summarise ``find_periodic_runs``: the longest run, and digests of runs and collapsed text."""
    runs = F.col("runs")
    fields = ("start", "length", "period")
    longest_position = F.array_position(
        runs["length"], F.array_max(runs["length"])
    ).cast("int")
    longest = F.try_element_at(runs, longest_position)
    lines = F.transform(
        runs, lambda run: F.concat(_concat_fields(",", run, fields), F.lit("\n"))
    )
    return runs_df.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        *(longest[field].alias(field) for field in fields),
        F.floor(1000 * longest["length"] / longest["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 inner-product neighbours of every 50th embedding, excluding itself."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_by_inner_product(
        vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as eight equal shuffled shards and return a manifest of their contents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return write_shards(docs, new_workspace(spark, "shards"), N_SHARDS).select(
        "doc_id",
        (F.octet_length(null_to_empty("text")).cast("long") + 1).alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests to verify both steps."""
    docs = read_corpus(spark, data_dir)
    return round_trip_digests(docs, load_multilingual_vocabulary()).drop("token_ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model fitted on a 90% split and its unigram baseline."""
    docs = read_corpus(spark, data_dir)
    held_out = doc_id_hash_bucket(10).eqNullSafe(0)
    model, scores = fit_and_score(
        docs, ~held_out, new_workspace(spark, "trigram-model")
    )
    train_tokens = (
        F.lit(model.trigrams.frequencies.n_tokens).cast("long").alias("train_tokens")
    )
    output_cols = (
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return scores.select("doc_id", *output_cols)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed a 512-token context window."""
    vocabulary = Vocabulary.from_json(resolve_tokenizer_path(COUNTING_TOKENIZER))
    n_bytes = F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes")
    docs = read_corpus(spark, data_dir).select("doc_id", n_bytes, "text")
    counts = count_tokens(docs, vocabulary)
    return counts.drop("text").withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mixture samples from each document."""
    return plan_default_mixture(read_corpus(spark, data_dir)).manifest()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every web page."""
    pages = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the labels of a 75% split."""
    docs = read_corpus(spark, data_dir)
    held_out = doc_id_hash_bucket(4).eqNullSafe(2)
    identifier = LanguageIdentifier.fit(
        docs.where(~held_out), load_multilingual_vocabulary().tokens
    )
    predictions = identifier.predict(docs.select("doc_id", "text"))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", as_hex("fingerprint"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 for each benchmark item, to trace contamination."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    queries = items.select(F.col("item_id").alias("query_id"), "text")
    hits = search_documents(read_corpus(spark, data_dir), queries, k=10)
    return hits.withColumnRenamed("query_id", "item_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those in a known format.

    A span covers the full match, so an assignment's span starts at its keyword.
    """

    def to_match_span(secret: Column) -> Column:
        order = F.array_position(F.lit(list(SECRET_RULES)), secret["kind"]).alias(
            "order"
        )
        kind, end = (secret[name].alias(name) for name in ("kind", "end"))
        return F.struct(secret["match_start"].alias("start"), order, kind, end)

    def format_spans(secrets: Column) -> Column:
        spans = F.sort_array(F.transform(secrets, to_match_span))
        entries = F.transform(
            spans, lambda span: _concat_fields(":", span, ("kind", "start", "end"))
        )
        return F.array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda secret: secret["kind"] == kind)).cast(
            "long"
        )

    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    known_format_secrets = F.filter(
        "secrets", lambda secret: secret["kind"] != RANDOM_KIND
    )
    return find_secrets(
        docs, RandomnessModel.fit(generate_labelled_samples(docs))
    ).select(
        "doc_id",
        *(
            count_secrets(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        F.sha2(format_spans(known_format_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _concat_fields(separator: str, record: Column, fields: tuple[str, ...]) -> Column:
    return F.concat_ws(separator, *(record[name].cast("string") for name in fields))
