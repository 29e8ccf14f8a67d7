"""Ranked lexical search: exact top-k document retrieval with BM25.

The index is partitioned by document, which spreads frequent terms across all tasks and avoids
shuffling texts or postings. Queries are processed in blocks. For each block, a single scan computes
per-document term frequencies and Spark aggregates the corpus statistics. Each task then indexes its
documents one shard at a time, maintains a running top-k per query, and emits only those hits.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.llm.batches import (
    releasing_memory,
    slice_by_size,
    split_words,
    slice_texts_by_bytes,
)
from candlemill.llm.blocked_index import BlockedIndex, Ranking
from candlemill.llm.staging import write_and_reload
from candlemill.llm.text import sanitise_utf8, lower_ascii
from candlemill.sources.folders import new_workspace, read_if_present, scratch_folder

# A term is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Maximum total terms per query block. A single query may exceed this limit.
BLOCK_TERMS = 32_768
# Shard size budget in cells (documents x block terms). Each posting also costs _CELLS_PER_POSTING
# cells to account for its summary.
SHARD_CELLS = 2**25
_CELLS_PER_POSTING = 48
_BATCH_BYTES = 2_000_000
_TASKS_PER_MERGE = 1_024

_TERM_TRANSLATION_TABLE = bytes(
    b if re.match(TERM_PATTERN, chr(b)) else ord(" ") for b in range(256)
).lower()
_TERM_COUNTS_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(["query", "query_id", "doc_id", "score"], pa.int64())
)


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, which keeps sums and ties deterministic across machines."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 must not be negative, and b must lie between 0 and 1: {self}"
            )

    def weight(self, doc_freq: int, n_docs: int) -> int:
        """Return a term's inverse document frequency (IDF), scaled by 1,000."""
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, lengths: Sequence[int], n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length normalisation factor, scaled by 1,000.

        This is the term frequency at which a term reaches half of its maximum impact.
        """
        b = self.b_percent
        return self.k1_tenths * np.array(
            [100 - b + b * n * n_docs // n_terms for n in lengths]
        )

    def impacts(self, counts: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return each term frequency's score per unit of IDF weight, scaled by 1,000,000."""
        return 1_000_000_000 * counts // (1000 * counts + length_norms)


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, scorer: Bm25 = Bm25()
) -> DataFrame:
    """Return the top hits per ``query_id`` and ``text``: 1-based ``rank``, ``doc_id``, ``score``.

    Full texts are tokenised with ASCII lowercasing, and query terms are deduplicated. Each query
    returns up to ``k`` documents with the highest positive scores, with ties broken by ascending
    ``doc_id``. Corpus statistics cover all documents with at least one term.

    Null texts and texts without terms match nothing, and empty inputs produce no rows. ``docs`` is
    not deduplicated, so duplicate rows can each be returned, and a null ``doc_id`` sorts last in
    ties. Duplicate queries are run once. Different texts with the same id, including a null id, are
    ranked separately. Other columns are ignored.
    """
    spark = docs.sparkSession
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    results_dir = new_workspace(spark, "search-results")
    for block in _iter_query_blocks(queries):
        vocabulary = sorted({term for query in block for term in query.terms})
        with scratch_folder(spark, "postings") as scratch:
            counts = write_and_reload(
                _term_counts(docs, pa.array(vocabulary)), f"{scratch}/counts"
            )
            hits = _get_top_k_per_task(counts, vocabulary, block, k, scorer)
            _merge_top_k(hits, k).write.parquet(results_dir, "append")
    return read_if_present(
        spark, results_dir, "query_id long, rank int, doc_id long, score long"
    )


def _iter_query_blocks(queries: DataFrame) -> Iterator[list[Row]]:
    terms = F.array_distinct(
        F.regexp_extract_all(lower_ascii(sanitise_utf8("text")), F.lit(TERM_PATTERN), 0)
    )
    unique_queries = queries.select(F.col("query_id").cast("long"), "text").distinct()
    block, n_terms = [], 0
    for query in unique_queries.select(
        "query_id", terms.alias("terms")
    ).toLocalIterator():
        if block and n_terms + len(query.terms) > BLOCK_TERMS:
            yield block
            block, n_terms = [], 0
        if query.terms:
            block.append(query)
            n_terms += len(query.terms)
    if block:
        yield block


def _term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's length (``n_terms``), in-vocabulary ``terms`` and their ``counts``."""

    def count_terms(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        normalised = pa.array(
            [text.as_py().translate(_TERM_TRANSLATION_TABLE) for text in texts],
            pa.binary(),
        )
        words, doc_indices = split_words(normalised.view(pa.string()))
        term_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
        cells = (doc_indices * len(vocabulary) + term_ids)[term_ids >= 0]
        cells, counts = np.unique(cells, return_counts=True)
        offsets = cells.searchsorted(
            np.arange(len(doc_ids) + 1) * len(vocabulary)
        ).astype(np.int32)
        flat_arrays = (
            values.astype(np.int32) for values in (cells % len(vocabulary), counts)
        )
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
        )
        columns = [
            doc_ids,
            np.bincount(doc_indices, minlength=len(doc_ids)),
            *list_arrays,
        ]
        return pa.record_batch(columns, ["doc_id", "n_terms", "terms", "counts"])

    @releasing_memory
    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                count_terms(*batch[chunk].columns)
                for chunk in slice_texts_by_bytes(batch[1], _BATCH_BYTES)
            )

    text_bytes = sanitise_utf8("text").cast("binary").alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes)
    return texts.mapInArrow(count_partition_terms, _TERM_COUNTS_SCHEMA).where(
        "n_terms > 0"
    )


def _get_top_k_per_task(
    counts: DataFrame,
    vocabulary: Sequence[str],
    block: Sequence[Row],
    k: int,
    scorer: Bm25,
) -> DataFrame:
    """Return each task's top ``k`` documents per ``query`` (the query's index in the block)."""
    n_docs, n_terms = counts.agg(F.count("*"), F.sum("n_terms")).first()
    doc_freq_by_term = dict(
        counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    )
    doc_freqs = [doc_freq_by_term.get(term, 0) for term in range(len(vocabulary))]
    term_ranks = np.argsort(np.argsort(doc_freqs, kind="stable"))
    weights = np.array([scorer.weight(n, n_docs) for n in sorted(doc_freqs)])
    rank_by_term = dict(zip(vocabulary, term_ranks))
    shard_cells = SHARD_CELLS
    encoded_queries = [
        (query.query_id, np.sort([rank_by_term[term] for term in query.terms]))
        for query in block
    ]

    def search_shard(shard: pa.RecordBatch, rankings: Sequence[Ranking]) -> None:
        doc_indices = pc.list_parent_indices(shard["terms"]).to_numpy()
        terms, term_freqs = (
            shard[name].flatten().to_numpy() for name in ("terms", "counts")
        )
        length_norms = scorer.damping(shard["n_terms"].to_pylist(), n_docs, n_terms)
        postings = (
            doc_indices,
            term_ranks[terms],
            scorer.impacts(term_freqs.astype(np.int64), length_norms[doc_indices]),
        )
        index = BlockedIndex(
            np.array(shard["doc_id"].to_pylist(), object), postings, len(term_ranks)
        )
        for ranking in rankings:
            index.search(ranking)

    @releasing_memory
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(terms, weights[terms], k) for _, terms in encoded_queries]
        for batch in batches:
            n_postings = (
                pc.list_value_length(batch["terms"]).to_numpy().astype(np.int64)
            )
            for shard in slice_by_size(
                len(term_ranks) + _CELLS_PER_POSTING * n_postings, shard_cells
            ):
                search_shard(batch[shard], rankings)
        hits = [
            {
                "query": query_idx,
                "query_id": encoded_queries[query_idx][0],
                "doc_id": doc_id,
                "score": score,
            }
            for query_idx, ranking in enumerate(rankings)
            for score, doc_id in ranking.best
        ]
        yield pa.RecordBatch.from_pylist(hits, _HITS_SCHEMA)

    return counts.where(F.size("terms") > 0).mapInArrow(
        search_partition, from_arrow_schema(_HITS_SCHEMA)
    )


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Merge per-task hits in two stages to keep window partitions small as the corpus grows."""
    ranked = hits.withColumn("lane", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE))
    for partition_cols in (["query", "lane"], ["query"]):
        window = Window.partitionBy(partition_cols).orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        ranked = ranked.withColumn("rank", F.row_number().over(window)).where(
            f"rank <= {k}"
        )
    return ranked.select("query_id", "rank", "doc_id", "score")
