"""Fit a trigram language model on a full corpus and score documents with it.

The model is unpruned, so it grows with the corpus and is never loaded on a single machine. It is
stored as a folder of Elias-Fano tries, one per n-gram shard. The n-grams in each block of documents
are routed to their shards in packets. Each shard's task memory-maps its trie and returns one
partial sum per document.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import routing
from candlemill.llm.batches import releasing_memory, iter_rows, slice_by_size, unpack
from candlemill.llm.elias_fano import Trie
from candlemill.llm.routing import (
    PACKET_SCHEMA,
    Route,
    sort_records,
    iter_packet_groups,
    sum_by_key,
)
from candlemill.llm.staging import materialise, write_and_reload
from candlemill.llm.trigrams import STEPS_PER_DECADE, Trigrams
from candlemill.llm.word_ids import (
    BLOCK_BYTES,
    END_TOKEN,
    Frequencies,
    build_id_blocks,
    learn_vocabulary,
    get_block_partition,
    build_word_blocks,
)
from candlemill.operators.lookups import Lookup
from candlemill.session import setting
from candlemill.sources.folders import (
    LARGE_ROW_PARQUET_OPTIONS,
    qualify_path,
    read_marker,
    scratch_folder,
    write_note,
)

SHARD_TOKENS = 2**20
_TOKENS_AT_ONCE = 700_000

_TRIE_MANIFEST_SCHEMA = "shard long, file string, n_trigrams long, n_bytes long"
_PARTIAL_SCORES_SCHEMA = (
    "block long, place long, doc_id long, learned boolean, n_tokens long, n_known long,"
    " base_score double, steps long"
)


@dataclass(frozen=True)
class TrigramModel:
    """A fitted model stored in ``folder`` as ``vocabulary``, ``tries`` and a ``shards`` manifest.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended.
    See :mod:`candlemill.llm.trigrams` for the probabilities.
    """

    folder: str
    vocabulary: DataFrame
    trigrams: Trigrams

    @classmethod
    def fit(
        cls, docs: DataFrame, folder: str, shard_tokens: int = SHARD_TOKENS
    ) -> "TrigramModel":
        """Fit on all ``docs`` and save the model to a new ``folder`` accessible to all executors."""
        with scratch_folder(docs.sparkSession, "word-ids") as scratch:
            return _fit(docs, F.lit(True), folder, shard_tokens, scratch)[0]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TrigramModel":
        """Load a fitted model from ``folder``."""
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        settings = json.loads(read_marker(spark, f"{folder}/settings.json"))
        trigrams = Trigrams(Frequencies.of(vocabulary), **settings)
        return cls(qualify_path(spark, folder), vocabulary, trigrams)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the full ``text``; ``base_score`` is the same using
        only unigrams. A null text is treated as empty, so it has only an end token. Duplicate rows
        and null ids are scored normally, and other columns are ignored.
        """
        with scratch_folder(docs.sparkSession, "word-ids") as scratch:
            word_blocks = _write_word_blocks(docs, F.lit(False), f"{scratch}/words")
            return _score(self, _write_id_blocks(self, word_blocks, scratch)).drop(
                "learned"
            )


def fit_and_score(
    docs: DataFrame, train_filter: Column, folder: str, shard_tokens: int = SHARD_TOKENS
) -> tuple[TrigramModel, DataFrame]:
    """Fit on the rows matching ``train_filter`` and score all rows, reading the texts only once.

    The scores match :meth:`TrigramModel.score`, plus a ``learned`` flag for training rows. Rows are
    not deduplicated. If the training set is empty, every token is unknown and every score is 0.
    """
    with scratch_folder(docs.sparkSession, "word-ids") as scratch:
        model, blocks = _fit(docs, train_filter, folder, shard_tokens, scratch)
        return model, _score(model, blocks)


def _fit(
    docs: DataFrame, train_filter: Column, folder: str, shard_tokens: int, scratch: str
) -> tuple[TrigramModel, DataFrame]:
    """Fit the model and return it with all ``docs`` as token id blocks staged in ``scratch``."""
    spark = docs.sparkSession
    with scratch_folder(spark, "words") as words_folder:
        word_blocks = _write_word_blocks(docs, train_filter, f"{words_folder}/blocks")
        vocabulary = write_and_reload(
            learn_vocabulary(word_blocks, words_folder), f"{folder}/vocabulary"
        )
        end_id = (
            vocabulary.where(F.col("word") == END_TOKEN).agg(F.max("id")).first()[0]
            or 0
        )
        settings = {"end": end_id, "shard_tokens": shard_tokens}
        write_note(spark, f"{folder}/settings.json", json.dumps(settings))
        model = TrigramModel.load(spark, folder)
        blocks = _write_id_blocks(model, word_blocks, scratch)
    write_and_reload(
        _build_tries(blocks, model.trigrams, model.folder), f"{folder}/shards"
    )
    return model, blocks


def _write_word_blocks(docs: DataFrame, train_filter: Column, path: str) -> DataFrame:
    """Write the word blocks, limiting each Arrow batch to one block of text."""
    with setting(
        docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", BLOCK_BYTES
    ):
        return write_and_reload(
            build_word_blocks(docs, train_filter), path, **LARGE_ROW_PARQUET_OPTIONS
        )


def _iter_token_chunks(block: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a block's tokens and their document indices in chunks of whole documents."""
    (tokens,), lengths = unpack(block["tokens"]), np.array(block["lengths"])
    starts = np.append(0, np.cumsum(lengths))
    for span in slice_by_size(lengths, _TOKENS_AT_ONCE):
        doc_indices = np.repeat(np.arange(span.start, span.stop), lengths[span])
        yield tokens[starts[span.start] : starts[span.stop]], doc_indices


def _write_id_blocks(
    model: TrigramModel, word_blocks: DataFrame, scratch: str
) -> DataFrame:
    blocks = build_id_blocks(
        word_blocks, model.vocabulary, model.trigrams.frequencies.unknown
    )
    return write_and_reload(blocks, f"{scratch}/ids", **LARGE_ROW_PARQUET_OPTIONS)


def _build_tries(blocks: DataFrame, trigrams: Trigrams, folder: str) -> DataFrame:
    """Write one trie per shard and return a manifest of the files.

    Each task attempt writes to a unique file name, and only files in the manifest that Spark
    commits are read, so failed or retried tasks cannot corrupt the model.
    """
    route = trigrams.route

    @releasing_memory
    def emit_trigram_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            for tokens, doc_indices in _iter_token_chunks(block):
                train_tokens = tokens[np.array(block["learned"])[doc_indices]]
                if len(train_tokens):
                    yield route.send(
                        sum_by_key(
                            np.vstack(
                                [trigrams.of(train_tokens), np.ones_like(train_tokens)]
                            )
                        )
                    )

    @releasing_memory
    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, chunks in iter_packet_groups(batches):
            trigram_counts = routing.total(chunks)
            trie = trigrams.encode_shard(trigram_counts[:3], trigram_counts[3])
            name = f"{shard}-{uuid.uuid4().hex}.trie"
            _write_trie(folder, name, trie)
            entry = [shard], [name], [trigram_counts.shape[1]], [len(trie)]
            yield pa.record_batch(
                list(entry), ["shard", "file", "n_trigrams", "n_bytes"]
            )

    packets = route.forward(
        blocks.drop("doc_ids").mapInArrow(emit_trigram_counts, PACKET_SCHEMA)
    )
    return routing.repartition_by_address(packets).mapInArrow(
        write_shards, _TRIE_MANIFEST_SCHEMA
    )


def _score(model: TrigramModel, blocks: DataFrame) -> DataFrame:
    """Score each document in ``blocks``.

    Unknown tokens and the tokens right after them are scored locally; the rest need a shard lookup.
    """
    trigrams = model.trigrams
    frequencies = model.trigrams.frequencies

    @releasing_memory
    def score_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            counts = frequencies.count(unpack(block["tokens"])[0])
            lengths = np.array(block["lengths"])
            prev_counts = np.roll(counts, 1)
            starts = np.cumsum(lengths) - lengths
            steps = np.zeros_like(counts)
            is_local = (prev_counts == 0) | (counts == 0)
            steps[is_local] = trigrams.unseen_steps(
                prev_counts[is_local], counts[is_local]
            )
            columns = {
                "block": np.full(len(lengths), block["block"]),
                "place": np.arange(len(lengths)),
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "learned": block["learned"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(
                    np.log10(trigrams.unigram(counts)), starts
                ),
                "steps": np.add.reduceat(steps, starts),
            }
            yield pa.record_batch(columns)

    local_scores = blocks.mapInArrow(score_locally, _PARTIAL_SCORES_SCHEMA)
    joined = local_scores.join(
        _score_by_shard(model, blocks), ["block", "place"], "left"
    )
    score = (F.col("steps") + F.coalesce("shard_steps", F.lit(0))) / STEPS_PER_DECADE
    columns = (
        "doc_id",
        "learned",
        "n_tokens",
        "n_known",
        "base_score",
        score.alias("score"),
    )
    return materialise(joined.select(*columns), "scores")


def _score_by_shard(model: TrigramModel, blocks: DataFrame) -> DataFrame:
    """Sum trie lookup scores into ``shard_steps`` per document, keyed by ``block`` and ``place``."""
    trigrams = model.trigrams
    folder = model.folder
    request_route = model.trigrams.route
    last_block = blocks.agg(F.max("block")).first()[0] or 0
    response_route = Route.to(
        get_block_partition(last_block) + 1,
        lambda records: get_block_partition(records[0]),
    )

    @releasing_memory
    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            for tokens, doc_indices in _iter_token_chunks(block):
                queries = np.vstack([trigrams.of(tokens), doc_indices])
                is_known = queries[:2].max(axis=0) < trigrams.frequencies.unknown
                queries = sort_records(queries.compress(is_known, axis=1), 2)
                yield request_route.send(np.insert(queries, 3, block["block"], axis=0))

    @releasing_memory
    def look_up_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, chunks in iter_packet_groups(batches, "file"):
            trie = Trie(_load_trie_buffer(folder, file)) if file else None
            for queries in (sort_records(chunk, 2) for chunk in chunks):
                scores = trigrams.look_up(trie, queries[:3])
                yield response_route.send(sum_by_key(np.vstack([queries[3:], scores])))

    @releasing_memory
    def sum_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in iter_packet_groups(batches):
            yield pa.record_batch(
                list(routing.total(chunks)), ["block", "place", "shard_steps"]
            )

    manifest = blocks.sparkSession.read.parquet(f"{folder}/shards")
    file_lookup = Lookup.stored(manifest.selectExpr("shard as address", "file"))
    requests = request_route.forward(
        blocks.select("block", "lengths", "tokens").mapInArrow(
            emit_requests, PACKET_SCHEMA
        )
    )
    shard_requests = routing.repartition_by_salted_address(
        file_lookup.join(requests, ["address"], "left")
    )
    responses = routing.repartition_by_address(
        response_route.forward(shard_requests.mapInArrow(look_up_scores, PACKET_SCHEMA))
    )
    return responses.mapInArrow(
        sum_responses, "block long, place long, shard_steps long"
    )


def _resolve_tries_folder(folder: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(folder).scheme
    if scheme == "file":
        return (
            fs.LocalFileSystem(use_mmap=True),
            f"{folder.removeprefix('file:')}/tries",
        )
    return fs.FileSystem.from_uri(f"{folder.replace('s3a://', 's3://', 1)}/tries")


def _write_trie(folder: str, name: str, trie: bytes) -> None:
    filesystem, path = _resolve_tries_folder(folder)
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{name}") as stream:
        stream.write(trie)


def _load_trie_buffer(folder: str, name: str) -> pa.Buffer:
    """Memory-map a local trie file, or read a remote one (a few megabytes) in full."""
    filesystem, path = _resolve_tries_folder(folder)
    with filesystem.open_input_file(f"{path}/{name}") as file:
        return file.read_buffer()
