"""Encode a corpus as blocks of word ids, using a vocabulary of any size.

Texts are batched into blocks of a few megabytes, and only a block's distinct words are joined to
the vocabulary, so a frequent word adds at most one row per block to any shuffle. Ids are assigned
by descending frequency, so they compress well and a small table can look up any id's count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.llm.batches import (
    make_single_row_batch,
    pack,
    releasing_memory,
    slice_texts_by_bytes,
    unpack,
)
from candlemill.llm.skew import choose_range_size, with_exclusive_prefix_sum
from candlemill.llm.staging import write_and_reload
from candlemill.llm.text import null_to_empty
from candlemill.operators.lookups import Lookup

# Follows a text's last word and is the context of its first. No word is empty, so it can't collide.
END_TOKEN = ""
BLOCK_BYTES = 12 * 2**20
_BLOCK_BITS = 24

ID_BLOCK_SCHEMA = pa.schema(
    [
        ("block", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("learned", pa.list_(pa.bool_())),
        ("lengths", pa.list_(pa.int32())),
        ("tokens", pa.binary()),
    ]
)
_WORD_BLOCK_SCHEMA = pa.schema(
    [
        *ID_BLOCK_SCHEMA,
        ("words", pa.list_(pa.string())),
        ("counts", pa.list_(pa.int32())),
    ]
)


@dataclass(frozen=True)
class Frequencies:
    """Run-length encoded counts: ``n_words[i]`` consecutive ids each occur ``counts[i]`` times.

    N tokens have fewer than sqrt(2N) distinct counts: five million for a 100 TB corpus.
    """

    counts: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, word_counts: DataFrame) -> "Frequencies":
        """Build the runs from per-word counts (``times``), with a final run for unknown words."""
        runs = (
            word_counts.groupBy("times")
            .count()
            .toArrow()
            .sort_by([("times", "descending")])
        )
        return cls(
            np.append(runs["times"].to_numpy(), 0),
            np.append(runs["count"].to_numpy(), 1),
        )

    @cached_property
    def first_ids(self) -> np.ndarray:
        return np.cumsum(self.n_words) - self.n_words

    @cached_property
    def _tokens_before(self) -> np.ndarray:
        return np.cumsum(self.counts * self.n_words) - self.counts * self.n_words

    @property
    def unknown(self) -> int:
        """The id of all out-of-vocabulary words, which equals the number of known words."""
        return int(self.first_ids[-1])

    @property
    def n_tokens(self) -> int:
        return int(self._tokens_before[-1])

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return the number of occurrences of each id."""
        return self.counts[self._runs(ids)]

    def extent(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's start offset and count, as if all tokens were sorted by id."""
        runs = self._runs(ids)
        counts = self.counts[runs]
        return self._tokens_before[runs] + (ids - self.first_ids[runs]) * counts, counts

    def _runs(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_ids, ids, side="right") - 1


def build_word_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Build dictionary-encoded document blocks, whose ``tokens`` index the block's own ``words``.

    ``counts`` cover only documents where ``is_training`` is true. Block ids depend on the
    partitioning, so materialise the result before reusing it.
    """

    @releasing_memory
    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << _BLOCK_BITS)
        for batch in batches:
            for span in slice_texts_by_bytes(batch["text"], block_bytes):
                yield _build_word_block(next(block_ids), batch[span])

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        null_to_empty("text").alias("text"),
        F.coalesce(is_training, F.lit(False)).alias("learned"),
    )
    return texts.mapInArrow(build_blocks, from_arrow_schema(_WORD_BLOCK_SCHEMA))


def get_block_partition(block_id: int | np.ndarray) -> int | np.ndarray:
    """Return the id of the input partition that a block was built from."""
    return block_id >> _BLOCK_BITS


def learn_vocabulary(blocks: DataFrame, staging_dir: str) -> DataFrame:
    """Return ``word``, ``times`` and ``id`` for every word with a nonzero count in ``blocks``."""
    spark = blocks.sparkSession
    entries = blocks.select(F.inline(F.arrays_zip("words", "counts"))).where(
        "counts > 0"
    )
    totals = entries.groupBy(F.col("words").alias("word")).agg(
        F.sum("counts").alias("times")
    )
    word_counts = write_and_reload(totals, f"{staging_dir}/word-counts")
    runs = Frequencies.of(word_counts)
    n_salts = 1 + runs.n_words // choose_range_size(spark, runs.unknown)
    run_table = pa.table(
        {"times": runs.counts, "first_id": runs.first_ids, "n_lanes": n_salts}
    )
    with_runs = Lookup(spark.createDataFrame(run_table), len(run_table)).join(
        word_counts, ["times"]
    )
    salt = F.pmod(F.xxhash64("word"), "n_lanes")
    ranked = with_exclusive_prefix_sum(with_runs, ["times"], salt, ["word"], F.lit(1))
    return ranked.select(
        "word", "times", (F.col("first_id") + F.col("before")).alias("id")
    )


def build_id_blocks(
    blocks: DataFrame, vocabulary: DataFrame, unknown_id: int
) -> DataFrame:
    """Replace the block-local indices in ``tokens`` with global vocabulary ids."""

    def remap_tokens(block: pa.Table, entries: pa.Table) -> pa.Table:
        (tokens,) = unpack(block["tokens"][0].as_py())
        ids = np.full(tokens.max() + 1, unknown_id)
        ids[entries["place"].to_numpy()] = entries["id"].to_numpy()
        return block.drop_columns("tokens").append_column(
            "tokens", pa.array([pack(ids[tokens])])
        )

    exploded_words = F.posexplode("words").alias("place", "word")
    block_words = blocks.select(F.col("block").alias("asker"), exploded_words)
    word_ids = block_words.join(vocabulary, "word").select("asker", "place", "id")
    cogrouped = (
        blocks.select(*ID_BLOCK_SCHEMA.names)
        .groupBy("block")
        .cogroup(word_ids.groupBy("asker"))
    )
    return cogrouped.applyInArrow(remap_tokens, from_arrow_schema(ID_BLOCK_SCHEMA))


def _tokenize(texts: pa.Array) -> pa.ListArray:
    # Splitting yields an empty string (the end token) after a trailing space and for an empty text.
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    texts = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(texts, END_TOKEN, " ")
    )
    return pc.ascii_split_whitespace(texts)


def _build_word_block(block_id: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    tokens = _tokenize(docs["text"])
    lengths = pc.list_value_length(tokens)
    encoded = tokens.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_training = np.repeat(docs["learned"].to_numpy(zero_copy_only=False), lengths)
    block = {
        "block": block_id,
        "doc_ids": docs["doc_id"],
        "learned": docs["learned"],
        "lengths": lengths,
        "tokens": pack(indices),
        "words": encoded.dictionary,
        "counts": pa.array(
            np.bincount(indices[is_training], minlength=len(encoded.dictionary))
        ),
    }
    return make_single_row_batch(block, _WORD_BLOCK_SCHEMA)
