"""Byte-level BPE encoding and decoding of whole documents, with tiktoken-compatible token ids.

Both are narrow transformations: there is no shuffle, and a failed task is simply retried. Each task
merges a distinct pre-token only once, using the rank queue in :mod:`candlemill.llm.merging`.
"""

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import slice_by_size, slice_texts_by_bytes
from candlemill.llm.pre_tokens import PreTokenCache, make_splitter
from candlemill.llm.text import sanitise_utf8
from candlemill.llm.vocabularies import Vocabulary

_ENCODE_BATCH_BYTES = 2 * 2**20
_DECODE_BATCH_TOKENS = 2**20


def encode_documents(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text`` without special tokens.

    Each match of the vocabulary's pattern is encoded separately: by direct lookup if it is a token,
    otherwise by merging its bytes. Null or empty text produces an empty list. All rows and columns
    are preserved, except that an existing ``token_ids`` column is replaced.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, vocabulary)

    # Mark the UDF nondeterministic so the optimizer won't inline it wherever the ids are used.
    return docs_df.withColumn(
        "token_ids", encode.asNondeterministic()(sanitise_utf8("text"))
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the list is null or contains a null or out-of-vocabulary id. All rows and
    columns are preserved, except that an existing ``decoded`` column is replaced.
    """
    token_bytes = vocabulary.tokens

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(token_bytes, pa.binary())
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            yield from (
                _decode_token_ids(batch[span], tokens)
                for span in slice_by_size(lengths + 1, _DECODE_BATCH_TOKENS)
            )

    return encoded_df.withColumn("decoded", decode("token_ids"))


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Fuse :func:`encode_documents` and :func:`decode_documents` in one Python worker per task."""

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(vocabulary.tokens, pa.binary())
        for ids in _encode_batches(batches, vocabulary):
            yield pa.StructArray.from_arrays(
                [ids, _decode_token_ids(ids, tokens)], ["token_ids", "decoded"]
            )

    result_col = encode_and_decode.asNondeterministic()(sanitise_utf8("text")).alias(
        "trip"
    )
    nested_df = docs_df.drop("token_ids", "decoded").select(
        F.struct("*").alias("row"), result_col
    )
    return nested_df.select("row.*", "trip.*")


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    split = make_splitter(vocabulary.pattern)
    merge = vocabulary.merger()
    known_tokens = {
        token: array("i", [token_id]).tobytes()
        for token, token_id in vocabulary.strings()
    }
    cache = PreTokenCache(
        lambda pre_token: array("i", merge(pre_token.encode())).tobytes(), known_tokens
    )
    for batch in batches:
        for span in slice_texts_by_bytes(batch, _ENCODE_BATCH_BYTES):
            texts = batch[span].to_pylist()
            encoded = [b"".join(map(cache.__getitem__, split(text))) for text in texts]
            offsets = np.cumsum([0, *map(len, encoded)]) // 4
            yield pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(encoded), np.int32)
            )


def _decode_token_ids(id_lists: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    offsets = np.append(0, np.cumsum(pc.list_value_length(id_lists).fill_null(0)))
    token_lists = pa.ListArray.from_arrays(
        offsets, token_bytes, mask=id_lists.is_null()
    )
    return pc.binary_join(token_lists, pa.scalar(b""))
