"""Per-document token counts that match the tokenizers library, without storing token ids."""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.pre_tokens import PreTokenCache, make_splitter
from candlemill.llm.text import sanitise_utf8
from candlemill.llm.vocabularies import Vocabulary


def find_single_token_strings(vocabulary: Vocabulary) -> frozenset[str]:
    """Return the vocabulary strings that encode as one token, verified by applying the BPE merges.

    Vocabulary membership is not enough: an earlier merge can span the boundary between a token's
    two halves.
    """
    merge = vocabulary.merger()
    return frozenset(
        text for text, _ in vocabulary.strings() if len(merge(text.encode())) == 1
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the full ``text``, without a shuffle.

    Pre-tokens in :func:`find_single_token_strings`, computed once on the driver, count as one
    token. Only the rest go through BPE merging, each once per task. A special token in the text
    counts as one, and none are added. Null or empty text has 0 tokens. All rows and columns are
    preserved, except that an existing ``n_tokens`` is overwritten.
    """
    single_tokens = find_single_token_strings(vocabulary)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_text_tokens = _make_token_counter(vocabulary, single_tokens)
        for texts in batches:
            yield pa.array(
                [count_text_tokens(text.as_py()) for text in texts], pa.int64()
            )

    # Mark the UDF nondeterministic so the optimizer won't re-evaluate it for every reference.
    return docs.withColumn(
        "n_tokens", count.asNondeterministic()(sanitise_utf8("text"))
    )


def _make_token_counter(
    vocabulary: Vocabulary, single_tokens: frozenset[str]
) -> Callable[[str], int]:
    split = make_splitter(vocabulary.pattern)
    merge = vocabulary.merger()
    cache = PreTokenCache(
        lambda pre_token: len(merge(pre_token.encode())),
        dict.fromkeys(single_tokens, 1),
    )
    longest_first = sorted(vocabulary.special_strings, key=len, reverse=True)
    special_pattern = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def count_text_tokens(text: str) -> int:
        segments = special_pattern.split(text)
        n_ordinary = sum(
            sum(map(cache.__getitem__, split(segment))) for segment in segments
        )
        return n_ordinary + len(segments) - 1

    return count_text_tokens
