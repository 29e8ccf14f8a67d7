"""Column expressions for document text. Null text is treated as an empty string throughout."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{_WHITESPACE_CHARS}]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, which is evaluated once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitise_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return F.make_valid_utf8(null_to_empty(text))


def words(text: Column | str) -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the :func:`words` in the text."""
    return F.size(words(text)).cast("long")


def first_words(text: Column | str, n: Column) -> Column:
    """Truncate the text after its ``n``-th word, preserving the original whitespace."""
    # Java runs possessive quantifiers in a loop; greedy ones recurse and overflow on long texts.
    pattern = F.format_string(f"^(?:[{_WHITESPACE_CHARS}]*+{WORD_PATTERN}+){{%d}}+", n)
    return F.regexp_substr(text, pattern)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def shingles(
    docs: DataFrame, keys: Sequence[str], text: Column, width: int
) -> DataFrame:
    """Return ``keys`` and a space-joined ``_shingle`` for each ``width``-word n-gram of ``text``.

    A shorter text yields one shingle of all its words, and a text with no words one null shingle.
    """
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    n_words, start = F.size("_words"), F.col("_start")
    starts = F.when(
        n_words > 0, F.sequence(F.lit(1), F.greatest(n_words - width + 1, F.lit(1)))
    )
    tokenized = docs.select(*keys, words(text).alias("_words"))
    exploded = tokenized.withColumn("_start", F.explode_outer(starts))
    shingle = F.concat_ws(
        " ", *(F.try_element_at("_words", start + i) for i in range(width))
    )
    return exploded.select(*keys, F.when(start.isNotNull(), shingle).alias("_shingle"))


def doc_id_hash_bucket(n_buckets: int) -> Column:
    """Return CRC-32 of the decimal ``doc_id`` mod ``n_buckets``, a split any tool can reproduce."""
    return F.crc32(F.col("doc_id").cast("string")) % n_buckets
