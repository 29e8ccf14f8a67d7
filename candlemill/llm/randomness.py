"""Classify strings as random or ordinary identifiers using two character-level Markov chains.

Training and scoring use only built-in DataFrame functions. A fitted model stores one value per
character bigram, regardless of the number of samples.
"""

import json
import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.text import lower_ascii, bind_once

ALPHABET = string.ascii_letters + string.digits + "+/_.=-"
SAMPLE_DOCS = 300
# Symbol 0 represents both the start of a string and any character outside the alphabet.
_N_SYMBOLS = len(ALPHABET) + 1
# Uniform smoothing weight for each chain, so that no single rare bigram dominates the score.
_UNIFORM_SHARE = 0.05

# Words commonly used in source code identifiers.
_BUILTIN_WORDS = """
abstract access account adapter add address api application array async auth backup base batch body
buffer build button byte cache callback channel check child class click client close code column
command config connection content context control copy count create current custom data date debug
default delete description device directory display document download element email enable end
engine entry error event exception execute export factory fetch field file filter find first flag
font format frame function get global graph group handler hash header height helper host http id
image index info input instance interface item job json key label last layout length level library
limit line link list load local lock log main manager map max memory message method min mock model
module name network new next node number object offset open option order output package page
parameter parse path policy pool port price process product project property provider proxy public
query queue range read record remove request resource response result retry row run schema search
security select server service session set shared size socket source sql start state status stream
string style sync system table task test text thread time timeout type update url user utils valid
value version view width window worker write xml zone
""".split()
_N_BUILTIN_SAMPLES = 4_000
_PLAIN_WORD_PATTERN = r"(?<!\S)[a-z]{2,}+(?=[.,;:!?]?(?!\S))"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each character bigram."""

    log_ratios: Sequence[float]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit both chains on all ``sample`` strings and their ``is_random`` labels.

        Rows with a null in either column are ignored, and duplicates are counted each time. If a
        character never occurs in a class, that chain treats all its successors as equally likely.
        """
        bigrams = samples.select(
            "is_random", F.explode(_encode_char_bigrams(F.col("sample"))).alias("step")
        )
        counts, totals = Counter(), Counter()
        for is_random, bigram, n in (
            bigrams.groupBy("is_random", "step").count().collect()
        ):
            counts[is_random, bigram] = n
            totals[is_random, bigram // _N_SYMBOLS] += n

        def transition_prob(is_random: bool, bigram: int) -> float:
            total = totals[is_random, bigram // _N_SYMBOLS]
            estimate = (counts[is_random, bigram] + 1 / _N_SYMBOLS) / (total + 1)
            return (1 - _UNIFORM_SHARE) * estimate + _UNIFORM_SHARE / _N_SYMBOLS

        return cls(
            [
                math.log(transition_prob(True, n) / transition_prob(False, n))
                for n in range(_N_SYMBOLS**2)
            ]
        )

    def log_odds(self, text: Column) -> Column:
        """Return the string's log-likelihood ratio in nats. Positive values suggest it is random."""
        lookup = F.from_json(F.lit(json.dumps(list(self.log_ratios))), "array<double>")
        return F.aggregate(
            _encode_char_bigrams(text),
            F.lit(0.0),
            lambda acc, bigram: acc + lookup[bigram],
        )


def generate_labelled_samples(
    docs: DataFrame, sample_docs: int | None = SAMPLE_DOCS
) -> DataFrame:
    """Generate synthetic training samples in the corpus languages, for use without manual labels.

    About ``sample_docs`` documents are sampled by hash (all of them if None). Each distinct plain
    word yields one ordinary sample (the word itself, a number, a placeholder, or an identifier in a
    common naming style) and one random sample (its digest in a common encoding). Built-in words are
    used the same way, so a model can be fitted even on an empty corpus.
    """
    texts = docs.select("text")
    if sample_docs is not None:
        texts = texts.where(
            F.pmod(F.xxhash64("text"), F.lit(max(docs.count(), 1))) < sample_docs
        )
    plain_words = F.regexp_extract_all(
        lower_ascii("text"), F.lit(_PLAIN_WORD_PATTERN), 0
    )
    corpus_words = (
        texts.select(F.explode(plain_words).alias("word"))
        .distinct()
        .withColumn("id", F.lit(0))
    )
    builtin_words = docs.sparkSession.range(_N_BUILTIN_SAMPLES).withColumn(
        "word", _pick_builtin_word(F.hash("id"))
    )
    seeded_words = corpus_words.unionByName(builtin_words).select(
        "word", F.xxhash64("word", "id").alias("seed")
    )

    seed = F.col("seed")
    variants_by_label = {
        False: _generate_word_variants(F.col("word"), seed),
        True: _generate_random_strings(seed),
    }
    samples = (
        F.struct(
            _pick_choice(variants, F.hash(seed)).alias("sample"),
            F.lit(label).alias("is_random"),
        )
        for label, variants in variants_by_label.items()
    )
    return seeded_words.select(F.inline(F.array(*samples)))


def _encode_char_bigrams(text: Column) -> Column:
    """Encode each character and its predecessor as an integer bigram ID."""

    def to_bigrams(symbols: Column) -> Column:
        previous = F.slice(F.array_prepend(symbols, 0), 1, F.size(symbols))
        return F.zip_with(
            previous, symbols, lambda first, second: first * _N_SYMBOLS + second
        )

    characters = F.array_remove(F.split(text, ""), "")
    return bind_once(
        F.transform(characters, lambda c: F.position(c, F.lit(ALPHABET))), to_bigrams
    )


def _generate_word_variants(word: Column, seed: Column) -> list[Column]:
    prefix, suffix = (_pick_builtin_word(F.hash(seed, F.lit(salt))) for salt in (0, 1))
    digits = F.shiftrightunsigned(seed, 1).cast("string")
    year, month, day = (F.substring(digits, *span) for span in ((2, 4), (6, 2), (8, 2)))
    return [
        word,
        F.initcap(word),
        F.upper(word),
        F.concat(prefix, word, suffix),
        F.concat(prefix, F.initcap(word), F.initcap(suffix)),
        F.concat(F.initcap(prefix), F.initcap(suffix), F.initcap(word), month),
        F.concat_ws("_", prefix, word, suffix),
        F.upper(F.concat_ws("_", prefix, suffix, word, day)),
        F.concat_ws("-", prefix, word, suffix, year),
        F.concat_ws("/", prefix, word, year, month, suffix),
        F.concat_ws("-", year, month, day),
        digits,
        F.repeat(
            F.substring(F.lit(ALPHABET), F.pmod(seed, F.lit(len(ALPHABET))) + 1, 1), 24
        ),
    ]


def _generate_random_strings(seed: Column) -> list[Column]:
    hex_digest = F.sha2(seed.cast("string"), 256)
    base64 = F.base64(F.unhex(hex_digest))
    return [
        F.left(hex_digest, F.lit(32)),
        F.upper(F.left(hex_digest, F.lit(32))),
        base64,
        F.translate(base64, "+/=", "-_"),
        *(
            F.regexp_replace(base64, f"[^{letters}0-9]", "")
            for letters in ("A-Za-z", "A-Z", "a-z")
        ),
    ]


def _pick_builtin_word(hash_value: Column) -> Column:
    return F.split(F.lit(" ".join(_BUILTIN_WORDS)), " ")[
        F.pmod(hash_value, F.lit(len(_BUILTIN_WORDS)))
    ]


def _pick_choice(choices: Sequence[Column], hash_value: Column) -> Column:
    return F.elt(F.pmod(hash_value, F.lit(len(choices))) + 1, *choices)
