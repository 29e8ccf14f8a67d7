"""Language identification using unigram models over a fixed public subword vocabulary.

Each language has its own piece probabilities, and a text's likelihood is summed over all
segmentations of its words into pieces (Kudo, 2018). The probabilities are fitted by expectation
maximisation (EM), with one Spark pass over the distinct words per step.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import slice_texts_by_bytes
from candlemill.llm.lattice import PieceIndex, piece_counts, word_likelihoods
from candlemill.llm.staging import materialise
from candlemill.llm.text import sanitise_utf8
from candlemill.operators.lookups import Lookup
from candlemill.sources.folders import create_local_dataframe

UNDETERMINED_LANGUAGE = "und"
SAMPLE_DOCS = 2_000
EM_STEPS = 3
MIN_SCORE = 0.5
MAX_LANGUAGES = 300
_PRIOR_COUNT = 0.01
_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with a log prior and a column of piece weights per language."""

    index: PieceIndex
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        pieces: Sequence[bytes],
        sample_docs: int = SAMPLE_DOCS,
        steps: int = EM_STEPS,
    ) -> "LanguageIdentifier":
        """Fit the model on ``text`` and ``lang``, ignoring documents with a null ``lang``.

        Languages with more than ``sample_docs`` documents are downsampled by text hash to about
        that many whole documents, and each language's texts are deduplicated. The model has one
        weight per piece and language, so ``MAX_LANGUAGES`` bounds the data sent to each task.
        """
        labelled = docs.where(F.col("lang").isNotNull())
        lang_counts = sorted(
            labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"the lang column holds more than {MAX_LANGUAGES} values")
        n_docs = np.array([n for _, n in lang_counts], float)
        lang_rows = [
            (lang, lang_id, n) for lang_id, (lang, n) in enumerate(lang_counts)
        ]
        lang_table = create_local_dataframe(
            docs.sparkSession, lang_rows, "lang string, language int, n_docs long"
        )
        with_counts = Lookup(lang_table, len(lang_rows)).join(
            labelled.select("lang", "text"), ["lang"]
        )
        sampled = with_counts.where(F.pmod(F.xxhash64("text"), "n_docs") < sample_docs)
        word_counts = _word_counts(sampled.select("language", "text").distinct())

        index = PieceIndex(pieces)
        weights = _normalise_counts(np.zeros((len(pieces), len(lang_counts))))
        for _ in range(steps):
            weights = _normalise_counts(_expected_counts(word_counts, index, weights))
        languages = tuple(lang for lang, _ in lang_counts)
        return cls(index, languages, np.log(n_docs / n_docs.sum()), weights)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language of ``text`` as ``lang_pred``, with its posterior ``score``.

        Uses only the text's letters and requires no shuffle. Null texts and texts without letters
        get ``und`` with score 0, as do all texts if the model has no languages. Ties go to the
        first language by name. Texts of any length are scored exactly and in full, with bounded
        lattice size even if they have no spaces. All rows and columns are preserved, except that
        existing ``lang_pred`` and ``score`` columns are replaced.
        """
        predictions = self._guesses(docs.drop("lang_pred", "score"))
        return predictions.select("row.*", "guess.lang_pred", "guess.score")

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the unmodified rows classified as one of ``languages`` with at least ``min_score``.

        Defaults to all fitted languages; ``und`` is always excluded. Scoring here also includes an
        unknown language with uniform piece probabilities. It fits other scripts and random letters
        better than the fitted languages do, so those texts are filtered out.
        """
        allowed = [
            lang
            for lang in languages or self.languages
            if lang != UNDETERMINED_LANGUAGE
        ]
        is_accepted = F.col("guess.lang_pred").isin(allowed) & (
            F.col("guess.score") >= min_score
        )
        return self._with_unknown()._guesses(docs).where(is_accepted).select("row.*")

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log likelihood per text and language, or 0 for texts without words."""
        words, word_ids, text_indices = _extract_words(texts)
        word_scores = word_likelihoods(
            self.index, words, self.log_probabilities
        ).T.copy()
        totals = [
            np.bincount(text_indices, scores[word_ids], len(texts))
            for scores in word_scores
        ]
        return np.reshape(totals, (len(self.languages), len(texts))).T

    def _with_unknown(self) -> "LanguageIdentifier":
        """Return a copy with a uniform ``und`` language whose prior equals all others combined."""
        uniform = _normalise_counts(np.zeros((self.index.n_pieces, 1)))
        languages = (*self.languages, UNDETERMINED_LANGUAGE)
        log_priors = np.append(self.log_priors, 0)
        weights = np.hstack([self.log_probabilities, uniform])
        return LanguageIdentifier(self.index, languages, log_priors, weights)

    def _guesses(self, docs: DataFrame) -> DataFrame:
        """Return each input row as a ``row`` struct and its prediction as a ``guess`` struct."""
        max_batch_bytes = _BATCH_BYTES * 8 // max(len(self.languages), 8)

        @F.arrow_udf("lang_pred string, score double")
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    self._identify(texts[span])
                    for span in slice_texts_by_bytes(texts, max_batch_bytes)
                )

        # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for each reference.
        prediction = identify.asNondeterministic()(sanitise_utf8("text"))
        return docs.select(F.struct("*").alias("row"), prediction.alias("guess"))

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        likelihoods = self.log_likelihoods(texts)
        predicted_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letters = likelihoods.any(axis=1)
        if has_letters.any():
            log_joint = likelihoods[has_letters] + self.log_priors
            predicted_ids[has_letters] = log_joint.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(predicted_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words in ``texts``, and the word id and text index of each occurrence.

    Texts are split on whitespace. Each token is lowercased and prefixed with a space, and anything
    other than letters and combining marks becomes a space. Tokens without letters are dropped.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM]+", " "
    )
    prefixed = pc.utf8_replace_slice(pc.ascii_trim(normalised, " "), 0, 0, " ")
    words = pc.if_else(
        pc.match_substring_regex(prefixed, r"\pL"), prefixed, None
    ).dictionary_encode()
    word_ids = words.indices.fill_null(-1).to_numpy()[encoded.indices.to_numpy()]
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.list_value_length(tokens)
    )
    return words.dictionary, word_ids[word_ids >= 0], text_indices[word_ids >= 0]


def _word_counts(sample: DataFrame) -> DataFrame:
    """Count occurrences (``times``) per ``language`` and ``word``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, rows in _split_by_language(batches):
            for span in slice_texts_by_bytes(rows["text"], _BATCH_BYTES):
                words, word_ids, _ = _extract_words(rows["text"][span])
                columns = [
                    pa.repeat(language, len(words)),
                    words,
                    np.bincount(word_ids),
                ]
                yield pa.record_batch(columns, ["language", "word", "times"])

    texts = sample.select("language", sanitise_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(
        count_words, "language int, word string, times long"
    )
    return materialise(
        partial_counts.groupBy("language", "word").agg(F.sum("times").alias("times")),
        "words",
    )


def _expected_counts(
    word_counts: DataFrame, index: PieceIndex, weights: np.ndarray
) -> np.ndarray:
    """Compute the expected count per piece and language under ``weights`` (the E-step)."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(weights.shape)
        for language, rows in _split_by_language(batches):
            lang_id = language.as_py()
            frequencies = rows["times"].to_numpy()
            counts[:, lang_id] += piece_counts(
                index, rows["word"], weights[:, lang_id], frequencies
            )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonzero_cells, counts.flat[nonzero_cells]], ["cell", "times"]
        )

    partial_counts = word_counts.mapInArrow(count_pieces, "cell long, times double")
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    )
    totals = np.zeros(weights.shape)
    totals.flat[cell_counts["cell"].to_numpy()] = cell_counts["times"].to_numpy()
    return totals


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    """Convert counts to log probabilities (the M-step), smoothing to avoid zero probabilities."""
    smoothed = counts + _PRIOR_COUNT
    return np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique():
            yield language, batch.filter(pc.equal(batch["language"], language))
