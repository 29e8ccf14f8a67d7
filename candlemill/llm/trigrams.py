"""Probability estimation and n-gram sharding for an interpolated trigram model.

For consecutive words u, v, w, with counts c over N training tokens and vocabulary size V::

    P(w)       = (c(w) + 0.1) / (N + 0.1 (V + 1))
    P(w | v)   = (c(v w) + m(v) P(w)) / (c(v) + m(v))
    P(w | u v) = (c(u v w) + m(u v) P(w | v)) / (c(u v) + m(u v))

This is hierarchical Dirichlet smoothing (MacKay and Peto, 1995). The prior strength m grows with
a context's observed or expected count, much as the number of its successors does.

The back-off weight m(u v) / (c(u v) + m(u v)) is applied to the token v rather than to w (Heafield,
Koehn and Lavie, 2012). A text's total score is unchanged, but each token's lookup is keyed by its
last two words. So the trie is ordered (v, w, u) and can be split anywhere, even within a hot word.
"""

from dataclasses import dataclass

import numpy as np

from candlemill.llm.batches import expand_runs, find_run_starts
from candlemill.llm.elias_fano import Trie
from candlemill.llm.routing import Route
from candlemill.llm.word_ids import Frequencies

PSEUDOCOUNT = 0.1
BIGRAM_PRIOR = 16.0
TRIGRAM_PRIOR = 32.0
PRIOR_GROWTH = 0.75
# Log10 probabilities are quantised to integer steps, so sums are exact in any order.
STEPS_PER_DECADE = 64


@dataclass(frozen=True)
class Trigrams:
    """Model metadata shared by all tasks: word counts, the end token id and the shard size."""

    frequencies: Frequencies
    end: int
    shard_tokens: int

    def of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the trigram of each token w in concatenated complete texts, as rows v, w and u."""
        previous = np.concatenate([[self.end], tokens[:-1]])
        second_previous = np.where(previous == self.end, self.end, np.roll(previous, 1))
        return np.stack([previous, tokens, second_previous])

    @property
    def route(self) -> Route:
        """The routing of n-grams from any task to their shards."""
        return Route.to(self.frequencies.n_tokens // self.shard_tokens + 1, self.shards)

    def shards(self, pairs: np.ndarray) -> np.ndarray:
        """Return the shard of each pair (v, w) of in-vocabulary words.

        Shards are equal-sized ranges of the training tokens sorted by v. Within v's range, w has
        the same relative offset as in the full sort, so a frequent v spans as many shards as its
        count requires.
        """
        start, size = self.frequencies.extent(pairs[0])
        relative_offset = self.frequencies.extent(pairs[1])[0] / max(
            self.frequencies.n_tokens, 1
        )
        return (start + (size * relative_offset).astype(np.int64)) // self.shard_tokens

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return P(w) for words with the given counts."""
        vocab_size = self.frequencies.unknown + 1
        return (counts + PSEUDOCOUNT) / (
            self.frequencies.n_tokens + PSEUDOCOUNT * vocab_size
        )

    def unseen_steps(self, v_counts: np.ndarray, w_counts: np.ndarray) -> np.ndarray:
        """Return the quantised log probability of a token w that never followed v in training."""
        prior = _prior_strength(BIGRAM_PRIOR, v_counts)
        return _quantise_log_probs(prior / (v_counts + prior) * self.unigram(w_counts))

    def encode_shard(self, ngrams: np.ndarray, counts: np.ndarray) -> bytes:
        """Encode a shard's distinct, sorted trigrams as a trie, scored from their ``counts``."""
        pair_starts = find_run_starts(*ngrams[:2])
        pair_counts = np.add.reduceat(counts, pair_starts)
        v_counts, w_counts = self.frequencies.count(ngrams[:2, pair_starts])
        prior = _prior_strength(BIGRAM_PRIOR, v_counts)
        bigram = (pair_counts + prior * self.unigram(w_counts)) / (v_counts + prior)
        prior = self._pair_strength(v_counts, w_counts)
        backoff = np.where(
            ngrams[1, pair_starts] == self.end, 1, prior / (pair_counts + prior)
        )

        def per_trigram(pair_values: np.ndarray) -> np.ndarray:
            return expand_runs(pair_values, pair_starts, len(counts))

        prior = self._pair_strength(
            self.frequencies.count(ngrams[2]), per_trigram(v_counts)
        )
        trigram = per_trigram(bigram) + np.where(
            ngrams[0] == self.end, 0, counts / prior
        )
        scores = per_trigram(
            _quantise_log_probs(bigram * backoff)
        ), _quantise_log_probs(trigram * per_trigram(backoff))
        return Trie.encode(ngrams, [np.zeros(len(counts), np.int8), *scores])

    def look_up(self, trie: Trie | None, ngrams: np.ndarray) -> np.ndarray:
        """Look up the scores of a shard's sorted n-grams. ``trie`` is None for an empty shard."""
        pair_starts = find_run_starts(*ngrams[:2])
        unseen_scores = self.unseen_steps(
            *self.frequencies.count(ngrams[:2, pair_starts])
        )
        fallback = expand_runs(unseen_scores, pair_starts, ngrams.shape[1])
        return trie.longest_match(ngrams, fallback, shortest=2) if trie else fallback

    def _pair_strength(
        self, first_counts: np.ndarray, second_counts: np.ndarray
    ) -> np.ndarray:
        expected_counts = first_counts / self.frequencies.n_tokens * second_counts
        return _prior_strength(TRIGRAM_PRIOR, expected_counts)


def _prior_strength(weight: float, counts: np.ndarray) -> np.ndarray:
    return weight * (1.0 + counts) ** PRIOR_GROWTH


def _quantise_log_probs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) * STEPS_PER_DECADE).astype(np.int32)
