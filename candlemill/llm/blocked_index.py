"""An inverted index whose posting lists are partitioned into blocks of similar documents.

The layout follows Bruch, Nardini, Rulli and Venturini (2024), without their pruning. Each block has
a summary vector, the element-wise maximum of its document vectors. Its dot product with a query is
an upper bound on every score in the block, and a block is skipped only if that bound is below the
current top-k threshold.

Term ids are assigned rarest first, and a query traverses posting lists in that order. A document
first seen in a given list contains none of the query's earlier terms, so each list's summaries
start at its own term.
"""

from typing import NamedTuple

import numpy as np

from candlemill.llm.batches import expand_runs, find_run_starts

BLOCK_DOCS = 16
# Impacts are below a million. Summaries quantise them to a byte, rounding up to a multiple of this.
_CHUNK_SIZE = 4_096
# Number of common terms with a dedicated summary dimension. Rarer terms share this many more.
_OWN_COORDINATES = 1_024


class PostingList(NamedTuple):
    """Per block, a row of document indices (padded by repeating the last) and a summary row."""

    blocks: np.ndarray
    summaries: np.ndarray


class Ranking:
    """A query's ``terms`` in ascending order, their ``weights`` and its current top ``k`` hits."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, k: int):
        self.terms = terms
        self.weights = weights
        self._k = k
        self.best: list[tuple[int, int | None]] = []

    @property
    def threshold(self) -> int:
        """The minimum score that can still enter the top k. Ties go to the smaller id."""
        return self.best[-1][0] if len(self.best) == self._k else 1

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        is_candidate = scores >= self.threshold
        if is_candidate.any():
            self.best += zip(scores[is_candidate].tolist(), ids[is_candidate])
            self.best.sort(key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0))
            del self.best[self._k :]


class BlockedIndex:
    """An index over the documents ``ids``, built from (document index, term, impact) postings."""

    def __init__(
        self,
        ids: np.ndarray,
        postings: tuple[np.ndarray, np.ndarray, np.ndarray],
        n_terms: int,
        block_size: int = BLOCK_DOCS,
    ):
        docs, terms, impacts = postings
        self._ids = ids
        self._coordinate = _get_summary_indices(n_terms)
        self._impacts = np.zeros((len(ids), n_terms), np.int32)
        self._impacts[docs, terms] = impacts
        upper_bounds = np.zeros((len(ids), self._coordinate[-1] + 1), np.uint8)
        quantised = -(-impacts // _CHUNK_SIZE)
        np.maximum.at(
            upper_bounds, (docs, self._coordinate[terms]), quantised.astype(np.uint8)
        )

        order = np.argsort(terms, kind="stable")
        starts = find_run_starts(terms[order])
        self.lists = {}
        for term, term_docs in zip(
            terms[order[starts]].tolist(), np.split(docs[order], starts[1:])
        ):
            vectors = upper_bounds[term_docs, self._coordinate[term] :]
            blocks = _cluster(vectors, block_size)
            self.lists[term] = PostingList(
                term_docs[blocks], vectors[blocks].max(axis=1)
            )

    def search(self, query: Ranking) -> int:
        """Update the query's top k with all candidate documents and return the number scored."""
        is_unseen = np.ones(len(self._ids), bool)
        n_scored = 0
        dims = self._coordinate[query.terms]
        for i, term in enumerate(query.terms.tolist()):
            if term not in self.lists:
                continue
            blocks, summaries = self.lists[term]
            maxima = summaries.take(dims[i:] - dims[i], axis=1)
            docs = blocks[maxima @ query.weights[i:] * _CHUNK_SIZE >= query.threshold]
            docs = docs[is_unseen[docs]]
            if len(docs):
                docs = np.unique(docs)
                scores = self._impacts[docs[:, None], query.terms] @ query.weights
                query.offer(scores, self._ids[docs])
                n_scored += len(docs)
            is_unseen[blocks] = False
        return n_scored


def _get_summary_indices(n_terms: int) -> np.ndarray:
    """Map terms to summary dimensions. Sharing keeps summaries short and only loosens bounds."""
    n_rare = max(n_terms - _OWN_COORDINATES, 0)
    n_shared = min(n_rare, _OWN_COORDINATES)
    shared_dims = np.arange(n_rare) * n_shared // max(n_rare, 1)
    return np.append(shared_dims, n_shared + np.arange(n_terms - n_rare))


def _cluster(vectors: np.ndarray, block_size: int) -> np.ndarray:
    """Cluster rows into blocks by cosine similarity, using one pivot per ``block_size`` rows."""
    if len(vectors) <= block_size:
        return np.arange(len(vectors))[None]
    points = vectors.astype(np.float32)
    pivots = points[::block_size]
    nearest_pivot = (points @ (pivots.T / np.linalg.norm(pivots, axis=1))).argmax(
        axis=1
    )
    order = np.argsort(nearest_pivot, kind="stable")
    cluster_starts = find_run_starts(nearest_pivot[order])
    offsets = np.arange(len(order)) - expand_runs(
        cluster_starts, cluster_starts, len(order)
    )
    block_starts = np.flatnonzero(offsets % block_size == 0)
    block_ends = np.append(block_starts[1:], len(order)) - 1
    return order[
        np.minimum(block_starts[:, None] + np.arange(block_size), block_ends[:, None])
    ]
