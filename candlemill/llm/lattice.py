"""Batched forward-backward algorithm over all segmentations of words into vocabulary pieces."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, batched, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.batches import find_run_starts, slice_texts_by_bytes

_MAX_LATTICE_CELLS = 2**17
# A window boundary may shift by up to this many bytes to minimise the number of pieces crossing it.
_BOUNDARY_SLACK = 32
_WINDOWS_PER_BATCH = 64


class PieceIndex:
    """A trie for finding the pieces that start at each byte offset.

    The vocabulary must contain all 256 single bytes. Nodes are numbered in level order. A bitmap
    has one bit per (node, byte) pair, set if that child exists; the bit's rank gives the child's id.
    """

    def __init__(self, pieces: Sequence[bytes]) -> None:
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces) if piece}
        if any(bytes([byte]) not in piece_ids for byte in range(256)):
            raise ValueError("the vocabulary must hold every single byte")
        prefixes = {
            piece[:length] for piece in piece_ids for length in range(len(piece) + 1)
        }
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(sorted_prefixes)}
        edges = np.uint64(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in sorted_prefixes[1:]]
        )
        self.n_pieces = len(pieces)
        self.longest = len(sorted_prefixes[-1])
        self.window = 2 * (self.longest + _BOUNDARY_SLACK) + 256
        self._piece_at = np.array(
            [piece_ids.get(prefix, -1) for prefix in sorted_prefixes], np.int32
        )
        self._children = np.zeros(4 * len(sorted_prefixes), np.uint64)
        np.bitwise_or.at(self._children, edges >> 6, 1 << (edges & 63))
        self._ends = np.cumsum(np.bitwise_count(self._children), dtype=np.int32)

    def matches(self, data: np.ndarray, max_lengths: np.ndarray) -> np.ndarray:
        """Return the start, length and id of each piece in ``data`` within ``max_lengths[start]``."""
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        results = []
        for length in count(1):
            edge = node << 8 | data[start + (length - 1)]
            child_bits = self._children[edge >> 6] >> (edge & 63).view(np.uint64)
            active = np.flatnonzero(child_bits & 1)
            start = start[active]
            node = (
                self._ends[edge[active] >> 6]
                - np.bitwise_count(child_bits[active]).astype(int)
                + 1
            )
            piece = self._piece_at[node]
            terminal = np.flatnonzero(piece >= 0)
            results.append(
                np.stack(
                    [start[terminal], np.full(len(terminal), length), piece[terminal]]
                )
            )
            extendable = np.flatnonzero(max_lengths[start] > length)
            start, node = start[extendable], node[extendable]
            if not len(start):
                return np.hstack(results)


class Lattice:
    """A segmentation lattice for non-empty words, with pieces as edges between byte offsets.

    A state is a (word, offset) pair. States are numbered by offset first, so one step of the
    forward algorithm advances every word by a byte.
    """

    def __init__(self, index: PieceIndex, words: pa.Array) -> None:
        sizes = pc.binary_length(words).to_numpy().astype(np.int64)
        longest_first = np.argsort(-sizes, kind="stable")
        ranks = np.argsort(longest_first)
        states_per_offset = np.cumsum(np.bincount(sizes)[::-1])[::-1]
        self._offsets = np.concatenate([[0], np.cumsum(states_per_offset)])
        self._firsts, self._lasts = ranks, self._offsets[sizes] + ranks

        sorted_sizes = sizes[longest_first]
        data = np.frombuffer(
            words.take(longest_first).buffers()[2], np.uint8, sorted_sizes.sum()
        )
        word_rank = np.repeat(np.arange(len(sizes)), sorted_sizes)
        offset = (
            np.arange(len(data)) - (np.cumsum(sorted_sizes) - sorted_sizes)[word_rank]
        )
        start, length, self.pieces = index.matches(
            data, sorted_sizes[word_rank] - offset
        )
        word_rank = word_rank[start]
        offset = offset[start]
        self.words = longest_first[word_rank]
        self._sources = self._offsets[offset] + word_rank
        self._targets = self._offsets[offset + length] + word_rank

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log likelihood per word and model, marginalised over all segmentations.

        ``log_probabilities`` has a row per piece and a column per model.
        """
        return self._sweep(log_probabilities, forward=True)[self._lasts]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under one model, weighted by ``word_counts``."""
        weights = log_probabilities[:, None]
        log_alpha, log_beta = (
            self._sweep(weights, forward)[:, 0] for forward in (True, False)
        )
        edge_scores = (
            log_alpha[self._sources]
            + log_probabilities[self.pieces]
            + log_beta[self._targets]
        )
        posterior = np.exp(edge_scores - log_alpha[self._lasts][self.words])
        return np.bincount(
            self.pieces, posterior * word_counts[self.words], len(log_probabilities)
        )

    def _sweep(self, weights: np.ndarray, forward: bool) -> np.ndarray:
        """Run the forward or backward pass, returning each state's log total path weight."""
        sources, targets = (self._sources, self._targets)[:: 1 if forward else -1]
        order = np.argsort(targets, kind="stable")
        sources = sources[order]
        pieces = self.pieces[order]
        run_starts = find_run_starts(targets[order])
        states = targets[order[run_starts]]
        edge_offsets = np.append(run_starts, len(order))
        steps = list(
            pairwise(np.unique(np.searchsorted(states, self._offsets)).tolist())
        )
        totals = np.zeros((self._offsets[-1], weights.shape[1]))
        for start, end in steps if forward else reversed(steps):
            incoming = slice(edge_offsets[start], edge_offsets[end])
            path_scores = totals.take(sources[incoming], 0) + weights.take(
                pieces[incoming], 0
            )
            bounds = edge_offsets[start : end + 1] - edge_offsets[start]
            max_scores = np.maximum.reduceat(path_scores, bounds[:-1])
            scaled = np.exp(
                path_scores - np.repeat(max_scores, bounds[1:] - bounds[:-1], axis=0)
            )
            totals[states[start:end]] = max_scores + np.log(
                np.add.reduceat(scaled, bounds[:-1])
            )
        return totals


class WindowedLattice:
    """The lattice of one very long word, evaluated exactly in batches of windows.

    Every segmentation passes a window boundary through one of a few *crossings*: a split at the
    boundary, or a piece that spans it. The bytes between each incoming and outgoing crossing are
    scored as a short word, and the forward algorithm propagates one sum per crossing from each
    boundary to the next.
    """

    def __init__(self, index: PieceIndex, word: bytes) -> None:
        self._index, self._word = index, word
        target_offsets = range(index.window, len(word) - index.window, index.window)
        first, last = (np.array([[offset, offset, -1]]) for offset in (0, len(word)))
        self._gates = [first, *map(self._gate, target_offsets), last]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute :meth:`Lattice.log_likelihoods` for this word."""
        return reduce(
            _apply_transfer_matrix, self._transfers(log_probabilities), np.zeros((1, 1))
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute :meth:`Lattice.expected_counts` for this word."""
        transfers = list(self._transfers(log_probabilities[:, None]))
        initial = np.zeros((1, 1))
        *log_alphas, log_likelihood = accumulate(
            transfers, _apply_transfer_matrix, initial=initial
        )
        backward_transfers = (
            transfer.swapaxes(0, 1) for transfer in reversed(transfers)
        )
        log_betas = list(
            accumulate(backward_transfers, _apply_transfer_matrix, initial=initial)
        )[-2::-1]
        transition_counts = [
            word_counts[0]
            * np.exp(log_alpha + transfer[:, :, 0] + log_beta.T - log_likelihood)
            for log_alpha, transfer, log_beta in zip(log_alphas, transfers, log_betas)
        ]
        counts = np.zeros(len(log_probabilities))
        for boundary, window_counts in zip(self._gates[1:], transition_counts):
            np.add.at(counts, boundary[1:, 2], window_counts.sum(axis=0)[1:])
        for (_, words), batch_counts in zip(
            self._windows(), batched(transition_counts, _WINDOWS_PER_BATCH)
        ):
            substring_counts = np.bincount(
                words.indices, np.concatenate(batch_counts, axis=None)
            )
            counts += piece_counts(
                self._index, words.dictionary, log_probabilities, substring_counts
            )
        return counts

    def _gate(self, target_offset: int) -> np.ndarray:
        """Choose a boundary near ``target_offset`` and return each crossing's start, end and piece.

        The first row is the split at the boundary itself, with piece id -1.
        """
        radius = self._index.longest + _BOUNDARY_SLACK
        context = np.frombuffer(
            self._word, np.uint8, 2 * radius, target_offset - radius
        )
        start, length, piece = self._index.matches(
            context, np.arange(2 * radius, 0, -1)
        )
        edges = np.column_stack(
            [
                start + target_offset - radius,
                start + length + target_offset - radius,
                piece,
            ]
        )
        candidates = np.arange(
            target_offset - _BOUNDARY_SLACK, target_offset + _BOUNDARY_SLACK
        )[:, None]
        is_crossing = (edges[:, 0] < candidates) & (candidates < edges[:, 1])
        best = is_crossing.sum(axis=1).argmin()
        return np.vstack(
            [[*candidates[best], *candidates[best], -1], edges[is_crossing[best]]]
        )

    def _windows(self) -> Iterator[tuple[tuple, pa.DictionaryArray]]:
        """Yield batches of adjacent boundary pairs with the substrings between their crossings."""
        for boundary_pairs in batched(pairwise(self._gates), _WINDOWS_PER_BATCH):
            words = [
                self._word[start:end]
                for incoming, outgoing in boundary_pairs
                for start in incoming[:, 1].tolist()
                for end in outgoing[:, 0].tolist()
            ]
            yield boundary_pairs, pa.array(words, pa.binary()).dictionary_encode()

    def _transfers(self, weights: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each window's log weights, indexed by incoming crossing, outgoing crossing and model.

        Each weight includes that of the outgoing crossing's piece.
        """
        for boundary_pairs, words in self._windows():
            scores = word_likelihoods(self._index, words.dictionary, weights)[
                words.indices
            ]
            ends = np.cumsum(
                [len(incoming) * len(outgoing) for incoming, outgoing in boundary_pairs]
            )
            for (incoming, outgoing), window_scores in zip(
                boundary_pairs, np.split(scores, ends[:-1])
            ):
                transfer = window_scores.reshape(
                    len(incoming), len(outgoing), weights.shape[1]
                )
                transfer[:, 1:] += weights[outgoing[1:, 2]]
                yield transfer


def word_likelihoods(
    index: PieceIndex, words: pa.Array, weights: np.ndarray
) -> np.ndarray:
    """Compute :meth:`Lattice.log_likelihoods` in bounded memory for any word count or length."""
    scores = np.empty((len(words), weights.shape[1]))
    for indices, lattice in _iter_lattices(index, words, weights.shape[1]):
        scores[indices] = lattice.log_likelihoods(weights)
    return scores


def piece_counts(
    index: PieceIndex, words: pa.Array, weights: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Compute :meth:`Lattice.expected_counts` in bounded memory for any word count or length."""
    lattices = _iter_lattices(index, words, n_models=1)
    return sum(
        lattice.expected_counts(weights, word_counts[indices])
        for indices, lattice in lattices
    )


def _iter_lattices(
    index: PieceIndex, words: pa.Array, n_models: int
) -> Iterator[tuple[np.ndarray, Lattice | WindowedLattice]]:
    is_long = pc.binary_length(words).to_numpy() > 4 * index.window
    short_indices = np.flatnonzero(~is_long)
    short_words = words.filter(~is_long)
    for span in slice_texts_by_bytes(
        short_words, _MAX_LATTICE_CELLS // max(n_models, 4)
    ):
        yield short_indices[span], Lattice(index, short_words[span])
    for word_index in np.argwhere(is_long):
        yield word_index, WindowedLattice(
            index, words[word_index[0]].as_buffer().to_pybytes()
        )


def _apply_transfer_matrix(sums: np.ndarray, transfer: np.ndarray) -> np.ndarray:
    return np.logaddexp.reduce(sums[:, None] + transfer, axis=0)
