"""A compact trie of integer n-grams with zero-copy reads and vectorised lookups.

The layout follows Pibiri and Venturini (2017). Each level stores bit-packed values and two
Elias-Fano sequences: the pointers from the parent level and the node labels.
"""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

from candlemill.llm.batches import expand_runs, find_run_starts

Sections = Iterator[np.ndarray]

# Lookup table of the set-bit positions in each byte value, least significant first.
_SET_BITS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)


class PackedInts:
    """Bit-packed integers that use the minimum bit width for their range."""

    @staticmethod
    def encode(values: np.ndarray) -> Sections:
        min_value = int(values.min()) if len(values) else 0
        offsets = (values - min_value).astype("<u8")
        width = int(offsets.max(initial=0)).bit_length()
        offset_bytes = offsets.view(np.uint8).reshape(-1, 8)
        yield np.array([min_value, width])
        yield _pack_bits(
            np.unpackbits(offset_bytes, axis=1, count=width, bitorder="little")
        )

    def __init__(self, sections: Sections) -> None:
        self._floor, self._width = next(sections).tolist()
        words = next(sections)
        # Use an 8-byte window at every byte offset so any value can be fetched in a single read.
        self._windows = np.ndarray(words.nbytes - 7, "<i8", words, strides=1)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_pos = indices * self._width
        return (
            self._windows[bit_pos >> 3] >> (bit_pos & 7) & (1 << self._width) - 1
        ) + self._floor


class EliasFano:
    """An ascending sequence with bit-packed low bits and high bits stored as unary-coded gaps."""

    @staticmethod
    def encode(values: np.ndarray) -> Sections:
        low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        set_positions = (values >> low_bits) + np.arange(1, len(values) + 1)
        upper_bits = np.zeros(set_positions[-1] + 1, np.uint8)
        upper_bits[set_positions] = 1
        yield np.array([low_bits, values[-1]])
        yield _pack_bits(upper_bits)
        yield from PackedInts.encode(values & (1 << low_bits) - 1)

    def __init__(self, sections: Sections) -> None:
        self._low_bits, self._last = next(sections).tolist()
        upper_bits = next(sections).view("<u8")
        self._ones = _SelectIndex(upper_bits, 1)
        self._zeros = _SelectIndex(upper_bits, 0)
        self._lows = PackedInts(sections)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._ones(indices) - indices - 1 << self._low_bits | self._lows[indices]

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        Zeros in the upper bit vector delimit the values that share a target's high bits.
        """
        targets = np.minimum(targets, self._last + 1)
        high = targets >> self._low_bits
        low = targets & (1 << self._low_bits) - 1
        indices = self._zeros(high) - high
        ends = self._zeros(high + 1) - high - 1
        in_range = active = np.flatnonzero(indices < ends)
        left = indices[active]
        right = ends[active]
        keys = low[active]
        while len(active):
            mid = left + right >> 1
            is_below = self._lows[mid] < keys
            left = np.where(is_below, mid + 1, left)
            right = np.where(is_below, right, mid)
            indices[active] = left
            pending = np.flatnonzero(left < right)
            active = active[pending]
            left = left[pending]
            right = right[pending]
            keys = keys[pending]
        in_range = in_range[indices[in_range] < ends[in_range]]
        is_match = np.zeros(len(targets), bool)
        is_match[in_range] = self._lows[indices[in_range]] == low[in_range]
        return indices, is_match


class Level:
    """The trie nodes at one depth, sorted by parent and label, with one value per node.

    Labels are sorted only among siblings, so each is offset by the last value stored before its
    sibling group. This makes the whole level a single ascending sequence.
    """

    @staticmethod
    def encode(
        pointers: np.ndarray, labels: np.ndarray, values: np.ndarray
    ) -> Sections:
        gaps = np.diff(labels, prepend=0)
        first_children = pointers[:-1]
        gaps[first_children] = labels[first_children] + 1
        yield from EliasFano.encode(pointers)
        yield from EliasFano.encode(np.concatenate([[0], np.cumsum(gaps)]))
        yield from PackedInts.encode(values)

    def __init__(self, sections: Sections) -> None:
        self._pointers = EliasFano(sections)
        self._labels = EliasFano(sections)
        self.values = PackedInts(sections)

    def children(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Find each parent's child by label, or -1, using a parent-relative successor search."""
        starts = find_run_starts(parents)
        bases = expand_runs(
            self._labels[self._pointers[parents[starts]]], starts, len(parents)
        )
        ends = expand_runs(self._pointers[parents[starts] + 1], starts, len(parents))
        indices, is_match = self._labels.successors(bases + labels + 1)
        return np.where(is_match & (indices <= ends), indices - 1, -1)


class Trie:
    """A view of encoded levels in a buffer, such as a memory-mapped file, read without decoding."""

    @staticmethod
    def encode(ngrams: np.ndarray, values: Sequence[np.ndarray]) -> bytes:
        """Serialise distinct n-grams, given as sorted columns, with a value for each prefix.

        ``values[d][i]`` is the value for the first ``d + 1`` labels of n-gram ``i``.
        """
        levels, parent_starts = [], np.zeros(1, np.int64)
        for depth, labels in enumerate(ngrams):
            node_starts = find_run_starts(*ngrams[: depth + 1])
            pointers = np.append(
                np.searchsorted(node_starts, parent_starts), len(node_starts)
            )
            levels.append(
                Level.encode(pointers, labels[node_starts], values[depth][node_starts])
            )
            parent_starts = node_starts
        sections = [np.array([len(levels)]), *chain(*levels)]
        return b"".join(
            np.append(len(part), part).astype("<i8").tobytes() for part in sections
        )

    def __init__(self, buffer) -> None:
        sections = _iter_sections(np.frombuffer(buffer, "<i8"))
        self._levels = [Level(sections) for _ in range(next(sections)[0])]

    def longest_match(
        self, ngrams: np.ndarray, defaults: np.ndarray, shortest: int
    ) -> np.ndarray:
        """Return the value of each n-gram's longest stored prefix of at least ``shortest`` labels.

        Adjacent n-grams that share a prefix are looked up once, so sorted input is fastest.
        """
        result = defaults.copy()
        active = np.arange(ngrams.shape[1])
        nodes = np.zeros(len(active), np.int64)
        for length, level in enumerate(self._levels, start=1):
            labels = ngrams[length - 1, active]
            starts = find_run_starts(nodes, labels)
            nodes = expand_runs(
                level.children(nodes[starts], labels[starts]), starts, len(active)
            )
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
            if length >= shortest:
                result[active] = level.values[nodes]
        return result


class _SelectIndex:
    """An index for select queries: the position of the n-th one or zero in a bit vector."""

    def __init__(self, words: np.ndarray, bit: int) -> None:
        self._words = words
        self._flip = np.uint64(0 if bit else 2**64 - 1)
        counts = np.bitwise_count(words ^ self._flip)
        self._before = np.cumsum(counts, dtype=np.int64) - counts

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        index = np.searchsorted(self._before, ranks, side="right") - 1
        word = self._words[index] ^ self._flip
        remaining = (ranks - self._before[index]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_count = np.bitwise_count(word & np.uint64((1 << half_width) - 1))
            in_upper_half = (remaining >= lower_count).view(np.uint8)
            remaining -= in_upper_half * lower_count
            bit_offset += in_upper_half * half_width
            word >>= in_upper_half * half_width
        return index * 64 + bit_offset + _SET_BITS[word.astype(np.uint8), remaining]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, padded with at least one trailing zero word."""
    packed_bytes = np.packbits(bits, bitorder="little")
    return np.pad(packed_bytes, (0, 8 + -len(packed_bytes) % 8)).view("<i8")


def _iter_sections(words: np.ndarray) -> Sections:
    start = 0
    while start < len(words):
        end = start + 1 + int(words[start])
        yield words[start + 1 : end]
        start = end
