"""Detect and collapse periodic word runs, such as repetition loops in generated or scraped text.

Short periods are found by comparing the text with itself at each lag. Longer periods are searched
by scale, where scale ``s`` covers periods in ``[s, 2s)``. Among every ``s`` consecutive n-grams of
``2s`` words, the one with the smallest hash is a minimizer. Four periods contain such a window
twice, so a run has two equal minimizers one period apart. No equal minimizer lies between them,
because each spans a full period. Each pair is a seed, which is extended by comparing the actual
words to find the run's boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import find_run_starts, split_words, slice_texts_by_bytes
from candlemill.llm.text import sanitise_utf8

MIN_REPEATS = 4
MIN_WORDS = 6
_INITIAL_SCALE = 8
_BATCH_BYTES = 500_000
_RESULT_SCHEMA = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"

PeriodicSpan = tuple[int, int, int]


def find_periodic_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Add the periodic ``runs`` and ``collapsed`` form of each full ``text``, without a shuffle.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal span of at least
    ``min_words`` words that repeats its smallest ``period`` at least ``min_repeats`` times.
    ``min_repeats`` must be at least four. Runs have a ``start`` and ``length``, may overlap or
    nest, and are sorted by start, then period. The collapsed text drops the words after the first
    period of each run and joins the remaining words with single spaces.

    Null texts and texts without words have no runs and collapse to an empty string. There is no
    limit on text length or period. All rows and columns are preserved, including duplicates and
    nulls, except that existing ``runs`` and ``collapsed`` columns are overwritten.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(
            f"minimizers are only sure to find runs of {MIN_REPEATS} or more repeats"
        )

    @F.arrow_udf(_RESULT_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_texts_by_bytes(texts, _BATCH_BYTES):
                yield analyse_periodic_runs(texts[chunk], min_repeats, min_words)

    # Mark the UDF nondeterministic so the optimizer won't rerun it for each reference to a result.
    results = docs.withColumn(
        "runs", search.asNondeterministic()(sanitise_utf8("text"))
    )
    return results.withColumns(
        {name: F.col("runs")[name] for name in ("runs", "collapsed")}
    )


def analyse_periodic_runs(
    texts: pa.Array, min_repeats: int, min_words: int
) -> pa.StructArray:
    """Return the ``runs`` and the ``collapsed`` form of each text."""
    words, doc_indices = split_words(texts)
    doc_range = np.arange(len(texts) + 1)
    positions = np.arange(len(words)) + doc_indices
    # Search all texts as one sequence, with a unique sentinel after each text.
    sequence = -1 - np.arange(len(words) + len(texts), dtype=np.int32)
    sequence[positions] = words.dictionary_encode().indices.to_numpy()
    text_starts = doc_indices.searchsorted(doc_range) + doc_range
    max_period = np.diff(text_starts).max() // min_repeats
    start, length, period = _runs(sequence, max_period, min_repeats, min_words)

    drop_bounds = start + period, start + length
    start_counts, end_counts = (
        np.bincount(bound, minlength=len(sequence)) for bound in drop_bounds
    )
    keep_mask = np.cumsum(start_counts - end_counts)[positions] == 0
    collapsed = _to_list_array(
        doc_indices[keep_mask].searchsorted(doc_range), words.filter(keep_mask)
    )
    relative_start = start - text_starts[text_starts.searchsorted(start, "right") - 1]
    runs = pa.StructArray.from_arrays(
        [relative_start, length, period], ["start", "length", "period"]
    )
    space = pa.scalar(" ", words.type)
    fields = _to_list_array(start.searchsorted(text_starts), runs), pc.binary_join(
        collapsed, space
    )
    return pa.StructArray.from_arrays(fields, ["runs", "collapsed"])


def _runs(
    sequence: np.ndarray, max_period: int, min_repeats: int, min_words: int
) -> np.ndarray:
    """Return the starts, lengths and periods of all runs, sorted by start, then period."""
    span_arrays = [
        _find_spans_with_period(sequence, period) for period in range(1, _INITIAL_SCALE)
    ]
    for scale, hashes in _iter_window_hashes(sequence, max_period):
        spans = list(_extend_seeds(sequence, *_find_seeds(hashes, scale)))
        span_arrays.append(np.array(spans, np.int64).reshape(-1, 3).T)
    spans = np.hstack(span_arrays)
    runs = spans[:, spans[1] >= np.maximum(min_words, min_repeats * spans[2])]
    # Deduplicate runs that were also found, with the same bounds, at multiples of their period.
    # For distinct runs with the same start, sorting by length also sorts by period.
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, find_run_starts(runs[0], runs[1])]


def _find_spans_with_period(sequence: np.ndarray, period: int) -> np.ndarray:
    """Return the starts, lengths and periods of all maximal spans with the given period."""
    matches = sequence[period:] == sequence[:-period]
    start, end = (
        np.flatnonzero(np.diff(matches, prepend=False, append=False)).reshape(-1, 2).T
    )
    return np.array([start, end - start + period, np.full(len(start), period)])


def _iter_window_hashes(
    sequence: np.ndarray, max_period: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each scale with the hashes of all sliding windows of ``2 * scale`` words."""
    hashes = _mix_hash(sequence.astype(np.uint64))
    scale = 1
    while scale <= max_period:
        hashes = _mix_hash(hashes[:-scale] * 0x9E3779B97F4A7C15 + hashes[scale:])
        if scale >= _INITIAL_SCALE:
            yield scale, hashes
        scale *= 2


def _find_seeds(hashes: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and periods of minimizers that next recur within ``[scale, 2 * scale)``."""
    window_minima = _sliding_window_extrema(np.minimum, hashes, scale)
    is_minimizer = (
        _sliding_window_extrema(np.maximum, np.pad(window_minima, scale - 1), scale)
        == hashes
    )
    positions = np.flatnonzero(is_minimizer)
    positions = positions[np.argsort(hashes[positions], kind="stable")]
    gaps = np.diff(positions)
    is_seed = (np.diff(hashes[positions]) == 0) & (gaps >= scale) & (gaps < 2 * scale)
    return positions[:-1][is_seed], gaps[is_seed]


def _extend_seeds(
    sequence: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> Iterator[PeriodicSpan]:
    """Extend each seed to its maximal periodic span, yielding each span only once."""
    covered_until = 0, 0
    for period, pos in sorted(zip(periods.tolist(), positions.tolist())):
        if (period, pos) >= covered_until:
            n_backward = _common_prefix_length(
                sequence[:pos][::-1], sequence[period : pos + period][::-1]
            )
            n_forward = _common_prefix_length(
                sequence[pos:-period], sequence[pos + period :]
            )
            covered_until = period, pos + n_forward
            yield pos - n_backward, n_backward + n_forward + period, period


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length of two equal-length arrays, in time linear in the result."""
    offset = 0
    while offset < len(left):
        chunk = slice(offset, 2 * offset + 64)
        if (mismatches := left[chunk] != right[chunk]).any():
            return offset + int(mismatches.argmax())
        offset = chunk.stop
    return len(left)


def _sliding_window_extrema(
    reducer: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """Return the minimum or maximum of each sliding window. ``width`` must be a power of two."""
    for bit in range(width.bit_length() - 1):
        values = reducer(values[: -(2**bit)], values[2**bit :])
    return values


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 32) * 0xBF58476D1CE4E5B9 + 1
    return values ^ values >> 29


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
