"""Helpers for processing Arrow record batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

ArrowBatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing_memory(task: ArrowBatchTransform) -> ArrowBatchTransform:
    """Wrap a task to release unused memory, which the worker would otherwise hold indefinitely."""

    @wraps(task)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        # NumPy arrays use the system allocator rather than Arrow's, so release both pools.
        for pool in pa.default_memory_pool(), pa.system_memory_pool():
            pool.release_unused()

    return wrapper


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices of about ``limit`` in size, plus at most one item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return (
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(chunk_ids).tolist(), len(sizes)])
    )


def slice_texts_by_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Return slices over ``texts`` of about ``limit`` bytes each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the words and the index of each word's source text."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    text_indices = pc.list_parent_indices(tokens).filter(is_word)
    return tokens.flatten().filter(is_word), text_indices.to_numpy()


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def expand_runs(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Run-length decode ``values``, one per run, into an array of ``length`` rows."""
    return np.repeat(values, np.diff(starts, append=length))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting lazily because each row holds a whole packed block."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()


def make_single_row_batch(
    values: Mapping[str, object], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a single-row batch. Arrow arrays in ``values`` become list columns without copying."""
    columns = [
        (
            pa.ListArray.from_arrays([0, len(value)], value).cast(field.type)
            if isinstance(value := values[field.name], pa.Array)
            else pa.array([value], field.type)
        )
        for field in schema
    ]
    return pa.record_batch(columns, schema=schema)


def pack(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns, storing only the byte planes each range requires."""
    matrix = np.array(columns, "<i8")
    minima = matrix.min(axis=1, keepdims=True)
    matrix -= minima
    widths = [
        max(1, (int(max_offset).bit_length() + 7) // 8)
        for max_offset in matrix.max(axis=1)
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(widths) * matrix.shape[1]
    )
    parts = [bytes([len(widths), *widths]), minima.tobytes()]
    for plane in _iter_byte_planes(matrix, widths):
        parts += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*parts, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack` into a matrix with one row per original column."""
    widths = packed[1 : 1 + packed[0]]
    minima = np.frombuffer(packed, "<i8", len(widths), offset=1 + len(widths))
    decompressed = zstandard.decompress(packed[1 + len(widths) + minima.nbytes :])
    stored_planes = np.frombuffer(decompressed, np.uint8).reshape(sum(widths), -1)
    matrix = np.zeros((len(widths), stored_planes.shape[1]), "<i8")
    for plane, values in zip(_iter_byte_planes(matrix, widths), stored_planes):
        plane[:] = values
    matrix += minima[:, None]
    return matrix


def _iter_byte_planes(
    matrix: np.ndarray, widths: Iterable[int]
) -> Iterator[np.ndarray]:
    for column, width in zip(matrix.view(np.uint8), widths):
        yield from (column[byte_index::8] for byte_index in range(width))
