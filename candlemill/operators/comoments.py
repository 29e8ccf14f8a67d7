"""Per-symbol column means and centred cross-products: sufficient statistics for least squares.

Hundreds of ``covar_pop`` aggregates would exceed Spark's code generation limits. One matrix product
per Arrow batch does the same work, and only a small matrix per symbol and task is shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

_SCHEMA = pa.schema(
    [
        ("symbol", pa.string()),
        ("n_rows", pa.int64()),
        ("mean", pa.list_(pa.float64())),
        ("scatter", pa.list_(pa.float64())),
    ]
)
_TASKS_PER_MERGE = 512

_Moments = tuple[int, np.ndarray, np.ndarray]


def compute_comoments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``mean`` and ``scatter`` per ``symbol``. Columns must be non-null.

    The scatter matrix holds the summed products of deviations from the means, in row-major order.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        by_symbol: dict[str, _Moments] = {}
        for batch in batches:
            symbols = batch["symbol"].dictionary_encode()
            codes = symbols.indices.to_numpy()
            x = np.column_stack([batch[name].to_numpy() for name in columns])
            groups = np.split(
                x[codes.argsort(kind="stable")], np.bincount(codes).cumsum()[:-1]
            )
            for symbol, group in zip(symbols.dictionary.to_pylist(), groups):
                moments = _compute_moments(group)
                by_symbol[symbol] = (
                    _merge_moments([by_symbol[symbol], moments])
                    if symbol in by_symbol
                    else moments
                )
        yield from _table(by_symbol).to_batches()

    def merge(partials: pa.Table) -> pa.Table:
        moments = zip(*(partials[name].to_numpy() for name in _SCHEMA.names[1:]))
        return _table({partials["symbol"][0].as_py(): _merge_moments(list(moments))})

    schema = from_arrow_schema(_SCHEMA)
    partials_df = df.select("symbol", *columns).mapInArrow(aggregate_partition, schema)
    # Two-stage aggregation keeps groups small even when a symbol appears in every partition.
    merge_bucket = F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    grouped = partials_df.withColumn("branch", merge_bucket).groupBy("symbol", "branch")
    return (
        grouped.applyInArrow(merge, schema)
        .groupBy("symbol")
        .applyInArrow(merge, schema)
    )


def _compute_moments(x: np.ndarray) -> _Moments:
    shifted = x - x[0]
    offset = shifted.mean(axis=0)
    shifted -= offset
    return len(x), x[0] + offset, (shifted.T @ shifted).ravel()


def _merge_moments(partials: Sequence[_Moments]) -> _Moments:
    counts, means, scatters = map(np.array, zip(*partials))
    mean = means[0] + counts @ (means - means[0]) / counts.sum()
    between_group_scatter = (means - mean).T @ ((means - mean) * counts[:, None])
    return counts.sum(), mean, scatters.sum(axis=0) + between_group_scatter.ravel()


def _table(by_symbol: dict[str, _Moments]) -> pa.Table:
    rows = [
        dict(zip(_SCHEMA.names, (symbol, *moments)))
        for symbol, moments in by_symbol.items()
    ]
    return pa.Table.from_pylist(rows, _SCHEMA)
