"""Building small inputs, and comparing results. All rows built here are made up."""

import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.sources.tables import INPUT_SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)
GOLDEN_CLOSES = [100 + i * i % 11 + i // 4 for i in range(30)]


def timestamp_at(minute, start=START):
    return start + timedelta(minutes=float(minute))


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def make_bar_rows(closes, symbol="AB", split="train", minutes=None, start=START):
    """Bars with the given closes, a minute apart unless ``minutes`` says otherwise."""
    minutes = range(len(closes)) if minutes is None else minutes
    return [
        (
            symbol,
            split,
            timestamp_at(minute, start),
            c - 0.5,
            c,
            10.0 + i,
            c - 1,
            c + 1 + i % 3,
        )
        for i, (minute, c) in enumerate(zip(minutes, map(float, closes)))
    ]


def random_walk(n, seed=0, level=100.0):
    return level * np.exp(np.random.default_rng(seed).normal(0, 0.01, n).cumsum())


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(spark, rows, schema=schemas.BARS):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_synthetic_features(spark, n, symbol="AB", split="train", seed=0):
    """A feature table whose label follows ``log_return``, with realistic unscaled bar numbers."""
    rng = np.random.default_rng(seed)
    prices = random_walk(n, seed, level=30_000)[:, None] * rng.normal(1, 1e-4, (n, 4))
    numbers = np.insert(prices, 2, rng.lognormal(18, 1, n), axis=1)
    features = rng.normal(size=(n, 10))
    ahead = features[:, 0] + rng.normal(0, 0.5, n)
    rows = [
        (
            symbol,
            split,
            timestamp_at(i),
            *numbers[i],
            *features[i],
            ahead[i],
            int(ahead[i] > 0),
        )
        for i in range(n)
    ]
    return make_dataframe(spark, rows, schemas.FEATURE_TABLE)


def make_kline_payload(time, close, high=None, low=None, volume=1):
    millis = int(time.timestamp() * 1000)
    numbers = [
        close,
        close if high is None else high,
        close if low is None else low,
        close,
        volume,
    ]
    return json.dumps(
        [millis, *map(str, numbers), millis + 59_999, "1", 1, "1", "1", "0"]
    )


def make_kline_rows(closes, symbol="AB", start=START, first_id=0, minutes=None):
    minutes = range(len(closes)) if minutes is None else minutes
    return [
        (
            first_id + i,
            symbol,
            timestamp_at(minute + 1, start),
            make_kline_payload(timestamp_at(minute, start), close),
        )
        for i, (minute, close) in enumerate(zip(minutes, closes))
    ]


def write_data_folder(folder, **tables):
    """A data folder that holds the given rows, and no rows in its other tables."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_part_files(folder):
    return {path: path.read_bytes() for path in Path(folder).rglob("part-*")}


@contextmanager
def stopping(owner, name, partly=None):
    """Expect the block's job to be stopped on reaching ``owner.name``.

    ``partly`` is given the real function and its arguments, to do the part that comes before.
    """
    real = getattr(owner, name)

    def stop(*arguments, **options):
        if partly:
            partly(real, *arguments, **options)
        raise RuntimeError("stopped by the test")

    with patch.object(owner, name, stop), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def then_stop(real, *arguments):
    real(*arguments)


def prefetch_query_results(request, spark, data_dir):
    """Start the queries of all selected tests that use the calling fixture; yield their futures.

    On small data a query mostly waits for planning, so a few at a time finish much sooner.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(3) as batches, ThreadPoolExecutor(1) as streams:

        def start(query):
            pool = streams if query.__name__.startswith("stream") else batches
            return pool.submit(lambda: query(spark, data_dir).toArrow())

        yield {
            query: start(query)
            for query in (test.callspec.params["query"] for test in tests)
        }
        for pool in (batches, streams):
            pool.shutdown(wait=False, cancel_futures=True)


@cache
def run_sql(sql, data_dir):
    with duckdb.connect() as database:
        for name in INPUT_SCHEMAS:
            database.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return database.sql(sql).to_arrow_table()


def to_pandas(rows, order=None):
    """Rows as pandas, with times as naive UTC, sorted by ``order`` or by all plain columns."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    result = table.to_pandas() if isinstance(table, pa.Table) else table.copy()
    for name in result.select_dtypes("datetimetz"):
        result[name] = result[name].dt.tz_convert(None)
    if order is None:
        plain = [n for n in result if not _is_array_column(result[n])]
        order = sorted(plain, key=lambda name: result[name].dtype.kind == "f")
    return result.sort_values(list(order), ignore_index=True)


def assert_same_rows(actual, expected, atol=0.0, rtol=1e-9):
    """Equal up to row order and, for floating-point numbers, up to the tolerances."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(actual, pa.Table):
        floats = (
            column for column in actual.columns if pa.types.is_floating(column.type)
        )
        assert all(
            np.isfinite(column.drop_null().to_numpy()).all() for column in floats
        )
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    for name in actual if len(actual) else ():
        got, wanted = actual[name], expected[name]
        if _is_array_column(got):
            assert got.isna().equals(wanted.isna()), name
            got = np.stack(got.dropna())
            wanted = np.stack(wanted.dropna())
        if got.dtype.kind == "f":
            np.testing.assert_allclose(
                got, wanted.astype(float), rtol, atol, err_msg=name
            )
        else:
            assert got.tolist() == wanted.tolist(), name


def _is_array_column(column):
    return any(isinstance(value, np.ndarray) for value in column.dropna()[:1])
