"""Shared file system utilities: working directories, intermediate tables and marker files.

Everything goes through Hadoop's ``FileSystem``, so a path may be any URI that Spark can write to.
"""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ONE_SPLIT_BYTES = 128 * 2**20

# By default Parquet checks the row group size every 100 rows, too rarely for multi-megabyte rows.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "compression": "zstd",
}


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which outlives any executor.

    Where it is unset, a local session gets a temporary one; on a cluster that is an error.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir:
        fs, hadoop_path = _resolve_hadoop_path(spark, configured_dir)
        if not current_dir.startswith(f"{fs.makeQualified(hadoop_path)}/"):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="candlemill-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory, prefixed with ``purpose``."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary working directory and delete it recursively on exit."""
    path = new_workspace(spark, purpose)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def rolling_checkpoint(spark: SparkSession) -> Iterator[Callable[[RDD], None]]:
    """Yield a function that checkpoints an iteration's state to the shared directory.

    Each checkpoint is deleted once the next one has been written. The last one is deleted on
    exit.
    """
    get_shared_dir(spark)
    checkpoint_paths = []

    def prune_checkpoints(n_retained: int) -> None:
        while len(checkpoint_paths) > n_retained:
            fs, hadoop_path = _resolve_hadoop_path(spark, checkpoint_paths.pop(0))
            fs.delete(hadoop_path, True)

    def save_checkpoint(state: RDD) -> None:
        state.checkpoint()
        state.count()
        checkpoint_paths.append(state.getCheckpointFile())
        prune_checkpoints(1)

    try:
        yield save_checkpoint
    finally:
        prune_checkpoints(0)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that dictionary-encodes only string, int and bigint columns.

    Skipping dictionary encoding for continuous values halves the write cost.
    """
    dict_columns = (
        name for name, dtype in rows.dtypes if dtype in ("string", "int", "bigint")
    )
    options = {f"parquet.enable.dictionary#{name}": "true" for name in dict_columns}
    options["parquet.enable.dictionary"] = "false"
    return rows.write.format("parquet").options(**options)


def materialize(rows: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back.

    Use this for a result that several branches read: it is computed once, survives executor
    loss, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_workspace(spark, purpose)
    parquet_writer(rows).options(**options).save(path)
    return spark.read.schema(rows.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the sorted values of the partition column ``column`` for the table at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = (
        status.getPath().getName().partition("=")
        for status in fs.listStatus(hadoop_path)
    )
    return sorted(value for name, _, value in entries if name == column)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Spark job to read."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def read_if_present(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the files matching a path or glob, or return an empty DataFrame if there are none."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    matched_paths = [
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    ]
    if not matched_paths:
        return create_local_dataframe(spark, [], schema)
    return spark.read.load(matched_paths, file_format, schema, **options)


def repartition_if_small(rows: DataFrame, path: str) -> DataFrame:
    """Repartition across all cores if ``path`` is one small file, to parallelize costly parsing."""
    fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    if (
        fs.isFile(hadoop_path)
        and fs.getFileStatus(hadoop_path).getLen() < _ONE_SPLIT_BYTES
    ):
        return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return rows


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a short text file without starting a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_note`, or return an empty string if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def run_once(
    spark: SparkSession, marker: str, inputs: tuple, stage: Callable[[], object]
) -> None:
    """Run ``stage`` unless the ``marker`` file records a completed run with the same inputs."""
    if read_marker(spark, marker) != repr(inputs):
        write_note(spark, marker)
        stage()
        write_note(spark, marker, repr(inputs))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
