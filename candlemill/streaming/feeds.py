"""File stream sources and helpers for replaying historical data through a streaming job."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.operators.selection import time_slices
from candlemill.sources.folders import new_workspace, parquet_writer

# Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "1 minute"}``.
Trigger = Mapping[str, Any]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def read_parquet_stream(
    spark: SparkSession, landing_dir: str, schema: str
) -> DataFrame:
    """Stream Parquet files from a landing directory with an explicit schema."""
    return spark.readStream.schema(schema).parquet(landing_dir)


def for_each_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that checkpoints to ``<output_dir>/checkpoint``.

    Spark reprocesses the uncommitted micro-batch on restart, so ``batch_fn`` must be idempotent.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(batch_fn)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()


def replay(
    history: DataFrame,
    schema: str,
    arrival_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_batches: int = 3,
) -> None:
    """Backfill a streaming job with all of ``history``, in batches ordered by ``arrival_col``.

    Each batch is written to a landing directory as multiple files. The job then resumes from its
    checkpoint, processes the new files and stops, as it would in a scheduled run.
    """
    spark = history.sparkSession
    landing_dir = new_workspace(spark, "inbox")
    arrival_micros = F.unix_micros(arrival_col)
    quantiles = [batch / n_batches for batch in range(1, n_batches)]
    bounds = history.select(arrival_micros.alias("moment")).approxQuantile(
        "moment", quantiles, 0.01
    )
    for batch in time_slices(
        history, arrival_col, [F.timestamp_micros(F.lit(int(b))) for b in bounds]
    ):
        parquet_writer(batch).save(landing_dir, mode="append")
        start_query(read_parquet_stream(spark, landing_dir, schema)).awaitTermination()
