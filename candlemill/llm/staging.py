"""Intermediate tables staged in the cluster's shared storage, so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from candlemill.session import setting
from candlemill.sources.folders import new_workspace


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, clean up each action's shuffle files as soon as it completes."""
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        yield


def write_and_reload(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``rows`` as Parquet to the new directory ``path`` and read them back."""
    with freeing_shuffles(rows.sparkSession):
        rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Compute ``rows`` once and persist them to shared storage for downstream steps."""
    return write_and_reload(rows, new_workspace(rows.sparkSession, label), **options)
