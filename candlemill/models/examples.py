"""The form in which labelled rows are handed to tasks."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.lookups import Lookup


def sample_id() -> Column:
    """What identifies an example within its pair: its time in epoch microseconds."""
    return F.unix_micros("time").alias("sample_id")


def as_single_segment(rows: DataFrame) -> DataFrame:
    """Rows shaped like those of ``time_series_split``, with fold 0 training on all of them.

    A fit asks only which row comes first, so the others get no ``pos`` and none has to be moved.
    """
    if "segment" not in rows.columns:
        timed = rows.where(F.isnotnull("time"))
        extent = F.count("*").alias("n_rows"), F.min("time").alias("_earliest")
        sized = Lookup.computed(timed.groupBy("symbol").agg(*extent)).join(
            timed, ["symbol"]
        )
        rows = sized.withColumn("pos", F.when(F.expr("time = _earliest"), 0)).drop(
            "_earliest"
        )
    return rows.withColumn("segment", F.lit(0))


def class_counts(rows: DataFrame) -> tuple[int, int]:
    """The number of rows, and of those with label 1."""
    return tuple(rows.agg(F.count("*"), F.count_if(F.col("label") == 1)).first())


def tree_inputs(inputs: Sequence[str]) -> list[Column]:
    """The inputs in single precision, so that no tree splits on mere rounding noise."""
    return [F.expr(f"float(`{name}`) as `{name}`") for name in inputs]


def input_matrix(table: pa.Table, inputs: Sequence[str]) -> np.ndarray:
    """The named columns side by side, one row per example."""
    return np.column_stack([table[name].to_numpy() for name in inputs])


class Examples(NamedTuple):
    """A task's rows in time order, so that results don't depend on how they were shuffled."""

    sample_id: np.ndarray
    segment: np.ndarray
    x: np.ndarray
    y: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, inputs: Sequence[str]) -> "Examples":
        table = table.sort_by("sample_id")
        ids, segment, y = (
            table[name].to_numpy() for name in ("sample_id", "segment", "label")
        )
        return cls(ids, segment, input_matrix(table, inputs), y)

    def training(self, fold: int) -> "Examples":
        return self._where(self.segment <= fold)

    def validation(self, fold: int) -> "Examples":
        return self._where(self.segment == fold + 1)

    def _where(self, chosen: np.ndarray) -> "Examples":
        return self._make(column[chosen] for column in self)
