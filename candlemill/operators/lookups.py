"""Skew-resistant joins of a large table to a per-symbol summary of any size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.sources.folders import materialize

# Summaries hold at most a few hundred bytes per row, so this keeps a broadcast under about 100 MB.
BROADCAST_ROWS = 250_000
N_SALT_BUCKETS = 64


@dataclass(frozen=True)
class Lookup:
    """A summary table and its row count."""

    table: DataFrame
    n_rows: int

    @classmethod
    def stored(cls, table: DataFrame) -> "Lookup":
        """Create a lookup from a table that is cheap to read twice."""
        return cls(table, table.count())

    @classmethod
    def computed(cls, summary: DataFrame) -> "Lookup":
        """Create a lookup from an expensive summary, materializing it to avoid recomputation."""
        return cls.stored(materialize(summary, "lookup"))

    def join(self, rows: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``rows`` to the summary with an inner, left, semi or anti join.

        A summary of up to ``BROADCAST_ROWS`` rows is broadcast to avoid shuffling ``rows``. A
        larger one is replicated per salt bucket. Rows are salted by input partition ID, which
        spreads even exact duplicates.
        """
        if self.n_rows <= BROADCAST_ROWS:
            return rows.join(F.broadcast(self.table), list(on), how)
        salted_df = rows.withColumn("_salt", F.spark_partition_id() % N_SALT_BUCKETS)
        replicated_df = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(N_SALT_BUCKETS - 1)))
        )
        return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
