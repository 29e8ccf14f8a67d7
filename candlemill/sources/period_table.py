"""A merge-on-read Parquet table partitioned by calendar period."""

import json
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.functions.times import nests_in, time_bucket, utc_date
from candlemill.sources.folders import (
    list_partition_values,
    read_marker,
    create_local_dataframe,
    write_note,
)
from candlemill.sources.tables import write_by_folder

# Number of layers at one compaction level that are compacted into one layer at the next level.
FAN_IN = 8

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. Used as the resolver for append-only tables."""
    return rows


def keep_latest_by(*keys: str) -> Transform:
    """Return an upsert resolver that keeps the row from the latest layer for each key."""

    def resolve(rows: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*rows.drop(*keys).columns), "layer").alias("newest")
        return rows.groupBy(*keys).agg(latest).select(*keys, "newest.*")

    return resolve


@dataclass(frozen=True)
class PeriodPartitionedTable:
    """A table with ``symbol`` and ``time`` columns, stored in ``data/layer=<n>/period=<first day>``.

    Each merge writes only the incoming rows, as a new layer. When a period has several layers,
    reads reconcile their rows with ``resolve``, whose input includes the ``layer`` column. Small
    layers are compacted into larger ones, so a row is rewritten once per 8x growth of its period.

    Layers are immutable and become visible only once a manifest lists them, so readers always see
    a complete snapshot, even after an interrupted write. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    resolve: Transform
    period: str = "Monthly"

    def __post_init__(self) -> None:
        if not nests_in("Daily", self.period):
            raise ValueError(f"a table's periods must be whole days, not {self.period}")

    def period_of(self, time: str = "time") -> Column:
        """Return the partition value for a timestamp: its period's start date, as a string."""
        return utc_date(time_bucket(time, self.period)).cast("string")

    def read(
        self, periods: Sequence[str] | None = None, keep: Transform = unchanged
    ) -> DataFrame:
        """Read the table, or only ``periods``. ``keep`` filters keys before version resolution."""
        layers = self._manifest()["layers"]
        selected = (
            layers
            if periods is None
            else {p: layers[p] for p in periods if p in layers}
        )
        single_layer_df = self._scan(
            {p: entries for p, entries in selected.items() if len(entries) == 1}
        )
        multi_layer_df = self._scan(
            {p: entries for p, entries in selected.items() if len(entries) > 1}
        )
        return self._stored(keep(single_layer_df)).unionByName(
            self._stored(self.resolve(keep(multi_layer_df)))
        )

    def merge(self, change: str, rows: DataFrame) -> list[str]:
        """Merge ``rows`` (one version per key) exactly once and return the affected periods.

        ``change`` is an idempotency key. The write is skipped if it matches the most recent merge,
        so a caller can safely retry a merge whose outcome is unknown.
        """
        manifest = self._manifest()
        if manifest["change"] != change:
            affected_periods = self._write_layer(rows, manifest)
            for period in affected_periods:
                manifest["layers"].setdefault(period, []).append(
                    [manifest["commit"], 0]
                )
            self._commit(
                manifest := manifest | {"change": change, "touched": affected_periods}
            )
        self._fold(manifest)
        return manifest["touched"]

    def _fold(self, manifest: dict) -> None:
        """Repeatedly compact each period's latest ``FAN_IN`` layers while they share a level."""
        layers = manifest["layers"]
        while to_compact := {
            period: entries[-FAN_IN:]
            for period, entries in layers.items()
            if len(entries) >= FAN_IN and entries[-FAN_IN][1] == entries[-1][1]
        }:
            self._write_layer(self.resolve(self._scan(to_compact)), manifest)
            for period, compacted in to_compact.items():
                layers[period][-FAN_IN:] = [[manifest["commit"], compacted[0][1] + 1]]
            self._commit(manifest)

    def _write_layer(self, rows: DataFrame, manifest: dict) -> list[str]:
        manifest["commit"] += 1
        layer_dir = f"{self.path}/data/layer={manifest['commit']}"
        layer_df = self._stored(rows).withColumn("period", self.period_of())
        write_by_folder(
            layer_df, layer_dir, ["period"], ["symbol", "time"], keep_others=False
        )
        return list_partition_values(self.spark, layer_dir, "period")

    def _scan(self, layers: Mapping[str, list]) -> DataFrame:
        schema = f"{self.schema}, layer bigint"
        base_path = f"{self.path}/data"
        paths = [
            f"{base_path}/layer={n}/period={day}"
            for day in layers
            for n, _ in layers[day]
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*paths).drop("period")

    def _stored(self, rows: DataFrame) -> DataFrame:
        return rows.select(StructType.fromDDL(self.schema).fieldNames())

    def _manifest(self) -> dict:
        """Load the newer of the two manifests, skipping any that is missing or partially written."""
        manifests = [{"commit": 0, "change": None, "touched": [], "layers": {}}]
        for slot in (0, 1):
            with suppress(json.JSONDecodeError):
                manifests.append(
                    json.loads(read_marker(self.spark, f"{self.path}/_manifest_{slot}"))
                )
        return max(manifests, key=lambda manifest: manifest["commit"])

    def _commit(self, manifest: dict) -> None:
        slot = manifest["commit"] % 2
        write_note(self.spark, f"{self.path}/_manifest_{slot}", json.dumps(manifest))
