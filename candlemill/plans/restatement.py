"""Versioned feature table, restated per series when late or corrected klines arrive."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions.prices import COMMISSION_TOLERANCE
from candlemill.operators.features import feature_rows, unscaled_features
from candlemill.operators.lookups import Lookup
from candlemill.operators.scaling import Scaler, fit_scaler
from candlemill.operators.selection import split_at, training
from candlemill.operators.series import Series
from candlemill.plans.ingest import latest_bars
from candlemill.schemas import (
    BAR_KEYS,
    OHLCV_COLUMNS,
    FEATURE_TABLE_COLUMNS,
    MODEL_INPUTS,
    SERIES_KEYS,
)
from candlemill.session import limit_codegen_method_size
from candlemill.sources.folders import (
    exists,
    materialize,
    list_partition_values,
    create_local_dataframe,
    write_note,
)
from candlemill.sources.period_table import (
    PeriodPartitionedTable,
    Transform,
    keep_latest_by,
)
from candlemill.sources.tables import (
    restore_empty_partition_values,
    save_table,
    write_by_folder,
)

_SERIES_COLUMNS = list(SERIES_KEYS)
# Time is the first join key: Spark sorts by the keys, and time resolves comparisons sooner than symbol.
_BAR_KEYS = ["time", *SERIES_KEYS]
_SUMMARY_SCHEMAS = {
    "catalog": "symbol string, split string, revision int",
    "scaler": schemas.SCALER,
}
# Group about four years of a series per task to limit the file count without shuffling wide rows.
_GROUPED_BLOCKS_SPEC = Series(blocks_together=64)


@dataclass(frozen=True)
class RestatedFeatures:
    """A bar store under ``path`` and its feature table, with one revision per batch of klines.

    Changing a bar affects all later indicators in its series and, for a training bar, its pair's
    scaler. Each batch therefore recomputes the series with changed bars, plus all series of any
    pair with changed training bars. Other series are neither read nor written.

    Recomputed series are written to a new partition, ``features/revision=<n>``. Each batch has a
    catalog mapping every series to its current revision, committed by a marker in ``done``. Readers
    never see a partial table, and earlier snapshots stay readable. Only one job may write at a time.
    """

    spark: SparkSession
    path: str
    train_end: date
    commission_tol: float = COMMISSION_TOLERANCE

    @property
    def bars(self) -> PeriodPartitionedTable:
        """The bar store; a bar's ``revision`` is the batch that last changed its values."""
        schema = f"{schemas.BARS}, revision int"
        return PeriodPartitionedTable(
            self.spark, f"{self.path}/bars", schema, keep_latest_by(*BAR_KEYS), "Yearly"
        )

    @property
    def revision(self) -> int:
        """The latest committed revision: 0 after the initial load, and -1 before it."""
        commit_dir = f"{self.path}/done"
        revisions = (
            list_partition_values(self.spark, commit_dir, "revision")
            if exists(self.spark, commit_dir)
            else []
        )
        return max(map(int, revisions), default=-1)

    def start(self, bars: DataFrame) -> None:
        """Write clean bars and their feature table as revision 0, unless already committed."""
        if self.revision < 0:
            with limit_codegen_method_size(self.spark):
                self._restate(0, bars)

    def deliver(self, batch_id: int, lines: DataFrame) -> None:
        """Upsert a batch of raw klines into the bar store and restate the affected series.

        Batch IDs are consecutive, starting at 1. A committed batch is skipped, and an interrupted
        batch is completed by retrying it.
        """
        if batch_id <= (last_committed := self.revision):
            return
        if batch_id != last_committed + 1 or last_committed < 0:
            raise ValueError(
                f"delivery {batch_id} can't follow revision {last_committed}"
            )
        with limit_codegen_method_size(self.spark):
            incoming = materialize(
                split_at(latest_bars(lines), self.train_end), "incoming"
            )
            (periods,) = incoming.agg(F.collect_set(self.bars.period_of())).first()
            stored = self.bars.read(
                periods,
                _make_series_filter(incoming.select(_SERIES_COLUMNS).distinct()),
            )
            self._restate(
                batch_id, incoming.join(stored, [*_BAR_KEYS, *OHLCV_COLUMNS], "anti")
            )

    def read(self, revision: int | None = None) -> DataFrame:
        """Read the feature table as of a revision (default: latest), with each row's ``revision``."""
        catalog = self._summary("catalog", self._checked(revision))
        root = f"{self.path}/features"
        schema = f"{schemas.FEATURE_TABLE}, revision int"
        (revisions,) = catalog.agg(F.collect_set("revision")).first()
        if not revisions:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", root)
        features_df = restore_empty_partition_values(
            reader.parquet(*(f"{root}/revision={n}" for n in revisions))
        )
        # Combine all three partition columns into one join key so Spark prunes superseded series.
        partition_key = F.concat_ws(
            "/", "revision", F.octet_length("symbol"), *_SERIES_COLUMNS
        ).alias("folder")
        active_partitions = Lookup.stored(
            catalog.where("revision >= 0").select(partition_key)
        )
        snapshot_df = active_partitions.join(
            features_df.select("*", partition_key), ["folder"], "semi"
        )
        return snapshot_df.select(*FEATURE_TABLE_COLUMNS, "revision")

    def changes(self, since: int = 0) -> DataFrame:
        """Compare revision ``since`` with the latest, returning every row present in either.

        The ``outcome`` is ``added``, ``removed``, ``relabelled`` or ``retained``. Each row also has
        its ``old_label``, its latest values, and the ``revision`` that last recomputed its series.
        """
        old_df = self.read(since)
        latest_revision = self.revision
        value_columns = (
            F.array(*MODEL_INPUTS).alias("features"),
            "forward_return",
            "label",
        )
        new_df = self.read(latest_revision).select(
            *BAR_KEYS, "revision", *value_columns
        )
        is_restated = F.col("revision") > since
        join_keys = [*_BAR_KEYS, "revision"]
        old_labels = old_df.select(*BAR_KEYS, F.col("label").alias("old_label"))
        restated_series = Lookup.stored(
            self._summary("catalog", latest_revision).where(is_restated)
        )
        superseded_labels = restated_series.join(old_labels, _SERIES_COLUMNS)
        unchanged_df = new_df.where(~is_restated).withColumn(
            "old_label", F.col("label")
        )
        outcome = (
            F.when(F.isnull("old_label"), "added")
            .when(F.isnull("label"), "removed")
            .when(F.col("old_label") != F.col("label"), "relabelled")
            .otherwise("retained")
        )
        diff_df = superseded_labels.join(
            new_df.where(is_restated), join_keys, "full"
        ).unionByName(unchanged_df)
        return diff_df.select(
            *BAR_KEYS, outcome.alias("outcome"), *diff_df.drop(*BAR_KEYS).columns
        )

    def _restate(self, revision: int, new_bars: DataFrame) -> None:
        """Upsert bars and recompute features. Changes are read from the store so retries are idempotent."""
        affected_periods = self.bars.merge(
            str(revision), new_bars.withColumn("revision", F.lit(revision))
        )
        merged = self.bars.read(
            affected_periods, lambda bars: bars.where(F.col("revision") == revision)
        )
        changed_series = materialize(
            merged.select(_SERIES_COLUMNS).distinct(), "changed-series"
        )
        restated_series = self._save_catalog(revision, changed_series).where(
            F.col("revision") == revision
        )
        statistics = self._summary("scaler", revision - 1).join(
            training(changed_series), "symbol", "anti"
        )
        if changed_series.isEmpty():
            self._save_summary("scaler", revision, statistics)
        else:
            unscaled = unscaled_features(
                self.bars.read(keep=_make_series_filter(restated_series)),
                series=_GROUPED_BLOCKS_SPEC,
            )
            statistics = statistics.union(fit_scaler(training(unscaled)))
            scaler = Scaler(self._save_summary("scaler", revision, statistics))
            features_df = feature_rows(unscaled, scaler, self.commission_tol)
            output_dir = f"{self.path}/features/revision={revision}"
            write_by_folder(
                features_df,
                output_dir,
                _SERIES_COLUMNS,
                ["time"],
                keep_others=False,
                grouped=True,
            )
        write_note(self.spark, f"{self.path}/done/revision={revision}")

    def _save_catalog(self, revision: int, changed_series: DataFrame) -> DataFrame:
        """Save a catalog assigning ``revision`` to changed series and those whose scaler changes."""
        catalog = self._summary("catalog", revision - 1)
        rescaled = catalog.join(training(changed_series), "symbol", "semi").select(
            _SERIES_COLUMNS
        )
        entries = catalog.union(
            changed_series.union(rescaled).withColumn("revision", F.lit(revision))
        )
        latest = entries.groupBy(_SERIES_COLUMNS).agg(
            F.max("revision").alias("revision")
        )
        return self._save_summary("catalog", revision, latest)

    def _save_summary(self, name: str, revision: int, rows: DataFrame) -> DataFrame:
        return save_table(rows, f"{self.path}/{name}", str(revision))

    def _summary(self, name: str, revision: int) -> DataFrame:
        """Read the catalog or the scaler statistics for all pairs as of ``revision``."""
        if revision < 0:
            return create_local_dataframe(self.spark, [], _SUMMARY_SCHEMAS[name])
        return self.spark.read.schema(_SUMMARY_SCHEMAS[name]).parquet(
            f"{self.path}/{name}/{revision}"
        )

    def _checked(self, revision: int | None) -> int:
        last_committed = self.revision
        if revision is not None and not 0 <= revision <= last_committed:
            raise ValueError(f"there is no finished revision {revision}")
        return last_committed if revision is None else revision


def _make_series_filter(series: DataFrame) -> Transform:
    return partial(
        Lookup.stored(series.select(_SERIES_COLUMNS)).join,
        on=_SERIES_COLUMNS,
        how="semi",
    )
