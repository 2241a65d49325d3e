"""A warehouse: a directory of tables on storage shared by all executors."""

import copy
import json
from collections.abc import Callable, Collection
from dataclasses import asdict
from datetime import date, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake.functions import clock
from docklake.network import PARIS, Network
from docklake.sources import schemas
from docklake.sources.catalog import RAW_ARCHIVE, RAW_SNAPSHOTS
from docklake.sources.storage import (
    FileSystem,
    exact_path_glob,
    parquet_stream,
    new_scratch_path,
)
from docklake.sources.table import Table, TableSpec

_SETTINGS_FILE = "settings.json"
_ADOPTED_DIR = "adopted"
_SET_UP, _COMPLETE = "_SET_UP", "complete"


class MissingLineageError(RuntimeError):
    """Raised when rows to be read in place lack a source file name or an ingest time."""


class WarehouseNotInitializedError(RuntimeError):
    """Raised when warehouse setup has not run or did not complete."""


class Warehouse:
    """The tables of one ``network`` under ``root``, accessed as ``warehouse[spec]``.

    ``history`` adopts snapshot rows that were loaded before the warehouse existed. They are treated as part of
    the raw table but are read in place, so adopting years of snapshots copies no data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: DataFrame | None = None,
        network: Network = PARIS,
    ) -> None:
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualify(root)
        self.history = history
        self.network = network
        self._history_path: str | None = None
        self._loaded_by: datetime | None = None

    @classmethod
    def configure(
        cls,
        spark: SparkSession,
        root: str,
        network: Network = PARIS,
        history_path: str | None = None,
    ) -> Self:
        """Persist the settings that :meth:`open` reads in later runs, then open the warehouse."""
        history_path = history_path and FileSystem(spark, history_path).qualify(
            history_path
        )
        lacks_lineage = F.isnull("file_name") | F.isnull("ingest_time")
        if (
            history_path
            and not _read_adopted_snapshots(spark, history_path)
            .filter(lacks_lineage)
            .isEmpty()
        ):
            raise MissingLineageError(
                f"{history_path} has rows without lineage; import them and fill it in instead"
            )
        settings = json.dumps(
            {"network": asdict(network), "history": history_path}, default=str, indent=2
        )
        FileSystem(spark, root).write_text(f"{root}/{_SETTINGS_FILE}", settings)
        return cls.open(spark, root)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Open the warehouse under ``root`` with its stored settings, or with the defaults if it has none."""
        warehouse = cls(spark, root)
        if settings_json := warehouse.files.read_text(warehouse.folder(_SETTINGS_FILE)):
            settings = json.loads(settings_json)
            network = settings["network"]
            warehouse.network = Network(
                **network | {"reports_after": clock.utc(network["reports_after"])}
            )
            if path := settings["history"]:
                warehouse.history, warehouse._history_path = (
                    _read_adopted_snapshots(spark, path),
                    path,
                )
        return warehouse

    @classmethod
    def scratch(cls, spark: SparkSession, history: DataFrame | None = None) -> Self:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"), history)

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.files, self.root, spec)

    def folder(self, name: str) -> str:
        """Return the path for non-table artifacts such as models, exports and stream checkpoints."""
        return f"{self.root}/{name}"

    def as_of(self, timestamp: datetime) -> Self:
        """Return a view of the same tables with only the raw rows loaded by ``timestamp``, for point-in-time runs."""
        view = copy.copy(self)
        view._loaded_by = timestamp
        return view

    def snapshots(self, since: datetime | None = None) -> DataFrame:
        """Return the adopted, archived and active raw rows, optionally only those ingested at or after ``since``."""
        time_range = since, self._loaded_by
        df = self[RAW_SNAPSHOTS].since(*time_range)
        archive = self[RAW_ARCHIVE]
        if archive.is_written():
            df = df.unionByName(archive.since(*time_range))
        if self.history is not None:
            df = df.unionByName(
                self.history.filter(clock.is_in_time_range("ingest_time", *time_range))
            )
        return df

    def snapshots_on(self, days: Collection[date]) -> DataFrame:
        """Return the raw rows ingested on the given days."""
        df = self[RAW_SNAPSHOTS].read(days).unionByName(self[RAW_ARCHIVE].read(days))
        return (
            df
            if self.history is None
            else df.unionByName(
                self.history.filter(clock.is_on_dates("ingest_time", days))
            )
        )

    def snapshot_stream(self) -> DataFrame:
        """Stream all raw rows at least once. Rows are emitted again when their partition is archived or rewritten."""
        stream_df = self[RAW_SNAPSHOTS].stream().unionByName(self[RAW_ARCHIVE].stream())
        if self.history is None:
            return stream_df
        if self._history_path is None:
            raise ValueError(
                "adopted rows can be streamed only from the path that the warehouse is configured with"
            )
        return stream_df.unionByName(
            parquet_stream(
                self.spark, schemas.SNAPSHOTS, exact_path_glob(self._history_path)
            )
        )

    def extend(
        self,
        spec: TableSpec,
        transform: Callable[[DataFrame], DataFrame],
        summary_df: DataFrame | None = None,
    ) -> Table:
        """Incrementally refresh a table whose daily partitions are ``transform`` applied to that day's raw rows.

        Only days whose raw files have changed since the last refresh are recomputed, whichever writer changed them.
        If given, ``summary_df`` replaces the raw table and the archive in a full rebuild, so it must contain
        everything ``transform`` needs.
        """
        table = self[spec].recover()
        current_versions = self._raw_versions()
        previous_versions = json.loads(
            self.files.read_text(self._built_from(spec)) or "{}"
        )
        if previous_versions.get(_ADOPTED_DIR) != current_versions[
            _ADOPTED_DIR
        ] or not self.files.exists(table.path):
            table.replace(
                transform(
                    self.snapshots()
                    if summary_df is None
                    else self._with_history(summary_df)
                )
            ).create()
        elif changed_days := {
            date.fromisoformat(day)
            for day, _ in previous_versions.items() ^ current_versions.items()
        }:
            table.replace_days(transform(self.snapshots_on(changed_days)), changed_days)
        if previous_versions != current_versions:
            self.files.write_text(self._built_from(spec), json.dumps(current_versions))
        return table

    def mark_extended(self, spec: TableSpec) -> None:
        """Mark an incremental table as up to date after the raw table's writer has refreshed it directly."""
        self.files.write_text(self._built_from(spec), json.dumps(self._raw_versions()))

    def is_set_up(self) -> bool:
        """Return whether the last setup completed."""
        return self.files.read_text(self.folder(_SET_UP)) == _COMPLETE

    def require_set_up(self) -> None:
        """Raise :class:`WarehouseNotInitializedError` unless the last setup completed."""
        if not self.is_set_up():
            raise WarehouseNotInitializedError(
                f"{self.root} is not set up; nothing was done"
            )

    def mark_set_up(self, complete: bool) -> None:
        """Record that setup has started or completed."""
        self.files.write_text(
            self.folder(_SET_UP), _COMPLETE if complete else "started"
        )

    def _with_history(self, summary_df: DataFrame) -> DataFrame:
        """Like :meth:`snapshots`, but with a summary in place of the stored rows."""
        df = (
            summary_df
            if self.history is None
            else summary_df.unionByName(self.history, allowMissingColumns=True)
        )
        return df.filter(clock.is_in_time_range("ingest_time", None, self._loaded_by))

    def _built_from(self, spec: TableSpec) -> str:
        return self.folder(f"_built_from/{spec.name}.json")

    def _raw_versions(self) -> dict[str, str]:
        active = self[RAW_SNAPSHOTS].versions()
        archived = self[RAW_ARCHIVE].versions()
        versions_by_day = {
            str(day): f"{active.get(day, '')}/{archived.get(day, '')}"
            for day in active | archived
        }
        return versions_by_day | {_ADOPTED_DIR: self._history_path or ""}


def _read_adopted_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(schemas.SNAPSHOTS)
        .parquet(path)
        .select(*schemas.LOADED_COLUMNS)
    )
