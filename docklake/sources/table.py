"""Crash-safe Parquet table writes that never lose or duplicate rows.

A table is a plain Parquet folder that any tool can read, partitioned by ``day=yyyy-MM-dd`` if it grows
over time. Each change is first written to a staging folder and committed with a marker file. Only then
is it published: new files are moved in, and Spark overwrites the replaced partitions. A crash before the
commit marker is written leaves the table unchanged. After a later crash, the next writer republishes.

Only one writer per table is supported at a time.
"""

import hashlib
import json
import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR, UTC, date, datetime
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from docklake.functions import clock
from docklake.parallel import run_in_parallel
from docklake.sources.storage import (
    FileSystem,
    OwnFolder,
    parquet_stream,
    unsorted_writes,
)

log = logging.getLogger(__name__)

DAY_COLUMN = "day"
# Default partition for rows with a null timestamp or date.
NULL_DATE_PARTITION = date(1970, 1, 1)
SMALL_FILE_BYTES = 4 * 2**20
# Maximum bytes buffered in memory for each of a task's open files.
_OPEN_ROW_GROUP_BYTES = 16 * 2**20
_ROWS = "rows"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"
_WHOLE_TABLE = "all rows"


class UnfinishedWriteError(RuntimeError):
    """Raised when a committed write is not fully published, so a reader could see partial data."""


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    Attributes:
        name: The table's folder in the warehouse.
        schema: The schema as a DDL string.
        key: The primary key columns, if any.
        day_of: The timestamp or date column whose UTC date partitions the table.
        usual_years: Years partitioned by day. Other years get one partition each, so outliers don't each add a folder.
        compact: Whether writes rebalance each partition into a few evenly sized files, at the cost of a shuffle.
        bulky: Columns with runs of large, repeated values to dictionary-encode. Without runs, they are stored in full.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    day_of: str | None = None
    usual_years: range | None = None
    compact: bool = True
    bulky: tuple[str, ...] = ()

    @property
    def write_options(self) -> dict[str, str]:
        """Parquet options that keep ``bulky`` columns dictionary-encoded, so readers also hold each value only once.

        Parquet falls back to plain encoding if a dictionary exceeds its limit, so raise it and keep row groups small.
        """
        if not self.bulky:
            return {}
        return {
            "compression": "zstd",
            "parquet.dictionary.page.size": str(16 * 2**20),
            "parquet.block.row.count.limit": "500000",
            **{
                f"parquet.column.statistics.enabled#{name}": "false"
                for name in self.bulky
            },
        }


class Table:
    """A warehouse table. Writes select the table's columns by name and ignore extra columns."""

    def __init__(
        self, spark: SparkSession, files: FileSystem, root: str, spec: TableSpec
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._files = files
        self._staging = f"{root}/_staging/{spec.name}"

    @cached_property
    def schema(self) -> StructType:
        """The table schema, excluding the partition column."""
        return StructType.fromDDL(self.spec.schema)

    # Reading

    def is_written(self) -> bool:
        """Return whether the table has any data file or partition."""
        return any(
            not name.startswith(("_", ".")) for name in self._files.names(self.path)
        )

    def days(self, since: date = date.min) -> list[date]:
        """Return the existing partition dates on or after ``since``, oldest first."""
        return [day for day in self._days_in(self.path) if day >= since]

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the distinct partition dates of ``df``. At most one row per day is collected to the driver."""
        return sorted(row[0] for row in df.select(self._day()).distinct().collect())

    def versions(self) -> dict[date, str]:
        """Return a hash of each partition's file names. Spark never reuses a name, so every write changes the hash."""
        files_by_day = {
            day: self._files.names(_partition_path(self.path, day))
            for day in self.days()
        }
        return {
            day: hashlib.sha256("/".join(names).encode()).hexdigest()[:16]
            for day, names in files_by_day.items()
        }

    def scattered_days(self) -> list[date]:
        """Return the partitions that need compaction: those with multiple files and a small average file size."""
        usage = {
            day: self._files.usage(_partition_path(self.path, day))
            for day in self.days()
        }
        return [
            day
            for day, (count, size) in usage.items()
            if count > 1 and size < count * SMALL_FILE_BYTES
        ]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions in ``days`` without listing the files of the others."""
        if self._unpublished():
            raise UnfinishedWriteError(
                f"{self.spec.name} is being written, or its job stopped and must run again"
            )
        if days is None:
            return self._scan([self.path] if self._files.exists(self.path) else [])
        return self._scan_days(self.path, days)

    def since(self, start: datetime | None, end: datetime | None = None) -> DataFrame:
        """Read the rows whose ``day_of`` value is between ``start`` and ``end``, inclusive. None means unbounded."""
        start_day = start.astimezone(UTC).date() if start else date.min
        end_day = end.astimezone(UTC).date() if end else date.max
        df = self.read(day for day in self.days(start_day) if day <= end_day)
        return df.filter(clock.is_in_time_range(self.spec.day_of, start, end))

    def stream(self) -> DataFrame:
        """Read the table as a stream of the files added to it.

        Missing files are ignored because the rows of a rewritten partition are redelivered in new files.
        """
        return parquet_stream(
            self.spark, self.spec.schema, self.create().path, ignoreMissingFiles="true"
        )

    def latest(self, column: str) -> datetime | None:
        """Return a column's maximum timestamp, or None. For the ``day_of`` column, scan only the latest partition."""
        partition_filters = (
            [[day] for day in reversed(self.days())]
            if column == self.spec.day_of
            else [None]
        )
        for days in partition_filters:
            (max_timestamp,) = clock.collect_utc_timestamps(
                self.read(days), F.max(column)
            )
            if max_timestamp:
                return max_timestamp
        return None

    # Writing

    def create(self) -> Self:
        """Create an empty table if it does not exist."""
        self._files.make_folder(self.path)
        return self

    def recover(self) -> Self:
        """Publish any write committed by an interrupted run. Its staging folder is marked as published and kept."""
        for stage in self._unpublished():
            log.warning("%s: finishing the write of a run that stopped", self.spec.name)
            self._publish(stage)
            self._files.write_text(f"{stage}/{_PUBLISHED}", "")
        return self

    def append(self, df: DataFrame) -> Self:
        """Append ``df``. The write is all-or-nothing, even if the job is interrupted."""
        return self._commit(self._stage(df), replaces=[])

    def append_missing(self, df: DataFrame, days: Iterable[date] | None = None) -> Self:
        """Append the rows whose key does not exist yet, checking only ``days`` if given. No file is rewritten."""
        if self.recover().is_written():
            df = df.join(self.read(days), list(self.spec.key), "left_anti")
        return self.append(df)

    def replace(self, df: DataFrame) -> Self:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        stage = self._stage(df)
        return self._commit(stage, replaces=[_WHOLE_TABLE] if self.is_written() else [])

    def replace_days(self, df: DataFrame, days: Iterable[date]) -> Self:
        """Delete the existing rows in ``days`` and append ``df``. Other partitions keep their files."""
        stage = self._stage(df)
        return self._commit(stage, replaces=set(days).intersection(self.days()))

    def replace_between(
        self,
        df: DataFrame,
        start: datetime,
        end: datetime,
        days: Iterable[date] | None = None,
    ) -> Self:
        """Delete the existing rows from ``start`` through ``end``, limited to ``days`` if given, and append ``df``."""
        stage = self._stage(df)
        days = set(clock.date_range(start, end) if days is None else days).intersection(
            self.days()
        )
        if days:
            self._add(
                stage,
                self.read(days).filter(
                    ~clock.is_in_time_range(self.spec.day_of, start, end)
                ),
            )
        return self._commit(stage, replaces=days)

    def upsert(self, df: DataFrame) -> Self:
        """Upsert ``df`` by key, replacing the matching rows and inserting the rest.

        The key must include the ``day_of`` column. ``df`` is evaluated once, and only the
        affected partitions are rewritten.
        """
        stage = self._stage(df)
        key_columns = list(self.spec.key)
        staged_path = f"{stage.path}/{_ROWS}"
        days = set(self._days_in(staged_path)).intersection(self.days())
        if days:
            new_keys_df = self._scan_days(staged_path, days).select(*key_columns)
            # Force a sort-merge join: keys compress so well that file size badly underestimates broadcast size.
            self._add(
                stage,
                self.read(days).join(
                    new_keys_df.hint("merge"), key_columns, "left_anti"
                ),
            )
        return self._commit(stage, replaces=days)

    def merge(
        self,
        df: DataFrame,
        days: Iterable[date],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> Self:
        """Rewrite ``days`` as ``merge_fn(existing_df, df)``. They must include every existing partition of ``df``."""
        existing_days = set(days).intersection(self.recover().days())
        df = df.to(self.schema)
        return self.replace_days(
            merge_fn(self.read(existing_days), df) if existing_days else df,
            existing_days,
        )

    # Files and partitions

    def _day(self) -> Column:
        """Return the expression for a row's partition date."""
        column = self.spec.day_of
        day = (
            F.col(column)
            if self.schema[column].dataType == DateType()
            else clock.utc_date(column)
        )
        if years := self.spec.usual_years:
            year = F.least(F.greatest(F.year(day), F.lit(MINYEAR)), F.lit(MAXYEAR))
            day = F.when(year.between(years[0], years[-1]), day).otherwise(
                F.make_date(year, F.lit(1), F.lit(1))
            )
        return F.coalesce(day, F.lit(NULL_DATE_PARTITION))

    def _days_in(self, folder: str) -> list[date]:
        partitions = (name.partition("=") for name in self._files.names(folder))
        return [
            date.fromisoformat(value)
            for column, _, value in partitions
            if column == DAY_COLUMN
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        df = self.spark.read.schema(self.spec.schema).parquet(*paths).drop(DAY_COLUMN)
        # An always-false filter marks the relation as empty, so the optimiser can prune unions and joins on it.
        return df if paths else df.filter("false")

    def _scan_days(self, folder: str, days: Iterable[date]) -> DataFrame:
        existing_days = set(days).intersection(self._days_in(folder))
        return self._scan(
            [_partition_path(folder, day) for day in sorted(existing_days)]
        )

    def _write(
        self, df: DataFrame, path: str, mode: str, compact: bool = False, **options: str
    ) -> None:
        """Write ``df`` using the table's schema and partitioning."""
        options |= self.spec.write_options
        if not self.spec.day_of:
            df.to(self.schema).write.options(**options).parquet(path, mode)
            return
        # Reuse an existing partition column: if the input is already sorted by it, the writer skips its sort.
        output_df = (
            df if DAY_COLUMN in df.columns else df.withColumn(DAY_COLUMN, self._day())
        )
        output_df = output_df.to(
            StructType([*self.schema, StructField(DAY_COLUMN, DateType())])
        )
        if compact:
            # Unlike repartition, rebalance splits a skewed partition across as many tasks as it needs.
            output_df = output_df.hint("rebalance", DAY_COLUMN)
        writer = output_df.write.options(**options).partitionBy(DAY_COLUMN)
        if compact or self.spec.bulky:
            writer.parquet(path, mode)
            return
        # Each task processes a whole input split here, and sorting would buffer many times its on-disk size.
        with unsorted_writes(df.sparkSession):
            writer.option("parquet.block.size", _OPEN_ROW_GROUP_BYTES).parquet(
                path, mode
            )

    # Staging and publishing

    def _unpublished(self) -> list[str]:
        """Return the staging folders of writes that are committed but may not be fully published."""
        stages = (
            f"{self._staging}/{name}" for name in self._files.names(self._staging)
        )
        exists = self._files.exists
        return [
            stage
            for stage in stages
            if exists(f"{stage}/{_READY}") and not exists(f"{stage}/{_PUBLISHED}")
        ]

    def _stage(self, df: DataFrame) -> OwnFolder:
        self.recover()
        stage = self._files.new_folder(self._staging)
        self._add(stage, df)
        return stage

    def _add(self, stage: OwnFolder, df: DataFrame) -> None:
        try:
            self._write(df, f"{stage.path}/{_ROWS}", "append", self.spec.compact)
        except Exception:
            stage.remove()
            raise

    def _commit(self, stage: OwnFolder, replaces: Iterable[date | str]) -> Self:
        """Write a commit marker listing the partitions to replace, then publish the staged data."""
        replaced = sorted(map(str, replaces))
        # Write to a temporary file and rename it, so a partially written marker is never visible.
        self._files.write_text(f"{stage.path}/{_READY}.part", json.dumps(replaced))
        self._files.move_into(f"{stage.path}/{_READY}.part", f"{stage.path}/{_READY}")
        self._publish(stage.path)
        stage.remove(_READY)
        stage.remove()
        log.info(
            "%s: %s",
            self.spec.name,
            f"replaced {', '.join(replaced)}" if replaced else "appended",
        )
        return self

    def _publish(self, stage: str) -> None:
        """Apply a committed write to the table. Idempotent, so it is safe to retry after a full or partial run."""
        staged_path = f"{stage}/{_ROWS}"
        replaces = json.loads(self._files.read_text(f"{stage}/{_READY}"))
        if replaces == [_WHOLE_TABLE]:
            self._overwrite(self._scan([staged_path]), "static")
        elif replaces:
            self._publish_days(
                staged_path, {date.fromisoformat(day) for day in replaces}
            )
        elif self._files.exists(staged_path):
            self._files.move_into(staged_path, self.path)

    def _publish_days(self, staged_path: str, replaced: set[date]) -> None:
        staged_days = set(self._days_in(staged_path))
        # Dynamic overwrite replaces many partitions in one job, but sorts by day. Bulky rows are too wide to sort.
        batch_days = set() if self.spec.bulky else staged_days & replaced
        if batch_days:
            self._overwrite(self._scan_days(staged_path, batch_days), "dynamic")
        run_in_parallel(
            self.spark,
            *(
                partial(self._overwrite_day, staged_path, day)
                for day in replaced - batch_days
            ),
        )
        for day in sorted(staged_days - replaced):
            self._files.move_into(
                _partition_path(staged_path, day), _partition_path(self.path, day)
            )

    def _overwrite_day(self, staged_path: str, day: date) -> None:
        writer = self._scan_days(staged_path, [day]).write.options(
            **self.spec.write_options
        )
        writer.parquet(_partition_path(self.path, day), mode="overwrite")

    def _overwrite(self, df: DataFrame, partition_mode: str) -> None:
        self._write(df, self.path, "overwrite", partitionOverwriteMode=partition_mode)


def _partition_path(folder: str, day: date) -> str:
    return f"{folder}/{DAY_COLUMN}={day.isoformat()}"
