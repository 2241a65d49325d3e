"""The file registry: an append-only log of file status changes.

Appends cost the same regardless of log size and preserve the history of attempts. A file's current
status is that of its latest row. In this module, ``registry_df`` is the stored log and ``file_status_df`` is
the output of :func:`file_status`.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.functions import clock
from docklake.functions.file_names import SNAPSHOT_SUFFIX, base_name

# File statuses: waiting to be loaded, loaded successfully, and failed to load.
PENDING = "PENDING"
PROCESSED = "PROCESSED"
FAILED = "FAILED"


def _status_precedence(status_col: str) -> Column:
    """Rank a status to break ties between rows with the same timestamp. Higher ranks take precedence."""
    return F.array_position(F.lit([FAILED, PENDING, PROCESSED]), F.col(status_col))


def file_status(registry_df: DataFrame) -> DataFrame:
    """Return the latest registry entry for each file, with the time it was first registered."""
    sortable_entry = F.struct(
        "last_updated",
        _status_precedence("process_status"),
        "process_status",
        "error_message",
    )
    return (
        registry_df.groupBy("file_name")
        .agg(
            F.max(sortable_entry).alias("latest"),
            F.min("ingestion_timestamp").alias("ingestion_timestamp"),
        )
        .select(
            "file_name",
            "latest.process_status",
            "ingestion_timestamp",
            "latest.last_updated",
            "latest.error_message",
        )
    )


def with_file_status(files_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Left join files to their :func:`file_status`, aggregating only the registry entries for those files."""
    return files_df.join(
        file_status(registry_df.join(files_df, "file_name", "left_semi")),
        "file_name",
        "left",
    )


def count_failed_attempts(registry_df: DataFrame) -> DataFrame:
    """Count the failed attempts per file. Duplicate entries count as one attempt."""
    failures_df = registry_df.filter(F.col("process_status") == FAILED)
    return failures_df.groupBy("file_name").agg(
        F.count_distinct("last_updated").alias("attempts")
    )


def filter_snapshot_objects(listing_df: DataFrame) -> DataFrame:
    """Filter a bucket listing to snapshot files and add their ``file_name``."""
    files_df = listing_df.withColumn("file_name", base_name("object_uri"))
    return files_df.filter(F.col("object_uri").endswith(SNAPSHOT_SUFFIX))


def loaded_files(snapshots_df: DataFrame) -> DataFrame:
    """Return the distinct files in the raw table, flagged with ``is_loaded``."""
    return (
        snapshots_df.select("file_name").distinct().withColumn("is_loaded", F.lit(True))
    )


def build_initial_entries(files_df: DataFrame, run_time: datetime) -> DataFrame:
    """Build registry entries for new files, adding defaults for missing columns. The status defaults to PENDING."""
    defaults = {
        "process_status": PENDING,
        "ingestion_timestamp": run_time,
        "last_updated": run_time,
        "error_message": "",
    }
    return files_df.withColumns(
        {
            name: F.lit(value)
            for name, value in defaults.items()
            if name not in files_df.columns
        }
    )


def build_new_file_entries(
    listing_df: DataFrame, registry_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Build a PENDING entry for each unregistered snapshot file in the bucket."""
    bucket_files_df = filter_snapshot_objects(listing_df).select("file_name").distinct()
    return build_initial_entries(
        bucket_files_df.join(
            registry_df.select("file_name").distinct(), "file_name", "left_anti"
        ),
        run_time,
    )


def build_status_updates(changes_df: DataFrame, run_time: datetime) -> DataFrame:
    """Build the registry entries that transition files to their ``new_status`` and ``new_message``.

    Updates are timestamped with the run time. If that would not supersede the current entry, as when a file is
    registered and fails in the same run, the update uses that entry's timestamp, plus a microsecond unless the
    new status has higher precedence.
    """
    tiebreak_micros = (
        _status_precedence("new_status") <= _status_precedence("process_status")
    ).cast("int")
    min_update_time = F.timestamp_micros(
        F.unix_micros("last_updated") + tiebreak_micros
    )
    return changes_df.select(
        "file_name",
        F.col("new_status").alias("process_status"),
        "ingestion_timestamp",
        F.greatest(F.lit(run_time), min_update_time).alias("last_updated"),
        F.col("new_message").alias("error_message"),
    )


def pending_files(file_status_df: DataFrame, run_time: datetime) -> DataFrame:
    """Return the PENDING files, with the seconds elapsed since their registration."""
    return file_status_df.filter(F.col("process_status") == PENDING).select(
        "file_name",
        F.col("ingestion_timestamp").alias("registered_at"),
        "last_updated",
        clock.seconds_between("ingestion_timestamp", F.lit(run_time)).alias(
            "waiting_seconds"
        ),
    )


def mark_loaded_as_processed(
    file_status_df: DataFrame, snapshots_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Return all file statuses with loaded files marked PROCESSED, adding ``is_loaded`` and ``previous_status``."""
    new_values = {
        "process_status": PROCESSED,
        "last_updated": run_time,
        "error_message": "",
    }
    updates = {
        name: F.when(F.col("is_loaded"), value).otherwise(F.col(name))
        for name, value in new_values.items()
    }
    joined_df = file_status_df.join(loaded_files(snapshots_df), "file_name", "left")
    return joined_df.withColumns(
        {"previous_status": F.col("process_status"), **updates}
    )


def processed_without_rows(
    file_status_df: DataFrame, snapshots_df: DataFrame
) -> DataFrame:
    """Return the statuses of files that are marked PROCESSED but have no rows in the raw table."""
    processed_df = file_status_df.filter(F.col("process_status") == PROCESSED)
    return processed_df.join(loaded_files(snapshots_df), "file_name", "left_anti")


def file_sizes(listing_df: DataFrame) -> DataFrame:
    """Return the size of each file in the bucket, using the maximum if its name occurs in several folders."""
    return listing_df.groupBy(base_name("object_uri").alias("file_name")).agg(
        F.max("size_bytes").alias("size_bytes")
    )
