"""Queries that read and update the file registry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docklake.jobs import registry as registry_jobs
from docklake.plans import registry
from docklake.queries import period
from docklake.queries.inputs import create_warehouse_with_registry
from docklake.queries.sql import SQL_OBJECTS, SQL_STATUSES, sql_time
from docklake.sources.datasets import BUCKET_LISTING, FILE_REGISTRY

_SQL_LOAD_TIME = sql_time(period.LOAD_TIME)


def file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry's current state: one row per file, with its status and last error."""
    return registry.file_status(FILE_REGISTRY.read(spark, data_dir))


FILE_STATUS_SQL = f"""
    WITH {SQL_STATUSES}
    SELECT file_name, process_status, registered_at AS ingestion_timestamp, last_updated, error_message FROM statuses"""


def register_new_files(
    spark: SparkSession, data_dir: str, run_time: datetime = period.LOAD_TIME
) -> DataFrame:
    """Add the bucket's unregistered snapshot files to the registry and return the new rows."""
    warehouse = create_warehouse_with_registry(spark, data_dir)
    return registry_jobs.register_bucket(
        warehouse, BUCKET_LISTING.read(spark, data_dir), run_time
    )


REGISTER_NEW_FILES_SQL = f"""
    WITH {SQL_OBJECTS}
    SELECT DISTINCT file_name, 'PENDING' AS process_status, {_SQL_LOAD_TIME} AS ingestion_timestamp,
           {_SQL_LOAD_TIME} AS last_updated, '' AS error_message
    FROM objects ANTI JOIN file_registry USING (file_name) WHERE suffix(file_name, '.parquet')"""


def pending_files(
    spark: SparkSession, data_dir: str, run_time: datetime = period.LOAD_TIME
) -> DataFrame:
    """Return the pending files and their wait time since registration."""
    return registry.pending_files(file_status(spark, data_dir), run_time)


PENDING_FILES_SQL = f"""
    WITH {SQL_STATUSES}
    SELECT file_name, registered_at, last_updated,
           (epoch_us({_SQL_LOAD_TIME}) - epoch_us(registered_at)) / 1e6 AS waiting_seconds
    FROM statuses WHERE process_status = 'PENDING'"""


def mark_loaded_files(
    spark: SparkSession, data_dir: str, run_time: datetime = period.LOAD_TIME
) -> DataFrame:
    """Mark registered files that have raw rows as processed, and return every file's previous and current status."""
    updated_registry = registry_jobs.mark_loaded(
        create_warehouse_with_registry(spark, data_dir), run_time
    )
    return updated_registry.select(
        "file_name",
        "previous_status",
        "process_status",
        "last_updated",
        "ingestion_timestamp",
    )


MARK_LOADED_FILES_SQL = f"""
    WITH {SQL_STATUSES},
    known AS (SELECT *, file_name IN (SELECT file_name FROM station_snapshots) AS has_rows FROM statuses)
    SELECT file_name, process_status AS previous_status, if(has_rows, 'PROCESSED', process_status) AS process_status,
           if(has_rows, {_SQL_LOAD_TIME}, last_updated) AS last_updated, registered_at AS ingestion_timestamp
    FROM known"""


def empty_snapshot_files(
    spark: SparkSession, data_dir: str, run_time: datetime = period.LOAD_TIME
) -> DataFrame:
    """Mark processed snapshot files with no rows as failed, and return them with their size in the bucket."""
    failed_files = registry_jobs.fail_empty_snapshots(
        create_warehouse_with_registry(spark, data_dir), run_time
    )
    return failed_files.join(
        registry.file_sizes(BUCKET_LISTING.read(spark, data_dir)), "file_name", "left"
    ).selectExpr(
        "file_name",
        "process_status",
        "error_message",
        "ingestion_timestamp AS registered_at",
        "size_bytes",
    )


EMPTY_SNAPSHOT_FILES_SQL = f"""
    WITH {SQL_STATUSES}, {SQL_OBJECTS}
    SELECT file_name, 'FAILED' AS process_status, 'empty' AS error_message, registered_at, max(size_bytes) AS size_bytes
    FROM statuses ANTI JOIN station_snapshots USING (file_name) LEFT JOIN objects USING (file_name)
    WHERE statuses.process_status = 'PROCESSED' GROUP BY file_name, registered_at"""
