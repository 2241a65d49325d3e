"""Monitoring queries for feeds, files and loads."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from docklake.plans import monitoring
from docklake.queries import period
from docklake.queries.registry import file_status
from docklake.queries.sql import SQL_OBJECTS, SQL_STATUSES, sql_time
from docklake.sources.datasets import BUCKET_LISTING, SNAPSHOTS


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    checked_at: datetime = period.FRESHNESS_CHECK_TIME,
    stale_after: timedelta = monitoring.STALE_AFTER,
) -> DataFrame:
    """Report the time since each feed was last loaded into the raw table."""
    return monitoring.source_freshness(
        SNAPSHOTS.read(spark, data_dir), checked_at, stale_after
    )


SOURCE_FRESHNESS_SQL = f"""
    SELECT split_part(file_name, '_', 1) AS feed, count(*) AS row_count, count(DISTINCT file_name) AS file_count,
           max(ingest_time) AS last_ingest_time,
           (epoch_us({sql_time(period.FRESHNESS_CHECK_TIME)}) - epoch_us(max(ingest_time))) / 1e6 AS age_seconds,
           age_seconds > 7200 AS is_stale
    FROM station_snapshots GROUP BY feed"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the bucket, registry and raw table by file to find missing, unmarked and duplicate loads."""
    return monitoring.load_reconciliation(
        BUCKET_LISTING.read(spark, data_dir),
        file_status(spark, data_dir),
        SNAPSHOTS.read(spark, data_dir),
    )


LOAD_RECONCILIATION_SQL = f"""
    WITH {SQL_STATUSES}, {SQL_OBJECTS},
    listed AS (SELECT DISTINCT file_name, true AS is_listed FROM objects WHERE suffix(file_name, '.parquet')),
    loaded AS (
        SELECT file_name, count(*) AS n, count(DISTINCT ingest_time) AS times FROM station_snapshots GROUP BY ALL)
    SELECT file_name, coalesce(is_listed, false) AS in_bucket, process_status, coalesce(n, 0) AS row_count,
           coalesce(times, 0) AS load_count,
           CASE WHEN times > 1 THEN 'loaded_twice'
                WHEN process_status IS NULL THEN 'unregistered'
                WHEN n > 0 AND process_status != 'PROCESSED' THEN 'unmarked'
                WHEN n IS NULL AND process_status = 'PROCESSED' THEN 'no_rows'
                WHEN is_listed IS NULL THEN 'not_in_bucket'
                WHEN process_status = 'FAILED' THEN 'failed'
                WHEN process_status = 'PENDING' THEN 'waiting'
                ELSE 'ok' END AS finding
    FROM listed FULL JOIN statuses USING (file_name) FULL JOIN loaded USING (file_name)"""


def missing_snapshot_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's ingestion gaps: ranges of consecutive hours with no rows loaded."""
    return monitoring.missing_snapshot_hours(SNAPSHOTS.read(spark, data_dir))


MISSING_SNAPSHOT_HOURS_SQL = """
    WITH covered AS (
        SELECT DISTINCT split_part(file_name, '_', 1) AS feed, floor(epoch(ingest_time) / 3600)::BIGINT AS hour
        FROM station_snapshots),
    span AS (SELECT unnest(generate_series(min(hour), max(hour))) AS hour FROM covered),
    uncovered AS (
        SELECT feed, hour, hour - row_number() OVER (PARTITION BY feed ORDER BY hour) AS stretch
        FROM (SELECT feed, hour FROM (SELECT DISTINCT feed FROM covered), span EXCEPT FROM covered))
    SELECT feed, to_timestamp(min(hour) * 3600) AS first_hour, to_timestamp(max(hour) * 3600) AS last_hour,
           count(*) AS missing_hours
    FROM uncovered GROUP BY feed, stretch"""


def ingest_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ingestion metrics for alerting: file counts by status, failure rate and processing latency."""
    return monitoring.ingest_health_daily(file_status(spark, data_dir))


INGEST_HEALTH_DAILY_SQL = f"""
    WITH {SQL_STATUSES},
    timed AS (
        SELECT *,
               if(process_status = 'PROCESSED', (epoch_us(last_updated) - epoch_us(registered_at)) / 1e6, NULL) AS delay
        FROM statuses)
    SELECT timezone('UTC', registered_at)::DATE AS registered_date, count(*) AS file_count,
           count(*) FILTER (process_status = 'PROCESSED') AS processed_files,
           count(*) FILTER (process_status = 'FAILED') AS failed_files,
           count(*) FILTER (process_status = 'PENDING') AS pending_files,
           failed_files / file_count AS failure_rate, avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
    FROM timed GROUP BY registered_date"""


def snapshot_file_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert between local file name timestamps and UTC, accounting for daylight saving time transitions."""
    return monitoring.snapshot_file_times(BUCKET_LISTING.read(spark, data_dir))


SNAPSHOT_FILE_TIMES_SQL = r"""
    WITH stamped AS (
        SELECT *, nullif(regexp_extract(object_uri, '_([0-9]{14})\.parquet\z', 1), '') AS stamp,
               try_strptime(regexp_replace(stamp, '(....)(..)(..)(..)(..)(..)', '\1-\2-\3 \4:\5:\6'),
                            '%Y-%m-%d %H:%M:%S') AS wall
        FROM bucket_listing),
    matches AS (
        SELECT object_uri, count(*) AS times_shown, min(instant) AS snapshot_time
        FROM (SELECT *, timezone('UTC', wall - to_hours(ahead)) AS instant FROM stamped, range(3) AS offsets(ahead))
        WHERE timezone('Europe/Paris', instant) = wall GROUP BY ALL)
    SELECT object_uri,
           CASE WHEN stamp IS NULL THEN 'absent' WHEN times_shown IS NULL THEN 'invalid'
                WHEN times_shown > 1 THEN 'ambiguous' ELSE 'ok' END AS stamp_state,
           snapshot_time, strftime(timezone('Europe/Paris', uploaded_at), '%Y%m%d%H%M%S') AS upload_stamp
    FROM stamped LEFT JOIN matches USING (object_uri)"""


def stale_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations whose forward-filled counts are stale because they left the feed or stopped reporting."""
    return monitoring.stale_stations(SNAPSHOTS.read(spark, data_dir))


STALE_STATIONS_SQL = """
    SELECT * FROM (
        SELECT stationcode AS station_code, max(ingest_time) AS last_ingest_time, max(duedate) AS last_report_time,
               CASE WHEN max(ingest_time) + INTERVAL 24 HOUR < (SELECT max(ingest_time) FROM station_snapshots)
                    THEN 'vanished'
                    WHEN coalesce(max(duedate) + INTERVAL 6 HOUR < max(ingest_time), true) THEN 'silent' END AS finding
        FROM station_snapshots WHERE stationcode IS NOT NULL GROUP BY stationcode)
    WHERE finding IS NOT NULL"""
