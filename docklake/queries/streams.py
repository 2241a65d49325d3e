"""Streaming queries that process all available input and return their sink tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docklake.operators.asof import TICK_COLUMN, Ticks
from docklake.queries import inputs, period
from docklake.queries.sql import SQL_LOADS, SQL_OBJECTS, sql_spatial_join, sql_grid
from docklake.sources.datasets import BUCKET_LISTING, FILE_REGISTRY, SNAPSHOTS
from docklake.sources.table import TableSpec
from docklake.sources.warehouse import Warehouse
from docklake.streaming import alerts, files, reports, status


def _run_stream_to_completion(
    spark: SparkSession,
    sink_table: TableSpec,
    start_query: Callable[..., StreamingQuery],
    *args: object,
) -> DataFrame:
    """Run a stream in a scratch warehouse until all available input is processed, and return its sink table."""
    warehouse = Warehouse.scratch(spark)
    start_query(warehouse, *args).awaitTermination()
    return warehouse[sink_table].read()


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each station's latest bike and dock counts from the snapshot stream."""
    latest = _run_stream_to_completion(
        spark,
        status.LATEST_STATUS,
        status.latest_status,
        SNAPSHOTS.stream(spark, data_dir),
    )
    return latest.drop("file_name")


STREAM_LATEST_STATUS_SQL = f"""
    WITH {SQL_LOADS} SELECT * FROM loads QUALIFY update_time = max(update_time) OVER (PARTITION BY station_code)"""


def stream_status_grid(
    spark: SparkSession, data_dir: str, ticks: Ticks = period.WHOLE_PERIOD
) -> DataFrame:
    """Maintain the forward-filled hourly grid for all stations, correcting past hours for late-arriving rows."""
    grid = _run_stream_to_completion(
        spark,
        status.STATUS_GRID,
        status.status_grid,
        SNAPSHOTS.stream(spark, data_dir),
        ticks,
    )
    return grid.select(
        "station_code",
        TICK_COLUMN,
        "numbikesavailable",
        "numdocksavailable",
        "last_record_time",
    )


STREAM_STATUS_GRID_SQL = f"""
    WITH everyone AS (SELECT DISTINCT stationcode AS station_code FROM station_snapshots),
    {sql_grid("everyone", period.WHOLE_PERIOD)}
    SELECT * FROM grid WHERE last_record_time IS NOT NULL"""


def stream_district_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join the snapshot stream to districts and compute hourly station and bike totals per district."""
    sources = SNAPSHOTS.stream(spark, data_dir), inputs.staged_districts(
        spark, data_dir
    )
    return _run_stream_to_completion(
        spark, status.DISTRICT_AVAILABILITY, status.district_availability, *sources
    )


STREAM_DISTRICT_AVAILABILITY_SQL = f"""
    WITH sightings AS (
        SELECT stationcode, to_timestamp(floor(epoch(ingest_time) / 3600) * 3600) AS hour_start,
               coordonnees_geo.lon, coordonnees_geo.lat, numbikesavailable
        FROM station_snapshots
        WHERE is_installed = 'OUI' AND stationcode IS NOT NULL AND numbikesavailable IS NOT NULL),
    {sql_spatial_join("sightings")}
    SELECT arrondissement_id, hour_start, count(*) AS station_count, sum(bikes)::BIGINT AS total_bikes
    FROM (SELECT arrondissement_id, hour_start, stationcode, max(numbikesavailable) AS bikes
          FROM sightings JOIN lowest_containing USING (lon, lat) GROUP BY ALL)
    GROUP BY ALL"""


def stream_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station report log, deduplicated across snapshots and repeated loads."""
    return _run_stream_to_completion(
        spark,
        reports.STATION_REPORTS,
        reports.distinct_reports,
        SNAPSHOTS.stream(spark, data_dir),
    )


STREAM_DISTINCT_REPORTS_SQL = """
    SELECT DISTINCT stationcode AS station_code, duedate AS report_time, numbikesavailable, numdocksavailable
    FROM station_snapshots
    WHERE stationcode IS NOT NULL AND duedate IS NOT NULL
      AND numbikesavailable IS NOT NULL AND numdocksavailable IS NOT NULL"""


def stream_daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each station's daily bike count volatility from the stream, grouped by the station's report date."""
    return _run_stream_to_completion(
        spark,
        reports.REPORTED_VOLATILITY,
        reports.daily_volatility,
        SNAPSHOTS.stream(spark, data_dir),
    )


STREAM_DAILY_VOLATILITY_SQL = """
    SELECT stationcode AS station_code, timezone('UTC', duedate)::DATE AS report_date, count(*) AS reports,
           avg(bikes) AS mean_bikes, stddev_samp(bikes) AS stddev_bikes,
           min(bikes) AS min_bikes, max(bikes) AS max_bikes
    FROM (SELECT DISTINCT stationcode, duedate, numbikesavailable AS bikes FROM station_snapshots)
    WHERE stationcode IS NOT NULL AND duedate IS NOT NULL AND bikes IS NOT NULL GROUP BY ALL"""


def stream_empty_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each period of at least three hours in which a station open for rentals had no bikes."""
    return _run_stream_to_completion(
        spark,
        alerts.EMPTY_ALERTS,
        alerts.empty_alerts,
        SNAPSHOTS.stream(spark, data_dir),
    )


STREAM_EMPTY_ALERTS_SQL = """
    WITH sightings AS (
        SELECT DISTINCT stationcode AS station_code, ingest_time FROM station_snapshots
        WHERE stationcode IS NOT NULL AND is_renting = 'OUI' AND numbikesavailable = 0),
    gaps AS (
        SELECT *, ingest_time - INTERVAL 90 MINUTE
                  > lag(ingest_time) OVER (PARTITION BY station_code ORDER BY ingest_time) AS after_gap
        FROM sightings),
    episodes AS (
        SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY station_code ORDER BY ingest_time) AS episode
        FROM gaps)
    SELECT station_code, min(ingest_time) AS first_seen, max(ingest_time) AS last_seen, count(*) AS sightings
    FROM episodes GROUP BY station_code, episode HAVING last_seen >= first_seen + INTERVAL 3 HOUR"""


def stream_overdue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the upload and registry streams to find uploads that were not processed within 15 minutes."""
    sources = BUCKET_LISTING.stream(spark, data_dir), FILE_REGISTRY.stream(
        spark, data_dir
    )
    return _run_stream_to_completion(
        spark, files.OVERDUE_FILES, files.overdue_files, *sources
    )


STREAM_OVERDUE_FILES_SQL = f"""
    WITH {SQL_OBJECTS}
    SELECT object_uri, file_name, uploaded_at, uploaded_at + INTERVAL 15 MINUTE AS deadline FROM objects
    WHERE suffix(file_name, '.parquet') AND NOT EXISTS (
        SELECT 1 FROM file_registry
        WHERE file_registry.file_name = objects.file_name AND process_status = 'PROCESSED'
          AND last_updated BETWEEN uploaded_at AND uploaded_at + INTERVAL 15 MINUTE)"""
