"""Full-refresh and incremental builds of the staging models."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake.jobs import transform
from docklake.plans import quality, staging
from docklake.queries import inputs, period
from docklake.queries.sql import (
    SQL_ACCEPTED,
    SQL_IN_CITY,
    SQL_LOADS,
    SQL_ACCEPTANCE_RULE,
    SQL_STATIONS,
    sql_runs,
)
from docklake.sources.catalog import STATION_CODES, STATION_STATUS
from docklake.sources.datasets import SNAPSHOTS
from docklake.sources.warehouse import Warehouse


def _stage_station_codes(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    return transform.add_station_codes(
        warehouse, staging.station_codes(warehouse.snapshots()), run_time
    ).read()


def _replay_staging(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime]
) -> Warehouse:
    for warehouse, run_time in inputs.replay_runs(spark, data_dir, run_times):
        transform.merge_station_status(
            warehouse, _stage_station_codes(warehouse, run_time)
        )
    return warehouse


def station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the codes of accepted stations: installed, in the city, and with no report from before the cutoff."""
    return _stage_station_codes(
        inputs.create_warehouse(spark, data_dir), period.TRANSFORM_TIME
    ).select("station_code")


STATION_CODES_SQL = f"WITH {SQL_ACCEPTED} SELECT station_code FROM accepted"


def station_codes_incremental(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = period.STAGING_RUNS,
) -> DataFrame:
    """Build the station code table incrementally and flag codes that a full refresh would no longer accept."""
    for warehouse, run_time in inputs.replay_runs(spark, data_dir, run_times):
        _stage_station_codes(warehouse, run_time)
    full_refresh_codes = staging.station_codes(warehouse.snapshots()).withColumn(
        "still_accepted", F.lit(True)
    )
    return (
        warehouse[STATION_CODES]
        .read()
        .select(
            "station_code",
            inputs.run_number("added_at", run_times).alias("added_in_run"),
        )
        .join(full_refresh_codes, "station_code", "left")
        .fillna({"still_accepted": False})
    )


STATION_CODES_INCREMENTAL_SQL = f"""
    WITH {sql_runs(period.STAGING_RUNS)}, {SQL_ACCEPTED}
    SELECT station_code, added_in_run, station_code IN (FROM accepted) AS still_accepted FROM first_accepted"""


def station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bike and dock counts for accepted stations, one row per station and ingest time, partitioned by day."""
    warehouse = inputs.create_warehouse(spark, data_dir)
    return transform.merge_station_status(
        warehouse, staging.station_codes(warehouse.snapshots())
    ).read()


STATION_STATUS_SQL = f"WITH {SQL_ACCEPTED}, {SQL_LOADS} SELECT * FROM loads SEMI JOIN accepted USING (station_code)"


def station_status_incremental(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = period.STAGING_RUNS,
) -> DataFrame:
    """Build the status table incrementally, with each run loading only rows after the table's high-water mark."""
    return _replay_staging(spark, data_dir, run_times)[STATION_STATUS].read()


_SQL_WATERMARKS = """
    offered AS (
        SELECT run, loads.* FROM loads JOIN first_accepted USING (station_code)
        JOIN runs ON run >= added_in_run AND update_time <= seen_until),
    marks AS (
        SELECT run AS added_in_run, (SELECT max(update_time) FROM offered WHERE offered.run < runs.run) AS mark
        FROM runs)"""

STATION_STATUS_INCREMENTAL_SQL = f"""
    WITH {sql_runs(period.STAGING_RUNS)}, {SQL_LOADS}, {_SQL_WATERMARKS}
    SELECT loads.* FROM loads JOIN first_accepted USING (station_code) JOIN marks USING (added_in_run)
    WHERE mark IS NULL OR update_time > mark"""

_FIRST_AND_LAST_RUN = (period.STAGING_RUNS[0], period.STAGING_RUNS[-1])


def late_station_backfill(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = _FIRST_AND_LAST_RUN,
) -> DataFrame:
    """Replay the incremental runs, then backfill and return the older status rows of stations accepted late."""
    return transform.backfill_late_stations(_replay_staging(spark, data_dir, run_times))


LATE_STATION_BACKFILL_SQL = f"""
    WITH {sql_runs(_FIRST_AND_LAST_RUN)}, {SQL_LOADS}, {_SQL_WATERMARKS}
    SELECT loads.* FROM loads JOIN first_accepted USING (station_code) JOIN marks USING (added_in_run)
    WHERE update_time <= mark"""


def station_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted station's latest name, commune code and coordinates."""
    return staging.station_info(SNAPSHOTS.read(spark, data_dir))


STATION_INFO_SQL = (
    f"WITH {SQL_STATIONS} SELECT *, lat || ',' || lon AS location FROM stations"
)


def station_info_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted station's name, commune code and coordinates from every snapshot."""
    snapshots = SNAPSHOTS.read(spark, data_dir)
    return staging.station_info_snapshots(snapshots, staging.station_codes(snapshots))


STATION_INFO_SNAPSHOTS_SQL = f"""
    WITH {SQL_ACCEPTED}
    SELECT station_code, name AS station_name, code_insee_commune AS postal_code, coordonnees_geo.lon AS lon,
           coordonnees_geo.lat AS lat, lat || ',' || lon AS location, ingest_time
    FROM station_snapshots JOIN accepted ON stationcode = station_code"""


def district_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the districts with descriptive column names and their area in square kilometres."""
    return inputs.staged_districts(spark, data_dir)


DISTRICT_INFO_SQL = """
    SELECT c_ar AS arrondissement_id, l_aroff AS arrondissement_name, c_arinsee AS postal_code,
           surface / 1e6 AS surface_km2, geom
    FROM districts"""


def schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared unique and not-null tests on the staging models before any data cleaning."""
    return quality.check_uncleaned_staging(
        SNAPSHOTS.read(spark, data_dir), inputs.staged_districts(spark, data_dir)
    )


SCHEMA_TESTS_SQL = f"""
    WITH codes AS (
        SELECT stationcode FROM station_snapshots WHERE {SQL_IN_CITY} GROUP BY ALL HAVING {SQL_ACCEPTANCE_RULE}),
    staged AS (SELECT stationcode, ingest_time FROM station_snapshots JOIN codes USING (stationcode)),
    results(model_name, test_name, column_names, violations) AS (
        SELECT 'station_codes', 'unique', 'station_code', count(*)
        FROM (SELECT 1 FROM codes GROUP BY stationcode HAVING count(stationcode) > 1)
        UNION ALL SELECT 'station_codes', 'not_null', 'station_code', count(*) FROM codes WHERE stationcode IS NULL
        UNION ALL SELECT 'station_status', 'not_null', 'update_time', count(*) FROM staged WHERE ingest_time IS NULL
        UNION ALL SELECT 'station_status', 'unique', 'station_code,update_time', count(*)
        FROM (SELECT 1 FROM staged GROUP BY stationcode, ingest_time HAVING count(*) > 1)
        UNION ALL SELECT 'station_info', 'not_null', 'station_code', count(*) FROM staged WHERE stationcode IS NULL
        UNION ALL SELECT 'station_info', 'unique', 'station_code', count(*)
        FROM (SELECT 1 FROM staged GROUP BY stationcode HAVING count(*) > 1)
        UNION ALL SELECT 'district_info', 'not_null', 'arrondissement_id', count(*) FROM districts WHERE c_ar IS NULL)
    SELECT *, violations = 0 AS passed FROM results"""
