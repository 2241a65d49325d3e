"""Daily transform job: build the staging tables and marts from the raw tables, then run data quality tests.

A missing table is built in full. Later runs are incremental and read only new raw rows, so their
cost scales with the daily data volume and the number of stations, not the length of the history.
"""

from collections.abc import Iterator
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.functions import clock
from docklake.jobs.ingest import hourly_ingest
from docklake.operators.asof import TICK_COLUMN, Ticks
from docklake.operators.expectations import raise_on_failures, run_tests
from docklake.operators.skew import lookup_join
from docklake.parallel import run_in_parallel
from docklake.plans import districts as district_plans
from docklake.plans import quality, staging
from docklake.plans.status import status_mart
from docklake.sources import catalog
from docklake.sources.landing import LandingFolder
from docklake.sources.storage import materialise
from docklake.sources.table import Table
from docklake.sources.warehouse import Warehouse


def daily_transform(warehouse: Warehouse, run_time: datetime) -> None:
    """Update all models, then run their data quality tests. A failed test raises ``ExpectationError``."""
    spark = warehouse.spark
    stations, districts = run_in_parallel(
        spark,
        lambda: update_stations(warehouse, run_time),
        lambda: stage_districts(warehouse).read(),
    )

    def update_marts() -> None:
        station_districts = assign_station_districts(
            warehouse, stations, districts
        ).read()
        run_in_parallel(
            spark,
            lambda: publish_station_density(warehouse, station_districts, districts),
            lambda: update_status_mart(
                warehouse, station_districts, districts, run_time
            ),
        )

    run_in_parallel(
        spark,
        update_marts,
        lambda: warehouse[catalog.STATION_INFO].replace(stations),
        lambda: merge_station_status(
            warehouse, warehouse[catalog.STATION_CODES].read()
        ),
    )
    validate_pending_partitions(warehouse, Ticks.past_day(run_time))


def run_pipeline(
    warehouse: Warehouse, landing: LandingFolder, run_time: datetime
) -> None:
    """Run the pipeline end to end: ingest pending files, transform, and validate."""
    hourly_ingest(warehouse, landing, run_time)
    daily_transform(warehouse, run_time)


def stage_districts(warehouse: Warehouse) -> Table:
    """Rebuild the district info table from the raw districts."""
    return warehouse[catalog.DISTRICT_INFO].replace(
        staging.district_info(warehouse[catalog.RAW_DISTRICTS].read())
    )


def update_stations(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Register newly accepted stations and return the current static attributes of all registered stations."""
    summary = update_station_summary(warehouse).read()
    station_codes = add_station_codes(
        warehouse, staging.accepted(summary, warehouse.network), run_time
    ).read()
    return staging.describe_stations(
        summary.join(station_codes, "station_code", "left_semi")
    )


def rebuild_stations(warehouse: Warehouse, run_time: datetime) -> Table:
    """Revalidate all stations from the full raw history and return the station info. Run after deleting raw rows."""
    summaries = staging.summarise_stations(warehouse.snapshots(), warehouse.network)
    accepted = staging.accepted(
        warehouse[catalog.STATION_SUMMARY].replace(summaries).read(), warehouse.network
    )
    codes_table = warehouse[catalog.STATION_CODES].recover()
    with_added_at = accepted.join(codes_table.read(), "station_code", "left")
    codes_table.replace(
        with_added_at.withColumn("added_at", F.coalesce("added_at", F.lit(run_time)))
    )
    return warehouse[catalog.STATION_INFO].replace(staging.describe_stations(accepted))


def update_station_summary(warehouse: Warehouse) -> Table:
    """Merge the raw rows ingested since the last run into the per-station summary table."""
    table = warehouse[catalog.STATION_SUMMARY].recover()
    network = warehouse.network
    if not table.is_written():
        return table.replace(staging.summarise_stations(warehouse.snapshots(), network))
    new_summaries = staging.summarise_stations(
        warehouse.snapshots(since=table.latest("last_ingest_time")), network
    )
    return table.replace(
        staging.merge_summaries(table.read().unionByName(new_summaries))
    )


def add_station_codes(
    warehouse: Warehouse, station_codes: DataFrame, run_time: datetime
) -> Table:
    """Insert station codes that are not stored yet. Codes are never removed, so a station keeps its history."""
    with_added_at = station_codes.select(
        "station_code", F.lit(run_time).alias("added_at")
    )
    return warehouse[catalog.STATION_CODES].append_missing(with_added_at)


def assign_station_districts(
    warehouse: Warehouse, stations: DataFrame, districts: DataFrame
) -> Table:
    """Rebuild the station-to-district mapping table."""
    return warehouse[catalog.STATION_DISTRICTS].replace(
        district_plans.station_districts(stations, districts)
    )


def merge_station_status(warehouse: Warehouse, station_codes: DataFrame) -> Table:
    """Merge status rows ingested after the table's high watermark for the stations in ``station_codes``.

    The merge key is station and time. Rows past the watermark are always inserts, so no file is rewritten.
    """
    table = warehouse[catalog.STATION_STATUS].recover()
    watermark = table.latest("update_time")
    if watermark is None:
        return table.append(
            staging.station_status(warehouse.snapshots(), station_codes)
        )
    new_snapshots = warehouse.snapshots(since=watermark + clock.ONE_MICROSECOND)
    return table.append_missing(
        staging.station_status(new_snapshots, station_codes),
        table.days(since=watermark.date()),
    )


def backfill_late_stations(warehouse: Warehouse) -> DataFrame:
    """Backfill and return the status rows that predate a station's acceptance, which incremental runs skip."""
    table = warehouse[catalog.STATION_STATUS].recover()
    watermark = table.latest("update_time")
    if watermark is None:
        return table.read(days=[])
    earliest = (
        table.read()
        .groupBy("station_code")
        .agg(F.min("update_time").alias("stored_from"))
    )
    stations = (
        warehouse[catalog.STATION_CODES]
        .read()
        .select("station_code")
        .join(earliest, "station_code", "left")
    )
    readings = staging.status_readings(warehouse.as_of(watermark).snapshots())
    was_skipped = "stored_from IS NULL OR update_time < stored_from"
    skipped_readings = lookup_join(readings, stations, ["station_code"]).filter(
        was_skipped
    )
    backfill_rows = materialise(
        staging.deduplicate_readings(skipped_readings.select(*readings.columns))
    )
    table.append(backfill_rows)
    return backfill_rows


def publish_station_density(
    warehouse: Warehouse, station_districts: DataFrame, districts: DataFrame
) -> Table:
    """Rebuild the station density mart (stations per square kilometre)."""
    densities = district_plans.station_density(station_districts)
    mart = densities.join(
        district_plans.select_boundaries(districts), "arrondissement_id"
    )
    return warehouse[catalog.STATION_DENSITY_MART].replace(mart)


def update_status_mart(
    warehouse: Warehouse,
    station_districts: DataFrame,
    districts: DataFrame,
    run_time: datetime,
) -> Table:
    """Incrementally update the status mart up to ``run_time``. :func:`update_stations` must run first."""
    readings = _get_readings_for_ticks(
        warehouse, station_districts, Ticks.past_day(run_time)
    )
    return upsert_status_mart(
        warehouse, station_districts, readings, districts, run_time
    )


def upsert_status_mart(
    warehouse: Warehouse,
    station_districts: DataFrame,
    readings: DataFrame,
    districts: DataFrame,
    run_time: datetime,
) -> Table:
    """Upsert the past day's 25 ticks into the status mart, keyed on station and tick."""
    ticks = Ticks.past_day(run_time)
    rows = status_mart(station_districts, readings, districts, ticks).withColumn(
        "written_at", F.lit(run_time)
    )
    return warehouse[catalog.STATUS_MART].upsert(rows)


def backfill_status_mart(
    warehouse: Warehouse,
    station_districts: DataFrame,
    readings: DataFrame,
    districts: DataFrame,
    ticks: Ticks,
    run_time: datetime,
) -> Table:
    """Overwrite all status mart rows in the range of ``ticks``, preserving other hours of the same days."""
    rows = status_mart(station_districts, readings, districts, ticks).withColumn(
        "written_at", F.lit(run_time)
    )
    return warehouse[catalog.STATUS_MART].replace_between(rows, ticks.first, ticks.last)


def check_models(warehouse: Warehouse, since: date = date.min) -> DataFrame:
    """Run the declared data quality tests on the stored models, skipping partitions before ``since``."""
    models = []
    for spec, expectations in quality.MODEL_TESTS.items():
        table = warehouse[spec]
        models.append(
            (table.read(table.days(since) if spec.day_of else None), expectations)
        )
    return run_tests(models)


def validate_pending_partitions(warehouse: Warehouse, ticks: Ticks) -> None:
    """Validate all data that daily runs may have written since the tests last passed, and raise on failure.

    A partitioned table's key includes its timestamp, so older partitions need no revalidation.
    """
    marker_path = warehouse.folder("_TESTED_UNTIL")
    tested_until = date.fromisoformat(
        warehouse.files.read_text(marker_path) or date.min.isoformat()
    )
    raise_on_failures(check_models(warehouse, min(tested_until, ticks.days[0])))
    warehouse.files.write_text(
        marker_path,
        max(warehouse[catalog.STATION_STATUS].days(), default=date.min).isoformat(),
    )


def _get_readings_for_ticks(
    warehouse: Warehouse, station_districts: DataFrame, ticks: Ticks
) -> DataFrame:
    """Return readings that include each station's latest one as of every tick, scanning minimal raw data.

    An inactive station's latest reading may be years old, but the previous run stored it in the mart at the tick
    where the two runs overlap, so it is carried forward. Rows ingested since then are newer than any carried-forward
    reading. Older raw rows are scanned only for stations with nothing to carry forward, mostly new ones.
    """
    mart = warehouse[catalog.STATUS_MART].recover()
    if ticks.days[0] not in mart.days():
        return staging.status_readings(warehouse.snapshots())
    carried_forward = (
        mart.read(ticks.days[:1])
        .filter(
            (F.col(TICK_COLUMN) == F.lit(ticks.first)) & F.isnotnull("last_record_time")
        )
        .withColumnRenamed("last_record_time", "update_time")
        .select(*staging.STATUS_COLUMNS)
    )
    summary = warehouse[catalog.STATION_SUMMARY].read()
    missing_stations = summary.join(
        station_districts, "station_code", "left_semi"
    ).join(carried_forward, "station_code", "left_anti")
    (watermark,) = clock.collect_utc_timestamps(carried_forward, F.max("update_time"))
    readings = staging.status_readings(warehouse.snapshots(since=watermark))
    if watermark:
        for lookback_readings in _iter_lookback_readings(
            warehouse, missing_stations, watermark
        ):
            readings = readings.unionByName(lookback_readings)
    return readings.unionByName(carried_forward, allowMissingColumns=True)


def _iter_lookback_readings(
    warehouse: Warehouse, stations: DataFrame, until: datetime
) -> Iterator[DataFrame]:
    """Yield batches of readings that together include each summarised station's latest one before ``until``.

    Feeds report a station every hour, so the preceding day is scanned first, and the rest of the history only for
    stations still missing. Each batch is materialised because the tick grid reads it several times.
    """
    for lookback in (clock.ONE_DAY, None):
        (first_ingest_time,) = clock.collect_utc_timestamps(
            stations, F.min("first_ingest_time")
        )
        if first_ingest_time is None or first_ingest_time >= until:
            return
        since = (
            max(first_ingest_time, until - lookback) if lookback else first_ingest_time
        )
        readings = staging.status_readings(
            warehouse.as_of(until).snapshots(since=since)
        )
        matched_readings = materialise(
            staging.filter_by_station_codes(readings, stations)
        )
        yield matched_readings
        stations = stations.join(
            matched_readings.select("station_code").distinct(),
            "station_code",
            "left_anti",
        )
        until = since
