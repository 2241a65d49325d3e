"""Live views of station availability, built from a stream of raw snapshot rows that may arrive out of order."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docklake.functions import clock
from docklake.operators.asof import TICK_COLUMN, Ticks, forward_fill, compute_key_stats
from docklake.operators.skew import greatest_per_key, lookup_join
from docklake.operators.spatial import locate_points
from docklake.plans.districts import select_boundaries
from docklake.plans.staging import district_info, status_readings
from docklake.plans.usage import filter_installed
from docklake.sources.catalog import RAW_DISTRICTS
from docklake.sources.storage import materialise
from docklake.sources.table import TableSpec
from docklake.sources.warehouse import Warehouse
from docklake.streaming import runner

log = logging.getLogger(__name__)

# Column order matters in these tables: rows with the same key are ranked by their non-key columns, left to right.
_READING_SCHEMA = "file_name string, numbikesavailable bigint, numdocksavailable bigint"
LATEST_STATUS = TableSpec(
    "latest_status",
    f"station_code string, update_time timestamp, {_READING_SCHEMA}",
    ("station_code",),
)
STATUS_GRID = TableSpec(
    "status_grid",
    f"station_code string, {TICK_COLUMN} timestamp, last_record_time timestamp, {_READING_SCHEMA}",
    key=("station_code", TICK_COLUMN),
    day_of=TICK_COLUMN,
)
DISTRICT_STATION_HOURS = TableSpec(
    "district_station_hours",
    "arrondissement_id bigint, hour_start timestamp, station_code string, bikes bigint",
    key=("arrondissement_id", "hour_start", "station_code"),
    day_of="hour_start",
)
DISTRICT_AVAILABILITY = TableSpec(
    "district_availability",
    "arrondissement_id bigint, hour_start timestamp, station_count bigint, total_bikes bigint",
    key=("arrondissement_id", "hour_start"),
    day_of="hour_start",
)


def latest_status(
    warehouse: Warehouse, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per station with its current counts. A late-arriving row never replaces a newer one."""

    def process_batch(batch_df: DataFrame) -> None:
        table = warehouse[LATEST_STATUS].recover()
        key_cols = LATEST_STATUS.key
        updates_df = materialise(
            runner.filter_new_or_greater_rows(
                greatest_per_key(batch_df, key_cols), table.read(), key_cols
            )
        )
        if not updates_df.isEmpty():
            table.replace(
                greatest_per_key(table.read().unionByName(updates_df), key_cols)
            )

    return runner.start(
        status_readings(snapshots), warehouse, "latest_status", process_batch, every
    )


def status_grid(
    warehouse: Warehouse,
    snapshots: DataFrame,
    ticks: Ticks | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each station's forward-filled counts at each tick, correcting past hours when rows arrive late.

    Without ``ticks``, the grid spans all rows seen so far and grows as more arrive. At each tick, the result is
    the greater of the stored grid and the grid built from the micro-batch alone, so earlier input rows never
    need to be retained or reread.
    """
    key_col = "station_code"
    time_col = "last_record_time"

    def process_batch(batch_df: DataFrame) -> None:
        table = warehouse[STATUS_GRID].recover()
        last_stored_tick = table.latest(TICK_COLUMN)
        key_stats = materialise(compute_key_stats(batch_df, key_col, time_col))
        affected_ticks = _get_affected_ticks(key_stats, ticks, last_stored_tick)
        if affected_ticks is None:
            return
        if last_stored_tick and last_stored_tick < affected_ticks.last:
            seed_df = table.since(last_stored_tick).drop(TICK_COLUMN)
            batch_df = batch_df.unionByName(seed_df)
            key_stats = key_stats.unionByName(
                materialise(compute_key_stats(seed_df, key_col, time_col))
            )
        grid = forward_fill(batch_df, key_col, time_col, affected_ticks, key_stats)
        with runner.upsert_max_rows(
            warehouse, STATUS_GRID, grid, affected_ticks.days
        ) as changed_days:
            log.info("%s: %d days changed", STATUS_GRID.name, len(changed_days))

    readings = status_readings(snapshots).withColumnRenamed(
        "update_time", "last_record_time"
    )
    return runner.start(readings, warehouse, "status_grid", process_batch, every)


def _get_affected_ticks(
    key_stats: DataFrame, ticks: Ticks | None, last_stored_tick: datetime | None
) -> Ticks | None:
    """Return the ticks that the readings summarised in ``key_stats`` can change or add to an unbounded grid."""
    earliest, latest = clock.collect_utc_timestamps(
        key_stats, F.min("earliest"), F.max("latest")
    )
    if earliest is None:
        return None
    first = clock.ceil_to_hour(earliest)
    last = clock.ceil_to_hour(latest)
    if ticks:
        return (
            Ticks(max(first, ticks.first), ticks.last) if first <= ticks.last else None
        )
    return (
        Ticks(min(first, last_stored_tick), max(last, last_stored_tick))
        if last_stored_tick
        else Ticks(first, last)
    )


def district_station_hours(readings: DataFrame, districts: DataFrame) -> DataFrame:
    """Return each station's maximum bike count per hour in each district that contains one of its readings.

    Stations are stationary, so there are far fewer distinct positions than rows. The spatial lookup runs once
    per position.
    """
    positions = locate_points(
        readings.select("lon", "lat").distinct(), select_boundaries(districts)
    )
    matched_positions = positions.filter("arrondissement_id IS NOT NULL")
    joined_df = lookup_join(readings, matched_positions, ["lon", "lat"])
    return joined_df.groupBy(
        "arrondissement_id",
        clock.hour_start("ingest_time").alias("hour_start"),
        "station_code",
    ).agg(F.max("bikes").alias("bikes"))


def district_availability(
    warehouse: Warehouse,
    snapshots: DataFrame,
    districts: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain hourly station and bike counts for each district.

    ``districts`` is a static district lookup. If omitted, each micro-batch reads the warehouse's current districts.
    """
    readings = (
        filter_installed(snapshots)
        .filter("stationcode IS NOT NULL AND numbikesavailable IS NOT NULL")
        .selectExpr(
            "stationcode AS station_code",
            "ingest_time",
            "coordonnees_geo.*",
            "numbikesavailable AS bikes",
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        station_hours = warehouse[DISTRICT_STATION_HOURS]
        batch_days = station_hours.days_of(
            batch_df.selectExpr("ingest_time AS hour_start")
        )
        current_districts = (
            district_info(warehouse[RAW_DISTRICTS].read())
            if districts is None
            else districts
        )
        hourly_counts = district_station_hours(batch_df, current_districts)
        with runner.upsert_max_rows(
            warehouse, DISTRICT_STATION_HOURS, hourly_counts, batch_days
        ) as changed_days:
            if changed_days:
                totals = (
                    station_hours.read(changed_days)
                    .groupBy("arrondissement_id", "hour_start")
                    .agg(
                        F.count("*").alias("station_count"),
                        F.sum("bikes").alias("total_bikes"),
                    )
                )
                warehouse[DISTRICT_AVAILABILITY].replace_days(totals, changed_days)

    return runner.start(
        readings, warehouse, "district_availability", process_batch, every
    )
