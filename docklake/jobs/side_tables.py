"""Update the marts and summary tables that are built on demand, outside the daily transform."""

from datetime import datetime

from pyspark.sql import DataFrame

from docklake.operators.asof import Ticks
from docklake.plans import dashboards, history, profiling
from docklake.sources.catalog import BIKE_DENSITY_MART, VOLATILITY_MART
from docklake.sources.table import Table, TableSpec
from docklake.sources.warehouse import Warehouse

STATION_HISTORY = TableSpec(
    "station_history",
    "station_code string, version_number int, valid_from timestamp, valid_to timestamp, station_name string, "
    "capacity bigint, lon double, lat double",
    key=("station_code", "version_number"),
)
COVERAGE_SKETCHES = TableSpec(
    "coverage_sketches",
    "ingest_date date, row_count bigint, stations binary, files binary, reports binary",
    key=("ingest_date",),
    day_of="ingest_date",
    compact=False,
)


def update_bike_density(
    warehouse: Warehouse, hourly_status: DataFrame, ticks: Ticks
) -> Table:
    """Overwrite the bike density mart for the time range of ``ticks``, which ``hourly_status`` must cover."""
    densities = dashboards.district_bike_density(hourly_status.filter(ticks.covers()))
    return warehouse[BIKE_DENSITY_MART].replace_between(
        densities, ticks.first, ticks.last
    )


def update_weekly_volatility(
    warehouse: Warehouse, hourly_status: DataFrame, week_end: datetime
) -> Table:
    """Rebuild the volatility mart from the seven days of ``hourly_status`` before ``week_end``."""
    week_status = hourly_status.filter(Ticks.week_before(week_end).covers())
    return warehouse[VOLATILITY_MART].replace(
        dashboards.overall_volatility(week_status)
    )


def update_station_history(warehouse: Warehouse) -> Table:
    """Rebuild the versioned (SCD Type 2) history of every station."""
    return warehouse[STATION_HISTORY].replace(
        history.station_history(warehouse.snapshots())
    )


def update_coverage_sketches(warehouse: Warehouse) -> Table:
    """Incrementally update the daily sketches, which can be merged to estimate coverage for any date range."""
    return warehouse.extend(COVERAGE_SKETCHES, profiling.coverage_sketches)
