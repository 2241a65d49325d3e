"""Shared helpers that build model and job inputs from a directory of input tables."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake.jobs.ingest import adopt, import_rows
from docklake.operators.asof import Ticks
from docklake.plans import staging
from docklake.plans.districts import station_districts
from docklake.plans.status import hourly_status
from docklake.plans.walking import on_the_map
from docklake.sources.datasets import DISTRICTS, FILE_REGISTRY, LANDING_FILES, SNAPSHOTS
from docklake.sources.landing import LandingFolder
from docklake.sources.storage import new_scratch_path
from docklake.sources.warehouse import Warehouse


def create_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse that uses the input snapshots as its raw history."""
    return Warehouse.scratch(spark, history=SNAPSHOTS.read(spark, data_dir))


def create_warehouse_from_snapshots(
    spark: SparkSession, snapshots: DataFrame
) -> Warehouse:
    """Create a scratch warehouse with ``snapshots`` written to its raw table, for jobs that modify that table."""
    warehouse = Warehouse.scratch(spark)
    import_rows(warehouse, snapshots)
    return warehouse


def create_warehouse_with_registry(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the input snapshots and file registry."""
    return adopt(create_warehouse(spark, data_dir), FILE_REGISTRY.read(spark, data_dir))


def create_landing_folder(spark: SparkSession, data_dir: str) -> LandingFolder:
    """Create a landing folder populated from the binary file contents in the ``landing_files`` input table."""
    return LandingFolder(spark, new_scratch_path(spark, "landing")).deliver(
        LANDING_FILES.read(spark, data_dir)
    )


def replay_runs(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime]
) -> Iterator[tuple[Warehouse, datetime]]:
    """Yield point-in-time views of one new warehouse, each with its run time. The last run sees all rows."""
    warehouse = create_warehouse(spark, data_dir)
    for run_time in run_times[:-1]:
        yield warehouse.as_of(run_time), run_time
    yield warehouse, run_times[-1]


def run_number(timestamp_column: str, run_times: Sequence[datetime]) -> Column:
    """Return the 1-based index of the run whose time matches ``timestamp_column``."""
    return F.array_position(F.lit(list(run_times)), F.col(timestamp_column)).cast("int")


def staged_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the district info staging model from the input districts."""
    return staging.district_info(DISTRICTS.read(spark, data_dir))


def located_stations(
    spark: SparkSession, data_dir: str, named: bool = False
) -> DataFrame:
    """Return the accepted stations within a district. Station names are read only if ``named`` is true."""
    stations = staging.station_info(
        SNAPSHOTS.read(spark, data_dir), labels=["station_name"] if named else []
    )
    return station_districts(stations, staged_districts(spark, data_dir))


def located_grid(
    spark: SparkSession,
    data_dir: str,
    ticks: Ticks,
    named: bool = False,
    with_docks: bool = False,
) -> DataFrame:
    """Return the hourly status of the accepted stations within a district.

    Dock counts are only the final tiebreaker, so dropping them does not affect bike counts.
    """
    readings = staging.status_readings(SNAPSHOTS.read(spark, data_dir))
    projected_readings = readings if with_docks else readings.drop("numdocksavailable")
    return hourly_status(
        located_stations(spark, data_dir, named), projected_readings, ticks
    )


def grid_with_positions(spark: SparkSession, data_dir: str, ticks: Ticks) -> DataFrame:
    """Return the hourly status of accepted stations with valid coordinates, including those outside any district."""
    snapshots = SNAPSHOTS.read(spark, data_dir)
    stations = on_the_map(staging.station_info(snapshots, labels=[]))
    return hourly_status(stations, staging.status_readings(snapshots), ticks)
