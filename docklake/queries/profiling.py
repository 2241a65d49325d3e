"""Approximate profiling queries over the raw table."""

from pyspark.sql import DataFrame, SparkSession

from docklake.jobs import side_tables
from docklake.plans import profiling
from docklake.queries import inputs
from docklake.sources.datasets import SNAPSHOTS


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct station, file and report counts per day and overall."""
    return profiling.estimate_coverage(
        side_tables.update_coverage_sketches(
            inputs.create_warehouse(spark, data_dir)
        ).read()
    )


def approx_fill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of station occupancy per commune and hour of day."""
    return profiling.fill_quantiles(SNAPSHOTS.read(spark, data_dir))


def approx_report_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily quantiles of the lag between station report time and ingest time."""
    return profiling.report_lag(SNAPSHOTS.read(spark, data_dir))


def frequent_station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overrepresented station codes in the raw table, where each station should appear once per file."""
    return profiling.find_frequent_station_codes(SNAPSHOTS.read(spark, data_dir))


FREQUENT_STATION_CODES_SQL = """
    SELECT stationcode AS station_code, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM station_snapshots WHERE stationcode IS NOT NULL GROUP BY stationcode QUALIFY 50 * approx_rows >= total_rows"""


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw table for missing values and approximate distinct count."""
    return profiling.column_profile(SNAPSHOTS.read(spark, data_dir))
