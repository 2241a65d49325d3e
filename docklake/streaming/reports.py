"""Streaming jobs over station reports. Every snapshot repeats a station's last report until it sends a new one."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docklake.functions import clock
from docklake.plans.dashboards import spread
from docklake.sources.table import TableSpec
from docklake.sources.warehouse import Warehouse
from docklake.streaming import runner

log = logging.getLogger(__name__)

# Offline stations repeat years-old reports, each with a different date, and faulty clocks give arbitrary timestamps.
_EXPECTED_YEARS = range(2025, 2060)

BIKE_REPORTS = TableSpec(
    "bike_reports",
    "station_code string, report_time timestamp, numbikesavailable bigint",
    key=("station_code", "report_time", "numbikesavailable"),
    day_of="report_time",
    usual_years=_EXPECTED_YEARS,
)
STATION_REPORTS = TableSpec(
    "station_reports",
    f"{BIKE_REPORTS.schema}, numdocksavailable bigint",
    key=(*BIKE_REPORTS.key, "numdocksavailable"),
    day_of="report_time",
    usual_years=_EXPECTED_YEARS,
)
REPORTED_VOLATILITY = TableSpec(
    "reported_volatility",
    "station_code string, report_date date, reports bigint, mean_bikes double, stddev_bikes double, "
    "min_bikes bigint, max_bikes bigint",
    key=("station_code", "report_date"),
    day_of="report_date",
    usual_years=_EXPECTED_YEARS,
)


def _extract_reports(snapshots: DataFrame, spec: TableSpec) -> DataFrame:
    renamed_df = snapshots.withColumnsRenamed(
        {"stationcode": "station_code", "duedate": "report_time"}
    )
    return renamed_df.select(*spec.key).dropna()


def distinct_reports(
    warehouse: Warehouse, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each distinct report once, dropping duplicates however late they arrive."""

    def process_batch(batch_df: DataFrame) -> None:
        with runner.append_new_rows(
            warehouse, STATION_REPORTS, batch_df
        ) as changed_days:
            log.info(
                "%s: %d days gained reports", STATION_REPORTS.name, len(changed_days)
            )

    return runner.start(
        _extract_reports(snapshots, STATION_REPORTS),
        warehouse,
        "distinct_reports",
        process_batch,
        every,
    )


def daily_volatility(
    warehouse: Warehouse, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain bike count statistics per station and report date, including late-arriving reports."""

    def process_batch(batch_df: DataFrame) -> None:
        with runner.append_new_rows(warehouse, BIKE_REPORTS, batch_df) as changed_days:
            if changed_days:
                daily_stats = (
                    warehouse[BIKE_REPORTS]
                    .read(changed_days)
                    .groupBy(
                        "station_code",
                        clock.utc_date("report_time").alias("report_date"),
                    )
                    .agg(
                        F.count("*").alias("reports"),
                        F.avg("numbikesavailable").alias("mean_bikes"),
                        *spread(),
                    )
                )
                warehouse[REPORTED_VOLATILITY].replace_days(daily_stats, changed_days)

    return runner.start(
        _extract_reports(snapshots, BIKE_REPORTS),
        warehouse,
        "daily_volatility",
        process_batch,
        every,
    )
