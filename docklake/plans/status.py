"""Hourly bike and dock counts per station, stored in the status mart and read by the dashboards."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.functions import clock
from docklake.operators.asof import TICK_COLUMN, Ticks, asof_grid
from docklake.operators.skew import salted_join, compute_salt_counts
from docklake.plans.districts import select_boundaries, with_geojson
from docklake.plans.staging import with_location
from docklake.sources.table import DAY_COLUMN

# Columns compared between two versions of a row, mapped to their aliases in the diff.
_READING_COLUMNS = {
    "numbikesavailable": "bikes",
    "numdocksavailable": "docks",
    "last_record_time": "record_time",
}
_COMPARISON_COLUMNS = _READING_COLUMNS | {"arrondissement_id": "arrondissement_id"}


def hourly_status(stations: DataFrame, readings: DataFrame, ticks: Ticks) -> DataFrame:
    """Return one row per station and tick, with the latest counts as of that tick and their ``last_record_time``.

    ``readings`` can be status readings or the station status model. All ``stations`` columns are preserved.
    """
    grid = asof_grid(stations, readings, "station_code", "update_time", ticks)
    return grid.drop("file_name").withColumnRenamed("update_time", "last_record_time")


def status_mart(
    located_stations: DataFrame, readings: DataFrame, districts: DataFrame, ticks: Ticks
) -> DataFrame:
    """Build the hourly status with map geometry. ``located_stations`` is read twice, so materialise it first."""
    grid = hourly_status(
        with_location(located_stations).drop("lon", "lat"), readings, ticks
    )
    return with_boundaries(grid, located_stations, districts, ticks)


def with_boundaries(
    grid: DataFrame, located_stations: DataFrame, districts: DataFrame, ticks: Ticks
) -> DataFrame:
    """Add district boundaries to the hourly status of ``located_stations``.

    The boundary is much larger than the rest of a row, so it is added last, with a sort-merge join on
    ``day`` and district. The output is then already sorted for writing to a table partitioned by day,
    so the wide rows are never shuffled or sorted.
    """
    exploded_days = F.explode(F.sequence(F.lit(ticks.days[0]), F.lit(ticks.days[-1])))
    return salted_join(
        grid.withColumn(DAY_COLUMN, clock.utc_date(TICK_COLUMN)),
        with_geojson(select_boundaries(districts))
        .withColumn(DAY_COLUMN, exploded_days)
        .hint("merge"),
        on=[DAY_COLUMN, "arrondissement_id"],
        salts=compute_salt_counts(located_stations, ["arrondissement_id"]),
        dealt_by=F.hash("station_code"),
        how="left",
    )


def comparison_columns(left_name: str, right_name: str) -> list[str]:
    """Return the names of the left and right value columns produced by :func:`diff_hourly_statuses`."""
    return [
        f"{side}_{name}"
        for name in _COMPARISON_COLUMNS.values()
        for side in (left_name, right_name)
    ]


def diff_hourly_statuses(
    left: DataFrame,
    right: DataFrame,
    left_name: str,
    right_name: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the (station, tick) rows that are missing from one side or differ in reading or district.

    Includes :func:`comparison_columns`, both ``in_<name>`` flags, ``reading_differs``, and ``extra_columns`` from ``left``.
    """

    def select_prefixed(
        df: DataFrame, side: str, *passthrough_columns: str
    ) -> DataFrame:
        values = (
            F.col(column).alias(f"{side}_{alias}")
            for column, alias in _COMPARISON_COLUMNS.items()
        )
        return df.select(
            "station_code",
            TICK_COLUMN,
            F.lit(True).alias(f"in_{side}"),
            *values,
            *passthrough_columns,
        )

    def any_column_differs(names: Iterable[str]) -> Column:
        return F.expr(
            " OR ".join(
                f"NOT {left_name}_{name} <=> {right_name}_{name}" for name in names
            )
        )

    presence_columns = [f"in_{left_name}", f"in_{right_name}"]
    joined = select_prefixed(left, left_name, *extra_columns).join(
        select_prefixed(right, right_name), ["station_code", TICK_COLUMN], "full"
    )
    return (
        joined.fillna(False, presence_columns)
        .filter(
            F.expr(" != ".join(presence_columns))
            | any_column_differs(_COMPARISON_COLUMNS.values())
        )
        .withColumn("reading_differs", any_column_differs(_READING_COLUMNS.values()))
    )


def with_positions(mart: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` to status mart rows by parsing ``location``."""
    lat, lon = (F.expr(f"double(split_part(location, ',', {part}))") for part in (1, 2))
    return mart.withColumns({"lon": lon, "lat": lat})


def status_by_report_time(
    snapshots: DataFrame, codes: DataFrame, ticks: Ticks
) -> DataFrame:
    """Compute the hourly status by event time (``report_time``), so late-arriving data lands in the correct hour."""
    reports = snapshots.selectExpr(
        "stationcode AS station_code",
        "duedate AS report_time",
        "ingest_time",
        "file_name",
        "numbikesavailable",
        "numdocksavailable",
    )
    grid = asof_grid(codes, reports, "station_code", "report_time", ticks)
    age = clock.seconds_between("report_time", TICK_COLUMN).alias("age_seconds")
    return grid.select(
        "station_code",
        TICK_COLUMN,
        "numbikesavailable",
        "numdocksavailable",
        "report_time",
        age,
    )
