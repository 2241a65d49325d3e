"""Dashboard tile queries. ``status_df`` is the stored status mart, or any hourly status with the required columns."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklake.functions import clock
from docklake.functions.numbers import density, share
from docklake.operators.asof import TICK_COLUMN

BIKES = "numbikesavailable"
DOCKS = "numdocksavailable"
CELLS_PER_DEGREE = 128


def spread() -> list[Column]:
    """Return aggregate expressions for the sample standard deviation, minimum and maximum of the bike count."""
    return [
        F.stddev_samp(BIKES).alias("stddev_bikes"),
        F.min(BIKES).alias("min_bikes"),
        F.max(BIKES).alias("max_bikes"),
    ]


def _tick_date() -> Column:
    return clock.utc_date(TICK_COLUMN).alias("tick_date")


def daily_volatility(status_df: DataFrame) -> DataFrame:
    """Compute the volatility of each station's hourly bike count per UTC day."""
    return status_df.groupBy("station_code", _tick_date()).agg(
        F.count(BIKES).alias("observations"), *spread()
    )


def overall_volatility(status_df: DataFrame) -> DataFrame:
    """Compute the volatility of each station's hourly bike count across all ticks, with its latest name."""
    latest_name = F.max_by("station_name", TICK_COLUMN).alias("station_name")
    return status_df.groupBy("station_code").agg(
        latest_name, F.count(BIKES).alias("observations"), *spread()
    )


def most_volatile(volatility_df: DataFrame, top_n: int = 1) -> DataFrame:
    """Return each day's ``top_n`` stations from :func:`daily_volatility`, with their ``rank``.

    Standard deviations are compared to six decimals so that floating-point summation order doesn't affect the
    ranking. Ties go to the lowest station code. Spark applies the limit within each task before the shuffle.
    """
    rank_window = Window.partitionBy("tick_date").orderBy(
        F.round("stddev_bikes", 6).desc(), "station_code"
    )
    return (
        volatility_df.filter("stddev_bikes IS NOT NULL")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select(
            "tick_date",
            "rank",
            "station_code",
            "stddev_bikes",
            "min_bikes",
            "max_bikes",
        )
    )


def heatmap_at(status_df: DataFrame, tick: datetime) -> DataFrame:
    """Return every station's status at the given hour."""
    return status_df.filter(F.col(TICK_COLUMN) == F.lit(tick)).drop(TICK_COLUMN)


def station_trend(status_df: DataFrame, station_code: str) -> DataFrame:
    """Return the hourly bike and dock counts for one station."""
    station_df = status_df.filter(F.col("station_code") == station_code)
    return station_df.select(
        "station_code", TICK_COLUMN, BIKES, DOCKS, "last_record_time"
    )


def district_bike_trend(status_df: DataFrame) -> DataFrame:
    """Sum the available bikes per district and hour."""
    return status_df.groupBy(
        "arrondissement_id", TICK_COLUMN, "arrondissement_name"
    ).agg(F.count(BIKES).alias("reporting_stations"), F.sum(BIKES).alias("total_bikes"))


def district_bike_density(status_df: DataFrame) -> DataFrame:
    """Compute parked bikes per square kilometre for each district and hour."""
    return (
        status_df.groupBy("arrondissement_id", TICK_COLUMN, "surface_km2")
        .agg(F.sum(BIKES).alias("total_bikes"))
        .select("arrondissement_id", TICK_COLUMN, "total_bikes", "surface_km2")
        .withColumn("bike_density", density("total_bikes", "surface_km2"))
    )


def mean_bike_density(status_df: DataFrame) -> DataFrame:
    """Average each district's bikes per square kilometre over the ticks with a non-null bike count."""
    district_cols = ["arrondissement_id", "arrondissement_name", "surface_km2"]
    return (
        status_df.filter(
            f"surface_km2 > 0 AND NOT isnan(surface_km2) AND {BIKES} IS NOT NULL"
        )
        .groupBy(*district_cols)
        .agg(
            F.expr(
                f"sum({BIKES}) / count(DISTINCT {TICK_COLUMN}) / surface_km2 AS mean_bike_density"
            )
        )
        .drop("surface_km2")
    )


def top_bike_density(status_df: DataFrame) -> DataFrame:
    """Return the district with the highest :func:`mean_bike_density`, breaking ties by lowest id."""
    return (
        mean_bike_density(status_df)
        .orderBy(F.desc("mean_bike_density"), "arrondissement_id")
        .limit(1)
    )


def service_levels(status_df: DataFrame) -> DataFrame:
    """Count empty and full station-hours and compute the service rate per district and UTC day."""
    is_empty = F.col(BIKES) <= 0
    is_full = F.col(DOCKS) <= 0
    return (
        status_df.dropna(subset=[BIKES, DOCKS])
        .groupBy("arrondissement_id", _tick_date())
        .agg(
            F.count("*").alias("station_hours"),
            F.count_if(is_empty).alias("empty_hours"),
            F.count_if(is_full).alias("full_hours"),
            share(~is_empty & ~is_full).alias("service_rate"),
        )
    )


def heatmap_cells(
    status_df: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate bikes per grid cell and hour, for heatmaps with too many stations to render individually."""
    cell_cols = [
        F.expr(f"floor(lon * {cells_per_degree}) AS cell_x"),
        F.expr(f"floor(lat * {cells_per_degree}) AS cell_y"),
    ]
    return (
        status_df.filter(F.isnotnull(BIKES))
        .groupBy(*cell_cols, TICK_COLUMN)
        .agg(F.count("*").alias("station_count"), F.sum(BIKES).alias("total_bikes"))
    )
