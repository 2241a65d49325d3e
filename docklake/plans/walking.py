"""Proximity models based on walking distance from a station.

These models read their input more than once, so unlike the other models they checkpoint it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.functions import geometry
from docklake.operators import proximity
from docklake.operators.asof import TICK_COLUMN
from docklake.operators.components import label_connected_cells
from docklake.operators.coverage import compute_coverage_fractions
from docklake.operators.skew import lookup_join
from docklake.sources.storage import materialise

WALKING_DISTANCE_M = 500
SHORT_WALK_M = 400
CATCHMENT_RADIUS_M = 300


def on_the_map(stations: DataFrame) -> DataFrame:
    """Return the code and position of each station with valid coordinates."""
    return stations.filter(geometry.is_valid_coordinate("lon", "lat")).select(
        "station_code", "lon", "lat"
    )


def nearest_available(
    grid: DataFrame, radius_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """For each tick at which a station is empty, find the nearest station within ``radius_m`` that has a bike.

    ``grid`` is an hourly status that includes station positions.
    """
    return _find_nearest_with_stock(
        grid, "numbikesavailable", radius_m
    ).withColumnRenamed("stock", "nearest_bikes")


def nearest_free_dock(
    grid: DataFrame, radius_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """For each tick at which a station is full, find the nearest station within ``radius_m`` that has a free dock."""
    return _find_nearest_with_stock(
        grid, "numdocksavailable", radius_m
    ).withColumnRenamed("stock", "nearest_docks")


def _find_nearest_with_stock(
    grid: DataFrame, count_column: str, radius_m: float
) -> DataFrame:
    """For each station and tick where ``count_column`` is 0, find the nearest station with a positive count (``stock``)."""
    availability = materialise(
        grid.select(
            "station_code",
            F.col(count_column).alias("stock"),
            TICK_COLUMN,
            "lon",
            "lat",
        )
    )
    matches = proximity.nearest(
        availability.filter("stock = 0").drop("stock"),
        availability.filter("stock > 0"),
        radius_m,
        [TICK_COLUMN],
    )
    return matches.selectExpr(
        "station_code",
        TICK_COLUMN,
        "nearest.station_code AS nearest_code",
        "nearest.stock",
        "distance_m",
    )


def walk_coverage(
    stations: DataFrame, districts: DataFrame, radius_m: float = CATCHMENT_RADIUS_M
) -> DataFrame:
    """Estimate the fraction of each district's area within ``radius_m`` of any station.

    The result is accurate to 0.01, and null for districts without a boundary.
    """
    coverage = compute_coverage_fractions(
        districts, "arrondissement_id", on_the_map(stations), radius_m
    )
    return districts.join(coverage, "arrondissement_id", "left").selectExpr(
        "arrondissement_id",
        "arrondissement_name",
        "if(geom IS NULL, NULL, nvl(covered_share, 0)) AS covered_share",
    )


def walk_groups(
    stations: DataFrame,
    radius_m: float = SHORT_WALK_M,
    crowd: int = proximity.DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Find connected components of stations linked within ``radius_m``, each labelled with its lowest station code."""
    stations = materialise(on_the_map(stations))
    sites = materialise(proximity.aggregate_within_radius(stations, radius_m, crowd))
    edges = sites.selectExpr("cell AS a", "explode(reached_cells) AS b").filter(
        "a <= b"
    )
    labelled_sites = lookup_join(
        sites.drop("reached_cells"), label_connected_cells(edges), ["cell"]
    )
    members = materialise(
        lookup_join(stations, labelled_sites.drop("cell"), ["lon", "lat"])
    )
    groups = members.groupBy("component").agg(
        F.min("station_code").alias("group_code"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).selectExpr(
        "station_code", "group_code", "group_size", "in_reach - 1 AS neighbour_count"
    )
