"""Station-to-district assignment, station density and map features.

``stations_df`` is the station info model and ``districts_df`` is the district info model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.functions import geometry
from docklake.functions.numbers import density
from docklake.operators.spatial import locate_points, spatial_join

SURFACE_TOLERANCE = 0.05


def select_boundaries(districts_df: DataFrame) -> DataFrame:
    """Select the id and geometry of each district."""
    return districts_df.select("arrondissement_id", "geom")


def _join_districts(stations_df: DataFrame, districts_df: DataFrame) -> DataFrame:
    return locate_points(
        stations_df.drop("postal_code", "location"),
        districts_df.select(
            "arrondissement_id", "arrondissement_name", "surface_km2", "geom"
        ),
    )


def station_districts(stations_df: DataFrame, districts_df: DataFrame) -> DataFrame:
    """Join stations to their containing district, dropping unmatched ones. Overlaps resolve to the lowest id."""
    return _join_districts(stations_df, districts_df).filter(
        "arrondissement_id IS NOT NULL"
    )


def unlocated_stations(stations_df: DataFrame, districts_df: DataFrame) -> DataFrame:
    """Return the stations that :func:`station_districts` drops, with the reason for each."""
    reason_expr = "if(lon IS NULL, 'no_position', 'no_district') AS reason"
    unmatched_df = _join_districts(stations_df, districts_df).filter(
        "arrondissement_id IS NULL"
    )
    return unmatched_df.selectExpr(
        "station_code", "station_name", "lon", "lat", reason_expr
    )


def count_historical_stations_by_district(
    snapshots_df: DataFrame, codes_df: DataFrame, districts_df: DataFrame
) -> DataFrame:
    """Count the stations in ``codes_df`` ever located in each district. A station may count in several districts."""
    points_df = (
        snapshots_df.selectExpr(
            "stationcode AS station_code", "coordonnees_geo.lon", "coordonnees_geo.lat"
        )
        .distinct()
        .join(codes_df, "station_code", "left_semi")
    )
    matched_df = spatial_join(points_df, select_boundaries(districts_df))
    return matched_df.groupBy("arrondissement_id").agg(
        F.count_distinct("station_code").alias("station_count")
    )


def station_density(station_districts_df: DataFrame) -> DataFrame:
    """Compute stations per square kilometre for each district with at least one station."""
    return (
        station_districts_df.groupBy(
            "arrondissement_id", "arrondissement_name", "surface_km2"
        )
        .agg(F.count("*").alias("station_count"))
        .select(
            "arrondissement_id", "arrondissement_name", "station_count", "surface_km2"
        )
        .withColumn("station_density", density("station_count", "surface_km2"))
    )


def densest_district(density_df: DataFrame) -> DataFrame:
    """Return the district with the highest station density, breaking ties by lowest id."""
    valid_df = density_df.filter(
        "station_density IS NOT NULL AND NOT isnan(station_density)"
    )
    return valid_df.orderBy(F.desc("station_density"), "arrondissement_id").limit(1)


def with_geojson(districts_df: DataFrame) -> DataFrame:
    """Convert ``geom`` from polygon rings to a GeoJSON string."""
    return districts_df.withColumn("geom", geometry.geojson("geom"))


def _add_area_and_centroid(districts_df: DataFrame) -> DataFrame:
    return districts_df.withColumn(
        "_shape", geometry.area_and_centroid("geom")
    ).selectExpr(
        *districts_df.columns,
        "_shape.x AS centroid_lon",
        "_shape.y AS centroid_lat",
        "_shape.area AS square_degrees",
    )


def map_features(density_mart_df: DataFrame) -> DataFrame:
    """Build a GeoJSON feature and a centroid label for each district in the density mart."""
    property_cols = [
        "arrondissement_id",
        "station_count",
        "surface_km2",
        "station_density",
    ]
    label_expr = "concat(arrondissement_name, ': ', format_number(station_density, '0.0#'), ' st/km²') AS label"
    properties = F.to_json(
        F.struct(*property_cols, "arrondissement_name"), {"ignoreNullFields": "false"}
    )
    feature = F.format_string(
        '{"type":"Feature","geometry":%s,"properties":%s}', "geom", properties
    )
    return with_geojson(_add_area_and_centroid(density_mart_df)).select(
        *property_cols,
        "centroid_lon",
        "centroid_lat",
        F.expr(label_expr),
        feature.alias("feature"),
    )


def geometry_audit(
    raw_districts_df: DataFrame, tolerance: float = SURFACE_TOLERANCE
) -> DataFrame:
    """Validate each district's declared area, the denominator of all density metrics, against its polygon area."""
    area_expr = f"square_degrees * pow({geometry.METRES_PER_DEGREE}, 2) * cos(radians(centroid_lat))"
    finding_expr = f"""
        CASE WHEN geom IS NULL THEN 'no_geometry'
             WHEN surface IS NULL OR NOT (surface > 0 AND surface < double('inf')) THEN 'no_surface'
             WHEN abs(surface - area_m2) <= {tolerance} * area_m2 THEN 'ok'
             ELSE 'mismatch'
        END AS finding"""
    return (
        _add_area_and_centroid(raw_districts_df.select("c_ar", "surface", "geom"))
        .withColumn("area_m2", F.expr(area_expr))
        .selectExpr(
            "c_ar AS arrondissement_id",
            "surface AS declared_m2",
            "centroid_lon",
            "centroid_lat",
            "area_m2",
            finding_expr,
        )
    )
