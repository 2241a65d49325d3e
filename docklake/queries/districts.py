"""Queries for station-to-district assignment, the density mart and its map export, and the underlying geometry."""

from pyspark.sql import DataFrame, SparkSession

from docklake.jobs import maps, transform
from docklake.plans import districts, staging, walking
from docklake.queries import inputs
from docklake.queries.sql import SQL_ACCEPTED, SQL_LOCATED, sql_spatial_join
from docklake.sources import shapes
from docklake.sources.catalog import STATION_DENSITY_MART
from docklake.sources.datasets import DISTRICTS, GEOMETRY_EXPORTS, SNAPSHOTS
from docklake.sources.warehouse import Warehouse


def _build_warehouse_with_density_mart(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    located_stations = inputs.located_stations(spark, data_dir)
    transform.publish_station_density(
        warehouse, located_stations, inputs.staged_districts(spark, data_dir)
    )
    return warehouse


def station_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each accepted station to the district whose boundary contains it."""
    return inputs.located_stations(spark, data_dir, named=True)


STATION_DISTRICTS_SQL = f"WITH {SQL_LOCATED} SELECT * FROM located"


def unlocated_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted stations excluded from the marts because they have no position or no matching district."""
    stations = staging.station_info(
        SNAPSHOTS.read(spark, data_dir), labels=["station_name"]
    )
    return districts.unlocated_stations(
        stations, inputs.staged_districts(spark, data_dir)
    )


UNLOCATED_STATIONS_SQL = f"""
    WITH {SQL_LOCATED}
    SELECT station_code, station_name, lon, lat, if(lon IS NULL, 'no_position', 'no_district') AS reason
    FROM stations ANTI JOIN located USING (station_code)"""


def district_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct accepted stations located in each district across all snapshots."""
    snapshots = SNAPSHOTS.read(spark, data_dir)
    codes = staging.station_codes(snapshots)
    return districts.count_historical_stations_by_district(
        snapshots, codes, inputs.staged_districts(spark, data_dir)
    )


DISTRICT_STATION_COUNTS_SQL = f"""
    WITH {SQL_ACCEPTED},
    points AS (
        SELECT DISTINCT station_code, coordonnees_geo.lon, coordonnees_geo.lat
        FROM station_snapshots JOIN accepted ON stationcode = station_code),
    {sql_spatial_join("points")}
    SELECT c_ar AS arrondissement_id, count(DISTINCT station_code) AS station_count
    FROM points JOIN containing USING (lon, lat) GROUP BY ALL"""


def station_density_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart of stations per square kilometre and return it without the boundaries."""
    return (
        _build_warehouse_with_density_mart(spark, data_dir)[STATION_DENSITY_MART]
        .read()
        .drop("geom")
    )


STATION_DENSITY_MART_SQL = f"""
    WITH {SQL_LOCATED}
    SELECT arrondissement_id, arrondissement_name, count(*) AS station_count, surface_km2,
           round(count(*) / nullif(surface_km2, 0), 2) AS station_density
    FROM located GROUP BY arrondissement_id, arrondissement_name, surface_km2"""


def top_station_density_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district with the most stations per square kilometre."""
    return districts.densest_district(
        districts.station_density(inputs.located_stations(spark, data_dir))
    )


TOP_STATION_DENSITY_DISTRICT_SQL = f"""
    SELECT * FROM ({STATION_DENSITY_MART_SQL}) WHERE NOT isnan(station_density)
    ORDER BY station_density DESC, arrondissement_id LIMIT 1"""


def district_walk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of each district within 300 m of an accepted station, to show gaps that density misses."""
    stations = staging.station_info(SNAPSHOTS.read(spark, data_dir), labels=[])
    return walking.walk_coverage(stations, inputs.staged_districts(spark, data_dir))


def density_map_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored density mart as GeoJSON, and return each feature with its centroid and label."""
    return maps.export_density_map(_build_warehouse_with_density_mart(spark, data_dir))


def district_geometry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each district's declared area against the area computed from its boundary."""
    return districts.geometry_audit(DISTRICTS.read(spark, data_dir))


DISTRICT_GEOMETRY_AUDIT_SQL = """
    WITH edges AS (
        SELECT c_ar, origin, ring[i].x - origin.x AS x1, ring[i].y - origin.y AS y1,
               ring[i + 1].x - origin.x AS x2, ring[i + 1].y - origin.y AS y2, x1 * y2 - x2 * y1 AS wedge
        FROM (SELECT *, unnest(range(1, len(ring))) AS i
              FROM (SELECT c_ar, geom[1][2] AS origin, unnest(geom) AS ring FROM districts))),
    measured AS (
        SELECT c_ar, any_value(origin.x) + sum(wedge * (x1 + x2)) / (3 * sum(wedge)) AS centroid_lon,
               any_value(origin.y) + sum(wedge * (y1 + y2)) / (3 * sum(wedge)) AS centroid_lat,
               sum(wedge) / 2 * 111195e0 * 111195e0 * cos(radians(centroid_lat)) AS area_m2
        FROM edges GROUP BY c_ar)
    SELECT c_ar AS arrondissement_id, surface AS declared_m2, centroid_lon, centroid_lat, area_m2,
           CASE WHEN geom IS NULL THEN 'no_geometry'
                WHEN surface IS NULL OR NOT isfinite(surface) OR surface <= 0 THEN 'no_surface'
                WHEN abs(surface - area_m2) > 0.05 * area_m2 THEN 'mismatch'
                ELSE 'ok' END AS finding
    FROM districts LEFT JOIN measured USING (c_ar)"""


def geometry_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write WKB and GeoJSON shapes as plain coordinates, quarantine invalid ones, and return every vertex."""
    warehouse = Warehouse.scratch(spark)
    maps.load_shapes(warehouse, GEOMETRY_EXPORTS.read(spark, data_dir))
    return shapes.explode_vertices(
        warehouse[maps.SHAPE_POINTS].read(), warehouse[maps.SHAPE_RINGS].read()
    )
