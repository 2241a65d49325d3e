"""Decode WKB and GeoJSON points and boundaries into plain coordinates."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.sources.wkb import TYPE_NAMES, decode_shapes

# Nesting levels, outermost first: polygons, rings, positions, coordinates.
_MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_RINGS_EXPR = "flatten(polygons)"
_POSITIONS_EXPR = f"flatten({_RINGS_EXPR})"
# Geometry validation rules. The first matching condition determines the rejection reason.
_DEFECT_CONDITIONS = {
    "no_geometry": "wkb IS NULL AND geojson IS NULL",
    "unsupported_type": f"geometry_type NOT IN {tuple(TYPE_NAMES.values())}",
    "undecodable": f"flatten({_POSITIONS_EXPR}) IS NULL OR exists(flatten({_POSITIONS_EXPR}), number -> number IS NULL)",
    "not_two_dimensional": f"exists({_POSITIONS_EXPR}, position -> size(position) != 2)",
    "empty": f"size({_POSITIONS_EXPR}) = 0 OR exists(polygons, rings -> size(rings) = 0)",
    "short_ring": f"geometry_type != 'Point' AND exists({_RINGS_EXPR}, ring -> size(ring) < 4)",
    "out_of_range": f"exists({_POSITIONS_EXPR}, position -> abs(position[0]) > 180 OR abs(position[1]) > 90)",
    "open_ring": f"exists({_RINGS_EXPR}, ring -> ring[0] != element_at(ring, -1))",
}


def _from_wkb(wkb_column: str) -> Column:
    @F.arrow_udf(f"struct<geometry_type: string, polygons: {_MULTIPOLYGON_TYPE}>")
    def decode(values: pa.Array) -> pa.Array:
        return decode_shapes(values)

    return decode(wkb_column)


def _geojson_type(geojson_column: str) -> Column:
    # The parser ignores trailing content, so append a sentinel that it only reaches after a single, complete value.
    json_array = F.concat(F.lit("["), geojson_column, F.lit(',{"type":"end"}]'))
    types = F.from_json(
        json_array, "array<struct<type: string>>", _STRICT_JSON_OPTIONS
    )["type"]
    return F.when(F.slice(types, 2, 2) == F.lit(["end"]), types[0])


def _geojson_polygons(geojson_column: str, geometry_type: Column) -> Column:
    def parse_coordinates(depth: int) -> Column:
        schema = f"coordinates {'array<' * depth}double{'>' * depth}"
        return F.from_json(geojson_column, schema, _STRICT_JSON_OPTIONS)["coordinates"]

    return (
        F.when(
            geometry_type == "Point", F.array(F.array(F.array(parse_coordinates(1))))
        )
        .when(geometry_type == "Polygon", F.array(parse_coordinates(3)))
        .when(geometry_type == "MultiPolygon", parse_coordinates(4))
    )


def decode(exports_df: DataFrame) -> DataFrame:
    """Add ``geometry_type``, ``polygons`` and, for invalid shapes, a ``reason``. WKB takes precedence over GeoJSON."""
    geometry_type = F.col("geometry_type")
    geojson_shape = F.struct(
        geometry_type, _geojson_polygons("geojson", geometry_type).alias("polygons")
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in _DEFECT_CONDITIONS.items()
    )
    return (
        exports_df.withColumn("geometry_type", _geojson_type("geojson"))
        .withColumn(
            "_shape", F.when(F.isnull("wkb"), geojson_shape).otherwise(_from_wkb("wkb"))
        )
        .select(*exports_df.columns, "_shape.*")
        .withColumn("reason", F.expr(f"CASE {when_clauses} END"))
    )


def points(valid_df: DataFrame) -> DataFrame:
    """Return the decoded Point geometries with their ``lon`` and ``lat``."""
    position_expr = "polygons[0][0][0]"
    return valid_df.filter("geometry_type = 'Point'").selectExpr(
        "shape_id", "layer", f"{position_expr}[0] AS lon", f"{position_expr}[1] AS lat"
    )


def explode_rings(valid_df: DataFrame) -> DataFrame:
    """Return one row per ring of the decoded boundaries, indexed in encoded order."""
    shape_columns = ("shape_id", "layer", "geometry_type")
    return (
        valid_df.filter("geometry_type != 'Point'")
        .selectExpr(*shape_columns, "posexplode(polygons) AS (polygon_index, rings)")
        .selectExpr(
            *shape_columns, "polygon_index", "posexplode(rings) AS (ring_index, ring)"
        )
        .withColumn(
            "ring",
            F.expr(
                "transform(ring, position -> named_struct('x', position[0], 'y', position[1]))"
            ),
        )
    )


def explode_vertices(points_df: DataFrame, rings_df: DataFrame) -> DataFrame:
    """Return one row per vertex from :func:`points` and :func:`explode_rings`. All indexes are 0 for a point."""
    ring_vertices_df = rings_df.selectExpr(
        "*", "posexplode(ring) AS (vertex_index, vertex)"
    ).selectExpr(
        "shape_id",
        "polygon_index",
        "ring_index",
        "vertex_index",
        "geometry_type",
        "vertex.x AS lon",
        "vertex.y AS lat",
    )
    return ring_vertices_df.union(
        points_df.selectExpr("shape_id", "0", "0", "0", "'Point'", "lon", "lat")
    )
