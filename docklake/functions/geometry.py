"""Planar geometry in degrees, built from higher-order functions.

A shape is an array of closed rings of ``struct<x, y>``. Each outer ring is wound counter-clockwise and is
followed by its holes, which are wound clockwise. Summing signed areas therefore adds polygons and subtracts holes.

The functions take column names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docklake.functions.numbers import format_decimal

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = 111_195.0


def is_valid_coordinate(lon: str, lat: str) -> Column:
    """Check whether the coordinates are in range; false for NaN and null for a missing coordinate."""
    return F.expr(f"abs({lon}) <= 180 AND abs({lat}) <= 90")


def is_placeholder(lon: str, lat: str) -> Column:
    """Check whether the point is (0, 0), the sentinel that feeds send for an unknown position."""
    return F.expr(f"{lon} = 0 AND {lat} = 0")


def format_lat_lon(lon: str, lat: str) -> Column:
    """Format the point as ``lat,lon`` for dashboard maps; null if either coordinate is null."""
    return F.concat(format_decimal(lat), F.lit(","), format_decimal(lon))


def _edges(rings: str) -> str:
    """Build the SQL for :func:`edges` by pairing consecutive vertices in each ring."""
    edge = (
        "named_struct('x1', ring[i].x, 'y1', ring[i].y, 'x2', vertex.x, 'y2', vertex.y)"
    )
    return f"flatten(transform({rings}, ring -> transform(slice(ring, 2, size(ring)), (vertex, i) -> {edge})))"


def edges(rings: str) -> Column:
    """Return all edges of a shape as an array of ``struct<x1, y1, x2, y2>``."""
    return F.expr(_edges(rings))


def is_strictly_inside(x: str, y: str, boundary: str) -> Column:
    """Check whether the point is inside the :func:`edges` of a shape, excluding the boundary.

    Uses ray casting: an eastward ray from an interior point crosses an odd number of edges, so callers only need
    to pass the edges that the ray can intersect. There is no division, and horizontal edges need no special case.
    """
    cross_product = f"(e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1)"
    # A point on an edge yields null, which propagates through the sum.
    crossings = f"""
        CASE WHEN {y} < least(e.y1, e.y2) OR {y} > greatest(e.y1, e.y2) OR {x} > greatest(e.x1, e.x2) THEN 0
             WHEN {x} >= least(e.x1, e.x2) AND {cross_product} = 0 THEN NULL
             ELSE int((e.y1 > {y}) != (e.y2 > {y}) AND ({cross_product} > 0) = (e.y2 > e.y1))
        END"""
    return F.expr(
        f"aggregate({boundary}, 0, (so_far, e) -> so_far + {crossings}) % 2 <=> 1"
    )


def _area_and_centroid_sql(rings: str) -> str:
    """Build the SQL for :func:`area_and_centroid` by summing over one signed triangle per edge."""
    # Triangulate from a vertex of the shape to preserve precision. From (0, 0), a district's area would be
    # the difference of numbers a million times larger.
    x0 = f"get(get({rings}, 0), 0).x"
    y0 = f"get(get({rings}, 0), 0).y"
    area = f"((e.x1 - {x0}) * (e.y2 - {y0}) - (e.x2 - {x0}) * (e.y1 - {y0})) / 2"
    triangle = f"struct({area} AS area, (e.x1 + e.x2 - 2 * {x0}) / 3 AS x, (e.y1 + e.y2 - 2 * {y0}) / 3 AS y)"
    return f"""aggregate(
        transform({_edges(rings)}, e -> {triangle}),
        struct(0D AS area, 0D AS x, 0D AS y),
        (s, t) -> struct(s.area + t.area AS area, s.x + t.area * t.x AS x, s.y + t.area * t.y AS y),
        s -> struct(s.area AS area, {x0} + try_divide(s.x, s.area) AS x, {y0} + try_divide(s.y, s.area) AS y))"""


def area_and_centroid(rings: str) -> Column:
    """Return the shape's area in square degrees and its centroid as ``struct<area, x, y>``."""
    return F.expr(_area_and_centroid_sql(rings))


def geojson(rings: str) -> Column:
    """Serialize the shape as GeoJSON: a Polygon if it has one outer ring, otherwise a MultiPolygon."""
    positions = "transform(one, vertex -> array(vertex.x, vertex.y))"
    last_polygon_with_hole = f"array_append(element_at(polygons, -1), {positions})"
    polygons_with_hole = f"array_append(slice(polygons, 1, size(polygons) - 1), {last_polygon_with_hole})"
    return F.expr(
        f"""aggregate(
            {rings},
            CAST(array() AS array<array<array<array<double>>>>),
            (polygons, one) -> if(size(polygons) = 0 OR {_area_and_centroid_sql("array(one)")}.area > 0,
                                  array_append(polygons, array({positions})),
                                  {polygons_with_hole}),
            polygons -> if(size(polygons) = 1,
                           to_json(struct('Polygon' AS type, polygons[0] AS coordinates)),
                           to_json(struct('MultiPolygon' AS type, polygons AS coordinates))))"""
    )
