"""Compute the fraction of each polygon within a great-circle radius of any point in a set.

Each polygon is split at its vertex latitudes into trapezoids, and then into thin strips. A point covers an exactly
computable chord of a strip's centre line, and the union of the chords is computed with a running maximum.
Strips are thin relative to both the radius and the polygon, so the error in each fraction is well below 0.01.
Points are equi-joined to strips on grid cells sized to the strip length, so areas without points add little cost.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklake.functions import geometry
from docklake.operators.skew import balanced_join, estimate_num_partitions
from docklake.sources.storage import materialise

_STRIPS_PER_POLYGON, _STRIPS_PER_RADIUS = 384, 24
# Chords that start in the same part of a strip are merged first, which bounds the number of rows to sort.
_PARTS_PER_STRIP = 4096
_MIN_CELL_DEGREES = 0.01
# Typical of a dense city. Only used to estimate the partition count.
_CHORDS_PER_STRIP = 12


def compute_coverage_fractions(
    polygons: DataFrame, key: str, points: DataFrame, radius_m: float
) -> DataFrame:
    """Return ``covered_share`` for each ``key`` whose ``geom`` has non-zero area, treating degrees as planar.

    ``points`` must have valid ``lon`` and ``lat`` values. Overlapping coverage is counted once.
    """
    radius_deg = math.degrees(radius_m / geometry.EARTH_RADIUS_M)
    shapes = polygons.select(F.col(key).alias("shape"), "geom")
    shapes = shapes.repartition(
        estimate_num_partitions(shapes, _STRIPS_PER_POLYGON), "shape"
    )
    strips = materialise(
        _split_into_strips(_decompose_into_trapezoids(shapes), radius_deg)
    )
    point_cells = _explode_points_to_cells(
        materialise(points.select("lon", "lat").distinct()), strips, radius_deg
    )
    cell_keys = ["level", "band", "column"]
    tasks = estimate_num_partitions(strips, _CHORDS_PER_STRIP)
    # Spark estimates the strips to be no larger than their polygons, so force a merge join to prevent a broadcast.
    pairs = balanced_join(
        point_cells,
        strips.hint("merge"),
        cell_keys,
        dealt_by=F.xxhash64("lon", "lat"),
        tasks=tasks,
    )

    haversine = (
        f"(pow(sin(radians({radius_deg}D) / 2), 2) - pow(sin(radians(y - lat) / 2), 2))"
    )
    half_chord = f"degrees(2 * asin(sqrt(least({haversine} / (cos(radians(y)) * cos(radians(lat))), 1))))"
    strip_keys = [*cell_keys, "shape", "y", "west", "height"]
    chords = (
        pairs.filter(f"{haversine} > 0 AND abs(y) <= 90")
        .withColumn("half", F.expr(half_chord))
        .selectExpr(
            *strip_keys,
            "east",
            "greatest(lon - half, west) AS start",
            "least(lon + half, east) AS end",
        )
        .filter("start < end")
        .groupBy(
            *strip_keys,
            F.expr(f"floor((start - west) / (east - west) * {_PARTS_PER_STRIP})"),
        )
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    preceding_window = (
        Window.partitionBy(*strip_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_window)),
        F.lit(0),
    )
    return (
        chords.select(
            "shape",
            (newly_covered * F.col("height")).alias("covered"),
            F.lit(0.0).alias("area"),
        )
        .union(strips.selectExpr("shape", "0D", "(east - west) * height"))
        .groupBy(F.col("shape").alias(key))
        .agg(F.expr("least(sum(covered) / sum(area), 1D) AS covered_share"))
    )


def _decompose_into_trapezoids(polygons: DataFrame) -> DataFrame:
    """Build trapezoids between adjacent vertex latitudes by pairing edges from west to east (even-odd rule)."""
    slabs = "sequence(array_position(ys, least(e.y1, e.y2)), array_position(ys, greatest(e.y1, e.y2)) - 1)"
    x_south, x_north = (
        f"e.x1 + (ys[{index}] - e.y1) / (e.y2 - e.y1) * (e.x2 - e.x1)"
        for index in ("i - 1", "i")
    )
    side = f"""named_struct('south', ys[i - 1], 'north', ys[i], 'order', {x_south} + {x_north},
                            'x_south', {x_south}, 'x_north', {x_north})"""
    sides = f"flatten(transform(filter(edges, e -> e.y1 != e.y2), e -> transform({slabs}, i -> {side})))"
    side_pairs = "transform(sequence(1, size(sides) - 1, 2), i -> named_struct('west', sides[i - 1], 'east', sides[i]))"
    latitudes = F.array_sort(F.array_distinct(F.flatten("geom")["y"]))
    return (
        polygons.select(
            "shape", geometry.edges("geom").alias("edges"), latitudes.alias("ys")
        )
        .filter("size(ys) > 1")
        .selectExpr("shape", f"sort_array({sides}) AS sides")
        .selectExpr("shape", f"inline({side_pairs})")
    )


def _split_into_strips(trapezoids: DataFrame, radius_deg: float) -> DataFrame:
    """Return strip centre lines, from ``west`` to ``east`` at latitude ``y``, split at cell boundaries."""
    height = F.expr("west.north - west.south")
    area = F.expr("east.order - west.order") * height
    slab_window = Window.partitionBy("shape", "west.south")
    shape_window = Window.partitionBy("shape")
    count_by_area = (
        F.try_divide(F.sum(area).over(slab_window), F.sum(area).over(shape_window))
        * _STRIPS_PER_POLYGON
    )
    return (
        trapezoids.withColumn(
            "count",
            F.ceil(F.greatest(count_by_area, height / radius_deg * _STRIPS_PER_RADIUS)),
        )
        .withColumn("number", F.explode(F.sequence(F.lit(1), "count")))
        .withColumns(
            {"up": F.expr("(number - 0.5D) / count"), "height": height / F.col("count")}
        )
        .selectExpr(
            "shape",
            "height",
            "west.south + up * (west.north - west.south) AS y",
            *(
                f"{side}.x_south + up * ({side}.x_north - {side}.x_south) AS {side}"
                for side in ("west", "east")
            ),
        )
        .filter("west < east")
        .withColumn(
            "level", F.expr(f"ceil(log(4, greatest(east - west, {_MIN_CELL_DEGREES})))")
        )
        .withColumn(
            "column",
            F.expr(
                "explode(sequence(floor(west / pow(4, level)), floor(east / pow(4, level))))"
            ),
        )
        .withColumns(
            {
                "band": F.expr(f"floor(y / {radius_deg}D)"),
                "west": F.expr("greatest(west, column * pow(4, level))"),
                "east": F.expr("least(east, (column + 1) * pow(4, level))"),
            }
        )
    )


def _explode_points_to_cells(
    points: DataFrame, strips: DataFrame, radius_deg: float
) -> DataFrame:
    """Return one row per point and cell its circle may overlap, shifting by 360 degrees across the antimeridian."""
    half_width = f"if(abs(lat) + {radius_deg}D < 90, degrees(asin(sin(radians({radius_deg}D)) / cos(radians(lat)))), 180)"
    grid_columns = "sequence(floor((lon - width) / pow(4, level)), floor((lon + width) / pow(4, level)))"
    return (
        points.withColumns(
            {
                "width": F.expr(half_width),
                "levels": strips.agg(F.collect_set("level")).scalar(),
            }
        )
        .withColumn(
            "lon",
            F.expr(
                "explode(filter(array(lon - 360, lon, lon + 360), x -> abs(x) <= 180 + width))"
            ),
        )
        .withColumn("level", F.explode("levels"))
        .withColumn(
            "band",
            F.expr(
                f"explode(sequence(floor(lat / {radius_deg}D) - 1, floor(lat / {radius_deg}D) + 1))"
            ),
        )
        .selectExpr("lon", "lat", "level", "band", f"explode({grid_columns}) AS column")
    )
