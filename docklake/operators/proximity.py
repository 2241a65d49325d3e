"""Exact great-circle radius searches, implemented as equi-joins on grid cells.

Points are converted to 3D Cartesian coordinates, where the poles and antimeridian need no special handling
and Euclidean distance preserves great-circle ordering. Space is partitioned into cubes as wide as the search
sphere, so a sphere overlaps up to eight. Points at the same position are first merged into a *site*.

If a cube contains more than ``crowd`` sites, cubes are subdivided until none does, to avoid a quadratic
pairwise comparison. The search then traverses the resulting bounding box tree, descending only into boxes
that cannot be accepted or pruned as a whole. The number of candidates is never capped.

All inputs must have valid ``lon`` and ``lat`` values.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklake.functions.geometry import EARTH_RADIUS_M
from docklake.operators.skew import balanced_join

DENSE_CELL_THRESHOLD = 128
# Each level divides a cube's side by four. At maximum depth, a one-kilometre side is below a millimetre.
_MAX_DEPTH = 12
_AXES = ("_x", "_y", "_z")
# Coordinates are in units of the search diameter, so the radius is 0.5.
_SQUARED_RADIUS = 0.25
# Distance along axis ``a`` from a point to a box's nearest bound, farthest bound and representative site.
_MIN_BOX_DISTANCE_SQL = "greatest({a}_low - {a}, {a} - {a}_high, 0)"
_MAX_BOX_DISTANCE_SQL = "greatest({a} - {a}_low, {a}_high - {a})"
_SITE_DISTANCE_SQL = "{a} - _site.{a}"


def _squared_distance(axis_template: str) -> Column:
    """Return the squared Euclidean distance for one of the per-axis SQL templates above."""
    return F.expr(
        " + ".join(f"pow({axis_template.format(a=axis)}, 2)" for axis in _AXES)
    )


def _search_diameter(radius_m: float) -> float:
    """Return twice the chord length for a great-circle distance of ``radius_m``."""
    return 4 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))


def _with_cartesian_coordinates(points: DataFrame, radius_m: float) -> DataFrame:
    """Add Cartesian coordinates, measured in search diameters from a corner of the Earth's bounding cube."""
    scale = EARTH_RADIUS_M / _search_diameter(radius_m)
    unit_vector = (
        "cos(radians(lat)) * cos(radians(lon))",
        "cos(radians(lat)) * sin(radians(lon))",
        "sin(radians(lat))",
    )
    return points.withColumns(
        {
            axis: F.expr(f"(1 + {coord}) * {scale!r}D")
            for axis, coord in zip(_AXES, unit_vector)
        }
    )


def _cell_index(level: int) -> Column:
    """Return the three integer indices of the cube containing a point at ``level``."""
    return F.array(*(F.expr(f"floor({axis} * {4**level})") for axis in _AXES))


def _explode_probes(points: DataFrame) -> DataFrame:
    """Explode each point into the eight cubes that its search sphere may overlap."""
    cubes = ", ".join(
        "array("
        + ", ".join(
            f"floor({axis} - 0.5D) + {corner >> bit & 1}"
            for bit, axis in enumerate(_AXES)
        )
        + ")"
        for corner in range(8)
    )
    return points.withColumn("_parent", F.expr(f"explode(array({cubes}))"))


def _find_tree_depth(sites: DataFrame, within: Sequence[str], crowd: int) -> int:
    """Return the first level at which no cube has more than ``crowd`` sites, capped at ``_MAX_DEPTH``."""
    for level in range(_MAX_DEPTH):
        if (
            sites.groupBy(*within, _cell_index(level))
            .count()
            .filter(F.col("count") > crowd)
            .isEmpty()
        ):
            return level
    return _MAX_DEPTH


def _compute_bounding_boxes(
    sites: DataFrame, within: Sequence[str], level: int, *agg_exprs: Column
) -> DataFrame:
    """Return the bounding box of the sites in each cube at ``level``."""
    bounds = [
        agg_fn(axis).alias(f"{axis}_{name}")
        for axis in _AXES
        for name, agg_fn in (("low", F.min), ("high", F.max))
    ]
    return sites.groupBy(
        *within,
        _cell_index(level - 1).alias("_parent"),
        _cell_index(level).alias("_box"),
    ).agg(*bounds, *agg_exprs)


def _build_leaf_boxes(
    sites: DataFrame, within: Sequence[str], depth: int, *extra_cols: Column
) -> DataFrame:
    """Represent each site as a zero-size leaf box below the deepest level."""
    bounds = [
        F.col(axis).alias(f"{axis}_{name}")
        for axis in _AXES
        for name in ("low", "high")
    ]
    return sites.select(
        *within, _cell_index(depth).alias("_parent"), *bounds, *extra_cols
    )


def _join_probes_to_boxes(
    probes: DataFrame, boxes: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Join each probe to the boxes in its cube, salting hot cubes across several tasks."""
    return balanced_join(
        probes, boxes, [*within, "_parent"], dealt_by=F.xxhash64("lon", "lat")
    )


def aggregate_within_radius(
    points: DataFrame, radius_m: float, crowd: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Aggregate the points within ``radius_m`` of each distinct position. ``points`` is read several times.

    Returns ``lon``, ``lat``, ``in_reach`` (the point count, including those at the position itself), ``cell``
    and ``reached_cells``. All points in a cell are within the radius of each other, and a position reaches at
    most a few dozen cells, so the cells form a sparse graph that preserves the points' connectivity.
    """
    point_counts = points.groupBy("lon", "lat").agg(F.count("*").alias("_points"))
    sites = _with_cartesian_coordinates(point_counts, radius_m).withColumn(
        "cell", _cell_index(1)
    )
    probe_cols = ["lon", "lat", "cell", *_AXES]
    is_contained = _squared_distance(_MAX_BOX_DISTANCE_SQL) <= _SQUARED_RADIUS
    depth = _find_tree_depth(sites, [], crowd)

    probes = _explode_probes(sites.select(*probe_cols))
    box_matches = []
    for level in range(1, depth + 1):
        boxes = _compute_bounding_boxes(
            sites,
            [],
            level,
            F.sum("_points").alias("_points"),
            F.min("cell").alias("_reached"),
        )
        pairs = _join_probes_to_boxes(probes, boxes).filter(
            _squared_distance(_MIN_BOX_DISTANCE_SQL) <= _SQUARED_RADIUS
        )
        # Accept boxes fully inside the search sphere, and descend into those that only partly overlap it.
        box_matches.append(pairs.filter(is_contained))
        probes = pairs.filter(~is_contained).select(
            *probe_cols, F.col("_box").alias("_parent")
        )
    leaves = _build_leaf_boxes(
        sites, [], depth, F.col("_points"), F.col("cell").alias("_reached")
    )
    matches = _join_probes_to_boxes(probes, leaves).filter(is_contained)
    for pairs in box_matches:
        matches = matches.unionByName(pairs.drop("_box"))
    return matches.groupBy("lon", "lat", "cell").agg(
        F.sum("_points").alias("in_reach"),
        F.collect_set("_reached").alias("reached_cells"),
    )


def nearest(
    queries: DataFrame,
    targets: DataFrame,
    radius_m: float,
    within: Sequence[str] = (),
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Add the ``nearest`` target within ``radius_m`` and its ``distance_m`` to each query point, or nulls if none.

    Targets must match on the ``within`` columns. ``nearest`` is a struct of the target's other columns.
    Distances are compared to the centimetre, with ties broken by the smallest struct. Query points at the
    same position share one search. Both inputs are read several times.
    """
    attributes = [
        name for name in targets.columns if name not in ("lon", "lat", *within)
    ]
    unique_targets = targets.groupBy(*within, "lon", "lat").agg(
        F.min(F.struct(*attributes)).alias("nearest")
    )
    sites = _with_cartesian_coordinates(unique_targets, radius_m)
    half_angle_per_unit = _search_diameter(radius_m) / (2 * EARTH_RADIUS_M)

    def build_sort_key(squared_distance: Column, target_col: str) -> Column:
        """Return a (great-circle distance, target) sort key, or null if outside the radius."""
        distance_m = F.asin(F.sqrt(squared_distance) * half_angle_per_unit) * (
            2 * EARTH_RADIUS_M
        )
        sort_key = F.struct(
            F.round(distance_m, 2).alias("distance_m"),
            F.col(target_col).alias("nearest"),
        )
        return F.when(squared_distance <= _SQUARED_RADIUS, sort_key)

    depth = _find_tree_depth(sites, within, crowd)
    query_keys = [*within, "lon", "lat"]
    probes = _explode_probes(
        _with_cartesian_coordinates(queries.select(*query_keys).distinct(), radius_m)
    )
    for level in range(1, depth + 1):
        # Represent each box by its first site in tie-break order. That site, taken at the minimum distance
        # to the box, gives a lower bound on the sort key of every site in the box.
        boxes = _compute_bounding_boxes(
            sites, within, level, F.min(F.struct("nearest", *_AXES)).alias("_site")
        )
        upper_bound = F.min(
            build_sort_key(_squared_distance(_SITE_DISTANCE_SQL), "_site.nearest")
        ).over(Window.partitionBy(*query_keys))
        probes = (
            _join_probes_to_boxes(probes, boxes, within)
            .withColumn(
                "_best_possible",
                build_sort_key(
                    _squared_distance(_MIN_BOX_DISTANCE_SQL), "_site.nearest"
                ),
            )
            .filter("_best_possible IS NOT NULL")
            .withColumn("_best_seen", upper_bound)
            .filter("_best_seen IS NULL OR _best_possible <= _best_seen")
            .select(*query_keys, *_AXES, F.col("_box").alias("_parent"))
        )
    best_matches = (
        _join_probes_to_boxes(
            probes, _build_leaf_boxes(sites, within, depth, F.col("nearest")), within
        )
        .withColumn(
            "_rank", build_sort_key(_squared_distance(_MIN_BOX_DISTANCE_SQL), "nearest")
        )
        .filter("_rank IS NOT NULL")
        .groupBy(*query_keys)
        .agg(F.min("_rank").alias("_rank"))
    )
    joined = balanced_join(
        queries,
        best_matches,
        query_keys,
        dealt_by=F.xxhash64(*queries.columns),
        how="left",
    )
    return joined.select(*queries.columns, "_rank.nearest", "_rank.distance_m")
