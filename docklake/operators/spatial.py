"""Point-in-polygon joins, implemented as equi-joins on grid cells.

Spark would plan the containment test as a nested loop join over all points and polygons. Instead, each polygon
is indexed on a grid scaled to its size, and each cell keeps only the edges that a ray cast from within it can
intersect. A point looks up one cell per grid level in use and is tested against those edges. Neither side has
to fit in memory: the cells are broadcast only if they are small enough; otherwise hot cells are salted.

Points have ``lon`` and ``lat``. Polygons have ``geom``; their other columns are added to the matching points.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.functions import geometry
from docklake.operators.skew import balanced_join, get_broadcast_threshold
from docklake.parallel import run_in_parallel
from docklake.sources.storage import materialise

_CELL_COLUMNS = ["_level", "_row", "_column"]
# Cell sizes are powers of four, which keeps the number of grid levels small and makes division exact.
_CELL_SIZE_SQL = "pow(4, _level)"
_EDGE_BYTES, _CELL_BYTES = 48, 96


def _add_bounding_boxes(polygons: DataFrame) -> DataFrame:
    """Add each polygon's bounding box and grid level. Polygons with more vertices get a finer grid."""
    vertices = F.flatten("geom")
    xs, ys = vertices["x"], vertices["y"]
    bounds = {
        "_west": F.array_min(xs),
        "_east": F.array_max(xs),
        "_south": F.array_min(ys),
        "_north": F.array_max(ys),
    }
    extent = "greatest(_east - _west, _north - _south, 1e-9)"
    cells_per_side = "greatest(2, sqrt(size(flatten(geom))) / 2)"
    return (
        polygons.filter("size(geom) > 0")
        .withColumns(bounds)
        .withColumn("_level", F.expr(f"ceil(log(4, {extent} / {cells_per_side}))"))
    )


def _explode_grid_cells(extents: DataFrame, attributes: list[str]) -> DataFrame:
    """Return one row per polygon and bounding box cell, with the ``_edges`` an eastward ray from it can intersect."""
    grid_rows = "explode(sequence(floor(_south / _size), floor(_north / _size)))"
    grid_columns = "explode(sequence(floor(_west / _size), floor(_east / _size)))"
    overlaps_row = "greatest(e.y1, e.y2) >= _row * _size AND least(e.y1, e.y2) <= (_row + 1) * _size"
    not_west_of_cell = "greatest(e.x1, e.x2) >= _column * _size"
    return (
        extents.withColumns(
            {"_size": F.expr(_CELL_SIZE_SQL), "_edges": geometry.edges("geom")}
        )
        .withColumn("_row", F.expr(grid_rows))
        .withColumn("_edges", F.expr(f"filter(_edges, e -> {overlaps_row})"))
        .withColumn("_column", F.expr(grid_columns))
        .select(
            *_CELL_COLUMNS,
            *attributes,
            F.expr(f"filter(_edges, e -> {not_west_of_cell}) AS _edges"),
        )
    )


def _join_candidate_polygons(
    points: DataFrame, polygons: DataFrame, attributes: list[str], how: str
) -> DataFrame:
    """Join points to candidate polygons by grid cell, and flag containment in ``_inside``."""

    def build_cells_with_stats() -> tuple[DataFrame, list[int], int | None]:
        cells = materialise(
            _explode_grid_cells(_add_bounding_boxes(polygons), attributes)
        )
        row_bytes = (
            F.octet_length(F.struct(*attributes).cast("string"))
            + F.size("_edges") * _EDGE_BYTES
            + _CELL_BYTES
        )
        return cells, *cells.agg(F.collect_set("_level"), F.sum(row_bytes)).first()

    spark = points.sparkSession
    (cells, levels, size_bytes), materialised_points = run_in_parallel(
        spark, build_cells_with_stats, lambda: materialise(points)
    )
    # With no polygons, explode_outer yields a null level so that points are not dropped before the join.
    probes = materialised_points.withColumn(
        "_level", F.explode_outer(F.lit(sorted(levels)).cast("array<bigint>"))
    ).withColumns(
        {
            "_row": F.expr(f"floor(lat / {_CELL_SIZE_SQL})"),
            "_column": F.expr(f"floor(lon / {_CELL_SIZE_SQL})"),
        }
    )
    if (size_bytes or 0) <= get_broadcast_threshold(spark):
        pairs = probes.join(F.broadcast(cells), _CELL_COLUMNS, how)
    else:
        pairs = balanced_join(
            probes, cells.hint("merge"), _CELL_COLUMNS, F.xxhash64(*points.columns), how
        )
    return pairs.withColumn(
        "_inside", geometry.is_strictly_inside("lon", "lat", "_edges")
    )


def _attribute_columns(polygons: DataFrame) -> list[str]:
    return [name for name in polygons.columns if name != "geom"]


def spatial_join(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return one row per point and polygon that strictly contains it."""
    attributes = _attribute_columns(polygons)
    return (
        _join_candidate_polygons(points, polygons, attributes, "inner")
        .filter("_inside")
        .select(*points.columns, *attributes)
    )


def locate_points(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return each distinct row of ``points`` with the polygon that strictly contains it, or nulls if none does.

    Where polygons overlap, the one with the smallest attributes, compared from left to right, is selected.
    """
    attributes = _attribute_columns(polygons)
    min_polygon = F.min(F.when(F.col("_inside"), F.struct(*attributes))).alias(
        "_polygon"
    )
    located = (
        _join_candidate_polygons(points, polygons, attributes, "left")
        .groupBy(*points.columns)
        .agg(min_polygon)
    )
    return located.select(*points.columns, "_polygon.*")
