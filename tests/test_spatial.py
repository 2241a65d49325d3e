import math
import random
from fractions import Fraction
from itertools import pairwise

from docklake.operators.spatial import locate_points, spatial_join
from docklake.sources.schemas import RINGS
from tests.support import (
    assert_same_rows,
    make_box_ring,
    make_dataframe,
    make_hole_ring,
    ring,
)

POINTS_SCHEMA = "lon double, lat double"
POLYGONS_SCHEMA = f"id bigint, geom {RINGS}"


def contains_point(rings, lon, lat):
    """Test point-in-polygon by casting a ray north, using the even-odd rule and exact arithmetic."""
    x, y, crossings = Fraction(lon), Fraction(lat), 0
    for vertices in rings:
        for (x1, y1), (x2, y2) in pairwise(
            (Fraction(vertex["x"]), Fraction(vertex["y"])) for vertex in vertices
        ):
            if x1 == x2 == x and min(y1, y2) <= y <= max(y1, y2):
                return False
            if x1 != x2 and min(x1, x2) <= x <= max(x1, x2):
                intersection_y = y1 + (y2 - y1) * (x - x1) / (x2 - x1)
                if intersection_y == y:
                    return False
                crossings += intersection_y > y and x != max(x1, x2)
    return crossings % 2 == 1


def generate_star_ring(rng, x, y, max_radius, num_vertices):
    angles = (2 * math.pi * i / num_vertices for i in range(num_vertices))
    polar_coordinates = [(angle, max_radius * rng.uniform(0.3, 1)) for angle in angles]
    return ring(
        *(
            (x + radius * math.cos(angle), y + radius * math.sin(angle))
            for angle, radius in polar_coordinates
        )
    )


def assert_join_matches_brute_force(spark, points, polygons):
    expected = [
        (*point, polygon_id)
        for point in points
        for polygon_id, rings in polygons
        if contains_point(rings, *point)
    ]
    assert len(expected) > len(points) / 10
    assert_same_rows(
        spatial_join(
            make_dataframe(spark, points, POINTS_SCHEMA),
            make_dataframe(spark, polygons, POLYGONS_SCHEMA),
        ),
        expected,
    )


def test_spatial_join_excludes_edges_vertices_and_holes(spark):
    polygons = [
        (1, [ring((0, 0), (4, 0), (4, 4), (2, 1), (0, 4))]),
        (
            2,
            [
                make_box_ring(-4, -4, 1, 1),
                make_hole_ring(-3, -3, -1, -1),
                make_box_ring(-2.5, -2.5, -1.5, -1.5),
                make_box_ring(2, -3, 3, -2),
            ],
        ),
        (3, [ring((0, -4), (4, 0), (0, 4), (-4, 0))]),
    ]
    grid_points = [(x / 2, y / 2) for x in range(-9, 10) for y in range(-9, 10)]
    assert_join_matches_brute_force(spark, grid_points, polygons)


def test_spatial_join_handles_varied_polygon_sizes_and_vertex_counts(spark):
    rng = random.Random(4)
    star_params = [
        (radius, num_vertices)
        for radius in (1e-4, 0.02, 1, 70)
        for num_vertices in (5, 150)
    ]
    polygons = [
        (polygon_id, [generate_star_ring(rng, -3.3, 1.7, *params)])
        for polygon_id, params in enumerate(star_params)
    ]
    points = [
        (-3.3 + rng.uniform(-radius, radius), 1.7 + rng.uniform(-radius, radius))
        for radius, _ in star_params * 20
    ]
    assert_join_matches_brute_force(spark, points, polygons)


def test_locate_points_picks_lowest_polygon_id_and_keeps_unmatched_points(spark):
    polygons_df = make_dataframe(
        spark,
        [
            (9, [make_box_ring(0, 0, 2, 2)]),
            (4, [make_box_ring(1, 1, 3, 3)]),
            (1, None),
            (2, []),
        ],
        POLYGONS_SCHEMA,
    )
    points = [
        (0.5, 0.5),
        (1.5, 1.5),
        (9.0, 9.0),
        (None, 0.5),
        (math.nan, 0.5),
        (0.5, math.nan),
        (-math.inf, 0.5),
    ]
    points_df = make_dataframe(
        spark,
        [(point_id, *point) for point_id, point in enumerate(points)],
        f"number int, {POINTS_SCHEMA}",
    )
    expected = list(enumerate([9, 4, None, None, None, None, None]))
    assert_same_rows(
        locate_points(points_df, polygons_df).select("number", "id"), expected
    )
    assert_same_rows(
        locate_points(points_df, polygons_df.limit(0)).select("number", "id"),
        [(point_id, None) for point_id, _ in expected],
    )
