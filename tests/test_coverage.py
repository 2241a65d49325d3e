import math

import numpy as np
import pytest

from docklake.functions.geometry import EARTH_RADIUS_M
from docklake.plans import staging, walking
from docklake.queries import districts
from docklake.queries.sql import SQL_STATIONS_WITH_POSITION
from docklake.sources import schemas
from tests.support import (
    make_box_ring,
    district,
    query_duckdb,
    make_dataframe,
    make_hole_ring,
    ring,
    rows,
)

RADIUS_DEGREES = math.degrees(300 / EARTH_RADIUS_M)


def shares(spark, geometries, points):
    stations_df = make_dataframe(
        spark,
        [("1", *point) for point in points],
        "station_code string, lon double, lat double",
    )
    districts_df = make_dataframe(
        spark,
        [district(number, *rings) for number, rings in enumerate(geometries)],
        schemas.DISTRICTS,
    )
    return [
        coverage
        for *_, coverage in sorted(
            rows(
                walking.walk_coverage(stations_df, staging.district_info(districts_df))
            )
        )
    ]


def test_coverage_matches_analytical_values(spark):
    overlap_area = 2 * math.pi / 3 - math.sqrt(3) / 2
    cases = [
        (
            [
                make_box_ring(
                    -RADIUS_DEGREES, -RADIUS_DEGREES, RADIUS_DEGREES, RADIUS_DEGREES
                )
            ],
            math.pi / 4,
        ),
        (
            [
                make_box_ring(
                    -RADIUS_DEGREES, -RADIUS_DEGREES, RADIUS_DEGREES, RADIUS_DEGREES
                ),
                make_hole_ring(
                    -RADIUS_DEGREES / 2,
                    -RADIUS_DEGREES / 2,
                    RADIUS_DEGREES / 2,
                    RADIUS_DEGREES / 2,
                ),
            ],
            (math.pi - 1) / 3,
        ),
        (
            [
                make_box_ring(0, 0, RADIUS_DEGREES, RADIUS_DEGREES),
                make_box_ring(5, 5, 5 + RADIUS_DEGREES, 5 + RADIUS_DEGREES),
            ],
            math.pi / 8,
        ),
        ([ring((0, 0), (2 * RADIUS_DEGREES, 0), (0, 2 * RADIUS_DEGREES))], math.pi / 8),
        (
            [
                make_box_ring(
                    RADIUS_DEGREES / 9,
                    RADIUS_DEGREES / 9,
                    RADIUS_DEGREES / 8,
                    RADIUS_DEGREES / 8,
                )
            ],
            1,
        ),
        (
            [
                make_box_ring(
                    -RADIUS_DEGREES / 1000,
                    0.999 * RADIUS_DEGREES,
                    RADIUS_DEGREES / 1000,
                    1.002 * RADIUS_DEGREES,
                )
            ],
            1 / 3,
        ),
        (
            [
                make_box_ring(
                    10 - RADIUS_DEGREES,
                    -RADIUS_DEGREES,
                    10 + 2 * RADIUS_DEGREES,
                    RADIUS_DEGREES,
                )
            ],
            (2 * math.pi - overlap_area) / 6,
        ),
        (
            [
                make_box_ring(
                    -2 * RADIUS_DEGREES,
                    60 - RADIUS_DEGREES,
                    2 * RADIUS_DEGREES,
                    60 + RADIUS_DEGREES,
                )
            ],
            math.pi / 4,
        ),
        (
            [
                make_box_ring(
                    -180, -RADIUS_DEGREES, RADIUS_DEGREES - 180, RADIUS_DEGREES
                )
            ],
            math.pi / 4,
        ),
        ([make_box_ring(0, 90 - 2 * RADIUS_DEGREES, 40, 90)], 1 / 2),
    ]
    points = [
        (0, 0),
        (0, 0),
        (10, 0),
        (10 + RADIUS_DEGREES, 0),
        (0, 60),
        (180, 0),
        (-100, 90),
        (math.nan, 0),
        (400, 0),
    ]
    *actual, out_of_range, no_geometry = shares(
        spark,
        [
            *(rings for rings, _ in cases),
            [make_box_ring(RADIUS_DEGREES, RADIUS_DEGREES, 1, 1)],
            [],
        ],
        points,
    )
    assert actual == pytest.approx([coverage for _, coverage in cases], abs=0.003)
    assert out_of_range == 0 and no_geometry is None


def test_coverage_handles_empty_stations_or_districts(spark):
    assert (
        shares(spark, [[make_box_ring(0, 0, RADIUS_DEGREES, RADIUS_DEGREES)]], [])
        == [0]
        and shares(spark, [], [(0, 0)]) == []
    )


def test_sample_district_coverage_matches_dense_grid_estimate(spark, sample_dir):
    lon, lat = np.radians(
        rows(
            query_duckdb(
                sample_dir,
                f"WITH {SQL_STATIONS_WITH_POSITION} SELECT lon, lat FROM on_the_map",
            )
        )
    ).T
    actual = {
        number: coverage
        for number, _, coverage in rows(
            districts.district_walk_coverage(spark, sample_dir)
        )
    }
    indices = np.arange(100_000)
    for number, rings in rows(
        query_duckdb(
            sample_dir, "SELECT c_ar, geom FROM districts WHERE geom IS NOT NULL"
        )
    ):
        edges = np.array(
            [
                [*a.values(), *b.values()]
                for vertices in rings
                for a, b in zip(vertices, vertices[1:])
            ]
        )
        x = edges[:, 0].min() + np.ptp(edges[:, 0]) * (
            indices * (math.sqrt(5) - 1) / 2 % 1
        )
        y = edges[:, 1].min() + np.ptp(edges[:, 1]) * (indices + 0.5) / len(indices)
        inside = np.zeros(len(indices), bool)
        for x1, y1, x2, y2 in edges[edges[:, 1] != edges[:, 3]]:
            inside ^= ((y1 > y) != (y2 > y)) & (
                x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)
            )
        x = np.radians(x[inside, None])
        y = np.radians(y[inside, None])
        haversines = (
            np.sin((y - lat) / 2) ** 2
            + np.cos(y) * np.cos(lat) * np.sin((x - lon) / 2) ** 2
        )
        expected = (
            (haversines <= math.sin(math.radians(RADIUS_DEGREES) / 2) ** 2)
            .any(axis=1)
            .mean()
        )
        assert actual[number] == pytest.approx(expected, abs=0.003)
    assert max(filter(None, actual.values())) > 0.05
