import math
import random

import pytest

from docklake.operators import proximity
from docklake.operators.components import label_connected_cells
from docklake.plans.walking import walk_groups
from tests.support import assert_same_rows, make_dataframe

STATIONS_SCHEMA = "station_code string, lon double, lat double"
# A density threshold of 2 forces the search through several levels of cell subdivision.
DENSITY_THRESHOLDS = [proximity.DENSE_CELL_THRESHOLD * 10, 2]


def haversine_metres(a, b):
    (lon1, lat1), (lon2, lat2) = (map(math.radians, point) for point in (a, b))
    haversine = (
        math.sin((lat1 - lat2) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(haversine)))


def find_connected_components(neighbours):
    components = {}
    for start in neighbours:
        if start not in components:
            members, stack = {start}, [start]
            while stack:
                unvisited = set(neighbours[stack.pop()]) - members
                members |= unvisited
                stack += unvisited
            components |= dict.fromkeys(members, members)
    return components


@pytest.fixture(scope="module")
def places():
    rng = random.Random(5)
    scattered = [
        (2.35 + rng.uniform(-0.03, 0.03), 48.85 + rng.uniform(-0.02, 0.02))
        for _ in range(120)
    ]
    dense_cluster = [
        (2.35 + rng.uniform(0, 4e-4), 48.85 + rng.uniform(0, 4e-4)) for _ in range(40)
    ]
    chain = [(-70.0, -33.0 + step * 0.0035) for step in range(60)]
    edge_cases = [
        (179.9995, 0.0),
        (-179.9995, 0.0),
        (180.0, 0.003),
        (0.0, 90.0),
        (120.0, 89.999),
        (0.0, 0.0),
    ]
    points = [
        *scattered,
        *dense_cluster,
        *chain,
        *edge_cases,
        *scattered[:5],
        *[dense_cluster[0]] * 10,
    ]
    return {
        str(code): point
        for code, point in zip(rng.sample(range(1000), len(points)), points)
    }


@pytest.mark.parametrize("crowd", DENSITY_THRESHOLDS)
def test_walk_groups_match_brute_force(spark, places, crowd):
    neighbours = {
        code: [
            other
            for other in places
            if haversine_metres(places[code], places[other]) <= 400
        ]
        for code in places
    }
    expected = [
        (code, min(component), len(component), len(neighbours[code]) - 1)
        for code, component in find_connected_components(neighbours).items()
    ]
    invalid_stations = [
        ("nowhere", None, 1.0),
        ("beyond", 181.0, 0.0),
        ("not a number", math.nan, 0.0),
    ]
    stations_df = make_dataframe(
        spark,
        [(code, *point) for code, point in places.items()] + invalid_stations,
        STATIONS_SCHEMA,
    )
    assert_same_rows(walk_groups(stations_df, crowd=crowd), expected)


@pytest.mark.parametrize("crowd", DENSITY_THRESHOLDS)
def test_nearest_matches_brute_force(spark, places, crowd):
    rng = random.Random(6)
    query_points, targets = [], []
    for hour in (1, 2):
        for code, point in places.items():
            rng.choice([query_points, targets]).append((code, *point, hour))
    expected = []
    for query_point in query_points:
        distances = (
            (haversine_metres(query_point[1:3], target[1:3]), target[0])
            for target in targets
            if target[3] == query_point[3]
        )
        nearest = min(
            (
                (round(distance, 2), code)
                for distance, code in distances
                if distance <= 500
            ),
            default=None,
        )
        expected.append(
            (
                *query_point,
                nearest and {"station_code": nearest[1]},
                nearest and nearest[0],
            )
        )
    input_dfs = (
        make_dataframe(spark, rows, f"{STATIONS_SCHEMA}, hour int")
        for rows in (query_points, targets)
    )
    assert_same_rows(
        proximity.nearest(*input_dfs, 500, within=["hour"], crowd=crowd), expected
    )


@pytest.mark.parametrize("crowd", [10, 1])
def test_nearest_breaks_ties_at_centimetre_precision_by_lowest_code(spark, crowd):
    query_points_df = make_dataframe(spark, [("s", 0.0, 0.0)], STATIONS_SCHEMA)
    targets_df = make_dataframe(
        spark,
        [("9", 0.001, 0.0), ("10", -0.00100000001, 0.0), ("0", 0.0, 0.0011)],
        STATIONS_SCHEMA,
    )
    nearest_df = proximity.nearest(query_points_df, targets_df, 500, crowd=crowd)
    assert_same_rows(
        nearest_df.select("nearest.station_code", "distance_m"), [("10", 111.19)]
    )


def test_components_span_tiles_of_every_size(spark):
    rng = random.Random(7)
    chain_edges = [((x, 4095), (x + 1, 4095)) for x in range(3900, 4400)]
    grid_cells = [(x, y) for x in range(4080, 4110) for y in range(4080, 4110)]
    random_edges = [
        ((x, y), rng.choice([(x + 1, y), (x, y + 1), (x, y)])) for x, y in grid_cells
    ]
    neighbours = {}
    for a, b in chain_edges + random_edges:
        neighbours.setdefault(a, []).append(b)
        neighbours.setdefault(b, []).append(a)
    expected = [
        (list(cell), list(min(component)))
        for cell, component in find_connected_components(neighbours).items()
    ]
    assert_same_rows(
        label_connected_cells(
            make_dataframe(
                spark,
                chain_edges + random_edges * 2,
                "a array<bigint>, b array<bigint>",
            )
        ),
        expected,
    )
