"""Small synthetic input tables dominated by edge cases.

Values are sampled from short lists, so ties, duplicates, nulls and boundary timestamps are frequent.
"""

import random
from datetime import timedelta

import pyarrow.parquet as pq

from docklake.functions.clock import (
    ONE_DAY,
    ONE_HOUR,
    ONE_MICROSECOND,
    ONE_MINUTE,
    ONE_SECOND,
    utc,
)
from docklake.sources import datasets
from tests.support import (
    make_arrow_table,
    at,
    make_box_ring,
    district,
    make_hole_ring,
    ring,
    make_snapshot,
)

GRID_UNIT_DEGREES = 1 / 1024
WEST, SOUTH = 2.25, 48.75


def _grid_to_lon_lat(x, y):
    return WEST + x * GRID_UNIT_DEGREES, SOUTH + y * GRID_UNIT_DEGREES


def _bounds(west, south, east, north):
    return *_grid_to_lon_lat(west, south), *_grid_to_lon_lat(east, north)


DISTRICTS = [
    district(
        7,
        make_box_ring(*_bounds(0, 0, 8, 8)),
        make_hole_ring(*_bounds(2, 2, 4, 4)),
        make_box_ring(*_bounds(20, 0, 22, 2)),
        surface=750_000.0,
    ),
    district(3, make_box_ring(*_bounds(6, 6, 12, 12)), l_aroff=None),
    district(
        4,
        ring(
            _grid_to_lon_lat(8, 0),
            _grid_to_lon_lat(16, 0),
            _grid_to_lon_lat(16, 4),
            _grid_to_lon_lat(12, 1),
            _grid_to_lon_lat(8, 4),
        ),
        l_aroff="District 7",
    ),
    district(5, make_box_ring(*_bounds(0, 14, 4, 18)), surface=0.0),
    district(6, make_box_ring(*_bounds(6, 14, 10, 18)), surface=None),
    district(9, make_box_ring(-60, -30, -20, 10), surface=1.9e13),
    district(1),
    district(2, make_box_ring(*_bounds(40, 40, 41, 41)), surface=-1.0),
]
# Points inside each district, in the overlap, in the hole, on edges and vertices, in the concavity, and far outside.
_GRID_POINTS = [
    (1, 1),
    (1, 2),
    (21, 1),
    (7, 7),
    (10, 10),
    (9, 1),
    (2, 16),
    (8, 16),
    (3, 3),
    (2, 3),
    (8, 2),
    (0, 0),
    (12, 3),
]
_POINTS = [
    *(_grid_to_lon_lat(*point) for point in _GRID_POINTS),
    (-40.0, -5.0),
    (200.0, 48.0),
    (None, 48.8),
]
_STATION_CODES = [
    "1000",
    "1000 ",
    "01000",
    "",
    " ",
    "é",
    "9",
    "10",
    *map(str, range(20, 44)),
]
# The last two sort differently by code point than by UTF-16 code unit.
_STATION_NAMES = [None, "", "Quai", " Quai ", "quai", "～", "\U0001f6b2"]
_BASE_TIMESTAMPS = [
    at(text)
    for text in (
        "17 00:00",
        "21 00:00",
        "24 00:00",
        "26 00:00",
        "29 00:00",
        "30 00:00",
        "31 00:00",
    )
]
_OFFSETS = [
    timedelta(0),
    ONE_MICROSECOND,
    -ONE_MICROSECOND,
    20 * ONE_SECOND,
    40 * ONE_SECOND,
    ONE_MINUTE,
    30 * ONE_MINUTE,
]


def _choose_with_bias(rng, default, *alternatives):
    return default if rng.random() < 0.8 else rng.choice(alternatives)


def _row(rng, station_code, location, ingest_time):
    count_choices = [None, -1, 0, 0, 0, 1, 2, 2, 3, 40]
    return make_snapshot(
        _choose_with_bias(rng, station_code, station_code, None),
        ingest_time,
        rng.choice(count_choices),
        _choose_with_bias(
            rng, location, None, (0.0, 0.0), (2.3, None), rng.choice(_POINTS)
        ),
        name=_choose_with_bias(rng, "Quai", *_STATION_NAMES),
        is_installed=_choose_with_bias(rng, "OUI", "NON", "oui", "OUI ", None),
        is_renting=_choose_with_bias(rng, "OUI", "NON", None),
        capacity=_choose_with_bias(rng, 20, 0, 30, None),
        numdocksavailable=rng.choice(count_choices),
        mechanical=rng.choice([None, None, -1, 0, 1]),
        ebike=rng.choice([None, 0, 1, 2]),
        duedate=_choose_with_bias(
            rng,
            ingest_time - rng.choice([0, 1, 7]) * ONE_HOUR,
            None,
            ingest_time + ONE_HOUR,
            utc("2025-03-01"),
        ),
        nom_arrondissement_communes=_choose_with_bias(
            rng, "Paris", "PARIS", " Paris", "Évry", "évry ", None
        ),
        code_insee_commune=rng.choice(["75056", "75101", None]),
        file_name=rng.choice(
            [f"a_{ingest_time:%d%H}.parquet", f"b_{ingest_time:%d}_x.parquet", "plain"]
        ),
    )


def snapshots(rng):
    rows = []
    for index, station_code in enumerate(_STATION_CODES):
        location = _POINTS[index % len(_POINTS)]
        base_timestamps = (
            _BASE_TIMESTAMPS
            if index < 4
            else _BASE_TIMESTAMPS[rng.randrange(4) : rng.choice([5, 7, 7])]
        )
        for _ in range(900 if station_code == "1000" else 60):
            ingest_time = (
                rng.choice(base_timestamps)
                + rng.randint(-2, 2) * ONE_HOUR
                + rng.choice(_OFFSETS)
            )
            rows += [_row(rng, station_code, location, ingest_time)] * rng.choice(
                [1, 1, 1, 2]
            )
    interior_point = _grid_to_lon_lat(5, 5)
    return [
        *rows,
        make_snapshot("on the cutoff", duedate=utc("2025-01-01"), point=interior_point),
        make_snapshot(
            "just after it",
            duedate=utc("2025-01-01") + ONE_MICROSECOND,
            point=interior_point,
            name=None,
        ),
        make_snapshot("never reported", duedate=None, point=interior_point),
        make_snapshot("never placed", point=None),
        make_snapshot("dropped later", "18 00:00", point=interior_point),
        make_snapshot(
            "dropped later",
            "30 12:00",
            point=interior_point,
            duedate=utc("1969-12-31 23:59:59.5"),
        ),
        make_snapshot("gone early", at("17 00:00") - 3 * ONE_DAY, point=interior_point),
        make_snapshot("after the last tick", "31 00:00:01", point=interior_point),
        make_snapshot("empty two hours before the rush", "30 06:00", 0, interior_point),
        make_snapshot("full at the rush", "30 08:00", 30, interior_point),
    ]


def generate_registry_and_listing(rng, loaded_file_names):
    time_suffixes = ["20251026023000", "20251026030000", "20250330023000"]
    time_suffixes += ["20250229120000", "20251017235960", "20251017240000"]
    file_names = [
        *rng.sample(loaded_file_names, 30),
        *(f"c_{suffix}.parquet" for suffix in time_suffixes),
        "c_20251020080000.PARQUET",
    ]
    file_names += [
        "c_120251020080000.parquet",
        "c_20251020080000.parquet.tmp",
        "c_20251020080000.parquet\n",
        ".parquet",
    ]
    timestamps = [
        at(text)
        for text in (
            "30 23:50",
            "31 00:05",
            "31 00:05:00.000001",
            "31 00:00",
            "31 08:00",
            "31 09:00",
        )
    ]
    registry = [
        (
            name,
            rng.choice(["PENDING", "PROCESSED", "FAILED"]),
            rng.choice(timestamps),
            rng.choice(timestamps),
            rng.choice("ab"),
        )
        for name in file_names
        for _ in range(rng.randrange(5))
    ]
    listing = [
        (folder + name, rng.randrange(3), rng.choice(timestamps))
        for name in file_names
        for folder in rng.sample(
            ["", "store://bucket/", "store://bucket/old_1/"], rng.randrange(4)
        )
    ]
    return registry, listing


def write_tables(output_dir, tables):
    for dataset, records in tables.items():
        pq.write_table(
            make_arrow_table(records, dataset.schema), dataset.path(output_dir)
        )
    return str(output_dir)


def write(output_dir, seed=0):
    rng = random.Random(seed)
    rows = snapshots(rng)
    rng.shuffle(rows)
    registry, listing = generate_registry_and_listing(
        rng, sorted({row["file_name"] for row in rows})
    )
    return write_tables(
        output_dir,
        {
            datasets.SNAPSHOTS: rows,
            datasets.DISTRICTS: DISTRICTS,
            datasets.FILE_REGISTRY: registry,
            datasets.BUCKET_LISTING: listing,
        },
    )
