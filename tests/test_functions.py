import json
from datetime import date
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from docklake.functions import clock, file_names, geometry, numbers
from docklake.functions.clock import utc
from docklake.sources.schemas import RINGS
from tests.support import (
    at,
    make_box_ring,
    make_dataframe,
    make_hole_ring,
    collect_records,
    ring,
)


def evaluate(spark, values, data_type, expression):
    df = make_dataframe(
        spark, list(enumerate(values)), f"number int, value {data_type}"
    )
    return [
        record["result"]
        for record in collect_records(
            df.orderBy("number").select(expression.alias("result"))
        )
    ]


def test_dates_and_hours_are_floored_in_utc_including_before_epoch(spark):
    timestamps = [
        at("30 23:59:59.999999"),
        at("31 00:00"),
        utc("1969-12-31 23:59:59.5"),
        None,
    ]
    expected_dates = [date(2025, 10, 30), date(2025, 10, 31), date(1969, 12, 31), None]
    expected_hours = [at("30 23:00"), at("31 00:00"), utc("1969-12-31 23:00"), None]
    assert (
        evaluate(spark, timestamps, "timestamp", clock.utc_date("value"))
        == expected_dates
    )
    assert (
        evaluate(spark, timestamps, "timestamp", clock.hour_start("value"))
        == expected_hours
    )
    assert evaluate(spark, timestamps, "timestamp", clock.utc_hour("value")) == [
        23,
        0,
        23,
        None,
    ]


def test_local_time_handles_dst_transition(spark):
    timestamps = [at("24 20:30") + hours * clock.ONE_HOUR for hours in range(60)]
    local_times = [time.astimezone(ZoneInfo("Europe/Paris")) for time in timestamps]
    assert evaluate(
        spark, timestamps, "timestamp", clock.local_hour("value", "Europe/Paris")
    ) == [t.hour for t in local_times]
    weekend_flags = evaluate(
        spark, timestamps, "timestamp", clock.is_weekend("value", "Europe/Paris")
    )
    assert weekend_flags == [time.weekday() >= 5 for time in local_times]
    file_timestamps = evaluate(
        spark,
        timestamps,
        "timestamp",
        file_names.format_file_timestamp("value", "Europe/Paris"),
    )
    assert file_timestamps == [f"{time:%Y%m%d%H%M%S}" for time in local_times]


def test_floor_to_hour_uses_utc_regardless_of_offset():
    assert clock.floor_to_hour(
        at("31 00:20").astimezone(ZoneInfo("Asia/Kolkata"))
    ) == at("31 00:00")


@pytest.mark.parametrize(
    ("zone", "stamp", "instants"),
    [
        ("Europe/Paris", "20251020080000", [at("20 06:00")]),
        ("Europe/Paris", "20251026020000", [at("26 00:00"), at("26 01:00")]),
        ("Europe/Paris", "20251026030000", [at("26 02:00")]),
        ("Europe/Paris", "20250330025959", []),
        ("Europe/Paris", "20250229120000", []),
        ("Europe/Paris", "20251020080060", []),
        ("Europe/Paris", "00001020080000", []),
        (
            "Australia/Lord_Howe",
            "20250406014500",
            [utc("2025-04-05 14:45"), utc("2025-04-05 15:15")],
        ),
    ],
)
def test_utc_bounds_handle_unique_ambiguous_and_invalid_local_times(
    spark, zone, stamp, instants
):
    utc_bounds = F.array(
        *file_names.local_time_to_utc_bounds(file_names.wall_time("value"), zone)
    )
    expected = [instants[0], instants[-1]] if instants else [None, None]
    assert evaluate(spark, [stamp], "string", utc_bounds) == [expected]


def test_density_rounds_half_away_from_zero_and_is_null_for_zero_or_null_area(spark):
    densities = evaluate(
        spark, [8.0, -8.0, 3.0, 0.0, None], "double", numbers.density(F.lit(1), "value")
    )
    assert densities == [0.13, -0.13, 0.33, None, None]


def test_format_decimal_round_trips_and_avoids_scientific_notation(spark):
    values = [48.858370123456, 0.0, -1.25e-5, 1e7, 5e-324, None]
    formatted = evaluate(spark, values, "double", numbers.format_decimal("value"))
    assert formatted[:4] == ["48.858370123456", "0.0", "-0.0000125", "10000000.0"]
    assert [text and float(text) for text in formatted] == values


def test_area_and_centroid_add_polygons_and_subtract_holes(spark):
    l_shape = [ring((0, 0), (1, 0), (1, 0.6), (0.6, 0.6), (0.6, 1), (0, 1))]
    multipolygon = [
        make_box_ring(0, 0, 4, 4),
        make_hole_ring(2, 2, 3, 3),
        make_box_ring(10, 0, 11, 1),
    ]
    tiny_offset_box = [make_box_ring(170, 80, 170 + 2**-20, 80 + 2**-20)]
    actual = evaluate(
        spark,
        [l_shape, multipolygon, tiny_offset_box, None],
        RINGS,
        geometry.area_and_centroid("value"),
    )
    assert actual[0] == pytest.approx(
        {"area": 0.84, "x": 0.372 / 0.84, "y": 0.372 / 0.84}
    )
    assert actual[1] == pytest.approx(
        {"area": 16, "x": (32 - 2.5 + 10.5) / 16, "y": (32 - 2.5 + 0.5) / 16}
    )
    assert actual[2] == {"area": 2**-40, "x": 170 + 2**-21, "y": 80 + 2**-21}
    assert actual[3] is None


def test_geojson_keeps_holes_with_their_outer_ring(spark):
    rings = [make_box_ring(0, 0, 4, 4), make_hole_ring(1, 1, 2, 2)]
    rings += [
        make_box_ring(5, 5, 9, 9),
        make_hole_ring(6, 6, 7, 7),
        make_hole_ring(7.5, 7.5, 8, 8),
        make_box_ring(-2, -2, -1, -1),
    ]
    coords = [[[vertex["x"], vertex["y"]] for vertex in vertices] for vertices in rings]
    polygon, multipolygon, null_geometry = evaluate(
        spark, [rings[:2], rings, None], RINGS, geometry.geojson("value")
    )
    assert json.loads(polygon) == {"type": "Polygon", "coordinates": coords[:2]}
    assert json.loads(multipolygon) == {
        "type": "MultiPolygon",
        "coordinates": [coords[:2], coords[2:5], coords[5:]],
    }
    assert null_geometry is None
