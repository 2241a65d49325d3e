"""Test queries on small inputs against hand-calculated results.

October 25 and 26, 2025 fall on a weekend. Paris changes from UTC+2 to UTC+1 when DST ends on the 26th.
"""

import math
from datetime import date

import pytest

from docklake.operators.asof import Ticks
from docklake.queries import dashboards, districts, monitoring, usage
from docklake.sources.datasets import (
    BUCKET_LISTING,
    DISTRICTS,
    FILE_REGISTRY,
    SNAPSHOTS,
)
from tests.awkward import write_tables
from tests.support import assert_same_rows, at, make_box_ring, district, make_snapshot


@pytest.fixture
def folder(spark, tmp_path):
    def write_inputs(snapshots, table_overrides=None):
        rows = [
            row if isinstance(row, dict) else make_snapshot(*row) for row in snapshots
        ]
        return write_tables(
            tmp_path,
            {SNAPSHOTS: rows, DISTRICTS: [district(1, make_box_ring(0, 0, 1, 1))]}
            | (table_overrides or {}),
        )

    return write_inputs


def october(day):
    return date(2025, 10, day)


def test_hourly_net_flow_uses_hour_covered_by_interval_and_skips_gaps(spark, folder):
    after_hour_rows = [
        ("a", "28 06:01", 9),
        ("a", "28 07:01", 4),
        ("a", "29 06:01", 9),
        ("a", "29 07:01", 8),
    ]
    before_hour_rows = [("b", "28 05:55", 7), ("b", "28 06:55", 5)]
    gap_rows = [("c", "28 00:01", 0), ("c", "28 06:01", 20)]
    dst_end_rows = [("a", "26 00:01", 0), ("a", "26 01:01", 2), ("a", "26 02:01", 6)]
    net_flow_df = dashboards.district_bike_tides(
        spark, folder(after_hour_rows + before_hour_rows + gap_rows + dst_end_rows)
    )
    assert_same_rows(
        net_flow_df, [(1, False, 7, 2, (-5 - 2 - 1) / 2), (1, True, 2, 2, 3.0)]
    )


def test_district_with_nan_area_does_not_rank_first_by_density(spark, folder):
    district_rows = [
        district(1, make_box_ring(0, 0, 1, 1), surface=math.nan),
        district(2, make_box_ring(1, 0, 2, 1)),
    ]
    data_dir = folder(
        [("a", "29 08:00", 9), ("b", "29 08:00", 4, (1.5, 0.5))],
        {DISTRICTS: district_rows},
    )
    assert_same_rows(
        dashboards.top_bike_density_district(spark, data_dir), [(2, "District 2", 2.0)]
    )
    assert_same_rows(
        districts.top_station_density_district(spark, data_dir),
        [(2, "District 2", 1, 2.0, 0.5)],
    )


def test_outages_end_at_next_valid_reading_with_different_state(spark, folder):
    flags = [
        (22, "NON", "OUI"),
        (22, "OUI", "OUI"),
        (23, None, "OUI"),
        (24, "NON", "OUI"),
        (25, "NON", "NON"),
    ]
    flags += [(26, "OUI", "OUI"), (27, "OUI", "NON")]
    rows = [
        make_snapshot("a", f"{day} 12:00", is_renting=renting, is_returning=returning)
        for day, renting, returning in flags
    ]
    assert_same_rows(
        usage.station_outages(spark, folder(rows)).select(
            "outage_kind", "start_time", "end_time", "readings"
        ),
        [
            ("no_renting", at("22 12:00"), at("25 12:00"), 2),
            ("closed", at("25 12:00"), at("26 12:00"), 1),
            ("no_returning", at("27 12:00"), None, 1),
        ],
    )


def test_flows_aggregate_intervals_up_to_two_hours_by_end_date(spark, folder):
    readings = [
        ("29 23:00", 5),
        ("30 01:00", 2),
        ("30 01:00", 8),
        ("30 01:30", None),
        ("30 01:40", -1),
    ]
    rows = [
        ("a", *reading)
        for reading in [*readings, ("30 02:00", 1), ("30 04:00:00.000001", 20)]
    ]
    assert_same_rows(
        usage.station_bike_flows(spark, folder(rows)),
        [("a", october(30), 2, 3, 7, -4, 7)],
    )


def test_fleet_mix_normalises_town_names_and_deduplicates_per_load(spark, folder):
    bike_counts = [
        ("a", "Paris", 9, 1),
        ("a", "Paris", 1, 3),
        ("b", " PARIS ", 5, 1),
        ("c", "Paris", -1, 9),
    ]
    bike_counts.append(("d", "Ivry", 0, 0))
    rows = [
        make_snapshot(
            code, nom_arrondissement_communes=town, mechanical=mechanical, ebike=ebike
        )
        for code, town, mechanical, ebike in bike_counts
    ]
    assert_same_rows(
        usage.fleet_mix(spark, folder(rows)),
        [
            ("paris", october(30), 2, 2, 3.0, 2.0, 0.4),
            ("ivry", october(30), 1, 1, 0.0, 0.0, None),
        ],
    )


def test_rolling_volatility_window_spans_seven_calendar_days(spark, folder):
    rows = [
        ("a", "20 23:59", 2),
        ("a", "26 00:00", 4),
        ("a", "26 00:00", 1),
        ("a", "27 00:00", 10),
    ]
    assert_same_rows(
        usage.rolling_volatility(spark, folder(rows)),
        [
            ("a", october(20), 1, 2.0, None, 2, 2),
            ("a", october(26), 2, 3.0, math.sqrt(2), 2, 4),
            ("a", october(27), 2, 7.0, math.sqrt(18), 4, 10),
        ],
    )


def test_hourly_profile_uses_local_time(spark, folder):
    local_8am_readings = [
        ("23 06:00", 0),
        ("24 06:59", 1),
        ("27 07:00", 4),
        ("27 07:00", 4),
        ("28 07:30", 11),
    ]
    rows = [
        ("a", *reading)
        for reading in [*local_8am_readings, ("29 07:00", None), ("24 22:00", 3)]
    ]
    profile_df = usage.station_hourly_profile(spark, folder(rows))
    assert_same_rows(
        profile_df,
        [("a", False, 8, 4, 4.0, 2.5, 0.25), ("a", True, 0, 1, 3.0, 3.0, 0.0)],
    )


def test_service_levels_include_only_hours_with_bike_and_dock_counts(spark, folder):
    rows = [
        ("a", "30 01:00", 0),
        ("a", "30 02:01", 3),
        make_snapshot("a", "30 04:00", -1, numdocksavailable=0),
    ]
    data_dir = folder([*rows, ("a", "30 05:00", None)])
    service_levels_df = dashboards.district_service_levels(
        spark, data_dir, Ticks(at("30 00:00"), at("30 06:00"))
    )
    assert_same_rows(service_levels_df, [(1, october(30), 4, 3, 1, 0.25)])


def test_heatmap_cells_include_west_and_south_boundaries(spark, folder):
    points = {
        "a": (1, (0.0, 1 / 128)),
        "b": (2, (0.007, 0.01)),
        "c": (4, (-1e-9, 0.0)),
        "d": (None, (0.0, 0.01)),
    }
    data_dir = folder([(code, "30 07:00", *row) for code, row in points.items()])
    tick = at("30 08:00")
    cells_df = dashboards.heatmap_cells(spark, data_dir, Ticks(tick, tick))
    assert_same_rows(cells_df, [(0, 1, tick, 2, 3), (-1, 0, tick, 1, 4)])


def test_reconciliation_reports_most_severe_finding(spark, folder):
    cases = {
        "loaded_twice": (None, 2),
        "unregistered": (None, 0),
        "unmarked": ("FAILED", 1),
        "no_rows": ("PROCESSED", 0),
        "not_in_bucket": ("FAILED", 0),
        "failed": ("FAILED", 0),
        "waiting": ("PENDING", 0),
        "ok": ("PROCESSED", 1),
    }
    now, rows, registry_rows = at("30 00:00"), [], []
    for name, (status, load_count) in cases.items():
        rows += [
            make_snapshot(loaded=f"30 0{hour}:00", file_name=f"{name}.parquet")
            for hour in range(load_count)
        ] * 2
        registry_rows += [
            (f"{name}.parquet", entry_status, now, now, "")
            for entry_status in (status, "FAILED")
            if status
        ]
    listing = [
        (f"bucket/{name}.parquet", 1, now) for name in cases if name != "not_in_bucket"
    ]
    findings_df = monitoring.load_reconciliation(
        spark, folder(rows, {FILE_REGISTRY: registry_rows, BUCKET_LISTING: listing})
    )
    assert_same_rows(
        findings_df.select("file_name", "finding"),
        [(f"{name}.parquet", name) for name in cases],
    )


def test_missing_hours_include_leading_and_trailing_gaps(spark, folder):
    loads = [("a", "01:59"), ("a", "02:00"), ("a", "05:00"), ("b", "03:30")]
    rows = [
        make_snapshot(loaded=f"30 {time}", file_name=f"{feed}_20251030000000.parquet")
        for feed, time in loads
    ]
    gaps = [("a", 3, 4), ("b", 1, 2), ("b", 4, 5)]
    expected = [
        (feed, at(f"30 0{first_hour}:00"), at(f"30 0{last_hour}:00"), 2)
        for feed, first_hour, last_hour in gaps
    ]
    assert_same_rows(monitoring.missing_snapshot_hours(spark, folder(rows)), expected)


def test_stations_are_stale_only_when_thresholds_are_exceeded(spark, folder):
    timestamps_by_station = {
        None: ("30 12:00", None),
        "a day ago": ("29 12:00", at("29 06:00")),
        "vanished": ("29 11:59", None),
        "silent": ("30 11:00", at("30 04:59")),
        "never heard": ("30 11:00", None),
    }
    rows = [
        make_snapshot(code, ingest_time, duedate=report_time)
        for code, (ingest_time, report_time) in timestamps_by_station.items()
    ]
    stale_df = monitoring.stale_stations(spark, folder(rows)).select(
        "station_code", "finding"
    )
    assert_same_rows(
        stale_df,
        [("vanished", "vanished"), ("silent", "silent"), ("never heard", "silent")],
    )
