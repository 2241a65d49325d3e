import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from docklake.functions.clock import utc
from docklake.jobs import ingest, maps, side_tables, transform
from docklake.operators.asof import Ticks
from docklake.operators.expectations import (
    ExpectationError,
    Expectations,
    format_failures,
    run_tests,
)
from docklake.queries import districts, ingestion, period
from docklake.queries.sql import SQL_LOCATED, sql_grid
from docklake.sources import catalog, datasets, schemas
from docklake.sources.table import Table
from docklake.sources.warehouse import Warehouse
from tests.awkward import DISTRICTS, write_tables
from tests.support import (
    assert_same_rows,
    at,
    make_box_ring,
    copy_warehouse,
    counts,
    list_data_files,
    district,
    query_duckdb,
    make_dataframe,
    make_hole_ring,
    read_expected_raw_rows,
    collect_records,
    rows,
    make_snapshot,
)

FIRST_RUN = at("30 00:20")
SECOND_RUN = at("31 00:20")
EARLY_ROWS = [
    make_snapshot("busy", "29 10:01", 1),
    make_snapshot("busy", "30 00:01", 2),
    make_snapshot("quiet", "18 10:01", 3),
    make_snapshot("moves", "29 10:01", 4),
    make_snapshot("found later", "20 10:01", 5, point=None),
    make_snapshot("accepted later", "29 10:01", 6, is_installed="NON"),
]
LATER_ROWS = [
    make_snapshot("busy", "30 12:01", 7, name="Renamed", duedate=utc("2020-01-01")),
    make_snapshot("moves", "30 12:01", 8, point=(2.5, 0.5)),
    make_snapshot("found later", "30 12:01", 9),
    make_snapshot("accepted later", "30 12:01", 10),
]


def load(warehouse, snapshots):
    warehouse[catalog.RAW_SNAPSHOTS].append(
        make_dataframe(warehouse.spark, snapshots, schemas.SNAPSHOTS)
    )


def build_initial_warehouse(spark, warehouse_dir):
    warehouse = Warehouse(spark, str(warehouse_dir))
    district_rows = [
        district(1, make_box_ring(0, 0, 2, 1), make_hole_ring(1.25, 0.25, 1.75, 0.75)),
        district(2, make_box_ring(2, 0, 3, 1), surface=None),
    ]
    ingest.load_districts(
        warehouse, make_dataframe(spark, district_rows, schemas.DISTRICTS)
    )
    load(warehouse, EARLY_ROWS)
    transform.daily_transform(warehouse, FIRST_RUN)
    load(warehouse, LATER_ROWS)
    return warehouse


def get_bike_counts_at(warehouse, tick):
    mart_rows = collect_records(warehouse[catalog.STATUS_MART].read())
    return {
        row["station_code"]: row["numbikesavailable"]
        for row in mart_rows
        if row["normalized_time"] == at(tick)
    }


@pytest.fixture(scope="module")
def between_runs(spark, tmp_path_factory):
    return build_initial_warehouse(spark, tmp_path_factory.mktemp("first"))


@pytest.fixture(scope="module")
def after_both_runs(between_runs, tmp_path_factory):
    warehouse = copy_warehouse(between_runs, tmp_path_factory.mktemp("second"))
    transform.daily_transform(warehouse, SECOND_RUN)
    return warehouse


def test_incremental_run_forward_fills_readings_and_applies_updates(
    between_runs, after_both_runs
):
    forward_filled = {
        "busy": 1,
        "quiet": 3,
        "moves": 4,
        "found later": 5,
        "accepted later": 6,
    }
    assert get_bike_counts_at(after_both_runs, "30 00:00") == forward_filled
    assert get_bike_counts_at(after_both_runs, "30 01:00") == forward_filled | {
        "busy": 2
    }
    assert get_bike_counts_at(after_both_runs, "31 00:00") == dict(
        zip(forward_filled, [7, 3, 8, 9, 10])
    )
    mart_df = after_both_runs[catalog.STATION_DENSITY_MART].read()
    assert_same_rows(
        mart_df.select("arrondissement_id", "station_count", "station_density"),
        [(1, 4, 2.0), (2, 1, None)],
    )
    for spec in (catalog.STATION_STATUS, catalog.STATUS_MART):
        old_files = {
            name for name in list_data_files(between_runs[spec]) if "10-30" not in name
        }
        assert old_files and old_files <= list_data_files(after_both_runs[spec])


def test_daily_run_does_not_read_old_partitions(after_both_runs, tmp_path):
    warehouse = copy_warehouse(after_both_runs, tmp_path)
    old_files = list(tmp_path.glob("*/day=2025-10-[12]*/*.parquet"))
    for path in old_files:
        # Corrupt the file so that the run fails if it reads an old partition.
        path.write_bytes(b"out of reach")
    load(
        warehouse,
        [make_snapshot("busy", "31 09:01", 11), make_snapshot("new", "31 10:01", 12)],
    )
    transform.daily_transform(warehouse, utc("2025-11-01 00:20"))
    last_day_df = warehouse[catalog.STATUS_MART].read([utc("2025-11-01").date()])
    assert old_files and counts(last_day_df, "numbikesavailable") == dict.fromkeys(
        [11, 3, 8, 9, 10, 12], 1
    )


def test_expectation_violations_fail_the_run(between_runs, tmp_path):
    warehouse = copy_warehouse(between_runs, tmp_path)
    codes_table = warehouse[catalog.STATION_CODES]
    codes_table.append(codes_table.read().filter("station_code = 'busy'"))
    with pytest.raises(
        ExpectationError,
        match=r"^station_codes: unique\(station_code\) has 1 violations$",
    ):
        transform.daily_transform(warehouse, SECOND_RUN)


def test_all_expectations_run_and_uniqueness_ignores_null_keys(spark):
    model_df = make_dataframe(
        spark,
        [("a", 1), ("a", 1), ("a", 1), ("a", 2), (None, 1), (None, 1)],
        "key string, n int",
    )
    report_df = run_tests(
        [
            (model_df, Expectations("m", unique=("key", "n"), not_null=("key", "n"))),
            (model_df.limit(0), Expectations("none", unique=("key",), not_null=("n",))),
        ]
    )
    assert counts(report_df, "passed") == {True: 3, False: 2}
    assert format_failures(report_df) == [
        "m: not_null(key) has 2 violations",
        "m: unique(key,n) has 1 violations",
    ]


def test_backfills_add_missing_rows_and_overwrite_only_requested_hours(
    after_both_runs, tmp_path
):
    warehouse = copy_warehouse(after_both_runs, tmp_path)
    assert rows(transform.backfill_late_stations(warehouse)) == [
        ("accepted later", at("29 10:01"), 6, 10)
    ]
    assert transform.backfill_late_stations(warehouse).count() == 0
    assert warehouse[catalog.STATION_STATUS].read().count() == len(
        EARLY_ROWS + LATER_ROWS
    )

    station_districts_df = (
        warehouse[catalog.STATION_DISTRICTS]
        .read()
        .filter("station_code = 'accepted later'")
    )
    input_dfs = (
        station_districts_df,
        warehouse[catalog.STATION_STATUS].read(),
        warehouse[catalog.DISTRICT_INFO].read(),
    )
    transform.backfill_status_mart(
        warehouse, *input_dfs, Ticks(at("29 23:00"), at("30 00:00")), SECOND_RUN
    )
    assert (
        get_bike_counts_at(warehouse, "29 23:00")
        == get_bike_counts_at(warehouse, "30 00:00")
        == {"accepted later": 6}
    )
    for tick in ("29 22:00", "30 01:00"):
        assert get_bike_counts_at(warehouse, tick) == get_bike_counts_at(
            after_both_runs, tick
        )


def test_renamed_station_has_one_row_in_volatility_mart(after_both_runs, warehouse):
    mart_table = side_tables.update_weekly_volatility(
        warehouse, after_both_runs[catalog.STATUS_MART].read(), SECOND_RUN
    )
    station_df = mart_table.read().filter("station_code = 'busy'")
    assert rows(
        station_df.select("station_name", "observations", "min_bikes", "max_bikes")
    ) == [("Renamed", 37, 1, 7)]


def test_density_map_is_written_as_geojson(after_both_runs, tmp_path):
    features_df = maps.export_density_map(copy_warehouse(after_both_runs, tmp_path))
    exported = {row["arrondissement_id"]: row for row in collect_records(features_df)}
    assert [exported[district_id]["label"] for district_id in (1, 2)] == [
        "District 1: 2.0 st/km²",
        None,
    ]
    assert (exported[1]["centroid_lon"], exported[1]["centroid_lat"]) == pytest.approx(
        ((2 - 0.375) / 1.75, 0.5)
    )
    assert json.loads(exported[2]["feature"]) == {
        "type": "Feature",
        "geometry": {
            "type": "Polygon",
            "coordinates": [[[2, 0], [3, 0], [3, 1], [2, 1], [2, 0]]],
        },
        "properties": {
            "arrondissement_id": 2,
            "arrondissement_name": "District 2",
            "station_count": 1,
            "surface_km2": None,
            "station_density": None,
        },
    }
    part_files = Path(tmp_path, maps.DENSITY_MAP_FOLDER).glob("*.json")
    written_features = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    written_features.sort(
        key=lambda feature: feature["properties"]["arrondissement_id"]
    )
    assert written_features == [
        json.loads(exported[district_id]["feature"]) for district_id in sorted(exported)
    ]
    boundaries_df = (
        after_both_runs[catalog.STATUS_MART]
        .read()
        .filter("arrondissement_id = 2")
        .select("geom")
        .distinct()
    )
    assert [json.loads(geom) for (geom,) in rows(boundaries_df)] == [
        json.loads(exported[2]["feature"])["geometry"]
    ]


def test_exported_features_match_source_districts(spark, awkward_dir):
    exported_df = districts.density_map_export(spark, awkward_dir)
    sql = f"""
        SELECT arrondissement_id, station_count, surface_km2, station_density, centroid_lon, centroid_lat,
               arrondissement_name || ': ' || station_density || ' st/km²'
        FROM ({districts.STATION_DENSITY_MART_SQL})
        JOIN ({districts.DISTRICT_GEOMETRY_AUDIT_SQL}) USING (arrondissement_id)"""
    assert_same_rows(exported_df.drop("feature"), query_duckdb(awkward_dir, sql))
    boundaries = {row["c_ar"]: row["geom"] for row in DISTRICTS}
    for row in collect_records(exported_df):
        geometry = json.loads(row["feature"])["geometry"]
        polygons = (
            [geometry["coordinates"]]
            if geometry["type"] == "Polygon"
            else geometry["coordinates"]
        )
        rings = [
            [{"x": x, "y": y} for x, y in ring]
            for polygon in polygons
            for ring in polygon
        ]
        assert rings == boundaries[row["arrondissement_id"]]


def test_pipeline_matches_sql_over_existing_and_ingested_rows(
    spark, sample_dir, tmp_path
):
    input_datasets = (datasets.SNAPSHOTS, datasets.DISTRICTS)
    tables = {
        dataset: pq.read_table(dataset.path(sample_dir)).to_pylist()
        for dataset in input_datasets
    }
    tables[datasets.SNAPSHOTS] += read_expected_raw_rows(sample_dir)
    sql = f"""
        WITH {SQL_LOCATED}, {sql_grid("located", Ticks(period.LOAD_TIME, period.LOAD_TIME))}
        SELECT arrondissement_id, count(*), sum(numbikesavailable)::BIGINT FROM grid GROUP BY ALL"""
    assert_same_rows(
        ingestion.landing_to_marts(spark, sample_dir),
        query_duckdb(write_tables(tmp_path, tables), sql),
    )
