"""A warehouse that is run through the command line alone."""

import csv
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from docklake import cli
from docklake.learning.outlook import STATION_OUTLOOK
from docklake.plans.registry import file_status
from docklake.queries import dashboards, districts, usage
from docklake.sources import catalog, datasets
from docklake.sources.warehouse import Warehouse
from docklake.streaming.files import OVERDUE_FILES
from docklake.streaming.status import DISTRICT_AVAILABILITY, LATEST_STATUS
from tests.awkward import write_tables
from tests.support import (
    assert_same_rows,
    at,
    make_box_ring,
    counts,
    district,
    query_duckdb,
    to_parquet_bytes,
    rows,
    make_snapshot,
    make_source_table,
)


@pytest.fixture(scope="module", autouse=True)
def in_the_test_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda: spark)
        yield


def run_command(warehouse, command, **options):
    given = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    return cli.main([*command.split(), f"--warehouse={warehouse.root}", *given])


def assert_command_succeeds(warehouse, command, **options):
    assert run_command(warehouse, command, **options) == 0


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def boundaries(spark, tmp_path):
    return datasets.DISTRICTS.path(
        write_tables(
            tmp_path, {datasets.DISTRICTS: [district(1, make_box_ring(0, 0, 1, 1))]}
        )
    )


@pytest.fixture
def listing(spark, tmp_path):
    (tmp_path / "listing").mkdir()
    objects = [
        ("bucket/elsewhere.parquet", 1, at("20 00:00")),
        ("bucket/first.parquet", 1, at("20 05:59")),
    ]
    return write_tables(tmp_path / "listing", {datasets.BUCKET_LISTING: objects})


@pytest.fixture(scope="module")
def adopted(spark, sample_dir, tmp_path_factory):
    """A warehouse that has taken over the sample tables and built its marts."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("adopted")))
    registry = datasets.FILE_REGISTRY.path(sample_dir)
    assert_command_succeeds(
        warehouse, "configure", history=datasets.SNAPSHOTS.path(sample_dir)
    )
    assert_command_succeeds(
        warehouse,
        "adopt",
        districts=datasets.DISTRICTS.path(sample_dir),
        file_registry=registry,
    )
    assert_command_succeeds(warehouse, "daily", run_time=at("31 00:20"))
    assert_command_succeeds(
        warehouse, "backfill", first=at("17 00:00"), last=at("29 23:00")
    )
    assert_command_succeeds(warehouse, "publish", run_time=at("31 00:20"))
    return warehouse


def test_no_job_runs_before_the_set_up(warehouse, landing, capsys):
    assert run_command(warehouse, "hourly", landing=landing) == 1
    assert run_command(warehouse, "daily") == 1
    assert "is not set up" in capsys.readouterr().err
    assert not warehouse.files.exists(warehouse.root)


def test_from_the_first_files_to_the_side_marts(
    warehouse, landing, boundaries, listing
):
    (landing / "first.parquet").write_bytes(
        to_parquet_bytes(make_source_table("1", "2", "2"))
    )
    (landing / "second.parquet").write_bytes(b"")
    assert_command_succeeds(
        warehouse,
        "init",
        landing=landing,
        districts=boundaries,
        run_time=at("20 06:00"),
    )
    (landing / "second.parquet").write_bytes(
        to_parquet_bytes(make_source_table("1", numbikesavailable=9))
    )
    assert_command_succeeds(
        warehouse, "retry", landing=landing, run_time=at("30 07:00")
    )
    now = at("31 00:20")
    assert_command_succeeds(warehouse, "repair")
    assert_command_succeeds(warehouse, "archive", run_time=now)
    assert_command_succeeds(warehouse, "reconcile", listing=listing, run_time=now)
    assert_command_succeeds(warehouse, "daily", run_time=now)
    assert_command_succeeds(
        warehouse, "backfill", first=at("29 00:00"), last=at("29 23:00"), run_time=now
    )
    assert_command_succeeds(warehouse, "publish", run_time=now)
    assert_command_succeeds(warehouse, "check")

    assert counts(warehouse[catalog.RAW_ARCHIVE].read(), "file_name") == {
        "first.parquet": 2
    }
    statuses = file_status(warehouse[catalog.FILE_REGISTRY].read())
    assert counts(statuses, "process_status") == {"PROCESSED": 2, "PENDING": 1}
    volatility = warehouse[catalog.VOLATILITY_MART].read()
    assert rows(volatility.select("station_code", "observations", "max_bikes")) == [
        ("1", 48, 9),
        ("2", 48, 5),
    ]


def test_streams_follow_the_warehouses_own_tables(
    warehouse, landing, boundaries, listing
):
    (landing / "first.parquet").write_bytes(
        to_parquet_bytes(make_source_table("1", "2"))
    )
    assert_command_succeeds(
        warehouse,
        "init",
        landing=landing,
        districts=boundaries,
        run_time=at("20 06:00"),
    )
    assert_command_succeeds(warehouse, "stream", table="district_availability")
    (landing / "second.parquet").write_bytes(to_parquet_bytes(make_source_table("3")))
    assert_command_succeeds(
        warehouse, "hourly", landing=landing, run_time=at("20 06:30")
    )
    assert_command_succeeds(warehouse, "archive", run_time=at("21 00:00"))
    assert_command_succeeds(warehouse, "stream", table="district_availability")
    assert_command_succeeds(warehouse, "watch-uploads", listing=listing)
    assert rows(warehouse[DISTRICT_AVAILABILITY].read()) == [(1, at("20 06:00"), 3, 15)]
    assert counts(warehouse[OVERDUE_FILES].read(), "file_name") == {
        "elsewhere.parquet": 1
    }


def test_live_tables_take_in_adopted_and_archived_rows(
    warehouse, landing, boundaries, tmp_path
):
    history = datasets.SNAPSHOTS.path(
        write_tables(tmp_path, {datasets.SNAPSHOTS: [make_snapshot("adopted")]})
    )
    assert_command_succeeds(warehouse, "configure", history=history)
    assert_command_succeeds(warehouse, "adopt", districts=boundaries)
    for code, loaded in (("archived", "20 06:00"), ("active", "31 06:00")):
        (landing / code).write_bytes(to_parquet_bytes(make_source_table(code)))
        assert_command_succeeds(
            warehouse, "hourly", landing=landing, run_time=at(loaded)
        )
    assert_command_succeeds(warehouse, "archive", run_time=at("31 07:00"))
    assert_command_succeeds(
        warehouse,
        "archive-landing",
        landing=landing,
        archive_folder=tmp_path / "landed",
    )
    assert_command_succeeds(warehouse, "stream", table="latest_status")
    assert counts(warehouse[LATEST_STATUS].read(), "station_code") == {
        "adopted": 1,
        "archived": 1,
        "active": 1,
    }
    assert not any(landing.iterdir())


def test_rows_without_lineage_are_not_adopted_but_can_be_imported_and_filled(
    warehouse, boundaries, tmp_path
):
    unfilled = {datasets.SNAPSHOTS: [make_snapshot(file_name=None, ingest_time=None)]}
    history = datasets.SNAPSHOTS.path(write_tables(tmp_path, unfilled))
    assert run_command(warehouse, "configure", history=history) == 1
    assert_command_succeeds(warehouse, "adopt", districts=boundaries)
    assert_command_succeeds(warehouse, "import-rows", history=history)
    assert_command_succeeds(
        warehouse, "fill-lineage", file_name="initial.parquet", run_time=at("30 22:30")
    )
    assert_command_succeeds(warehouse, "daily", run_time=at("31 00:20"))
    assert counts(warehouse[catalog.STATUS_MART].read(), "numbikesavailable") == {
        None: 23,
        5: 2,
    }


def test_later_commands_use_the_configured_network(warehouse, tmp_path, boundaries):
    stations = [
        make_snapshot("in Paris"),
        make_snapshot("in Lyon", nom_arrondissement_communes="Lyon"),
    ]
    history = datasets.SNAPSHOTS.path(
        write_tables(tmp_path, {datasets.SNAPSHOTS: stations})
    )
    assert_command_succeeds(
        warehouse, "configure", city="Lyon", region_code="FR-69", history=history
    )
    assert_command_succeeds(warehouse, "adopt", districts=boundaries)
    assert_command_succeeds(warehouse, "daily", run_time=at("31 00:20"))
    assert counts(warehouse[catalog.STATUS_MART].read(), "station_code") == {
        "in Lyon": 25
    }
    assert counts(warehouse[catalog.RAW_DISTRICTS].read(), "iso_code") == {"FR-69": 1}


@pytest.mark.parametrize(
    ("name", "options", "sql"),
    [
        ("station-density", {}, districts.STATION_DENSITY_MART_SQL),
        (
            "most-volatile",
            {"since": at("17 00:00"), "top": 10},
            dashboards.VOLATILITY_RANKING_SQL,
        ),
        (
            "station-trend",
            {"since": at("17 00:00"), "station": "1000"},
            dashboards.STATION_TREND_SQL,
        ),
        ("top-bike-density", {}, dashboards.TOP_BIKE_DENSITY_DISTRICT_SQL),
    ],
    ids=["station-density", "most-volatile", "station-trend", "top-bike-density"],
)
def test_tiles_from_the_stored_marts_match_sql_over_the_raw_rows(
    adopted, sample_dir, tmp_path, name, options, sql
):
    assert_command_succeeds(
        adopted,
        f"report {name}",
        run_time=at("31 00:20"),
        output=tmp_path / "tile",
        **options,
    )
    assert_same_rows(pq.read_table(tmp_path / "tile"), query_duckdb(sample_dir, sql))


def build_overlap_filter(start, end):
    return f"{start} <= '2025-10-31 00:20' AND coalesce({end} >= '2025-10-30', true)"


def test_every_report_can_be_exported_as_csv(adopted, sample_dir, tmp_path, landing):
    listing = {"listing": datasets.BUCKET_LISTING.path(sample_dir)}
    options = {"reconciliation": listing, "file-times": listing}
    options |= {
        "station-trend": {"station": "1000"},
        "schema-drift": {"landing": landing},
    }

    def exported_columns(method):
        name = method.__name__.replace("_", "-")
        export = {"output": tmp_path / name, "output_format": "csv"}
        assert_command_succeeds(
            adopted,
            f"report {name}",
            run_time=at("31 00:20"),
            **export,
            **options.get(name, {}),
        )
        return next(
            csv.reader(min((tmp_path / name).glob("*.csv")).read_text().splitlines())
        )

    with ThreadPoolExecutor(4) as pool:
        assert all(
            len(columns) >= 3 for columns in pool.map(exported_columns, cli.REPORTS)
        )


def test_forecasts_come_from_the_stored_models(adopted, sample_dir, capsys):
    assert run_command(adopted, "forecast", run_time=at("30 08:30")) == 1
    assert "has not been trained" in capsys.readouterr().err
    assert_command_succeeds(adopted, "train", split=at("28 00:00"))
    for _ in range(2):
        assert_command_succeeds(adopted, "forecast", run_time=at("30 08:30"))
    sound = (
        adopted[STATION_OUTLOOK]
        .read()
        .filter("predicted_bikes >= 0 AND empty_probability BETWEEN 0 AND 1")
    )
    expected = """
        SELECT stationcode, TIMESTAMPTZ '2025-10-30 11:00', max(numbikesavailable) FROM station_snapshots
        WHERE stationcode IS NOT NULL AND is_renting = 'OUI' AND numbikesavailable >= 0
          AND ingest_time BETWEEN '2025-10-30 08:00' AND '2025-10-30 08:30'
        GROUP BY stationcode"""
    assert_same_rows(
        sound.select("station_code", "target_hour", "earlier_bikes"),
        query_duckdb(sample_dir, expected),
    )
