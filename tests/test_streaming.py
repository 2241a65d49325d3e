"""The streams give the batch result whatever the order of arrival, the batch sizes and the stops."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from docklake.functions.clock import utc
from docklake.jobs import ingest
from docklake.operators import skew
from docklake.plans.registry import file_status
from docklake.queries import inputs, period, streams
from docklake.sources import catalog
from docklake.sources.datasets import BUCKET_LISTING, FILE_REGISTRY, SNAPSHOTS
from docklake.sources.landing import LandingFolder
from docklake.sources.table import Table
from docklake.streaming import alerts, files, reports, status
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    counts,
    list_data_files,
    query_duckdb,
    to_parquet_bytes,
    rows,
    make_snapshot,
    make_source_table,
    inject_failure,
)


def write_input_file(folder, dataset, table):
    target = Path(dataset.path(folder))
    target.mkdir(exist_ok=True)
    file = target / f"{len(list(target.iterdir()))}.parquet"
    pq.write_table(table, file)
    return file


def split_into_arrival_batches(data_dir, dataset, time):
    """Most of the earlier half, most of the later half, and then the stragglers with some repeats."""
    table = pq.read_table(dataset.path(data_dir)).sort_by(time)
    order = random.Random(8).sample(range(len(table)), len(table))
    on_time = order[len(table) // 4 :]
    late = order[: len(table) // 3]
    halves = (
        [index for index in on_time if (index < len(table) / 2) == early]
        for early in (True, False)
    )
    return [table.take(indexes) for indexes in (*halves, late)]


def run_with_injected_failure(monkeypatch, start, spec):
    inject_failure(monkeypatch, Table, "_publish", lambda table, _: table.spec == spec)
    with pytest.raises(StreamingQueryException, match="Stop"):
        start().awaitTermination()


SNAPSHOT_STREAMS = [
    (status.latest_status, status.LATEST_STATUS, streams.STREAM_LATEST_STATUS_SQL),
    (status.status_grid, status.STATUS_GRID, streams.STREAM_STATUS_GRID_SQL),
    (
        status.district_availability,
        status.DISTRICT_AVAILABILITY,
        streams.STREAM_DISTRICT_AVAILABILITY_SQL,
    ),
    (
        reports.distinct_reports,
        reports.STATION_REPORTS,
        streams.STREAM_DISTINCT_REPORTS_SQL,
    ),
    (
        reports.daily_volatility,
        reports.REPORTED_VOLATILITY,
        streams.STREAM_DAILY_VOLATILITY_SQL,
    ),
    (alerts.empty_alerts, alerts.EMPTY_ALERTS, streams.STREAM_EMPTY_ALERTS_SQL),
]


@pytest.mark.parametrize(
    ("job", "spec", "sql"),
    SNAPSHOT_STREAMS,
    ids=[job.__name__ for job, *_ in SNAPSHOT_STREAMS],
)
def test_snapshot_streams_end_at_the_batch_result(
    spark, monkeypatch, warehouse, tmp_path, awkward_dir, job, spec, sql
):
    extra = {
        status.status_grid: [period.WHOLE_PERIOD],
        status.district_availability: [inputs.staged_districts(spark, awkward_dir)],
    }

    def start():
        return job(
            warehouse,
            SNAPSHOTS.stream(spark, str(tmp_path), files_per_batch=1),
            *extra.get(job, []),
        )

    first, second, stragglers = split_into_arrival_batches(
        awkward_dir, SNAPSHOTS, "ingest_time"
    )
    write_input_file(tmp_path, SNAPSHOTS, first)
    start().awaitTermination()
    write_input_file(tmp_path, SNAPSHOTS, second)
    run_with_injected_failure(monkeypatch, start, spec)
    write_input_file(tmp_path, SNAPSHOTS, stragglers)
    start().awaitTermination()
    expected = query_duckdb(awkward_dir, sql)
    assert_same_rows(warehouse[spec].read().select(*expected.column_names), expected)

    settled = list_data_files(warehouse[spec])
    write_input_file(tmp_path, SNAPSHOTS, stragglers)
    start().awaitTermination()
    assert (
        list_data_files(warehouse[spec]) == settled
    ), "a batch of repeats must change no file"


def test_a_file_written_years_ago_still_counts_when_it_arrives(
    spark, warehouse, tmp_path
):
    for code, written in (("recent", at("30 00:00")), ("restored", utc("2020-01-01"))):
        file = write_input_file(
            tmp_path,
            SNAPSHOTS,
            make_arrow_table([make_snapshot(code)], SNAPSHOTS.schema),
        )
        os.utime(file, (written.timestamp(), written.timestamp()))
        status.latest_status(
            warehouse, SNAPSHOTS.stream(spark, str(tmp_path))
        ).awaitTermination()
    assert counts(warehouse[status.LATEST_STATUS].read(), "station_code") == {
        "recent": 1,
        "restored": 1,
    }


def test_an_open_grid_grows_in_both_directions(spark, warehouse, tmp_path):
    batches = [
        [("quiet", "30 22:00", 1)],
        [("other", "31 00:30", 2)],
        [("other", "30 20:59", 3)],
    ]
    for batch in batches:
        write_input_file(
            tmp_path,
            SNAPSHOTS,
            make_arrow_table([make_snapshot(*row) for row in batch], SNAPSHOTS.schema),
        )
        status.status_grid(
            warehouse, SNAPSHOTS.stream(spark, str(tmp_path))
        ).awaitTermination()
    ticks = [
        at(text)
        for text in ("30 21:00", "30 22:00", "30 23:00", "31 00:00", "31 01:00")
    ]
    assert_same_rows(
        warehouse[status.STATUS_GRID]
        .read()
        .select("station_code", "normalized_time", "numbikesavailable"),
        [
            *(("quiet", tick, 1) for tick in ticks[1:]),
            *(("other", *shown) for shown in zip(ticks, [3, 3, 3, 3, 2])),
        ],
    )


def test_an_open_grid_is_the_same_when_its_batches_take_many_tasks(
    spark, monkeypatch, warehouse, tmp_path
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    early = [make_snapshot(str(code), "30 20:30", code % 7) for code in range(200)]
    crowded = [
        make_snapshot("0", "30 23:30", bikes % 5 or None) for bikes in range(300)
    ]
    late = [make_snapshot(str(code), "30 19:30", 9) for code in range(150, 300)]
    for batch in (early, crowded + early, late):
        write_input_file(tmp_path, SNAPSHOTS, make_arrow_table(batch, SNAPSHOTS.schema))
        status.status_grid(
            warehouse, SNAPSHOTS.stream(spark, str(tmp_path))
        ).awaitTermination()
    expected = query_duckdb(str(tmp_path), streams.STREAM_STATUS_GRID_SQL)
    assert_same_rows(
        warehouse[status.STATUS_GRID].read().select(*expected.column_names), expected
    )


def test_reports_from_years_ago_share_a_partition_per_year_but_keep_their_dates(
    spark, warehouse, tmp_path
):
    for reported in (["2020-05-01", "2021-03-01", "2021-06-02"], ["2021-06-02 12:00"]):
        write_input_file(
            tmp_path,
            SNAPSHOTS,
            make_arrow_table(
                [make_snapshot(duedate=utc(time)) for time in reported],
                SNAPSHOTS.schema,
            ),
        )
        reports.daily_volatility(
            warehouse, SNAPSHOTS.stream(spark, str(tmp_path))
        ).awaitTermination()
    table = warehouse[reports.REPORTED_VOLATILITY]
    found = rows(table.read().selectExpr("string(report_date)", "reports"))
    assert (
        found == [("2020-05-01", 1), ("2021-03-01", 1), ("2021-06-02", 2)]
        and len(table.days()) == 2
    )


def test_a_late_row_rewrites_only_the_days_on_which_it_shows(
    spark, warehouse, tmp_path
):
    versions = []
    for batch in (
        [("1", "27 10:00", 1), ("1", "28 10:00", 2), ("1", "30 10:00", 3)],
        [("1", "27 15:30", 4)],
    ):
        write_input_file(
            tmp_path,
            SNAPSHOTS,
            make_arrow_table([make_snapshot(*row) for row in batch], SNAPSHOTS.schema),
        )
        status.status_grid(
            warehouse, SNAPSHOTS.stream(spark, str(tmp_path))
        ).awaitTermination()
        versions.append(warehouse[status.STATUS_GRID].versions())
    assert {day.day for day, _ in versions[0].items() ^ versions[1].items()} == {27, 28}


def test_a_late_sighting_unites_episodes_that_began_days_before(
    spark, warehouse, tmp_path
):
    def alerts_after(*times):
        write_input_file(
            tmp_path,
            SNAPSHOTS,
            make_arrow_table(
                [make_snapshot(loaded=time, bikes=0) for time in times],
                SNAPSHOTS.schema,
            ),
        )
        alerts.empty_alerts(
            warehouse, SNAPSHOTS.stream(spark, str(tmp_path))
        ).awaitTermination()
        return rows(warehouse[alerts.EMPTY_ALERTS].read().drop("station_code"))

    three_days = [f"{day} {hour:02}:00" for day in (27, 28, 29) for hour in range(24)]
    assert alerts_after(*three_days, "30 02:00", "30 03:30", "30 05:00") == [
        (at("27 00:00"), at("29 23:00"), 72),
        (at("30 02:00"), at("30 05:00"), 3),
    ]
    assert alerts_after("30 00:30", "30 05:00", "30 06:30:00.000001") == [
        (at("27 00:00"), at("30 05:00"), 76)
    ]


def test_overdue_files_do_not_depend_on_which_stream_is_ahead(
    spark, monkeypatch, warehouse, tmp_path, awkward_dir
):
    def start():
        sources = (
            dataset.stream(spark, str(tmp_path))
            for dataset in (BUCKET_LISTING, FILE_REGISTRY)
        )
        return files.overdue_files(warehouse, *sources)

    uploads = split_into_arrival_batches(awkward_dir, BUCKET_LISTING, "uploaded_at")
    updates = split_into_arrival_batches(awkward_dir, FILE_REGISTRY, "last_updated")
    for number, (upload, update) in enumerate(zip(uploads, reversed(updates))):
        write_input_file(tmp_path, BUCKET_LISTING, upload)
        write_input_file(tmp_path, FILE_REGISTRY, update)
        if number == 1:
            run_with_injected_failure(monkeypatch, start, files.OVERDUE_FILES)
        start().awaitTermination()
    assert_same_rows(
        warehouse[files.OVERDUE_FILES].read(),
        query_duckdb(awkward_dir, streams.STREAM_OVERDUE_FILES_SQL),
    )


def test_files_are_loaded_once_as_they_land(spark, monkeypatch, warehouse, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    ingest.adopt(warehouse)

    def start():
        return files.ingest_files(warehouse, LandingFolder(spark, str(folder)))

    (folder / "first file.parquet").write_bytes(
        to_parquet_bytes(make_source_table("1", "1"))
    )
    # Made up for the test: a download that saved an error page.
    (folder / "bad.parquet").write_bytes(b"Bad gateway")
    inject_failure(monkeypatch, ingest, "record_outcomes")
    with pytest.raises(StreamingQueryException, match="Stop"):
        start().awaitTermination()
    (folder / "second%20.parquet").write_bytes(to_parquet_bytes(make_source_table("2")))
    start().awaitTermination()
    # Spark's file source sees none of the last wave.
    (folder / "_third.parquet").write_bytes(to_parquet_bytes(make_source_table("3")))
    (folder / "no bytes.parquet").write_bytes(b"")
    for _ in range(2):
        start().awaitTermination()
    loaded = {"first file.parquet": 2, "second%20.parquet": 1, "_third.parquet": 1}
    assert counts(warehouse.snapshots(), "file_name") == loaded
    statuses = file_status(warehouse[catalog.FILE_REGISTRY].read())
    assert_same_rows(
        statuses.selectExpr("file_name", "process_status", "error_message != ''"),
        [
            *((name, "PROCESSED", False) for name in loaded),
            *((name, "FAILED", True) for name in ("bad.parquet", "no bytes.parquet")),
        ],
    )
