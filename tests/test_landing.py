import io
import math
import struct
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docklake.sources.landing import (
    LandingFolder,
    _validate_split,
    _get_arrow_filesystem,
    _list_entries,
)
from tests.support import (
    assert_same_rows,
    at,
    counts,
    make_dataframe,
    to_parquet_bytes,
    collect_records,
    make_source_table,
    make_wkb_point,
)


def replace_column(table, name, values):
    return table.set_column(table.column_names.index(name), name, values)


def damaged(content, row_group):
    """Return the Parquet bytes with the start of one row group corrupted and the footer intact."""
    offset = (
        pq.ParquetFile(pa.BufferReader(content))
        .metadata.row_group(row_group)
        .column(0)
        .dictionary_page_offset
    )
    return content[:offset] + b"\xff" * 20 + content[offset + 20 :]


def landed(spark, base_dir, contents, **options):
    files_df = make_dataframe(
        spark, list(contents.items()), "file_name string, content binary"
    )
    return LandingFolder(spark, str(base_dir / "landing zone"), **options).deliver(
        files_df
    )


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    table = make_source_table("1", "2", "2")
    reencoded_table = replace_column(table, "name", table["name"].dictionary_encode())
    reencoded_table = replace_column(
        reencoded_table, "stationcode", table["stationcode"].cast(pa.large_string())
    )
    reencoded_table = replace_column(
        reencoded_table,
        "duedate",
        table["duedate"].cast(pa.timestamp("ms", "Europe/Paris")),
    )
    # The invalid files are synthetic test cases.
    contents = {
        "plain": to_parquet_bytes(table),
        "_odd name %20 [1].gz": to_parquet_bytes(table),
        "reordered": to_parquet_bytes(table.select(table.column_names[::-1])),
        "extra": to_parquet_bytes(
            table.append_column("file_name", pa.array([1, 2, 3]))
        ),
        "other layout": to_parquet_bytes(reencoded_table),
        "int96": to_parquet_bytes(
            table, use_deprecated_int96_timestamps=True, store_schema=False
        ),
        "no bytes": b"",
        "error page": b"<html>Service unavailable</html>",
        "cut": to_parquet_bytes(table)[:-10],
        "damaged": damaged(to_parquet_bytes(table), 0),
        "damaged and missing": damaged(
            to_parquet_bytes(table.drop_columns("ebike")), 0
        ),
        "missing": to_parquet_bytes(table.rename_columns({"ebike": "EBIKE"})),
        "retyped": to_parquet_bytes(
            replace_column(table, "capacity", table["capacity"].cast(pa.int32()))
        ),
        "twice": to_parquet_bytes(table.append_column("ebike", table["ebike"])),
        "empty and missing": to_parquet_bytes(table.drop_columns("ebike").slice(0, 0)),
        "empty": to_parquet_bytes(table.slice(0, 0)),
    }
    return landed(spark, tmp_path_factory.mktemp("files"), contents)


def test_validation_reports_first_applicable_failure_per_file(landing):
    results = {
        record["file_name"]: record
        for record in collect_records(landing.check(landing.list_files()))
    }
    assert {name: record["failure"] for name, record in results.items()} == {
        **dict.fromkeys(
            [
                "plain",
                "_odd name %20 [1].gz",
                "reordered",
                "extra",
                "other layout",
                "int96",
            ]
        ),
        **dict.fromkeys(
            ["no bytes", "error page", "cut", "damaged", "damaged and missing"],
            "unreadable",
        ),
        **dict.fromkeys(["missing", "retyped", "twice", "empty and missing"], "schema"),
        "empty": "empty",
    }
    assert results["retyped"]["error_message"] == "capacity is retyped"
    assert all(
        bool(record["failure"]) == bool(record["error_message"])
        for record in results.values()
    )


def test_valid_files_yield_identical_rows(landing):
    raw_df = landing.read(landing.check(landing.list_files()).filter("failure IS NULL"))
    assert list(counts(raw_df, "file_name").values()) == [3] * 6
    expected = [
        (code, f"Station {code}", 20, at("30 08:01"), {"lon": 0.5, "lat": 0.5})
        for code in "122"
    ] * 6
    assert_same_rows(
        raw_df.select("stationcode", "name", "capacity", "duedate", "coordonnees_geo"),
        expected,
    )


def test_schema_drift_inspects_only_the_schema(landing):
    assert_same_rows(
        landing.schema_drift(landing.list_files()),
        [
            *((name, "", "unreadable") for name in ("no bytes", "error page", "cut")),
            *(
                (name, "ebike", "missing")
                for name in ("missing", "damaged and missing", "empty and missing")
            ),
            ("missing", "EBIKE", "extra"),
            ("extra", "file_name", "extra"),
            ("retyped", "capacity", "retyped"),
            ("twice", "ebike", "retyped"),
        ],
    )


def test_lists_entire_mounted_directory_with_bounded_memory(monkeypatch, tmp_path):
    monkeypatch.setattr("docklake.sources.landing._BATCH_ROWS", 16)
    for index in range(5000):
        (tmp_path / str(index)).touch()
    tracemalloc.start()
    try:
        total = sum(
            int(entry.base_name) + 1
            for entry in _list_entries(*_get_arrow_filesystem(f"file:{tmp_path}"))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert total == sum(range(5001)) and peak_bytes < 100_000


def test_large_file_is_split_but_loads_or_fails_atomically(spark, tmp_path):
    content = to_parquet_bytes(
        make_source_table(*map(str, range(100))), row_group_size=10
    )
    landing = landed(
        spark,
        tmp_path,
        {"sound": content, "bad at the end": damaged(content, 9)},
        split_bytes=3000,
    )
    files_df = landing.list_files()
    failures_df = landing.check(files_df).select("file_name", "failure")
    assert_same_rows(failures_df, [("sound", None), ("bad at the end", "unreadable")])
    result_df = landing.read(files_df.filter("file_name = 'sound'")).selectExpr(
        "stationcode", "spark_partition_id() AS task"
    )
    assert counts(result_df, "stationcode") == dict.fromkeys(map(str, range(100)), 1)
    assert (
        len(counts(result_df, "task")) > 1 or spark.sparkContext.defaultParallelism == 1
    )


@pytest.mark.parametrize("sound_reads", [0, 1])
def test_storage_error_fails_task_instead_of_rejecting_file(sound_reads):
    content = to_parquet_bytes(make_source_table("1"))
    remaining_reads = iter(range(sound_reads))

    class FailingReader(io.BytesIO):
        def read(self, *size):
            if next(remaining_reads, None) is None:
                raise OSError("connection reset")
            return super().read(*size)

    filesystem = SimpleNamespace(open_input_file=lambda _: FailingReader(content))
    with pytest.raises(OSError, match="connection reset"):
        _validate_split(
            filesystem, "sound", {"size_bytes": len(content), "piece": 0, "pieces": 1}
        )


def test_partition_count_scales_with_input_size(spark, landing):
    files_df = spark.range(100).selectExpr(
        "string(id) AS file_name", f"{2**30}L AS size_bytes"
    )
    assert landing._pieces(files_df).rdd.getNumPartitions() >= 800


def test_decodes_only_valid_wkb_points(spark, tmp_path):
    valid_wkb = [make_wkb_point(2.25, -48.5), make_wkb_point(2.25, -48.5, ">")]
    linestring_wkb = struct.pack("<BIdd", 1, 2, 0, 0)
    invalid_wkb = [
        None,
        b"",
        valid_wkb[0][:20],
        valid_wkb[0] + b"\0",
        b"\2" + valid_wkb[1][1:],
        linestring_wkb,
        make_wkb_point(math.nan, math.nan),
    ]
    table = replace_column(
        make_source_table(*"012345678"),
        "coordonnees_geo",
        pa.array(valid_wkb + invalid_wkb),
    )
    landing = landed(spark, tmp_path, {"points": to_parquet_bytes(table)})
    points_df = landing.read(landing.list_files()).orderBy("stationcode")
    assert [record["coordonnees_geo"] for record in collect_records(points_df)] == [
        {"lon": 2.25, "lat": -48.5}
    ] * 2 + [None] * 7


def test_rejects_path_traversal_in_file_name(spark, tmp_path):
    with pytest.raises(Exception, match="not a file name"):
        landed(spark, tmp_path, {"../outside": b""})
    assert not (tmp_path / "outside").exists()
