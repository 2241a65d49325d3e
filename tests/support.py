"""Helpers for building test inputs and comparing results. All stations, files and locations are synthetic."""

import io
import math
import shutil
import struct
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docklake.functions.clock import utc
from docklake.queries.period import LOAD_TIME
from docklake.sources import datasets, schemas
from docklake.sources.warehouse import Warehouse

SOURCE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in schemas.SOURCE_COLUMNS.items()
)


class Stop(Exception):
    """Raised to simulate a crash during a run."""


def at(day_and_time):
    """Return a UTC timestamp in October 2025 from a day and time, e.g. ``at("30 08:15")``."""
    return utc(f"2025-10-{day_and_time}")


def make_arrow_table(records, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    record_dicts = [
        record if isinstance(record, dict) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(record_dicts, arrow_schema)


def make_dataframe(spark, records, schema):
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def collect_records(result):
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in record.items()}
        for record in table.to_pylist()
    ]


def _row_sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def rows(result):
    """Return the result as tuples, sorted deterministically by value."""
    is_table = isinstance(result, (DataFrame, pa.Table))
    return sorted(
        (
            [tuple(record.values()) for record in collect_records(result)]
            if is_table
            else result
        ),
        key=_row_sort_key,
    )


def _values_match(a, b):
    return (
        a == b
        or isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    )


def assert_same_rows(actual, expected):
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(expected), (
        f"unexpected: {[row for row in actual[:999] if row not in expected][:3]}, "
        f"missing: {[row for row in expected[:999] if row not in actual][:3]}"
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def query_duckdb(data_dir, sql):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def make_snapshot(code="1", loaded="30 08:01", bikes=5, point=(0.5, 0.5), **overrides):
    """Build a raw snapshot row for a valid station, with ``overrides`` replacing the default fields."""
    ingest_time = at(loaded) if isinstance(loaded, str) else loaded
    return {
        "stationcode": code,
        "name": f"Station {code}",
        "is_installed": "OUI",
        "capacity": 20,
        "numdocksavailable": 10,
        "numbikesavailable": bikes,
        "mechanical": bikes,
        "ebike": 0,
        "is_renting": "OUI",
        "is_returning": "OUI",
        "duedate": ingest_time,
        "coordonnees_geo": point and {"lon": point[0], "lat": point[1]},
        "nom_arrondissement_communes": "Paris",
        "code_insee_commune": "75056",
        "station_opening_hours": None,
        "file_name": f"feed_{ingest_time:%Y%m%d%H%M%S}.parquet",
        "ingest_time": ingest_time,
    } | overrides


def ring(*vertices):
    return [{"x": float(x), "y": float(y)} for x, y in (*vertices, vertices[0])]


def make_box_ring(west, south, east, north):
    return ring((west, south), (east, south), (east, north), (west, north))


def make_hole_ring(*bounds):
    return make_box_ring(*bounds)[::-1]


def district(number, *rings, **overrides):
    return {
        "c_ar": number,
        "l_aroff": f"District {number}",
        "surface": 2e6,
        "geom": list(rings) or None,
    } | overrides


def make_wkb_point(lon, lat, byte_order="<"):
    return struct.pack(f"{byte_order}BIdd", byte_order == "<", 1, lon, lat)


def make_source_table(*codes, **overrides):
    """Build the contents of a snapshot file as an Arrow table, with one row for each given station code."""
    return make_arrow_table(
        [
            make_snapshot(code, coordonnees_geo=make_wkb_point(0.5, 0.5)) | overrides
            for code in codes
        ],
        SOURCE_SCHEMA,
    )


def to_parquet_bytes(table, **options):
    buffer = io.BytesIO()
    pq.write_table(table, buffer, **options)
    return buffer.getvalue()


def read_expected_raw_rows(data_dir):
    """Read the landing files in ``data_dir`` sequentially and return the raw rows that ingestion should produce."""
    expected_schema = make_arrow_table([], SOURCE_SCHEMA).schema
    rows = []
    for file in pq.read_table(datasets.LANDING_FILES.path(data_dir)).to_pylist():
        try:
            table = (
                pq.ParquetFile(pa.BufferReader(file["content"]))
                .read(use_threads=False)
                .select(expected_schema.names)
            )
        except (pa.ArrowException, OSError, KeyError):
            continue
        for row in (
            collect_records(table)
            if table.schema.types == expected_schema.types
            else []
        ):
            wkb = row["coordonnees_geo"] or b""
            coordinates = (
                dict(zip(("lon", "lat"), struct.unpack("<dd", wkb[5:])))
                if len(wkb) == 21
                else None
            )
            rows.append(
                row
                | {
                    "coordonnees_geo": coordinates,
                    "file_name": file["file_name"],
                    "ingest_time": LOAD_TIME,
                }
            )
    return rows


def list_data_files(table):
    """Return the paths of a table's Parquet files, relative to the table directory."""
    table_dir = Path(table.path.removeprefix("file:"))
    return {str(path.relative_to(table_dir)) for path in table_dir.rglob("*.parquet")}


def copy_warehouse(warehouse, target_dir):
    shutil.copytree(
        warehouse.root.removeprefix("file:"), target_dir, dirs_exist_ok=True
    )
    return Warehouse(warehouse.spark, str(target_dir))


def counts(result, column):
    return dict(Counter(record[column] for record in collect_records(result)))


def inject_failure(monkeypatch, target, method_name, when=lambda *_: True, after=False):
    """Patch a method to raise ``Stop`` on the first call matching ``when``, running it first if ``after`` is set."""
    original = getattr(target, method_name)
    failure_pending = [True]

    def fail_once(*args, **kwargs):
        if failure_pending and when(*args):
            failure_pending.clear()
            if after:
                original(*args, **kwargs)
            raise Stop
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, fail_once)
