"""Test that approximate aggregates stay within their error bounds of the exact values."""

import pytest
from pyspark.sql import functions as F

from docklake.jobs import side_tables
from docklake.plans import profiling as plans
from docklake.queries import profiling
from docklake.sources import schemas
from docklake.sources.catalog import RAW_SNAPSHOTS
from docklake.sources.datasets import SNAPSHOTS
from tests.support import at, query_duckdb, make_dataframe, rows, make_snapshot


@pytest.fixture(params=["awkward_dir", "larger_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_quantiles(estimates, values, quantiles, rank_tolerance):
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert sum(value < estimate for value in values) <= (
            quantile + rank_tolerance
        ) * len(values)
        assert sum(value <= estimate for value in values) >= (
            quantile - rank_tolerance
        ) * len(values)


def test_daily_coverage(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT coalesce(day::VARCHAR, 'all'), count(*), count(DISTINCT stationcode), count(DISTINCT file_name),
                  count(DISTINCT (stationcode, duedate)) FILTER (stationcode IS NOT NULL AND duedate IS NOT NULL)
           FROM (SELECT *, ingest_time::DATE AS day FROM station_snapshots) GROUP BY ROLLUP (day)""",
    )
    expected = [
        (name, count, *map(about, distinct_counts))
        for name, count, *distinct_counts in rows(exact)
    ]
    assert rows(profiling.approx_daily_coverage(spark, data_dir)) == expected


def test_estimates_are_unaffected_by_duplicates_and_row_order(spark, sample_dir):
    snapshots_df = SNAPSHOTS.read(spark, sample_dir).withColumn(
        "ingest_time", F.lit(at("30 08:00"))
    )
    duplicated_df = snapshots_df.union(snapshots_df).repartition(5)
    for estimate_fn in (
        lambda df: plans.estimate_coverage(plans.coverage_sketches(df)),
        plans.column_profile,
    ):
        expected_df, actual_df = (
            estimate_fn(df).drop("row_count", "null_count")
            for df in (snapshots_df, duplicated_df)
        )
        assert rows(expected_df) == rows(actual_df)


def test_sketches_update_incrementally_and_merge_across_days(spark, warehouse):
    batches = [
        [("a", "28 10:00"), ("", "29 10:00")],
        [("b", "29 11:00"), ("b", "30 10:00"), (None, "31 10:00")],
    ]
    for batch in batches:
        warehouse[RAW_SNAPSHOTS].append(
            make_dataframe(
                spark, [make_snapshot(*row) for row in batch], schemas.SNAPSHOTS
            )
        )
        sketches = side_tables.update_coverage_sketches(warehouse)
    estimates_df = plans.estimate_coverage(
        sketches.read(sketches.days(at("29 00:00").date()))
    )
    assert rows(estimates_df.select("period_name", "row_count", "approx_stations")) == [
        ("2025-10-29", 2, 2),
        ("2025-10-30", 1, 1),
        ("2025-10-31", 1, 0),
        ("all", 4, 2),
    ]


def test_fill_quantiles(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT nom_arrondissement_communes AS commune, hour(ingest_time), count(*),
                  list(numbikesavailable / capacity)
           FROM station_snapshots
           WHERE is_installed = 'OUI' AND commune IS NOT NULL
             AND capacity > 0 AND numbikesavailable BETWEEN 0 AND capacity
           GROUP BY ALL""",
    )
    for actual, expected in zip(
        rows(profiling.approx_fill_quantiles(spark, data_dir)), rows(exact), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert_quantiles(actual[3:], expected[3], (0.1, 0.5, 0.9), 0.01)


def test_report_lag(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT ingest_time::DATE, count(*), count(*) FILTER (lag > 3600), list(lag)
           FROM (SELECT *, (epoch_us(ingest_time) - epoch_us(duedate)) / 1e6 AS lag FROM station_snapshots)
           WHERE lag IS NOT NULL GROUP BY ALL""",
    )
    for actual, expected in zip(
        rows(profiling.approx_report_lag(spark, data_dir)), rows(exact), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert_quantiles(actual[3:], expected[3], (0.5, 0.9, 0.99), 0.005)


def test_column_profile(spark, data_dir):
    column_names = [
        *schemas.SOURCE_COLUMNS,
        "file_name",
        "ingest_time",
        "coordonnees_geo.lon",
        "coordonnees_geo.lat",
    ]
    column_names.remove("coordonnees_geo")
    sql = " UNION ALL ".join(
        f"SELECT '{name}', count(*), count(*) - count({name}), count(DISTINCT {name}) FROM station_snapshots"
        for name in column_names
    )
    expected = [
        (*exact, about(distinct_count))
        for *exact, distinct_count in rows(query_duckdb(data_dir, sql))
    ]
    assert rows(profiling.snapshot_profile(spark, data_dir)) == expected
