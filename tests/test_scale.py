"""Test properties that matter on much larger tables: query plan shape and hot key handling."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from docklake.functions.clock import ONE_HOUR
from docklake.jobs import ingest, transform
from docklake.operators import asof, coverage, proximity, skew
from docklake.operators.asof import Ticks
from docklake.operators.spatial import locate_points
from docklake.operators.timeline import Timeline
from docklake.plans import monitoring, rebalancing, staging, status
from docklake.plans.usage import bike_readings
from docklake.queries import dashboards, districts, inputs, period, streams, usage
from docklake.queries import staging as staging_queries
from docklake.sources.datasets import DISTRICTS, SNAPSHOTS
from docklake.sources.schemas import RINGS
from docklake.sources.table import Table
from docklake.streaming.files import CONFIRMATIONS, find_unconfirmed_uploads
from tests.awkward import write_tables
from tests.support import (
    assert_same_rows,
    at,
    make_box_ring,
    counts,
    district,
    query_duckdb,
    make_dataframe,
    make_snapshot,
)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = counts(df.select(F.spark_partition_id().alias("task")), "task").values()
    return max(sizes) / sum(sizes)


def with_read_counter(df, column, read_counter):
    """Return the same rows, incrementing the ``read_counter`` accumulator each time a scan emits one."""
    return df.where(F.udf(lambda _: read_counter.add(1) or True, "boolean")(column))


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by disabling automatic broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which key 0 has two thirds of the rows and some keys are null."""
    key_expr = "CASE WHEN id % 3 > 0 THEN 0 WHEN id % 7 > 0 THEN id % 50 END AS key"
    return spark.range(3000, numPartitions=16).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, facts, how):
    lookup_df = spark.range(30).selectExpr("id % 25 AS key", "id AS value")
    assert_same_rows(
        skew.lookup_join(facts, lookup_df, ["key"], how),
        facts.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_exact_duplicates_across_partitions(
    spark, as_if_large, facts
):
    duplicates_df = facts.drop("id")
    lookup_df = spark.range(50).toDF("key")
    assert get_max_partition_share(duplicates_df.join(lookup_df, "key")) > 0.66
    assert (
        get_max_partition_share(skew.lookup_join(duplicates_df, lookup_df, ["key"]))
        < 0.33
    )


def test_salt_counts_scale_with_key_frequency_including_null_keys(spark, as_if_large):
    facts_df = spark.range(16_000).selectExpr(
        "id", "CASE WHEN id < 4000 THEN 0 WHEN id >= 12000 THEN id END AS key"
    )
    salt_counts_df = (
        facts_df.select(
            "key", skew.compute_salt_counts(facts_df, ["key"]).alias("salts")
        )
        .where("salts > 1")
        .distinct()
    )
    assert_same_rows(salt_counts_df, [(0, 8), (None, 16)])
    assert skew.compute_salt_counts(facts_df, ["id"]) is None
    joined_df = skew.balanced_join(
        facts_df, spark.range(5).toDF("key"), ["key"], F.col("id"), "left"
    )
    assert joined_df.count() == 16_000 and get_max_partition_share(joined_df) < 0.33


@pytest.fixture
def busiest_joins(spark, as_if_large, monkeypatch):
    """Record the largest partition's share of rows for each salted join, using 24 shuffle partitions."""
    max_shares, original_join = [], skew.salted_join

    def spy_join(*args):
        joined_df = original_join(*args)
        max_shares.append(get_max_partition_share(joined_df))
        return joined_df

    monkeypatch.setattr(skew, "salted_join", spy_join)
    with configured(spark, {"spark.sql.shuffle.partitions": "24"}):
        yield max_shares


def generate_skewed_points(spark, spread):
    """Generate points with a third within ``spread`` degrees of one location and the rest widely scattered."""
    lon_expr = f"if(id % 3 = 0, 0.5D + id / 9000 * {spread}, id % 50 + 0.25D) AS lon"
    return spark.range(9000).selectExpr(
        "id", lon_expr, "if(id % 3 = 0, 0.5D, id % 7 + 0.25D) AS lat"
    )


def test_spatial_join_spreads_dense_cell_across_partitions(spark, busiest_joins):
    squares = [
        (x * 7 + y, [make_box_ring(x, y, x + 1, y + 1)])
        for x in range(50)
        for y in range(7)
    ]
    located_df = locate_points(
        generate_skewed_points(spark, 0),
        make_dataframe(spark, squares, f"district bigint, geom {RINGS}"),
    )
    assert counts(located_df, "district")[0] > 3000 and 0 < max(busiest_joins) < 0.2


@pytest.mark.parametrize("spread", [0, 1e-4], ids=["one position", "one cube"])
def test_nearest_spreads_skewed_query_points_across_partitions(
    spark, busiest_joins, spread
):
    targets_df = (
        generate_skewed_points(spark, 0)
        .where("id < 1050")
        .withColumnRenamed("id", "target")
    )
    nearest_df = proximity.nearest(
        generate_skewed_points(spark, spread), targets_df, 500
    )
    assert (
        nearest_df.where("distance_m < 20").count() == 9000
        and 0 < max(busiest_joins) < 0.2
    )


def test_upload_join_spreads_hot_file_name_across_partitions(spark, busiest_joins):
    uploads_df = spark.range(9000).selectExpr(
        "string(id) AS object_uri", "string(if(id % 3 = 0, 0, id)) AS file_name"
    )
    confirmations_df = make_dataframe(
        spark, [("0", at("30 08:05"))], CONFIRMATIONS.schema
    )
    unconfirmed_df = find_unconfirmed_uploads(
        uploads_df.withColumn("uploaded_at", F.lit(at("30 08:00"))), confirmations_df
    )
    assert unconfirmed_df.count() == 6000 and 0 < max(busiest_joins) < 0.2


def test_lookup_is_broadcast_only_when_measured_size_is_small(spark, facts, capsys):
    for text_bytes, join_strategy in (
        (10, "BroadcastHashJoin"),
        (2**20, "SortMergeJoin"),
    ):
        lookup_df = spark.range(20).selectExpr(
            "id AS key", f"repeat(chr(65 + id), {text_bytes}) AS text"
        )
        assert join_strategy in get_query_plan(
            skew.lookup_join(facts, lookup_df, ["key"]), capsys
        )


def test_detects_hot_keys_and_treats_all_as_hot_above_limit(facts):
    timeline = Timeline("key", "time")
    assert timeline.sized_for(facts, "key", busy_rows=100).busy == (0,)
    assert timeline.sized_for(facts, "id", busy_rows=0).busy is None


def test_status_mart_spreads_skewed_district_across_partitions(spark, as_if_large):
    located_df = spark.range(6000).selectExpr(
        "string(id) AS station_code",
        "0.5D AS lon",
        "0.5D AS lat",
        "if(id < 5000, 1, id) AS arrondissement_id",
    )
    readings_df = located_df.select(
        "station_code", F.lit(at("30 00:00")).alias("update_time")
    )
    districts_df = make_dataframe(
        spark,
        [(1, [make_box_ring(0, 0, 1, 1)])],
        f"arrondissement_id bigint, geom {RINGS}",
    )
    mart_df = status.status_mart(
        located_df, readings_df, districts_df, Ticks(at("30 00:00"), at("30 02:00"))
    )
    assert mart_df.where("geom IS NOT NULL").count() == 3 * 5000
    assert get_max_partition_share(mart_df) < 0.33


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (
            staging_queries.station_info_snapshots,
            staging_queries.STATION_INFO_SNAPSHOTS_SQL,
        ),
        (districts.district_station_counts, districts.DISTRICT_STATION_COUNTS_SQL),
        (dashboards.district_bike_trend, dashboards.DISTRICT_BIKE_TREND_SQL),
        (usage.availability_anomalies, usage.AVAILABILITY_ANOMALIES_SQL),
        (usage.station_district_moves, usage.STATION_DISTRICT_MOVES_SQL),
        (usage.nearest_available_station, usage.NEAREST_AVAILABLE_STATION_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_queries_run_without_broadcasts_cross_joins_or_python_udfs(
    spark, as_if_large, awkward_dir, capsys, query, sql
):
    result_df = query(spark, awkward_dir)
    assert not re.search(
        "Broadcast|Cartesian|EvalPython|InArrow|InPandas",
        get_query_plan(result_df, capsys),
    )
    assert_same_rows(result_df, query_duckdb(awkward_dir, sql))


def test_station_codes_pushes_down_filters_and_prunes_columns(
    spark, sample_dir, capsys
):
    plan = get_query_plan(
        staging.station_codes(SNAPSHOTS.read(spark, sample_dir)), capsys
    )
    assert (
        "EqualTo(is_installed,OUI)" in plan
        and "EqualTo(nom_arrondissement_communes,Paris)" in plan
    )
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "stationcode",
        "is_installed",
        "duedate",
        "nom_arrondissement_communes",
    ]


def test_station_trend_pushes_down_station_filter(spark, sample_dir, capsys):
    plan = get_query_plan(dashboards.station_trend(spark, sample_dir, "42"), capsys)
    snapshot_scans = re.findall(
        r"PushedFilters: (.*)\nReadSchema: struct<stationcode", plan
    )
    assert snapshot_scans and all(
        "EqualTo(stationcode,42)" in pushed_filters for pushed_filters in snapshot_scans
    )


def test_readings_are_partially_aggregated_per_tick_before_shuffle(
    spark, sample_dir, capsys
):
    inputs.grid_with_positions(spark, sample_dir, period.PAST_DAY).explain()
    assert re.search(
        r"Exchange hashpartitioning\(_from.*\n.*partial_max", capsys.readouterr().out
    )


def test_short_grid_does_not_sort_old_history(spark, monkeypatch):
    ranked_counts = []
    original_rank = asof.greatest_per_key
    monkeypatch.setattr(
        asof,
        "greatest_per_key",
        lambda df, keys: ranked_counts.append(df.count()) or original_rank(df, keys),
    )
    last_hour = period.PAST_DAY.hour_numbers[1]
    readings_df = spark.range(5000).selectExpr(
        "id % 2 AS key", f"timestamp_seconds(({last_hour} - id) * 3600) AS time"
    )
    grid_df = asof.asof_grid(
        spark.range(2).toDF("key"), readings_df, "key", "time", period.PAST_DAY
    )
    assert grid_df.where("time IS NOT NULL").count() == 50 and ranked_counts == [26]


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower ``ROWS_PER_TASK`` so that a few thousand rows require several tasks."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)


def test_strips_from_small_polygon_files_are_not_broadcast(
    spark, small_tasks, tmp_path, capsys
):
    path = str(tmp_path / "squares")
    make_dataframe(
        spark,
        [(1, [make_box_ring(0, 0, 0.001, 0.001)])],
        f"district bigint, geom {RINGS}",
    ).write.parquet(path)
    points_df = spark.range(5).selectExpr("id / 5000 AS lon", "0D AS lat")
    coverage_df = coverage.compute_coverage_fractions(
        spark.read.parquet(path), "district", points_df, 300
    )
    assert "Broadcast" not in get_query_plan(coverage_df, capsys)
    assert_same_rows(coverage_df, [(1, 1.0)])


@pytest.fixture
def small_broadcasts(spark):
    """Lower the broadcast threshold so that a lookup of 100 keys exceeds it but its prefilter does not."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        yield


@pytest.fixture
def shuffled_facts(small_broadcasts, monkeypatch):
    """Record the number of fact rows entering each join whose lookup is too large to broadcast."""
    row_counts, original_join = [], skew.salted_join
    monkeypatch.setattr(
        skew,
        "salted_join",
        lambda facts_df, *args: row_counts.append(facts_df.count())
        or original_join(facts_df, *args),
    )
    return row_counts


def test_preaggregated_counts_give_same_partitions_and_salts_as_raw_rows(
    small_tasks, facts
):
    counts_df = facts.groupBy("key", F.col("id") % 2).count()
    assert (
        skew.estimate_num_partitions(counts_df, 100, "count")
        == skew.estimate_num_partitions(facts, 100)
        >= 300
    )
    assert skew.estimate_num_partitions(counts_df.where("false"), weight="count") == 1
    weighted_salts = skew.compute_salt_counts(counts_df, ["key"], weight="count")
    unweighted_salts = skew.compute_salt_counts(facts, ["key"])
    assert_same_rows(
        facts.select("id", weighted_salts), facts.select("id", unweighted_salts)
    )


def test_station_status_is_unchanged_when_codes_exceed_broadcast_threshold(
    spark, small_tasks, shuffled_facts
):
    conflicting_rows = [
        make_snapshot(str(code % 300), bikes=code // 300) for code in range(3000)
    ] + [make_snapshot("0")] * 2000
    codes_df = spark.range(200).selectExpr("string(id) AS station_code")
    status_df = staging.station_status(
        make_dataframe(spark, conflicting_rows, SNAPSHOTS.schema), codes_df
    )
    assert_same_rows(
        status_df, [(str(code), at("30 08:01"), 9, 10) for code in range(200)]
    )
    assert max(shuffled_facts) < 250


def test_rebalancing_small_cells_uses_one_shuffle_and_matches_dense_cell_path(
    spark, small_tasks, monkeypatch, capsys
):
    stations_df = (
        generate_skewed_points(spark, 0)
        .where("id < 1500")
        .withColumn(asof.TICK_COLUMN, F.lit(at("30 08:00")))
    )
    stations_df = stations_df.selectExpr(
        asof.TICK_COLUMN,
        "string(id) AS station_code",
        "lon",
        "lat",
        "id % 11 < 5 AS gives",
        "id % 9 + 1 AS bikes",
    )
    plans = []
    original_materialise = rebalancing.materialise
    monkeypatch.setattr(
        rebalancing,
        "materialise",
        lambda df: plans.append(get_query_plan(df, capsys)) or original_materialise(df),
    )
    baseline_df = rebalancing.moves(stations_df, cells_per_degree=[8])
    assert len(re.findall(r"\(\d+\) Exchange", plans[-1])) == 1
    monkeypatch.setattr(rebalancing, "_CROWD", 100)
    assert_same_rows(rebalancing.moves(stations_df, cells_per_degree=[8]), baseline_df)
    assert "stripe" in plans[-1] and baseline_df.count() > 500


def test_long_grid_is_unchanged_when_split_across_partitions(spark, small_tasks):
    first_hour = period.WHOLE_PERIOD.hour_numbers[0]
    time_expr = (
        f"timestamp_seconds({first_hour} * 3600L + id % 3000 * 500 - 9000) AS time"
    )
    readings_df = spark.range(6000).selectExpr(
        "if(id % 2 = 0, 0, id % 20) AS key", time_expr, "id"
    )
    grid_df = asof.asof_grid(
        spark.range(20).toDF("key"), readings_df, "key", "time", period.WHOLE_PERIOD
    )
    assert_same_rows(
        grid_df.where("time IS NOT NULL"),
        asof.forward_fill(readings_df, "key", "time", period.WHOLE_PERIOD),
    )
    assert get_max_partition_share(grid_df) < 0.5


def test_grid_with_many_keys_does_not_sort_old_history(
    spark, small_broadcasts, monkeypatch
):
    ranked_counts = []
    original_rank = asof.greatest_per_key
    monkeypatch.setattr(
        asof,
        "greatest_per_key",
        lambda df, keys: ranked_counts.append(df.count()) or original_rank(df, keys),
    )
    first_hour = period.PAST_DAY.hour_numbers[0]
    time_expr = f"timestamp_seconds(({first_hour} - id) * 3600) AS time"
    readings_df = spark.range(20_000).selectExpr(
        "id % 200 AS key", time_expr, "id AS age"
    )
    grid_df = asof.asof_grid(
        spark.range(200).toDF("key"), readings_df, "key", "time", period.PAST_DAY
    )
    assert (
        grid_df.where("age = key").count() == 200 * 25
        and 200 <= max(ranked_counts) < 600
    )


@pytest.mark.parametrize(
    "threshold", ["10m", "256", "-1"], ids=["broadcast", "screened", "neither"]
)
def test_long_grid_scans_old_history_at_most_twice(spark, small_tasks, threshold):
    ticks = period.WHOLE_PERIOD
    read_counter = spark.sparkContext.accumulator(0)
    time_expr = f"timestamp_seconds({ticks.hour_numbers[0]} * 3600L + (id % 3000 - 999) * 700) AS time"
    readings_df = spark.range(6000).selectExpr(
        "nullif(if(id % 2 = 0, 0, id % 20), 7) AS key", time_expr, "id"
    )
    old_df = readings_df.where(F.col("time") <= ticks.first)
    recent_df = readings_df.where(F.col("time") > ticks.first)
    expected_df = asof.forward_fill(readings_df, "key", "time", ticks).where(
        "key IS NOT NULL"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        grid_df = asof.asof_grid(
            spark.range(20).toDF("key"),
            with_read_counter(old_df, "id", read_counter).union(recent_df),
            "key",
            "time",
            ticks,
        )
        assert_same_rows(grid_df.where("time IS NOT NULL"), expected_df)
    # One scan finds each key's latest timestamp, and a second fetches the readings at that timestamp.
    assert old_df.count() < read_counter.value <= 2 * old_df.count()


@pytest.mark.parametrize(
    "with_gap", [False, True], ids=["listed the day before", "one was not"]
)
def test_daily_run_scans_history_only_for_new_station_after_gap(
    spark, warehouse, tmp_path, with_gap
):
    def round_trip_parquet(name, snapshots):
        make_dataframe(spark, snapshots, SNAPSHOTS.schema).write.parquet(
            path := str(tmp_path / name)
        )
        return spark.read.parquet(path)

    def run_daily_transform(run_time):
        warehouse_as_of = warehouse.as_of(run_time)
        located_df = transform.assign_station_districts(
            warehouse_as_of,
            transform.update_stations(warehouse_as_of, run_time),
            districts_df,
        ).read()
        return transform.update_status_mart(
            warehouse_as_of, located_df, districts_df, run_time
        ).read()

    districts_df = staging.district_info(
        make_dataframe(
            spark, [district(1, make_box_ring(0, 0, 1, 1))], DISTRICTS.schema
        )
    )
    expected = {"listed": 4, "no counts": None} | ({"gap": 2} if with_gap else {})
    old_rows = [
        make_snapshot(code, "20 10:01", bikes, is_installed="NON")
        for code in expected
        for bikes in (1, 2, 2, None)
    ]
    not_installed = [
        ("listed", 3),
        ("listed", 4),
        ("listed", 4),
        ("listed", None),
        ("no counts", None),
        (None, 7),
    ]
    recent_rows = [
        make_snapshot(code, "29 10:01", bikes, is_installed="NON")
        for code, bikes in not_installed
    ]
    recent_rows += [
        make_snapshot("steady", "29 23:01", 5),
        *(make_snapshot(code, "30 12:01", 9) for code in (*expected, "new")),
    ]
    read_counter = spark.sparkContext.accumulator(0)
    warehouse.history = with_read_counter(
        round_trip_parquet("old", old_rows), "capacity", read_counter
    ).union(round_trip_parquet("recent", recent_rows))
    run_daily_transform(at("30 00:20"))
    read_counter.value = 0
    overlap_df = run_daily_transform(at("31 00:20")).where(
        F.col(asof.TICK_COLUMN) == at("30 00:00")
    )
    actual_df = overlap_df.select("station_code", "numbikesavailable")
    assert_same_rows(actual_df, [*expected.items(), ("steady", 5), ("new", None)])
    assert read_counter.value == (len(old_rows) if with_gap else 0)


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Record the query plan of each Parquet write made during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df, capsys))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans


def test_streaming_grid_shuffles_once_by_station_and_once_by_day(
    spark, small_tasks, tmp_path, written_plans
):
    ingest_times = [
        at("28 00:05") + offset * ONE_HOUR for offset in range(80) if offset % 7
    ]
    hourly_rows = [
        make_snapshot(str(code), ingest_time, code % 5)
        for code in range(40)
        for ingest_time in ingest_times[code:]
    ]
    edge_cases = [
        make_snapshot(None),
        make_snapshot(""),
        make_snapshot("old", "01 00:00", None),
        make_snapshot("1", ingest_times[9], 0, file_name="z"),
    ]
    data_dir = write_tables(
        tmp_path, {SNAPSHOTS: hourly_rows + hourly_rows[:50] + edge_cases}
    )
    assert_same_rows(
        streams.stream_status_grid(spark, data_dir),
        query_duckdb(data_dir, streams.STREAM_STATUS_GRID_SQL),
    )
    assert len(re.findall(r"\(\d+\) Exchange", written_plans[-1])) == 2


def test_batch_without_station_codes_produces_empty_grid(spark, tmp_path):
    assert streams.stream_status_grid(
        spark, write_tables(tmp_path, {SNAPSHOTS: [make_snapshot(None)]})
    ).isEmpty()


@pytest.mark.parametrize(
    ("seconds", "is_dealt_by_key"),
    [("id * 180", True), ("id * 3", False), ("(300 - id) * 180", False)],
    ids=["hourly", "every minute", "mostly older"],
)
def test_forward_fill_reduces_map_side_when_that_drops_most_rows(
    spark, small_tasks, capsys, seconds, is_dealt_by_key
):
    ticks = period.WHOLE_PERIOD
    time_expr = f"if(id % 97 = 0, NULL, timestamp_seconds({ticks.hour_numbers[0]} * 3600L + {seconds})) AS time"
    readings_df = spark.range(6000).selectExpr(
        "if(id % 5 = 0, 0, nullif(id % 21, 7)) AS key", time_expr, "id"
    )
    grid_df = asof.forward_fill(
        readings_df,
        "key",
        "time",
        ticks,
        asof.compute_key_stats(readings_df, "key", "time"),
    )
    plan = get_query_plan(grid_df, capsys)
    assert ("REPARTITION_BY_NUM" in plan) == is_dealt_by_key
    assert re.search(
        r"hashpartitioning\(.*_from", plan
    ), "the crowded key is reduced before it is gathered"
    assert_same_rows(grid_df, asof.forward_fill(readings_df, "key", "time", ticks))


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write 100 stations with one outlier each, plus thousands of conflicting rows for the first station."""
    ingest_times = [f"{day} {hour:02}:05" for day in range(20, 28) for hour in range(6)]
    normal_rows = [
        make_snapshot(str(code), ingest_time, (code + n) % 5)
        for code in range(100)
        for n, ingest_time in enumerate(ingest_times)
    ]
    outliers = [make_snapshot(str(code), "22 03:05", 60) for code in range(100)]
    conflicting_rows = [
        make_snapshot("0", ingest_time, bikes % 4)
        for ingest_time in ingest_times
        for bikes in range(60)
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        {SNAPSHOTS: normal_rows + outliers + conflicting_rows},
    )


def test_hourly_profile_partitions_scale_with_row_count(spark, small_tasks, busy_dir):
    profile_df = usage.station_hourly_profile(spark, busy_dir)
    assert_same_rows(
        profile_df, query_duckdb(busy_dir, usage.STATION_HOURLY_PROFILE_SQL)
    )
    assert get_max_partition_share(profile_df) < 0.33


def test_bike_readings_partitions_scale_with_row_count(spark, small_tasks, busy_dir):
    assert (
        get_max_partition_share(bike_readings(SNAPSHOTS.read(spark, busy_dir))) < 0.33
    )
    assert_same_rows(
        usage.rolling_volatility(spark, busy_dir),
        query_duckdb(busy_dir, usage.ROLLING_VOLATILITY_SQL),
    )
    assert_same_rows(
        usage.station_bike_flows(spark, busy_dir),
        query_duckdb(busy_dir, usage.STATION_BIKE_FLOWS_SQL),
    )


def test_only_groups_with_anomalies_are_joined_back(
    spark, small_tasks, shuffled_facts, busy_dir
):
    anomalies_df = usage.availability_anomalies(spark, busy_dir)
    assert_same_rows(
        anomalies_df, query_duckdb(busy_dir, usage.AVAILABILITY_ANOMALIES_SQL)
    )
    assert anomalies_df.count() == 100 and 800 <= max(shuffled_facts) < 1000


def test_import_avoids_shuffle_and_file_summary_uses_bounded_partitions(
    spark, warehouse, small_tasks
):
    snapshots = [
        make_snapshot(code, file_name=str(file_id))
        for file_id in range(500)
        for code in ("a", "a", "b", None)
    ]
    raw_df = ingest.import_rows(
        warehouse,
        make_dataframe(spark, snapshots, SNAPSHOTS.schema)
        .repartition(3)
        .localCheckpoint(),
    ).read()
    assert len(raw_df.inputFiles()) == 3
    summary_df = monitoring.summarise_loaded_files(raw_df)
    assert_same_rows(summary_df, [(str(file_id), 4, 2, 20) for file_id in range(500)])
    assert get_max_partition_share(summary_df) < 0.7
