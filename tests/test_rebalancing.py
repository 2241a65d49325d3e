import random
from collections import Counter

from docklake.operators.asof import Ticks
from docklake.plans import rebalancing
from docklake.queries import usage
from docklake.sources.datasets import SNAPSHOTS
from tests.awkward import write_tables
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    collect_records,
    make_snapshot,
)


def station(code, bikes, point, loaded="30 07:30", size=20):
    return make_snapshot(
        code, loaded, bikes, point, numdocksavailable=size - (bikes or 0)
    )


def test_prefers_nearby_donors_and_skips_ineligible_stations(spark, tmp_path):
    eligible = [
        station("empty", 0, (0.5, 0.501)),
        station("near", 12, (0.5, 0.502)),
        station("far", 20, (0.5, 0.521)),
    ]
    ineligible = [
        station("stale", 0, (0.5, 0.501), loaded="30 05:59"),
        station("negative", -1, (0.5, 0.501)),
        station("no count", None, (0.5, 0.501)),
        station("at a quarter", 5, (0.5, 0.501)),
        station("out of reach", 0, (0.9, 0.9)),
        station("unplaced and empty", 0, (0.0, 0.0)),
        station("unplaced and full", 20, (0.0, 0.0)),
    ]
    depots = [
        station("empty depot", 0, (0.2, 0.2), size=400),
        station("full depot", 400, (0.2, 0.2), size=400),
    ]
    data_dir = write_tables(tmp_path, {SNAPSHOTS: eligible + ineligible + depots})
    tick = at("30 08:00")
    expected = [
        ("near", "empty", 2, 111.0, 1),
        ("far", "empty", 3, 2224.0, 1),
        ("full depot", "empty depot", 100, 0.0, 3),
    ]
    assert_same_rows(
        usage.rebalancing_plan(spark, data_dir, Ticks(tick, tick)),
        [(tick, *move) for move in expected],
    )


def test_plan_covers_every_hour_in_period(spark, tmp_path):
    bikes_by_station = {"empty": 0, "full": 20}
    ingest_times = ("18 03:30", "30 07:30")
    rows = [
        station(code, bikes, (0.5, 0.5), ingest_time)
        for code, bikes in bikes_by_station.items()
        for ingest_time in ingest_times
    ]
    expected = [
        (at(tick), "full", "empty", 5, 0.0, 1)
        for tick in ("18 04:00", "18 05:00", "30 08:00", "30 09:00")
    ]
    assert_same_rows(
        usage.rebalancing_plan(spark, write_tables(tmp_path, {SNAPSHOTS: rows})),
        expected,
    )


def test_dense_cell_maximises_bikes_moved_without_overallocating(spark):
    rng = random.Random(1)
    ticks = (at("30 08:00"), at("30 09:00"))
    stations = [
        (ticks[n % 2], str(n), 0.5, 0.5, rng.random() < 0.4, rng.randint(1, 9))
        for n in range(12_000)
    ]
    schema = "normalized_time timestamp, station_code string, lon double, lat double, gives boolean, bikes bigint"
    moved_by_station = Counter()
    total_by_side = Counter()
    moved_by_tick = Counter()
    for move in collect_records(
        rebalancing.moves(
            make_dataframe(spark, stations, schema), cells_per_degree=[8, 4]
        )
    ):
        moved_by_station[move["normalized_time"], move["from_code"], True] += move[
            "bikes"
        ]
        moved_by_station[move["normalized_time"], move["to_code"], False] += move[
            "bikes"
        ]
        moved_by_tick[move["normalized_time"]] += move["bikes"]
    for tick, _, _, _, is_donor, bikes in stations:
        total_by_side[tick, is_donor] += bikes
    assert moved_by_station <= Counter(
        {
            (tick, code, is_donor): bikes
            for tick, code, _, _, is_donor, bikes in stations
        }
    )
    assert moved_by_tick == {
        tick: min(total_by_side[tick, True], total_by_side[tick, False])
        for tick in ticks
    }


def test_estimates_lost_rentals_from_in_stock_rental_rate(spark, tmp_path):
    # In the 07:00-08:00 slot, the station has 6 rentals over 1.5 in-stock hours and is empty for another 1.5 hours.
    mornings = [
        ("28 06:00", 9),
        ("28 07:00", 5),
        ("29 06:00", 2),
        ("29 07:00", 0),
        ("30 06:00", 0),
        ("30 07:00", 0),
    ]
    no_rentals = [("28 11:00", 5), ("28 12:00", 5)]
    always_empty = [
        make_snapshot("b", ingest_time, 0)
        for ingest_time in ("28 06:00", "28 07:00", "28 13:00")
    ]
    rows = [
        make_snapshot("a", *reading) for reading in mornings + no_rentals
    ] + always_empty
    lost_rentals = 1.5 * (6 + 6 / 2.5) / (1.5 + 1)
    expected = [
        ("a", 4.0, 1.5, 6, lost_rentals, lost_rentals / (lost_rentals + 6)),
        ("b", 1.0, 1.0, 0, None, None),
    ]
    assert_same_rows(
        usage.unserved_demand(spark, write_tables(tmp_path, {SNAPSHOTS: rows})),
        expected,
    )
