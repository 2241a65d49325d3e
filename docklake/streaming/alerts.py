"""Alerts for renting stations that stay empty.

A *sighting* is a snapshot that shows a renting station with no bikes. Sightings separated by short gaps are
sessionized into *episodes*. Each episode's end-of-day state is stored, so a late-arriving sighting only
triggers recomputation from its own day onward, regardless of when its episode began.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docklake.functions import clock
from docklake.network import YES
from docklake.sources.table import TableSpec
from docklake.sources.warehouse import Warehouse
from docklake.streaming import runner

_EPISODE_SCHEMA = (
    "station_code string, first_seen timestamp, last_seen timestamp, sightings bigint"
)
EMPTY_SIGHTINGS = TableSpec(
    "empty_sightings",
    "station_code string, seen_at timestamp",
    key=("station_code", "seen_at"),
    day_of="seen_at",
)
EPISODE_DAYS = TableSpec(
    "empty_episode_days",
    _EPISODE_SCHEMA,
    key=("station_code", "last_seen"),
    day_of="last_seen",
)
EMPTY_ALERTS = TableSpec(
    "empty_alerts",
    _EPISODE_SCHEMA,
    key=("station_code", "first_seen"),
    day_of="last_seen",
)

MAX_GAP = 90 * clock.ONE_MINUTE
ALERT_THRESHOLD = 3 * clock.ONE_HOUR


def _get_latest_episode_state(episodes: DataFrame, *group_cols: str) -> DataFrame:
    return episodes.groupBy("station_code", "first_seen", *group_cols).agg(
        F.max("last_seen").alias("last_seen"), F.max("sightings").alias("sightings")
    )


def build_episode_days(
    previous_episodes: DataFrame, sightings: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Extend ``previous_episodes`` with later sightings and return each episode's state per day."""
    # Sightings in the same time bucket of width max_gap always belong to one episode. Pre-aggregate them so
    # the window holds only a few rows per station and day, even for the busiest station.
    buckets = sightings.groupBy(
        "station_code",
        clock.utc_date("seen_at"),
        clock.periods_since_epoch("seen_at", max_gap),
    ).agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.count("*").alias("sightings"),
    )
    station_window = Window.partitionBy("station_code").orderBy("last_seen")
    gap_seconds = clock.seconds_between(
        F.lag("last_seen").over(station_window), "first_seen"
    )
    episode_window = Window.partitionBy("station_code", "first_seen").orderBy(
        "last_seen"
    )
    sessionized_df = (
        previous_episodes.unionByName(buckets.select(*previous_episodes.columns))
        .withColumn(
            "opens_at",
            F.when(gap_seconds <= max_gap.total_seconds(), None).otherwise(
                F.col("first_seen")
            ),
        )
        .withColumn("first_seen", F.max("opens_at").over(station_window))
        .withColumns(
            {
                "sightings": F.sum("sightings").over(episode_window),
                "date": clock.utc_date("last_seen"),
            }
        )
    )
    return _get_latest_episode_state(sessionized_df, "date").drop("date")


def empty_alerts(
    warehouse: Warehouse,
    snapshots: DataFrame,
    every: str | None = None,
    max_gap: timedelta = MAX_GAP,
    alert_after: timedelta = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Maintain one alert per episode lasting at least ``alert_after``. Late sightings may extend or merge episodes."""
    if max_gap > clock.ONE_DAY:
        raise ValueError("the gap can be a day at most")
    sightings = snapshots.filter(
        f"stationcode IS NOT NULL AND is_renting = '{YES}' AND numbikesavailable = 0"
    ).selectExpr("stationcode AS station_code", "ingest_time AS seen_at")

    def recompute_from(first_day: date) -> None:
        sighting_log, states, alerts = (
            warehouse[spec].recover()
            for spec in (EMPTY_SIGHTINGS, EPISODE_DAYS, EMPTY_ALERTS)
        )
        previous_day = first_day - clock.ONE_DAY
        episode_days = build_episode_days(
            states.read([previous_day]),
            sighting_log.read(sighting_log.days(first_day)),
            max_gap,
        )
        states.replace_days(
            episode_days.filter(clock.utc_date("last_seen") >= first_day),
            states.days(first_day),
        )
        episodes = _get_latest_episode_state(states.read(states.days(previous_day)))
        long_episodes = episodes.filter(
            clock.seconds_between("first_seen", "last_seen")
            >= alert_after.total_seconds()
        )
        alerts.replace_days(long_episodes, alerts.days(previous_day))

    def process_batch(batch_df: DataFrame) -> None:
        with runner.append_new_rows(
            warehouse, EMPTY_SIGHTINGS, batch_df
        ) as changed_days:
            if changed_days:
                recompute_from(changed_days[0])

    return runner.start(sightings, warehouse, "empty_alerts", process_batch, every)
