"""Resample irregular readings to an hourly grid using forward fill."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklake.functions import clock
from docklake.operators.skew import (
    greatest_per_key_bucketed,
    greatest_per_key,
    is_broadcastable,
    screened,
    estimate_num_partitions,
)
from docklake.sources.storage import materialise

TICK_COLUMN = "normalized_time"
# Grids up to this span use few enough readings to deduplicate map-side, without repartitioning first.
_SHORT_SPAN = 2 * clock.ONE_DAY


@dataclass(frozen=True)
class Ticks:
    """An hourly time grid from ``first`` to ``last``, inclusive."""

    first: datetime
    last: datetime

    def __post_init__(self) -> None:
        if any(
            bound.tzinfo is None or bound != clock.floor_to_hour(bound)
            for bound in (self.first, self.last)
        ):
            raise ValueError("ticks must be full hours with a time zone")
        if self.last < self.first:
            raise ValueError("the last tick is before the first")

    @classmethod
    def past_day(cls, run_time: datetime) -> "Ticks":
        """Return the 25 ticks ending at ``run_time`` floored to the hour. Consecutive daily runs overlap by one."""
        last = clock.floor_to_hour(run_time)
        return cls(last - clock.ONE_DAY, last)

    @classmethod
    def week_before(cls, end: datetime) -> "Ticks":
        """Return the 168 ticks before ``end`` floored to the hour."""
        end = clock.floor_to_hour(end)
        return cls(end - 7 * clock.ONE_DAY, end - clock.ONE_HOUR)

    @property
    def days(self) -> list[date]:
        """The UTC dates on which the ticks fall."""
        return clock.date_range(self.first, self.last)

    @property
    def hour_numbers(self) -> tuple[int, int]:
        """The first and last tick in hours since the epoch."""
        return (self.first - clock.EPOCH) // clock.ONE_HOUR, (
            self.last - clock.EPOCH
        ) // clock.ONE_HOUR

    def covers(self, column: str = TICK_COLUMN) -> Column:
        """Return whether a timestamp column is between the first and last tick, inclusive."""
        return clock.is_in_time_range(column, self.first, self.last)


def _drop_superseded_readings(
    readings: DataFrame, key: str, time_col: str, cutoff: datetime, store: bool
) -> DataFrame:
    """Drop readings that are already superseded at ``cutoff``, to avoid sorting them.

    If there are too many keys to broadcast, a Bloom filter drops nearly all of them, and later deduplication removes
    the false positives. Set ``store`` to materialise the retained history so that repeated reads do not rescan it.
    """
    history = readings.filter(F.col(time_col) <= F.lit(cutoff))
    recent = readings.filter(F.col(time_col) > F.lit(cutoff))
    latest_times = materialise(
        history.groupBy(key).agg(F.max(time_col).alias(time_col))
    )
    if is_broadcastable(latest_times):
        latest = history.join(F.broadcast(latest_times), [key, time_col], "left_semi")
    else:
        latest = (
            screened(history, latest_times, [key, time_col], "_may_be_last")
            .filter("_may_be_last")
            .drop("_may_be_last")
        )
    return recent.unionByName(materialise(latest) if store else latest)


def _compute_validity_intervals(
    readings: DataFrame,
    key: str,
    time_col: str,
    ticks: Ticks,
    tasks: int = 1,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the readings in effect at any tick, with their first and last valid hour as ``_from`` and ``_through``."""
    first_hour, last_hour = ticks.hour_numbers
    previous_microsecond = F.timestamp_micros(F.unix_micros(time_col) - 1)
    valid_from = F.greatest(
        clock.periods_since_epoch(previous_microsecond, clock.ONE_HOUR) + 1,
        F.lit(first_hour),
    )
    tiebreak_cols = [name for name in readings.columns if name not in (key, time_col)]
    candidates = readings.filter(F.col(time_col) <= F.lit(ticks.last)).select(
        valid_from.alias("_from"), key, time_col, *tiebreak_cols
    )
    key_window = Window.partitionBy(key).orderBy("_from")
    if tasks > 1:
        # On a long grid, map-side deduplication would sort each input split and remove very few rows.
        deduplicated = greatest_per_key_bucketed(
            candidates, key, "_from", tasks, split=False, sizes=sizes
        )
    else:
        deduplicated = greatest_per_key(candidates, ["_from", key])
    return deduplicated.withColumns(
        {
            "_through": F.lead("_from", default=last_hour + 1).over(key_window) - 1,
            "_is_earliest": F.row_number().over(key_window) == 1,
        }
    )


def compute_key_stats(readings: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the reading ``count`` and the ``earliest`` and ``latest`` timestamps for each key."""
    return readings.groupBy(key).agg(
        F.count("*").alias("count"),
        F.min(time_col).alias("earliest"),
        F.max(time_col).alias("latest"),
    )


def _is_mostly_superseded(sizes: DataFrame, ticks: Ticks) -> bool:
    """Return whether the grid uses under half the readings, so shuffling those twice is cheaper than a full shuffle."""
    overlap_s = clock.seconds_between(
        F.greatest("earliest", F.lit(ticks.first)), F.least("latest", F.lit(ticks.last))
    )
    max_retained = F.least(
        "count",
        F.greatest(F.ceil(overlap_s / clock.ONE_HOUR.total_seconds()), F.lit(0)) + 1,
    )
    return bool(sizes.agg(2 * F.sum(max_retained) < F.sum("count")).first()[0])


def forward_fill(
    readings: DataFrame,
    key: str,
    time_col: str,
    ticks: Ticks,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return each key's latest reading as of every tick, starting from the key's first reading.

    Timestamp ties are broken by taking the greatest of the remaining columns, compared from left to right.

    To avoid a range join, each reading is assigned to the next tick, and all older history to the first
    tick, so a map-side aggregate leaves one reading per key and tick. That reading is then repeated until
    it is superseded. However many readings a key has, no task receives more rows for it than there are
    ticks.

    That aggregate does not reduce hourly readings. If ``sizes``, the materialised :func:`compute_key_stats` output,
    indicates this, only hot keys are pre-aggregated, and one shuffle by key serves both deduplication and ordering.
    """
    tasks = (
        1
        if sizes is None or _is_mostly_superseded(sizes, ticks)
        else estimate_num_partitions(sizes, weight="count")
    )
    hours = F.explode(F.sequence("_from", "_through")).alias("_hour")
    value_cols = [name for name in readings.columns if name != key]
    exploded = _compute_validity_intervals(
        readings, key, time_col, ticks, tasks, sizes
    ).select(key, hours, *value_cols)
    return exploded.select(
        key,
        clock.epoch_hour_to_timestamp(F.col("_hour")).alias(TICK_COLUMN),
        *value_cols
    )


def asof_grid(
    entities: DataFrame, readings: DataFrame, key: str, time_col: str, ticks: Ticks
) -> DataFrame:
    """Return one row per entity and tick with its as-of reading (see :func:`forward_fill`), or nulls if it has none."""
    first_hour, last_hour = (F.lit(hour) for hour in ticks.hour_numbers)
    is_long_span = ticks.last - ticks.first > _SHORT_SPAN
    readings = _drop_superseded_readings(
        readings, key, time_col, ticks.first, store=is_long_span
    )
    tasks, sizes = 1, None
    if is_long_span:
        sizes = materialise(
            readings.filter(F.col(time_col) <= F.lit(ticks.last)).groupBy(key).count()
        )
        tasks = estimate_num_partitions(sizes, weight="count")
    if tasks > 1:
        entities = entities.repartition(tasks, key)
    # The window leaves the intervals partitioned and sorted by key, as a sort-merge join requires.
    joined = entities.join(
        _compute_validity_intervals(readings, key, time_col, ticks, tasks, sizes).hint(
            "merge"
        ),
        key,
        "left",
    )
    # Extend each key's earliest interval back to the first tick. Entities without an interval get all ticks.
    start_hour = F.when(~F.col("_is_earliest"), F.col("_from")).otherwise(first_hour)
    exploded = joined.withColumn(
        "_hour", F.explode(F.sequence(start_hour, F.coalesce("_through", last_hour)))
    )
    has_reading = F.col("_hour") >= F.col("_from")
    value_cols = [
        F.when(has_reading, F.col(name)).alias(name)
        for name in readings.columns
        if name != key
    ]
    return exploded.select(
        *entities.columns,
        clock.epoch_hour_to_timestamp(F.col("_hour")).alias(TICK_COLUMN),
        *value_cols
    )
