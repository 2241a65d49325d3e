"""Order-dependent work per key, without ever sorting all rows of one key in one task.

A window partitioned by key alone is as slow as the busiest key. So a key's timeline is cut into *slices*,
and the work takes two steps:

1. A window over each slice settles all rows but those at the slice's two ends.
2. A second window lets the ends of a key's slices meet, in one *lane*. The settled rows pass through that
   window too, but stay apart in a lane per slice.

A task thus holds one slice of a key, or at most two rows per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docklake.functions import clock
from docklake.operators.skew import MAX_HOT_KEYS, find_hot_keys

HOT_KEY_ROW_THRESHOLD = 100_000


@dataclass(frozen=True)
class Timeline:
    """Operators on rows that are ordered by ``time`` within each ``key``, with one row per key and time.

    Slices are a minute long for the ``busy`` keys and a day for the others, which is about twice as fast.
    Without a list, every key counts as busy. The results don't depend on it.
    """

    key: str
    time: str
    busy: tuple[str, ...] | None = None

    def sized_for(
        self, rows: DataFrame, key: str, busy_rows: int = HOT_KEY_ROW_THRESHOLD
    ) -> Self:
        """Take as busy the values of ``key`` that have more than ``busy_rows`` of these rows, counted right away."""
        found = find_hot_keys(rows, key, busy_rows)
        return replace(self, busy=tuple(found) if len(found) < MAX_HOT_KEYS else None)

    def with_previous(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``previous``, a struct of these columns from the key's row before; null on its first row."""
        in_slice = self._in_order("_slice")
        in_lane = self._in_order("_lane")
        before = F.lag(F.struct(*columns))
        return (
            self._sliced(rows)
            .withColumns(
                {
                    "previous": before.over(in_slice),
                    "_next": F.lead(self.time).over(in_slice),
                }
            )
            .withColumn("_lane", _lane(F.isnull("previous") | F.isnull("_next")))
            .withColumn("previous", F.coalesce("previous", before.over(in_lane)))
            .select(*rows.columns, "previous")
        )

    def with_position(self, rows: DataFrame, name: str) -> DataFrame:
        """Number each key's rows from 1 in time order."""
        in_slice = self._in_order("_slice")
        in_lane = self._in_order("_lane")
        whole_slice = Window.partitionBy(self.key, "_slice")
        # The last row of a slice knows the slice's size, and brings back the total of the earlier slices.
        earlier = F.when(
            F.isnull("_next"),
            F.sum("_rank").over(_cumulative_window(in_lane)) - F.col("_rank"),
        )
        return (
            self._sliced(rows)
            .withColumns(
                {
                    "_rank": F.row_number().over(in_slice),
                    "_next": F.lead(self.time).over(in_slice),
                }
            )
            .withColumn("_lane", _lane(F.isnull("_next")))
            .withColumn("_earlier", earlier)
            .select(
                *rows.columns,
                (F.max("_earlier").over(whole_slice) + F.col("_rank")).alias(name),
            )
        )

    def runs(self, rows: DataFrame, state: Sequence[str]) -> DataFrame:
        """Collapse consecutive rows of a key with equal ``state`` columns into one. Null equals null.

        Returns the key, ``start_time``, the state, ``end_time`` (the start of the next run; null for the last)
        and ``row_count``.
        """
        key, time = self.key, self.time
        in_slice = self._in_order("_slice")
        in_lane = self._in_order("_lane")
        current = F.struct(*state)

        def changes(window: WindowSpec) -> Column:
            return ~current.eqNullSafe(F.lag(current).over(window))

        def run_number(window: WindowSpec) -> Column:
            return F.count_if("_changes").over(_cumulative_window(window))

        def merged(pieces: DataFrame, within: str) -> DataFrame:
            return pieces.groupBy(key, within, "_run", *state).agg(
                F.min(time).alias(time),
                F.max_by("end_time", time).alias("end_time"),
                F.sum("row_count").alias("row_count"),
            )

        numbered = (
            self._sliced(rows.select(key, time, *state))
            .withColumns(
                {"_changes": changes(in_slice), "end_time": F.lead(time).over(in_slice)}
            )
            .withColumns({"_run": run_number(in_slice), "row_count": F.lit(1)})
        )
        # Only the first piece of a slice can continue a run. Any other follows a different piece of its slice.
        opens_slice = F.col("_run") == 1
        next_start = F.coalesce("end_time", F.lead(time).over(in_lane))
        stitched = (
            merged(numbered, "_slice")
            .withColumn("_lane", _lane(opens_slice | F.isnull("end_time")))
            .withColumn("_changes", ~opens_slice | changes(in_lane))
            .withColumns({"_run": run_number(in_lane), "end_time": next_start})
        )
        return merged(stitched, "_lane").select(
            key, F.col(time).alias("start_time"), *state, "end_time", "row_count"
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        minute, day = (
            clock.periods_since_epoch(self.time, length)
            for length in (clock.ONE_MINUTE, clock.ONE_DAY)
        )
        if self.busy is None:
            return rows.withColumn("_slice", minute)
        return rows.withColumn(
            "_slice",
            F.when(F.col(self.key).isin(list(self.busy)), minute).otherwise(day),
        )

    def _in_order(self, within: str) -> WindowSpec:
        return Window.partitionBy(self.key, within).orderBy(self.time)


def _lane(is_end_of_slice: Column) -> Column:
    """Null for the rows that must meet across slices, else the row's own slice."""
    return F.when(~is_end_of_slice, F.col("_slice"))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
