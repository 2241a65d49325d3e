"""Shared helpers for running the streaming jobs.

These streams accept arbitrarily late rows, so a watermark could never evict their state. State is therefore kept
in day-partitioned warehouse tables instead of Spark's state store: a micro-batch reads only the partitions it
touches and rewrites only those it changes. Every update is idempotent, so a batch that Spark replays after a
restart is neither lost nor double-counted.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docklake.operators.skew import greatest_per_key
from docklake.sources.storage import materialise
from docklake.sources.table import TableSpec
from docklake.sources.warehouse import Warehouse

_ALL_DAYS = "*"


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, resuming from the warehouse checkpoint ``name``.

    With a ``trigger_interval`` such as ``"1 minute"``, the query keeps running. Otherwise it stops once all
    available data is processed.
    """

    def on_batch(batch_df: DataFrame, _batch_id: int) -> None:
        process_batch(batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", warehouse.folder(f"_streams/{name}")
    ).start()


@contextmanager
def changing(
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    write: Callable[[DataFrame, list[date]], object],
) -> Iterator[list[date]]:
    """Store new or changed ``rows`` using ``write`` and yield the affected days for downstream updates.

    The days stay in a marker file until the ``with`` block completes. A batch replayed after its write finds no
    new rows and recovers the days from the marker. A batch of only duplicates has no days and changes no files.
    """
    table = warehouse[spec]
    marker_path = warehouse.folder(f"_streams/{spec.name}.changed")
    if not table.is_written():
        # The first micro-batch backfills the history, so there is no need to scan it for its days beforehand.
        warehouse.files.write_text(marker_path, _ALL_DAYS)
        table.append(rows)
    elif days := table.days_of(materialised_df := materialise(rows)):
        warehouse.files.write_text(marker_path, " ".join(map(str, days)))
        write(materialised_df, days)
    marker_text = warehouse.files.read_text(marker_path)
    days = (
        table.days()
        if marker_text == _ALL_DAYS
        else list(map(date.fromisoformat, marker_text.split()))
    )
    yield days
    if days:
        warehouse.files.write_text(marker_path, "")


def append_new_rows(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame
) -> AbstractContextManager[list[date]]:
    """Append the distinct rows not yet in the table, yielding the affected days via :func:`changing`."""
    table = warehouse[spec].recover()
    new_df = rows.select(*table.schema.names).distinct()
    if table.is_written():
        new_df = new_df.join(
            table.read(table.days_of(rows)), list(spec.key), "left_anti"
        )
    return changing(warehouse, spec, new_df, lambda df, _: table.append(df))


def upsert_max_rows(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame, days: Iterable[date]
) -> AbstractContextManager[list[date]]:
    """Upsert ``rows``, keeping the greatest row per key and yielding the affected days via :func:`changing`.

    All rows must fall on ``days``.
    """
    table = warehouse[spec].recover()

    def merge(updates_df: DataFrame, changed_days: list[date]) -> None:
        table.merge(
            updates_df,
            changed_days,
            lambda existing_df, new_df: greatest_per_key(
                existing_df.unionByName(new_df), spec.key
            ),
        )

    return changing(
        warehouse,
        spec,
        filter_new_or_greater_rows(rows, table.read(days), spec.key),
        merge,
    )


def filter_new_or_greater_rows(
    rows: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose key is new or whose non-key columns compare greater than the existing row's.

    Taking the maximum is unaffected by arrival order or duplicates.
    """
    sort_key = F.struct(*(name for name in existing_df.columns if name not in key_cols))
    joined_df = rows.join(
        existing_df.select(*key_cols, sort_key.alias("_stored")), list(key_cols), "left"
    )
    return joined_df.filter(F.isnull("_stored") | (sort_key > F.col("_stored"))).select(
        *existing_df.columns
    )
