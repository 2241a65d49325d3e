"""Streaming jobs that ingest snapshot files as they land and detect those not processed in time."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docklake.functions import clock
from docklake.functions.file_names import base_name
from docklake.jobs.ingest import hourly_ingest
from docklake.operators.skew import balanced_join
from docklake.plans.registry import PROCESSED, filter_snapshot_objects
from docklake.sources.landing import LandingFolder
from docklake.sources.storage import file_stream
from docklake.sources.table import TableSpec
from docklake.sources.warehouse import Warehouse
from docklake.streaming import runner

UPLOADS = TableSpec(
    "uploads",
    "object_uri string, file_name string, uploaded_at timestamp",
    key=("object_uri",),
    day_of="uploaded_at",
)
CONFIRMATIONS = TableSpec(
    "confirmations",
    "file_name string, confirmed_at timestamp",
    key=("file_name", "confirmed_at"),
    day_of="confirmed_at",
)
OVERDUE_FILES = TableSpec(
    "overdue_files",
    f"{UPLOADS.schema}, deadline timestamp",
    key=("object_uri",),
    day_of="uploaded_at",
)

PROCESSING_TIMEOUT = 15 * clock.ONE_MINUTE
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Spark's file sources skip these files, so each micro-batch lists them explicitly.
_IGNORED_BY_SPARK_FILTER = "size_bytes = 0 OR left(file_name, 1) IN ('_', '.') OR endswith(file_name, '._COPYING_')"


def ingest_files(
    warehouse: Warehouse,
    landing: LandingFolder,
    every: str | None = None,
    now: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> StreamingQuery:
    """Watch the landing folder and ingest each file once, using the same logic as the hourly ingest.

    The stream carries only file names and sizes. Bad files are marked FAILED in the registry, with their error.
    """
    spark = warehouse.spark
    source_df = (
        file_stream(spark, _BINARY_FILE_SCHEMA).format("binaryFile").load(landing.path)
    )
    files = source_df.select(
        base_name("path").alias("file_name"), F.col("length").alias("size_bytes")
    )

    # The heartbeat adds no files, but forces a micro-batch on every trigger, even if only hidden files have landed.
    heartbeat = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("numPartitions", 1)
        .load()
    )
    files = files.union(heartbeat.selectExpr("'' AS file_name", "0L AS size_bytes"))

    def process_batch(batch_df: DataFrame) -> None:
        # Spark partitions the batch by file size, but processing only the names needs few tasks.
        new_files = batch_df.filter(f"NOT ({_IGNORED_BY_SPARK_FILTER})").coalesce(
            spark.sparkContext.defaultParallelism
        )
        ignored_files = landing.list_files().filter(_IGNORED_BY_SPARK_FILTER)
        hourly_ingest(warehouse, landing, now(), new_files.union(ignored_files))

    return runner.start(files, warehouse, "ingest_files", process_batch, every)


def find_unconfirmed_uploads(
    uploads: DataFrame, confirmations: DataFrame, limit: timedelta = PROCESSING_TIMEOUT
) -> DataFrame:
    """Return uploads whose file name has no confirmation from the upload time through ``limit`` later.

    Time is bucketed into periods of length ``limit``, so each deadline falls in the period after its upload.
    However many confirmations a file name has, only two matter: the last in the upload's period and the first
    in the next.
    """
    confirmation_bounds = (
        confirmations.select(
            "file_name",
            clock.periods_since_epoch("confirmed_at", limit).alias("n"),
            "confirmed_at",
        )
        .selectExpr(
            "file_name",
            "stack(2, n, confirmed_at, NULL, n - 1, NULL, confirmed_at) AS (period, now, next)",
        )
        .groupBy("file_name", "period")
        .agg(F.max("now").alias("last_in_period"), F.min("next").alias("first_in_next"))
    )
    timeout_cols = {
        "period": clock.periods_since_epoch("uploaded_at", limit),
        "deadline": F.col("uploaded_at") + F.lit(limit),
    }
    return (
        balanced_join(
            uploads.withColumns(timeout_cols),
            confirmation_bounds,
            ["file_name", "period"],
            F.xxhash64("object_uri"),
            "left",
        )
        .filter(
            "(last_in_period >= uploaded_at OR first_in_next <= deadline) IS NOT TRUE"
        )
        .select(*uploads.columns, "deadline")
    )


def overdue_files(
    warehouse: Warehouse,
    listing: DataFrame,
    registry_log: DataFrame,
    every: str | None = None,
    limit: timedelta = PROCESSING_TIMEOUT,
) -> StreamingQuery:
    """Maintain the table of uploads not PROCESSED within ``limit``, from the listing and registry log streams.

    An upload stays in the table from its arrival until an on-time confirmation is received, however late that
    event arrives. Alert only on rows whose ``deadline`` has passed.
    """
    if limit > clock.ONE_DAY:
        raise ValueError("the limit can be a day at most")
    processed_df = registry_log.filter(F.col("process_status") == PROCESSED)
    events = filter_snapshot_objects(listing.drop("size_bytes")).unionByName(
        processed_df.selectExpr("file_name", "last_updated AS confirmed_at"),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame) -> None:
        with (
            runner.append_new_rows(
                warehouse, UPLOADS, batch_df.filter("uploaded_at IS NOT NULL")
            ) as upload_days,
            runner.append_new_rows(
                warehouse, CONFIRMATIONS, batch_df.filter("confirmed_at IS NOT NULL")
            ) as confirmation_days,
        ):
            # The timeout window can span midnight.
            if days := {
                *upload_days,
                *confirmation_days,
                *(day - clock.ONE_DAY for day in confirmation_days),
            }:
                confirmations = warehouse[CONFIRMATIONS].read(
                    {*days, *(day + clock.ONE_DAY for day in days)}
                )
                overdue_df = find_unconfirmed_uploads(
                    warehouse[UPLOADS].read(days), confirmations, limit
                )
                warehouse[OVERDUE_FILES].replace_days(overdue_df, days)

    return runner.start(events, warehouse, "overdue_files", process_batch, every)
