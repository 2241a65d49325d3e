"""Freshness and completeness reports on feeds, files and loads, used for alerting."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklake.functions import clock, file_names
from docklake.network import PARIS, Network
from docklake.operators.skew import reduce_by_key_bucketed
from docklake.plans.registry import FAILED, PENDING, PROCESSED, filter_snapshot_objects

STALE_AFTER = 2 * clock.ONE_HOUR
VANISHED_AFTER = 24 * clock.ONE_HOUR
SILENT_AFTER = 6 * clock.ONE_HOUR


def source_freshness(
    snapshots_df: DataFrame, checked_at: datetime, max_age: timedelta = STALE_AFTER
) -> DataFrame:
    """Compute the age of each feed's latest load as of ``checked_at``, flagging it stale if it exceeds ``max_age``."""
    return (
        snapshots_df.groupBy("file_name")
        .agg(F.count("*").alias("rows"), F.max("ingest_time").alias("loaded_at"))
        .groupBy(file_names.extract_feed_name("file_name").alias("feed"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("file_count"),
            F.max("loaded_at").alias("last_ingest_time"),
        )
        .withColumn(
            "age_seconds", clock.seconds_between("last_ingest_time", F.lit(checked_at))
        )
        .withColumn("is_stale", F.col("age_seconds") > max_age.total_seconds())
    )


def loads_per_file(snapshots_df: DataFrame) -> DataFrame:
    """Count the rows and distinct ingest times of each file in the raw table."""
    return snapshots_df.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("ingest_time").alias("load_count"),
    )


def summarise_loaded_files(
    snapshots_df: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """Compute the row count, distinct station count and total bikes for each loaded file."""
    group_cols = ["file_name", *extra_group_cols]
    df = snapshots_df.select(
        *group_cols,
        "stationcode",
        "numbikesavailable",
        F.lit(1).cast("long").alias("row_count"),
    )
    station_totals_df = reduce_by_key_bucketed(
        df, group_cols, {"row_count": F.sum, "numbikesavailable": F.sum}
    )
    return station_totals_df.groupBy(*group_cols).agg(
        F.sum("row_count").alias("row_count"),
        F.count("stationcode").alias("station_count"),
        F.sum("numbikesavailable").alias("total_bikes"),
    )


def load_reconciliation(
    listing_df: DataFrame, file_status_df: DataFrame, snapshots_df: DataFrame
) -> DataFrame:
    """Reconcile the bucket, registry and raw table, reporting the most severe finding for each file."""
    finding_expr = f"""
        CASE WHEN load_count > 1 THEN 'loaded_twice'
             WHEN process_status IS NULL THEN 'unregistered'
             WHEN row_count > 0 AND process_status != '{PROCESSED}' THEN 'unmarked'
             WHEN row_count = 0 AND process_status = '{PROCESSED}' THEN 'no_rows'
             WHEN NOT in_bucket THEN 'not_in_bucket'
             WHEN process_status = '{FAILED}' THEN 'failed'
             WHEN process_status = '{PENDING}' THEN 'waiting'
             ELSE 'ok'
        END AS finding"""
    bucket_files_df = (
        filter_snapshot_objects(listing_df)
        .select("file_name")
        .distinct()
        .withColumn("in_bucket", F.lit(True))
    )
    known_files_df = bucket_files_df.unionByName(
        file_status_df.select("file_name", "process_status"), allowMissingColumns=True
    )
    union_df = known_files_df.unionByName(
        loads_per_file(snapshots_df), allowMissingColumns=True
    )
    # A single aggregation over the union of the three sources replaces two full outer joins.
    merged_df = union_df.groupBy("file_name").agg(
        *(F.max(name).alias(name) for name in union_df.columns[1:])
    )
    return merged_df.fillna(
        {"in_bucket": False, "row_count": 0, "load_count": 0}
    ).selectExpr("*", finding_expr)


def missing_snapshot_hours(snapshots_df: DataFrame) -> DataFrame:
    """Find the gaps in each feed's hourly loads, within the time range of the whole table."""
    loaded_hours_df = snapshots_df.select(
        file_names.extract_feed_name("file_name").alias("feed"),
        clock.periods_since_epoch("ingest_time", clock.ONE_HOUR).alias("hour"),
    ).distinct()
    hour_bounds = (
        clock.periods_since_epoch(agg_func("ingest_time"), clock.ONE_HOUR)
        for agg_func in (F.min, F.max)
    )
    feed_window = Window.partitionBy("feed").orderBy("hour")
    # Each loaded hour emits the preceding gap. A feed's last loaded hour also emits the trailing gap.
    gaps_expr = """stack(2, coalesce(before + 1, span[0]), hour - 1,
                       hour + 1, if(after IS NULL, span[1], hour)) AS (gap_start, gap_end)"""
    return (
        loaded_hours_df.withColumns(
            {
                "before": F.lag("hour").over(feed_window),
                "after": F.lead("hour").over(feed_window),
            }
        )
        .withColumn("span", snapshots_df.agg(F.array(*hour_bounds)).scalar())
        .selectExpr("feed", gaps_expr)
        .filter("gap_start <= gap_end")
        .select(
            "feed",
            clock.epoch_hour_to_timestamp(F.col("gap_start")).alias("first_hour"),
            clock.epoch_hour_to_timestamp(F.col("gap_end")).alias("last_hour"),
            F.expr("gap_end - gap_start + 1 AS missing_hours"),
        )
    )


def ingest_health_daily(file_status_df: DataFrame) -> DataFrame:
    """Compute file counts by status, failure rate and processing latency per registration date."""
    status = F.col("process_status")
    delay = F.when(
        status == PROCESSED,
        clock.seconds_between("ingestion_timestamp", "last_updated"),
    )
    return file_status_df.groupBy(
        clock.utc_date("ingestion_timestamp").alias("registered_date")
    ).agg(
        F.count("*").alias("file_count"),
        *(
            F.count_if(status == name).alias(f"{name.lower()}_files")
            for name in (PROCESSED, FAILED, PENDING)
        ),
        (F.count_if(status == FAILED) / F.count("*")).alias("failure_rate"),
        F.avg(delay).alias("mean_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )


def snapshot_file_times(listing_df: DataFrame, network: Network = PARIS) -> DataFrame:
    """Parse the snapshot time from each object's name and format its upload time as a file name timestamp.

    A timestamp in the repeated hour at the end of DST is marked ``ambiguous`` and resolves to the earlier instant.
    """
    state_expr = """
        CASE WHEN stamp IS NULL THEN 'absent'
             WHEN snapshot_time IS NULL THEN 'invalid'
             WHEN snapshot_time < last_shown THEN 'ambiguous'
             ELSE 'ok'
        END AS stamp_state"""
    earliest_utc, latest_utc = file_names.local_time_to_utc_bounds(
        "wall_time", network.time_zone
    )
    upload_stamp = file_names.format_file_timestamp(
        "uploaded_at", network.time_zone
    ).alias("upload_stamp")
    return (
        listing_df.withColumn("stamp", file_names.extract_file_timestamp("object_uri"))
        .withColumn("wall_time", file_names.wall_time("stamp"))
        .withColumns({"snapshot_time": earliest_utc, "last_shown": latest_utc})
        .select("object_uri", F.expr(state_expr), "snapshot_time", upload_stamp)
    )


def stale_stations(
    snapshots_df: DataFrame,
    vanished_after: timedelta = VANISHED_AFTER,
    silent_after: timedelta = SILENT_AFTER,
) -> DataFrame:
    """Find stations whose forward-filled counts are stale.

    A station is ``vanished`` if it no longer appears in the feed. It is ``silent`` if it still appears but its
    last report time is missing or too old.
    """
    last_seen = F.col("last_ingest_time")
    last_report = F.col("last_report_time")
    finding_expr = F.when(
        last_seen < F.col("newest_load") - F.lit(vanished_after), "vanished"
    ).when(
        last_report.isNull() | (last_report < last_seen - F.lit(silent_after)), "silent"
    )
    return (
        snapshots_df.filter("stationcode IS NOT NULL")
        .groupBy(F.col("stationcode").alias("station_code"))
        .agg(
            F.max("ingest_time").alias("last_ingest_time"),
            F.max("duedate").alias("last_report_time"),
        )
        .withColumn("newest_load", snapshots_df.agg(F.max("ingest_time")).scalar())
        .select("station_code", last_seen, last_report, finding_expr.alias("finding"))
        .filter("finding IS NOT NULL")
    )
