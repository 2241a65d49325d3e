"""Station usage metrics computed from observed readings, without forward filling."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklake.functions import clock
from docklake.network import NO, PARIS, YES, Network
from docklake.operators.skew import (
    BUCKET_COLUMN,
    greatest_per_key,
    lookup_join,
    reduce_by_key_bucketed,
    screened,
    estimate_num_partitions,
)
from docklake.operators.timeline import Timeline
from docklake.sources.storage import materialise

MAX_READING_GAP = 2 * clock.ONE_HOUR
# A longer interval cannot be attributed to a single hour.
MAX_NET_FLOW_GAP = 90 * clock.ONE_MINUTE
ROLLING_DAYS = 7
_INTERVAL_MIDPOINT_EXPR = "timestamp_micros((unix_micros(previous.update_time) + unix_micros(update_time)) div 2)"


def filter_installed(snapshots: DataFrame) -> DataFrame:
    """Keep the rows where the station is flagged as installed."""
    return snapshots.filter(F.col("is_installed") == YES)


def bike_counts(snapshots: DataFrame) -> DataFrame:
    """Select the station code, ingest time and ``bikes``, dropping rows with a null code or count."""
    return snapshots.filter(
        "stationcode IS NOT NULL AND numbikesavailable IS NOT NULL"
    ).selectExpr(
        "stationcode AS station_code",
        "ingest_time AS update_time",
        "numbikesavailable AS bikes",
    )


def bike_readings(snapshots: DataFrame) -> DataFrame:
    """Deduplicate to one row per station and ingest time, keeping the maximum ``bikes``."""
    return reduce_by_key_bucketed(
        bike_counts(snapshots), ["station_code"], {"bikes": F.max}
    ).drop(BUCKET_COLUMN)


def _build_timeline(snapshots: DataFrame) -> Timeline:
    return Timeline("station_code", "update_time").sized_for(snapshots, "stationcode")


def _sessionise_readings(
    snapshots: DataFrame, readings: DataFrame, state_column: str
) -> DataFrame:
    """Group each station's consecutive readings into runs by ``state_column``, dropping null (normal) states."""
    runs = _build_timeline(snapshots).runs(readings, [state_column])
    return runs.filter(F.isnotnull(state_column)).withColumnRenamed(
        "row_count", "readings"
    )


def empty_full_spells(snapshots: DataFrame) -> DataFrame:
    """Find periods when an installed station was empty (no bikes) or full (no free docks). Empty takes precedence."""
    counts = filter_installed(snapshots).selectExpr(
        "ingest_time AS update_time",
        "stationcode AS station_code",
        "numbikesavailable AS bikes",
        "numdocksavailable AS docks",
    )
    readings = greatest_per_key(
        counts.dropna(), ["update_time", "station_code"]
    ).withColumn(
        "spell_kind",
        F.expr("CASE WHEN bikes <= 0 THEN 'empty' WHEN docks <= 0 THEN 'full' END"),
    )
    return _sessionise_readings(snapshots, readings, "spell_kind")


def outages(snapshots: DataFrame) -> DataFrame:
    """Find periods when an installed station had rentals, returns or both disabled, regardless of its counts.

    Rows with a flag other than ``YES`` or ``NO`` are skipped. If rows from one load conflict, ``NO`` takes precedence.
    """
    renting = F.col("is_renting")
    returning = F.col("is_returning")
    outage_kind_expr = """
        CASE WHEN no_renting AND no_returning THEN 'closed'
             WHEN no_renting THEN 'no_renting'
             WHEN no_returning THEN 'no_returning'
        END"""
    readings = (
        filter_installed(snapshots)
        .filter(
            F.isnotnull("stationcode") & renting.isin(YES, NO) & returning.isin(YES, NO)
        )
        .groupBy(
            F.col("stationcode").alias("station_code"),
            F.col("ingest_time").alias("update_time"),
        )
        .agg(
            F.bool_or(renting == NO).alias("no_renting"),
            F.bool_or(returning == NO).alias("no_returning"),
        )
        .withColumn("outage_kind", F.expr(outage_kind_expr))
    )
    return _sessionise_readings(snapshots, readings, "outage_kind")


def _compute_reading_deltas(snapshots: DataFrame, max_gap: timedelta) -> DataFrame:
    """Compute the ``change`` in bike count between each reading and the ``previous`` one.

    Intervals longer than ``max_gap`` are dropped because the activity within them cannot be reliably inferred.
    """
    readings = bike_readings(
        filter_installed(snapshots).filter("numbikesavailable >= 0")
    )
    return (
        _build_timeline(snapshots)
        .with_previous(readings, ["update_time", "bikes"])
        .filter(
            clock.seconds_between("previous.update_time", "update_time")
            <= max_gap.total_seconds()
        )
        .withColumn("change", F.expr("bikes - previous.bikes"))
    )


def hourly_net_flows(
    snapshots: DataFrame,
    located_stations: DataFrame,
    network: Network = PARIS,
    max_gap: timedelta = MAX_NET_FLOW_GAP,
) -> DataFrame:
    """Compute the mean net bike inflow to ``located_stations`` per district and local hour, for weekdays and weekends.

    Each interval between observed readings is assigned to the hour of its midpoint, so 06:55 to 07:55 has
    ``local_hour`` 7. Neither a stalled feed nor a station's first appearance contributes any flow. ``hours`` is
    the sample size of the mean: the number of hours with at least one interval.
    """
    midpoint = F.expr(_INTERVAL_MIDPOINT_EXPR)
    local_time = F.from_utc_timestamp(midpoint, network.time_zone)
    time_columns = {
        "hour_number": clock.periods_since_epoch(local_time, clock.ONE_HOUR),
        # Disambiguates the repeated local hour when daylight saving time ends.
        "utc_offset": clock.seconds_between(midpoint, local_time),
        "is_weekend": clock.is_weekend(midpoint, network.time_zone),
        "local_hour": clock.local_hour(midpoint, network.time_zone),
    }
    by_station_hour = (
        _compute_reading_deltas(snapshots, max_gap)
        .withColumns(time_columns)
        .groupBy("station_code", *time_columns)
    )
    return (
        by_station_hour.agg(F.sum("change").alias("change"))
        .join(
            located_stations.select("station_code", "arrondissement_id"), "station_code"
        )
        .groupBy("arrondissement_id", *time_columns)
        .agg(F.sum("change").alias("net_change"))
        .groupBy("arrondissement_id", "is_weekend", "local_hour")
        .agg(F.count("*").alias("hours"), F.avg("net_change").alias("mean_net_change"))
    )


def bike_flows(snapshots: DataFrame, max_gap: timedelta = MAX_READING_GAP) -> DataFrame:
    """Estimate each station's daily arrivals and departures from consecutive readings at most ``max_gap`` apart."""
    return (
        _compute_reading_deltas(snapshots, max_gap)
        .groupBy("station_code", clock.utc_date("update_time").alias("flow_date"))
        .agg(
            F.expr("count(*) AS step_count"),
            F.expr("sum(greatest(change, 0)) AS arrivals"),
            F.expr("sum(greatest(-change, 0)) AS departures"),
            F.expr("sum(change) AS net_change"),
            F.expr("max(abs(change)) AS largest_change"),
        )
    )


def unserved_demand(
    snapshots: DataFrame,
    network: Network = PARIS,
    max_gap: timedelta = MAX_NET_FLOW_GAP,
) -> DataFrame:
    """Estimate each station's ``lost_rentals`` as its empty hours times its departure rate for that local hour.

    An interval that is empty at one end counts as half empty. Weekdays and weekends have separate rates. Each rate is
    smoothed with one extra hour at the station's mean rate, so it is defined even for hours that are always empty.
    The result is null for a station that never had a bike. Rentals offset by returns within an interval are not
    observed, so this is an underestimate.
    """
    midpoint = F.expr(_INTERVAL_MIDPOINT_EXPR)
    hours_expr = (
        "(unix_micros(update_time) - unix_micros(previous.update_time)) / 3.6e9"
    )
    empty_fraction_expr = "(int(previous.bikes = 0) + int(bikes = 0)) / 2"
    time_columns = (
        time_func(midpoint, network.time_zone)
        for time_func in (clock.is_weekend, clock.local_hour)
    )
    station_window = Window.partitionBy("station_code")
    return (
        _compute_reading_deltas(snapshots, max_gap)
        .groupBy("station_code", *time_columns)
        .agg(
            F.expr(f"sum({hours_expr} * {empty_fraction_expr}) AS empty"),
            F.expr(f"sum({hours_expr} * (1 - {empty_fraction_expr})) AS stocked"),
            F.expr("sum(greatest(-change, 0)) AS lent"),
        )
        .withColumn(
            "mean_rate",
            F.try_divide(
                F.sum("lent").over(station_window),
                F.sum("stocked").over(station_window),
            ),
        )
        .groupBy("station_code")
        .agg(
            F.expr("sum(empty + stocked) AS observed_hours"),
            F.expr("sum(empty) AS empty_hours"),
            F.expr("sum(lent) AS departures"),
            F.expr("sum(empty * (lent + mean_rate) / (stocked + 1)) AS lost_rentals"),
        )
        .withColumn(
            "unserved_share",
            F.expr("try_divide(lost_rentals, lost_rentals + departures)"),
        )
    )


def _build_histogram(
    snapshots: DataFrame, time_columns: Mapping[str, Column]
) -> DataFrame:
    """Count the frequency (``times``) of each ``bikes`` value, grouped and partitioned by station and ``time_columns``.

    Skewed stations are aggregated within each bucket, so one ``bikes`` value can have a row per bucket.
    """
    counts = bike_counts(snapshots)
    group_keys = ["station_code", *time_columns]
    num_partitions = estimate_num_partitions(counts)
    readings = reduce_by_key_bucketed(
        counts, ["station_code"], {"bikes": F.max}, num_partitions
    ).withColumns(time_columns)
    histogram = readings.groupBy(*group_keys, BUCKET_COLUMN, "bikes").agg(
        F.count("*").alias("times")
    )
    return histogram.drop(BUCKET_COLUMN).repartition(num_partitions, *group_keys)


def _weighted_median(value_column: str, group_keys: Sequence[str]) -> Column:
    """Return the exact frequency-weighted median of a column for each group of :func:`_build_histogram` output."""
    return F.percentile(value_column, 0.5, F.col("times")).over(
        Window.partitionBy(*group_keys)
    )


def hourly_profile(snapshots: DataFrame, network: Network = PARIS) -> DataFrame:
    """Compute each station's bike count statistics by local hour, for weekdays and weekends."""
    time_columns = {
        "is_weekend": clock.is_weekend("update_time", network.time_zone),
        "local_hour": clock.local_hour("update_time", network.time_zone),
    }
    group_keys = ["station_code", *time_columns]
    return (
        _build_histogram(filter_installed(snapshots), time_columns)
        .withColumn("median", _weighted_median("bikes", group_keys))
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(times) AS readings"),
            F.expr("sum(times * double(bikes)) / sum(times) AS mean_bikes"),
            F.expr("max(median) AS median_bikes"),
            F.expr("sum(if(bikes <= 0, times, 0)) / sum(times) AS empty_share"),
        )
    )


def detect_anomalies(
    snapshots: DataFrame,
    network: Network = PARIS,
    min_readings: int = 7,
    min_deviation: int = 10,
    mad_multiplier: int = 5,
) -> DataFrame:
    """Return readings that are outliers relative to the station's median for that local hour.

    An outlier deviates by more than ``min_deviation`` bikes and more than ``mad_multiplier`` times the median
    absolute deviation (MAD). Unlike the standard deviation, the MAD is not inflated by the outliers themselves.
    """
    group_keys = ["station_code", "local_hour"]
    baseline_columns = ["usual_bikes", "usual_deviation"]
    local_hour = clock.local_hour("update_time", network.time_zone)
    abs_deviation = F.abs(F.col("bikes") - F.col("usual_bikes"))
    is_anomaly = (abs_deviation > min_deviation) & (
        abs_deviation > mad_multiplier * F.col("usual_deviation")
    )
    installed_snapshots = filter_installed(snapshots)
    groups_with_anomalies = materialise(
        _build_histogram(installed_snapshots, {"local_hour": local_hour})
        .withColumn("readings", F.sum("times").over(Window.partitionBy(*group_keys)))
        .withColumn("usual_bikes", _weighted_median("bikes", group_keys))
        .filter(F.col("readings") >= min_readings)
        .withColumn("distance", abs_deviation)
        .withColumn("usual_deviation", _weighted_median("distance", group_keys))
        .filter(is_anomaly)
        .select(*group_keys, *baseline_columns)
        .distinct()
    )
    # The histogram has no timestamps, so recompute the readings for the few groups with anomalies.
    counts = bike_counts(installed_snapshots).withColumn("local_hour", local_hour)
    candidates = (
        screened(counts, groups_with_anomalies, group_keys, "may_be_far")
        .filter("may_be_far")
        .drop("may_be_far")
    )
    readings = reduce_by_key_bucketed(
        materialise(candidates), ["station_code"], {"bikes": F.max}
    )
    return (
        lookup_join(readings, groups_with_anomalies, group_keys)
        .filter(is_anomaly)
        .select(
            "station_code",
            "update_time",
            F.col("bikes").alias("numbikesavailable"),
            *baseline_columns,
        )
    )


def rolling_volatility(
    snapshots: DataFrame, codes: DataFrame, window_days: int = ROLLING_DAYS
) -> DataFrame:
    """Compute each station's bike count volatility over the ``window_days`` calendar days ending on each date.

    Readings are pre-aggregated by day, and the window slides over those aggregates. The total variance combines
    within-day and between-day variance, which avoids the precision loss of a naive sum of squares.
    """
    daily_stats = (
        bike_readings(snapshots)
        .groupBy("station_code", clock.utc_date("update_time").alias("end_date"))
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("sum(double(bikes)) AS total"),
            F.expr("min(bikes) AS min_bikes"),
            F.expr("max(bikes) AS max_bikes"),
            F.expr(
                "struct(count(*) AS readings, avg(bikes) AS mean, var_pop(bikes) AS variance) AS spreads"
            ),
        )
    )
    rolling_window = (
        Window.partitionBy("station_code")
        .orderBy(F.unix_date("end_date"))
        .rangeBetween(1 - window_days, 0)
    )
    aggregations = {
        "readings": F.sum,
        "total": F.sum,
        "min_bikes": F.min,
        "max_bikes": F.max,
        "spreads": F.collect_list,
    }
    daily_term_expr = (
        "day.readings * (day.variance + pow(day.mean - total / readings, 2))"
    )
    squared_deviations_expr = (
        f"aggregate(spreads, 0D, (so_far, day) -> so_far + {daily_term_expr})"
    )
    return (
        daily_stats.join(codes, "station_code", "left_semi")
        .withColumns(
            {
                name: agg_func(name).over(rolling_window)
                for name, agg_func in aggregations.items()
            }
        )
        .selectExpr(
            "station_code",
            "end_date",
            "readings",
            "total / readings AS mean_bikes",
            f"sqrt(try_divide({squared_deviations_expr}, readings - 1)) AS stddev_bikes",
            "min_bikes",
            "max_bikes",
        )
    )


def fleet_mix(snapshots: DataFrame) -> DataFrame:
    """Compute the e-bike share of available bikes per commune and UTC day. Commune names are trimmed and lowercased."""
    is_valid_expr = "stationcode IS NOT NULL AND nom_arrondissement_communes IS NOT NULL AND mechanical >= 0 AND ebike >= 0"
    valid_readings = snapshots.filter(is_valid_expr).selectExpr(
        "ingest_time",
        "stationcode",
        "lower(trim(nom_arrondissement_communes)) AS commune",
        "ebike",
        "mechanical",
    )
    return (
        greatest_per_key(valid_readings, ["ingest_time", "stationcode", "commune"])
        .groupBy("commune", clock.utc_date("ingest_time").alias("ingest_date"))
        .agg(
            F.count_distinct("stationcode").alias("station_count"),
            F.count("*").alias("readings"),
            F.avg("mechanical").alias("mean_mechanical"),
            F.avg("ebike").alias("mean_ebike"),
            F.expr(
                "try_divide(sum(double(ebike)), sum(double(ebike) + mechanical)) AS ebike_share"
            ),
        )
    )
