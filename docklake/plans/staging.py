"""Staging models for accepted stations, their attributes and their status readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.functions import geometry
from docklake.network import PARIS, YES, Network
from docklake.operators.skew import (
    greatest_per_key_bucketed,
    is_broadcastable,
    lookup_join,
    screened,
)
from docklake.sources.storage import materialise

# Maps each station text attribute to its source column. The "postal code" is actually the
# commune's INSEE code.
LABEL_COLUMNS = {"station_name": "name", "postal_code": "code_insee_commune"}
STATUS_COLUMNS = [
    "station_code",
    "update_time",
    "numbikesavailable",
    "numdocksavailable",
]


def _installed_in_city(network: Network) -> Column:
    return (F.col("is_installed") == YES) & (
        F.col("nom_arrondissement_communes") == network.city
    )


def _is_accepted(network: Network) -> Column:
    return F.col("first_report_time") > F.lit(network.reports_after)


def accepted_station_codes(snapshots: DataFrame, network: Network = PARIS) -> DataFrame:
    """Return the codes that pass the network's acceptance rule. Null codes are grouped as one station."""
    return (
        snapshots.filter(_installed_in_city(network))
        .groupBy(F.col("stationcode").alias("station_code"))
        .agg(F.min("duedate").alias("first_report_time"))
        .filter(_is_accepted(network))
        .select("station_code")
    )


def station_codes(snapshots: DataFrame, network: Network = PARIS) -> DataFrame:
    """Return the non-null codes of the accepted stations."""
    return accepted_station_codes(snapshots.filter("stationcode IS NOT NULL"), network)


def filter_by_station_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Keep the rows whose ``station_code`` is in ``codes``."""
    return lookup_join(df, codes.select("station_code"), ["station_code"], "left_semi")


def summarise_stations(
    snapshots: DataFrame,
    network: Network = PARIS,
    labels: Sequence[str] = tuple(LABEL_COLUMNS),
) -> DataFrame:
    """Aggregate snapshots in a single scan to one row per station, with its attributes and acceptance rule inputs.

    The position and each of ``labels`` hold the latest non-null value and its ``seen_at`` timestamp.
    Every aggregate is a minimum or a maximum, so summaries can be merged with
    :func:`merge_summaries` even if their input rows overlap.
    """
    # Station attributes rarely change. Pre-aggregating by them uses a hash aggregate and leaves a few rows
    # per station, whereas a max over structs on the raw rows would have to sort them all.
    station_versions = (
        snapshots.filter("stationcode IS NOT NULL")
        .groupBy(
            "stationcode",
            "coordonnees_geo.lon",
            "coordonnees_geo.lat",
            *(LABEL_COLUMNS[name] for name in labels),
        )
        .agg(
            F.min(F.when(_installed_in_city(network), F.col("duedate"))).alias(
                "first_report_time"
            ),
            F.min("ingest_time").alias("first_ingest_time"),
            F.max("ingest_time").alias("seen_at"),
        )
    )
    version_summaries = station_versions.selectExpr(
        "stationcode AS station_code",
        "first_report_time",
        "first_ingest_time",
        "seen_at AS last_ingest_time",
        "if(lon IS NULL OR lat IS NULL, NULL, struct(seen_at, lon, lat)) AS position",
        *(
            f"if({LABEL_COLUMNS[name]} IS NULL, NULL, struct(seen_at, {LABEL_COLUMNS[name]} AS text)) AS {name}"
            for name in labels
        ),
    )
    return merge_summaries(version_summaries)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per station."""
    min_columns = ["first_report_time", "first_ingest_time"]
    max_columns = [
        name for name in summaries.columns if name not in ("station_code", *min_columns)
    ]
    return summaries.groupBy("station_code").agg(
        *(F.min(name).alias(name) for name in min_columns),
        *(F.max(name).alias(name) for name in max_columns),
    )


def accepted(summary: DataFrame, network: Network = PARIS) -> DataFrame:
    """Filter the summary to accepted stations."""
    return summary.filter(_is_accepted(network))


def describe_stations(summary: DataFrame) -> DataFrame:
    """Extract each station's current labels, ``lon``, ``lat`` and map ``location`` from its summary."""
    label_exprs = [
        f"{name}.text AS {name}" for name in LABEL_COLUMNS if name in summary.columns
    ]
    return with_location(
        summary.selectExpr("station_code", *label_exprs, "position.lon", "position.lat")
    )


def station_info(
    snapshots: DataFrame,
    network: Network = PARIS,
    labels: Sequence[str] = tuple(LABEL_COLUMNS),
) -> DataFrame:
    """Return one row of static attributes per accepted station. Only the requested label columns are read."""
    return describe_stations(
        accepted(summarise_stations(snapshots, network, labels), network)
    )


def station_info_snapshots(snapshots: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the static attributes from every snapshot row of the stations in ``codes``."""
    attributes = snapshots.selectExpr(
        "stationcode AS station_code",
        *(f"{source} AS {name}" for name, source in LABEL_COLUMNS.items()),
        "coordonnees_geo.lon",
        "coordonnees_geo.lat",
        "ingest_time",
    )
    enriched = with_location(filter_by_station_codes(attributes, codes))
    return enriched.select(
        "station_code", *LABEL_COLUMNS, "lon", "lat", "location", "ingest_time"
    )


def with_location(df: DataFrame) -> DataFrame:
    """Add ``location``, the coordinates formatted as a string for dashboard maps."""
    return df.withColumn("location", geometry.format_lat_lon("lon", "lat"))


def status_readings(snapshots: DataFrame) -> DataFrame:
    """Select the counts from rows with a station code. Column order sets the precedence for deduplication."""
    return snapshots.filter("stationcode IS NOT NULL").selectExpr(
        "stationcode AS station_code",
        "ingest_time AS update_time",
        "file_name",
        "numbikesavailable",
        "numdocksavailable",
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep one reading per station and update time, preferring the last file name, then most bikes, then most docks."""
    return greatest_per_key_bucketed(readings, "station_code", "update_time").select(
        *STATUS_COLUMNS
    )


def station_status(snapshots: DataFrame, codes: DataFrame) -> DataFrame:
    """Return bike and dock counts for the stations in ``codes``, one row per station and ingest time."""
    readings = status_readings(snapshots)
    codes = materialise(codes.select("station_code"))
    if is_broadcastable(codes):
        return deduplicate_readings(
            readings.join(F.broadcast(codes), "station_code", "left_semi")
        )
    # Defer the exact join until the rows are narrow and sorted by station, which makes them cheap to shuffle.
    candidates = (
        screened(readings, codes, ["station_code"], "may_count")
        .filter("may_count")
        .drop("may_count")
    )
    return filter_by_station_codes(materialise(deduplicate_readings(candidates)), codes)


def district_info(districts: DataFrame) -> DataFrame:
    """Rename the district columns for readability and convert the area to square kilometres."""
    return districts.selectExpr(
        "c_ar AS arrondissement_id",
        "l_aroff AS arrondissement_name",
        "c_arinsee AS postal_code",
        "surface / 1e6 AS surface_km2",
        "geom",
    )
