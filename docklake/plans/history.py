"""Change history of station attributes: name, capacity, position and district."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.functions import clock, geometry
from docklake.operators.skew import greatest_per_key, lookup_join
from docklake.operators.spatial import locate_points
from docklake.operators.timeline import Timeline
from docklake.plans.districts import select_boundaries
from docklake.sources.storage import materialise

_LOAD_TIMELINE = Timeline("station_code", "ingest_time")
_PERIOD_TIMELINE = Timeline("station_code", "start_time")


def _filter_change_candidates(df: DataFrame, tracked_cols: list[str]) -> DataFrame:
    """Keep only the rows at which a station's tracked columns may have changed.

    On most days a station's values are constant, so its first row is enough. Days with changes keep every row.
    """
    station_day_keys = ["station_code", "day"]
    dated_df = df.withColumn("day", clock.utc_date("ingest_time"))
    first_seen_df = materialise(
        dated_df.groupBy(*station_day_keys, *tracked_cols).agg(
            F.min("ingest_time").alias("ingest_time")
        )
    )
    changed_days_df = (
        first_seen_df.groupBy(*station_day_keys)
        .count()
        .filter("count > 1")
        .drop("count")
    )
    return first_seen_df.unionByName(
        lookup_join(dated_df, changed_days_df, station_day_keys, "left_semi")
    ).drop("day")


def _build_version_history(
    snapshots_df: DataFrame, attribute_cols: list[str]
) -> DataFrame:
    """Build validity intervals for ``attribute_cols`` and position, skipping rows with nulls or placeholder positions."""
    tracked_cols = [*attribute_cols, "lon", "lat"]
    df = snapshots_df.selectExpr(
        "ingest_time",
        "stationcode AS station_code",
        *attribute_cols,
        "coordonnees_geo.*",
    )
    non_null_df = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in df.columns))
    valid_df = non_null_df.filter(~geometry.is_placeholder("lon", "lat"))
    deduplicated_df = greatest_per_key(
        _filter_change_candidates(valid_df, tracked_cols),
        ["ingest_time", "station_code"],
    )
    return _LOAD_TIMELINE.runs(deduplicated_df, tracked_cols).drop("row_count")


def station_history(snapshots_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name, capacity and position, with version numbers."""
    versions_df = _build_version_history(snapshots_df, ["name", "capacity"])
    return _PERIOD_TIMELINE.with_position(versions_df, "version_number").selectExpr(
        "station_code",
        "int(version_number)",
        "start_time AS valid_from",
        "end_time AS valid_to",
        "name AS station_name",
        "capacity",
        "lon",
        "lat",
    )


def district_moves(snapshots_df: DataFrame, districts_df: DataFrame) -> DataFrame:
    """Return one row per change in a station's district, including changes to or from a null district.

    The district can only change when the position does, so each position interval needs just one spatial lookup.
    """
    positions_df = _build_version_history(snapshots_df, []).select(
        "station_code", "start_time", "lon", "lat"
    )
    located_df = locate_points(positions_df, select_boundaries(districts_df))
    return (
        _PERIOD_TIMELINE.with_previous(located_df, ["arrondissement_id"])
        .filter(
            "previous IS NOT NULL AND NOT arrondissement_id <=> previous.arrondissement_id"
        )
        .selectExpr(
            "station_code",
            "start_time AS moved_at",
            "previous.arrondissement_id AS from_arrondissement_id",
            "arrondissement_id AS to_arrondissement_id",
            "lon",
            "lat",
        )
    )
