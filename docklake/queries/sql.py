"""Common table expressions (CTEs) used to build each query's DuckDB reference SQL.

The reference SQL is kept as simple as possible and shares no logic with the Spark code. Only tests run it.
"""

from collections.abc import Sequence
from datetime import datetime

from docklake.operators.asof import Ticks


def sql_time(moment: datetime) -> str:
    return f"TIMESTAMPTZ '{moment.isoformat()}'"


def sql_runs(run_times: Sequence[datetime]) -> str:
    """Build the CTEs ``runs`` (run times and ingest cutoffs) and ``first_accepted`` (the run that added each code)."""
    cutoffs = [*map(sql_time, run_times[:-1]), "TIMESTAMPTZ 'infinity'"]
    values = ", ".join(
        f"({i + 1}, {sql_time(run_time)}, {cutoffs[i]})"
        for i, run_time in enumerate(run_times)
    )
    return f"""
    runs(run, run_time, seen_until) AS (VALUES {values}),
    verdicts AS (
        SELECT run, stationcode AS station_code FROM runs JOIN station_snapshots ON ingest_time <= seen_until
        WHERE stationcode IS NOT NULL AND {SQL_IN_CITY} GROUP BY ALL HAVING {SQL_ACCEPTANCE_RULE}),
    first_accepted AS (SELECT station_code, min(run) AS added_in_run FROM verdicts GROUP BY ALL)"""


def sql_spatial_join(points_table: str) -> str:
    """Build the ``containing`` CTE, which joins each distinct point to every district that strictly contains it."""
    return f"""
    edges AS (
        SELECT c_ar, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
        FROM (SELECT c_ar, ring, unnest(range(1, len(ring))) AS i
              FROM (SELECT c_ar, unnest(geom) AS ring FROM districts))),
    containing AS (
        SELECT lon, lat, c_ar
        FROM (SELECT DISTINCT lon, lat FROM {points_table}) JOIN edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
        GROUP BY ALL
        HAVING count(*) FILTER ((y1 > lat) != (y2 > lat) AND lon < x1 + (lat - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1
           AND NOT bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
                           AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))),
    lowest_containing AS (SELECT lon, lat, min(c_ar) AS arrondissement_id FROM containing GROUP BY ALL)"""


def sql_ticks(ticks: Ticks) -> str:
    """Build the ``ticks`` CTE, with one row per hour."""
    series = f"generate_series({sql_time(ticks.first)}, {sql_time(ticks.last)}, INTERVAL 1 HOUR)"
    return f"ticks AS (SELECT unnest({series}) AS normalized_time)"


def sql_grid(stations_table: str, ticks: Ticks) -> str:
    """Build the ``grid`` CTE, with each station's latest counts as of each tick."""
    return f"""{SQL_LOADS}, {sql_ticks(ticks)},
    grid AS (
        SELECT slots.*, numbikesavailable, numdocksavailable, update_time AS last_record_time
        FROM (SELECT * FROM {stations_table}, ticks) slots
        ASOF LEFT JOIN loads ON slots.station_code = loads.station_code AND normalized_time >= update_time)"""


def sql_differences(left: str, right: str) -> str:
    """Build a query suffix selecting the rows that differ between two hourly status tables, with values from both."""
    aliases = {
        "numbikesavailable": "bikes",
        "numdocksavailable": "docks",
        "last_record_time": "record_time",
        "arrondissement_id": "arrondissement_id",
    }
    select_list = ", ".join(
        f"{side}.{column} AS {side}_{alias}"
        for column, alias in aliases.items()
        for side in (left, right)
    )
    mismatch_condition = " OR ".join(
        f"{left}.{column} IS DISTINCT FROM {right}.{column}" for column in aliases
    )
    return f"{select_list} FROM {left} FULL JOIN {right} USING (station_code, normalized_time) WHERE {mismatch_condition}"


SQL_IN_CITY = "is_installed = 'OUI' AND nom_arrondissement_communes = 'Paris'"
SQL_ACCEPTANCE_RULE = "min(duedate) > TIMESTAMPTZ '2025-01-01 00:00:00+00'"

SQL_ACCEPTED = f"""
    accepted AS (
        SELECT stationcode AS station_code FROM station_snapshots
        WHERE stationcode IS NOT NULL AND {SQL_IN_CITY} GROUP BY ALL HAVING {SQL_ACCEPTANCE_RULE})"""

SQL_LOADS = """
    loads AS (
        SELECT stationcode AS station_code, ingest_time AS update_time, numbikesavailable, numdocksavailable
        FROM station_snapshots WHERE stationcode IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY stationcode, ingest_time
            ORDER BY file_name DESC, numbikesavailable DESC NULLS LAST, numdocksavailable DESC NULLS LAST))"""

SQL_LAST_POINT = """first(coordonnees_geo ORDER BY ingest_time DESC, coordonnees_geo.lon DESC, coordonnees_geo.lat DESC)
                        FILTER (coordonnees_geo.lon IS NOT NULL AND coordonnees_geo.lat IS NOT NULL)"""

SQL_STATIONS = f"""{SQL_ACCEPTED},
    stations AS (
        SELECT station_code, station_name, postal_code, point.lon, point.lat FROM (
            SELECT station_code,
                   first(name ORDER BY ingest_time DESC, name DESC) FILTER (name IS NOT NULL) AS station_name,
                   first(code_insee_commune ORDER BY ingest_time DESC, code_insee_commune DESC)
                       FILTER (code_insee_commune IS NOT NULL) AS postal_code,
                   {SQL_LAST_POINT} AS point
            FROM accepted JOIN station_snapshots ON stationcode = station_code GROUP BY station_code))"""

SQL_STATIONS_WITH_POSITION = f"""{SQL_STATIONS},
    on_the_map AS (SELECT station_code, lon, lat FROM stations WHERE abs(lon) <= 180 AND abs(lat) <= 90)"""

SQL_LOCATED = f"""{SQL_STATIONS}, {sql_spatial_join("stations")},
    located AS (
        SELECT station_code, station_name, lon, lat, arrondissement_id, l_aroff AS arrondissement_name,
               surface / 1e6 AS surface_km2
        FROM stations JOIN lowest_containing USING (lon, lat) JOIN districts ON c_ar = arrondissement_id)"""

SQL_STATUSES = """
    statuses AS (
        SELECT file_name, process_status, last_updated, error_message,
               min(ingestion_timestamp) OVER (PARTITION BY file_name) AS registered_at
        FROM file_registry
        QUALIFY 1 = row_number() OVER (
            PARTITION BY file_name
            ORDER BY last_updated DESC, process_status != 'PROCESSED', process_status != 'PENDING',
                     error_message DESC))"""

SQL_OBJECTS = "objects AS (SELECT *, string_split(object_uri, '/')[-1] AS file_name FROM bucket_listing)"
