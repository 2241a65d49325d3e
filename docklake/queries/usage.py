"""Queries for station usage, change history and walking-distance proximity."""

from pyspark.sql import DataFrame, SparkSession

from docklake.jobs import side_tables
from docklake.operators.asof import Ticks
from docklake.plans import history, rebalancing, staging, usage, walking
from docklake.queries import inputs, period
from docklake.queries.sql import (
    SQL_ACCEPTED,
    SQL_STATIONS_WITH_POSITION,
    sql_spatial_join,
    sql_grid,
)
from docklake.sources.datasets import SNAPSHOTS

_SQL_HAVERSINE_DISTANCE_M = """2 * 6371000 * asin(least(1, sqrt(
    sin(radians(a.lat - b.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2)))"""


def _sql_readings(condition: str = "is_installed = 'OUI'") -> str:
    return f"""
    readings AS (
        SELECT stationcode AS station_code, ingest_time AS update_time, max(numbikesavailable) AS bikes,
               timezone('UTC', ingest_time)::DATE AS utc_date, timezone('Europe/Paris', ingest_time) AS wall
        FROM station_snapshots WHERE stationcode IS NOT NULL AND numbikesavailable IS NOT NULL AND {condition}
        GROUP BY ALL)"""


def _sql_periods(state_col: str) -> str:
    return f"""
    SELECT station_code, min(ingest_time) AS start_time, {state_col}, last(next_time ORDER BY ingest_time) AS end_time,
           count(*) AS readings
    FROM (SELECT *, lead(ingest_time) OVER station AS next_time,
                 row_number() OVER station
                 - row_number() OVER (PARTITION BY station_code, {state_col} ORDER BY ingest_time) AS run
          FROM readings WINDOW station AS (PARTITION BY station_code ORDER BY ingest_time))
    WHERE {state_col} IS NOT NULL GROUP BY station_code, {state_col}, run"""


def _sql_nearest_with_stock(count_col: str, count_alias: str) -> str:
    return f"""
    WITH {SQL_STATIONS_WITH_POSITION}, {sql_grid("on_the_map", period.PAST_DAY)},
    options AS (
        SELECT a.station_code, normalized_time, b.station_code AS nearest_code, b.{count_col} AS {count_alias},
               {_SQL_HAVERSINE_DISTANCE_M} AS metres, round(metres, 2) AS distance_m
        FROM grid a JOIN grid b USING (normalized_time)
        WHERE a.{count_col} = 0 AND b.{count_col} >= 1 AND metres <= 500
        QUALIFY 1 = row_number() OVER (PARTITION BY a.station_code, normalized_time ORDER BY distance_m, nearest_code))
    SELECT station_code, normalized_time, nearest_code, {count_alias}, distance_m
    FROM grid LEFT JOIN options USING (station_code, normalized_time) WHERE {count_col} = 0"""


def _sql_allocation_level(level: int, resolution: int) -> str:
    cell = ", ".join(
        f"floor({axis} * {resolution} + {level * rebalancing.GRID_SHIFT})"
        for axis in ("lon", "lat")
    )
    return f"""
    queues_{level} AS MATERIALIZED (
        SELECT *, [{cell}] AS cell,
               sum(bikes) OVER (PARTITION BY normalized_time, cell, gives ORDER BY md5(station_code)) AS up_to
        FROM open_{level} WHERE bikes > 0),
    moves_{level} AS MATERIALIZED (
        SELECT a.normalized_time, a.station_code AS from_code, b.station_code AS to_code,
               least(a.up_to, b.up_to) - greatest(a.up_to - a.bikes, b.up_to - b.bikes) AS moved,
               round({_SQL_HAVERSINE_DISTANCE_M}) AS distance_m
        FROM queues_{level} a JOIN queues_{level} b USING (normalized_time, cell)
        WHERE a.gives AND NOT b.gives AND moved > 0),
    open_{level + 1} AS (
        SELECT normalized_time, station_code, lon, lat, gives, bikes - coalesce(settled, 0) AS bikes
        FROM queues_{level} LEFT JOIN (
            SELECT normalized_time, station_code, sum(moved) AS settled
            FROM (SELECT normalized_time, unnest([from_code, to_code]) AS station_code, moved FROM moves_{level})
            GROUP BY ALL) USING (normalized_time, station_code))"""


def empty_full_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a station had no available bikes or no free docks."""
    return usage.empty_full_spells(SNAPSHOTS.read(spark, data_dir))


EMPTY_FULL_SPELLS_SQL = f"""
    WITH readings AS (
        SELECT stationcode AS station_code, ingest_time,
               CASE WHEN numbikesavailable <= 0 THEN 'empty' WHEN numdocksavailable <= 0 THEN 'full' END AS spell_kind
        FROM station_snapshots
        WHERE is_installed = 'OUI' AND stationcode IS NOT NULL
          AND numbikesavailable IS NOT NULL AND numdocksavailable IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY stationcode, ingest_time ORDER BY numbikesavailable DESC, numdocksavailable DESC))
    {_sql_periods("spell_kind")}"""


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which an installed station had rentals, returns or both disabled."""
    return usage.outages(SNAPSHOTS.read(spark, data_dir))


STATION_OUTAGES_SQL = f"""
    WITH readings AS (
        SELECT stationcode AS station_code, ingest_time,
               CASE min(is_renting) || ' ' || min(is_returning)
                    WHEN 'NON NON' THEN 'closed' WHEN 'NON OUI' THEN 'no_renting' WHEN 'OUI NON' THEN 'no_returning'
               END AS outage_kind
        FROM station_snapshots
        WHERE is_installed = 'OUI' AND stationcode IS NOT NULL
          AND is_renting IN ('OUI', 'NON') AND is_returning IN ('OUI', 'NON')
        GROUP BY stationcode, ingest_time)
    {_sql_periods("outage_kind")}"""


def station_bike_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's daily bike arrivals and departures from the deltas between snapshots."""
    return usage.bike_flows(SNAPSHOTS.read(spark, data_dir))


STATION_BIKE_FLOWS_SQL = f"""
    WITH {_sql_readings("is_installed = 'OUI' AND numbikesavailable >= 0")},
    steps AS (
        SELECT station_code, utc_date, bikes - lag(bikes) OVER station AS change FROM readings
        WINDOW station AS (PARTITION BY station_code ORDER BY update_time)
        QUALIFY update_time <= lag(update_time) OVER station + INTERVAL 2 HOUR)
    SELECT station_code, utc_date AS flow_date, count(*) AS step_count,
           coalesce(sum(change) FILTER (change > 0), 0)::BIGINT AS arrivals,
           coalesce(-sum(change) FILTER (change < 0), 0)::BIGINT AS departures,
           arrivals - departures AS net_change, max(abs(change)) AS largest_change
    FROM steps GROUP BY station_code, utc_date"""


def unserved_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rentals each station loses while empty from its average departure rate at those hours."""
    return usage.unserved_demand(SNAPSHOTS.read(spark, data_dir))


UNSERVED_DEMAND_SQL = f"""
    WITH {_sql_readings("is_installed = 'OUI' AND numbikesavailable >= 0")},
    steps AS (
        SELECT station_code, bikes, lag(bikes) OVER station AS earlier,
               epoch_us(update_time) - epoch_us(lag(update_time) OVER station) AS micros,
               timezone('Europe/Paris', update_time - to_microseconds((micros + 1) // 2)) AS middle,
               CASE WHEN bikes + earlier = 0 THEN 1 WHEN least(bikes, earlier) = 0 THEN 0.5 ELSE 0 END AS empty_share
        FROM readings WINDOW station AS (PARTITION BY station_code ORDER BY update_time)),
    slots AS (
        SELECT station_code, sum(micros / 3.6e9 * empty_share) AS empty,
               sum(micros / 3.6e9 * (1 - empty_share)) AS stocked, sum(greatest(earlier - bikes, 0)) AS lent
        FROM steps WHERE micros <= 90 * 60e6 GROUP BY station_code, isodow(middle) >= 6, hour(middle)),
    rates AS (SELECT station_code, sum(lent) / nullif(sum(stocked), 0) AS mean_rate FROM slots GROUP BY ALL)
    SELECT station_code, sum(empty + stocked) AS observed_hours, sum(empty) AS empty_hours,
           sum(lent)::BIGINT AS departures, sum(empty * (lent + mean_rate) / (stocked + 1)) AS lost_rentals,
           lost_rentals / nullif(lost_rentals + departures, 0) AS unserved_share
    FROM slots JOIN rates USING (station_code) GROUP BY station_code"""


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's bike count statistics by local hour, separately for weekdays and weekends."""
    return usage.hourly_profile(SNAPSHOTS.read(spark, data_dir))


STATION_HOURLY_PROFILE_SQL = f"""
    WITH {_sql_readings()}
    SELECT station_code, isodow(wall) >= 6 AS is_weekend, hour(wall)::INT AS local_hour, count(*) AS readings,
           avg(bikes) AS mean_bikes, median(bikes)::DOUBLE AS median_bikes, avg((bikes <= 0)::INT) AS empty_share
    FROM readings GROUP BY ALL"""


def availability_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers against each station's median bike count for that hour, such as sensor faults or bulk moves."""
    return usage.detect_anomalies(SNAPSHOTS.read(spark, data_dir))


AVAILABILITY_ANOMALIES_SQL = f"""
    WITH {_sql_readings()},
    usual AS (
        SELECT station_code, hour(wall) AS local_hour, median(bikes::DOUBLE) AS usual_bikes,
               mad(bikes::DOUBLE) AS usual_deviation
        FROM readings GROUP BY ALL HAVING count(*) >= 7)
    SELECT station_code, update_time, bikes AS numbikesavailable, usual_bikes, usual_deviation
    FROM readings JOIN usual USING (station_code)
    WHERE hour(wall) = local_hour AND abs(bikes - usual_bikes) > greatest(10, 5 * usual_deviation)"""


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each accepted station's rolling seven-day volatility from observed readings, without forward fill."""
    snapshots = SNAPSHOTS.read(spark, data_dir)
    return usage.rolling_volatility(snapshots, staging.station_codes(snapshots))


ROLLING_VOLATILITY_SQL = f"""
    WITH {SQL_ACCEPTED}, {_sql_readings("true")},
    ends AS (SELECT DISTINCT station_code, utc_date AS end_date FROM readings JOIN accepted USING (station_code))
    SELECT station_code, end_date, count(*) AS readings, avg(bikes) AS mean_bikes, stddev_samp(bikes) AS stddev_bikes,
           min(bikes) AS min_bikes, max(bikes) AS max_bikes
    FROM ends JOIN readings USING (station_code) WHERE utc_date BETWEEN end_date - 6 AND end_date GROUP BY ALL"""


def fleet_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of available bikes that are electric, per commune and day."""
    return usage.fleet_mix(SNAPSHOTS.read(spark, data_dir))


FLEET_MIX_SQL = """
    WITH readings AS (
        SELECT lower(trim(nom_arrondissement_communes, ' ')) AS commune, stationcode, ingest_time, mechanical, ebike
        FROM station_snapshots WHERE stationcode IS NOT NULL AND commune IS NOT NULL AND mechanical >= 0 AND ebike >= 0
        QUALIFY 1 = row_number() OVER (
            PARTITION BY commune, stationcode, ingest_time ORDER BY ebike DESC, mechanical DESC))
    SELECT commune, timezone('UTC', ingest_time)::DATE AS ingest_date, count(DISTINCT stationcode) AS station_count,
           count(*) AS readings, avg(mechanical) AS mean_mechanical, avg(ebike) AS mean_ebike,
           sum(ebike) / nullif(sum(ebike) + sum(mechanical), 0) AS ebike_share
    FROM readings GROUP BY ALL"""


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each station's name, capacity and position."""
    return side_tables.update_station_history(
        inputs.create_warehouse(spark, data_dir)
    ).read()


STATION_HISTORY_SQL = """
    WITH kept AS (
        SELECT stationcode AS station_code, ingest_time, name AS station_name, capacity,
               coordonnees_geo.lon AS lon, coordonnees_geo.lat AS lat
        FROM station_snapshots
        WHERE stationcode IS NOT NULL AND name IS NOT NULL AND capacity IS NOT NULL
          AND lon IS NOT NULL AND lat IS NOT NULL AND (lon != 0 OR lat != 0)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY stationcode, ingest_time ORDER BY name DESC, capacity DESC, lon DESC, lat DESC)),
    changes AS (
        SELECT * FROM kept
        QUALIFY (station_name, capacity, lon, lat) IS DISTINCT FROM
                lag((station_name, capacity, lon, lat)) OVER (PARTITION BY station_code ORDER BY ingest_time))
    SELECT station_code, (row_number() OVER station)::INT AS version_number, ingest_time AS valid_from,
           lead(ingest_time) OVER station AS valid_to, station_name, capacity, lon, lat
    FROM changes WINDOW station AS (PARTITION BY station_code ORDER BY ingest_time)"""


def station_district_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each change in a station's district."""
    return history.district_moves(
        SNAPSHOTS.read(spark, data_dir), inputs.staged_districts(spark, data_dir)
    )


STATION_DISTRICT_MOVES_SQL = f"""
    WITH kept AS (
        SELECT stationcode AS station_code, ingest_time, coordonnees_geo.lon AS lon, coordonnees_geo.lat AS lat
        FROM station_snapshots
        WHERE stationcode IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND (lon != 0 OR lat != 0)
        QUALIFY 1 = row_number() OVER (PARTITION BY stationcode, ingest_time ORDER BY lon DESC, lat DESC)),
    {sql_spatial_join("kept")}
    SELECT station_code, ingest_time AS moved_at, lag(arrondissement_id) OVER station AS from_arrondissement_id,
           arrondissement_id AS to_arrondissement_id, lon, lat
    FROM kept LEFT JOIN lowest_containing USING (lon, lat)
    WINDOW station AS (PARTITION BY station_code ORDER BY ingest_time)
    QUALIFY row_number() OVER station > 1 AND from_arrondissement_id IS DISTINCT FROM arrondissement_id"""


def nearest_available_station(
    spark: SparkSession, data_dir: str, ticks: Ticks = period.PAST_DAY
) -> DataFrame:
    """For each hour and empty station, find the nearest station within walking distance that has a bike."""
    return walking.nearest_available(inputs.grid_with_positions(spark, data_dir, ticks))


NEAREST_AVAILABLE_STATION_SQL = _sql_nearest_with_stock(
    "numbikesavailable", "nearest_bikes"
)


def nearest_free_dock(
    spark: SparkSession, data_dir: str, ticks: Ticks = period.PAST_DAY
) -> DataFrame:
    """For each hour and full station, find the nearest station within walking distance that has a free dock."""
    return walking.nearest_free_dock(inputs.grid_with_positions(spark, data_dir, ticks))


NEAREST_FREE_DOCK_SQL = _sql_nearest_with_stock("numdocksavailable", "nearest_docks")


def rebalancing_plan(
    spark: SparkSession, data_dir: str, ticks: Ticks = period.WHOLE_PERIOD
) -> DataFrame:
    """Plan hourly bike transfers from stations with a surplus to stations with a deficit."""
    return rebalancing.moves(
        rebalancing.compute_imbalances(
            inputs.grid_with_positions(spark, data_dir, ticks)
        )
    )


REBALANCING_PLAN_SQL = f"""
    WITH {SQL_STATIONS_WITH_POSITION}, {sql_grid("on_the_map", period.WHOLE_PERIOD)},
    open_0 AS (
        SELECT *, numbikesavailable + numdocksavailable AS size, numbikesavailable - (size + 1) // 2 AS spare,
               spare > 0 AS gives, if(gives, spare, (size + 3) // 4 - numbikesavailable) AS bikes
        FROM grid
        WHERE numbikesavailable >= 0 AND numdocksavailable >= 0 AND (lon != 0 OR lat != 0)
          AND last_record_time >= normalized_time - INTERVAL 2 HOUR),
    {", ".join(_sql_allocation_level(*level) for level in enumerate(rebalancing.CELLS_PER_DEGREE))}
    SELECT normalized_time, from_code, to_code, moved::BIGINT AS bikes, distance_m,
           ceil(moved / {rebalancing.VAN_CAPACITY})::BIGINT AS van_loads
    FROM ({" UNION ALL ".join(f"FROM moves_{level}" for level in range(len(rebalancing.CELLS_PER_DEGREE)))})"""


def station_walk_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of stations linked by short walks, including isolated stations."""
    return walking.walk_groups(
        staging.station_info(SNAPSHOTS.read(spark, data_dir), labels=[])
    )


STATION_WALK_GROUPS_SQL = f"""
    WITH RECURSIVE {SQL_STATIONS_WITH_POSITION},
    links AS MATERIALIZED (
        SELECT a.station_code, b.station_code AS neighbour FROM on_the_map a, on_the_map b
        WHERE {_SQL_HAVERSINE_DISTANCE_M} <= 400),
    reach(station_code, member) AS (
        SELECT station_code, station_code FROM on_the_map
        UNION SELECT reach.station_code, neighbour FROM reach JOIN links ON member = links.station_code)
    SELECT * FROM (SELECT station_code, min(member) AS group_code, count(*) AS group_size FROM reach GROUP BY ALL)
    JOIN (SELECT station_code, count(*) - 1 AS neighbour_count FROM links GROUP BY ALL) USING (station_code)"""
