"""Dashboard tile queries, computed directly from the snapshots without a materialised mart."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake.jobs import side_tables
from docklake.operators.asof import Ticks
from docklake.plans import dashboards, staging, usage
from docklake.plans.districts import station_districts
from docklake.plans.status import hourly_status
from docklake.queries import period
from docklake.queries.inputs import (
    located_grid,
    located_stations,
    grid_with_positions,
    staged_districts,
)
from docklake.queries.sql import SQL_LOCATED, SQL_STATIONS_WITH_POSITION, sql_grid
from docklake.sources.datasets import SNAPSHOTS
from docklake.sources.warehouse import Warehouse

HUB_STATION = "1000"

_SQL_WHOLE_PERIOD = f"{SQL_LOCATED}, {sql_grid('located', period.WHOLE_PERIOD)}"
_SQL_VOLATILITY_AGGREGATES = """count(numbikesavailable) AS observations, stddev_samp(numbikesavailable) AS stddev_bikes,
           min(numbikesavailable) AS min_bikes, max(numbikesavailable) AS max_bikes"""
_SQL_TICK_DATE = "timezone('UTC', normalized_time)::DATE AS tick_date"


def station_volatility_daily(
    spark: SparkSession, data_dir: str, ticks: Ticks = period.WHOLE_PERIOD
) -> DataFrame:
    """Compute the fluctuation tile: daily standard deviation, minimum and maximum of each station's hourly bike count."""
    return dashboards.daily_volatility(located_grid(spark, data_dir, ticks))


STATION_VOLATILITY_DAILY_SQL = f"""
    WITH {_SQL_WHOLE_PERIOD} SELECT station_code, {_SQL_TICK_DATE}, {_SQL_VOLATILITY_AGGREGATES} FROM grid GROUP BY ALL"""


def station_volatility_7d(
    spark: SparkSession, data_dir: str, week_end: datetime = period.WHOLE_PERIOD.last
) -> DataFrame:
    """Write and return each station's bike count volatility over the seven days before ``week_end``."""
    grid = located_grid(spark, data_dir, Ticks.week_before(week_end), named=True)
    return side_tables.update_weekly_volatility(
        Warehouse.scratch(spark), grid, week_end
    ).read()


STATION_VOLATILITY_7D_SQL = f"""
    WITH {SQL_LOCATED}, {sql_grid("located", Ticks.week_before(period.WHOLE_PERIOD.last))}
    SELECT station_code, station_name, {_SQL_VOLATILITY_AGGREGATES} FROM grid GROUP BY ALL"""


def volatility_ranking(
    spark: SparkSession,
    data_dir: str,
    ticks: Ticks = period.WHOLE_PERIOD,
    top: int = 10,
) -> DataFrame:
    """Rank each day's most volatile stations to identify rebalancing candidates."""
    return dashboards.most_volatile(
        station_volatility_daily(spark, data_dir, ticks), top
    )


VOLATILITY_RANKING_SQL = f"""
    SELECT tick_date,
           row_number() OVER (PARTITION BY tick_date ORDER BY round(stddev_bikes, 6) DESC, station_code)::INT AS rank,
           station_code, stddev_bikes, min_bikes, max_bikes
    FROM ({STATION_VOLATILITY_DAILY_SQL}) WHERE stddev_bikes IS NOT NULL QUALIFY rank <= 10"""


def most_volatile_station(
    spark: SparkSession, data_dir: str, ticks: Ticks = period.WHOLE_PERIOD
) -> DataFrame:
    """Return the station with the highest bike count volatility for each day."""
    return volatility_ranking(spark, data_dir, ticks, top=1).drop("rank")


MOST_VOLATILE_STATION_SQL = (
    f"SELECT * EXCLUDE (rank) FROM ({VOLATILITY_RANKING_SQL}) WHERE rank = 1"
)


def bike_heatmap(
    spark: SparkSession, data_dir: str, hour: datetime = period.MORNING_RUSH
) -> DataFrame:
    """Compute the heatmap tile: the bike count at every station for a single hourly tick."""
    tile = dashboards.heatmap_at(
        located_grid(spark, data_dir, Ticks(hour, hour), named=True), hour
    )
    return tile.select(
        "station_code",
        "station_name",
        "lon",
        "lat",
        "numbikesavailable",
        "last_record_time",
    )


BIKE_HEATMAP_SQL = f"""
    WITH {SQL_LOCATED}, {sql_grid("located", Ticks(period.MORNING_RUSH, period.MORNING_RUSH))}
    SELECT station_code, station_name, lon, lat, numbikesavailable, last_record_time FROM grid"""


def station_trend(
    spark: SparkSession,
    data_dir: str,
    station_code: str = HUB_STATION,
    ticks: Ticks = period.WHOLE_PERIOD,
) -> DataFrame:
    """Compute the station trend tile: one station's hourly bike and dock counts."""
    snapshots = SNAPSHOTS.read(spark, data_dir).filter(
        F.col("stationcode") == station_code
    )
    stations = station_districts(
        staging.station_info(snapshots, labels=[]), staged_districts(spark, data_dir)
    )
    return dashboards.station_trend(
        hourly_status(stations, staging.status_readings(snapshots), ticks), station_code
    )


STATION_TREND_SQL = f"""
    WITH {_SQL_WHOLE_PERIOD}
    SELECT station_code, normalized_time, numbikesavailable, numdocksavailable, last_record_time
    FROM grid WHERE station_code = '{HUB_STATION}'"""


def district_bike_trend(
    spark: SparkSession, data_dir: str, ticks: Ticks = period.WHOLE_PERIOD
) -> DataFrame:
    """Compute the district trend tile: available bikes per district and hour."""
    return dashboards.district_bike_trend(located_grid(spark, data_dir, ticks))


DISTRICT_BIKE_TREND_SQL = f"""
    WITH {_SQL_WHOLE_PERIOD}
    SELECT arrondissement_id, normalized_time, arrondissement_name, count(numbikesavailable) AS reporting_stations,
           sum(numbikesavailable)::BIGINT AS total_bikes
    FROM grid GROUP BY ALL"""


def district_bike_density(
    spark: SparkSession, data_dir: str, ticks: Ticks = period.WHOLE_PERIOD
) -> DataFrame:
    """Write and return the bike density tile: parked bikes per square kilometre by district and hour."""
    return side_tables.update_bike_density(
        Warehouse.scratch(spark), located_grid(spark, data_dir, ticks), ticks
    ).read()


DISTRICT_BIKE_DENSITY_SQL = f"""
    WITH {_SQL_WHOLE_PERIOD}
    SELECT arrondissement_id, normalized_time, sum(numbikesavailable)::BIGINT AS total_bikes, surface_km2,
           round(total_bikes / nullif(surface_km2, 0), 2) AS bike_density
    FROM grid GROUP BY arrondissement_id, normalized_time, surface_km2"""


def district_mean_bike_density(
    spark: SparkSession, data_dir: str, ticks: Ticks = period.PAST_DAY
) -> DataFrame:
    """Compute each district's parked bikes per square kilometre, averaged over the past day."""
    return dashboards.mean_bike_density(located_grid(spark, data_dir, ticks))


DISTRICT_MEAN_BIKE_DENSITY_SQL = f"""
    WITH {SQL_LOCATED}, {sql_grid("located", period.PAST_DAY)},
    totals AS (
        SELECT arrondissement_id, arrondissement_name, surface_km2, normalized_time, sum(numbikesavailable) AS bikes
        FROM grid WHERE surface_km2 > 0 AND NOT isnan(surface_km2) GROUP BY ALL)
    SELECT arrondissement_id, arrondissement_name, avg(bikes) / surface_km2 AS mean_bike_density
    FROM totals WHERE bikes IS NOT NULL GROUP BY arrondissement_id, arrondissement_name, surface_km2"""


def top_bike_density_district(
    spark: SparkSession, data_dir: str, ticks: Ticks = period.PAST_DAY
) -> DataFrame:
    """Return the district with the most parked bikes per square kilometre over the past day."""
    return dashboards.top_bike_density(located_grid(spark, data_dir, ticks))


TOP_BIKE_DENSITY_DISTRICT_SQL = f"""{DISTRICT_MEAN_BIKE_DENSITY_SQL}
    ORDER BY mean_bike_density DESC, arrondissement_id LIMIT 1"""


def district_service_levels(
    spark: SparkSession, data_dir: str, ticks: Ticks = period.WHOLE_PERIOD
) -> DataFrame:
    """Count the station-hours with no bikes or no free docks per district and day."""
    return dashboards.service_levels(
        located_grid(spark, data_dir, ticks, with_docks=True)
    )


DISTRICT_SERVICE_LEVELS_SQL = f"""
    WITH {_SQL_WHOLE_PERIOD}
    SELECT arrondissement_id, {_SQL_TICK_DATE}, count(*) AS station_hours,
           count(*) FILTER (numbikesavailable <= 0) AS empty_hours,
           count(*) FILTER (numdocksavailable <= 0) AS full_hours,
           avg((numbikesavailable > 0 AND numdocksavailable > 0)::INT) AS service_rate
    FROM grid WHERE numbikesavailable IS NOT NULL AND numdocksavailable IS NOT NULL GROUP BY ALL"""


def district_bike_tides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean net bike flow per district and local hour, for weekdays and weekends."""
    return usage.hourly_net_flows(
        SNAPSHOTS.read(spark, data_dir), located_stations(spark, data_dir)
    )


DISTRICT_BIKE_TIDES_SQL = f"""
    WITH {SQL_LOCATED},
    readings AS (
        SELECT stationcode AS station_code, epoch_us(ingest_time) AS micros, max(numbikesavailable) AS bikes
        FROM station_snapshots WHERE is_installed = 'OUI' AND numbikesavailable >= 0 GROUP BY ALL),
    steps AS (
        SELECT *, lag(micros) OVER in_order AS earlier, bikes - lag(bikes) OVER in_order AS change
        FROM readings JOIN located USING (station_code) WINDOW in_order AS (PARTITION BY station_code ORDER BY micros)),
    changes AS (
        SELECT arrondissement_id, to_timestamp((earlier + micros) // 7200000000 * 3600) AS hour,
               sum(change) AS net_change
        FROM steps WHERE micros - earlier <= 5400000000 GROUP BY ALL)
    SELECT arrondissement_id, isodow(timezone('Europe/Paris', hour)) >= 6 AS is_weekend,
           hour(timezone('Europe/Paris', hour))::INT AS local_hour, count(*) AS hours,
           avg(net_change) AS mean_net_change
    FROM changes GROUP BY ALL"""


def heatmap_cells(
    spark: SparkSession, data_dir: str, ticks: Ticks = period.PAST_DAY
) -> DataFrame:
    """Aggregate the past day's hourly bike counts by map cell, for networks with too many stations to render."""
    return dashboards.heatmap_cells(grid_with_positions(spark, data_dir, ticks))


HEATMAP_CELLS_SQL = f"""
    WITH {SQL_STATIONS_WITH_POSITION}, {sql_grid("on_the_map", period.PAST_DAY)}
    SELECT floor(lon * 128)::BIGINT AS cell_x, floor(lat * 128)::BIGINT AS cell_y, normalized_time,
           count(*) AS station_count, sum(numbikesavailable)::BIGINT AS total_bikes
    FROM grid WHERE numbikesavailable IS NOT NULL GROUP BY ALL"""
