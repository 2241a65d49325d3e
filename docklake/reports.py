"""Dashboard tiles and reports over the warehouse tables, for notebooks and ``docklake report``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.functions import clock
from docklake.jobs.corrections import audit_status_mart
from docklake.jobs.side_tables import COVERAGE_SKETCHES
from docklake.operators.asof import TICK_COLUMN, Ticks
from docklake.plans import (
    dashboards,
    districts,
    history,
    monitoring,
    profiling,
    rebalancing,
    registry,
    status,
    usage,
    walking,
)
from docklake.sources import catalog
from docklake.sources.datasets import BUCKET_LISTING
from docklake.sources.landing import LandingFolder
from docklake.sources.table import TableSpec
from docklake.sources.warehouse import Warehouse


class Reports:
    """Read-only warehouse reports for the period from ``since`` to ``run_time``, by default the past day.

    The period filters a report's rows without affecting their values: each report reads all the history its rows
    depend on, and daily metrics cover whole days. Summaries without a time dimension aggregate all raw rows,
    or only those in the period if ``since`` is given.
    """

    def __init__(
        self, warehouse: Warehouse, run_time: datetime, since: datetime | None = None
    ) -> None:
        self._warehouse = warehouse
        self._network = warehouse.network
        self._run_time = run_time
        self._has_chosen_period = since is not None
        self._since = since or Ticks.past_day(run_time).first
        self._days = clock.date_range(self._since, run_time)

    # Dashboards built on the marts

    def station_density(self) -> DataFrame:
        """Return the number of stations per square kilometre in each district."""
        return (
            self._stored(catalog.STATION_DENSITY_MART)
            .drop("geom")
            .orderBy("arrondissement_id")
        )

    def densest_district(self) -> DataFrame:
        """Return the district with the most stations per square kilometre."""
        return districts.densest_district(self.station_density())

    def volatility(self) -> DataFrame:
        """Return the daily standard deviation, minimum and maximum of each station's hourly bike count."""
        return dashboards.daily_volatility(self._grid_days())

    def most_volatile(self, top: int = 1) -> DataFrame:
        """Return each day's top stations by standard deviation of the bike count."""
        return dashboards.most_volatile(self.volatility(), top).orderBy(
            "tick_date", "rank"
        )

    def heatmap(self) -> DataFrame:
        """Return each station's bike count at the last hourly tick of the period."""
        heatmap_df = dashboards.heatmap_at(self._grid(), self._ticks().last)
        return heatmap_df.select(
            "station_code",
            "station_name",
            "location",
            "numbikesavailable",
            "last_record_time",
        )

    def heatmap_cells(self) -> DataFrame:
        """Aggregate bike counts by map cell and hour, for networks with too many stations to plot individually."""
        return dashboards.heatmap_cells(self._grid_with_positions())

    def station_trend(self, station: str) -> DataFrame:
        """Return the hourly bike and dock counts for one station."""
        return dashboards.station_trend(self._grid(), station).orderBy(TICK_COLUMN)

    def district_trend(self) -> DataFrame:
        """Return the number of available bikes per district and hour."""
        return dashboards.district_bike_trend(self._grid())

    def bike_density(self) -> DataFrame:
        """Return the number of parked bikes per square kilometre by district and hour."""
        return dashboards.district_bike_density(self._grid())

    def top_bike_density(self) -> DataFrame:
        """Return the district with the most parked bikes per square kilometre on average."""
        return dashboards.top_bike_density(self._grid())

    def service_levels(self) -> DataFrame:
        """Count the station-hours with no bikes or no free docks, per district and day."""
        return dashboards.service_levels(self._grid_days())

    def nearest_bike(self) -> DataFrame:
        """For each hour and empty station, find the nearest station with a bike."""
        return walking.nearest_available(self._grid_with_positions())

    def nearest_dock(self) -> DataFrame:
        """For each hour and full station, find the nearest station with a free dock."""
        return walking.nearest_free_dock(self._grid_with_positions())

    def rebalancing_plan(self) -> DataFrame:
        """Plan bike transfers from surplus to deficit stations at the last hourly tick of the period."""
        latest_df = self._grid_with_positions().filter(
            F.col(TICK_COLUMN) == self._ticks().last
        )
        return rebalancing.moves(rebalancing.compute_imbalances(latest_df))

    def mart_audit(self) -> DataFrame:
        """Return the differences between the stored status mart and a rebuild, with their causes."""
        return audit_status_mart(self._warehouse, self._ticks())

    # Stations and districts

    def unlocated_stations(self) -> DataFrame:
        """Return the accepted stations excluded from the marts, with the reason for each."""
        return districts.unlocated_stations(
            self._stored(catalog.STATION_INFO), self._stored(catalog.DISTRICT_INFO)
        )

    def walk_groups(self) -> DataFrame:
        """Find the connected components of stations linked by short walks."""
        return walking.walk_groups(self._stored(catalog.STATION_INFO))

    def walk_coverage(self) -> DataFrame:
        """Return the share of each district within walking distance of a station."""
        return walking.walk_coverage(
            self._stored(catalog.STATION_INFO), self._stored(catalog.DISTRICT_INFO)
        )

    def district_moves(self) -> DataFrame:
        """Return one row for each change in a station's district."""
        moves_df = history.district_moves(
            self._warehouse.snapshots(), self._stored(catalog.DISTRICT_INFO)
        )
        return moves_df.filter(self._overlaps("moved_at", "moved_at"))

    def geometry_audit(self) -> DataFrame:
        """Compare each district's declared area with the area computed from its boundary."""
        return districts.geometry_audit(self._stored(catalog.RAW_DISTRICTS))

    # Usage reports built on the raw layer

    def status_by_report_time(self) -> DataFrame:
        """Return hourly station status by report time (event time)."""
        codes_df = self._stored(catalog.STATION_CODES)
        return status.status_by_report_time(
            self._warehouse.snapshots(), codes_df, self._ticks()
        )

    def spells(self) -> DataFrame:
        """Return the intervals in which a station was empty or full, not clipped to the period."""
        return usage.empty_full_spells(self._warehouse.snapshots()).filter(
            self._overlaps("start_time", "end_time")
        )

    def outages(self) -> DataFrame:
        """Return each station's intervals with rentals, returns or both disabled, not clipped to the period."""
        return usage.outages(self._warehouse.snapshots()).filter(
            self._overlaps("start_time", "end_time")
        )

    def flows(self) -> DataFrame:
        """Estimate each station's daily bike arrivals and departures."""
        return usage.bike_flows(self._raw_days(days_before=1)).filter(
            F.col("flow_date") >= self._days[0]
        )

    def bike_tides(self) -> DataFrame:
        """Return each district's typical net bike flow by hour of day."""
        return usage.hourly_net_flows(
            self._summarised(), self._stored(catalog.STATION_DISTRICTS), self._network
        )

    def unserved_demand(self) -> DataFrame:
        """Estimate the rentals each station loses while empty."""
        return usage.unserved_demand(self._summarised(), self._network)

    def hourly_profile(self) -> DataFrame:
        """Return each station's bike count statistics by local hour, separately for weekdays and weekends."""
        return usage.hourly_profile(self._summarised(), self._network)

    def anomalies(self) -> DataFrame:
        """Detect outliers against each station's median bike count for that hour."""
        anomalies_df = usage.detect_anomalies(
            self._warehouse.snapshots(), self._network
        )
        return anomalies_df.filter(self._overlaps("update_time", "update_time"))

    def rolling_volatility(self) -> DataFrame:
        """Return each station's volatility over the seven-day window ending on each date."""
        stats_df = usage.rolling_volatility(
            self._raw_days(usage.ROLLING_DAYS - 1), self._stored(catalog.STATION_CODES)
        )
        return stats_df.filter(F.col("end_date") >= self._days[0])

    def fleet_mix(self) -> DataFrame:
        """Return the share of electric bikes per commune and day."""
        return usage.fleet_mix(self._raw_days())

    # Ingestion monitoring

    def pending_files(self) -> DataFrame:
        """Return all files pending ingestion, with their wait times."""
        return registry.pending_files(self._statuses(), self._run_time)

    def ingest_health(self) -> DataFrame:
        """Return file counts by status, failure rate and processing latency for every day in the registry."""
        return monitoring.ingest_health_daily(self._statuses()).orderBy(
            "registered_date"
        )

    def file_contents(self) -> DataFrame:
        """Return the row, station and bike counts of each loaded file."""
        return monitoring.summarise_loaded_files(self._summarised())

    def missing_hours(self) -> DataFrame:
        """Return each feed's ingestion gaps as ranges of consecutive hours with no data loaded."""
        gaps_df = monitoring.missing_snapshot_hours(self._warehouse.snapshots())
        return gaps_df.filter(
            (F.col("first_hour") <= self._run_time)
            & (F.col("last_hour") >= self._ticks().first)
        )

    def freshness(self) -> DataFrame:
        """Return the time since each feed's last load. Scans all partitions to include long-inactive feeds."""
        return monitoring.source_freshness(self._warehouse.snapshots(), self._run_time)

    def stale_stations(self) -> DataFrame:
        """Return stations that dropped out of the feed or stopped reporting. Scans all partitions."""
        return monitoring.stale_stations(self._warehouse.snapshots())

    def reconciliation(self, listing: str) -> DataFrame:
        """Reconcile the bucket listing, registry and raw table by file. Scans all partitions."""
        return monitoring.load_reconciliation(
            self._listing(listing), self._statuses(), self._warehouse.snapshots()
        )

    def file_times(self, listing: str) -> DataFrame:
        """Parse the snapshot timestamp from each object name in the bucket listing."""
        return monitoring.snapshot_file_times(self._listing(listing), self._network)

    def schema_drift(self, landing: str) -> DataFrame:
        """Compare each landed file's schema with the declared schema."""
        folder = LandingFolder(self._warehouse.spark, landing)
        return folder.schema_drift(folder.list_files())

    # Approximate statistics

    def coverage(self) -> DataFrame:
        """Estimate distinct station, file and report counts, daily and overall, from the published sketches."""
        return profiling.estimate_coverage(
            self._warehouse[COVERAGE_SKETCHES].read(self._days)
        ).orderBy("period_name")

    def fill_quantiles(self) -> DataFrame:
        """Return station occupancy quantiles per commune and hour of day."""
        return profiling.fill_quantiles(self._summarised())

    def report_lag(self) -> DataFrame:
        """Return daily quantiles of the lag between report time and ingest time."""
        return profiling.report_lag(self._raw_days())

    def flooding_codes(self) -> DataFrame:
        """Find high-frequency station codes (heavy hitters) in the raw table."""
        return profiling.find_frequent_station_codes(self._summarised())

    def column_profile(self) -> DataFrame:
        """Profile the missing and distinct values of each raw column."""
        return profiling.column_profile(self._summarised())

    def _stored(self, spec: TableSpec) -> DataFrame:
        return self._warehouse[spec].read()

    def _ticks(self) -> Ticks:
        return Ticks(
            clock.floor_to_hour(self._since), clock.floor_to_hour(self._run_time)
        )

    def _grid_days(self) -> DataFrame:
        return self._warehouse[catalog.STATUS_MART].read(self._days)

    def _grid(self) -> DataFrame:
        return self._grid_days().filter(self._ticks().covers())

    def _grid_with_positions(self) -> DataFrame:
        return status.with_positions(self._grid())

    def _raw_days(self, days_before: int = 0) -> DataFrame:
        return self._warehouse.snapshots_on(
            clock.date_range(self._since - days_before * clock.ONE_DAY, self._run_time)
        )

    def _summarised(self) -> DataFrame:
        if self._has_chosen_period:
            return self._warehouse.as_of(self._run_time).snapshots(self._since)
        return self._warehouse.snapshots()

    def _overlaps(self, start_col: str, end_col: str) -> Column:
        """Build a predicate for intervals that overlap the report period. A null end means open-ended."""
        return (F.col(start_col) <= self._run_time) & (
            F.isnull(end_col) | (F.col(end_col) >= self._since)
        )

    def _statuses(self) -> DataFrame:
        return registry.file_status(self._stored(catalog.FILE_REGISTRY))

    def _listing(self, path: str) -> DataFrame:
        return BUCKET_LISTING.read_path(self._warehouse.spark, path)
