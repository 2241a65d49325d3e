"""Core warehouse table definitions. Side tables are declared alongside the job that writes them."""

from docklake.sources import schemas
from docklake.sources.table import TableSpec

# Raw layer: source data as ingested.

RAW_SNAPSHOTS = TableSpec("raw_snapshots", schemas.SNAPSHOTS, day_of="ingest_time")
RAW_ARCHIVE = TableSpec("raw_archive", schemas.SNAPSHOTS, day_of="ingest_time")
RAW_DISTRICTS = TableSpec("raw_districts", schemas.DISTRICTS, key=("c_ar",))
FILE_REGISTRY = TableSpec("file_registry", schemas.FILE_REGISTRY)
# Index of distinct file loads, so ingestion can check what is already loaded without scanning the raw rows.
LOADED_FILES = TableSpec(
    "loaded_files",
    "file_name string, ingest_time timestamp",
    key=("file_name", "ingest_time"),
    day_of="ingest_time",
)

# Staging layer: typed, renamed, and filtered to accepted stations.

STATION_SUMMARY = TableSpec(
    "station_summary",
    "station_code string, first_report_time timestamp, first_ingest_time timestamp, last_ingest_time timestamp, "
    "position struct<seen_at: timestamp, lon: double, lat: double>, "
    "station_name struct<seen_at: timestamp, text: string>, postal_code struct<seen_at: timestamp, text: string>",
    key=("station_code",),
)
STATION_CODES = TableSpec(
    "station_codes", "station_code string, added_at timestamp", key=("station_code",)
)
STATION_INFO = TableSpec(
    "station_info",
    "station_code string, station_name string, postal_code string, lon double, lat double, location string",
    key=("station_code",),
)
STATION_STATUS = TableSpec(
    "station_status",
    "station_code string, update_time timestamp, numbikesavailable bigint, numdocksavailable bigint",
    key=("station_code", "update_time"),
    day_of="update_time",
)
DISTRICT_INFO = TableSpec(
    "district_info",
    "arrondissement_id bigint, arrondissement_name string, postal_code string, surface_km2 double, "
    f"geom {schemas.RINGS}",
    key=("arrondissement_id",),
)
STATION_DISTRICTS = TableSpec(
    "station_districts",
    "station_code string, station_name string, lon double, lat double, arrondissement_id bigint, "
    "arrondissement_name string, surface_km2 double",
    key=("station_code",),
)

# Mart layer: tables that serve the dashboards.

STATION_DENSITY_MART = TableSpec(
    "station_density_mart",
    "arrondissement_id bigint, arrondissement_name string, station_count bigint, surface_km2 double, "
    f"station_density double, geom {schemas.RINGS}",
    key=("arrondissement_id",),
)
# Every row repeats its district's boundary as GeoJSON, making the rows too wide to shuffle for file compaction.
STATUS_MART = TableSpec(
    "status_mart",
    "station_code string, normalized_time timestamp, numdocksavailable bigint, numbikesavailable bigint, "
    "last_record_time timestamp, station_name string, arrondissement_id bigint, arrondissement_name string, "
    "surface_km2 double, location string, geom string, written_at timestamp",
    key=("station_code", "normalized_time"),
    day_of="normalized_time",
    compact=False,
    bulky=("geom",),
)
BIKE_DENSITY_MART = TableSpec(
    "bike_density_mart",
    "arrondissement_id bigint, normalized_time timestamp, total_bikes bigint, surface_km2 double, "
    "bike_density double",
    key=("arrondissement_id", "normalized_time"),
    day_of="normalized_time",
)
VOLATILITY_MART = TableSpec(
    "volatility_mart",
    "station_code string, station_name string, observations bigint, stddev_bikes double, min_bikes bigint, "
    "max_bikes bigint",
    key=("station_code",),
)
