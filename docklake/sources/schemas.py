"""Declared schemas for all external sources. Schemas are never inferred from the data."""

POINT = "struct<lon: double, lat: double>"
RINGS = "array<array<struct<x: double, y: double>>>"

# The columns that the feed publishes in a snapshot file. The position is a WKB point.
SOURCE_COLUMNS = {
    "stationcode": "string",
    "name": "string",
    "is_installed": "string",
    "capacity": "bigint",
    "numdocksavailable": "bigint",
    "numbikesavailable": "bigint",
    "mechanical": "bigint",
    "ebike": "bigint",
    "is_renting": "string",
    "is_returning": "string",
    "duedate": "timestamp",
    "coordonnees_geo": "binary",
    "nom_arrondissement_communes": "string",
    "code_insee_commune": "string",
    "station_opening_hours": "string",
}
POSITION_COLUMN = "coordonnees_geo"

# Loaded rows have a decoded position, plus the source file name and ingestion time.
LOADED_COLUMNS = SOURCE_COLUMNS | {
    POSITION_COLUMN: POINT,
    "file_name": "string",
    "ingest_time": "timestamp",
}
SNAPSHOTS = ", ".join(f"{name} {dtype}" for name, dtype in LOADED_COLUMNS.items())

DISTRICTS = (
    "c_ar bigint, n_sq_ar bigint, c_arinsee string, l_ar string, l_aroff string, surface double, "
    f"geom_x_y {POINT}, geom {RINGS}, iso_code string"
)
FILE_REGISTRY = (
    "file_name string, process_status string, ingestion_timestamp timestamp, last_updated timestamp, "
    "error_message string"
)
BUCKET_LISTING = "object_uri string, size_bytes bigint, uploaded_at timestamp"
LANDING_FILES = "file_name string, uploaded_at timestamp, content binary"
GEOMETRY_EXPORTS = "shape_id bigint, layer string, wkb binary, geojson string"
