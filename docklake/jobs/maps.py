"""Load publishers' shapes into the warehouse and export the station density map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.parallel import run_in_parallel
from docklake.plans.districts import map_features
from docklake.sources import schemas, shapes
from docklake.sources.catalog import STATION_DENSITY_MART
from docklake.sources.storage import materialise
from docklake.sources.table import TableSpec
from docklake.sources.warehouse import Warehouse

SHAPE_POINTS = TableSpec(
    "shape_points",
    "shape_id bigint, layer string, lon double, lat double",
    key=("shape_id",),
)
SHAPE_RINGS = TableSpec(
    "shape_rings",
    "shape_id bigint, layer string, geometry_type string, polygon_index int, ring_index int, "
    "ring array<struct<x: double, y: double>>",
    key=("shape_id", "polygon_index", "ring_index"),
)
QUARANTINED_SHAPES = TableSpec(
    "quarantined_shapes",
    f"{schemas.GEOMETRY_EXPORTS}, reason string",
    key=("shape_id",),
)

DENSITY_MAP_FOLDER = "exports/station_density_map"


def load_shapes(warehouse: Warehouse, exports: DataFrame) -> None:
    """Store valid shapes as points and rings, and quarantine invalid ones unchanged with the rejection reason."""
    decoded = materialise(shapes.decode(exports))
    valid_shapes = decoded.filter("reason IS NULL")
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse[SHAPE_POINTS].replace(shapes.points(valid_shapes)),
        lambda: warehouse[SHAPE_RINGS].replace(shapes.explode_rings(valid_shapes)),
        lambda: warehouse[QUARANTINED_SHAPES].replace(
            decoded.filter("reason IS NOT NULL")
        ),
    )


def export_density_map(warehouse: Warehouse) -> DataFrame:
    """Export the stored density mart as newline-delimited GeoJSON, and return the features with labels.

    Unlike a single FeatureCollection, this format can be written in parallel. GDAL reads it as GeoJSONSeq.
    """
    features = map_features(warehouse[STATION_DENSITY_MART].read())
    parsed_feature = F.from_json(
        "feature", "type string, geometry variant, properties variant"
    ).alias("members")
    features.select(parsed_feature).select("members.*").write.json(
        warehouse.folder(DENSITY_MAP_FOLDER), mode="overwrite"
    )
    return features
