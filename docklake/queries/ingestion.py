"""Ingestion queries for landed snapshot files and district data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake.functions import clock
from docklake.jobs import ingest, transform
from docklake.jobs.landing_archive import archive_landed_files
from docklake.parallel import run_in_parallel
from docklake.plans import dashboards, registry
from docklake.queries import inputs, period
from docklake.sources import catalog
from docklake.sources.datasets import BUCKET_LISTING, DISTRICTS
from docklake.sources.landing import LandingFolder
from docklake.sources.storage import new_scratch_path
from docklake.sources.warehouse import Warehouse


def create_ingestion_environment(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, LandingFolder]:
    """Create a warehouse seeded with the input snapshots and registry, and a landing folder of files to ingest."""
    warehouse, landing = run_in_parallel(
        spark,
        lambda: inputs.create_warehouse_with_registry(spark, data_dir),
        lambda: inputs.create_landing_folder(spark, data_dir),
    )
    return warehouse, landing


def initial_load(
    spark: SparkSession, data_dir: str, run_time: datetime = period.LOAD_TIME
) -> DataFrame:
    """Load the districts and landed files into an empty warehouse and return file and row counts."""
    warehouse = Warehouse.scratch(spark)
    ingest.initial_load(
        warehouse,
        inputs.create_landing_folder(spark, data_dir),
        DISTRICTS.read(spark, data_dir),
        run_time,
    )
    file_counts = registry.file_status(warehouse[catalog.FILE_REGISTRY].read()).agg(
        F.count_if(F.col("process_status") == registry.PROCESSED).alias(
            "processed_files"
        ),
        F.count_if(F.col("process_status") == registry.FAILED).alias("failed_files"),
    )
    return (
        file_counts.unpivot([], None, "subject", "row_count")
        .union(
            warehouse[catalog.RAW_DISTRICTS]
            .read()
            .selectExpr("'districts'", "count(*)")
        )
        .union(
            warehouse[catalog.RAW_SNAPSHOTS]
            .read()
            .selectExpr("'snapshots'", "count(*)")
        )
    )


def district_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the district table and return it with each boundary's ring and vertex counts."""
    districts = ingest.load_districts(
        Warehouse.scratch(spark), DISTRICTS.read(spark, data_dir)
    ).read()
    count_columns = {
        "ring_count": F.array_size("geom"),
        "vertex_count": F.array_size(F.flatten("geom")),
    }
    return districts.withColumns(count_columns).drop("geom_x_y", "geom")


DISTRICT_LOAD_SQL = """
    SELECT c_ar, n_sq_ar, c_arinsee, l_ar, l_aroff, surface, 'FR-75' AS iso_code, len(geom)::INT AS ring_count,
           len(flatten(geom))::INT AS vertex_count
    FROM districts"""


def hourly_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = period.LOAD_TIME
) -> DataFrame:
    """Run the hourly load: register new files, append the pending ones, and return each file's outcome."""
    return ingest.hourly_ingest(
        *create_ingestion_environment(spark, data_dir), run_time
    )


def registry_driven_load(
    spark: SparkSession, data_dir: str, run_time: datetime = period.LOAD_TIME
) -> DataFrame:
    """Register new bucket files, try to load every pending file, and return the outcomes. No file stays pending."""
    warehouse, landing = create_ingestion_environment(spark, data_dir)
    return ingest.register_and_load_pending(
        warehouse, BUCKET_LISTING.read(spark, data_dir), landing, run_time
    )


def landing_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive processed files whose rows are verified to be in the raw table, and report on the remaining files."""
    archive = LandingFolder(spark, new_scratch_path(spark, "landing-archive"))
    return archive_landed_files(*create_ingestion_environment(spark, data_dir), archive)


def failed_file_retry(
    spark: SparkSession, data_dir: str, run_time: datetime = period.LOAD_TIME
) -> DataFrame:
    """Retry each failed file once and return its outcome."""
    return ingest.retry_failed(*create_ingestion_environment(spark, data_dir), run_time)


def snapshot_append(
    spark: SparkSession, data_dir: str, run_time: datetime = period.LOAD_TIME
) -> DataFrame:
    """Append the loadable files to an empty raw table and return it with the coordinates struct flattened."""
    warehouse = Warehouse.scratch(spark)
    landing = inputs.create_landing_folder(spark, data_dir)
    ingest.append_files(warehouse, landing, landing.list_files(), run_time)
    snapshots = warehouse[catalog.RAW_SNAPSHOTS].read()
    return snapshots.select(
        *(
            f"{name}.*" if name == "coordonnees_geo" else name
            for name in snapshots.columns
        )
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each landed file's schema differs from the declared schema."""
    landing = inputs.create_landing_folder(spark, data_dir)
    return landing.schema_drift(landing.list_files())


def landing_to_marts(
    spark: SparkSession, data_dir: str, run_time: datetime = period.LOAD_TIME
) -> DataFrame:
    """Load, transform and test end to end, then return station and bike counts per district from the marts."""
    warehouse = ingest.adopt(inputs.create_warehouse(spark, data_dir))
    ingest.load_districts(warehouse, DISTRICTS.read(spark, data_dir))
    transform.run_pipeline(
        warehouse, inputs.create_landing_folder(spark, data_dir), run_time
    )
    tick = clock.floor_to_hour(run_time)
    latest_status = dashboards.heatmap_at(
        warehouse[catalog.STATUS_MART].read([tick.date()]), tick
    )
    bike_totals = latest_status.groupBy("arrondissement_id").agg(
        F.sum("numbikesavailable").alias("total_bikes")
    )
    station_counts = (
        warehouse[catalog.STATION_DENSITY_MART]
        .read()
        .select("arrondissement_id", "station_count")
    )
    return station_counts.join(bike_totals, "arrondissement_id")
