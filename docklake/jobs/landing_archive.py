"""Archive landed files after verifying that all their rows are in the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.jobs.ingest import loaded_files
from docklake.operators.skew import lookup_join
from docklake.plans import registry
from docklake.sources.catalog import FILE_REGISTRY, RAW_SNAPSHOTS
from docklake.sources.landing import LandingFolder
from docklake.sources.schemas import POSITION_COLUMN, SOURCE_COLUMNS
from docklake.sources.storage import materialise
from docklake.sources.warehouse import Warehouse

_OUTCOME_SQL = f"""
    CASE WHEN NOT process_status <=> '{registry.PROCESSED}' THEN 'not_processed'
         WHEN row_count IS NULL THEN 'not_loadable'
         WHEN missing_rows > 0 THEN 'rows_missing'
         ELSE 'archived'
    END"""


def archive_landed_files(
    warehouse: Warehouse, landing: LandingFolder, archive: LandingFolder
) -> DataFrame:
    """Move each PROCESSED file to the archive if all its rows are in the raw table under its file name.

    Returns each landed file's ``outcome``, its ``row_count`` and ``missing_rows`` if it was compared, and its
    ``size_bytes`` at its final location. A verified file whose name already exists in the archive is left in
    place and reported as ``name_taken``.
    """
    warehouse.require_set_up()
    landed = landing.list_files()
    statuses = registry.with_file_status(
        landed, warehouse[FILE_REGISTRY].read()
    ).select(*landed.columns, "process_status")
    processed = materialise(statuses).filter(
        F.col("process_status") == registry.PROCESSED
    )
    loadable = materialise(landing.check(processed).filter("failure IS NULL"))
    row_counts = missing_rows(
        landing.read(loadable),
        _read_raw_rows_for_files(warehouse, loadable.select("file_name")),
    )
    outcomes = materialise(
        statuses.join(row_counts, "file_name", "left").withColumn(
            "outcome", F.expr(_OUTCOME_SQL)
        )
    )

    moved = landing.move(outcomes.filter("outcome = 'archived'"), archive).toDF(
        "file_name", "archived_bytes"
    )
    return outcomes.join(moved, "file_name", "left").selectExpr(
        "file_name",
        "if(outcome = 'archived' AND archived_bytes IS NULL, 'name_taken', outcome) AS outcome",
        "row_count",
        "missing_rows",
        "coalesce(archived_bytes, size_bytes) AS size_bytes",
    )


def missing_rows(landed_rows: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Count each landed file's rows, and those with no stored match on file name and all source columns.

    Both sides go through one aggregation, which is null-safe and combines duplicates before the shuffle.
    """
    is_not_nan = F.expr(
        f"NOT isnan({POSITION_COLUMN}.lon) AND NOT isnan({POSITION_COLUMN}.lat)"
    )
    has_position = (
        is_not_nan
        & F.isnotnull(f"{POSITION_COLUMN}.lon")
        & F.isnotnull(f"{POSITION_COLUMN}.lat")
    )
    match_columns = ["file_name", *SOURCE_COLUMNS]
    return (
        landed_rows.selectExpr(*match_columns, "true AS is_landed")
        .union(stored_rows.selectExpr(*match_columns, "false"))
        .withColumn(POSITION_COLUMN, F.when(has_position, F.col(POSITION_COLUMN)))
        .groupBy(*match_columns)
        .agg(
            F.expr("count_if(is_landed) AS copies"),
            F.expr("every(is_landed) AS is_missing"),
        )
        .groupBy("file_name")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(if(is_missing, copies, 0)) AS missing_rows"),
        )
    )


def _read_raw_rows_for_files(warehouse: Warehouse, file_names: DataFrame) -> DataFrame:
    """Read the raw rows for these files, scanning only the date partitions they were loaded into."""
    loads = loaded_files(warehouse).read().join(file_names, "file_name", "left_semi")
    snapshots = warehouse.snapshots_on(warehouse[RAW_SNAPSHOTS].days_of(loads))
    return lookup_join(snapshots, file_names, ["file_name"], "left_semi")
