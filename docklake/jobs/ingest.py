"""Exactly-once ingestion of snapshot files into the raw table.

Rows are always written before statuses, and the raw table is the source of truth for what is loaded. A run
interrupted between the two writes leaves loaded files PENDING; the next run only updates their status. Loaded
files are looked up in a separate tracking table, so a run does not scan old raw files.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.jobs.registry import register_bucket
from docklake.parallel import run_in_parallel
from docklake.plans import registry
from docklake.plans.registry import FAILED, PENDING, PROCESSED
from docklake.sources.catalog import (
    FILE_REGISTRY,
    LOADED_FILES,
    RAW_ARCHIVE,
    RAW_DISTRICTS,
    RAW_SNAPSHOTS,
)
from docklake.sources.landing import LandingFolder
from docklake.sources.storage import materialise
from docklake.sources.table import Table
from docklake.sources.warehouse import Warehouse


def load_districts(warehouse: Warehouse, districts: DataFrame) -> Table:
    """Overwrite the district table with a boundary export. Null region codes default to the network's code."""
    with_region = districts.withColumn(
        "iso_code", F.coalesce("iso_code", F.lit(warehouse.network.region_code))
    )
    return warehouse[RAW_DISTRICTS].replace(with_region)


def initial_load(
    warehouse: Warehouse,
    landing: LandingFolder,
    districts: DataFrame,
    run_time: datetime,
) -> None:
    """Initialize the warehouse from the districts and the first snapshot files.

    Rerunning overwrites the district table, the raw table and the registry. Archived and adopted rows
    are retained, and their files are not reloaded.
    """
    warehouse.mark_set_up(complete=False)
    registry_table = warehouse[FILE_REGISTRY].create()
    retained_rows = warehouse[RAW_ARCHIVE].recover().read()
    if warehouse.history is not None:
        retained_rows = retained_rows.unionByName(warehouse.history)
    outcomes = _classify_files(landing, landing.list_files(), retained_rows)
    run_in_parallel(
        warehouse.spark,
        lambda: load_districts(warehouse, districts),
        lambda: warehouse[RAW_SNAPSHOTS].replace(
            _read_loadable_rows(landing, outcomes, run_time)
        ),
    )
    registry_table.replace(
        registry.build_initial_entries(
            outcomes.withColumn("process_status", _status_from_outcome()), run_time
        )
    )
    warehouse.mark_set_up(complete=True)


def adopt(warehouse: Warehouse, legacy_registry: DataFrame | None = None) -> Warehouse:
    """Initialize the warehouse to resume from a legacy loader, importing its registry if provided.

    The legacy loader's rows are the warehouse's ``history``.
    """
    registry_table = warehouse[FILE_REGISTRY].create()
    if legacy_registry is not None:
        registry_table.replace(legacy_registry)
    warehouse.mark_set_up(complete=True)
    return warehouse


def import_rows(warehouse: Warehouse, snapshots: DataFrame) -> Table:
    """Copy a legacy loader's rows into the raw table. Unlike adopted rows, they can be backfilled and repaired.

    Rows are not shuffled, since their existing order compresses well. Archiving compacts fragmented partitions.
    """
    warehouse[replace(RAW_SNAPSHOTS, compact=False)].append(snapshots)
    return warehouse[RAW_SNAPSHOTS]


def loaded_files(warehouse: Warehouse, stored_loads: DataFrame | None = None) -> Table:
    """Return the loaded-files table, refreshed to include raw rows from other writers.

    Pass freshly computed ``stored_loads`` for the raw table and the archive to avoid scanning them in a full rebuild.
    """
    warehouse[RAW_SNAPSHOTS].recover()
    return warehouse.extend(
        LOADED_FILES, lambda df: df.select(*LOADED_FILES.key).distinct(), stored_loads
    )


def hourly_ingest(
    warehouse: Warehouse,
    landing: LandingFolder,
    run_time: datetime,
    files: DataFrame | None = None,
) -> DataFrame:
    """Register the landed files, load the pending ones, and record their outcomes.

    ``files`` lists the files to consider, e.g. from a bucket inventory; by default the landing folder is listed.
    Returns each file's updated ``process_status``, and its ``rows_appended`` and ``failure`` for this run.
    """
    warehouse.require_set_up()
    landed, _ = run_in_parallel(
        warehouse.spark,
        lambda: register_landed(
            warehouse, landing.list_files() if files is None else files, run_time
        ),
        lambda: loaded_files(warehouse),
    )
    is_pending = F.col("process_status") == PENDING
    skipped = landed.filter(~is_pending).selectExpr(
        "file_name", "process_status", "0L AS rows_appended", "string(NULL) AS failure"
    )
    if landed.filter(is_pending).isEmpty():
        return skipped
    outcomes = append_files(warehouse, landing, landed.filter(is_pending), run_time)
    record_outcomes(warehouse, outcomes, run_time)
    attempted = outcomes.select(
        "file_name",
        _status_from_outcome().alias("process_status"),
        "rows_appended",
        "failure",
    )
    return attempted.unionByName(skipped)


def register_and_load_pending(
    warehouse: Warehouse, listing: DataFrame, landing: LandingFolder, run_time: datetime
) -> DataFrame:
    """Register new files from a bucket ``listing``, then try to load every PENDING file, listed or not.

    Files that cannot be fetched from ``landing`` are marked FAILED, so none stays PENDING indefinitely. Returns each
    attempted file's ``outcome`` (or its failure, if any), updated ``process_status`` and ``rows_appended``.
    """
    warehouse.require_set_up()
    register_bucket(warehouse, listing, run_time)
    pending = registry.file_status(warehouse[FILE_REGISTRY].read()).filter(
        F.col("process_status") == PENDING
    )
    attempted = _load_and_record_status(warehouse, landing, pending, run_time)
    return attempted.withColumn("outcome", F.coalesce("failure", "outcome")).drop(
        "failure"
    )


def retry_failed(
    warehouse: Warehouse,
    landing: LandingFolder,
    run_time: datetime,
    max_attempts: int | None = None,
) -> DataFrame:
    """Retry each FAILED file once, unless it has already failed ``max_attempts`` times.

    Returns each retried file's ``outcome``, updated ``process_status`` and ``rows_appended``.
    """
    warehouse.require_set_up()
    entries = warehouse[FILE_REGISTRY].recover().read()
    failed = registry.file_status(entries).filter(F.col("process_status") == FAILED)
    if max_attempts is not None:
        retries_exhausted = registry.count_failed_attempts(entries).filter(
            F.col("attempts") >= max_attempts
        )
        failed = failed.join(retries_exhausted, "file_name", "left_anti")
    return _load_and_record_status(warehouse, landing, failed, run_time).drop("failure")


def register_landed(
    warehouse: Warehouse, files: DataFrame, run_time: datetime
) -> DataFrame:
    """Register new files as PENDING, and return all ``files`` with their registry state."""
    registry_table = warehouse[FILE_REGISTRY].recover()
    landed = materialise(registry.with_file_status(files, registry_table.read()))
    is_new = F.isnull("process_status")
    new_entries = registry.build_initial_entries(
        landed.filter(is_new).select(*files.columns), run_time
    )
    if not new_entries.isEmpty():
        registry_table.append(new_entries)
    return landed.filter(~is_new).unionByName(new_entries)


def append_files(
    warehouse: Warehouse, landing: LandingFolder, files: DataFrame, run_time: datetime
) -> DataFrame:
    """Append the loadable ``files`` to the raw table, skipping file names that are already loaded.

    Returns ``files`` with added columns ``outcome`` (``already_loaded``, ``missing``, ``loaded`` or ``failed``),
    ``rows_appended``, ``failure`` and ``error_message``.
    """
    outcomes = _classify_files(landing, files, loaded_files(warehouse).read())
    warehouse[RAW_SNAPSHOTS].append(_read_loadable_rows(landing, outcomes, run_time))
    # If interrupted after this point, the next run detects the changed raw partition and rebuilds its load records.
    warehouse[LOADED_FILES].append(
        outcomes.filter("outcome = 'loaded'").withColumn("ingest_time", F.lit(run_time))
    )
    warehouse.mark_extended(LOADED_FILES)
    return outcomes


def record_outcomes(
    warehouse: Warehouse, outcomes: DataFrame, run_time: datetime
) -> None:
    """Record the status and error of each registered file handled by :func:`append_files`."""
    updates = outcomes.withColumns(
        {"new_status": _status_from_outcome(), "new_message": F.col("error_message")}
    )
    warehouse[FILE_REGISTRY].append(registry.build_status_updates(updates, run_time))


def _load_and_record_status(
    warehouse: Warehouse,
    landing: LandingFolder,
    statuses: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Fetch the files by name, load them, and record their outcomes."""
    statuses = materialise(statuses)
    outcomes = append_files(
        warehouse, landing, statuses.join(landing.find(statuses), "file_name"), run_time
    )
    record_outcomes(warehouse, outcomes, run_time)
    return outcomes.select(
        "file_name",
        "outcome",
        _status_from_outcome().alias("process_status"),
        "rows_appended",
        "failure",
    )


def _status_from_outcome() -> Column:
    return F.when(
        F.col("outcome").isin("loaded", "already_loaded"), PROCESSED
    ).otherwise(FAILED)


def _classify_files(
    landing: LandingFolder, files: DataFrame, stored_loads: DataFrame
) -> DataFrame:
    """Determine each file's load outcome, materialising the result so that rows and statuses stay consistent."""
    to_validate = materialise(
        files.drop("error_message")
        .join(registry.loaded_files(stored_loads), "file_name", "left")
        .withColumn("size_bytes", F.expr("if(is_loaded, NULL, size_bytes)"))
    )
    outcome_sql = """
        CASE WHEN is_loaded THEN 'already_loaded'
             WHEN size_bytes IS NULL THEN 'missing'
             WHEN failure IS NULL THEN 'loaded'
             ELSE 'failed'
        END"""
    result_columns = {
        "rows_appended": F.expr("if(outcome = 'loaded', row_count, 0)"),
        "error_message": F.expr(
            "if(outcome = 'missing', 'not in the landing folder', error_message)"
        ),
    }
    outcomes = (
        landing.check(to_validate)
        .withColumn("outcome", F.expr(outcome_sql))
        .withColumns(result_columns)
    )
    return materialise(outcomes.drop("is_loaded", "row_count"))


def _read_loadable_rows(
    landing: LandingFolder, outcomes: DataFrame, run_time: datetime
) -> DataFrame:
    return landing.read(outcomes.filter("outcome = 'loaded'")).withColumn(
        "ingest_time", F.lit(run_time)
    )
