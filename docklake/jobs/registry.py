"""Reconcile the file registry with the bucket and the raw table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.operators.skew import lookup_join
from docklake.plans import registry
from docklake.sources.catalog import FILE_REGISTRY
from docklake.sources.landing import EMPTY
from docklake.sources.storage import materialise
from docklake.sources.warehouse import Warehouse


def register_bucket(
    warehouse: Warehouse, listing: DataFrame, run_time: datetime
) -> DataFrame:
    """Register new snapshot files from a bucket listing, and return the new registry entries."""
    registry_table = warehouse[FILE_REGISTRY].create().recover()
    new_entries = materialise(
        registry.build_new_file_entries(listing, registry_table.read(), run_time)
    )
    registry_table.append(new_entries)
    return new_entries


def mark_loaded(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Mark every registered file that has raw rows as PROCESSED, and return the registry with ``previous_status``.

    This affects nearly every file, so the registry is rewritten and compacted to one entry per loaded
    file. Other files retain all their entries, which are needed to count attempts.
    """
    registry_table = warehouse[FILE_REGISTRY].recover()
    entries = registry_table.read()
    updated = materialise(
        registry.mark_loaded_as_processed(
            registry.file_status(entries), warehouse.snapshots(), run_time
        )
    )
    not_loaded = updated.filter("is_loaded IS NULL").select("file_name")
    retained_entries = lookup_join(entries, not_loaded, ["file_name"], "left_semi")
    registry_table.replace(
        updated.filter("is_loaded")
        .select(*entries.columns)
        .unionByName(retained_entries)
    )
    return updated.drop("is_loaded")


def fail_empty_snapshots(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Mark PROCESSED files with no raw rows as FAILED so they are retried, and return the new registry entries."""
    registry_table = warehouse[FILE_REGISTRY].recover()
    empty_files = registry.processed_without_rows(
        registry.file_status(registry_table.read()), warehouse.snapshots()
    )
    updates = empty_files.withColumns(
        {"new_status": F.lit(registry.FAILED), "new_message": F.lit(EMPTY)}
    )
    new_entries = materialise(registry.build_status_updates(updates, run_time))
    registry_table.append(new_entries)
    return new_entries
