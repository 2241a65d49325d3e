"""Temporary checkpoint tables in the cluster's shared folder, which truncate lineage and survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from docklake.sources.storage import FileSystem, get_shared_folder

CheckpointFn = Callable[[DataFrame], DataFrame]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function that checkpoints a DataFrame to Parquet and reads it back. The tables are deleted on exit.

    Once a table is written, its upstream shuffle files are no longer needed, so Spark is configured to delete them
    immediately instead of waiting for garbage collection. Peak disk usage is then that of the job's largest step
    rather than the sum of all steps.
    """
    shared_folder = get_shared_folder(spark)
    temp_folder = FileSystem(spark, shared_folder).new_folder(shared_folder)

    def checkpoint(df: DataFrame) -> DataFrame:
        path = f"{temp_folder.path}/{uuid.uuid4().hex}"
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield checkpoint
    finally:
        temp_folder.remove()
