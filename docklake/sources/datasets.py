"""Input tables in a data directory, each stored as a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from docklake.sources import schemas
from docklake.sources.storage import exact_path_glob, parquet_stream


@dataclass(frozen=True)
class Dataset:
    """An input table and its declared schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table from ``data_dir``."""
        return self.read_path(spark, self.path(data_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the Parquet data at ``path`` using this dataset's schema."""
        return spark.read.schema(self.schema).parquet(path)

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        return parquet_stream(
            spark, self.schema, exact_path_glob(self.path(data_dir)), files_per_batch
        )


SNAPSHOTS = Dataset("station_snapshots", schemas.SNAPSHOTS)
DISTRICTS = Dataset("districts", schemas.DISTRICTS)
FILE_REGISTRY = Dataset("file_registry", schemas.FILE_REGISTRY)
BUCKET_LISTING = Dataset("bucket_listing", schemas.BUCKET_LISTING)
LANDING_FILES = Dataset("landing_files", schemas.LANDING_FILES)
GEOMETRY_EXPORTS = Dataset("geometry_exports", schemas.GEOMETRY_EXPORTS)
