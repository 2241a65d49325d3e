"""List, validate and read the snapshot files of a landing folder on the executors.

Spark's built-in Parquet reader cannot load such a folder. One corrupt file fails the job, or with
``ignoreCorruptFiles`` is partially loaded without being reported, and zero-byte files are not even listed.
Instead, files are represented as a DataFrame of ``file_name`` and ``size_bytes``, filtered with joins and
distributed across tasks, each of which opens its files with Arrow. Large files are split by row group.
"""

import io
import math
import os
import sys
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docklake.sources.schemas import POINT, POSITION_COLUMN, SOURCE_COLUMNS
from docklake.sources.storage import FileSystem, materialise
from docklake.sources.wkb import decode_points

# Serialise this module with the tasks, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 128 * 2**20
UNREADABLE = "unreadable"
BAD_SCHEMA = "schema"
EMPTY = "empty"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}
_EXPECTED_ARROW_SCHEMA = pa.schema(
    [(name, _ARROW_TYPES[dtype]) for name, dtype in SOURCE_COLUMNS.items()]
)
_VALIDATION_RESULT_TYPE = pa.struct(
    [
        ("row_count", pa.int64()),
        ("read_error", pa.string()),
        ("schema_error", pa.string()),
    ]
)
_FILE_LISTING_SCHEMA = "file_name string, size_bytes bigint"
_BATCH_ROWS = 8192
_MAX_NAME_BYTES = 255
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 * 2**10


class _CorruptFileError(Exception):
    """Raised when a file was fetched successfully but cannot be decoded."""


class _ErrorTrackingFile(io.RawIOBase):
    """A file wrapper that records storage I/O errors, which Arrow reports the same way as corrupt data."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source, self.failure = source, None
        self.seek, self.tell = source.seek, source.tell

    def readable(self) -> bool:
        return True

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._source.read(size)
        except OSError as error:
            self.failure = error
            raise


@contextmanager
def _open_parquet_file(
    store: pyarrow.fs.FileSystem, path: str
) -> Iterator[pq.ParquetFile]:
    """Open an unvalidated Parquet file, raising any decoding error as :class:`_CorruptFileError`.

    Storage I/O errors do not imply corruption, so they propagate and fail the task, which Spark retries.
    """
    with store.open_input_file(path) as source:
        tracked_file = _ErrorTrackingFile(source)
        arrow_file = pa.PythonFile(tracked_file, "r")
        try:
            yield pq.ParquetFile(
                arrow_file, pre_buffer=False, page_checksum_verification=True
            )
        except Exception as error:
            raise tracked_file.failure or _CorruptFileError(
                f"{type(error).__name__}: {error}"
            ) from None


def _get_arrow_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    scheme = urlsplit(folder).scheme
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), folder.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(
        "s3" + folder.removeprefix(scheme) if scheme == "s3a" else folder
    )


def _list_entries(
    store: pyarrow.fs.FileSystem, folder: str
) -> Iterator[pyarrow.fs.FileInfo]:
    """Yield a folder's entries. Local folders are listed in batches; Arrow can only list other stores in full."""
    if isinstance(store, pyarrow.fs.LocalFileSystem):
        with os.scandir(folder) as dir_entries:
            for entries in batched(dir_entries, _BATCH_ROWS):
                yield from store.get_file_info([entry.path for entry in entries])
    else:
        yield from store.get_file_info(pyarrow.fs.FileSelector(folder))


def _size(store: pyarrow.fs.FileSystem, folder: str, name: str) -> int | None:
    """Return the size of the file with exactly this name, or None if it is missing or the name is invalid."""
    if "/" in name or "\0" in name or len(name.encode()) > _MAX_NAME_BYTES:
        return None
    file_info = store.get_file_info(f"{folder}/{name}")
    return file_info.size if file_info.is_file else None


def _normalise_arrow_type(dtype: pa.DataType) -> pa.DataType:
    """Strip writer-specific memory layout hints, which are not part of a column's logical type."""
    if isinstance(dtype, pa.BaseExtensionType):
        return _normalise_arrow_type(dtype.storage_type)
    if pa.types.is_dictionary(dtype):
        return _normalise_arrow_type(dtype.value_type)
    if pa.types.is_timestamp(dtype) and dtype.tz:
        return _ARROW_TYPES["timestamp"]
    if dtype in (pa.large_string(), pa.string_view()):
        return pa.string()
    return pa.binary() if dtype in (pa.large_binary(), pa.binary_view()) else dtype


def _diff_schema(file: pq.ParquetFile) -> dict[str, str]:
    """Map each column that differs from the declared schema to its drift type."""
    actual_types = {
        field.name: _normalise_arrow_type(field.type) for field in file.schema_arrow
    }
    # INT96 timestamps, as written by Spark and Hive, are UTC instants despite having no time zone annotation.
    for column in file.schema:
        if column.physical_type == "INT96" and column.path in actual_types:
            actual_types[column.path] = _ARROW_TYPES["timestamp"]
    differences = {name: "extra" for name in actual_types if name not in SOURCE_COLUMNS}
    name_counts = Counter(file.schema_arrow.names)
    for field in _EXPECTED_ARROW_SCHEMA:
        # A duplicate column has an ambiguous type, so it counts as retyped.
        if name_counts[field.name] != 1 or actual_types[field.name] != field.type:
            differences[field.name] = (
                "retyped" if field.name in actual_types else "missing"
            )
    return differences


def _read_split_batches(
    file: pq.ParquetFile, split: dict, declared: bool
) -> Iterator[pa.RecordBatch]:
    """Read one file split, projected and cast to the declared schema if ``declared`` is true."""
    row_groups = list(range(split["piece"], file.num_row_groups, split["pieces"]))
    if not row_groups:
        return
    columns = _EXPECTED_ARROW_SCHEMA.names if declared else None
    for batch in file.iter_batches(
        row_groups=row_groups, columns=columns, use_threads=False
    ):
        yield (
            batch.select(_EXPECTED_ARROW_SCHEMA.names).cast(
                _EXPECTED_ARROW_SCHEMA, safe=False
            )
            if declared
            else batch
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches from small files to avoid a separate JVM transfer for each."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += batch.num_rows
        if row_count >= _BATCH_ROWS:
            yield pa.concat_batches(buffered)
            buffered, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffered)


def _validate_split(store: pyarrow.fs.FileSystem, path: str, split: dict) -> dict:
    """Read one file split in full and return its row count and any read or schema error."""
    if split["size_bytes"] is None:
        return {}
    result = {"row_count": 0}
    try:
        with _open_parquet_file(store, path) as file:
            errors = [
                f"{name} is {drift}"
                for name, drift in _diff_schema(file).items()
                if drift != "extra"
            ]
            result["schema_error"] = ", ".join(errors) or None
            result["row_count"] = sum(
                batch.num_rows
                for batch in _read_split_batches(file, split, declared=not errors)
            )
    except _CorruptFileError as error:
        result["read_error"] = str(error)
    return result


class LandingFolder:
    """A flat folder that receives snapshot files from the feeds. Files are immutable once landed."""

    def __init__(
        self, spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
    ) -> None:
        self.spark = spark
        self.path = FileSystem(spark, path).qualify(path)
        self.split_bytes = split_bytes

    def deliver(self, contents_df: DataFrame) -> "LandingFolder":
        """Write each row's ``content`` to the folder under its ``file_name``."""
        folder = self.path
        FileSystem(self.spark, folder).make_folder(folder)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, base = _get_arrow_filesystem(folder)
            for batch in batches:
                for name, content in zip(
                    batch["file_name"].to_pylist(), batch["content"]
                ):
                    if "/" in name:
                        raise ValueError(f"{name!r} is a path, not a file name")
                    with store.open_output_stream(
                        f"{base}/{name}", compression=None
                    ) as target:
                        target.write(content.as_buffer())
                yield batch.select(["file_name"])

        written_df = contents_df.select("file_name", "content").mapInArrow(
            write_files, "file_name string"
        )
        written_df.write.format("noop").mode("append").save()
        return self

    def list_files(self) -> DataFrame:
        """Return the name and size of every file in the folder, including zero-byte files."""
        folder = self.path

        def list_folder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, base = _get_arrow_filesystem(folder)
            for _ in batches:
                file_infos = (
                    entry for entry in _list_entries(store, base) if entry.is_file
                )
                for entries in batched(file_infos, _BATCH_ROWS):
                    names = pa.array(
                        [entry.base_name for entry in entries], pa.string()
                    )
                    sizes = pa.array([entry.size for entry in entries], pa.int64())
                    yield pa.record_batch({"file_name": names, "size_bytes": sizes})

        return materialise(
            self.spark.range(1, numPartitions=1).mapInArrow(
                list_folder, _FILE_LISTING_SCHEMA
            )
        )

    def find(self, names_df: DataFrame) -> DataFrame:
        """Look up the size of each ``file_name`` without listing the folder. Missing files get a null size."""
        folder = self.path

        def look_up_sizes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            store, base = _get_arrow_filesystem(folder)
            for batch in batches:
                sizes = [
                    _size(store, base, name) for name in batch["file_name"].to_pylist()
                ]
                yield batch.append_column("size_bytes", pa.array(sizes, pa.int64()))

        return self._dealt_names(names_df).mapInArrow(
            look_up_sizes, _FILE_LISTING_SCHEMA
        )

    def move(self, files_df: DataFrame, target: "LandingFolder") -> DataFrame:
        """Move files to another folder on the same file system, and return each name with its size in the target.

        Never overwrites: on a name conflict the file stays in place and gets a null size. Tasks are safe to retry.
        """
        folders = self.path, target.path
        if (
            self.path == target.path
            or urlsplit(self.path)[:2] != urlsplit(target.path)[:2]
        ):
            raise ValueError(
                f"{target.path} must be another folder on the file system of {self.path}"
            )
        FileSystem(self.spark, target.path).make_folder(target.path)

        def move_file(
            store: pyarrow.fs.FileSystem, source: str, destination: str, name: str
        ) -> int | None:
            if _size(store, source, name) is not None:
                if (
                    store.get_file_info(f"{destination}/{name}").type
                    != pyarrow.fs.FileType.NotFound
                ):
                    return None
                store.move(f"{source}/{name}", f"{destination}/{name}")
            return _size(store, destination, name)

        def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (store, source), (_, destination) = map(_get_arrow_filesystem, folders)
            for batch in batches:
                sizes = [
                    move_file(store, source, destination, name)
                    for name in batch["file_name"].to_pylist()
                ]
                yield batch.append_column("size_bytes", pa.array(sizes, pa.int64()))

        return materialise(
            self._dealt_names(files_df).mapInArrow(move_files, _FILE_LISTING_SCHEMA)
        )

    def check(self, files_df: DataFrame) -> DataFrame:
        """Validate each file by reading it in full, and add its ``row_count``, ``failure`` and ``error_message``.

        ``failure`` is null for a valid file. Otherwise it is, in order of precedence, ``unreadable``,
        ``schema`` (a source column is missing or retyped) or ``empty``. Files with a null size are not opened.
        """
        folder = self.path

        def validate_splits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            store, base = _get_arrow_filesystem(folder)
            for batch in batches:
                results = [
                    _validate_split(store, f"{base}/{split['file_name']}", split)
                    for split in batch.to_pylist()
                ]
                yield batch.append_column(
                    "finding", pa.array(results, _VALIDATION_RESULT_TYPE)
                )

        splits_df = self._pieces(files_df)
        result_type = StructType.fromDDL(
            "finding struct<row_count: bigint, read_error: string, schema_error: string>"
        )
        results_df = (
            splits_df.mapInArrow(
                validate_splits, StructType([*splits_df.schema, *result_type])
            )
            .groupBy(*files_df.columns)
            .agg(
                F.sum("finding.row_count").alias("row_count"),
                F.min("finding.read_error").alias("read_error"),
                F.min("finding.schema_error").alias("schema_error"),
            )
        )
        failure = (
            F.when(F.isnotnull("read_error"), UNREADABLE)
            .when(F.isnotnull("schema_error"), BAD_SCHEMA)
            .when(F.col("row_count") == 0, EMPTY)
        )
        error = F.coalesce("read_error", "schema_error", failure, F.lit(""))
        return results_df.select(
            *files_df.columns,
            "row_count",
            failure.alias("failure"),
            error.alias("error_message"),
        )

    def read(self, files_df: DataFrame) -> DataFrame:
        """Read valid files, selecting the source columns by name, decoding points and adding ``file_name``."""
        folder = self.path
        position_index = _EXPECTED_ARROW_SCHEMA.get_field_index(POSITION_COLUMN)

        def read_splits(splits: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            store, base = _get_arrow_filesystem(folder)
            for split in splits.to_pylist():
                with store.open_input_file(f"{base}/{split['file_name']}") as source:
                    for batch in _read_split_batches(
                        pq.ParquetFile(source), split, declared=True
                    ):
                        yield batch.append_column(
                            "file_name", pa.repeat(split["file_name"], batch.num_rows)
                        )

        def read_and_decode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for coalesced in _coalesce_batches(
                batch for splits in batches for batch in read_splits(splits)
            ):
                yield coalesced.set_column(
                    position_index,
                    POSITION_COLUMN,
                    decode_points(coalesced[position_index]),
                )

        columns = SOURCE_COLUMNS | {POSITION_COLUMN: POINT, "file_name": "string"}
        schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
        return self._pieces(files_df.select("file_name", "size_bytes")).mapInArrow(
            read_and_decode, schema
        )

    def schema_drift(self, files_df: DataFrame) -> DataFrame:
        """Return one row per file and column that is ``missing``, ``extra`` or ``retyped``. Only footers are read.

        A file without a readable footer produces one row, with drift ``unreadable`` and an empty column name.
        """
        folder = self.path
        report_schema = pa.schema(
            [(name, pa.string()) for name in ("file_name", "column_name", "drift")]
        )

        def get_file_drift(store: pyarrow.fs.FileSystem, path: str) -> dict[str, str]:
            try:
                with _open_parquet_file(store, path) as file:
                    return _diff_schema(file)
            except _CorruptFileError:
                return {"": UNREADABLE}

        def find_drift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, base = _get_arrow_filesystem(folder)
            for batch in batches:
                rows = [
                    {"file_name": name, "column_name": column, "drift": drift}
                    for name in batch["file_name"].to_pylist()
                    for column, drift in get_file_drift(store, f"{base}/{name}").items()
                ]
                yield pa.RecordBatch.from_pylist(rows, report_schema)

        return self._dealt_names(files_df).mapInArrow(
            find_drift, "file_name string, column_name string, drift string"
        )

    def _pieces(self, files_df: DataFrame) -> DataFrame:
        """Return one row per file split (``piece``), distributed across tasks. Most files have a single split."""
        split_counts_df = files_df.selectExpr(
            "*", f"coalesce(size_bytes, 0) div {self.split_bytes} + 1 AS pieces"
        )
        splits_df = split_counts_df.selectExpr(
            "*", "explode(sequence(0, pieces - 1)) AS piece"
        )
        return splits_df.repartition(
            self._tasks(files_df, "coalesce(size_bytes, 0)"), "file_name", "piece"
        )

    def _dealt_names(self, files_df: DataFrame) -> DataFrame:
        return files_df.select("file_name").repartition(
            self._tasks(files_df, "0"), "file_name"
        )

    def _tasks(self, files_df: DataFrame, bytes_read_expr: str) -> int:
        """Estimate the task count. Adaptive query execution would see a few bytes per row and use a single task."""
        (total_bytes,) = files_df.selectExpr(
            f"coalesce(sum({bytes_read_expr} + {_OPEN_COST_BYTES}), 0)"
        ).first()
        return max(
            math.ceil(total_bytes / self.split_bytes),
            self.spark.sparkContext.defaultParallelism,
        )
