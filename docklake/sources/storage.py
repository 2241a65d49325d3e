"""Shared cluster storage: scratch space, checkpoints and the file system operations used by tables."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Streams process a backlog in micro-batches of this size, so a restart reprocesses at most one batch.
BYTES_PER_BATCH = 256 * 2**30
_UNLIMITED_FILE_AGE = "36500d"
_MAX_CONCURRENT_MOVES = 8
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32
# Per session: the number of active unsorted writes and the original config value to restore.
_sort_overrides: dict[SparkSession, tuple[int, str]] = {}
_sort_overrides_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="docklake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers, so tasks keep a file open per partition instead of sorting by partition.

    A task that writes more than a month of daily partitions falls back to sorting the remaining rows. Spark only
    exposes this as a session-level setting, so it is restored when the last concurrent write finishes.
    """
    with _sort_overrides_lock:
        active_writes, original_value = _sort_overrides.get(spark) or (
            0,
            spark.conf.get(_OPEN_FILES_SETTING),
        )
        spark.conf.set(_OPEN_FILES_SETTING, int(original_value) or _OPEN_FILES)
        _sort_overrides[spark] = active_writes + 1, original_value
    try:
        yield
    finally:
        with _sort_overrides_lock:
            active_writes, original_value = _sort_overrides.pop(spark)
            if active_writes > 1:
                _sort_overrides[spark] = active_writes - 1, original_value
            else:
                spark.conf.set(_OPEN_FILES_SETTING, original_value)


def file_stream(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a stream reader with no file age limit. By default Spark skips files that are a week old on arrival."""
    return spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)


def exact_path_glob(path: str) -> str:
    """Return a glob that matches only this path. File streams reject a single-file path but accept a glob."""
    parent, _, name = path.rpartition("/")
    return f"{parent}/{{{name}}}"


def parquet_stream(
    spark: SparkSession,
    schema: str,
    path: str,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Read the Parquet files under a path as a stream that also picks up files added later."""
    limit = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    )
    return (
        file_stream(spark, schema)
        .option(*limit)
        .options(**options)
        .parquet(path, recursiveFileLookup=True)
    )


class FileSystem:
    """A wrapper around the Hadoop file system for ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = hadoop.Path
        self._paths_of = hadoop.FileUtil.stat2Paths
        self._as_text = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
        if not self.exists(folder) or not (
            entries := self._fs.listStatus(self._path(folder))
        ):
            return []
        # Fetch all paths as one string, "{a,b}", because each JVM call takes longer than listing a file.
        joined_paths = self._as_text(self._paths_of(entries))[1:-1]
        return sorted(
            f",{joined_paths}".split(
                f",{entries[0].getPath().getParent().toString()}/"
            )[1:]
        )

    def usage(self, folder: str) -> tuple[int, int]:
        """Return a folder's data file count and total size in bytes."""
        summary = self._fs.getContentSummary(self._path(folder))
        return (
            summary.getFileCount() - self.exists(f"{folder}/_SUCCESS"),
            summary.getLength(),
        )

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists(path):
            return ""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, overwriting any existing content."""
        stream = self._fs.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_into(self, source: str, target: str) -> None:
        """Move a file or folder, merging with the contents of ``target``. An interrupted move is safe to retry."""
        if not self.exists(target):
            if not self._fs.rename(self._path(source), self._path(target)):
                raise OSError(f"could not move {source} to {target}")
        elif self._fs.getFileStatus(self._path(source)).isDirectory():
            with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
                list(
                    pool.map(
                        lambda name: self.move_into(
                            f"{source}/{name}", f"{target}/{name}"
                        ),
                        self.names(source),
                    )
                )

    def new_folder(self, parent: str) -> "OwnFolder":
        """Create a uniquely named folder under ``parent``."""
        folder = f"{parent}/{uuid.uuid4().hex}"
        self.make_folder(folder)
        return OwnFolder(self, folder)


class OwnFolder:
    """A folder created by the current run. A run may only delete folders that it created."""

    def __init__(self, files: FileSystem, path: str) -> None:
        self._files = files
        self.path = path

    def remove(self, name: str = "") -> None:
        """Recursively delete the named entry, or the whole folder if no name is given."""
        self._files._fs.delete(self._files._path(f"{self.path}/{name}"), True)
