"""Utilities for Hadoop-compatible file systems and the shared working directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from spokeflow.functions.times import as_utc

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def children(self) -> list["Folder"]:
        """Return the direct children sorted by name, or an empty list if the path is missing."""
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def make(self) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def write_text(self, text: str) -> None:
        """Write a small text file at this path."""
        fs, path = self._resolve()
        with closing(fs.create(path)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, target: "Folder") -> None:
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ScratchFolder(Folder):
    """A uniquely named scratch directory, and the only ``Folder`` type that supports deletion."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)


def require_locations(**locations: str | None) -> None:
    """Raise ``ValueError`` if any of the named locations is ``None`` or blank."""
    missing = [name for name, path in locations.items() if not path or not path.strip()]
    if missing:
        raise ValueError(f"a location is required for: {', '.join(missing)}")


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        path = _create_local_temp_dir()
    return Folder(spark, path) / "spokeflow"


def new_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared working directory."""
    return ScratchFolder(shared_folder(spark), purpose).path


@contextmanager
def temporary_workspace(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Like ``new_workspace_path``, but delete the directory on exit."""
    folder = ScratchFolder(shared_folder(spark), purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


def new_run_path(root: str, run_time: datetime) -> str:
    """Return a new ``<root>/run/<run time>_<unique id>`` path to isolate each run's files."""
    return f"{root}/run/{as_utc(run_time):%Y%m%dT%H%M%SZ}_{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared working directory and read it back.

    The data is computed once and survives executor loss. The files are retained because the
    result is read lazily; use ``staged`` when the data is only needed temporarily.
    """
    return _round_trip_parquet(
        rows, new_workspace_path(rows.sparkSession, "rows"), rows.sparkSession
    )


@contextmanager
def staged(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit.

    The data is read back with the ``reader`` session, which defaults to the DataFrame's own.
    """
    with temporary_workspace(rows.sparkSession, "staged") as path:
        yield _round_trip_parquet(rows, path, reader or rows.sparkSession)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@cache
def _create_local_temp_dir() -> str:
    return f"file://{tempfile.mkdtemp(prefix='spokeflow-')}"


def _round_trip_parquet(rows: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return reader.read.schema(rows.schema).parquet(path)
