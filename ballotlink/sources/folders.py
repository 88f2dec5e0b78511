"""File listing and small-file I/O on any Hadoop file system, plus DataFrame materialization."""

import re
import string
import tempfile
import uuid
from collections.abc import Callable, Iterable
from functools import partial
from typing import Self
from urllib.parse import quote
from weakref import WeakKeyDictionary

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from ballotlink.errors import MissingInputError
from ballotlink.session import run_concurrently

SHARED_FOLDER_CONF = "spark.checkpoint.dir"

# Maps each materialized DataFrame to its scratch folder.
_scratch_folder_by_df: WeakKeyDictionary[DataFrame, "Location"] = WeakKeyDictionary()


class Location:
    """A path on a Hadoop file system, used for listings and metadata files, never table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _hadoop(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toUri().toString()

    def absolute(self) -> str:
        """Return :meth:`uri` without percent-encoding, as Spark's readers and writers expect."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._hadoop()
        return fs.exists(path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this folder that match a glob pattern."""
        fs, path = (self / pattern)._hadoop()
        statuses = fs.globStatus(path)
        if not statuses:
            return []
        # Join the paths in the JVM to avoid several Py4J calls per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_iter = self._java(
            "org.apache.commons.collections4.IteratorUtils"
        ).getIterator(paths)
        matches = (
            self._java("org.apache.commons.lang3.StringUtils")
            .join(path_iter, "\0")
            .split("\0")
        )
        return sorted(
            "/".join(match.split("/")[-1 - pattern.count("/") :]) for match in matches
        )

    def make_folder(self) -> None:
        """Create this folder and its parents."""
        fs, path = self._hadoop()
        fs.mkdirs(path)

    def move_to(self, target: Self) -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        fs, path = self._hadoop()
        if not fs.rename(path, target._hadoop()[1]):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Write UTF-8 text atomically with :meth:`write_bytes`."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        folder, _, name = self.path.rpartition("/")
        temp_file = type(self)(self.spark, f"{folder}/.{name}.draft")
        temp_file.fill(content)
        temp_file.move_to(self)

    def fill(self, content: bytes) -> None:
        """Write a small file in place. Not atomic, so the file must not have readers yet."""
        fs, path = self._hadoop()
        stream = fs.create(path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def make_file_writer(folder: Location) -> Callable[[str, Iterable[bytes]], None]:
    """Return a function that tasks can call to write files to ``folder`` atomically.

    The closure does not reference this library, so executors do not need it installed.
    """
    uri = quote(re.sub("^s3[an]:", "s3:", folder.uri()), string.punctuation)

    def write(name: str, chunks: Iterable[bytes]) -> None:
        fs, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        fs.create_dir(root)
        with fs.open_output_stream(temp_path, compression=None) as file:
            for chunk in chunks:
                file.write(chunk)
        fs.move(temp_path, f"{root}/{name}")

    return write


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the shared folder that all executors can access and that survives executor loss.

    Clusters must configure it with ``spark.checkpoint.dir``. Local sessions fall back to a
    temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise MissingInputError(
                f"set {SHARED_FOLDER_CONF} to a folder on shared storage"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ballotlink-"))
        folder = sc.getCheckpointDir()
    return Location(spark, folder)


def get_unique_path(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under the shared folder."""
    return get_shared_folder(spark) / "ballotlink" / f"{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Create a folder at :func:`get_unique_path` that is deleted when the application exits."""
    folder = get_unique_path(spark, prefix)
    fs, path = folder._hadoop()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a new scratch folder on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics. The scratch folder is deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "scratch")
    # Dictionary encoding slows the write and can make repetitive data look small enough to broadcast.
    rows.write.option("parquet.enable.dictionary", "false").parquet(
        (folder / "rows").path
    )
    materialized_df = spark.read.schema(rows.schema).parquet((folder / "rows").path)
    _scratch_folder_by_df[materialized_df] = folder
    return materialized_df


def release_materialized(df: DataFrame) -> None:
    """Delete the files behind a :func:`materialize` result early. No-op for other DataFrames."""
    if folder := _scratch_folder_by_df.pop(df, None):
        fs, path = folder._hadoop()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )
