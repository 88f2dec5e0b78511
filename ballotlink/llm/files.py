"""Helpers for reading and writing binary files on shared storage from Spark tasks."""

import re
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from ballotlink.errors import JobError
from ballotlink.sources.folders import Location


class CorruptFileError(JobError):
    """Raised when a file's contents do not match its framing or checksums."""


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), string.punctuation)
    )


def create_output_dir(spark: SparkSession, output_dir: str) -> Location:
    """Create an output directory. A non-empty one raises ``JobError`` and is never cleared."""
    location = Location(spark, output_dir)
    if location.find("*"):
        raise JobError(f"the output folder {output_dir} is not empty")
    location.make_folder()
    return location


def get_part_filename(suffix: str) -> str:
    """Return this task's part file name, which is stable across retries and sorts by partition."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def creating(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename it on success, so failed tasks expose no partial output."""
    filesystem, dir_path = _resolve_uri(folder_uri)
    temp_path = f"{dir_path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{dir_path}/{name}")


def file_exists(uri: str) -> bool:
    """Return whether a file exists at ``uri``."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.get_file_info(path).is_file


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)
