"""File system utilities for individual files on cluster storage.

Locations are resolved using the session's Hadoop configuration. Python workers cannot access
Hadoop's classes, so they open the resolved locations through Arrow's file systems.
"""

import io
import json
import re
import uuid
from collections.abc import Iterable, Sequence
from functools import partial
from typing import BinaryIO

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

UNFINISHED_SUFFIX = ".unfinished"

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def hadoop_path(spark: SparkSession, location: str):
    """Return the location's Hadoop `FileSystem` and `Path` as JVM objects."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = hadoop_path(spark, location)
    return filesystem.exists(path)


def filter_existing(spark: SparkSession, locations: Sequence[str]) -> list[str]:
    """Return the locations that exist. All locations must be on the same file system."""
    if not locations:
        return []
    filesystem = hadoop_path(spark, locations[0])[0]
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    return [
        location for location in locations if filesystem.exists(path_class(location))
    ]


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Move a folder to `new_location`, which must not already exist."""
    filesystem, target = hadoop_path(spark, new_location)
    filesystem.mkdirs(target.getParent())
    if filesystem.exists(target) or not filesystem.rename(
        hadoop_path(spark, location)[1], target
    ):
        raise OSError(f"Could not rename {location} to {new_location}")


def make_folder(spark: SparkSession, location: str) -> None:
    filesystem, path = hadoop_path(spark, location)
    filesystem.mkdirs(path)


def stored_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI that resolves the same way on every node."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def connect(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified location."""
    scheme, host, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", location, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host or ''}/"
    if root not in _connections:
        _connections[root] = fs.FileSystem.from_uri(root)
    filesystem, prefix = _connections[root]
    return filesystem, prefix.rstrip("/") + path


def open_file(location: str) -> NativeFile:
    """Open a qualified location for random-access reading."""
    filesystem, path = connect(location)
    return filesystem.open_input_file(path)


def write_stream_atomically(source: BinaryIO, location: str) -> None:
    """Copy a stream to a qualified location using `write_chunks_atomically`."""
    write_chunks_atomically(iter(partial(source.read, 1 << 20), b""), location)


def write_chunks_atomically(chunks: Iterable[bytes], location: str) -> None:
    """Atomically write chunks of bytes to a file at a qualified location.

    Each attempt writes to its own hidden temporary file, so retried and speculative tasks are safe.
    """
    filesystem, path = connect(location)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}{UNFINISHED_SUFFIX}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as target:
        for chunk in chunks:
            target.write(chunk)
    filesystem.move(temp_path, path)


def list_modification_times(spark: SparkSession, folder: str) -> dict[str, float]:
    """Map each entry's name to its modification time in seconds. Not intended for large folders."""
    filesystem, path = connect(qualify_location(spark, folder))
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return {entry.base_name: (entry.mtime_ns or 0) / 1e9 for entry in entries}


def read_json(spark: SparkSession, location: str):
    """Parse a small JSON file, returning None if it does not exist."""
    try:
        with open_file(qualify_location(spark, location)) as source:
            return json.loads(source.read())
    except FileNotFoundError:
        return None


def write_json(spark: SparkSession, location: str, value: object) -> None:
    write_stream_atomically(
        io.BytesIO(json.dumps(value).encode()), qualify_location(spark, location)
    )
