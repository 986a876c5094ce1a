"""Hadoop FileSystem helpers that handle local paths and object stores uniformly."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Use a custom completion marker because Spark's _SUCCESS marker can be disabled on a cluster.
COMPLETE_MARKER = "_COMPLETE"


def join(directory: str, *parts: str) -> str:
    """Join path components onto ``directory``."""
    return "/".join([str(directory).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def has_data(spark: SparkSession, location: str) -> bool:
    """Return whether an existing path is or contains an entry that is not hidden from Spark."""
    fs, path = _resolve_hadoop_path(spark, location)
    entries = fs.listStatusIterator(path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def compute_fingerprint(spark: SparkSession, locations: Iterable[str]) -> int | None:
    """Hash the file metadata under ``locations`` to detect added, removed or rewritten files."""
    existing_locations = [location for location in locations if exists(spark, location)]
    files = spark.read.load(
        existing_locations, format="binaryFile", recursiveFileLookup=True
    )
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, creating parent directories as needed."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def touch(spark: SparkSession, location: str) -> None:
    """Write an empty file, creating parent directories as needed."""
    write_text(spark, location, "")


@contextmanager
def working_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Yield a unique temporary path under ``parent`` and delete it recursively on exit."""
    temp_dir = join(parent, f"{purpose}-{uuid.uuid4().hex}")
    try:
        yield temp_dir
    finally:
        fs, path = _resolve_hadoop_path(spark, temp_dir)
        fs.delete(path, True)


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Write the completion marker to indicate that ``directory`` is fully written."""
    touch(spark, join(directory, COMPLETE_MARKER))


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` was marked complete and has not been overwritten since."""
    return exists(spark, join(directory, COMPLETE_MARKER))


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(_resolve_hadoop_path(spark, source)[1], path):
        raise OSError(f"Could not rename {source} to {target}")


@contextmanager
def replacing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``location`` when the block succeeds.

    If the block fails, ``location`` is left unchanged. Otherwise its previous contents are kept as
    a timestamped backup in the sibling ``_earlier`` directory.
    """
    parent, _, name = location.rpartition("/")
    version = f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex}"
    backup_path = join(parent, "_earlier", name, version)
    with working_folder(spark, join(parent, "_drafts"), "table") as staging_dir:
        yield staging_dir
        mark_complete(spark, staging_dir)
        try:
            if exists(spark, location):
                _rename(spark, location, backup_path)
            _rename(spark, staging_dir, location)
        except BaseException:
            if exists(spark, backup_path) and not exists(spark, location):
                _rename(spark, backup_path, location)
            raise
