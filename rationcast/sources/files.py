"""File system utilities built on the Hadoop FileSystem API."""

import json
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or folder, with its modification time in milliseconds."""

    path: str
    name: str
    modified: int
    is_folder: bool


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute, percent-encoded URI without a trailing slash."""
    return _resolve(spark, path)[1].toUri().toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the files and folders that match a glob pattern, sorted by path."""
    file_system, hadoop_path = _resolve(spark, pattern)
    entries = []
    for status in file_system.globStatus(hadoop_path) or ():
        path = status.getPath().toString()
        entries.append(
            FileEntry(
                path,
                path.rpartition("/")[2],
                status.getModificationTime(),
                status.isDirectory(),
            )
        )
    return sorted(entries)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value to a new JSON file. Dates are serialized as ISO strings."""
    write_bytes(spark, path, json.dumps(value, indent=2, default=str).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by `write_json`."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder under `parent` that Spark readers ignore, and delete it on exit."""
    file_system, folder = _resolve(spark, f"{parent}/_draft-{uuid4().hex}")
    file_system.mkdirs(folder)
    try:
        yield folder.toString()
    finally:
        file_system.delete(folder, True)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if `path` exists, so that output is never overwritten."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and is left as it is")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not exist."""
    require_path_absent(spark, target)
    file_system, target_path = _resolve(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path and, on success, publish it to `target` with a single rename.

    A failed or interrupted job therefore leaves no partial output at `target`.
    """
    require_path_absent(spark, target)
    with temporary_folder(
        spark, _resolve(spark, target)[1].getParent().toString()
    ) as folder:
        staging_path = f"{folder}/result"
        yield staging_path
        move(spark, staging_path, target)
