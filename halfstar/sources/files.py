"""Hadoop FileSystem helpers for operations the DataFrame API lacks. They work on any storage Spark can access."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """List the names of the direct children of `directory`, or return an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.create(hadoop_path, False).close()


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a randomly named directory under `parent` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/halfstar-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Like `create_temporary_folder`, but delete the directory as soon as the block completes."""
    path = create_temporary_folder(spark, parent)
    file_system, hadoop_path = _resolve_path(spark, path)
    yield path
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def reserve_path(spark: SparkSession, path: str) -> Callable[[], None]:
    """Check that `path` does not exist yet and return a callback that deletes whatever the caller writes there."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    return lambda: file_system.delete(hadoop_path, True)
