"""File and folder utilities for any Hadoop-compatible file system."""

import os
import uuid
from contextlib import AbstractContextManager, closing

from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from touchline.session import session_settings

_ARROW_URI_SCHEMES = ("file:", "s3:", "s3a:", "gs:", "hdfs:")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a Spark path, and the path within it. Unlike Hadoop's, it works on executors."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def opens_in_tasks(qualified_path: str) -> bool:
    """Return whether :func:`resolve_arrow_path` supports the URI scheme of a fully qualified path."""
    return qualified_path.startswith(_ARROW_URI_SCHEMES)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits parallel file listing to one task per core instead of one per path."""
    cores = str(spark.sparkContext.defaultParallelism)
    return session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}
    )


def recursive_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Return a recursive reader that treats ``path`` as a glob pattern only if the literal path doesn't exist."""
    return spark.read.options(
        recursiveFileLookup=True, __globPaths__=not exists(spark, path)
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the non-empty files at or below ``path``, with ``path``, ``length`` and a lazily read ``content`` column."""
    with limit_listing_parallelism(spark):
        return recursive_reader(spark, path).load(
            path, "binaryFile", ignoreMissingFiles=True
        )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` as Spark reports it: absolute and with a URI scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_completed_folders(
    spark: SparkSession, path: str, marker: str = "_SUCCESS"
) -> list[str]:
    """Return the sorted names of the direct subfolders that contain the ``marker`` of a completed Spark write."""
    file_system, pattern = resolve_hadoop_path(spark, f"{path}/*/{marker}")
    marker_files = (
        status.getPath().toString() for status in file_system.globStatus(pattern) or []
    )
    return sorted(
        file.removesuffix(f"/{marker}").rpartition("/")[2] for file in marker_files
    )


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names directly in ``folder`` that start with ``prefix``; empty if the folder is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(
        name
        for status in statuses
        if (name := status.getPath().getName()).startswith(prefix)
    )


def get_subfolder_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each direct subfolder of ``folder``, keyed by name."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    subfolders = (
        status.getPath()
        for status in file_system.listStatus(hadoop_path)
        if status.isDirectory()
    )
    return {
        path.getName(): file_system.getContentSummary(path).getLength()
        for path in subfolders
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_tail(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` bytes from the end of a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        stream.seek(max(file_system.getFileStatus(hadoop_path).getLen() - num_bytes, 0))
        return bytes(stream.readAllBytes())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. ``target`` must not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not write {target}")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)
