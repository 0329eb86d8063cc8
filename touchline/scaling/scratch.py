"""Intermediate tables in the cluster's shared checkpoint directory.

Each table gets a new, randomly named directory. Only these directories are ever deleted, by the run that created them.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from touchline.session import write_parquet
from touchline.sources.files import resolve_hadoop_path, list_names


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path inside the folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _create_local_temp_dir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@functools.cache
def _create_local_temp_dir() -> str:
    return f"file:{Path(tempfile.mkdtemp(prefix='touchline-')).as_posix()}"


class ScratchTable:
    """A DataFrame materialized as a temporary table that survives executor loss and is deleted on application exit."""

    def __init__(self, rows: DataFrame, **options: object):
        spark = rows.sparkSession
        path = scratch_path(spark, "scratch")
        write_parquet(rows, path, **options)
        self.rows = spark.read.schema(rows.schema).parquet(path)
        self._file_system, self._own_folder = resolve_hadoop_path(spark, path)
        self._file_system.deleteOnExit(self._own_folder)

    def advance(self, rows: DataFrame) -> "ScratchTable":
        """Materialize the next iteration's state, which may be derived from this table, then delete this table."""
        next_table = ScratchTable(rows)
        self.discard()
        return next_table

    def discard(self) -> None:
        """Delete the table immediately."""
        self._file_system.delete(self._own_folder, True)
        self._file_system.cancelDeleteOnExit(self._own_folder)


class PartitionedScratchTable(Sequence[DataFrame]):
    """A temporary table partitioned by ``partition_col``, so each partition can be read without scanning the others.

    It is deleted on application exit. ``options`` are passed to the Parquet writer.
    """

    def __init__(self, rows: DataFrame, partition_col: str, **options: object):
        self._spark = rows.sparkSession
        self._schema = rows.drop(partition_col).schema
        path = scratch_path(self._spark, "portions")
        write_parquet(rows, path, partition_by=[partition_col], **options)
        self._folders = [
            f"{path}/{name}"
            for name in list_names(self._spark, path, f"{partition_col}=")
        ]
        file_system, table_dir = resolve_hadoop_path(self._spark, path)
        file_system.deleteOnExit(table_dir)

    def __len__(self) -> int:
        return len(self._folders)

    def __getitem__(self, place: int) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._folders[place])


_scratch_scope: ContextVar[list[ScratchTable]] = ContextVar("scratch_scope")


def materialize(rows: DataFrame, **options: object) -> DataFrame:
    """Truncate the lineage of ``rows`` with a :class:`ScratchTable`. ``options`` are passed to the Parquet writer."""
    table = ScratchTable(rows, **options)
    _scratch_scope.get([]).append(table)
    return table.rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables :func:`materialize` created in the block. Streams need this for every micro-batch."""
    tables = []
    token = _scratch_scope.set(tables)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for table in tables:
            table.discard()
