"""Helpers for partitioning and caching rows, and for running vectorized code over many small groups at once."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Approximate upper bound on the cached rows per task in an iterative job.
CACHED_ROWS_PER_TASK = 2_000_000


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan evenly across all cores, unless it already has at least one partition per core.

    Use this for work that is expensive relative to its input size. HTML, for example, compresses so well that a
    single file split can take minutes to parse.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if rows.rdd.getNumPartitions() >= cores else rows.repartition(cores)


def repartition_by_key(rows: DataFrame, *key: str | Column) -> DataFrame:
    """Repartition by key, passing the session's shuffle partition count explicitly so AQE does not coalesce."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


@contextmanager
def kept_by(rows: DataFrame, key: Sequence[str]) -> Iterator[DataFrame]:
    """Cache rows partitioned and sorted by ``key``, so that repeated joins shuffle only the other side.

    ``rows`` should be materialized, since partitions lost with an executor are recomputed from it.
    """
    cached = repartition_by_key(rows, *key).sortWithinPartitions(*key).persist()
    try:
        # Spark only knows the partitioning of a cached table once the cache is populated.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


@contextmanager
def kept_evenly(
    rows: DataFrame, key: str, prepare: Callable[[DataFrame], DataFrame] | None = None
) -> Iterator[DataFrame]:
    """Cache materialized rows, partitioned by a unique ``key`` to balance each iteration across all cores.

    ``prepare`` optionally transforms the repartitioned rows before they are cached.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    partitioned = rows.repartition(
        cores * max(1, math.ceil(rows.count() / (cores * CACHED_ROWS_PER_TASK))), key
    )
    cached = (prepare(partitioned) if prepare else partitioned).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def map_group_batches(
    rows: DataFrame,
    key: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to Arrow tables that each contain one or more complete groups, in no particular order.

    Unlike ``applyInArrow``, this incurs the Python overhead once per batch instead of once per group. A task
    holds one batch and one group in memory at a time, so the caller must bound the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in align_batches_to_groups(batches):
            yield from func(
                pa.Table.from_batches(chunk).drop_columns("_group").combine_chunks()
            ).to_batches()

    hashed = rows.withColumn("_group", F.xxhash64(*key))
    return (
        hashed.repartition("_group")
        .sortWithinPartitions("_group")
        .mapInArrow(process_partition, schema)
    )


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Rechunk batches so that consecutive rows with the same ``_group`` stay in the same chunk."""
    pending, current_group = [], None
    for batch in batches:
        group_ids = batch["_group"].to_numpy()
        if group_ids[-1] != current_group:
            current_group = group_ids[-1]
            group_start = (
                int(np.flatnonzero(group_ids != current_group).max(initial=-1)) + 1
            )
            if pending or group_start:
                yield [*pending, batch.slice(0, group_start)]
            pending, batch = [], batch.slice(group_start)
        pending.append(batch)
    if pending:
        yield pending


def encode_sort_keys(keys: pa.Table) -> list[np.ndarray]:
    """Encode each column and struct field as order-preserving integers, with nulls first."""
    while any(pa.types.is_struct(column.type) for column in keys.columns):
        keys = keys.flatten()
    encoded = (
        column.combine_chunks().dictionary_encode(null_encoding="encode")
        for column in keys.columns
    )
    return [
        np.argsort(pc.sort_indices(array.dictionary, null_placement="at_start"))[
            array.indices
        ]
        for array in encoded
    ]


def dense_ranks(*columns: np.ndarray) -> np.ndarray:
    """Return zero-based dense ranks, ordering rows lexicographically by the given integer columns.

    Columns are packed into one 64-bit key for as long as they fit, so a single sort is usually enough.
    """

    def rank_values(values: np.ndarray) -> np.ndarray:
        return np.unique(values, return_inverse=True)[1]

    key = np.zeros(len(columns[0]), dtype=np.int64)
    for column in columns:
        digits = (
            column - column.min()
            if int(column.max()) - int(column.min()) < 2**31
            else rank_values(column)
        )
        base = int(digits.max()) + 1
        key = (
            key if (int(key.max()) + 1) * base < 2**63 else rank_values(key)
        ) * base + digits
    return rank_values(key)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), -1 if len(lists) else 0)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of :func:`lists_to_matrix`."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value, which Spark transfers without per-element overhead."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def from_bytes(values: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of :func:`matrix_to_binary` into a matrix. Requires at least one row."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    start, stop = np.frombuffer(offsets, np.int32, values.offset + len(values) + 1)[
        [values.offset, -1]
    ]
    return np.frombuffer(data[start:stop], dtype).reshape(len(values), -1)
