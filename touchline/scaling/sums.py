"""Distributed element-wise sum of one large array per task, without collecting all the arrays on one node."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Arrays are shuffled in chunks of this many values, which are partitioned across the reduce tasks.
VALUES_PER_CHUNK = 2**15


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    min_rows: int = 1,
) -> np.ndarray:
    """Apply ``batch_fn`` to every batch of ``df`` and sum the resulting arrays of length ``size`` element-wise.

    Batches within a partition are concatenated until they reach ``min_rows`` rows.
    """
    num_chunks = math.ceil(size / VALUES_PER_CHUNK)
    num_reducers = min(num_chunks, df.sparkSession.sparkContext.defaultParallelism)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = np.array_split(
            sum(map(batch_fn, _coalesce_batches(batches, min_rows)), np.zeros(size)),
            num_chunks,
        )
        yield pa.record_batch(
            {
                "piece": np.arange(num_chunks, dtype=np.int32),
                "sums": [chunk.tobytes() for chunk in chunks],
            }
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for chunk_id, sums in zip(batch["piece"].to_numpy(), batch["sums"]):
                totals[chunk_id] = totals.get(chunk_id, 0) + np.frombuffer(
                    sums.as_buffer()
                )
        yield from (
            pa.record_batch({"piece": [chunk_id], "sums": [sums.tobytes()]})
            for chunk_id, sums in totals.items()
        )

    partial_sums_df = df.mapInArrow(compute_partial_sums, "piece int, sums binary")
    shuffled_df = partial_sums_df.repartitionById(
        num_reducers, partial_sums_df["piece"] % num_reducers
    )
    chunk_totals = sorted(
        shuffled_df.mapInArrow(merge_partial_sums, partial_sums_df.schema).collect()
    )
    return (
        np.concatenate([np.frombuffer(sums) for _, sums in chunk_totals])
        if chunk_totals
        else np.zeros(size)
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= min_rows:
            yield pa.concat_batches(buffer) if len(buffer) > 1 else batch
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)
