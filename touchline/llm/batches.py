"""Apply vectorized functions to text in size-bounded Arrow batches, passing the other columns through."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from touchline.functions.columns import named

# Target bytes of text per slice. Vectorized functions need roughly 30 times their input size in memory.
SLICE_BYTES = 2 * 2**20

BatchFunction = Callable[[pa.Array], Sequence]


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the raw UTF-8 bytes of each text without decoding them."""
    return texts.cast(pa.large_binary()).to_pylist()


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ``(start, stop)`` ranges, each totaling at most ``limit`` plus one item's size."""
    range_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: int | str
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``SLICE_BYTES`` of a non-null column. Oversized values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_numpy()
        yield from (
            batch.slice(start, stop - start)
            for start, stop in split_by_size(sizes, SLICE_BYTES)
        )


def append_computed_columns(
    df: DataFrame,
    value: Column,
    make_batch_fn: Callable[[], BatchFunction],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``, computed from a non-null string or binary ``value``.

    Each task calls ``make_batch_fn`` once. The resulting function takes the values of one batch slice and returns
    one array or list per new column. As with ``withColumn``, new columns replace existing ones with the same name.
    """
    new_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in new_schema]
    passthrough_fields = [
        field for field in df.schema if field.name.lower() not in new_schema.names
    ]
    output_names = [field.name for field in passthrough_fields] + new_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_fn = None
        for batch in slice_batches(batches, len(passthrough_fields)):
            batch_fn = batch_fn or make_batch_fn()
            *columns, values = batch.columns
            columns += [
                pa.array(column, dtype)
                for column, dtype in zip(batch_fn(values), arrow_types, strict=True)
            ]
            yield pa.record_batch(columns, output_names)

    selected_df = df.select(
        *(named(field.name) for field in passthrough_fields),
        value.alias(new_schema.names[0]),
    )
    positional_df = selected_df.toDF(
        *(f"column_{index}" for index in range(len(passthrough_fields) + 1))
    )
    return positional_df.mapInArrow(
        process_batches, StructType([*passthrough_fields, *new_schema])
    )


def filter_by_computed_columns(
    docs: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    condition: Column,
    reads: Sequence[str],
) -> DataFrame:
    """Filter ``docs`` on columns added by ``operator``, returning only the original columns.

    Columns not listed in ``reads`` are temporarily aliased to avoid name collisions with the added columns.
    """
    aliases = [
        name if name.lower() in reads else f"_carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return (
        operator(docs.toDF(*aliases))
        .where(condition)
        .select(*aliases)
        .toDF(*docs.columns)
    )


def to_list_array(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.LargeListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.LargeListArray.from_arrays(
        np.append(0, np.cumsum(lengths, dtype=np.int64)), values
    )


def pack_token_ids(offsets: np.ndarray, ids: np.ndarray) -> pa.LargeBinaryArray:
    """Pack the token IDs between consecutive offsets as little-endian uint32, the format trainers memory-map."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int64)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
