"""Range partitioning of skewed keys into ordered segments that each fit in one task.

A small sample detects whether any key is too large. If so, a second sample provides split points for those keys.
Sampling only affects how the work is partitioned: results are the same for any split points.
"""

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.scaling.joins import fits_broadcast, lookup_join
from touchline.scaling.scratch import materialize

TASK_ROWS_CONFIG_KEY = "spark.touchline.taskRows"
# One task processes this many rows in seconds, which is faster than splitting them.
DEFAULT_TASK_ROWS = 1_000_000
# Skip sampling when the whole input fits in one task: one file split if the task can spill, less otherwise.
SPILLABLE_INPUT_BYTES = 128 * 2**20
IN_MEMORY_INPUT_BYTES = 32 * 2**20
# Segments are enlarged to stay within this count, which bounds the sample size and the broadcast split points.
MAX_SEGMENTS = 1_000_000
SAMPLES_PER_SEGMENT = 32
# Each level of the search tree over split points resolves this many bits of the segment number.
BITS_PER_LEVEL = 5
SKEW_CACHE_SIZE = 64

_UNKNOWN_BYTES = 2**63 - 1


def task_rows(rows: DataFrame, default: int = DEFAULT_TASK_ROWS) -> int:
    """Return the maximum rows of one key per task from the session config, or ``default`` if unset."""
    return int(rows.sparkSession.conf.get(TASK_ROWS_CONFIG_KEY, str(default)))


@dataclass(frozen=True)
class SkewEstimate:
    """Target segment size and estimated size of the largest key, in rows, for a skewed table."""

    segment_rows: int
    largest_key_rows: int


def fits_one_task(rows: DataFrame, task_bytes: int) -> bool:
    """Return whether the input of ``rows`` is small enough to skip skew detection."""
    return (
        task_rows(rows) >= DEFAULT_TASK_ROWS and _max_source_bytes(rows) <= task_bytes
    )


def measure_skew(
    rows: DataFrame,
    key: Sequence[str],
    task_bytes: int = IN_MEMORY_INPUT_BYTES,
    key_rows: int = DEFAULT_TASK_ROWS,
) -> SkewEstimate | None:
    """Estimate key skew, or return ``None`` if every key is within the task row limit (``key_rows`` by default).

    Estimates are cached per table and key, even if the other columns of ``rows`` differ between calls.
    """
    if fits_one_task(rows, task_bytes):
        return None
    keys = rows.select(*key)
    plan_hash = keys._jdf.queryExecution().optimizedPlan().semanticHash()
    return _estimate_skew_from_sample(
        _SkewCacheKey(keys, plan_hash, _max_source_bytes(keys)),
        task_rows(rows, key_rows),
    )


@dataclass(frozen=True)
class _SkewCacheKey:
    """Cache key for a table's key columns, compared by query plan hash and input size."""

    rows: DataFrame = field(compare=False)
    plan_hash: int
    input_bytes: int


@functools.lru_cache(SKEW_CACHE_SIZE)
def _estimate_skew_from_sample(keys: _SkewCacheKey, limit: int) -> SkewEstimate | None:
    # Target half the limit, since sampling makes segment sizes vary.
    target_rows = math.ceil(limit / 2)
    fraction = min(1.0, SAMPLES_PER_SEGMENT / target_rows)
    key_sizes_df = (
        keys.rows.sample(fraction, seed=0)
        .groupBy(*keys.rows.columns)
        .agg((F.count("*") / fraction).alias("size"))
    )
    rows_to_split, max_key_rows = (
        key_sizes_df.filter(F.col("size") >= target_rows)
        .selectExpr("sum(size)", "max(size)")
        .first()
    )
    if max_key_rows is None or max_key_rows <= limit:
        return None
    return SkewEstimate(
        max(target_rows, math.ceil(rows_to_split / MAX_SEGMENTS)),
        math.ceil(max_key_rows),
    )


def _max_source_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest source of ``rows``. Spark reports a huge value for unknown sizes."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def max_file_source_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest source of ``rows``, or 0 unless all sources are files of known size."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    if any(
        sources.apply(i).nodeName() != "LogicalRelation" for i in range(sources.size())
    ):
        return 0
    return size_bytes if (size_bytes := _max_source_bytes(rows)) < _UNKNOWN_BYTES else 0


class Segments:
    """Split points that range-partition a table's skewed keys by ``order_cols``.

    Segments are numbered from 0 within each key. A key without split points has only segment 0.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        order_cols: Sequence[str],
        skew: SkewEstimate,
    ):
        self.key, self.order = list(key), list(order_cols)
        # Reserve enough bits for twice the expected segment count of the largest key.
        self._bits = (2 * skew.largest_key_rows // skew.segment_rows).bit_length()
        stride = min(SAMPLES_PER_SEGMENT, skew.segment_rows)
        self._cuts = materialize(
            rows.select(*key, F.struct(*order_cols).alias("cut"))
            .sample(stride / skew.segment_rows, seed=0)
            .withColumn(
                "place", F.row_number().over(Window.partitionBy(*key).orderBy("cut"))
            )
            .filter(f"place % {stride} = 0")
            .selectExpr(*key, "cut", f"int(place DIV {stride}) AS number")
            .filter(F.col("number") < 2**self._bits)
        )
        self._are_few = fits_broadcast(self._cuts)

    def to_all_tasks(self, per_segment_df: DataFrame) -> DataFrame:
        """Broadcast a table with a key and a few values per segment, unless the split points are too large."""
        return F.broadcast(per_segment_df) if self._are_few else per_segment_df

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those whose key has no split points and those whose key has some."""
        skewed_keys_df = self.to_all_tasks(
            self._cuts.filter("number = 1").select(*self.key)
        )
        return lookup_join(rows, skewed_keys_df, self.key, "left_anti"), lookup_join(
            rows, skewed_keys_df, self.key, "left_semi"
        )

    def with_segment(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's segment number."""
        return self._count_cuts(rows, name, self.order)

    def with_instant_end(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the number of the last segment that can contain each row's value of the first order column."""
        return self._count_cuts(rows, name, self.order[:1])

    def with_last_segment(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the last segment number of each row's key."""
        last_segments_df = self._cuts.groupBy(*self.key).agg(
            F.max("number").alias(name)
        )
        return lookup_join(rows, self.to_all_tasks(last_segments_df), self.key).fillna(
            0, [name]
        )

    def _count_cuts(
        self, rows: DataFrame, name: str, order_cols: Sequence[str]
    ) -> DataFrame:
        """Count the split points at or before each row by ``order_cols``, using a search tree.

        Each level is one broadcast join that gives a row a short array to binary search, however large its key is.
        """
        rows = rows.withColumns({name: F.lit(0), "_sought": F.struct(*order_cols)})
        for low_bit in reversed(range(0, self._bits, BITS_PER_LEVEL)):
            bits = range(low_bit, min(low_bit + BITS_PER_LEVEL, self._bits))
            stride, span = 2**bits.start, 2**bits.stop
            nodes_df = self._tree_level(stride, span, order_cols).withColumnRenamed(
                "start", name
            )
            rows = lookup_join(rows, self.to_all_tasks(nodes_df), [*self.key, name])
            for step in (2**bit for bit in reversed(bits)):
                candidate_sql = (
                    f"get(_cuts, int(({name} % {span} + {step}) DIV {stride}) - 1)"
                )
                rows = rows.withColumn(
                    name, F.expr(f"{name} + IF({candidate_sql} <= _sought, {step}, 0)")
                )
            rows = rows.drop("_cuts")
        return rows.drop("_sought")

    def _tree_level(
        self, stride: int, span: int, order_cols: Sequence[str]
    ) -> DataFrame:
        """Collect every ``stride``-th split point inside each range of ``span`` segments beginning at ``start``."""
        split_point = F.struct(
            *(F.col("cut")[column].alias(column) for column in order_cols)
        )
        return (
            self._cuts.filter(f"number % {stride} = 0 AND number % {span} > 0")
            .groupBy(*self.key, F.expr(f"number - number % {span} AS start"))
            .agg(F.sort_array(F.collect_list(split_point)).alias("_cuts"))
        )
