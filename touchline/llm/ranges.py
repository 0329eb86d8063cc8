"""Range-partition sorted keys so that operations on adjacent rows can run in parallel."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_RANGE = 2_000
# Caps the number of range bounds collected to the driver. Beyond this limit, ranges get larger instead.
MAX_RANGES = 100_000


def assign_key_ranges(
    keys_df: DataFrame, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Range-partition a single non-null column, returning each ``key`` with its ``range`` id.

    Ranges have roughly equal row counts regardless of how the keys cluster. Evaluate the result only once, since
    the sampled range bounds can change between evaluations.
    """
    parallelism = keys_df.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(
        max(math.ceil(keys_df.count() / rows_per_range), parallelism), MAX_RANGES
    )
    return (
        keys_df.toDF("key")
        .repartitionByRange(n_ranges, "key")
        .withColumn("range", F.spark_partition_id())
    )


def compute_range_bounds(
    keys_df: DataFrame, rows_per_range: int = ROWS_PER_RANGE
) -> list[tuple]:
    """Return the minimum and maximum key of each range, in sorted order.

    A task given one range plus the rows immediately before and after it can access both neighbors of every row in
    the range.
    """
    bounds_df = (
        assign_key_ranges(keys_df, rows_per_range)
        .groupBy("range")
        .agg(F.min("key"), F.max("key"))
    )
    return sorted((min_key, max_key) for _, min_key, max_key in bounds_df.collect())
