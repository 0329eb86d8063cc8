"""Running counts over streams that may contain duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.scaling.scratch import materialize
from touchline.sources.keyed_table import KeyedTable


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update output mode.

    ``dropDuplicates`` would shuffle every copy of a row to one task, whereas partial aggregation merges them
    before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp, which is preserved on replay.
    """
    is_new = F.min("_batch") == F.max("_batch")
    flagged = (
        df.withColumn("_batch", F.current_timestamp())
        .groupBy(*df.columns)
        .agg(is_new.alias("_is_new"))
    )
    return flagged.filter("_is_new").drop("_is_new")


def increment_counts(
    table: KeyedTable, increments: DataFrame, version: int
) -> DataFrame:
    """Add ``increments`` to the counts stored before ``version`` and return the totals for the affected keys."""
    key_columns = list(table.key)
    sum_exprs = [
        F.sum(name).alias(name)
        for name in increments.columns
        if name not in key_columns
    ]
    deltas = materialize(increments.groupBy(*key_columns).agg(*sum_exprs))
    existing = (
        table.read(before=version, around=deltas)
        .join(deltas, key_columns, "left_semi")
        .select(*deltas.columns)
    )
    return deltas.union(existing).groupBy(*key_columns).agg(*sum_exprs)
