"""Isotonic regression per key, including skewed keys with too many points for one task.

The pool adjacent violators algorithm (PAVA) yields the same steps in any merge order. A skewed key is therefore
pooled within segments first, which reduces a segment of n points to about the cube root of n steps.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.scaling.groups import dense_ranks, map_group_batches, encode_sort_keys
from touchline.scaling.look_back import LookBackSpec
from touchline.scaling.scratch import materialize
from touchline.scaling.segments import Segments, measure_skew


def fit_isotonic_steps(
    points_df: DataFrame, key: Sequence[str], x_col: str, label_col: str
) -> DataFrame:
    """Fit a non-decreasing least-squares function of ``x_col`` to the boolean ``label_col`` for each key.

    The fit is returned as steps from ``low`` to ``high``, each with the value ``hits`` divided by ``points``.
    """
    counts = F.count("*").alias("points"), F.count_if(label_col).alias("hits")
    steps = materialize(
        points_df.groupBy(*key, F.col(x_col).alias("low"))
        .agg(*counts)
        .withColumn("high", F.col("low"))
    )
    if skew := measure_skew(steps, key):
        segmented_df = Segments(steps, key, ["low"], skew).with_segment(
            steps, "segment"
        )
        steps = _pool_steps_by_key(segmented_df, [*key, "segment"]).drop("segment")
    return _pool_steps_by_key(steps, key)


def interpolate(
    df: DataFrame,
    steps: DataFrame,
    key: Sequence[str],
    x_col: str,
    id_col: str,
    output_col: str,
) -> DataFrame:
    """Add the fitted value at ``x_col``: linear between steps, clamped at the ends, null if the key has no steps.

    Rows and steps are sorted together as an as-of join, so each row matches one step however many its key has.
    """
    step_window = Window.partitionBy(*key).orderBy("low")
    step = F.struct("low", "high", (F.col("hits") / F.col("points")).alias("value"))
    start = F.when(F.row_number().over(step_window) > 1, F.col("low")).otherwise(
        float("-inf")
    )
    boundaries_df = steps.select(
        *key,
        start.alias(x_col),
        step.alias("_step"),
        F.lead(step).over(step_window).alias("_next"),
    )
    combined_df = df.unionByName(boundaries_df, allowMissingColumns=True).withColumn(
        "_is_step", F.col("_step").isNotNull()
    )
    as_of_aggs = {"_below": F.last("_step"), "_above": F.last("_next")}
    value_sql = f"""CASE WHEN _above IS NULL OR {x_col} <= _below.high THEN _below.value WHEN {x_col} = _above.low THEN _above.value
        ELSE _below.value + (_above.value - _below.value) * (({x_col} - _below.high) / (_above.low - _below.high)) END"""
    matched_df = LookBackSpec(
        key, [x_col, "_is_step", id_col], 1, earlier=as_of_aggs, counted="_is_step"
    ).over(combined_df)
    return matched_df.filter("NOT _is_step").select(
        *df.columns, F.expr(value_sql).alias(output_col)
    )


def _pool_steps_by_key(steps: DataFrame, key: Sequence[str]) -> DataFrame:
    return map_group_batches(
        steps, key, partial(_pool_adjacent_violators, key), steps.schema
    )


def _pool_adjacent_violators(key: Sequence[str], steps: pa.Table) -> pa.Table:
    group_ids = dense_ranks(*encode_sort_keys(steps.select(key)))
    order = np.lexsort((steps["low"].to_numpy(), group_ids))
    steps, blocks = steps.take(order), []
    rows = zip(
        group_ids[order].tolist(),
        steps["points"].to_numpy().tolist(),
        steps["hits"].to_numpy().tolist(),
    )
    for start, (group_id, points, hits) in enumerate(rows):
        while (
            blocks
            and blocks[-1][0] == group_id
            and blocks[-1][3] * points >= hits * blocks[-1][2]
        ):
            _, start, prev_points, prev_hits = blocks.pop()
            points = points + prev_points
            hits = hits + prev_hits
        blocks.append((group_id, start, points, hits))
    _, starts, points, hits = np.array(blocks).T
    pooled = {
        "points": points,
        "hits": hits,
        "high": steps["high"].take(np.append(starts[1:], len(steps)) - 1),
    }
    return pa.table(
        {
            name: pooled[name] if name in pooled else steps[name].take(starts)
            for name in steps.column_names
        }
    )
