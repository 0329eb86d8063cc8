"""Weighted dominance sums: for each point, the total weight of points with an earlier time and a lower level.

Ranking in a table that changes over time reduces to this problem, which takes O(n log n) without a self-join.
A group too large for one task is range-partitioned twice: into bands by level and into slabs by time. A point's
sum is then the contribution of its own band plus that of all lower bands, which is computed within its slab.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.scaling.groups import dense_ranks, map_group_batches, encode_sort_keys
from touchline.scaling.scratch import materialize
from touchline.scaling.segments import Segments, measure_skew

# A Python worker holds a whole group, band or slab in memory, so the limit is far lower than for a task that can spill.
MAX_POINTS_IN_MEMORY = 200_000


def compute_dominance_sums(
    points: DataFrame,
    group: Sequence[str],
    time: Sequence[str],
    level: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Sum ``weight`` over the points of the same group with a strictly smaller ``time`` and ``level``.

    Returns each point's ``keep`` columns and its sum as ``dominated``.
    """
    points = materialize(points).withColumn("dominated", F.lit(0))
    skew = measure_skew(points, group, task_bytes=0, key_rows=MAX_POINTS_IN_MEMORY)
    if skew is None:
        return _add_local_sums(points, group, time, level, keep)

    bands = Segments(points, group, level, skew)
    slabs = Segments(points, group, time, skew)
    segmented = slabs.with_segment(bands.with_segment(points, "band"), "slab")
    passthrough_cols = list(
        dict.fromkeys([*group, *time, *keep, "band", "slab", "weight"])
    )
    band_sums = materialize(
        _add_local_sums(segmented, [*group, "band"], time, level, passthrough_cols)
    )
    carry_in = _compute_carry_in_weights(band_sums, group, slabs).withColumn(
        "is_real", F.lit(False)
    )
    slab_points = band_sums.withColumn("is_real", F.lit(True)).unionByName(
        carry_in, allowMissingColumns=True
    )
    totals = _add_local_sums(
        slab_points, [*group, "slab"], ["is_real", *time], ["band"], [*keep, "is_real"]
    )
    return totals.filter("is_real").drop("is_real")


def _compute_carry_in_weights(
    points: DataFrame, group: Sequence[str], slabs: Segments
) -> DataFrame:
    """Return one synthetic point per slab and band, holding the band's cumulative weight over all earlier slabs."""
    cell_weights = points.groupBy(*group, "band", "slab").agg(
        F.sum("weight").alias("net")
    )
    band_window = Window.partitionBy(*group, "band").orderBy("slab")
    return (
        slabs.with_last_segment(cell_weights, "last_slab")
        .filter("slab < last_slab")
        .withColumn("weight", F.sum("net").over(band_window))
        .withColumn("until", F.coalesce(F.lead("slab").over(band_window), "last_slab"))
        .filter("weight != 0")
        .selectExpr(
            *group,
            "band",
            "explode(sequence(slab + 1, until)) AS slab",
            "weight",
            "0 AS dominated",
        )
    )


def _add_local_sums(
    points: DataFrame,
    group: Sequence[str],
    time: Sequence[str],
    level: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Add the dominance sums within each group to ``dominated``. Each group must fit in a single task."""

    def add_batch_sums(table: pa.Table) -> pa.Table:
        group_ids = dense_ranks(*encode_sort_keys(table.select(group)))
        # Rank groups ascending in time and descending in level, so no point dominates one in another group.
        times = dense_ranks(group_ids, *encode_sort_keys(table.select(time)))
        levels = dense_ranks(-group_ids, *encode_sort_keys(table.select(level)))
        sums = earlier_and_lower(times, levels, table["weight"].to_numpy())
        return table.select(keep).append_column(
            "dominated", [table["dominated"].to_numpy() + sums]
        )

    projected = points.select(
        *dict.fromkeys([*group, *time, *level, *keep, "weight", "dominated"])
    )
    return map_group_batches(
        projected,
        group,
        add_batch_sums,
        projected.selectExpr(*keep, "bigint(dominated) AS dominated").schema,
    )


def earlier_and_lower(
    times: np.ndarray, levels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute dominance sums in memory. ``times`` and ``levels`` must be ranks.

    Levels are processed from the most significant bit down, as in a wavelet matrix. Points that share the higher
    bits are contiguous and in time order, and each one with the current bit set accumulates the weight of the
    preceding ones with that bit unset.
    """
    order = np.argsort(times * len(levels) - levels)
    sums = np.zeros(len(order), dtype=np.int64)
    positions = np.arange(len(order))
    for bit in reversed(range(int(levels.max()).bit_length())):
        prefixes = levels[order] >> bit
        is_high = (prefixes & 1).astype(bool)
        low_weights = np.where(is_high, 0, weights[order])
        exclusive_sums = np.cumsum(low_weights) - low_weights
        run_starts = np.maximum.accumulate(
            np.where(np.diff(prefixes >> 1, prepend=-1) != 0, positions, 0)
        )
        high_indices = order[is_high]
        sums[high_indices] += (exclusive_sums - exclusive_sums[run_starts])[is_high]
        order = np.concatenate([order[~is_high], high_indices])
    return sums
