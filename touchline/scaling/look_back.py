"""Window aggregates over each key's preceding rows that stay exact when a key is too large for one task.

Without skew, these are ordinary windows after a single shuffle. A skewed key is split into segments, and each
segment receives the state it needs from earlier ones: copies of the few preceding rows and running-total offsets.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.scaling.joins import lookup_join
from touchline.scaling.scratch import materialize
from touchline.scaling.segments import (
    IN_MEMORY_INPUT_BYTES,
    SPILLABLE_INPUT_BYTES,
    Segments,
    fits_one_task,
    measure_skew,
)

# Approximate row limit per task when ``counted`` is set, since the task re-sorts its rows with all their aggregates.
# Larger keys are split into segments.
RESORTED_ROWS = 150_000


@dataclass(frozen=True)
class LookBackSpec:
    """Window aggregates to compute for each row within its ``key``. Mapping keys are output column names.

    Attributes:
        key: Window partition columns. Null is treated as a regular value.
        order: Columns that sort a partition ascending, without ties. The first acts as the row's timestamp.
        depth: Window size, in rows, for ``previous`` and ``earlier``.
        previous: Aggregates over the ``depth`` rows immediately preceding the current row.
        earlier: Aggregates over the last ``depth`` rows with strictly earlier timestamps; null if there are none.
        totals: Values to sum over all preceding rows; 0 if there are none.
        least: Values to take the minimum of over the whole partition.
        counted: A boolean column, which must come second in ``order``. Rows where it is false receive the
            ``earlier`` aggregates but are excluded from their frames. Can't be combined with ``previous``.
    """

    key: Sequence[str]
    order: Sequence[str]
    depth: int = 0
    previous: Mapping[str, Column] = field(default_factory=dict)
    earlier: Mapping[str, Column] = field(default_factory=dict)
    totals: Mapping[str, Column] = field(default_factory=dict)
    least: Mapping[str, Column] = field(default_factory=dict)
    counted: str | None = None

    def __post_init__(self):
        if (self.previous or self.earlier) and self.depth < 1:
            raise ValueError(f"Can't look back {self.depth} rows")
        if self.counted and (self.previous or self.order[1] != self.counted):
            raise ValueError(
                "A counted column must come second in the order, and goes with earlier aggregates only"
            )

    def over(self, rows: DataFrame, is_costly: bool = False) -> DataFrame:
        """Add the aggregates to ``rows``. Large input is scanned repeatedly, and materialized first if ``is_costly``."""
        has_large_sort = self.counted and not fits_one_task(rows, IN_MEMORY_INPUT_BYTES)
        if is_costly and (
            has_large_sort or not fits_one_task(rows, SPILLABLE_INPUT_BYTES)
        ):
            rows = materialize(rows)
        if has_large_sort:
            num_partitions = max(
                rows.sparkSession.sparkContext.defaultParallelism,
                math.ceil(rows.count() / RESORTED_ROWS),
            )
            skew = measure_skew(rows, self.key, task_bytes=0, key_rows=RESORTED_ROWS)
        else:
            num_partitions = None
            skew = measure_skew(rows, self.key, SPILLABLE_INPUT_BYTES)
        if skew is None:
            return self._in_windows(rows, num_partitions)
        return self._in_segments(
            rows, Segments(rows, self.key, self.order, skew), num_partitions
        )

    def _in_windows(self, rows: DataFrame, num_partitions: int | None) -> DataFrame:
        window = Window.partitionBy(*self.key).orderBy(*self.order)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        partitioned_df = (
            rows.repartition(num_partitions, *self.key)
            if num_partitions
            else rows.repartition(*self.key)
        )
        rows = partitioned_df.select(
            "*",
            *(
                expr.over(window.rowsBetween(-self.depth, -1)).alias(name)
                for name, expr in self.previous.items()
            ),
            *(
                F.coalesce(F.sum(expr).over(preceding_window), F.lit(0)).alias(name)
                for name, expr in self.totals.items()
            ),
            *(
                F.min(expr).over(full_window).alias(name)
                for name, expr in self.least.items()
            ),
            *([self._closing_state().alias("_state")] if self.earlier else []),
        )
        if not self.earlier:
            return rows
        return (
            rows.withColumn("_state", F.last("_state", True).over(preceding_window))
            .select("*", "_state.*")
            .drop("_state")
        )

    def _closing_state(self) -> Column:
        """Return the ``earlier`` aggregates up to and including the last row of each timestamp; null on other rows."""
        counted_cols = [self.counted] if self.counted else []
        window = Window.partitionBy(*self.key, *counted_cols).orderBy(*self.order)
        frame = window.rowsBetween(1 - self.depth, 0)
        timestamp = F.col(self.order[0])
        is_last_at_timestamp = (
            ~F.lead(timestamp).over(window).eqNullSafe(timestamp) & self._is_counted()
        )
        return F.when(
            is_last_at_timestamp,
            F.struct(
                *(expr.over(frame).alias(name) for name, expr in self.earlier.items())
            ),
        )

    def _is_counted(self) -> Column:
        return F.col(self.counted) if self.counted else F.lit(True)

    def _in_segments(
        self, rows: DataFrame, segments: Segments, num_partitions: int | None
    ) -> DataFrame:
        segmented_df = segments.with_segment(rows, "_segment").withColumn(
            "_own", F.lit(True)
        )
        skewed_df = segments.with_segment(segments.separate(rows)[1], "_segment")
        segment_spec = replace(
            self,
            key=[*self.key, "_segment"],
            totals={
                name: F.when(F.col("_own"), expr) for name, expr in self.totals.items()
            },
        )
        if self.depth:
            segmented_df = segmented_df.unionByName(
                self._carried_rows(skewed_df, segments)
            )
        result_df = segment_spec._in_windows(segmented_df, num_partitions).filter(
            "_own"
        )
        if self.totals or self.least:
            initial_state_df = segments.to_all_tasks(self._openings(skewed_df))
            result_df = lookup_join(
                result_df, initial_state_df, segment_spec.key
            ).withColumns(
                {
                    name: F.expr(f"{name} + coalesce(_opening.{name}, 0)")
                    for name in self.totals
                }
                | {name: F.least(name, f"_opening.{name}") for name in self.least}
            )
        return result_df.select(
            *rows.columns, *self.previous, *self.totals, *self.least, *self.earlier
        )

    def _carried_rows(self, skewed_df: DataFrame, segments: Segments) -> DataFrame:
        """Replicate each segment's trailing rows into the later segments whose window frames include them.

        A segment that ends partway through a timestamp has two tails: its last rows, and the last rows
        before that timestamp. A tail row stays in the frame until ``depth`` more rows have followed it.
        """
        descending_window = Window.partitionBy(
            *self.key, "_segment", "_instant_end"
        ).orderBy(*map(F.desc, self.order))
        counted_df = segments.with_instant_end(
            skewed_df.filter(self._is_counted()), "_instant_end"
        )
        tails_df = counted_df.withColumn(
            "_age", F.row_number().over(descending_window)
        ).filter(F.col("_age") <= self.depth)
        window = Window.partitionBy(*self.key).orderBy(*self.order)

        def get_target_segments(start_col: str) -> Column:
            return F.sequence(
                start_col,
                F.coalesce(F.lead(start_col, self.depth).over(window), "_last_segment"),
            )

        return (
            segments.with_last_segment(tails_df, "_last_segment")
            .withColumn(
                "_targets",
                F.array_union(
                    get_target_segments("_segment"), get_target_segments("_instant_end")
                ),
            )
            .withColumn(
                "_segment", F.explode(F.array_except("_targets", F.array("_segment")))
            )
            .withColumn("_own", F.lit(False))
            .drop("_age", "_instant_end", "_last_segment", "_targets")
        )

    def _openings(self, skewed_df: DataFrame) -> DataFrame:
        """Return each segment's running-total offsets and its key's minima, in at most about ``MAX_SEGMENTS`` rows."""
        segment_stats_df = skewed_df.groupBy(*self.key, "_segment").agg(
            *(F.sum(expr).alias(name) for name, expr in self.totals.items()),
            *(F.min(expr).alias(name) for name, expr in self.least.items()),
        )
        full_window = Window.partitionBy(*self.key)
        preceding_window = full_window.orderBy("_segment").rowsBetween(
            Window.unboundedPreceding, -1
        )
        initial_state = F.struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in self.totals),
            *(F.min(name).over(full_window).alias(name) for name in self.least),
        )
        return segment_stats_df.select(
            *self.key, "_segment", initial_state.alias("_opening")
        )


def number_rows(
    rows: DataFrame, key: Sequence[str], order_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a skew-safe, 1-based ``row_number``, partitioned by ``key`` and ordered by ``order_cols``."""
    return (
        LookBackSpec(key, order_cols, totals={name: F.lit(1)})
        .over(rows)
        .withColumn(name, F.col(name) + 1)
    )
