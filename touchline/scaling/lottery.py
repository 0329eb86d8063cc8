"""Exact-size random sampling without sorting or shuffling the rows."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Right shift applied to the hashes in each radix selection pass. Each pass examines up to 12 more bits.
_RADIX_SHIFTS = (52, 40, 28, 16, 4, 0)


def ticket(row_id: Column | str, seed: int, salt: str) -> Column:
    """Return a deterministic, pseudorandom 64-bit hash that is stable across repartitioning and retries."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), row_id)


def stratified_sample_condition(
    df: DataFrame,
    row_hash: Column,
    stratum_col: Column,
    quota_fn: Callable[[Mapping[object, int]], Mapping[object, int]],
) -> Column:
    """Build a predicate that selects the rows with the lowest hashes in each of a small number of strata.

    ``quota_fn`` takes the row counts per stratum and returns the sample sizes. The hash threshold is found by radix
    selection on histograms of 4,096 buckets per stratum: two passes for a million rows, four for a trillion.
    """
    histograms = _collect_histograms(df, row_hash, stratum_col, _RADIX_SHIFTS[0])
    remaining = dict(
        quota_fn(
            {stratum: sum(counts.values()) for stratum, counts in histograms.items()}
        )
    )
    sample_conditions = []
    for shift, next_shift in zip(_RADIX_SHIFTS, (*_RADIX_SHIFTS[1:], None)):
        boundary_conditions = []
        for stratum, counts in histograms.items():
            last_full_bucket, boundary_bucket, remaining[stratum] = _find_quota_cutoff(
                counts, remaining.get(stratum, 0)
            )
            if last_full_bucket is not None:
                sample_conditions.append(
                    stratum_col.eqNullSafe(stratum)
                    & (F.shiftright(row_hash, shift) <= last_full_bucket)
                )
            if boundary_bucket is not None:
                boundary_conditions.append(
                    stratum_col.eqNullSafe(stratum)
                    & (F.shiftright(row_hash, shift) == boundary_bucket)
                )
        if not boundary_conditions:
            break
        if next_shift is None:
            raise ValueError("Rows can't be drawn exactly, because their ids repeat")
        histograms = _collect_histograms(
            df.filter(_any_of(boundary_conditions)), row_hash, stratum_col, next_shift
        )
    return _any_of(sample_conditions)


def _collect_histograms(
    df: DataFrame, row_hash: Column, stratum_col: Column, shift: int
) -> dict[object, dict[int, int]]:
    histograms = defaultdict(dict)
    for stratum, bucket, count in (
        df.groupBy(stratum_col.alias("name"), F.shiftright(row_hash, shift))
        .count()
        .collect()
    ):
        histograms[stratum][bucket] = count
    return histograms


def _find_quota_cutoff(
    counts: Mapping[int, int], quota: int
) -> tuple[int | None, int | None, int]:
    """Select buckets in ascending order. Return the last fully selected, the one to split, and the remaining quota."""
    last_full_bucket = None
    for bucket in sorted(counts):
        if counts[bucket] > quota:
            return last_full_bucket, bucket if quota else None, quota
        last_full_bucket = bucket
        quota = quota - counts[bucket]
    return last_full_bucket, None, quota


def _any_of(conditions: list[Column]) -> Column:
    return reduce(lambda acc, condition: acc | condition, conditions, F.lit(False))
