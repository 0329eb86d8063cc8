"""Exact-size random splits that are deterministic for a given seed, regardless of row order or partitioning."""

from collections.abc import Mapping
from fractions import Fraction
from functools import partial
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.scaling.lottery import stratified_sample_condition, ticket

SEED = 42
TEST_FRACTION = Fraction(1, 5)
# Fraction of the non-test rows used for training; the rest form the validation set.
TRAIN_FRACTION = Fraction(4, 5)


class StratifiedSplit(NamedTuple):
    """Rows with a ``split`` column, and the non-test row count of each class that has any."""

    rows: DataFrame
    sizes_outside_test: dict[object, int]


def random_split(
    df: DataFrame, seed: int = SEED, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Add a ``split`` column: ``test`` for ``test_fraction`` of the matches, rounded up, and ``train`` for the rest."""
    is_test = stratified_sample_condition(
        df,
        ticket("match_id", seed, "test"),
        F.lit("all"),
        partial(_apportion, test_fraction),
    )
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def stratified_split(
    df: DataFrame,
    label_col: str = "winning_team",
    seed: int = SEED,
    test_fraction: Fraction = TEST_FRACTION,
    train_fraction: Fraction = TRAIN_FRACTION,
) -> DataFrame:
    """Add a ``split`` column: a ``test`` set stratified by label, with the rest split into ``train`` and ``validation``."""
    return stratify(df, label_col, seed, test_fraction, train_fraction).rows


def stratify(
    df: DataFrame,
    label_col: str,
    seed: int,
    test_fraction: Fraction = TEST_FRACTION,
    train_fraction: Fraction = TRAIN_FRACTION,
) -> StratifiedSplit:
    """Return the :func:`stratified_split` along with the non-test class counts computed for it."""
    non_test_counts = {}

    def compute_test_quotas(sizes: Mapping[object, int]) -> dict[object, int]:
        quotas = _apportion(test_fraction, sizes)
        non_test_counts.update(
            {
                stratum: size - quotas[stratum]
                for stratum, size in sizes.items()
                if size > quotas[stratum]
            }
        )
        return quotas

    is_test = stratified_sample_condition(
        df, ticket("match_id", seed, "test"), F.col(label_col), compute_test_quotas
    )
    is_train = stratified_sample_condition(
        df.filter(~is_test),
        ticket("match_id", seed, "train"),
        F.lit("all"),
        lambda sizes: {
            stratum: floor(size * train_fraction) for stratum, size in sizes.items()
        },
    )
    split = F.when(is_test, "test").when(is_train, "train").otherwise("validation")
    return StratifiedSplit(df.withColumn("split", split), non_test_counts)


def with_folds(df: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a random ``fold`` from 1 to ``num_folds``. Fold sizes differ by at most one, with the larger folds first."""

    def count_rows_in_first_folds(
        k: int, sizes: Mapping[object, int]
    ) -> dict[object, int]:
        return {
            stratum: k * (size // num_folds) + min(k, size % num_folds)
            for stratum, size in sizes.items()
        }

    sampling_key = ticket("match_id", seed, "fold")
    fold = F.lit(num_folds)
    for k in range(1, num_folds):
        fold -= stratified_sample_condition(
            df, sampling_key, F.lit("all"), partial(count_rows_in_first_folds, k)
        ).cast("int")
    return df.withColumn("fold", fold)


def _apportion(share: Fraction, sizes: Mapping[object, int]) -> dict[object, int]:
    """Allocate ``share`` of all rows, rounded up, across the classes using the largest remainder method."""
    total = sum(sizes.values())
    sample_size = ceil(total * share)
    quotas = {stratum: sample_size * size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes,
        key=lambda stratum: (-(sample_size * sizes[stratum] % total), str(stratum)),
    )
    for stratum in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas
