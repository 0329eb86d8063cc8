"""Tests for element-wise summation of large arrays over a DataFrame."""

import numpy as np
import pytest

from touchline.scaling.sums import VALUES_PER_CHUNK, sum_over_batches


@pytest.mark.parametrize("count", [0, 200_000])
def test_multi_chunk_array_is_reassembled_in_order(spark, count):
    df = spark.range(count, numPartitions=3)
    size = 2 * VALUES_PER_CHUNK + 5
    actual = sum_over_batches(
        df,
        lambda batch: np.bincount(batch["id"].to_numpy() ** 2 % size, minlength=size),
        size,
    )
    assert (
        actual.tolist()
        == np.bincount(np.arange(count) ** 2 % size, minlength=size).tolist()
    )
