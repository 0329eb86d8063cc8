"""Test blockwise loss and gradient computation for the multilayer perceptron."""

import numpy as np
import pyarrow as pa
import pytest

from touchline.models import perceptron
from touchline.scaling.groups import matrix_to_binary


def test_blockwise_loss_and_gradient_match_full_batch(spark):
    rng = np.random.default_rng(0)
    layers = [4, 5, 3, 3]
    inputs = matrix_to_binary(rng.normal(size=(2_600, 4)).astype(np.float32))
    weights = rng.normal(size=55)
    is_holdout = np.arange(2_600) % 5 == 0
    batch = pa.record_batch(
        {
            "inputs": inputs,
            "label": rng.integers(3, size=2_600),
            "held_back": is_holdout,
        }
    )
    blocks_df = perceptron.in_blocks(spark.createDataFrame(pa.table(batch)).coalesce(1))
    assert dict(blocks_df.groupBy("held_back").count().collect()) == {False: 3, True: 1}
    loss, gradient = perceptron.loss_and_gradient(
        blocks_df.filter("NOT held_back"), layers, weights
    )
    expected = perceptron.batch_sums(
        layers, weights.astype(np.float32), batch.filter(~is_holdout)
    )
    assert [loss, *gradient] == pytest.approx(expected[1:] / 2_080)
