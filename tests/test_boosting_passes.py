"""Tests for how a boosting pass handles training and validation rows."""

import numpy as np
import pyarrow as pa
import pytest

from touchline.models import boosting
from touchline.scaling.groups import matrix_to_binary


@pytest.mark.parametrize("held_back", [0, 20, 100])
def test_only_validation_rows_are_scored_per_tree(monkeypatch, held_back):
    rng = np.random.default_rng(0)
    scored_row_counts = []
    original_values = boosting.Tree.values
    bins = matrix_to_binary(rng.integers(32, size=(100, 2), dtype=np.int8))
    labels = rng.integers(3, size=100)
    columns = {
        "bins": bins,
        "label": labels,
        "weight": np.ones(100),
        "held_back": np.arange(100) < held_back,
    }
    monkeypatch.setattr(
        boosting, "sum_over_batches", lambda batch, batch_fn, *_: batch_fn(batch)
    )
    monkeypatch.setattr(
        boosting.Tree,
        "values",
        lambda tree, inputs: scored_row_counts.append(len(inputs))
        or original_values(tree, inputs),
    )
    stage = boosting.Stage(
        np.arange(2),
        np.array([9, 20]),
        [boosting.Tree([1], [1.0], rng.normal(size=(2, 3)))],
    )
    stats = boosting._compute_pass_stats(
        pa.record_batch(columns), [stage], stage, classes=3, width=2
    )
    assert sorted(scored_row_counts) == sorted([2 ** len(stage.features), held_back])
    assert (
        stats.cells[:, 0].sum() == 100 - held_back
        and stats.confusions.sum(axis=(1, 2)).tolist() == [held_back] * 2
    )
