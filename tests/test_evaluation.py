"""Tests for predicted outcomes and evaluation metrics, using small hand-computed examples."""

from math import log

import pytest

from tests.support import build
from touchline.operators import evaluation


def scores(spark, *runs):
    """Build a model_scores DataFrame with its first row duplicated. Each run is a list of (label, probabilities)."""
    records = [(run_id, *pair) for run_id, run in enumerate(runs) for pair in run]
    rows = [
        dict(zip(("score_id", "run_id", "y_true", "probability"), (n, *record)))
        for n, record in enumerate(records)
    ]
    return build.table(spark, "model_scores", rows + rows[:1])


def test_predicts_outcomes_from_valid_probabilities_only(spark):
    valid_cases = [
        ([0.5], "not_home"),
        ([0.51], "home"),
        ([0.2, 0.4, 0.4], "guest"),
        ([0.0, 0.0, 1.0], "draw"),
    ]
    invalid_probabilities = [
        None,
        [],
        [0.5, 0.5],
        [-0.1],
        [float("nan")],
        [0.2, None, 0.3],
        [0.1, 0.1, 1.1],
    ]
    expected = valid_cases + [
        (probability, None) for probability in invalid_probabilities
    ]
    predictions = evaluation.predict_outcomes(
        scores(spark, [(None, probability) for probability, _ in expected])
    )
    assert [row.outcome for row in sorted(predictions.collect())] == [
        outcome for _, outcome in expected
    ]


def test_labels_are_normalized_and_validated_per_run(spark):
    runs = [[1, 2, 3, None], [1, 2], [1, 3], [None], [0, 1, 2, 3]]
    scores_df = scores(spark, *([(label, None) for label in run] for run in runs))
    rows = sorted(evaluation.normalize_labels(scores_df).collect())
    assert [row.label for row in rows] == [0, 1, 2, None, 1, 2] + [None] * 7
    statuses = {row.run_id: row.label_status for row in rows}
    assert list(statuses.values()) == ["shifted", "kept", "invalid", "kept", "invalid"]
    assert sorted(evaluation.find_invalid_labels(scores_df).collect()) == [
        (2, 1),
        (2, 3),
        (4, 0),
        (4, 1),
        (4, 2),
        (4, 3),
    ]


def test_metrics_for_run_without_draws(spark):
    home, guest = [0.5, 0.25, 0.25], [0.0, 1.0, 0.0]
    counts = evaluation.count_logged_predictions(
        scores(spark, [(0, home), (0, home), (0, guest), (1, guest)])
    )
    assert [
        row.scores for row in sorted(evaluation.confusion_matrix(counts).collect())
    ] == [2, 1, 0, 0, 1, 0, 0, 0, 0]
    assert {
        row.entry: row[3:] for row in evaluation.classification_report(counts).collect()
    } == {
        "0": pytest.approx((1, 2 / 3, 0.8, 3)),
        "1": pytest.approx((0.5, 1, 2 / 3, 1)),
        "2": (0, 0, 0, 0),
        "accuracy": (0.75, 0.75, 0.75, 4),
        "macro avg": pytest.approx((0.5, 5 / 9, 22 / 45, 4)),
        "weighted avg": pytest.approx((0.875, 0.75, 23 / 30, 4)),
    }
    home_log_loss = 2 * log(2) - log(1e-12)
    assert evaluation.loss_metrics(counts).first()[2:] == pytest.approx(
        (4, home_log_loss / 4, home_log_loss / 3 / 2, 0.75)
    )
