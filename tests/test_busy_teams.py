"""Tests for prediction requests on a skewed team key, with too many matches to sort in one task."""

import pytest
from pyspark.sql import functions as F

from tests.support import build
from touchline.models import sequence
from touchline.operators import sequences
from touchline.scaling import look_back


@pytest.fixture
def history(spark):
    matches = [
        build.match(
            n, build.day(n // 2), "Busy", f"T{n % 40}", n % 3 if n % 97 else 70, 1
        )
        for n in range(600)
    ]
    return build.table(spark, "match_history", matches)


@pytest.fixture
def requests(spark):
    request_rows = [(n, f"T{n % 40}", "Busy", build.day(5 * n)) for n in range(60)] + [
        (60, "Busy", None, None)
    ]
    return spark.createDataFrame(request_rows, build.TABLES["prediction_requests"])


def limit_timeline_length(monkeypatch, max_rows: int) -> list[int]:
    """Force the large-input code path and return a list that records each lookup's largest window partition size."""
    max_partition_sizes = []
    original_in_windows = look_back.LookBackSpec._in_windows

    def spy_in_windows(self, df, num_tasks):
        max_partition_sizes.append(
            df.groupBy(*self.key).count().agg(F.max("count")).first()[0]
        )
        return original_in_windows(self, df, num_tasks)

    monkeypatch.setattr(look_back, "IN_MEMORY_INPUT_BYTES", 0)
    monkeypatch.setattr(look_back, "RESORTED_ROWS", max_rows)
    monkeypatch.setattr(look_back.LookBackSpec, "_in_windows", spy_in_windows)
    return max_partition_sizes


def test_splitting_skewed_timeline_preserves_sequences(history, requests, monkeypatch):
    expected = sorted(sequences.build_request_sequences(requests, history).collect())
    max_partition_sizes = limit_timeline_length(monkeypatch, 60)
    assert (
        sorted(sequences.build_request_sequences(requests, history).collect())
        == expected
        and max(max_partition_sizes) <= 60
    )


def test_splitting_skewed_timeline_preserves_probabilities(
    history, requests, monkeypatch
):
    task = sequence.HOME_WIN
    model = sequence.fit(task, task.samples(history))
    expected = sorted(sequence.score_requests(task, model, requests, history).collect())
    max_partition_sizes = limit_timeline_length(monkeypatch, 60)
    assert (
        sorted(sequence.score_requests(task, model, requests, history).collect())
        == expected
        and max(max_partition_sizes) <= 60
    )
