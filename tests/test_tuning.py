"""Tests for tuning the random forest's maximum depth with cross-validation."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import compare
from touchline.models import splits
from touchline.operators.evaluation import area_under_roc
from touchline.queries import models
from touchline.sources.tables import read_table

UNIFORM_WEIGHTS = {"home": 1.0, "guest": 1.0, "draw": 1.0}


@pytest.mark.parametrize(
    ("count", "sizes"), [(3, [1, 1, 1]), (5_003, [1001, 1001, 1001, 1000, 1000])]
)
def test_folds_are_balanced_and_deterministic(spark, count, sizes):
    df = spark.range(count).toDF("match_id")
    folds = dict(splits.with_folds(df, 5).collect())
    assert sorted(Counter(folds.values()).items()) == list(enumerate(sizes, 1))
    assert dict(splits.with_folds(df.repartition(3), 5).collect()) == folds


def test_roc_auc_matches_rank_based_reference(spark, tiny_tasks):
    df = spark.range(600).selectExpr(
        "id % 3 AS run", "id % 101 AS score", "id % 3 > 0 AND id % 101 > id % 67 AS hit"
    )
    actual = dict(area_under_roc(df, ["run"], F.col("score"), F.col("hit")).collect())
    expected = {
        run: compare.roc_auc(*zip(*df.filter(f"run = {run}").drop("run").collect()))
        for run in (1, 2)
    }
    assert actual == pytest.approx({0: None, **expected})


def test_selects_best_depth_and_evaluates_on_test_set(spark, medium_dir, caplog):
    rows = models.tune_trees_job(spark, medium_dir).collect()
    train_count = models.model_table(spark, medium_dir).count() * 4 // 5
    fold_sizes = [len(fold) for fold in np.array_split(range(train_count), 5)]
    assert [row[:4] for row in rows] == [
        (depth, fold, train_count - size, size)
        for depth in (3, 5, 6)
        for fold, size in enumerate(fold_sizes, 1)
    ]
    mean_f1 = {
        depth: np.mean([row.macro_f1 for row in rows if row.max_depth == depth])
        for depth in (3, 5, 6)
    }
    assert (
        all(row.mean_f1 == pytest.approx(mean_f1[row.max_depth]) for row in rows)
        and len(set(mean_f1.values())) == 3
    )
    assert all(
        row.chosen == (row.max_depth == max(mean_f1, key=mean_f1.get)) for row in rows
    )
    assert np.mean([row.home_win_auc for row in rows if row.chosen]) >= 0.60
    assert "confusion matrix" in caplog.text
