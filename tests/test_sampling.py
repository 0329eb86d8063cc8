"""Test dataset splits, nearest-neighbor search, oversampling and feature scaling."""

from collections import Counter
from math import ceil, floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_by_key, collect_rows
from touchline.models import splits
from touchline.queries import models
from touchline.scaling.hashed_neighbors import hashed_neighbors
from touchline.scaling.scratch import materialize


def create_outcomes_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id AS match_id",
        "CASE WHEN id % 7 < 4 THEN 'home' WHEN id % 7 < 6 THEN 'guest' ELSE 'draw' END AS winning_team",
    )


@pytest.fixture(scope="module")
def table(spark, small_dir):
    return collect_by_key(models.model_table(spark, small_dir))


@pytest.fixture(scope="module")
def larger_table(spark, medium_dir):
    return materialize(models.model_table(spark, medium_dir))


def pairwise_draw_distances(rows_by_id):
    ids = [key for key, row in rows_by_id.items() if row["winning_team"] == "draw"]
    points = np.array([rows_by_id[key]["features"] for key in ids])
    return {
        key: {
            other: distance
            for other, distance in zip(ids, np.linalg.norm(points - point, axis=1))
            if other != key
        }
        for key, point in zip(ids, points)
    }


@pytest.mark.parametrize("count", [0, 1, 6, 300_001])
def test_splits_have_exact_sizes(spark, count):
    df = create_outcomes_df(spark, count)
    num_test = ceil(count / 5)
    assert splits.random_split(df).filter("split = 'test'").count() == num_test
    sizes = (
        splits.stratified_split(df).groupBy("split", "winning_team").count().collect()
    )
    split, class_counts = splits.stratify(df, "winning_team", splits.SEED)
    assert class_counts == dict(
        split.filter("split != 'test'").groupBy("winning_team").count().collect()
    )
    per_split, per_class = Counter(), Counter()
    for split, outcome, size in sizes:
        per_split[split] += size
        per_class[outcome] += size
    assert (per_split["test"], per_split["train"], per_split.total()) == (
        num_test,
        (count - num_test) * 4 // 5,
        count,
    )
    for split, outcome, size in sizes:
        expected_size = num_test * per_class[outcome] / count
        assert split != "test" or floor(expected_size) <= size <= ceil(expected_size)


def test_seeded_split_is_deterministic_across_partitionings(spark):
    df = create_outcomes_df(spark, 3000)
    baseline = collect_by_key(splits.stratified_split(df))
    assert (
        collect_by_key(
            splits.stratified_split(
                df.repartition(3).sortWithinPartitions(F.desc("match_id"))
            )
        )
        == baseline
    )
    assert collect_by_key(splits.stratified_split(df, seed=1)) != baseline
    for split in ("train", "validation", "test"):
        assert (
            0.4
            < np.mean(
                [key < 1500 for key, row in baseline.items() if row["split"] == split]
            )
            < 0.6
        )


def test_split_queries_cover_all_complete_matches(spark, messy_dir):
    complete_df = models.outcome_labels(spark, messy_dir).select(
        "match_id", "winning_team"
    )
    for query in (models.random_split, models.stratified_split):
        assert_same_rows(query(spark, messy_dir).drop("split"), complete_df)


def test_random_split_rejects_duplicate_ids(spark):
    with pytest.raises(ValueError, match="ids repeat"):
        splits.random_split(
            create_outcomes_df(spark, 10).withColumn("match_id", F.lit(1))
        )


@pytest.mark.parametrize(
    "query", [models.minority_neighbors, models.minority_neighbors_hashed]
)
def test_minority_neighbors_are_the_five_nearest(spark, small_dir, table, query):
    distances = pairwise_draw_distances(table)
    rows = query(spark, small_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (key, rank) for key in sorted(distances) for rank in range(1, 6)
    ]
    for key, rank, neighbor, distance in rows:
        assert distance == pytest.approx(distances[key][neighbor])
        assert distance == pytest.approx(sorted(distances[key].values())[rank - 1])


@pytest.mark.parametrize("share", [8, 1])
def test_hashed_neighbors_maintain_recall_as_dataset_grows(larger_table, share):
    points_df = larger_table.filter(f"match_id % {share} = 0").selectExpr(
        "match_id AS id", "features"
    )
    knn = dict(hashed_neighbors(points_df, 5, bucket_points=500).collect())
    ids, features = map(np.array, zip(*points_df.collect()))
    assert knn.keys() == set(ids) and all(
        len({n.id for n in neighbors} - {key}) == 5 for key, neighbors in knn.items()
    )
    radii = {
        key: np.sort(np.linalg.norm(features - point, axis=1))[5]
        for key, point in zip(ids[::5], features[::5])
    }
    assert (
        np.mean(
            [
                n.distance <= radius + 1e-9
                for key, radius in radii.items()
                for n in knn[key]
            ]
        )
        >= 0.93
    )


def test_hashed_neighbors_handle_duplicates_small_inputs_and_repartitioning(spark):
    df = spark.range(900).selectExpr(
        "id", "IF(id % 3 = 0, array(1D, 1D), array(sin(id), tan(id))) AS features"
    )
    results = [
        dict(hashed_neighbors(df.repartition(n), 3, bucket_points=100).collect())
        for n in (1, 5)
    ]
    assert results[0] == results[1] and all(
        results[0][key][-1].distance == 0 for key in range(0, 900, 3)
    )
    assert [
        len(neighbors)
        for _, neighbors in hashed_neighbors(df.filter("id < 3"), 5).collect()
    ] == [2, 2, 2]
    assert hashed_neighbors(df.filter("id < 0"), 5).collect() == []


def test_oversampling_interpolates_between_minority_neighbors(spark, small_dir, table):
    class_counts = Counter(row["winning_team"] for row in table.values())
    distances = pairwise_draw_distances(table)
    rows = models.oversample_minority(spark, small_dir).collect()
    assert sorted(row.sample_number for row in rows) == list(
        range(1, class_counts["home"] - class_counts["draw"] + 1)
    )
    for _, outcome, base, neighbor, gap, features in rows:
        base_features, neighbor_features = (
            np.array(table[key]["features"]) for key in (base, neighbor)
        )
        assert outcome == "draw" and 0 <= gap < 1
        assert distances[base][neighbor] <= sorted(distances[base].values())[4] + 1e-9
        assert features == pytest.approx(
            base_features + gap * (neighbor_features - base_features)
        )
    assert 0.4 < np.mean([row.gap for row in rows]) < 0.6
    assert len({row.base_match_id for row in rows}) > len(rows) / 3


def test_standardization_is_fitted_on_training_rows_only(spark, small_dir):
    rows = collect_rows(models.standardize_features(spark, small_dir))
    features, scaled = (
        np.array([row[name] for row in rows]) for name in ("features", "scaled")
    )
    training = features[[row["split"] == "train" for row in rows]]
    assert len(rows) - len(training) == ceil(len(rows) / 5)
    np.testing.assert_allclose(
        scaled, (features - training.mean(axis=0)) / training.std(axis=0), atol=1e-9
    )
