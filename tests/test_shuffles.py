"""Test that operators minimize shuffle volume and keep partition sizes bounded."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import build
from tests.support.plans import collect_shuffle_metrics
from touchline.models import sequence
from touchline.operators import lineups, outlook, quality, sequences
from touchline.plans.fixtures import FixtureTable
from touchline.scaling import joins, look_back
from touchline.scaling.scratch import materialize
from touchline.scaling.segments import TASK_ROWS_CONFIG_KEY
from touchline.session import session_settings
from touchline.sources import keyed_table


@pytest.mark.parametrize(("words", "most"), [(1, 1_002), (2**19, 210)])
def test_duplicate_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(1_002).selectExpr("id", "IF(id < 1000, id % 900, NULL) AS key")
    unique_ids, candidate_ids = (
        [row.id for row in part.collect()]
        for part in joins.split_duplicate_candidates(df, ["key"])
    )
    assert sorted(unique_ids + candidate_ids) == list(range(1_002))
    assert set(unique_ids) <= set(range(100, 900)) and len(candidate_ids) <= most


def test_reading_merged_fixtures_shuffles_only_changed_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "IN_MEMORY_INPUT_BYTES", 0)
    table = FixtureTable(spark, str(tmp_path))
    table.load(
        build.table(
            spark,
            "match_history",
            [build.match(n, build.day(1), f"T{n}", "B") for n in range(500)],
        )
    )
    table.merge(
        build.table(spark, "raw_matches", [build.raw(1, "T7"), build.raw(2, "New")])
    )
    table.merge(build.table(spark, "raw_matches", [build.raw(3, "T7")]))
    actions_df = (
        table.fixtures.read()
        .groupBy("action")
        .agg(F.array(F.count("*"), F.max("source_id")))
    )
    assert dict(actions_df.collect()) == {
        "kept": [499, 499],
        "updated": [1, 3],
        "inserted": [1, 2],
    }
    assert (
        max(collect_shuffle_metrics(table.fixtures.read(), "shuffleRecordsWritten"))
        < 10
    )


@pytest.fixture
def with_lineups(spark):
    """Return 100 matches for 10 home teams across 10 partitions, each match with a 20-player home lineup."""
    squad = [build.player(f"P{n}", goals=1) for n in range(20)]
    matches = [
        build.match(n, build.day(n), f"T{n // 10}", f"G{n}", home_lineup=squad)
        for n in range(100)
    ]
    return build.table(spark, "match_history", matches).repartitionById(
        10, F.expr("int(match_id % 10)")
    )


def test_lineup_features_shuffle_player_rows_at_most_twice(with_lineups):
    assert (
        sum(
            count > 200
            for count in collect_shuffle_metrics(
                lineups.compute_lineup_features(with_lineups), "shuffleRecordsWritten"
            )
        )
        <= 2
    )


def test_player_season_totals_are_aggregated_before_shuffle(with_lineups):
    totals_df = lineups.aggregate_player_season_totals(with_lineups)
    assert max(collect_shuffle_metrics(totals_df, "shuffleRecordsWritten")) <= 200
    assert [(row.listings, row.goals) for row in totals_df.collect()] == [
        (10, 10)
    ] * 200


def test_simulation_runs_are_shuffled_only_for_oversized_competitions(spark):
    league = [
        build.match(n, build.day(n), f"T{n % 6}", f"T{n % 5}", n % 3, 1)
        for n in range(30)
    ]
    cup = [
        build.match(30 + n, build.day(9 * n), "A", "B", n, 1, competition="cup")
        for n in range(4)
    ]
    matches_df = build.table(spark, "match_history", league + cup)
    single_task_df = outlook.simulate_season(matches_df, build.day(15), runs=200)
    assert max(collect_shuffle_metrics(single_task_df, "shuffleRecordsWritten")) < 200
    with session_settings(spark, {TASK_ROWS_CONFIG_KEY: "1000"}):
        distributed_df = outlook.simulate_season(matches_df, build.day(15), runs=200)
    assert (
        max(collect_shuffle_metrics(distributed_df, "shuffleRecordsWritten")) == 6 * 200
    )
    assert sorted(distributed_df.collect()) == sorted(single_task_df.collect())


def test_regression_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(
        sequence.LogisticRegression, "fit", lambda _, df: df.rdd.getNumPartitions()
    )
    monkeypatch.setattr(sequence, "SPLIT_BYTES", 100)
    num_files = 3 * spark.sparkContext.defaultParallelism
    df = spark.range(10 * num_files, numPartitions=num_files).selectExpr(
        "array(1D) AS inputs", "0 AS label", "'train' split"
    )
    assert (
        sequence.fit(sequence.OUTCOME, sequence.Samples(materialize(df), {0: 1.0}))
        == num_files
    )


def test_request_sequences_bound_partition_size_for_large_history(spark, monkeypatch):
    matches = [
        build.match(n, build.day(n), f"T{n % 20}", f"T{20 + n % 7}", n % 3, 1)
        for n in range(140)
    ]
    request_rows = [(n, f"T{n}", f"T{20 + n % 7}", build.day(7 * n)) for n in range(20)]
    requests_df = spark.createDataFrame(
        request_rows, build.TABLES["prediction_requests"]
    )
    history_df = build.table(spark, "match_history", matches)
    expected = sorted(
        sequences.build_request_sequences(requests_df, history_df).collect()
    )
    monkeypatch.setattr(look_back, "IN_MEMORY_INPUT_BYTES", 0)
    monkeypatch.setattr(look_back, "RESORTED_ROWS", 10)
    result_df = sequences.build_request_sequences(requests_df, history_df)
    assert (
        max(collect_shuffle_metrics(result_df, "numPartitions")) >= 32
        and sorted(result_df.collect()) == expected
    )


def test_samples_are_written_in_bounded_row_groups(spark, monkeypatch):
    monkeypatch.setattr(sequence, "GROUP_ROWS", 100)
    matches = [
        build.match(n, build.day(n), f"T{n % 20}", "B", n % 3, 1) for n in range(1_000)
    ]
    samples_df = sequence.OUTCOME.samples(
        build.table(spark, "match_history", matches)
    ).rows
    footers = map(pq.read_metadata, samples_df.inputFiles())
    row_group_sizes = [
        footer.row_group(i).num_rows
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert sum(row_group_sizes) == 1_000 and max(row_group_sizes) <= 100


def test_non_clashing_matches_are_filtered_before_joins(spark):
    matches = [build.match(n, build.day(n), "A", f"T{n}") for n in range(500)]
    matches += [
        build.match(500, build.day(3), "B", "A"),
        build.match(501, None, None, "A"),
    ]
    clashing_df = quality.find_clashing_matches(
        build.table(spark, "match_history", matches)
    )
    assert max(collect_shuffle_metrics(clashing_df, "shuffleRecordsWritten")) < 10
    assert sorted(row.match_id for row in clashing_df.collect()) == [3, 500]
