"""Tests for point-in-time features, using match histories small enough to verify manually."""

import pytest
from pyspark.sql import functions as F

from tests.support import build
from tests.support.build import day, match
from tests.support.compare import assert_same_rows, collect_by_key, run_duckdb_query
from touchline.operators import rolling, sequences
from touchline.operators.features import engineer_features, build_match_features
from touchline.operators.form import compute_recent_form
from touchline.operators.league import build_league_table
from touchline.operators.season import compute_season_features
from touchline.queries.standings_sql import FEATURE_TABLE
from touchline.sources.tables import read_table


def history(spark, *matches):
    return build.table(spark, "match_history", list(matches))


def get_prefixed_values(row, prefix, *names):
    return tuple(row[prefix + name] for name in names)


def test_form_window_includes_only_matches_strictly_before_kickoff(spark):
    matches = history(
        spark,
        match(9, day(1), "A", "B", 5, 0),
        match(3, day(2), "C", "A", 1, 1),
        match(2, day(2), "A", "C", 0, 3),
        match(4, day(3), "A", "D"),
        match(5, day(4), "A", "A", 2, 0),
        match(6, day(5), "B", "A", 0, 0),
        match(7, None, "A", "B", 9, 0),
        match(8, day(6), None, "A", 1, 0),
    )
    columns = (
        "wins_last_2",
        "draws_last_2",
        "loses_last_2",
        "goals_scored_last_2",
        "goal_difference_last_2",
    )
    form = collect_by_key(compute_recent_form(matches, n=2))
    assert (
        get_prefixed_values(form[3], "guest_team_", *columns)
        == get_prefixed_values(form[2], "home_team_", *columns)
        == (1, 0, 0, 5, 5)
    )
    assert (
        get_prefixed_values(form[5], "guest_team_", *columns)
        == get_prefixed_values(form[5], "home_team_", *columns)
        == (0, 1, 0, 1, 0)
    )
    assert get_prefixed_values(form[6], "guest_team_", *columns) == (1, 0, 0, 2, 2)
    assert {
        get_prefixed_values(form[match_id], "home_team_", *columns)
        for match_id in (7, 8, 9)
    } == {(0, 0, 0, 0, 0)}
    played_form = collect_by_key(compute_recent_form(matches, n=2, skip_unplayed=True))
    assert get_prefixed_values(played_form[5], "home_team_", *columns) == (
        0,
        1,
        1,
        1,
        -3,
    )


def test_season_features_handle_ties_year_boundaries_and_null_dates(spark):
    matches = history(
        spark,
        match(2, day(1), "D", "C", 1, 1),
        match(3, day(1), "B", "A", 1, 1),
        match(4, day(1), "A", "C", 0, 2),
        match(5, day(2), "C", "E"),
        match(6, day(3), "E", "E", 1, 0),
        match(7, day(4), "E", "A", 0, 0),
        match(8, day(400), "C", "A", 0, 0),
        match(9, day(5), "C", "A", 0, 0, competition="cup"),
        match(10, None, "C", "A", 4, 0),
        match(11, None, "C", "A", 4, 0),
    )
    season = collect_by_key(compute_season_features(matches))
    position_columns = ("home_team_current_position", "guest_team_current_position")
    positions = {
        key: get_prefixed_values(row, "", *position_columns)
        for key, row in season.items()
    }
    assert positions == {4: (4, 2), 5: (1, None), 7: (None, 4)} | dict.fromkeys(
        [2, 3, 6, 8, 9, 10, 11], (None, None)
    )
    record_columns = (
        "wins_so_far",
        "draws_so_far",
        "losses_so_far",
        "wins_pct_so_far",
        "goals_scored",
    )
    assert get_prefixed_values(season[7], "home_team_", *record_columns) == (
        1,
        0,
        1,
        0.5,
        0,
    )
    assert (
        get_prefixed_values(season[6], "guest_team_", *record_columns)
        == get_prefixed_values(season[11], "home_team_", *record_columns)
        == (0, 0, 0, 0.0, 0)
    )
    league_table = (
        build_league_table(matches)
        .filter("competition = 'league' AND year = 2024")
        .orderBy("position")
    )
    assert league_table.select("team", "points").collect() == [
        ("C", 4),
        ("A", 2),
        ("D", 1),
        ("B", 1),
        ("E", 1),
    ]


def test_custom_season_column_spans_calendar_years(spark):
    rows = [
        match(1, day(-9), "A", "B", 0, 2),
        match(2, day(9), "A", "B", 1, 1),
        match(3, None, "A", "B"),
    ]
    matches = history(spark, *rows).withColumn("campaign", F.lit("2023/24"))
    features = collect_by_key(engineer_features(matches, season_column="campaign"))
    columns = ("year", "home_team_current_position", "home_team_losses_so_far")
    assert [get_prefixed_values(features[key], "", *columns) for key in (2, 3)] == [
        ("2023/24", 2, 1),
        ("2023/24", None, 0),
    ]
    assert dict(
        build_league_table(matches, year="campaign").select("team", "points").collect()
    ) == {"A": 1, "B": 4}


def test_features_ignore_own_result_later_matches_and_row_order(spark, messy_dir):
    matches = read_table(spark, messy_dir, "match_history")
    cutoff_match = (
        matches.filter("year(match_date) = 2024 AND winning_team = 'home'")
        .orderBy("match_id")
        .first()
    )
    cutoff_key = f"struct(TIMESTAMP_NTZ '{cutoff_match.match_date}' AS match_date, {cutoff_match.match_id}L AS match_id)"
    truncated_df = matches.filter(
        f"struct(match_date, match_id) <= {cutoff_key}"
    ).repartition(5)
    masked_df = truncated_df.withColumns(
        {
            name: F.when(F.col("match_id") != cutoff_match.match_id, F.col(name))
            for name in ("score_home_team", "score_guest_team", "winning_team")
        }
    )
    assert_same_rows(
        build_match_features(masked_df),
        build_match_features(matches).join(truncated_df, "match_id", "left_semi"),
    )


def test_rolling_features_match_hand_computed_values(spark):
    matches = history(
        spark,
        match(1, day(1), "A", "B", 2, 0),
        match(2, day(2), "B", "A", 1, 1),
        match(3, day(2), "B", "A", 0, 1),
        match(4, day(3), "A", "Guest", 0, 0),
    )
    rows = collect_by_key(rolling.compute_extended_features(matches))
    columns = (
        "home_rolling_points_avg",
        "home_win_ratio_last5",
        "home_team_cs_freq_last5",
        "h2h_draw_pct",
    )
    assert get_prefixed_values(rows[1], "", *columns, "is_stalemate") == (
        None,
        None,
        0.0,
        0.0,
        False,
    )
    assert get_prefixed_values(
        rows[3], "away_", "team_match_seq", "rolling_points_avg", "rolling_points_std"
    ) == (3, 2.0, 2**0.5)
    assert get_prefixed_values(
        rows[3], "guest_", "win_ratio_last5", "team_h2h_win_pct", "team_h2h_gd_trend"
    ) == (1.0, 0.5, 1.0)
    assert get_prefixed_values(
        rows[4], "", "home_team_cs_freq_last5", "guest_team_cs_freq_last5"
    ) == (2 / 3, None)
    assert (
        collect_by_key(rolling.compute_rolling_goals(matches, n=2))[4][
            "home_team_goals_scored_last_2"
        ]
        == 1.0
    )


def test_sequences_are_newest_first_and_right_padded(spark):
    matches = history(
        spark, match(1, day(1), "A", "B", 2, 0), match(2, day(2), "C", "A", 1, 3)
    )
    request_rows = [
        (1, "A", "B", day(3)),
        (1, "A", "B", day(3)),
        (2, "A", None, day(2)),
        (3, "A", "B", None),
    ]
    requests = spark.createDataFrame(
        request_rows, build.table(spark, "prediction_requests", []).schema
    )
    padding = [0, 0, 0]
    assert sorted(
        sequences.build_request_sequences(requests, matches, n=2).collect()
    ) == [
        (1, 2, 1, [[3, 1, 0], [2, 0, 1], [0, 2, 0], padding]),
        (2, 1, 0, [[2, 0, 1], padding, padding, padding]),
        (3, 0, 0, [padding] * 4),
    ]
    assert collect_by_key(sequences.build_match_sequences(matches, n=2))[2]["x"] == [
        padding,
        padding,
        [2, 0, 1],
        padding,
    ]


def test_empty_history_returns_no_features(spark):
    assert engineer_features(history(spark)).collect() == []
