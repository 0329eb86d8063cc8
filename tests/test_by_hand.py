"""Query tests on small tables with hand-computed expected results. All teams and players are fictional."""

from datetime import date
from itertools import product
from math import prod

import pytest

from tests.support import build
from tests.support.build import day, match, player, raw
from tests.support.compare import assert_same_rows
from touchline.plans.names import replacements_path, unify_team_names
from touchline.queries import evaluation, histories, models, records, standings

LEAGUE_MATCHES = [
    match(1, day(0), "A", "B", 2, 0),
    match(2, day(7), "B", "C", 1, 1),
    match(3, day(14), "C", "A", 0, 3),
    match(4, day(35), "B", "A", 1, 0),
    match(5, day(42), "A", "C", 2, 2, home_formation="3-5-2"),
]

# Pre-match form: position, goals scored, goals conceded, goal difference, wins, draws, losses, win/draw/loss rates.
A_FORM_BEFORE_MATCH_4 = [1, 5, 0, 5, 2, 0, 0, 1, 0, 0]
A_FORM_BEFORE_MATCH_5 = [1, 5, 1, 4, 2, 0, 1, 2 / 3, 0, 1 / 3]
B_FORM_BEFORE_MATCH_4 = [2, 1, 3, -2, 0, 1, 1, 0, 0.5, 0.5]
C_FORM_BEFORE_MATCH_3 = [2, 1, 1, 0, 0, 1, 0, 0, 1, 0]
C_FORM_BEFORE_MATCH_5 = [3, 1, 4, -3, 0, 1, 1, 0, 0.5, 0.5]
# Sequence entries: goals scored, goals conceded, home flag, then the pre-match wins, draws, losses and goal stats.
A_ENTRY_FOR_MATCH_3 = [3, 0, 0, 1, 0, 0, 2, 0, 2]
A_ENTRY_FOR_MATCH_4 = [0, 1, 0, 2, 0, 0, 5, 0, 5]
B_ENTRY_FOR_MATCH_4 = [1, 0, 1, 0, 1, 1, 1, 3, -2]
C_ENTRY_FOR_MATCH_3 = [0, 3, 1, 0, 1, 0, 1, 1, 0]


@pytest.fixture
def folder(tmp_path):
    def write_tables(**tables):
        for name, rows in tables.items():
            build.append_parquet_file(tmp_path, name, rows)
        return str(tmp_path)

    return write_tables


@pytest.fixture
def league(folder):
    return folder(match_history=LEAGUE_MATCHES)


def assert_rows(result_df, *expected):
    assert_same_rows(
        result_df, [dict(zip(result_df.columns, row, strict=True)) for row in expected]
    )


def expected_enriched_history(past_entries, season_stats, stat_diffs):
    entries = [entry + season_stats for entry in past_entries] + [[0] * 19] * (
        10 - len(past_entries)
    )
    return [list(map(float, entry + stat_diffs)) for entry in entries]


def test_enriched_sequence(spark, league):
    sequences_df = histories.enriched_sequences(spark, league)
    stat_diffs = [-2, 4, -3, 2, -1, 0]
    x = expected_enriched_history(
        [A_ENTRY_FOR_MATCH_4, A_ENTRY_FOR_MATCH_3], A_FORM_BEFORE_MATCH_5, stat_diffs
    ) + expected_enriched_history(
        [C_ENTRY_FOR_MATCH_3], C_FORM_BEFORE_MATCH_5, stat_diffs
    )
    assert_rows(sequences_df.filter("match_id = 5"), (5, x, 2))
    assert_rows(sequences_df.drop("x"), (3, 1), (4, 0), (5, 2))


def test_enriched_request_sequence(spark, folder):
    pairings = [("B", "A"), ("A", "B")]
    requests = [
        {
            "request_id": request_id,
            "home_team": home,
            "guest_team": guest,
            "match_date": day(40),
        }
        for request_id, (home, guest) in enumerate(pairings)
    ]
    stat_diffs = [1, -4, 3, -2, 1, 1]
    x = expected_enriched_history(
        [B_ENTRY_FOR_MATCH_4], B_FORM_BEFORE_MATCH_4, stat_diffs
    ) + expected_enriched_history(
        [A_ENTRY_FOR_MATCH_4, A_ENTRY_FOR_MATCH_3], A_FORM_BEFORE_MATCH_4, stat_diffs
    )
    sequences_df = histories.request_sequences_enriched(
        spark, folder(match_history=LEAGUE_MATCHES, prediction_requests=requests)
    )
    assert_rows(sequences_df, (0, True, x), (1, False, None))


def test_latest_team_stats(spark, league):
    def expected_row(team, side, match_id, stats):
        return (
            team,
            side,
            match_id,
            LEAGUE_MATCHES[match_id - 1]["match_date"],
            *stats[:7],
            *map(float, stats[7:]),
        )

    assert_rows(
        histories.latest_team_stats(spark, league),
        expected_row("A", "home", 5, A_FORM_BEFORE_MATCH_5),
        expected_row("A", "guest", 4, A_FORM_BEFORE_MATCH_4),
        expected_row("B", "home", 4, B_FORM_BEFORE_MATCH_4),
        expected_row("C", "home", 3, C_FORM_BEFORE_MATCH_3),
        expected_row("C", "guest", 5, C_FORM_BEFORE_MATCH_5),
    )


def test_as_of_and_monthly_league_tables(spark, league):
    columns = "team position played wins draws losses points goals_scored goals_conceded goal_difference".split()
    january = [
        ("A", 1, 2, 2, 0, 0, 6, 5, 0, 5),
        ("B", 2, 2, 0, 1, 1, 1, 1, 3, -2),
        ("C", 3, 2, 0, 1, 1, 1, 1, 4, -3),
    ]
    february = [
        ("A", 1, 4, 2, 1, 1, 7, 7, 3, 4),
        ("B", 2, 3, 1, 1, 1, 4, 2, 3, -1),
        ("C", 3, 3, 0, 2, 1, 2, 3, 6, -3),
    ]
    assert_rows(
        standings.league_table_as_of(spark, league, before=day(35)).select(*columns),
        *january,
    )
    by_month = [
        (date(2024, month, 1), *row)
        for month, table in ((1, january), (2, february))
        for row in table
    ]
    assert_rows(
        standings.league_table_monthly(spark, league).select("month_start", *columns),
        *by_month,
    )


def test_position_gaps_and_formations(spark, league):
    assert_rows(
        standings.position_gap_outcomes(spark, league),
        (1, 2, 0.5, 0.5, 0.0),
        (-2, 1, 0.0, 0.0, 1.0),
    )
    assert_rows(
        standings.formation_matchups(spark, league),
        ("4-4-2", "4-3-3", 4, 0.5, 0.25, 0.25, 1.0, 1.0),
        ("3-5-2", "4-3-3", 1, 0.0, 0.0, 1.0, 2.0, 2.0),
    )


def test_team_match_rows(spark, league):
    assert_rows(
        histories.team_match_rows(spark, league).filter("team = 'A'"),
        (1, "home", day(0), "A", "B", True, 2, 0, "win", 3, 1),
        (3, "guest", day(14), "A", "C", False, 3, 0, "win", 3, 2),
        (4, "guest", day(35), "A", "B", False, 0, 1, "loss", 0, 3),
        (5, "home", day(42), "A", "C", True, 2, 2, "draw", 1, 4),
    )


def test_derived_features(spark, league):
    # A averages 2 points, 5/3 goals scored and 1/3 conceded, with 2 wins and 2 clean sheets in 3 matches.
    # C averages 0.5 points, 0.5 goals scored and 2 conceded, with 1 loss.
    defense = (2 / 3) / (1 / 3 + 0.1)
    attack = (5 / 3) / (1 / 3 + 0.1)
    assert_rows(
        histories.derived_features(spark, league).filter("match_id = 5"),
        (
            5,
            1.5,
            4 / 3,
            -1.5,
            4 / 3,
            0.0,
            False,
            defense,
            0.0,
            1.5,
            attack,
            0.5 / 2.1,
            8 / 3,
            1.5,
        ),
    )


def test_labels_and_class_weights(spark, league):
    assert_rows(
        models.outcome_labels(spark, league).filter("match_id <= 3"),
        (1, "home", 2, 0, 1, False, False, True),
        (2, "draw", 0, 2, 0, True, False, False),
        (3, "guest", 1, 1, 0, False, True, False),
    )
    weights = [
        ("home", 2, 0.4, 5 / 6, 0.25),
        ("draw", 2, 0.4, 5 / 6, 0.25),
        ("guest", 1, 0.2, 5 / 3, 0.5),
    ]
    assert_rows(models.class_weights(spark, league), *weights)


def test_accuracy_by_competition(spark, folder):
    score_rows = [
        (1, 1, 1, [0.5, 0.3, 0.2]),
        (1, 1, 1, [0.5, 0.3, 0.2]),
        (2, 2, 1, [0.1, 0.8, 0.1]),
        (3, 2, 2, [0.2, 0.2, 0.6]),
        (4, 2, 3, [0.2, 0.4, 0.4]),
        (5, 3, 4, [0.9]),
        (6, 4, 99, [1.0, 0.0, 0.0]),
    ]
    scores = [
        dict(
            zip(("score_id", "run_id", "match_id", "probability"), row),
            scored_at=day(50),
        )
        for row in score_rows
    ]
    accuracy_df = evaluation.accuracy_by_competition(
        spark, folder(match_history=LEAGUE_MATCHES, model_scores=scores)
    )
    assert_rows(accuracy_df, ("league", 2024, 4, 2, 0.75, 0.5))


def test_kickoff_clashes(spark, folder):
    clashing = [
        match(1, day(0), "A", "B"),
        match(2, day(0), "A", "B"),
        match(3, day(0), "C", "A", competition="cup"),
    ]
    non_clashing = [
        match(4, day(0), "D", "D"),
        match(5, None, "A", "B"),
        match(6, None, "A", "B"),
    ]
    data_dir = folder(match_history=clashing + non_clashing)
    assert_rows(
        records.kickoff_clashes(spark, data_dir),
        ("A", day(0), 3, 2, 2, 1, 3),
        ("B", day(0), 2, 1, 1, 1, 2),
    )
    clashing_df = records.clashing_matches(spark, data_dir).select(
        "match_id", "home_team_matches", "guest_team_matches"
    )
    assert_rows(clashing_df, (1, 3, 2), (2, 3, 2), (3, None, 3))


def test_raw_quality_report_and_lineup_preview(spark, folder):
    lineup = [player("Ana"), player(None), player("Cai"), player("Duda")]
    rows = [
        raw(1, home_lineup=lineup, away_lineup=lineup[:1]),
        raw(2, score="adiado", match_date="31/02/2024 16:00"),
        raw(3, home="", away_formation=None, date_added="yesterday"),
        raw(4, home=None),
    ]
    data_dir = folder(raw_matches=rows)
    assert_rows(
        records.raw_quality_report(spark, data_dir), ("league", 4, 1, 1, 1, 2, 1, 3, 1)
    )
    previews = [
        (1, "home", "A", 4, ["Ana", None, "Cai"]),
        (1, "guest", "B", 1, ["Ana"]),
    ]
    assert_rows(records.lineup_preview(spark, data_dir), *previews)


def test_score_revisions(spark, folder):
    raw_records = [
        raw(record_id, score=score)
        for record_id, score in enumerate(["x", "2 x 1", "2x1", "2 x 2", None])
    ]
    assert_rows(
        records.score_revisions(spark, folder(raw_matches=raw_records)).drop(
            "data_source", "home_team", "guest_team"
        ),
        (1, 0, None, None, 2, 1, "added"),
        (3, 2, 2, 1, 2, 2, "corrected"),
        (4, 3, 2, 2, None, None, "withdrawn"),
    )


def test_recrawl_backlog(spark, folder):
    rows = [
        match(1, day(1), "A", "B"),
        match(2, day(1), "A", "B", 1, 0),
        match(3, day(2), "C", "D"),
        match(4, None, "E", "F"),
        match(5, day(300), "G", "H"),
        match(6, day(3), "I", "J", 0, 0, home_formation=None),
        match(7, day(3), "A", "B", 0, 0, data_source="elsewhere"),
    ]
    assert_rows(
        records.recrawl_backlog(spark, folder(match_history=rows)),
        (build.round_url(1), 5, 2, 1, day(2)),
    )


def test_lineups(spark, folder):
    first_lineup = [
        player("Ana", goals=2, yellow_card=True),
        player("Bia", substitution_status="substituted_out"),
    ]
    second_lineup = [
        player("Ana", goals=None, red_card=True),
        player("Cai", goals=1),
        player("Cai"),
        player(None),
    ]
    rows = [
        match(1, day(0), "A", "B", 3, 0, home_lineup=first_lineup),
        match(2, day(7), "C", "A", 0, 1, away_lineup=second_lineup),
        match(
            3,
            day(14),
            "A",
            "D",
            home_lineup=[player("Bia"), player("Cai"), player("Duda")],
        ),
    ]
    data_dir = folder(match_history=rows)
    assert_rows(records.lineup_goal_audit(spark, data_dir), (1, "home", "A", 3, 2, 1))
    assert_rows(
        records.player_season_totals(spark, data_dir).drop(
            "competition", "year", "team"
        ),
        ("Ana", 2, 2, 1, 1, 0, 0),
        ("Bia", 2, 0, 0, 0, 0, 1),
        ("Cai", 3, 1, 0, 0, 0, 0),
        ("Duda", 1, 0, 0, 0, 0, 0),
    )
    assert_rows(
        records.lineup_features_job(spark, data_dir),
        (1, "home", "A", 2, 2, None, 0, 0, 0, 0),
        (2, "guest", "A", 2, 1, 1, 1, 2, 1, 0),
        (3, "home", "A", 3, 1, 1, 3, 1, 0, 0),
    )


def test_unify_team_names_merges_variants_and_is_idempotent(spark, tmp_path):
    pairings = [
        ("São Rio", "São Rio"),
        ("SÃO\u00a0 rio ", "Sao Rio"),
        ("Sa\u0303o Rio", None),
        ("fc", "FC"),
        (" ", ""),
    ]
    matches_df = build.table(
        spark,
        "match_history",
        [match(n, day(n), *teams) for n, teams in enumerate(pairings)],
    )
    unified_df = unify_team_names(matches_df, str(tmp_path / "once"))
    assert_rows(
        unified_df.select("match_id", "home_team", "guest_team", "renamed"),
        (0, "São Rio", "São Rio", False),
        (1, "São Rio", "Sao Rio", True),
        (2, "São Rio", None, True),
        (3, "FC", "FC", True),
        (4, "", "", True),
    )
    assert spark.read.parquet(replacements_path(str(tmp_path / "once"))).count() == 4
    assert (
        unify_team_names(unified_df, str(tmp_path / "twice"))
        .filter("renamed")
        .isEmpty()
    )


def test_season_simulation_approximates_exact_expected_values(spark, folder):
    new_team_matches = [match(6, day(50), "D", "D"), match(7, day(400), "A", "E")]
    simulation_df = standings.season_simulation_job(
        spark, folder(match_history=LEAGUE_MATCHES + new_team_matches), moment=day(35)
    )
    # (weight, points awarded) for each outcome of B vs. A and A vs. C.
    remaining_matches = [
        [(1, {"B": 3}), (2, {"A": 1, "B": 1}), (4, {"A": 3})],
        [(4, {"A": 3}), (2, {"A": 1, "C": 1}), (1, {"C": 3})],
    ]
    initial_points = {"A": 6, "B": 1, "C": 1}
    rows_by_team = {row.team: row for row in simulation_df.collect()}
    assert {
        team: (row.points, row.remaining) for team, row in rows_by_team.items()
    } == {"A": (6, 2), "B": (1, 1), "C": (1, 1)}
    for team, row in rows_by_team.items():
        expected_points = expected_position = 0
        for outcomes in product(*remaining_matches):
            probability = prod(weight / 7 for weight, _ in outcomes)
            final_points = {
                name: initial_points[name]
                + sum(awarded.get(name, 0) for _, awarded in outcomes)
                for name in initial_points
            }
            expected_points += probability * final_points[team]
            expected_position += probability * (
                0.5
                + sum(
                    (points > final_points[team]) + (points == final_points[team]) / 2
                    for points in final_points.values()
                )
            )
        assert row.mean_points == pytest.approx(expected_points, abs=0.2)
        assert row.mean_position == pytest.approx(expected_position, abs=0.06)
        assert row.title_share == (team == "A")
