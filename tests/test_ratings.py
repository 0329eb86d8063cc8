"""Test both execution paths of Elo ratings and opponent-adjusted strength against reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, read_stored_rows
from touchline.operators import elo
from touchline.queries import standings
from touchline.scaling.segments import TASK_ROWS_CONFIG_KEY
from touchline.session import session_settings

EXECUTION_CASES = [
    ("medium_dir", {}),
    ("messy_dir", {}),
    ("messy_dir", {TASK_ROWS_CONFIG_KEY: "150"}),
]


def read_eligible_matches(data_dir, *required_columns):
    return [
        match
        for match in read_stored_rows(data_dir, "match_history")
        if None
        not in map(
            match.get, ("match_date", "home_team", "guest_team", *required_columns)
        )
        and match["home_team"] != match["guest_team"]
    ]


@pytest.mark.parametrize(
    ("data", "settings"), [*EXECUTION_CASES, ("messy_dir", {TASK_ROWS_CONFIG_KEY: "9"})]
)
def test_elo_matches_sequential_reference(spark, request, data, settings):
    data_dir = request.getfixturevalue(data)
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for match in sorted(
        read_eligible_matches(data_dir, "winning_team"),
        key=lambda m: (m["match_date"], m["match_id"]),
    ):
        home, guest = (
            (match["competition"], match[side]) for side in ("home_team", "guest_team")
        )
        home_expected = 1 / (1 + 10 ** ((ratings[guest] - ratings[home]) / 400))
        pre_match = {
            "home_rating": ratings[home],
            "guest_rating": ratings[guest],
            "home_expected": home_expected,
        }
        expected.append({"match_id": match["match_id"]} | pre_match)
        delta = 20 * (
            {"home": 1, "draw": 0.5, "guest": 0}[match["winning_team"]] - home_expected
        )
        ratings[home] += delta
        ratings[guest] -= delta
    with session_settings(spark, settings):
        assert_same_rows(
            standings.elo_ratings(spark, data_dir), expected, tolerance=1e-11
        )


def test_elo_raises_if_not_converged_within_max_passes(
    spark, messy_dir, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(elo, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        standings.elo_ratings(spark, messy_dir)


@pytest.mark.parametrize(("data", "settings"), EXECUTION_CASES)
def test_strength_matches_least_squares_solution(spark, request, data, settings):
    data_dir = request.getfixturevalue(data)
    matches_by_year, expected = defaultdict(list), []
    for match in read_eligible_matches(data_dir, "score_home_team", "score_guest_team"):
        matches_by_year[match["match_date"].year].append(match)
    for year, matches in matches_by_year.items():
        teams = sorted(
            {match[side] for match in matches for side in ("home_team", "guest_team")}
        )
        signs = [
            [
                (team == match["home_team"]) - (team == match["guest_team"])
                for team in teams
            ]
            for match in matches
        ]
        design = np.array(signs, float)
        margins = [
            match["score_home_team"] - match["score_guest_team"] for match in matches
        ]
        ratings = np.linalg.solve(
            design.T @ design + np.eye(len(teams)), design.T @ margins + 10
        )
        expected += [
            {"year": year, "team": team, "played": int(played), "rating": float(rating)}
            for team, played, rating in zip(teams, np.abs(design).sum(axis=0), ratings)
        ]
    with session_settings(spark, settings):
        assert_same_rows(
            standings.opponent_adjusted_strength(spark, data_dir), expected
        )
