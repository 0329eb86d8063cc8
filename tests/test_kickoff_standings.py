"""Tests for standings as of kickoff, against a reference that replays each season one kickoff at a time."""

from collections import Counter, defaultdict
from itertools import groupby
from operator import itemgetter

import pytest

from tests.support import build
from tests.support.build import day, match
from tests.support.compare import assert_same_rows, collect_by_key, read_stored_rows
from touchline.operators import season
from touchline.operators.features import engineer_features
from touchline.sources.tables import read_table

OPPOSITE_SIDE = {"home": "guest", "guest": "home"}
STANDINGS_COLUMNS = (
    "current_position",
    "goals_scored",
    "goals_conceded",
    "wins_so_far",
    "draws_so_far",
    "losses_so_far",
)


def reference_standings(matches):
    """Return standings at kickoff by (match_id, side). The stable sort breaks ties by order of entry into the table."""
    tables = defaultdict(dict)
    records = defaultdict(Counter)
    standings = {}
    dated_matches = sorted(
        (row for row in matches if row["match_date"]),
        key=itemgetter("match_date", "match_id"),
    )
    for kickoff, simultaneous_matches in groupby(
        dated_matches, itemgetter("match_date")
    ):
        keyed_matches = [
            (row, (row["competition"], kickoff.year)) for row in simultaneous_matches
        ]
        sides = [
            (row, side, row[f"{side}_team"], season_key)
            for row, season_key in keyed_matches
            for side in OPPOSITE_SIDE
        ]
        for row, side, team, season_key in sides:
            table = tables[season_key]
            sort_keys = {
                name: (points, scored - conceded, scored)
                for name, (points, scored, conceded) in table.items()
            }
            ranking = sorted(sort_keys, key=sort_keys.get, reverse=True)
            standing = (
                (ranking.index(team) + 1, *table[team][1:])
                if team in table
                else (None, 0, 0)
            )
            standings[row["match_id"], side] = (
                *standing,
                *(records[season_key, team][points] for points in (3, 1, 0)),
            )
        for row, side, team, season_key in sides:
            points = {side: 3, "draw": 1, OPPOSITE_SIDE[side]: 0}.get(
                row["winning_team"]
            )
            records[season_key, team][points] += team is not None
            opponent, goals = row[f"{OPPOSITE_SIDE[side]}_team"], (
                row[f"score_{side}_team"],
                row[f"score_{OPPOSITE_SIDE[side]}_team"],
            )
            if None not in (team, opponent, *goals) and team != opponent:
                tables[season_key][team] = [
                    a + b
                    for a, b in zip(
                        tables[season_key].get(team, (0, 0, 0)), (points or 0, *goals)
                    )
                ]
    return standings


@pytest.mark.parametrize("is_cut", [False, True])
def test_standings_match_reference(spark, messy_dir, request, is_cut):
    if is_cut:
        request.getfixturevalue("tiny_tasks")
    matches = read_table(spark, messy_dir, "match_history")
    expected = reference_standings(read_stored_rows(messy_dir, "match_history"))
    features = collect_by_key(
        season.compute_season_features(matches, known_at_kickoff=True)
    )
    assert len(features) == matches.count()
    for match_id, row in features.items():
        for side in OPPOSITE_SIDE:
            actual = tuple(row[f"{side}_team_{column}"] for column in STANDINGS_COLUMNS)
            assert actual == expected.get((match_id, side), (None, 0, 0, 0, 0, 0))
    record_df = season.compute_season_record(matches, known_at_kickoff=True)
    assert_same_rows(
        record_df,
        [{name: row[name] for name in record_df.columns} for row in features.values()],
    )


def test_simultaneous_matches_use_the_same_standings(spark):
    rows = [
        match(1, day(1), "A", "B", 1, 0),
        match(2, day(2), "B", "C", 5, 0),
        match(3, day(2), "A", "B", 0, 0),
    ]
    matches = build.table(spark, "match_history", rows)
    assert sorted(season.find_kickoff_leaks(matches).collect()) == [
        (3, "guest", "B", 1, 2, 1, 0, 0, 0, 1, 1),
        (3, "home", "A", 2, 1, 1, 1, 0, 0, 0, 0),
    ]
    features = collect_by_key(engineer_features(matches, known_at_kickoff=True))
    assert (
        features[2]["home_team_current_position"]
        == features[3]["guest_team_current_position"]
        == 2
    )
