"""Elo ratings per competition: a measure of form that accounts for the opponents' strength.

Ratings depend on all earlier matches, so each competition is processed sequentially by one task. A
competition too large for that is split into time segments that are processed in parallel from estimated
opening ratings. Each pass corrects the estimates (multiple shooting with a diagonal Newton step) and makes at
least one more segment exact; the ratings converge in about 25 passes regardless of the number of segments.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.sides import MATCH_ORDER, SIDES
from touchline.scaling.groups import (
    dense_ranks,
    kept_by,
    map_group_batches,
    encode_sort_keys,
)
from touchline.scaling.scratch import ScratchTable, materialize
from touchline.scaling.segments import Segments, measure_skew
from touchline.sources.tables import empty_table

# The starting rating, the maximum change per match, and the rating difference that gives 10:1 odds.
INITIAL_RATING = 1500.0
K_FACTOR = 20.0
SCALE = 400.0
# Opening ratings have converged when a pass changes none of them by more than this.
TOLERANCE = 1e-9
MAX_PASSES = 500

_SEGMENT_KEY = ("competition", "segment")
_RATINGS_SCHEMA = (
    "match_id bigint, home_rating double, guest_rating double, home_expected double"
)
_OPENING_RATINGS_SCHEMA = (
    "competition string, segment int, team string, opening double, moved double"
)
_CLOSING_RATINGS_SCHEMA = "competition string, segment int, team string, opening double, closing double, retained double"


def compute_elo_ratings(matches: DataFrame) -> DataFrame:
    """Compute both teams' pre-match ratings and the expected result.

    Only matches with a date, a result and two different teams are rated.
    """
    games = matches.filter(
        "match_date IS NOT NULL AND winning_team IS NOT NULL AND home_team != guest_team"
    ).selectExpr(
        "competition",
        *MATCH_ORDER,
        *SIDES,
        "CASE winning_team WHEN 'home' THEN 1D WHEN 'draw' THEN 0.5D ELSE 0D END AS result",
    )
    skew = measure_skew(games, ["competition"])
    if skew is None:
        return _rate_by_competition(games)
    segments = Segments(games, ["competition"], MATCH_ORDER, skew)
    regular_games, skewed_games = segments.separate(games)
    return _rate_by_competition(regular_games).unionByName(
        _rate_in_segments(segments.with_segment(skewed_games, "segment"))
    )


def _rate_by_competition(games: DataFrame) -> DataFrame:
    return games.groupBy("competition").applyInArrow(
        lambda table: _apply_elo_updates(table, {}), _RATINGS_SCHEMA
    )


def _rate_in_segments(games: DataFrame) -> DataFrame:
    openings = ScratchTable(empty_table(games.sparkSession, _OPENING_RATINGS_SCHEMA))
    with kept_by(materialize(games), _SEGMENT_KEY) as games:
        for _ in range(MAX_PASSES):
            openings = openings.advance(_update_opening_ratings(games, openings.rows))
            if openings.rows.filter(F.col("moved") > TOLERANCE).isEmpty():
                segments = games.groupBy(*_SEGMENT_KEY).cogroup(
                    openings.rows.groupBy(*_SEGMENT_KEY)
                )
                return materialize(
                    segments.applyInArrow(
                        lambda segment_games, segment_openings: _apply_elo_updates(
                            segment_games, _to_ratings_dict(segment_openings)
                        ),
                        _RATINGS_SCHEMA,
                    )
                )
    raise ArithmeticError(f"Elo ratings did not settle in {MAX_PASSES} passes")


def _update_opening_ratings(games: DataFrame, openings: DataFrame) -> DataFrame:
    """Run one pass: compute each segment's closing ratings and propagate them forward. Only ratings are shuffled."""
    closings = (
        games.groupBy(*_SEGMENT_KEY)
        .cogroup(openings.groupBy(*_SEGMENT_KEY))
        .applyInArrow(_compute_closing_ratings, _CLOSING_RATINGS_SCHEMA)
    )
    return map_group_batches(
        closings, ["competition", "team"], _propagate_ratings, _OPENING_RATINGS_SCHEMA
    )


def _sort_matches(games: pa.Table) -> pa.Table:
    return games.sort_by([(name, "ascending") for name in MATCH_ORDER])


def _to_ratings_dict(openings: pa.Table) -> dict[str, float]:
    return dict(zip(openings["team"].to_pylist(), openings["opening"].to_pylist()))


def _apply_elo_updates(games: pa.Table, ratings: dict[str, float]) -> pa.Table:
    """Update ``ratings`` in place in match order, and return the pre-match ratings and expected results."""
    games = _sort_matches(games)
    pre_match_rows = []
    for home, guest, result in zip(
        *(games[name].to_numpy().tolist() for name in (*SIDES, "result"))
    ):
        home_rating = ratings.get(home, INITIAL_RATING)
        guest_rating = ratings.get(guest, INITIAL_RATING)
        expected = 1 / (1 + 10 ** ((guest_rating - home_rating) / SCALE))
        delta = K_FACTOR * (result - expected)
        ratings[home], ratings[guest] = home_rating + delta, guest_rating - delta
        pre_match_rows.append((home_rating, guest_rating, expected))
    columns = [games["match_id"], *np.array(pre_match_rows).reshape(-1, 3).T]
    return pa.table(
        columns, names=["match_id", "home_rating", "guest_rating", "home_expected"]
    )


def _compute_closing_ratings(
    key: tuple, games: pa.Table, openings: pa.Table
) -> pa.Table:
    """Compute each team's closing rating and its sensitivity to the opening rating (``retained``)."""
    games, opening_ratings = _sort_matches(games), _to_ratings_dict(openings)
    closing_ratings = dict(opening_ratings)
    expected = _apply_elo_updates(games, closing_ratings)["home_expected"].to_numpy()
    log_sensitivity = np.log1p(
        -K_FACTOR * np.log(10) / SCALE * expected * (1 - expected)
    )
    encoded_teams = pa.concat_arrays(
        [games[side].combine_chunks() for side in SIDES]
    ).dictionary_encode()
    teams = encoded_teams.dictionary.to_pylist()
    return pa.table(
        {
            "competition": pa.repeat(key[0], len(teams)),
            "segment": pa.repeat(key[1], len(teams)),
            "team": encoded_teams.dictionary,
            "opening": [opening_ratings.get(team, INITIAL_RATING) for team in teams],
            "closing": [closing_ratings[team] for team in teams],
            "retained": np.exp(
                np.bincount(
                    encoded_teams.indices.to_numpy(), np.tile(log_sensitivity, 2)
                )
            ),
        }
    )


def _propagate_ratings(closings: pa.Table) -> pa.Table:
    """Propagate each team's corrected closing rating to the next segment it plays in."""
    closings = closings.sort_by(
        [(name, "ascending") for name in ("competition", "team", "segment")]
    )
    is_first_segment = (
        np.diff(
            dense_ranks(*encode_sort_keys(closings.select(["competition", "team"]))),
            prepend=-1,
        )
        > 0
    )
    estimated_opening, closing, sensitivity = (
        closings[name].to_numpy() for name in ("opening", "closing", "retained")
    )
    opening = np.full(len(closings), INITIAL_RATING)
    for i in np.flatnonzero(~is_first_segment):
        opening[i] = closing[i - 1] + sensitivity[i - 1] * (
            opening[i - 1] - estimated_opening[i - 1]
        )
    return (
        closings.select(["competition", "segment", "team"])
        .append_column("opening", [opening])
        .append_column("moved", [np.abs(opening - estimated_opening)])
    )
