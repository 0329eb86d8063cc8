"""Outcome rates by individual pre-match features, used as baselines for the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.fixtures import get_latest_per_fixture
from touchline.operators.season import compute_season_positions
from touchline.scaling.joins import shuffle_join


def formation_matchups(matches: DataFrame) -> DataFrame:
    """Compute outcome shares and mean goals by home and away formation, using the latest record per fixture."""
    required_cols = [
        "home_formation",
        "away_formation",
        "score_home_team",
        "score_guest_team",
        "winning_team",
    ]
    return (
        get_latest_per_fixture(matches, *required_cols)
        .dropna(subset=required_cols)
        .groupBy("home_formation", "away_formation")
        .agg(
            *_outcome_share_columns(),
            F.avg("score_home_team").alias("mean_home_goals"),
            F.avg("score_guest_team").alias("mean_guest_goals"),
        )
    )


def position_gap_outcomes(matches: DataFrame) -> DataFrame:
    """Compute outcome shares by pre-match league position gap. A negative gap means the home team ranked higher."""
    gaps = compute_season_positions(matches).selectExpr(
        "match_id", "home_team_position_difference AS position_gap"
    )
    results = matches.select("match_id", "winning_team").filter(
        "winning_team IS NOT NULL"
    )
    return (
        shuffle_join(gaps.filter("position_gap IS NOT NULL"), results)
        .groupBy("position_gap")
        .agg(*_outcome_share_columns())
    )


def _outcome_share_columns() -> list[Column]:
    outcome_by_column = {
        "home_win_share": "home",
        "guest_win_share": "guest",
        "draw_share": "draw",
    }
    return [
        F.count("*").alias("matches"),
        *(
            F.expr(f"count_if(winning_team = '{outcome}') / count(*) AS {name}")
            for name, outcome in outcome_by_column.items()
        ),
    ]
