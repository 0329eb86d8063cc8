"""Reshape matches into one row per side and back.

Team features are computed on side rows, where a team's home and away matches form one timeline.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.scaling.joins import lookup_join

SIDES = ("home_team", "guest_team")
# Matches are ordered by kickoff, with the match id as the tiebreaker.
MATCH_ORDER = ("match_date", "match_id")
# League points for a win, a draw and a loss.
WIN, DRAW, LOSS = 3, 1, 0


def to_sides(matches: DataFrame, merge_self_matches: bool = False) -> DataFrame:
    """Explode each match into one row per side, with columns from that side's perspective.

    Adds ``is_home``, ``is_guest``, ``team``, ``opponent``, ``goals_scored``, ``goals_conceded`` and
    ``points``, which is null without a result. With ``merge_self_matches``, a team's match against itself
    yields only the home row, which represents both sides and has both flags set.
    """
    is_merged = (
        "coalesce(home_team = guest_team, false)" if merge_self_matches else "false"
    )
    side_exprs = {
        "is_guest": f"NOT is_home OR {is_merged}",
        "team": "IF(is_home, home_team, guest_team)",
        "opponent": "IF(is_home, guest_team, home_team)",
        "goals_scored": "IF(is_home, score_home_team, score_guest_team)",
        "goals_conceded": "IF(is_home, score_guest_team, score_home_team)",
        "points": f"""CASE winning_team WHEN 'home' THEN IF(is_home, {WIN}, {LOSS})
                                        WHEN 'guest' THEN IF(is_home, {LOSS}, {WIN}) WHEN 'draw' THEN {DRAW} END""",
    }
    return (
        matches.withColumn("is_home", F.expr("explode(array(true, false))"))
        .filter(f"is_home OR NOT {is_merged}")
        .withColumns({name: F.expr(sql) for name, sql in side_exprs.items()})
    )


def own_feature(name: str) -> str:
    """Return a SQL expression that selects ``home_team_<name>`` or ``guest_team_<name>`` based on the row's side."""
    return f"IF(is_home, home_team_{name}, guest_team_{name})"


def to_matches(
    sides: DataFrame, value_columns: Sequence[str], shared: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per ``match_id``, with each value column as ``home_team_<column>`` and ``guest_team_<column>``.

    ``shared`` columns are equal on both sides and pass through. The two sides of a match rarely share a
    partition, so the rows are repartitioned first to avoid an ineffective map-side aggregation.
    """
    aggregations = [
        F.expr(f"max({column}) FILTER (WHERE {flag}) AS {side}_{column}")
        for side, flag in zip(SIDES, ("is_home", "is_guest"))
        for column in value_columns
    ]
    return sides.repartition("match_id").groupBy("match_id", *shared).agg(*aggregations)


def join_by_kickoff(
    matches: DataFrame, team_rows: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Join ``value_columns`` to both sides of each match on ``team`` and ``match_date``; null where unmatched.

    ``team_rows`` must have one row per team and kickoff. For values that differ between a team's matches with
    the same kickoff, use side rows and :func:`to_matches` instead.
    """
    valid_rows = team_rows.filter("team IS NOT NULL AND match_date IS NOT NULL")
    for side in SIDES:
        aliased_columns = (
            F.col(column).alias(f"{side}_{column}") for column in value_columns
        )
        side_lookup = valid_rows.select(
            F.col("team").alias(side), "match_date", *aliased_columns
        )
        matches = lookup_join(matches, side_lookup, [side, "match_date"])
    return matches
