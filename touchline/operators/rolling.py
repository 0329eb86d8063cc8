"""Rolling team and head-to-head features, and the indicators derived from them.

All functions take complete matches (see :func:`touchline.operators.cleaning.drop_incomplete_rows`) and use them
as both feature rows and history, across competitions and years. A match counts as one appearance per side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import translate
from touchline.operators.form import FORM_WINDOW_SIZE
from touchline.operators.sides import (
    DRAW,
    LOSS,
    MATCH_ORDER,
    SIDES,
    WIN,
    to_matches,
    to_sides,
)
from touchline.scaling.joins import shuffle_join
from touchline.scaling.look_back import LookBackSpec, number_rows

APPEARANCE_ORDER = (*MATCH_ORDER, "is_guest")
RESULT_NAMES = {WIN: "win", DRAW: "draw", LOSS: "loss"}
# Added to goals conceded to avoid division by zero.
CONCEDED_OFFSET = 0.1
# Teams whose mean points differ by less than this count as evenly matched.
STALEMATE_MARGIN = 0.5


def build_team_match_rows(matches: DataFrame) -> DataFrame:
    """Return one row per appearance, with goals, result, points and the team's match sequence number."""
    return number_rows(
        to_sides(matches), ["team"], APPEARANCE_ORDER, "team_match_seq"
    ).select(
        "match_id",
        F.expr("IF(is_home, 'home', 'guest') AS side"),
        *(
            "match_date",
            "team",
            "opponent",
            "is_home",
            "goals_scored",
            "goals_conceded",
        ),
        translate(F.col("points"), RESULT_NAMES).alias("result"),
        F.col("points").cast("bigint"),
        "team_match_seq",
    )


def compute_rolling_points(matches: DataFrame, n: int = FORM_WINDOW_SIZE) -> DataFrame:
    """Compute the mean and sample standard deviation of points over each team's previous ``n`` appearances.

    The output also includes both teams' match sequence numbers.
    """
    return _compute_rolling_team_stats(matches, n).selectExpr(
        "match_id", *_point_feature_exprs()
    )


def compute_recent_ratios(matches: DataFrame, n: int = FORM_WINDOW_SIZE) -> DataFrame:
    """Compute win, draw and loss ratios over the last ``n`` appearances with a strictly earlier kickoff."""
    return _compute_rolling_team_stats(matches, n).selectExpr(
        "match_id", *_ratio_feature_exprs(n)
    )


def compute_rolling_goals(matches: DataFrame, n: int = FORM_WINDOW_SIZE) -> DataFrame:
    """Compute mean goals scored and conceded over the previous ``n`` appearances; null for a team's first match."""
    return _compute_rolling_team_stats(matches, n).selectExpr(
        "match_id", *_goal_feature_exprs(n)
    )


def compute_clean_sheet_rates(
    matches: DataFrame, n: int = FORM_WINDOW_SIZE
) -> DataFrame:
    """Compute the clean sheet rate over the previous ``n`` appearances; null for teams that never play at home."""
    return _compute_rolling_team_stats(matches, n).selectExpr(
        "match_id", *_clean_sheet_feature_exprs(n)
    )


def compute_derived_features(
    matches: DataFrame, n: int = FORM_WINDOW_SIZE
) -> DataFrame:
    """Derive strength, dominance and balance indicators from the rolling features."""
    return _compute_rolling_team_stats(matches, n).selectExpr(
        "match_id", *_derived_feature_exprs(n)
    )


def compute_head_to_head(matches: DataFrame, n: int = FORM_WINDOW_SIZE) -> DataFrame:
    """Compute win and draw rates and mean goal difference over the pair's previous ``n`` meetings at either venue.

    All features default to 0 if the teams have not met before.
    """
    return _add_head_to_head_stats(matches, n).selectExpr(
        "match_id", *_head_to_head_feature_exprs()
    )


def compute_extended_features(
    matches: DataFrame, n: int = FORM_WINDOW_SIZE
) -> DataFrame:
    """Return all features in this module, along with each match's date, teams and winner."""
    return shuffle_join(
        _compute_rolling_team_stats(matches, n), _add_head_to_head_stats(matches, n)
    ).selectExpr(
        *("match_id", "match_date", *SIDES, "winning_team"),
        *_point_feature_exprs(),
        *_ratio_feature_exprs(n),
        *_goal_feature_exprs(n),
        *_clean_sheet_feature_exprs(n),
        *_head_to_head_feature_exprs(),
        *_derived_feature_exprs(n),
    )


def _add_head_to_head_stats(matches: DataFrame, n: int) -> DataFrame:
    """Add rolling means over the pair's previous meetings, relative to the team whose name sorts first."""
    meetings = matches.withColumns(
        {"first_team": F.least(*SIDES), "second_team": F.greatest(*SIDES)}
    )
    winner_expr = (
        "CASE winning_team WHEN 'home' THEN home_team WHEN 'guest' THEN guest_team END"
    )
    metric_exprs = {
        "first_won": f"IF({winner_expr} = first_team, 1, 0)",
        "second_won": f"IF({winner_expr} != first_team, 1, 0)",
        "drawn": "int(winning_team = 'draw')",
        "margin": "IF(home_team = first_team, 1, -1) * (double(score_home_team) - score_guest_team)",
    }
    rolling_aggs = {name: F.expr(f"avg({sql})") for name, sql in metric_exprs.items()}
    return (
        LookBackSpec(["first_team", "second_team"], MATCH_ORDER, n, rolling_aggs)
        .over(meetings)
        .fillna(0.0, list(metric_exprs))
    )


def _compute_rolling_team_stats(matches: DataFrame, n: int) -> DataFrame:
    """Compute all rolling stats for both teams with a single shuffle by team. Spark prunes unselected columns."""
    look_back_spec = LookBackSpec(
        ["team"],
        APPEARANCE_ORDER,
        n,
        previous={
            "points_avg": F.avg("points"),
            "points_std": F.stddev_samp("points"),
            "scored": F.avg("goals_scored"),
            "conceded": F.avg("goals_conceded"),
            "clean": F.expr("avg(int(goals_conceded = 0))"),
        },
        earlier={
            f"{name}_ratio": F.expr(f"avg(int(points = {points}))")
            for points, name in RESULT_NAMES.items()
        },
        totals={"number": F.lit(1)},
        least={"always_guest": F.col("is_guest")},
    )
    sides = look_back_spec.over(to_sides(matches)).withColumns(
        {
            "number": F.expr("number + 1"),
            "clean": F.expr("IF(always_guest, NULL, coalesce(clean, 0))"),
        }
    )
    return to_matches(
        sides, [*look_back_spec.previous, *look_back_spec.earlier, "number"]
    )


def _point_feature_exprs() -> list[str]:
    return [
        "home_team_number AS home_team_match_seq",
        "guest_team_number AS away_team_match_seq",
        "home_team_points_avg AS home_rolling_points_avg",
        "home_team_points_std AS home_rolling_points_std",
        "guest_team_points_avg AS away_rolling_points_avg",
        "guest_team_points_std AS away_rolling_points_std",
    ]


def _ratio_feature_exprs(n: int) -> list[str]:
    return [
        f"{side}_team_{result}_ratio AS {side}_{result}_ratio_last{n}"
        for side in ("home", "guest")
        for result in RESULT_NAMES.values()
    ]


def _goal_feature_exprs(n: int) -> list[str]:
    return [
        f"{side}_{metric} AS {side}_goals_{metric}_last_{n}"
        for side in SIDES
        for metric in ("scored", "conceded")
    ]


def _clean_sheet_feature_exprs(n: int) -> list[str]:
    return [f"{side}_clean AS {side}_cs_freq_last{n}" for side in SIDES]


def _head_to_head_feature_exprs() -> list[str]:
    return [
        "IF(home_team = first_team, first_won, second_won) AS home_team_h2h_win_pct",
        "IF(home_team = first_team, second_won, first_won) AS guest_team_h2h_win_pct",
        "drawn AS h2h_draw_pct",
        "IF(home_team = first_team, margin, 0 - margin) AS home_team_h2h_gd_trend",
        "IF(home_team = first_team, 0 - margin, margin) AS guest_team_h2h_gd_trend",
    ]


def _derived_feature_exprs(n: int) -> list[str]:
    points_diff_expr = "home_team_points_avg - guest_team_points_avg"
    return [
        f"{points_diff_expr} AS home_adv_pts_diff",
        f"home_team_scored - home_team_conceded AS home_goal_dominance_last{n}",
        f"guest_team_scored - guest_team_conceded AS away_goal_dominance_last{n}",
        "home_team_win_ratio * home_team_points_avg AS home_win_power",
        "guest_team_win_ratio * guest_team_points_avg AS away_win_power",
        f"coalesce(abs({points_diff_expr}) < {STALEMATE_MARGIN}, false) AS is_stalemate",
        f"home_team_clean / (home_team_conceded + {CONCEDED_OFFSET}) AS home_defense_strength",
        f"guest_team_clean / (guest_team_conceded + {CONCEDED_OFFSET}) AS away_defense_strength",
        f"{points_diff_expr} AS home_away_strength_diff",
        f"home_team_scored / (home_team_conceded + {CONCEDED_OFFSET}) AS home_attack_defense_ratio",
        f"guest_team_scored / (guest_team_conceded + {CONCEDED_OFFSET}) AS away_attack_defense_ratio",
        # Despite their names, these aren't streak lengths: each is a ratio weighted by the team's match count.
        "home_team_win_ratio * home_team_number AS home_win_streak",
        "guest_team_loss_ratio * guest_team_number AS away_loss_streak",
    ]
