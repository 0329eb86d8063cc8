"""Recent form: results and goals of a team's last matches before kickoff."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.sides import DRAW, LOSS, MATCH_ORDER, WIN, to_matches, to_sides
from touchline.scaling.look_back import LookBackSpec

FORM_WINDOW_SIZE = 5
FORM_METRICS = (
    "wins",
    "draws",
    "loses",
    "goals_scored",
    "goals_conceded",
    "goal_difference",
)


def form_column_names(n: int = FORM_WINDOW_SIZE) -> list[str]:
    """Return the column names of one team's form metrics over ``n`` matches."""
    return [f"{metric}_last_{n}" for metric in FORM_METRICS]


def form_aggregates() -> list[Column]:
    """Return the aggregates that compute ``FORM_METRICS`` from side rows. Null scores and results contribute 0."""
    scored = "coalesce(goals_scored, 0)"
    conceded = "coalesce(goals_conceded, 0)"
    result_counts = [f"count_if(points = {points})" for points in (WIN, DRAW, LOSS)]
    return [
        F.expr(sql)
        for sql in (
            *result_counts,
            f"sum({scored})",
            f"sum({conceded})",
            f"sum({scored} - {conceded})",
        )
    ]


def add_side_form(
    sides: DataFrame, n: int = FORM_WINDOW_SIZE, skip_unplayed: bool = False
) -> DataFrame:
    """Add the form metrics to side rows. ``sides`` must contain each team's full history."""
    form_columns = form_column_names(n)
    # Rows with a null date or team are partitioned by match, so they neither have history nor count towards any.
    sides = sides.withColumn(
        "stray",
        F.expr("IF(match_date IS NULL OR team IS NULL, xxhash64(match_id), NULL)"),
    )
    sort_columns, filter_column = MATCH_ORDER, None
    if skip_unplayed:
        sides = sides.withColumn("is_played", F.expr("points IS NOT NULL"))
        sort_columns = ("match_date", "is_played", "match_id")
        filter_column = "is_played"
    look_back = LookBackSpec(
        ["team", "stray"],
        sort_columns,
        n,
        earlier=dict(zip(form_columns, form_aggregates())),
        counted=filter_column,
    )
    zero_filled = {name: F.expr(f"coalesce({name}, 0)") for name in form_columns}
    return look_back.over(sides).withColumns(zero_filled).drop("stray", "is_played")


def compute_recent_form(
    matches: DataFrame, n: int = FORM_WINDOW_SIZE, skip_unplayed: bool = False
) -> DataFrame:
    """Compute both teams' wins, draws, losses and goals in their last ``n`` matches with a strictly earlier kickoff.

    History spans all competitions and years. A match without a result counts towards the window size unless
    ``skip_unplayed`` is set. Metrics are 0 if the history, team name or date is missing.
    """
    sides = add_side_form(to_sides(matches, merge_self_matches=True), n, skip_unplayed)
    return to_matches(sides, form_column_names(n))
