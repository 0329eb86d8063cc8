"""League tables.

A season is one competition in one year. The year defaults to the calendar year of the kickoff; pass another column
or SQL expression as ``year`` to override it, for example for seasons that span two calendar years.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import timestamp_ntz_literal
from touchline.operators.sides import DRAW, LOSS, WIN, to_sides
from touchline.scaling.joins import lookup_join
from touchline.scaling.look_back import number_rows
from touchline.scaling.scratch import materialize

SEASON_KEY = ("competition", "year")
CALENDAR_YEAR = "year(match_date)"
TABLE_TOTALS = (
    "played",
    "wins",
    "draws",
    "losses",
    "points",
    "goals_scored",
    "goals_conceded",
)

# A match counts for the table if it has a date, both scores and two different teams.
COUNTS_FOR_TABLE_CONDITION = """coalesce(match_date IS NOT NULL AND home_team != guest_team
    AND score_home_team IS NOT NULL AND score_guest_team IS NOT NULL, false)"""
# Final tie-breaker: the team whose first counted match came earlier ranks higher, home before guest.
FIRST_APPEARANCE_EXPR = "struct(match_date, match_id, is_guest)"
TABLE_SORT_COLUMNS = ("by_points", "by_difference", "by_goals", "debut")


def table_sort_exprs(points: str, scored: str, conceded: str) -> list[str]:
    """Return SQL expressions for the first three ``TABLE_SORT_COLUMNS``. Ascending order puts the top team first."""
    return [
        f"-({points}) AS by_points",
        f"({conceded}) - ({scored}) AS by_difference",
        f"-({scored}) AS by_goals",
    ]


def aggregate_team_totals(
    matches: DataFrame, per: Sequence[str] = (), year: str = CALENDAR_YEAR
) -> DataFrame:
    """Aggregate ``TABLE_TOTALS`` and ``debut`` by season, team and ``per`` columns, for batch or streaming input."""
    sides = to_sides(matches.filter(COUNTS_FOR_TABLE_CONDITION)).withColumn(
        "year", F.expr(year)
    )
    return sides.groupBy(*SEASON_KEY, "team", *per).agg(
        F.count("*").alias("played"),
        F.expr(f"count_if(points = {WIN}) AS wins"),
        F.expr(f"count_if(points = {DRAW}) AS draws"),
        F.expr(f"count_if(points = {LOSS}) AS losses"),
        F.expr("sum(coalesce(points, 0)) AS points"),
        F.sum("goals_scored").alias("goals_scored"),
        F.sum("goals_conceded").alias("goals_conceded"),
        F.expr(f"min({FIRST_APPEARANCE_EXPR}) AS debut"),
    )


def rank_teams(
    totals: DataFrame, partition_columns: Sequence[str] = SEASON_KEY
) -> DataFrame:
    """Add ``position`` and ``goal_difference`` to team totals. Positions are unique within ``partition_columns``."""
    sortable_totals = materialize(totals).selectExpr(
        "*", *table_sort_exprs("points", "goals_scored", "goals_conceded")
    )
    return number_rows(
        sortable_totals, partition_columns, TABLE_SORT_COLUMNS, "position"
    ).selectExpr(
        *partition_columns,
        "team",
        "position",
        *TABLE_TOTALS,
        "goals_scored - goals_conceded AS goal_difference",
        "debut",
    )


def build_league_table(
    matches: DataFrame, cutoff: datetime | None = None, year: str = CALENDAR_YEAR
) -> DataFrame:
    """Build each season's league table, optionally using only matches that kicked off before ``cutoff``."""
    if cutoff is not None:
        matches = matches.filter(F.col("match_date") < timestamp_ntz_literal(cutoff))
    return rank_teams(aggregate_team_totals(matches, year=year)).drop("debut")


def build_monthly_league_tables(matches: DataFrame) -> DataFrame:
    """Build a month-end league table snapshot for each month in which a season had a counted match."""
    matches = matches.filter(COUNTS_FOR_TABLE_CONDITION).withColumns(
        {"year": F.year("match_date"), "month": F.month("match_date")}
    )
    active_months = matches.groupBy(*SEASON_KEY).agg(
        F.collect_set("month").alias("months")
    )
    team_window = Window.partitionBy(*SEASON_KEY, "team").orderBy("month")
    year_to_date = aggregate_team_totals(matches, per=["month"]).withColumns(
        {name: F.sum(name).over(team_window) for name in TABLE_TOTALS}
        | {
            "debut": F.min("debut").over(team_window),
            "next_month": F.lead("month", default=13).over(team_window),
        }
    )
    # Forward-fill each team's totals until it plays again, so it also appears in the intervening months' tables.
    snapshot_months = F.explode(
        F.expr("filter(months, m -> m >= month AND m < next_month)")
    )
    totals = (
        lookup_join(year_to_date, active_months, SEASON_KEY, "inner")
        .withColumn("month", snapshot_months)
        .selectExpr(
            "competition",
            "make_date(year, month, 1) AS month_start",
            "team",
            *TABLE_TOTALS,
            "debut",
        )
    )
    return rank_teams(totals, ["competition", "month_start"]).drop("debut")
