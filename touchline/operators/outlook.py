"""Project final season standings with a Monte Carlo simulation of the remaining matches."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import timestamp_ntz_literal
from touchline.operators.league import aggregate_team_totals
from touchline.operators.sides import DRAW, LOSS, SIDES, WIN
from touchline.scaling.groups import repartition_by_key
from touchline.scaling.joins import lookup_join
from touchline.scaling.lottery import ticket
from touchline.scaling.scratch import materialize
from touchline.scaling.segments import DEFAULT_TASK_ROWS, task_rows

DEFAULT_RUNS = 1_000
DEFAULT_SEED = 42
# A team's matches are co-located to pre-aggregate points before a shuffle. Above this count they are split into chunks.
MATCHES_PER_CHUNK = 200

_TEAM_KEY = ["competition", "team"]
_RECORD_COLUMNS = ("wins", "draws", "losses")


def simulate_season(
    matches: DataFrame,
    as_of: datetime,
    runs: int = DEFAULT_RUNS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``points`` at ``as_of`` and that year's projected final standings, per competition and team.

    Matches at or after ``as_of`` count as ``remaining``; their stored results are ignored. Each run samples their
    outcomes independently. A win has weight 1 plus the team's wins and its opponent's losses to date, and a draw has
    weight 1 plus both teams' draws. Teams are ranked by points, with ties broken randomly. ``mean_points``,
    ``mean_position`` and ``title_share`` are averaged across runs. Samples are hashes of the seed, match and run,
    so task retries are deterministic.
    """
    season_matches = matches.filter(F.year("match_date") == as_of.year)
    is_past = F.col("match_date") < timestamp_ntz_literal(as_of)
    remaining_matches = (
        season_matches.filter(~is_past)
        .filter("home_team != guest_team")
        .select("competition", "match_id", *SIDES)
    )
    teams = materialize(
        _build_starting_table(season_matches.filter(is_past), remaining_matches)
    )

    def build_simulation_input(team_subset: DataFrame) -> DataFrame:
        return _build_side_outcome_weights(remaining_matches, team_subset).unionByName(
            team_subset.selectExpr(*_TEAM_KEY, "points", "0L AS part"), True
        )

    # Simulate a competition in a single task if its final standings fit. Only larger ones shuffle per-run rows.
    competition_sizes = teams.groupBy("competition").agg(
        F.sum(1 + F.col("remaining") / MATCHES_PER_CHUNK).alias("parts")
    )
    oversized = competition_sizes.filter(
        F.col("parts") * runs > task_rows(teams)
    ).select("competition")
    single_task_teams, multi_task_teams = (
        lookup_join(teams, oversized, ["competition"], how)
        for how in ("left_anti", "left_semi")
    )
    num_partitions = max(
        matches.sparkSession.sparkContext.defaultParallelism,
        math.ceil(teams.count() * runs / DEFAULT_TASK_ROWS),
    )
    projections = _average_simulated_tables(
        build_simulation_input(single_task_teams).repartition(
            num_partitions, "competition"
        ),
        runs,
        seed,
    ).union(
        _average_simulated_tables(
            repartition_by_key(
                build_simulation_input(multi_task_teams), *_TEAM_KEY, "part"
            ),
            runs,
            seed,
        )
    )
    return lookup_join(
        teams.select(*_TEAM_KEY, "points", "remaining"), projections, _TEAM_KEY, "inner"
    )


def _average_simulated_tables(sides: DataFrame, runs: int, seed: int) -> DataFrame:
    """Simulate and average final standings, given one row per match side and one starting-points row per team."""
    run = F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run")
    outcome_sample = F.pmod(
        ticket(F.struct("match_id", "run"), seed, "match"),
        F.expr("home_win + even + guest_win"),
    )
    points = (
        F.when(F.col("match_id").isNull(), F.col("points"))
        .when(outcome_sample < F.col("even"), DRAW)
        .when((outcome_sample < F.expr("even + home_win")) == F.col("is_home"), WIN)
        .otherwise(LOSS)
    )
    final_points = (
        sides.select("*", run)
        .groupBy(*_TEAM_KEY, "run")
        .agg(F.sum(points).alias("final"))
    )

    tiebreaker = ticket(F.struct(*_TEAM_KEY, "run"), seed, "tie")
    position = F.row_number().over(
        Window.partitionBy("competition", "run").orderBy(F.desc("final"), tiebreaker)
    )
    return (
        final_points.withColumn("position", position)
        .groupBy(*_TEAM_KEY)
        .agg(
            F.avg("final").alias("mean_points"),
            F.avg("position").alias("mean_position"),
            F.expr("avg(int(position = 1)) AS title_share"),
        )
    )


def _build_starting_table(
    played_matches: DataFrame, remaining_matches: DataFrame
) -> DataFrame:
    """Return current points, win/draw/loss record and ``remaining`` match count for each team in either input."""
    remaining_appearances = remaining_matches.select(
        "competition",
        F.explode(F.array(*SIDES)).alias("team"),
        F.lit(1).alias("remaining"),
    )
    combined = (
        aggregate_team_totals(played_matches)
        .select(*_TEAM_KEY, "points", *_RECORD_COLUMNS)
        .unionByName(remaining_appearances, allowMissingColumns=True)
    )
    metric_columns = ("points", *_RECORD_COLUMNS, "remaining")
    return combined.groupBy(*_TEAM_KEY).agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns)
    )


def _build_side_outcome_weights(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per match side with the three outcome weights and a salt (``part``) to chunk a team's matches."""
    for side, alias in zip(SIDES, ("home", "guest")):
        team_records = teams.select(
            "competition",
            F.col("team").alias(side),
            F.struct(*_RECORD_COLUMNS, "remaining").alias(alias),
        )
        matches = lookup_join(matches, team_records, ["competition", side], "inner")
    sides = matches.selectExpr(
        "competition",
        "match_id",
        "1 + home.wins + guest.losses AS home_win",
        "1 + home.draws + guest.draws AS even",
        "1 + guest.wins + home.losses AS guest_win",
        "stack(2, true, home_team, home.remaining, false, guest_team, guest.remaining) AS (is_home, team, remaining)",
    )
    salt = F.pmod(
        F.xxhash64("match_id"), F.ceil(F.col("remaining") / MATCHES_PER_CHUNK)
    )
    return sides.withColumn("part", salt).drop("remaining")
