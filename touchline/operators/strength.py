"""Opponent-adjusted team strength per year, estimated from goal differences.

The ratings minimize the squared error of every match's goal difference plus each team's squared distance
from ``MEAN_RATING``. This gives one sparse linear system per year, solved by conjugate gradient with a Jacobi
preconditioner. Matches are first aggregated by team pair. A year with few enough pairs is solved in a single
task; larger years require one join and one aggregation per iteration.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import translate
from touchline.operators.league import COUNTS_FOR_TABLE_CONDITION
from touchline.operators.sides import to_sides
from touchline.scaling.groups import kept_by
from touchline.scaling.joins import lookup_join
from touchline.scaling.scratch import ScratchTable, materialize
from touchline.scaling.segments import task_rows

MEAN_RATING = 10.0
# Convergence threshold for the root mean square of the scaled residuals.
TOLERANCE = 1e-11
MAX_ITERATIONS = 5_000
# Higher than the usual per-task row limit, since pair rows are small and the distributed solver takes about 80 passes.
MAX_PAIRS_PER_TASK = 4_000_000

_PAIR_PARTITION_KEY = ("year", "opponent", "part")
_RATINGS_SCHEMA = "year int, team string, played bigint, rating double"


def compute_opponent_adjusted_strength(
    matches: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute one ``rating`` per year and team across all competitions. Each year's ratings average ``MEAN_RATING``."""
    pairs = materialize(
        to_sides(matches.filter(COUNTS_FOR_TABLE_CONDITION))
        .groupBy(F.year("match_date").alias("year"), "team", "opponent")
        .agg(
            F.count("*").alias("meetings"),
            F.expr("sum(double(goals_scored) - goals_conceded) AS margin"),
        )
    )
    oversized = (
        pairs.groupBy("year")
        .count()
        .filter(F.col("count") > task_rows(pairs, MAX_PAIRS_PER_TASK))
    )
    large_years = [row.year for row in oversized.collect()]
    is_large = F.col("year").isin(large_years)
    small_years = pairs.filter(~is_large).groupBy("year")
    ratings = small_years.applyInArrow(
        lambda year_pairs: _solve_in_task(year_pairs, tolerance), _RATINGS_SCHEMA
    )
    return (
        ratings.unionByName(_solve_with_joins(pairs.filter(is_large), tolerance))
        if large_years
        else ratings
    )


def _solve_in_task(pairs: pa.Table, tolerance: float) -> pa.Table:
    teams = pc.unique(pairs["team"])
    team_index, opponent_index = (
        pc.index_in(pairs[name], teams).to_numpy() for name in ("team", "opponent")
    )
    match_counts = pairs["meetings"].to_numpy()
    diagonal = np.bincount(team_index, match_counts) + 1
    residual = np.bincount(team_index, pairs["margin"].to_numpy())
    offset = np.zeros(len(teams))
    direction = np.zeros(len(teams))
    error = np.inf
    for _ in range(MAX_ITERATIONS):
        previous_error = error
        error = residual @ (residual / diagonal)
        if error <= len(teams) * tolerance**2:
            year = pa.repeat(pairs["year"][0], len(teams))
            played = diagonal.astype(np.int64) - 1
            return pa.table(
                {
                    "year": year,
                    "team": teams,
                    "played": played,
                    "rating": MEAN_RATING + offset,
                }
            )
        direction = residual / diagonal + error / previous_error * direction
        matvec = diagonal * direction - np.bincount(
            team_index, match_counts * direction[opponent_index]
        )
        step_size = error / (direction @ matvec)
        offset = offset + step_size * direction
        residual = residual - step_size * matvec
    raise ArithmeticError(f"Team strengths did not settle in {MAX_ITERATIONS} steps")


def _solve_with_joins(pairs: DataFrame, tolerance: float) -> DataFrame:
    """Solve across tasks, partitioning pairs by opponent once so each iteration shuffles only one value per team.

    Skewed teams with very many opponents are salted into ``parts`` buckets, with their value replicated to each.
    """
    teams = materialize(
        pairs.groupBy("year", "team").agg(
            F.expr("sum(meetings) + 1 AS diagonal"),
            F.sum("margin").alias("residual"),
            F.ceil(F.count("*") / task_rows(pairs)).alias("parts"),
        )
    )
    skewed_teams = teams.filter("parts > 1").selectExpr(
        "year", "team AS opponent", "parts"
    )
    salted_pairs = lookup_join(pairs, skewed_teams, ["year", "opponent"]).selectExpr(
        "year",
        "opponent",
        "pmod(xxhash64(team), coalesce(parts, 1)) AS part",
        "team",
        "meetings",
    )
    initial_state = teams.withColumns(
        dict.fromkeys(["offset", "direction", "image"], F.lit(0.0))
    )
    with kept_by(salted_pairs, _PAIR_PARTITION_KEY) as partitioned_pairs:
        return _run_conjugate_gradient(initial_state, partitioned_pairs, tolerance)


def _run_conjugate_gradient(
    initial_state: DataFrame, pairs: DataFrame, tolerance: float
) -> DataFrame:
    """Run the Chronopoulos-Gear variant, which needs one reduction and thus one materialized table per iteration."""
    state = ScratchTable(_add_matrix_vector_product(initial_state, pairs))
    errors = {}
    step_sizes = {}
    for _ in range(MAX_ITERATIONS):
        per_year = state.rows.groupBy("year").agg(
            F.expr("avg(residual * residual / diagonal) AS error"),
            F.expr("avg(product * residual / diagonal)"),
        )
        coefficients = {}
        for year, error, curvature in per_year.filter(
            F.col("error") > tolerance**2
        ).collect():
            beta = error / errors.get(year, np.inf)
            errors[year], step_sizes[year] = error, error / (
                curvature - beta * error / step_sizes.get(year, 1.0)
            )
            coefficients[year] = F.lit([beta, step_sizes[year]])
        if not coefficients:
            return state.rows.selectExpr(
                "year",
                "team",
                "diagonal - 1 AS played",
                f"{MEAN_RATING} + offset AS rating",
            )
        state = state.advance(
            _add_matrix_vector_product(
                _apply_step(state.rows, translate(F.col("year"), coefficients)), pairs
            )
        )
    raise ArithmeticError(f"Team strengths did not settle in {MAX_ITERATIONS} steps")


def _apply_step(state: DataFrame, coefficients: Column) -> DataFrame:
    """Apply one solver update. ``coefficients`` holds ``[beta, step_size]``; null leaves the solution unchanged."""
    beta, step_size = (
        F.coalesce(coefficients[index], F.lit(0.0)) for index in range(2)
    )
    direction = F.expr("residual / diagonal") + beta * F.col("direction")
    matvec = F.col("product") + beta * F.col("image")
    offset = F.col("offset") + step_size * direction
    residual = F.col("residual") - step_size * matvec
    return state.withColumns(
        {
            "direction": direction,
            "image": matvec,
            "offset": offset,
            "residual": residual,
        }
    )


def _add_matrix_vector_product(state: DataFrame, pairs: DataFrame) -> DataFrame:
    """Set ``product`` to the system matrix times the preconditioned residuals."""
    scaled_residuals = state.selectExpr(
        "year",
        "team AS opponent",
        "explode(sequence(0, parts - 1)) AS part",
        "residual / diagonal AS scaled",
    )
    off_diagonal_terms = pairs.join(
        scaled_residuals, list(_PAIR_PARTITION_KEY)
    ).selectExpr("year", "team", "-meetings * scaled AS product")
    diagonal_terms = state.withColumn("product", F.col("residual"))
    value_columns = [
        name for name in diagonal_terms.columns if name not in ("year", "team")
    ]
    terms = diagonal_terms.unionByName(off_diagonal_terms, allowMissingColumns=True)
    return terms.groupBy("year", "team").agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )
