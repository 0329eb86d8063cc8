"""The feature table: every match with both teams' form, standing and season record before kickoff."""

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import timestamp_ntz_literal
from touchline.operators.cleaning import drop_incomplete_rows, require_columns
from touchline.operators.form import (
    form_column_names,
    compute_recent_form,
    add_side_form,
)
from touchline.operators.league import CALENDAR_YEAR, SEASON_KEY
from touchline.operators.season import compute_season_features
from touchline.operators.sides import to_matches, to_sides
from touchline.scaling.joins import lookup_join, shuffle_join
from touchline.scaling.scratch import materialize


@dataclass(frozen=True)
class MatchColumns:
    """Source names of the six columns that features are built from."""

    match_date: str = "match_date"
    home_team: str = "home_team"
    guest_team: str = "guest_team"
    score_home_team: str = "score_home_team"
    score_guest_team: str = "score_guest_team"
    winning_team: str = "winning_team"


DEFAULT_COLUMNS = MatchColumns()
DEFAULT_ID_COLUMNS = ("match_id",)


def build_match_features(
    matches: DataFrame, year: str = CALENDAR_YEAR, known_at_kickoff: bool = False
) -> DataFrame:
    """Return ``match_id`` and the 39 features. No feature depends on the match's own result or on a later match."""
    return shuffle_join(
        compute_recent_form(matches),
        compute_season_features(matches, year, known_at_kickoff),
    )


def select_complete_results(matches: DataFrame) -> DataFrame:
    """Select the ID, kickoff, teams and result of matches with no missing value in any column."""
    return drop_incomplete_rows(matches).select("match_id", *asdict(DEFAULT_COLUMNS))


def build_complete_features(matches: DataFrame) -> DataFrame:
    """Return results and features for matches with no missing values, including league positions.

    Features are computed over all matches before the incomplete ones are dropped.
    """
    features = build_match_features(matches).filter(
        "home_team_position_difference IS NOT NULL"
    )
    return shuffle_join(select_complete_results(matches), features)


def engineer_features(
    matches: DataFrame,
    columns: MatchColumns = DEFAULT_COLUMNS,
    id_columns: tuple[str, ...] = DEFAULT_ID_COLUMNS,
    season_column: str | None = None,
    known_at_kickoff: bool = False,
) -> DataFrame:
    """Append the 39 features to a table of matches, preserving its rows and other columns.

    ``id_columns`` identify a match and break ties between matches with the same kickoff. A table without ``match_id``
    gets surrogate keys in read order, and one without ``competition`` is treated as a single competition.
    ``season_column`` replaces the calendar year. With ``known_at_kickoff``, standings and season record
    exclude other matches with the same kickoff, as form always does.
    """
    column_mapping = asdict(columns)
    require_columns(matches, column_mapping.values())
    if id_columns == DEFAULT_ID_COLUMNS and "match_id" not in matches.columns:
        keyed_matches = materialize(
            matches.withColumn("_match", F.monotonically_increasing_id())
        )
    else:
        require_columns(matches, id_columns)
        keyed_matches = matches.withColumn(
            "_match",
            F.struct(*id_columns) if len(id_columns) > 1 else F.col(id_columns[0]),
        )
    canonical_matches = keyed_matches.select(
        F.col("_match").alias("match_id"),
        (
            "competition"
            if "competition" in matches.columns
            else F.lit("").alias("competition")
        ),
        (F.col(season_column) if season_column else F.year(columns.match_date)).alias(
            "season"
        ),
        *(
            F.col(source_name).alias(canonical_name)
            for canonical_name, source_name in column_mapping.items()
        ),
    )
    features = build_match_features(
        canonical_matches, "season", known_at_kickoff
    ).withColumnRenamed("match_id", "_match")
    return shuffle_join(
        keyed_matches.drop(*features.columns[1:]), features, "_match"
    ).drop("_match")


def compute_feature_upserts(
    existing_features: DataFrame, new_matches: DataFrame
) -> DataFrame:
    """Return the rows to upsert into ``existing_features`` for new matches, marked ``inserted`` or ``updated``.

    Form is recomputed only for the teams in ``new_matches``, and standings only for their seasons.
    Matches before the earliest new match are excluded from change detection.
    """
    earliest_kickoff = (
        new_matches.select(F.min("match_date")).first()[0] or datetime.max
    )
    may_change = F.col("match_date").isNull() | (
        F.col("match_date") >= timestamp_ntz_literal(earliest_kickoff)
    )
    combined = existing_features.withColumn("change", F.lit("updated")).unionByName(
        new_matches.withColumn("change", F.lit("inserted")), allowMissingColumns=True
    )
    matches = combined.selectExpr(
        "match_id", "competition", *asdict(DEFAULT_COLUMNS), "year(match_date) AS year"
    )
    affected_teams = to_sides(new_matches).select("team").distinct()
    affected_seasons = new_matches.selectExpr(
        "competition", "year(match_date) AS year"
    ).distinct()
    sides = lookup_join(
        to_sides(matches, merge_self_matches=True),
        affected_teams,
        ["team"],
        "left_semi",
    )
    form_features = to_matches(
        add_side_form(sides).filter(may_change), form_column_names()
    )
    season_features = compute_season_features(
        lookup_join(matches, affected_seasons, SEASON_KEY, "left_semi")
    )

    form_columns = form_features.columns[1:]
    season_columns = season_features.columns[1:]
    recomputed_features = shuffle_join(
        form_features.select("match_id", F.struct(*form_columns).alias("_form")),
        season_features.select("match_id", F.struct(*season_columns).alias("_season")),
        how="full",
    )
    update_exprs = {name: f"coalesce(_form.{name}, {name})" for name in form_columns}
    update_exprs |= {
        name: f"IF(_season IS NULL, {name}, _season.{name})" for name in season_columns
    }
    return (
        shuffle_join(combined.filter(may_change), recomputed_features)
        .filter(
            " OR ".join(f"NOT {expr} <=> {name}" for name, expr in update_exprs.items())
        )
        .withColumns({name: F.expr(expr) for name, expr in update_exprs.items()})
        .drop("_form", "_season")
    )
