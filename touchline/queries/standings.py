"""Form, league table and rating queries over the full match history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import timestamp_ntz_literal
from touchline.operators import baselines, elo, form, league, outlook, season, strength
from touchline.plans.features import build_feature_table, refresh_features
from touchline.scaling.scratch import scratch_path
from touchline.sources.tables import read_table, get_table_path

INITIAL_BUILD_CUTOFF = datetime(2025, 1, 1)
MID_SEASON = datetime(2024, 7, 1)


def _read_match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_history")


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' results and goals over their last five matches before each kickoff."""
    return form.compute_recent_form(_read_match_history(spark, data_dir))


def recent_form_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return form over the last five matches with a result, so postponed matches don't count toward the window."""
    return form.compute_recent_form(
        _read_match_history(spark, data_dir), skip_unplayed=True
    )


def season_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' league positions and season-to-date goals before each match."""
    return season.compute_season_positions(_read_match_history(spark, data_dir))


def season_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' season-to-date wins, draws and losses before each match."""
    return season.compute_season_record(_read_match_history(spark, data_dir))


def standings_at_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions, goals and season records as of kickoff, so simultaneous matches use the same standings."""
    return season.compute_season_features(
        _read_match_history(spark, data_dir), known_at_kickoff=True
    )


def kickoff_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions and season records with leakage from simultaneous matches, and their pre-kickoff values."""
    return season.find_kickoff_leaks(_read_match_history(spark, data_dir))


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league table for each competition and year."""
    return league.build_league_table(_read_match_history(spark, data_dir))


def league_table_as_of(
    spark: SparkSession, data_dir: str, before: datetime = MID_SEASON
) -> DataFrame:
    """Return each league table as of the given timestamp."""
    return league.build_league_table(_read_match_history(spark, data_dir), before)


def league_table_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a month-end snapshot of each league table for every month with matches."""
    return league.build_monthly_league_tables(_read_match_history(spark, data_dir))


def season_simulation_job(
    spark: SparkSession, data_dir: str, moment: datetime = MID_SEASON
) -> DataFrame:
    """Return each team's expected final points, expected position and title probability as of ``moment``."""
    return outlook.simulate_season(_read_match_history(spark, data_dir), moment)


def engineer_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table: each match with its pre-kickoff form, standings and season record."""
    return build_feature_table(
        spark,
        get_table_path(data_dir, "match_history"),
        scratch_path(spark, "features"),
    )


def feature_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = INITIAL_BUILD_CUTOFF
) -> DataFrame:
    """Build a feature table from matches added before ``cutoff``, then refresh it incrementally with the rest."""
    matches = _read_match_history(spark, data_dir)
    path = scratch_path(spark, "features")
    is_incremental = F.coalesce(
        F.col("date_added") >= timestamp_ntz_literal(cutoff), F.lit(False)
    )
    refresh_features(matches.filter(~is_incremental), path)
    features = refresh_features(matches.filter(is_incremental), path)
    return features.select(
        "match_id", "change", *features.drop("change", *matches.columns).columns
    )


def position_gap_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of match outcomes by league position gap."""
    return baselines.position_gap_outcomes(_read_match_history(spark, data_dir))


def formation_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome rates and mean goals for each pair of home and away formations."""
    return baselines.formation_matchups(_read_match_history(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' Elo ratings before each match."""
    return elo.compute_elo_ratings(_read_match_history(spark, data_dir))


def opponent_adjusted_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly team strength ratings on a common scale across leagues and cups."""
    return strength.compute_opponent_adjusted_strength(
        _read_match_history(spark, data_dir)
    )
