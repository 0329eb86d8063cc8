"""Queries that build model inputs from the complete matches: rolling features and history sequences."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import rolling, sequences
from touchline.operators.features import build_complete_features
from touchline.queries.records import complete_matches
from touchline.scaling.scratch import materialize
from touchline.sources.tables import read_table


def _load_complete_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_complete_features(read_table(spark, data_dir, "match_history"))


def team_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team and match, with a per-team match sequence number."""
    return rolling.build_team_match_rows(complete_matches(spark, data_dir))


def rolling_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of both teams' points over their previous five matches."""
    return rolling.compute_rolling_points(complete_matches(spark, data_dir))


def recent_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' win, draw and loss rates over their last five matches before kickoff."""
    return rolling.compute_recent_ratios(complete_matches(spark, data_dir))


def rolling_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' mean goals scored and conceded over their previous five matches."""
    return rolling.compute_rolling_goals(complete_matches(spark, data_dir))


def clean_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' clean sheet rates over their previous five matches."""
    return rolling.compute_clean_sheet_rates(complete_matches(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rates and mean goal difference over the last five head-to-head matches."""
    return rolling.compute_head_to_head(complete_matches(spark, data_dir))


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pre-match strength, dominance and stalemate indicators."""
    return rolling.compute_derived_features(complete_matches(spark, data_dir))


def extended_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exploratory feature table with all rolling, head-to-head and derived features."""
    return rolling.compute_extended_features(complete_matches(spark, data_dir))


def match_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode both teams' last ten results before each match as a 20x3 array."""
    return sequences.build_match_sequences(complete_matches(spark, data_dir))


def enriched_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode both teams' last ten matches, including form and standings, as a 20x25 array."""
    return sequences.build_enriched_sequences(
        materialize(_load_complete_features(spark, data_dir))
    )


def latest_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season statistics as of its latest home match and its latest away match."""
    return sequences.get_latest_team_stats(_load_complete_features(spark, data_dir))


def request_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the basic input sequence for each prediction request."""
    requests = read_table(spark, data_dir, "prediction_requests")
    return sequences.build_request_sequences(
        requests, complete_matches(spark, data_dir)
    )


def request_sequences_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched input sequence for each prediction request."""
    requests = read_table(spark, data_dir, "prediction_requests")
    return sequences.build_enriched_request_sequences(
        requests, materialize(_load_complete_features(spark, data_dir))
    )
