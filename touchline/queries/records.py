"""Queries that load, clean, merge and validate stored match records."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import (
    cleaning,
    documents,
    fixtures,
    key_union,
    lineups,
    quality,
)
from touchline.plans.documents import export_document_store, load_all_keys
from touchline.plans.fixtures import FixtureTable
from touchline.plans.names import unify_team_names
from touchline.reporting import warn
from touchline.scaling.scratch import scratch_path
from touchline.schemas import RAW_RECORD
from touchline.sources.tables import read_for_parsing, read_table


def document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse match records from the document store files."""
    records = documents.scan_documents(read_for_parsing(spark, data_dir, "match_files"))
    return records.select("file_id", "doc_id", "competition", *RAW_RECORD.names)


def document_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and fields in the document store to detect schema drift between older and newer records."""
    return documents.key_census(read_for_parsing(spark, data_dir, "match_files"))


def key_union_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored match records into a table with one typed column per key, then read back every value."""
    records = documents.table_members(
        read_for_parsing(spark, data_dir, "match_files").select("file_id", "content")
    )
    return key_union.explode_scalars(
        load_all_keys(records, scratch_path(spark, "all-keys"))
    )


def document_store_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw matches as document store files and read them back."""
    return export_document_store(
        read_table(spark, data_dir, "raw_matches"),
        scratch_path(spark, "document-store"),
    )


def split_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the goals and winner from each raw record's score string."""
    records = cleaning.split_scores(read_table(spark, data_dir, "raw_matches"))
    return records.select(
        "record_id", "score_home_team", "score_guest_team", "winning_team"
    )


def parse_match_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw record's kickoff and ingestion timestamps; unparseable values become null."""
    records = cleaning.parse_dates(read_table(spark, data_dir, "raw_matches"))
    return records.select("record_id", "match_date", "date_added")


def complete_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches with no missing values, which are used for model training."""
    return cleaning.drop_incomplete_rows(read_table(spark, data_dir, "match_history"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and missing values of each column in the cleaned match table."""
    matches = read_table(spark, data_dir, "match_history")
    if matches.isEmpty():
        warn(f"The match table in {data_dir} is empty")
    return quality.profile_table(matches)


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable, incomplete and duplicate raw records per competition."""
    return quality.build_raw_quality_report(read_table(spark, data_dir, "raw_matches"))


def kickoff_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams with multiple matches at the same kickoff time."""
    return quality.find_kickoff_clashes(read_table(spark, data_dir, "match_history"))


def clashing_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches where either team has another match at the same kickoff time."""
    return quality.find_clashing_matches(read_table(spark, data_dir, "match_history"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct teams, pairings, stadiums and players in the match history."""
    return quality.estimate_distinct_counts(
        read_table(spark, data_dir, "match_history")
    )


def lineup_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three players of each stored lineup."""
    return lineups.preview_lineups(read_table(spark, data_dir, "raw_matches"))


def lineup_goal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between match scores and the goals credited to players."""
    return lineups.audit_lineup_goals(read_table(spark, data_dir, "match_history"))


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lineup appearances, goals, cards and substitutions by player, team and season."""
    return lineups.aggregate_player_season_totals(
        read_table(spark, data_dir, "match_history")
    )


def lineup_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lineup turnover and players' prior lineup appearances, goals and cards from pre-kickoff data."""
    return lineups.compute_lineup_features(read_table(spark, data_dir, "match_history"))


def unify_team_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize team names to their canonical spelling, then write and return the match table."""
    return unify_team_names(
        read_table(spark, data_dir, "match_history"), scratch_path(spark, "unified")
    )


def recrawl_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find round pages whose results or formations are still missing."""
    return fixtures.find_recrawl_backlog(read_table(spark, data_dir, "match_history"))


def score_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results that were added, changed or removed between crawls of a fixture."""
    return fixtures.find_score_revisions(read_table(spark, data_dir, "raw_matches"))


def fixture_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the match history into a fixture table, upsert the raw matches and return the result."""
    table = FixtureTable(spark, scratch_path(spark, "fixtures"))
    table.load(read_table(spark, data_dir, "match_history"))
    table.merge(read_table(spark, data_dir, "raw_matches"))
    return table.fixtures.read()
