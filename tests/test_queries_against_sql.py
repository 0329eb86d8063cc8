"""Test that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import pytest

from tests.support.compare import assert_same_rows, run_duckdb_query
from touchline.queries import (
    crawl,
    crawl_sql,
    evaluation,
    evaluation_sql,
    histories,
    histories_sql,
    models,
    models_sql,
    records,
    records_sql,
    standings,
    standings_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    crawl.crawl_plan: crawl_sql.CRAWL_PLAN,
    records.document_scan: records_sql.DOCUMENT_SCAN,
    records.document_key_census: records_sql.DOCUMENT_KEY_CENSUS,
    records.key_union_load_job: records_sql.STORED_SCALARS,
    records.document_store_export: records_sql.EXPORTED_RECORDS,
    records.split_scores: records_sql.SPLIT_SCORES,
    records.parse_match_dates: records_sql.PARSED_DATES,
    records.complete_matches: records_sql.COMPLETE_MATCHES,
    records.table_profile: records_sql.TABLE_PROFILE,
    records.raw_quality_report: records_sql.RAW_QUALITY_REPORT,
    records.kickoff_clashes: records_sql.KICKOFF_CLASHES,
    records.clashing_matches: records_sql.CLASHING_MATCHES,
    records.lineup_preview: records_sql.LINEUP_PREVIEW,
    records.lineup_goal_audit: records_sql.LINEUP_GOAL_AUDIT,
    records.player_season_totals: records_sql.PLAYER_SEASON_TOTALS,
    records.lineup_features_job: records_sql.LINEUP_FEATURES,
    records.unify_team_names_job: records_sql.UNIFIED_TEAM_NAMES,
    records.recrawl_backlog: records_sql.RECRAWL_BACKLOG,
    records.score_revisions: records_sql.SCORE_REVISIONS,
    records.fixture_upsert: records_sql.MERGED_FIXTURES,
    standings.recent_form: standings_sql.RECENT_FORM,
    standings.recent_form_played: standings_sql.RECENT_FORM_PLAYED,
    standings.season_positions: standings_sql.SEASON_POSITIONS,
    standings.season_record: standings_sql.SEASON_RECORD,
    standings.standings_at_kickoff: standings_sql.STANDINGS_AT_KICKOFF,
    standings.kickoff_leak_audit: standings_sql.KICKOFF_LEAKS,
    standings.league_table: standings_sql.LEAGUE_TABLE,
    standings.league_table_as_of: standings_sql.LEAGUE_TABLE_AS_OF,
    standings.league_table_monthly: standings_sql.MONTHLY_LEAGUE_TABLES,
    standings.engineer_features_job: standings_sql.FEATURE_TABLE,
    standings.feature_refresh: standings_sql.REFRESHED_FEATURES,
    standings.position_gap_outcomes: standings_sql.POSITION_GAP_OUTCOMES,
    standings.formation_matchups: standings_sql.FORMATION_MATCHUPS,
    histories.team_match_rows: histories_sql.TEAM_MATCH_ROWS,
    histories.rolling_points: histories_sql.ROLLING_POINTS,
    histories.recent_ratios: histories_sql.RECENT_RATIOS,
    histories.rolling_goals: histories_sql.ROLLING_GOALS,
    histories.clean_sheets: histories_sql.CLEAN_SHEETS,
    histories.head_to_head: histories_sql.HEAD_TO_HEAD,
    histories.derived_features: histories_sql.DERIVED_FEATURES,
    histories.extended_features_job: histories_sql.EXTENDED_FEATURES,
    histories.match_sequences: histories_sql.MATCH_SEQUENCES,
    histories.enriched_sequences: histories_sql.ENRICHED_SEQUENCES,
    histories.latest_team_stats: histories_sql.LATEST_TEAM_STATS,
    histories.request_sequences: histories_sql.REQUEST_SEQUENCES,
    histories.request_sequences_enriched: histories_sql.ENRICHED_REQUEST_SEQUENCES,
    models.model_table: models_sql.MODEL_TABLE,
    models.outcome_labels: models_sql.OUTCOME_LABELS,
    models.class_weights: models_sql.CLASS_WEIGHTS,
    evaluation.normalize_labels: evaluation_sql.NORMALIZED_LABELS,
    evaluation.decide_outcomes: evaluation_sql.DECIDED_OUTCOMES,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.loss_metrics: evaluation_sql.LOSS_METRICS,
    evaluation.calibrate_scores_job: evaluation_sql.CALIBRATED_SCORES,
    evaluation.accuracy_by_competition: evaluation_sql.ACCURACY_BY_COMPETITION,
    streams.stream_clean_matches: records_sql.CLEAN_RECORDS,
    streams.stream_latest_fixtures: streams_sql.LATEST_FIXTURES,
    streams.stream_league_table: standings_sql.LEAGUE_TABLE,
    streams.stream_team_form: streams_sql.CURRENT_FORM,
    streams.stream_crawl_health: streams_sql.CRAWL_HEALTH,
    streams.stream_model_accuracy: streams_sql.MONTHLY_ACCURACY,
}

# Queries that switch to segmented execution when a skewed key has too many rows for one task.
SEGMENTED_QUERIES = [
    records.score_revisions,
    records.lineup_features_job,
    standings.recent_form_played,
    standings.league_table_monthly,
    standings.engineer_features_job,
    histories.team_match_rows,
    histories.extended_features_job,
    histories.match_sequences,
    histories.request_sequences,
    evaluation.calibrate_scores_job,
]


def assert_matches_sql(spark, query, data_dir):
    result_df = query(spark, data_dir)
    expected = run_duckdb_query(data_dir, REFERENCE_SQL[query])
    assert expected
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("data", ["small_dir", "messy_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, query, data):
    assert_matches_sql(spark, query, request.getfixturevalue(data))


@pytest.mark.parametrize("query", SEGMENTED_QUERIES)
def test_segmented_query_matches_reference_sql(spark, messy_dir, tiny_tasks, query):
    assert_matches_sql(spark, query, messy_dir)
