"""Streaming jobs match the batch result regardless of how input is split or when they are restarted."""

import os
import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import build
from tests.support import crawl_by_hand as by_hand
from tests.support.compare import assert_same_rows, run_duckdb_query, read_stored_rows
from touchline.models.sequence import HOME_WIN, OUTCOME, load_or_fit, score_requests
from touchline.queries import records_sql, standings_sql, streams, streams_sql
from touchline.sources.tables import read_table, stream_table
from touchline.streaming import crawl, predictions, results
from touchline.streaming.job import StreamJob


@pytest.fixture
def in_three_runs(spark, messy_dir, tmp_path):
    """Run a job three times, each on a third of its input. Simulate a crash before the second run commits."""

    def run(start_job, streamed_tables, *static_dfs):
        for run_index in range(3):
            for name in streamed_tables:
                build.append_parquet_file(
                    tmp_path, name, read_stored_rows(messy_dir, name)[run_index::3]
                )
            job = StreamJob(spark, str(tmp_path / "job"))
            sink = start_job(
                job,
                *(stream_table(spark, str(tmp_path), name) for name in streamed_tables),
                *static_dfs,
            )
            job.wait()
            if run_index == 1:
                for pattern in ("1", ".1.crc"):
                    for commit_file in tmp_path.glob(
                        f"job/checkpoints/*/commits/{pattern}"
                    ):
                        commit_file.unlink()
        return sink

    return run


def test_clean_matches(spark, messy_dir, in_three_runs):
    path = in_three_runs(results.clean_arriving_records, ["raw_matches"])
    assert_same_rows(
        spark.read.parquet(path), run_duckdb_query(messy_dir, records_sql.CLEAN_RECORDS)
    )


def test_latest_fixtures_and_quarantine(spark, messy_dir, tmp_path, in_three_runs):
    fixtures = in_three_runs(results.track_latest_fixtures, ["raw_matches"])
    assert_same_rows(
        fixtures.read(), run_duckdb_query(messy_dir, streams_sql.LATEST_FIXTURES)
    )
    invalid_rows = run_duckdb_query(
        messy_dir, "FROM raw_matches WHERE home_team IS NULL OR guest_team IS NULL"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "job" / "quarantine")), invalid_rows
    )


def test_league_tables(messy_dir, in_three_runs):
    standings = in_three_runs(results.track_league_tables, ["match_history"])
    assert_same_rows(
        standings.read().drop("debut"),
        run_duckdb_query(messy_dir, standings_sql.LEAGUE_TABLE),
    )


def test_team_form(messy_dir, in_three_runs):
    form = in_three_runs(results.track_team_form, ["match_history"])
    assert_same_rows(
        form.read().drop("recent"),
        run_duckdb_query(messy_dir, streams_sql.CURRENT_FORM),
    )


def test_page_ingest(spark, messy_dir, medium_dir, in_three_runs):
    records = in_three_runs(
        crawl.ingest_arriving_pages, ["round_pages", "detail_pages"]
    )
    assert_same_rows(
        records.read().drop("detail_url"), by_hand.cards_with_details(messy_dir)
    )
    assert_same_rows(
        streams.stream_page_ingest(spark, medium_dir),
        by_hand.cards_with_details(medium_dir),
    )


def test_crawl_health(messy_dir, in_three_runs):
    daily_health = in_three_runs(
        crawl.track_crawl_health, ["round_pages", "detail_pages"]
    )
    assert_same_rows(
        daily_health.read(), run_duckdb_query(messy_dir, streams_sql.CRAWL_HEALTH)
    )


def test_model_accuracy(spark, messy_dir, in_three_runs):
    matches_df = read_table(spark, messy_dir, "match_history")
    monthly_accuracy = in_three_runs(
        predictions.track_model_accuracy, ["model_scores"], matches_df
    )
    assert_same_rows(
        monthly_accuracy.read(),
        run_duckdb_query(messy_dir, streams_sql.MONTHLY_ACCURACY),
    )


def test_requests_are_scored_exactly_once_by_same_model(
    spark, messy_dir, tmp_path, in_three_runs
):
    matches_df, requests_df = (
        read_table(spark, messy_dir, name)
        for name in ("match_history", "prediction_requests")
    )
    scores_table = in_three_runs(
        predictions.answer_requests, ["prediction_requests"], matches_df
    )
    saved_model = load_or_fit(
        OUTCOME, matches_df.limit(0), str(tmp_path / "job" / "model")
    )
    expected_df = score_requests(
        OUTCOME, saved_model, requests_df, OUTCOME.history(matches_df)
    )
    assert_same_rows(scores_table.read(), expected_df, tolerance=0)
    assert (
        spark.read.parquet(scores_table.path, recursiveFileLookup=True).count()
        == expected_df.count()
    )


def test_running_job_picks_up_new_files(spark, tmp_path):
    build.append_parquet_file(
        tmp_path, "match_history", [build.match(1, build.day(1), "A", "B", 1, 0)]
    )
    job = StreamJob(spark, str(tmp_path / "job"), interval="100 milliseconds")
    form = results.track_team_form(
        job, stream_table(spark, str(tmp_path), "match_history")
    )
    try:
        job.queries[0].processAllAvailable()
        build.append_parquet_file(
            tmp_path, "match_history", [build.match(2, build.day(0), "B", "A", 1, 0)]
        )
        deadline = time.monotonic() + 60
        while form.read().first().match_ids != [1, 2]:
            assert time.monotonic() < deadline
    finally:
        job.stop()


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    for record_id in (0, 1):
        build.append_parquet_file(tmp_path, "raw_matches", [build.raw(record_id)])
        if record_id:
            os.utime(tmp_path / "raw_matches.parquet" / "1.parquet", (1e9, 1e9))
        job = StreamJob(spark, str(tmp_path / "job"))
        path = results.clean_arriving_records(
            job, stream_table(spark, str(tmp_path), "raw_matches")
        )
        job.wait()
    assert spark.read.parquet(path).count() == 2


def test_query_failure_stops_all_queries(spark, messy_dir, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise OSError("disk full")

    job = StreamJob(spark, str(tmp_path), interval="1 second")
    raw_df = stream_table(spark, messy_dir, "raw_matches")
    job.append(raw_df, "copy")
    job.for_each_batch(raw_df, "refused", fail_batch)
    with pytest.raises(StreamingQueryException, match="disk full"):
        job.wait()
    assert not any(query.isActive for query in job.queries)
