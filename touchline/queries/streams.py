"""Queries that read tables as streams and return the sink's contents once all input has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.cleaning import clean_matches
from touchline.operators.league import SEASON_KEY, TABLE_TOTALS
from touchline.scaling.scratch import scratch_path
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.tables import read_table, stream_table
from touchline.streaming import crawl, predictions, results
from touchline.streaming.job import StreamJob


def _run_stream_to_completion(
    start: Callable[..., KeyedTable], *inputs: DataFrame
) -> DataFrame:
    spark = inputs[0].sparkSession
    job = StreamJob(spark, scratch_path(spark, "stream"))
    sink = start(job, *inputs)
    job.wait()
    return sink.read()


def _stream_fetch_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        stream_table(spark, data_dir, name) for name in ("round_pages", "detail_pages")
    ]


def stream_clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of raw records, append them to a table and return its contents."""
    job = StreamJob(spark, scratch_path(spark, "stream"))
    records = stream_table(spark, data_dir, "raw_matches")
    path = results.clean_arriving_records(job, records)
    job.wait()
    return spark.read.schema(clean_matches(records).schema).parquet(path)


def stream_latest_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known result for each fixture."""
    return _run_stream_to_completion(
        results.track_latest_fixtures, stream_table(spark, data_dir, "raw_matches")
    )


def stream_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all league tables, updated incrementally as results arrive."""
    standings = _run_stream_to_completion(
        results.track_league_tables, stream_table(spark, data_dir, "match_history")
    )
    return standings.select(
        *SEASON_KEY, "team", "position", *TABLE_TOTALS, "goal_difference"
    )


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's form over its last five matches."""
    return _run_stream_to_completion(
        results.track_team_form, stream_table(spark, data_dir, "match_history")
    ).drop("recent")


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw records from a stream of round pages and enrich them as their detail pages arrive."""
    records = _run_stream_to_completion(
        crawl.ingest_arriving_pages, *_stream_fetch_logs(spark, data_dir)
    )
    return records.select(
        *records.drop("data_source", "detail_url").columns, "data_source"
    )


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, empty and failed fetches by day and page type."""
    return _run_stream_to_completion(
        crawl.track_crawl_health, *_stream_fetch_logs(spark, data_dir)
    )


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of prediction requests."""
    requests = stream_table(spark, data_dir, "prediction_requests")
    return _run_stream_to_completion(
        predictions.answer_requests,
        requests,
        read_table(spark, data_dir, "match_history"),
    )


def stream_network_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of requests with the latest saved network, tagging each prediction with the model version."""
    requests = stream_table(spark, data_dir, "prediction_requests")
    return _run_stream_to_completion(
        predictions.answer_with_network,
        requests,
        read_table(spark, data_dir, "match_history"),
    )


def stream_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model run's monthly accuracy, updated incrementally as its predictions are logged."""
    scores = stream_table(spark, data_dir, "model_scores")
    return _run_stream_to_completion(
        predictions.track_model_accuracy,
        scores,
        read_table(spark, data_dir, "match_history"),
    )
