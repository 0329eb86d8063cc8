"""Crawl jobs: plan rounds, fetch their pages, then fetch the linked detail pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import timestamp_ntz_literal
from touchline.operators.pages import (
    ACCEPTED_CONDITION,
    explode_cards,
    parse_round_pages,
)
from touchline.scaling.joins import lookup_join
from touchline.scaling.scratch import ScratchTable, materialize
from touchline.schemas import CRAWL_SEASONS
from touchline.sources.files import exists
from touchline.sources.tables import read_table, get_table_path
from touchline.sources.web import Fetcher, split_into_waves


def plan_season(
    spark: SparkSession,
    crawl_dir: str,
    competition: str,
    base_url: str,
    year: int,
    first_round: int,
    last_round: int,
) -> None:
    """Append a range of rounds to the crawl plan in ``crawl_dir``."""
    plan_id = _next_id(spark, crawl_dir, "crawl_seasons", "plan_id")
    entry = spark.createDataFrame(
        [(plan_id, competition, base_url, year, first_round, last_round)], CRAWL_SEASONS
    )
    entry.coalesce(1).write.mode("append").parquet(
        get_table_path(crawl_dir, "crawl_seasons")
    )


def fetch_rounds(
    rounds: DataFrame,
    crawl_dir: str,
    fetcher: Fetcher | None = None,
    resume_since: datetime | None = None,
) -> DataFrame:
    """Fetch each ``url`` in ``rounds`` and its detail pages, and append every response to the logs in ``crawl_dir``.

    Responses are written in batches. To resume an interrupted crawl, pass its UTC start time as ``resume_since``:
    pages logged since then are treated as part of this crawl and are not fetched again.
    Returns the crawl's log rows with ``page_kind`` set to ``round`` or ``detail``.
    """
    fetcher = fetcher or Fetcher()
    round_pages = _fetch_and_log(
        rounds, crawl_dir, "round_pages", fetcher, resume_since
    )
    cards = explode_cards(parse_round_pages(round_pages.filter(ACCEPTED_CONDITION)))
    detail_urls = cards.filter("details_link IS NOT NULL").select(
        F.col("detail_url").alias("url")
    )
    detail_pages = _fetch_and_log(
        detail_urls, crawl_dir, "detail_pages", fetcher, resume_since
    )
    return round_pages.selectExpr("'round' AS page_kind", "*").union(
        detail_pages.selectExpr("'detail'", "*")
    )


def _fetch_and_log(
    urls: DataFrame,
    crawl_dir: str,
    log_table: str,
    fetcher: Fetcher,
    resume_since: datetime | None,
) -> DataFrame:
    spark = urls.sparkSession
    path = get_table_path(crawl_dir, log_table)
    pending_urls = requested_urls = materialize(urls.select("url").distinct())
    next_id = _next_id(spark, crawl_dir, log_table, "page_id")
    is_current_crawl = F.col("page_id") >= next_id
    if is_resuming := resume_since is not None and exists(spark, path):
        is_current_crawl |= F.col("fetched_at") >= timestamp_ntz_literal(resume_since)
        pending_urls = materialize(
            requested_urls.subtract(
                read_table(spark, crawl_dir, log_table)
                .filter(is_current_crawl)
                .select("url")
            )
        )
    for batch in split_into_waves(pending_urls, fetcher):
        responses = ScratchTable(fetcher.fetch(batch, next_id))
        responses.rows.write.mode("append").parquet(path)
        next_id = 1 + (responses.rows.select(F.max("page_id")).first()[0] or next_id)
        responses.discard()
    crawl_log = read_table(spark, crawl_dir, log_table).filter(is_current_crawl)
    return (
        lookup_join(crawl_log, requested_urls, ["url"], "left_semi")
        if is_resuming
        else crawl_log
    )


def _next_id(spark: SparkSession, crawl_dir: str, table: str, column: str) -> int:
    if not exists(spark, get_table_path(crawl_dir, table)):
        return 1
    return 1 + (
        read_table(spark, crawl_dir, table).select(F.max(column)).first()[0] or 0
    )
