"""Ingest a crawl's fetch logs into the match store as raw records."""

import logging

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.crawl import (
    build_crawled_records,
    select_fetch_summaries,
    planned_rounds,
    round_status,
)
from touchline.operators.pages import parse_round_pages
from touchline.reporting import report_rows
from touchline.scaling.joins import lookup_join
from touchline.scaling.scratch import materialize
from touchline.sources.match_store import (
    append_records,
    read_ingested_fetches,
    mark_ingested,
    read_store,
)
from touchline.sources.tables import overwrite_table, read_for_parsing, read_table


def ingest_crawl(spark: SparkSession, crawl_dir: str, store_path: str) -> DataFrame:
    """Ingest every round planned in ``crawl_dir`` and return the updated contents of the store."""
    return ingest_rounds(
        planned_rounds(read_table(spark, crawl_dir, "crawl_seasons")),
        crawl_dir,
        store_path,
    )


def ingest_rounds(
    rounds: DataFrame, crawl_dir: str, store_path: str, report_path: str | None = None
) -> DataFrame:
    """Append the match cards from all accepted fetches of ``rounds`` to the store and return its updated contents.

    ``rounds`` has one row per ``url``, with its ``competition``. The store is append-only and no fetch is stored
    or parsed twice. Rounds whose latest fetch returned no matches are written to the table at ``report_path``
    and don't fail the job. Different crawls can be ingested concurrently, each with its own report.
    """
    spark = rounds.sparkSession
    rounds = materialize(rounds.select("url", "competition"))
    requested_pages = lookup_join(
        read_for_parsing(spark, crawl_dir, "round_pages"), rounds, ["url"], "inner"
    )
    ingested_fetches = read_ingested_fetches(spark, store_path)
    new_pages = materialize(
        parse_round_pages(
            requested_pages.join(
                ingested_fetches, ["url", "fetched_at", "page_id"], "left_anti"
            )
        )
    )
    new_fetches = select_fetch_summaries(new_pages)
    report_path = report_path or failed_rounds_path(store_path)
    failed_rounds = overwrite_table(
        round_status(rounds, new_fetches.union(ingested_fetches)).filter(
            "state != 'ok'"
        ),
        report_path,
    )
    report_rows(
        f"Rounds without matches, all listed in {report_path}",
        failed_rounds,
        logging.WARNING,
    )
    first_fetch_date = (
        new_fetches.selectExpr("string(date(min(fetched_at)))").first()[0] or ""
    )
    append_records(
        build_crawled_records(
            new_pages, read_for_parsing(spark, crawl_dir, "detail_pages")
        ),
        store_path,
        first_fetch_date,
    )
    mark_ingested(new_fetches, store_path)
    return read_store(spark, store_path)


def failed_rounds_path(store_path: str) -> str:
    """Return the default path of a store's failed rounds report."""
    return f"{store_path.rstrip('/')}_failed_rounds"
