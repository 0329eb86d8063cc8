"""Queries on the crawl plan and the fetch logs."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import crawl, pages
from touchline.operators.features import engineer_features
from touchline.plans.ingest import ingest_crawl, ingest_rounds
from touchline.plans.staged import (
    STORED_MATCH_KEY,
    StagePaths,
    load_cleaned_records,
    run_stages,
)
from touchline.scaling.scratch import scratch_path
from touchline.schemas import RAW_RECORD
from touchline.sources.match_store import CARD_KEY, create_store
from touchline.sources.tables import read_for_parsing, read_table


def crawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL of each planned round."""
    return crawl.build_crawl_plan(read_table(spark, data_dir, "crawl_seasons"))


def round_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the latest fetch of each planned round returned matches, with the reason if it did not."""
    rounds = crawl.planned_rounds(read_table(spark, data_dir, "crawl_seasons"))
    return crawl.round_status(
        rounds,
        crawl.summarize_fetches(rounds, read_table(spark, data_dir, "round_pages")),
    )


def match_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each match card from the fetched round pages."""
    return pages.match_cards(read_for_parsing(spark, data_dir, "round_pages"))


def detail_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each match card's detail link and flag pages that still need to be fetched."""
    round_pages = read_for_parsing(spark, data_dir, "round_pages")
    return pages.resolve_detail_links(
        round_pages, read_table(spark, data_dir, "detail_pages")
    )


def page_formations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract both teams' formations from each fetched detail page."""
    return pages.page_formations(read_for_parsing(spark, data_dir, "detail_pages"))


def page_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract players and their substitutions, cards and goals from the fetched detail pages."""
    return pages.page_lineups(read_for_parsing(spark, data_dir, "detail_pages"))


def crawl_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all planned rounds into a new match store and return its records."""
    store = ingest_crawl(spark, data_dir, scratch_path(spark, "match-store"))
    return store.select(*CARD_KEY, "competition", *RAW_RECORD.names)


def round_topup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a store with the raw matches, append each competition's latest round and return all records."""
    store_path = scratch_path(spark, "match-store")
    create_store(read_table(spark, data_dir, "raw_matches"), store_path)
    store = ingest_rounds(
        crawl.newest_rounds(read_table(spark, data_dir, "crawl_seasons")),
        data_dir,
        store_path,
    )
    return store.selectExpr(
        "record_id", "page_id IS NOT NULL AS is_new", "competition", *RAW_RECORD.names
    )


def staged_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return the feature table, which is empty if the fetched pages contain no matches."""
    paths = StagePaths.under(scratch_path(spark, "staged-run"))
    features = run_stages(spark, data_dir, paths)
    if features is None:
        features = engineer_features(
            load_cleaned_records(spark, paths.store), id_columns=STORED_MATCH_KEY
        )
    return features.drop("record_id")
