"""Streaming jobs that parse a running crawl's pages into records and track daily failure counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.pages import (
    ACCEPTED_CONDITION,
    attach_details,
    explode_cards,
    get_latest_details,
    parse_round_pages,
)
from touchline.scaling.groups import ensure_parallelism
from touchline.scaling.scratch import materialize
from touchline.schemas import CARD, DAILY_FETCHES, DETAILS
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.match_store import CARD_KEY
from touchline.streaming.counting import deduplicate_stream, increment_counts
from touchline.streaming.job import StreamJob


def ingest_arriving_pages(
    job: StreamJob, round_pages: DataFrame, detail_pages: DataFrame
) -> KeyedTable:
    """Maintain one raw record per card, enriched with its latest available detail page.

    Parsed details are stored in a second table keyed by URL, since they may arrive before or long after their card.
    """
    pages = _union_fetch_logs(round_pages, detail_pages).filter(ACCEPTED_CONDITION)
    details = job.table("details", ["detail_url"], get_latest_details(pages).schema)
    # Bucket records by detail URL so that both duplicate cards and late detail pages resolve to the right bucket.
    bucket_by = ["coalesce(detail_url, string(page_id))"]
    records = job.table(
        "records",
        CARD_KEY,
        attach_details(_extract_cards(pages), details.read(before=0)).schema,
        bucket_by,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_details = materialize(
            get_latest_details(
                ensure_parallelism(batch_df.filter("page_kind = 'detail'"))
            )
        )
        known_fetches = details.read(before=batch_id, around=batch_details).selectExpr(
            "detail_url", "fetch AS known_fetch"
        )
        new_details = batch_details.join(known_fetches, "detail_url", "left").filter(
            "known_fetch IS NULL OR fetch > known_fetch"
        )
        details.upsert(new_details.drop("known_fetch"), batch_id)

        cards = materialize(
            _extract_cards(ensure_parallelism(batch_df.filter("page_kind = 'round'")))
        )
        lookup_keys = cards.select("detail_url", "page_id").union(
            new_details.selectExpr("detail_url", "NULL")
        )
        existing_cards = records.read(before=batch_id, around=lookup_keys).drop(
            *DETAILS.names
        )
        new_cards = cards.join(existing_cards, list(CARD_KEY), "left_anti")
        cards_to_upsert = materialize(
            new_cards.unionByName(
                existing_cards.join(new_details, "detail_url", "left_semi")
            )
        )
        records.upsert(
            attach_details(cards_to_upsert, details.read(around=cards_to_upsert)),
            batch_id,
        )

    job.for_each_batch(pages, "records", process_batch)
    return records


def track_crawl_health(
    job: StreamJob, round_pages: DataFrame, detail_pages: DataFrame
) -> KeyedTable:
    """Maintain counts of accepted, empty and failed fetches per page kind and day."""
    daily_counts = job.table("daily_counts", ["page_kind", "fetch_day"], DAILY_FETCHES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.selectExpr(
            *daily_counts.key,
            "1 AS fetches",
            "int(accepted) AS accepted",
            "int(status = 200 AND NOT accepted) AS empty",
            "int(status != 200) AS failed",
        )
        daily_counts.upsert(
            increment_counts(daily_counts, increments, batch_id), batch_id
        )

    fetches = _union_fetch_logs(round_pages, detail_pages).selectExpr(
        "page_kind",
        "page_id",
        "date(fetched_at) AS fetch_day",
        "status",
        f"{ACCEPTED_CONDITION} AS accepted",
    )
    job.for_each_batch(
        deduplicate_stream(fetches), "daily_counts", process_batch, mode="update"
    )
    return daily_counts


def _union_fetch_logs(round_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    return round_pages.withColumn("page_kind", F.lit("round")).unionByName(
        detail_pages.withColumn("page_kind", F.lit("detail"))
    )


def _extract_cards(round_pages: DataFrame) -> DataFrame:
    card_columns = [name for name in CARD.names if name != "details_link"]
    cards = explode_cards(parse_round_pages(round_pages))
    return cards.select(
        *CARD_KEY,
        "round",
        *card_columns,
        F.col("url").alias("data_source"),
        "detail_url",
    )
