"""Parse fetch logs into match cards, formations and lineups.

Pages are parsed map-side and the smaller parsed rows are then deduplicated, which avoids shuffling
raw HTML. A log's ``html`` column may contain text or raw bytes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.charsets import decoded
from touchline.functions.page_layout import (
    extract_formations,
    extract_match_details,
    extract_round_content,
)
from touchline.functions.urls import extract_base_url, resolve_link
from touchline.scaling.joins import broadcast_if_small, lookup_join
from touchline.scaling.scratch import materialize
from touchline.schemas import CARD, DETAILS

# A fetch is accepted if it returned HTTP 200 with a non-empty body.
ACCEPTED_CONDITION = "status = 200 AND html IS NOT NULL AND html != ''"


def decode_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate fetches, decode binary ``html`` to text and add the detected ``encoding``.

    Only fetches with a duplicate ``page_id`` are shuffled.
    """
    duplicate_ids = materialize(
        pages.groupBy("page_id").count().filter("count > 1").select("page_id")
    )
    duplicate_ids = broadcast_if_small(duplicate_ids)
    unique_pages, duplicate_pages = (
        lookup_join(pages, duplicate_ids, ["page_id"], how)
        for how in ("left_anti", "left_semi")
    )
    fetches = unique_pages.union(duplicate_pages.dropDuplicates(["page_id"]))
    return (
        fetches.withColumn("page", decoded(F.col("html")))
        .drop("html")
        .select("*", "page.*")
        .drop("page")
    )


def parse_round_pages(pages: DataFrame, only: Column | bool = True) -> DataFrame:
    """Return one row per fetch, replacing ``html`` with the parsed ``round`` and ``cards``.

    Both are null unless the fetch is ``accepted`` and satisfies the ``only`` predicate.
    """
    return (
        pages.withColumn("accepted", F.expr(ACCEPTED_CONDITION))
        .withColumn(
            "content",
            extract_round_content(F.when(F.col("accepted") & only, F.col("html"))),
        )
        .select("*", "content.*")
        .drop("html", "content")
        .dropDuplicates(["page_id"])
    )


def explode_cards(parsed_rounds: DataFrame) -> DataFrame:
    """Explode parsed round pages into one row per card, with a 1-based ``card_index`` and absolute ``detail_url``."""
    return (
        parsed_rounds.select("*", F.posexplode("cards").alias("place", "card"))
        .selectExpr("*", "place + 1 AS card_index", "card.*")
        .drop("cards", "place", "card")
        .withColumn(
            "detail_url",
            resolve_link(extract_base_url(F.col("url")), F.col("details_link")),
        )
    )


def match_cards(round_pages: DataFrame) -> DataFrame:
    """Extract one raw record per match card from the accepted round pages."""
    cards = explode_cards(parse_round_pages(round_pages.filter(ACCEPTED_CONDITION)))
    return cards.select("page_id", "card_index", "round", *CARD.names)


def resolve_detail_links(round_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Resolve each card's link to an absolute URL and flag whether that page was ``fetched`` successfully."""
    links = explode_cards(
        parse_round_pages(round_pages.filter(ACCEPTED_CONDITION))
    ).filter("details_link IS NOT NULL")
    fetched_urls = (
        detail_pages.filter(ACCEPTED_CONDITION)
        .selectExpr("url AS detail_url", "true AS found")
        .distinct()
    )
    return lookup_join(links, fetched_urls, ["detail_url"]).selectExpr(
        "page_id",
        "card_index",
        "details_link",
        "detail_url",
        "found IS NOT NULL AS fetched",
    )


def page_formations(detail_pages: DataFrame) -> DataFrame:
    """Extract the home and away formations from each accepted detail page."""
    parsed = detail_pages.filter(ACCEPTED_CONDITION).withColumn(
        "found", extract_formations(F.col("html"))
    )
    return parsed.select("page_id", "url", "found.*").distinct()


def page_lineups(detail_pages: DataFrame) -> DataFrame:
    """Extract one row per listed player from each accepted detail page, with a 1-based index per side."""
    return (
        detail_pages.filter(ACCEPTED_CONDITION)
        .select("page_id", extract_match_details(F.col("html")).alias("details"))
        .dropDuplicates(["page_id"])
        .selectExpr(
            "page_id",
            "stack(2, 'home', details.home_lineup, 'guest', details.away_lineup) AS (side, lineup)",
        )
        .selectExpr("page_id", "side", "posexplode(lineup) AS (place, player)")
        .selectExpr("page_id", "side", "place + 1 AS player_index", "player.*")
    )


def get_latest_details(detail_pages: DataFrame) -> DataFrame:
    """Return formations and lineups from the latest accepted fetch per ``detail_url``, identified by ``fetch``."""
    return (
        detail_pages.filter(ACCEPTED_CONDITION)
        .withColumns(
            {
                "fetch": F.struct("fetched_at", "page_id"),
                "details": extract_match_details(F.col("html")),
            }
        )
        .groupBy(F.col("url").alias("detail_url"))
        .agg(
            F.max("fetch").alias("fetch"), F.max_by("details", "fetch").alias("details")
        )
        .select("detail_url", "fetch", "details.*")
    )


def attach_details(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Enrich cards with :func:`get_latest_details` output. Unmatched cards get null formations and empty lineups.

    Most cards have no link and bypass the join, so ``cards`` is scanned twice and should be materialized.
    """
    details = details.select("detail_url", *DETAILS.names)
    linked_cards = lookup_join(
        cards.filter("detail_url IS NOT NULL"), details, ["detail_url"]
    )
    all_cards = linked_cards.unionByName(
        cards.filter("detail_url IS NULL"), allowMissingColumns=True
    )
    return all_cards.withColumns(
        {name: _lineup_or_empty(name) for name in ("home_lineup", "away_lineup")}
    )


def _lineup_or_empty(column_name: str) -> Column:
    return F.coalesce(column_name, F.array().cast(DETAILS[column_name].dataType))
