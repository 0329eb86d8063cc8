"""Crawl planning, fetch status reporting and extraction of raw match records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import format_iso
from touchline.functions.urls import round_url
from touchline.operators.pages import (
    ACCEPTED_CONDITION,
    attach_details,
    explode_cards,
    get_latest_details,
    parse_round_pages,
)
from touchline.scaling.groups import ensure_parallelism
from touchline.scaling.joins import broadcast_if_small, lookup_join
from touchline.schemas import FETCH_SUMMARY, RAW_RECORD


def build_crawl_plan(seasons: DataFrame) -> DataFrame:
    """Return one row per planned round with its URL. Empty ranges are skipped; overlaps are not deduplicated."""
    return _with_url(
        seasons.filter("first_round <= last_round").withColumn(
            "round_number", F.explode(F.sequence("first_round", "last_round"))
        )
    ).select("plan_id", "round_number", "competition", "season_year", "url")


def planned_rounds(seasons: DataFrame) -> DataFrame:
    """Deduplicate the crawl plan by ``url``, keeping the ``competition`` with the lowest ``plan_id``."""
    return (
        build_crawl_plan(seasons)
        .groupBy("url")
        .agg(F.min_by("competition", "plan_id").alias("competition"))
    )


def newest_rounds(seasons: DataFrame) -> DataFrame:
    """Filter :func:`planned_rounds` to the last round of the latest season for each base URL."""
    latest_rounds = (
        seasons.filter("first_round <= last_round")
        .groupBy("base_url")
        .agg(F.expr("max(struct(season_year, last_round AS round_number)) AS newest"))
        .select("base_url", "newest.*")
    )
    return planned_rounds(seasons).join(_with_url(latest_rounds), "url", "left_semi")


def select_fetch_summaries(parsed_pages: DataFrame) -> DataFrame:
    """Select the columns that :func:`round_status` needs from each parsed fetch."""
    return parsed_pages.withColumn("n_cards", F.array_size("cards")).select(
        *FETCH_SUMMARY.names
    )


def summarize_fetches(rounds: DataFrame, round_pages: DataFrame) -> DataFrame:
    """Return :func:`select_fetch_summaries` for the URLs in ``rounds``.

    Only the latest fetch of each URL is parsed and has ``n_cards``.
    """
    fetch_key = F.struct("fetched_at", "page_id")
    latest_fetches = (
        round_pages.groupBy("url")
        .agg(F.max(fetch_key).alias("latest"))
        .join(rounds, "url", "left_semi")
    )
    planned_pages = ensure_parallelism(
        lookup_join(round_pages, broadcast_if_small(latest_fetches), ["url"], "inner")
    )
    return select_fetch_summaries(
        parse_round_pages(planned_pages, only=fetch_key == F.col("latest"))
    )


def round_status(rounds: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the fetch counts and the ``state`` after the latest fetch for each URL in ``rounds``."""
    fetch_stats = summaries.groupBy("url").agg(
        F.count("*").alias("fetches"),
        F.count_if("accepted").alias("accepted_fetches"),
        F.expr(
            "max(struct(fetched_at, page_id, status, accepted, n_cards AS cards)) AS latest"
        ),
    )
    return rounds.join(fetch_stats, "url", "left").selectExpr(
        "url",
        "coalesce(fetches, 0) AS fetches",
        "coalesce(accepted_fetches, 0) AS accepted_fetches",
        "latest.status AS last_status",
        "bigint(coalesce(latest.cards, 0)) AS n_matches",
        """CASE WHEN latest IS NULL THEN 'not_fetched' WHEN NOT latest.accepted THEN 'failed'
                WHEN latest.cards = 0 THEN 'no_matches' ELSE 'ok' END AS state""",
    )


def build_crawled_records(
    parsed_pages: DataFrame, detail_pages: DataFrame
) -> DataFrame:
    """Build one raw record per match card in the parsed round pages, enriched from its detail page.

    ``parsed_pages`` must include ``competition``. Only the latest accepted fetch of each linked detail page is parsed.
    """
    cards = explode_cards(parsed_pages)
    linked_urls = (
        cards.filter("details_link IS NOT NULL")
        .select(F.col("detail_url").alias("url"))
        .distinct()
    )
    latest_fetches = (
        detail_pages.filter(ACCEPTED_CONDITION)
        .groupBy("url")
        .agg(F.expr("max(struct(fetched_at, page_id)) AS fetch"))
    )
    page_ids = latest_fetches.join(linked_urls, "url", "left_semi").select(
        "fetch.page_id"
    )
    details = get_latest_details(
        lookup_join(detail_pages, page_ids, ["page_id"], "left_semi")
    )
    return (
        attach_details(cards, details)
        .withColumns(
            {"scraped_at": format_iso(F.col("fetched_at")), "data_source": F.col("url")}
        )
        .select(
            "page_id",
            "card_index",
            "competition",
            *(name for name in RAW_RECORD.names if name != "date_added")
        )
    )


def _with_url(rounds: DataFrame) -> DataFrame:
    return rounds.withColumn(
        "url", round_url(F.col("base_url"), F.col("season_year"), F.col("round_number"))
    )
