"""Deduplication and change tracking of fixtures across crawls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.cleaning import split_scores
from touchline.scaling.look_back import LookBackSpec

# A fixture is identified by its round page and its home and guest teams.
FIXTURE_KEY = ("data_source", "home_team", "guest_team")
HAS_FIXTURE_KEY = " AND ".join(f"{name} IS NOT NULL" for name in FIXTURE_KEY)


def get_latest_per_fixture(matches: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the row with the highest ``match_id`` per fixture. Null keys are treated as equal."""
    latest = F.max_by(
        F.struct(*(name for name in columns if name not in FIXTURE_KEY)), "match_id"
    )
    return (
        matches.groupBy(*FIXTURE_KEY)
        .agg(latest.alias("latest"))
        .select(*FIXTURE_KEY, "latest.*")
    )


def find_recrawl_backlog(matches: DataFrame) -> DataFrame:
    """Return the round pages to recrawl because their fixtures have overdue results or missing formations.

    The table's latest ``date_added`` is used as the current time, so the result doesn't depend on when the job runs.
    """
    fixtures = get_latest_per_fixture(
        matches.filter(HAS_FIXTURE_KEY),
        "match_date",
        "winning_team",
        "home_formation",
        "away_formation",
    ).withColumn("present", matches.select(F.max("date_added")).scalar())
    is_overdue = "winning_team IS NULL AND (match_date IS NULL OR match_date < present)"
    is_missing_details = "winning_team IS NOT NULL AND (home_formation IS NULL OR away_formation IS NULL)"
    return (
        fixtures.groupBy("data_source")
        .agg(
            F.count("*").alias("fixtures"),
            F.expr(f"count_if({is_overdue}) AS overdue"),
            F.expr(f"count_if({is_missing_details}) AS lacking_details"),
            F.expr(f"min(match_date) FILTER (WHERE {is_overdue}) AS oldest_overdue"),
        )
        .filter("overdue > 0 OR lacking_details > 0")
    )


def find_score_revisions(records: DataFrame) -> DataFrame:
    """Return the raw records whose result changed since the fixture's previous crawl, with the change type."""
    results = split_scores(records.filter(HAS_FIXTURE_KEY)).withColumn(
        "result",
        F.expr(
            "IF(winning_team IS NULL, NULL, struct(score_home_team AS home, score_guest_team AS guest))"
        ),
    )
    lag_exprs = {"old": F.last(F.struct("record_id", "result"))}
    look_back = LookBackSpec(
        FIXTURE_KEY, ["scraped_at", "record_id"], depth=1, previous=lag_exprs
    )
    return (
        look_back.over(results)
        .filter("old IS NOT NULL AND NOT old.result <=> result")
        .selectExpr(
            "record_id",
            "old.record_id AS previous_record_id",
            *FIXTURE_KEY,
            "old.result.home AS old_home_score",
            "old.result.guest AS old_guest_score",
            "result.home AS new_home_score",
            "result.guest AS new_guest_score",
            """CASE WHEN old.result IS NULL THEN 'added' WHEN result IS NULL THEN 'withdrawn'
                    ELSE 'corrected' END AS kind""",
        )
    )
