"""Streaming jobs that update cleaned matches, fixtures, league tables and team form as results arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators.cleaning import clean_matches
from touchline.operators.fixtures import FIXTURE_KEY, HAS_FIXTURE_KEY
from touchline.operators.form import FORM_METRICS, FORM_WINDOW_SIZE, form_aggregates
from touchline.operators.league import (
    SEASON_KEY,
    TABLE_TOTALS,
    rank_teams,
    aggregate_team_totals,
)
from touchline.operators.sides import MATCH_ORDER, SIDES, to_sides
from touchline.scaling.joins import lookup_join
from touchline.sources.keyed_table import KeyedTable
from touchline.streaming.job import StreamJob

_RESULT_COLUMNS = ("match_date", "score_home_team", "score_guest_team", "winning_team")
_RECENT_MATCH_COLUMNS = (*MATCH_ORDER, "points", "goals_scored", "goals_conceded")


def clean_arriving_records(job: StreamJob, records: DataFrame) -> str:
    """Clean incoming raw records, append them to a Parquet table, and return its path."""
    return job.append(clean_matches(records), "matches")


def track_latest_fixtures(job: StreamJob, records: DataFrame) -> KeyedTable:
    """Maintain each fixture's most recently crawled result and its ``versions`` count.

    Records with a missing team are written to the ``quarantine`` Parquet table.
    """
    job.append(records.filter(f"NOT ({HAS_FIXTURE_KEY})"), "quarantine")
    fixtures = (
        clean_matches(records.filter(HAS_FIXTURE_KEY))
        .groupBy(*FIXTURE_KEY)
        .agg(
            F.max(
                F.struct("scraped_at", "record_id", "competition", *_RESULT_COLUMNS)
            ).alias("latest"),
            F.count("*").alias("versions"),
        )
        .select("*", "latest.*")
        .select(
            *FIXTURE_KEY,
            "record_id",
            "competition",
            "scraped_at",
            *_RESULT_COLUMNS,
            "versions",
        )
    )
    return job.upsert(fixtures, "fixtures", FIXTURE_KEY)


def track_league_tables(job: StreamJob, matches: DataFrame) -> KeyedTable:
    """Maintain all league tables. Each batch increments its teams' totals and re-ranks only the affected seasons.

    Stored rows also include each team's ``debut``, which later batches use as a tiebreaker.
    """
    key_columns = [*SEASON_KEY, "team"]
    schema = (
        StructType(list(aggregate_team_totals(matches).schema))
        .add("position", "long")
        .add("goal_difference", "long")
    )
    standings = job.table("standings", key_columns, schema, bucket_by=SEASON_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = aggregate_team_totals(batch_df)
        seasons = batch_totals.select(*SEASON_KEY).distinct()
        existing = lookup_join(
            standings.read(before=batch_id, around=seasons),
            seasons,
            SEASON_KEY,
            "left_semi",
        )
        totals = (
            batch_totals.unionByName(existing.select(*batch_totals.columns))
            .groupBy(*key_columns)
            .agg(
                *(F.sum(name).alias(name) for name in TABLE_TOTALS),
                F.min("debut").alias("debut"),
            )
        )
        standings.upsert(rank_teams(totals), batch_id)

    # Spark can't push column pruning through foreachBatch, so select the required columns here.
    job.for_each_batch(
        matches.select("competition", "match_id", *SIDES, *_RESULT_COLUMNS),
        "standings",
        process_batch,
    )
    return standings


def track_team_form(
    job: StreamJob, matches: DataFrame, n: int = FORM_WINDOW_SIZE
) -> KeyedTable:
    """Maintain each team's form over its ``n`` latest dated matches, even if they arrive out of order.

    Those matches are stored in the ``recent`` column, which is the only state later batches need.
    """
    sides = to_sides(matches.filter("match_date IS NOT NULL"), merge_self_matches=True)
    sides = sides.filter("team IS NOT NULL").select("team", *_RECENT_MATCH_COLUMNS)
    form = job.table("form", ["team"], _compute_current_form(sides, n).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing = form.read(before=batch_id, around=batch_df).join(
            batch_df.select("team").distinct(), "team", "left_semi"
        )
        form.upsert(
            _compute_current_form(
                batch_df.unionByName(existing.select("team", F.inline("recent"))), n
            ),
            batch_id,
        )

    job.for_each_batch(sides, "form", process_batch)
    return form


def _compute_current_form(sides: DataFrame, n: int) -> DataFrame:
    # Spark also applies the rank limit before the shuffle, so each task shuffles at most n rows even for a skewed team.
    recency_rank = F.row_number().over(
        Window.partitionBy("team").orderBy(*map(F.desc, MATCH_ORDER))
    )
    return (
        sides.withColumn("age", recency_rank)
        .filter(F.col("age") <= n)
        .groupBy("team")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*_RECENT_MATCH_COLUMNS)), asc=False
            ).alias("recent"),
            *(
                agg_expr.alias(name)
                for name, agg_expr in zip(FORM_METRICS, form_aggregates())
            ),
        )
        .selectExpr(
            "team",
            "recent.match_id AS match_ids",
            "recent[0].match_date AS last_match_date",
            *FORM_METRICS,
            "recent",
        )
    )
