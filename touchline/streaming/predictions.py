"""Streaming jobs that score incoming prediction requests and monitor the accuracy of logged predictions.

These jobs join small micro-batches against the full match history. The history is written once, bucketed by
lookup key, so each batch reads only the buckets for its own teams or matches.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.models.sequence import OUTCOME, load_or_fit, score_requests
from touchline.models.store import load_network, get_latest_version
from touchline.operators.evaluation import with_predictions
from touchline.operators.features import select_complete_results
from touchline.operators.sides import SIDES
from touchline.plans.networks import train_and_save_model
from touchline.scaling.joins import lookup_join
from touchline.scaling.scratch import materialize
from touchline.schemas import MONTHLY_ACCURACY, OUTCOME_ANSWERS
from touchline.sources.keyed_table import KeyedTable
from touchline.streaming.counting import deduplicate_stream, increment_counts
from touchline.streaming.job import StreamJob


def answer_requests(
    job: StreamJob, requests: DataFrame, matches: DataFrame
) -> KeyedTable:
    """Score each request once using the static history ``matches``, and store its three outcome probabilities.

    The model is trained on the first run and reloaded on every restart, so predictions stay consistent.
    """
    history = _build_team_history_table(job, matches)
    model = load_or_fit(
        OUTCOME,
        history.read().filter("team = home_team").drop("team"),
        job.path("model"),
    )
    return _score_new_requests(
        job, requests, history, partial(score_requests, OUTCOME, model), OUTCOME_ANSWERS
    )


def answer_with_network(
    job: StreamJob,
    requests: DataFrame,
    matches: DataFrame,
    model_path: str | None = None,
) -> KeyedTable:
    """Like :func:`answer_requests`, but use the latest network in ``model_path`` (default: the job's ``networks``).

    A version saved while the job is running takes effect in the next batch. Existing predictions are not rescored,
    and each records its ``model_version``. If the directory has no network yet, one is trained first.
    """
    spark, model_path = job.spark, model_path or job.path("networks")
    if get_latest_version(spark, model_path) is None:
        train_and_save_model(matches, model_path)

    def score_batch(new_requests: DataFrame, team_matches: DataFrame) -> DataFrame:
        version = get_latest_version(spark, model_path)
        model = load_network(spark, model_path, version)
        if model.task != OUTCOME:
            raise ValueError(
                f"Version {version} at {model_path} doesn't predict three outcomes from plain sequences"
            )
        return model.score_requests(new_requests, team_matches).withColumn(
            "model_version", F.lit(version)
        )

    schema = StructType([*OUTCOME_ANSWERS]).add("model_version", "integer")
    return _score_new_requests(
        job, requests, _build_team_history_table(job, matches), score_batch, schema
    )


def _build_team_history_table(job: StreamJob, matches: DataFrame) -> KeyedTable:
    team_matches = select_complete_results(matches).withColumn(
        "team", F.explode(F.array_distinct(F.array(*SIDES)))
    )
    return job.fixed_table(
        team_matches, "history", ["team", "match_id"], bucket_by=["team"]
    )


def _score_new_requests(
    job: StreamJob,
    requests: DataFrame,
    history: KeyedTable,
    score_fn: Callable[..., DataFrame],
    schema: StructType,
) -> KeyedTable:
    """Call ``score_fn`` with each batch's unscored requests and their teams' matches, and upsert the predictions."""
    predictions = job.table("answers", ["request_id"], schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing = predictions.read(before=batch_id, around=batch_df)
        new_requests = materialize(
            batch_df.distinct().join(existing, "request_id", "left_anti")
        )
        teams = new_requests.select(F.explode(F.array(*SIDES)).alias("team")).distinct()
        team_matches = (
            lookup_join(history.read(around=teams), teams, ["team"], "left_semi")
            .drop("team")
            .distinct()
        )
        predictions.upsert(score_fn(new_requests, materialize(team_matches)), batch_id)

    job.for_each_batch(requests, "answers", process_batch)
    return predictions


def track_model_accuracy(
    job: StreamJob, scores: DataFrame, matches: DataFrame
) -> KeyedTable:
    """Maintain accuracy per run and scoring month, using the static table ``matches`` as ground truth."""
    key_columns = ["run_id", "month_start"]
    monthly_accuracy = job.table("monthly_accuracy", key_columns, MONTHLY_ACCURACY)
    played_matches = matches.filter("winning_team IS NOT NULL").select(
        "match_id", "winning_team"
    )
    results = job.fixed_table(played_matches, "results", ["match_id"])
    is_correct = (
        "IF(outcome = 'not_home', winning_team != 'home', outcome = winning_team)"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_predictions = materialize(batch_df)
        labeled = new_predictions.filter("outcome IS NOT NULL").join(
            results.read(around=new_predictions), "match_id"
        )
        increments = new_predictions.selectExpr(
            *key_columns, "1 AS scores", "0 AS judged", "0 AS correct"
        ).union(
            labeled.selectExpr(
                *key_columns,
                "0 AS scores",
                "1 AS judged",
                f"int({is_correct}) AS correct",
            )
        )
        totals = increment_counts(monthly_accuracy, increments, batch_id)
        monthly_accuracy.upsert(
            totals.withColumn("accuracy", F.try_divide("correct", "judged")), batch_id
        )

    predictions = with_predictions(scores).selectExpr(
        "score_id",
        "run_id",
        "match_id",
        "outcome",
        "trunc(date(scored_at), 'month') AS month_start",
    )
    job.for_each_batch(
        deduplicate_stream(predictions),
        "monthly_accuracy",
        process_batch,
        mode="update",
    )
    return monthly_accuracy
