"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.models import recurrent, sequence
from touchline.operators.crawl import newest_rounds, planned_rounds
from touchline.operators.documents import MATCH_TABLE
from touchline.operators.features import (
    DEFAULT_COLUMNS,
    DEFAULT_ID_COLUMNS,
    MatchColumns,
)
from touchline.plans.documents import (
    clean_document_store,
    clean_store_file,
    export_document_store,
    load_all_keys,
    stored_records,
)
from touchline.plans.features import build_feature_table, refresh_features
from touchline.plans.fetch import fetch_rounds, plan_season
from touchline.plans.fixtures import FixtureTable
from touchline.plans.ingest import ingest_rounds
from touchline.plans.names import unify_team_names
from touchline.plans.networks import score_with_saved_model, train_and_save_model
from touchline.plans.staged import StagePaths, run_stages
from touchline.queries import (
    crawl,
    evaluation,
    histories,
    models,
    records,
    standings,
    streams,
)
from touchline.reporting import report
from touchline.schemas import PREDICTION_REQUESTS
from touchline.session import build_session
from touchline.sources.append_table import AppendTable
from touchline.sources.match_store import store_records
from touchline.sources.parquet import read_parquet
from touchline.sources.tables import (
    import_table,
    overwrite_table,
    read_matches,
    read_table,
    stream_table,
)
from touchline.sources.web import Fetcher
from touchline.streaming.crawl import ingest_arriving_pages, track_crawl_health
from touchline.streaming.job import StreamJob
from touchline.streaming.predictions import (
    answer_requests,
    answer_with_network,
    track_model_accuracy,
)
from touchline.streaming.results import (
    clean_arriving_records,
    track_latest_fixtures,
    track_league_tables,
    track_team_form,
)

QUERIES = {
    name: function
    for module in (crawl, records, standings, histories, models, evaluation, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
MODELS = {
    "home-win": sequence.HOME_WIN,
    "outcome": sequence.OUTCOME,
    "enriched": sequence.ENRICHED_OUTCOME,
}
# Each streaming job with the tables it follows and those it holds fixed.
STREAMS = {
    "page-ingest": (ingest_arriving_pages, ["round_pages", "detail_pages"], []),
    "crawl-health": (track_crawl_health, ["round_pages", "detail_pages"], []),
    "clean-matches": (clean_arriving_records, ["raw_matches"], []),
    "latest-fixtures": (track_latest_fixtures, ["raw_matches"], []),
    "league-table": (track_league_tables, ["match_history"], []),
    "team-form": (track_team_form, ["match_history"], []),
    "request-scoring": (answer_requests, ["prediction_requests"], ["match_history"]),
    "network-scoring": (
        answer_with_network,
        ["prediction_requests"],
        ["match_history"],
    ),
    "model-accuracy": (track_model_accuracy, ["model_scores"], ["match_history"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand that ``argv`` names."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    command = options.pop("command")
    master = options.pop("master")
    command(SparkSession.getActiveSession() or build_session(master), **options)


def plan(
    spark: SparkSession,
    crawl_dir: str,
    competition: str,
    base_url: str,
    *,
    years: list,
    rounds: list,
) -> None:
    """Add the same range of rounds in each of some years to the plan of a crawl folder."""
    for year in years:
        plan_season(spark, crawl_dir, competition, base_url, year, *rounds)


def fetch(
    spark: SparkSession,
    crawl_dir: str,
    *,
    newest: bool,
    connections_per_host: int,
    resume_since: datetime | None,
) -> None:
    """Fetch the planned rounds and their detail pages into the logs of a crawl folder."""
    fetcher = Fetcher(connections_per_host=connections_per_host)
    fetch_rounds(
        _select_rounds(spark, crawl_dir, newest), crawl_dir, fetcher, resume_since
    )


def ingest(
    spark: SparkSession,
    crawl_dir: str,
    store: str,
    *,
    newest: bool,
    failed_rounds: str | None,
) -> None:
    """Append the matches on fetched pages to a match store."""
    ingest_rounds(
        _select_rounds(spark, crawl_dir, newest), crawl_dir, store, failed_rounds
    )


def append(spark: SparkSession, records: str, store: str) -> None:
    """Append a table of raw records to a match store under new ids, also while others are appending."""
    ids = store_records(read_parquet(spark, records), store)
    report(
        f"Stored {len(ids)} records"
        + (f" under the ids {ids[0]} to {ids[-1]}" if ids else "")
    )


def run(spark: SparkSession, crawl_dir: str, output_dir: str, **skipped: bool) -> None:
    """Ingest, clean and build features in one run."""
    run_stages(spark, crawl_dir, StagePaths.under(output_dir), **skipped)


def clean(spark: SparkSession, documents: str, output: str, *, table: str) -> None:
    """Clean the records of a JSON document store into a Parquet table."""
    clean_document_store(spark, documents, output, table)


def clean_file(spark: SparkSession, file: str, output: str, *, table: str) -> None:
    """Clean a document store that is one JSON file of any size, keyed by record id."""
    clean_store_file(spark, file, output, table)


def load_keys(spark: SparkSession, documents: str, output: str, *, table: str) -> None:
    """Load a table of a JSON document store with a typed column for every key that any record has."""
    load_all_keys(stored_records(spark, documents, table), output)


def export(spark: SparkSession, store: str, documents: str) -> None:
    """Write the raw records of a match store as JSON document files."""
    export_document_store(AppendTable(spark, store).read(), documents)


def import_parquet(spark: SparkSession, source: str, output: str) -> None:
    """Rewrite a table with nanosecond timestamps, partitions or differing files as one uniform table."""
    import_table(spark, source, output)


def unify_names(spark: SparkSession, matches: str, output: str) -> None:
    """Rewrite a clean table with one spelling for each team, and list the replaced ones."""
    unify_team_names(read_parquet(spark, matches), output)


def features(
    spark: SparkSession,
    matches: str,
    *,
    output: str | None,
    season: str | None,
    known_at_kickoff: bool,
    **columns: str,
) -> None:
    """Add form, standings and season record to a clean table."""
    build_feature_table(
        spark,
        matches,
        output,
        MatchColumns(**columns),
        DEFAULT_ID_COLUMNS,
        season,
        known_at_kickoff,
    )


def refresh(spark: SparkSession, matches: str, table: str) -> None:
    """Add clean matches to a stored feature table and correct the rows they affect."""
    refresh_features(read_parquet(spark, matches), table)


def merge(
    spark: SparkSession, store: str, table: str, *, start_from: str | None
) -> None:
    """Merge raw records into a table that holds each fixture once."""
    fixtures = FixtureTable(spark, table)
    if start_from:
        fixtures.load(read_matches(spark, start_from))
    fixtures.merge(AppendTable(spark, store).read())


def predict(
    spark: SparkSession,
    matches: str,
    model_dir: str,
    home_team: str,
    guest_team: str,
    *,
    at: datetime,
    model: str,
) -> None:
    """Predict one pairing. The model is trained on first use and kept in its folder."""
    task = MODELS[model]
    history = task.history(read_matches(spark, matches))
    fitted = sequence.load_or_fit(task, history, f"{model_dir}/{model}")
    request = spark.createDataFrame(
        [(1, home_team, guest_team, at)], PREDICTION_REQUESTS
    )
    sequence.score_requests(task, fitted, request, history).drop("request_id").show()


def train_network(
    spark: SparkSession, matches: str, model_dir: str, *, model: str, deep: bool
) -> None:
    """Train the recurrent network and store it as a folder's next version."""
    train_and_save_model(
        read_matches(spark, matches),
        model_dir,
        MODELS[model],
        **(recurrent.DEEP if deep else {}),
    )


def score(
    spark: SparkSession,
    model_dir: str,
    matches: str,
    requests: str,
    output: str,
    *,
    version: int | None,
) -> None:
    """Write the probabilities that a stored network gives a table of requests."""
    answers = score_with_saved_model(
        model_dir, read_parquet(spark, requests), read_matches(spark, matches), version
    )
    overwrite_table(answers, output)


def stream(
    spark: SparkSession, data_dir: str, folder: str, *, name: str, interval: str | None
) -> None:
    """Start or resume a streaming job that keeps its tables in a folder."""
    start, followed, fixed = STREAMS[name]
    job = StreamJob(spark, folder, interval)
    inputs = [stream_table(spark, data_dir, table) for table in followed]
    start(job, *inputs, *(read_table(spark, data_dir, table) for table in fixed))
    job.wait()


def query(spark: SparkSession, data_dir: str, *, name: str, output: str | None) -> None:
    """Run a ready-made query over a folder of tables."""
    result = QUERIES[name](spark, data_dir)
    (overwrite_table(result, output) if output else result).show()


def _select_rounds(spark: SparkSession, crawl_dir: str, newest: bool) -> DataFrame:
    return (newest_rounds if newest else planned_rounds)(
        read_table(spark, crawl_dir, "crawl_seasons")
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline", description="Football results on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or else all local cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *aliases: str) -> argparse.ArgumentParser:
        """A subcommand whose positional arguments are those of the function, after the session."""
        about = command.__doc__
        sub = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            aliases=aliases,
            help=about,
            description=about,
        )
        sub.set_defaults(command=command)
        for name in inspect.getfullargspec(command).args[1:]:
            sub.add_argument(name)
        return sub

    planning = add(plan)
    planning.add_argument("years", type=int, nargs="+")
    planning.add_argument(
        "--rounds", type=int, nargs=2, default=[1, 38], metavar=("FIRST", "LAST")
    )
    fetching = add(fetch)
    fetching.add_argument("--connections-per-host", type=int, default=1)
    fetching.add_argument(
        "--resume-since",
        type=datetime.fromisoformat,
        metavar="UTC_TIME",
        help="go on with the crawl that began then",
    )
    ingesting = add(ingest)
    ingesting.add_argument(
        "--failed-rounds",
        metavar="TABLE",
        help="where to list them; by default beside the store",
    )
    for sub in (fetching, ingesting):
        sub.add_argument(
            "--newest",
            action="store_true",
            help="only the newest planned round under each base url",
        )
    add(append)
    staged = add(run)
    for stage in ("ingest", "cleaning", "features"):
        staged.add_argument(f"--skip-{stage}", action="store_true")
    for command in (clean, clean_file, load_keys):
        add(command).add_argument("--table", default=MATCH_TABLE)
    add(export)
    add(import_parquet, "import-nanoseconds")
    add(unify_names)
    engineering = add(features)
    engineering.add_argument("--output", help="by default beside the input")
    engineering.add_argument(
        "--season", metavar="COLUMN", help="by default the calendar year of the kickoff"
    )
    engineering.add_argument(
        "--known-at-kickoff",
        action="store_true",
        help="hide results of simultaneous matches",
    )
    for name, default in asdict(DEFAULT_COLUMNS).items():
        engineering.add_argument(
            f"--{name.replace('_', '-')}", default=default, metavar="COLUMN"
        )
    add(refresh)
    add(merge).add_argument(
        "--start-from",
        metavar="MATCHES",
        help="clean matches to start a new table from",
    )
    predicting = add(predict)
    predicting.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="ISO date, or else now",
    )
    training = add(train_network)
    training.add_argument(
        "--deep",
        action="store_true",
        help="two layers that read both ways, with dropout",
    )
    for sub in (predicting, training):
        sub.add_argument("--model", choices=MODELS, default="outcome")
    add(score).add_argument("--version", type=int, help="by default the newest")
    streaming = add(stream)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--interval", help='such as "1 minute"; without it the job catches up and ends'
    )
    querying = add(query)
    querying.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    querying.add_argument("--output", help="Parquet table to write the whole result to")
    return parser
