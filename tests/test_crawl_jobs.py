"""Tests for fetching, ingestion and the staged pipeline, using a mock site."""

import io
import threading
import urllib.request
import urllib.response
from datetime import UTC, datetime
from email.message import Message

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import build
from tests.support import crawl_by_hand as by_hand
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    read_stored_rows,
)
from touchline.operators.crawl import planned_rounds
from touchline.plans.fetch import fetch_rounds
from touchline.plans.ingest import failed_rounds_path, ingest_crawl
from touchline.plans.staged import StageFailedError, StagePaths, run_stages
from touchline.queries import crawl
from touchline.queries.standings_sql import FEATURE_TABLE
from touchline.schemas import MATCH_HISTORY
from touchline.sources.match_store import (
    append_records,
    create_store,
    read_ingested_fetches,
    read_store,
)
from touchline.sources.tables import read_table
from touchline.sources.web import Fetcher, http_get, split_into_waves


@pytest.mark.parametrize("data", ["medium_dir", "messy_dir"])
def test_ingest_stores_every_planned_card(spark, request, data):
    data_dir = request.getfixturevalue(data)
    store = crawl.crawl_ingest_job(spark, data_dir)
    assert_same_rows(
        store.drop("date_added"), by_hand.expected_ingested_records(data_dir)
    )
    assert (
        store.filter(
            ~store.date_added.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}$")
        ).count()
        == 0
    )


def test_topup_appends_latest_rounds_and_preserves_existing_records(spark, medium_dir):
    plan = read_stored_rows(medium_dir, "crawl_seasons")
    entries = [entry for entry in plan if entry["first_round"] <= entry["last_round"]]
    entries.sort(key=lambda entry: (entry["season_year"], entry["last_round"]))
    latest_urls = {
        entry["base_url"]: "{base_url}/{season_year}/rodada/{last_round}".format(
            **entry
        )
        for entry in entries
    }
    expected = [
        {
            name: value
            for name, value in record.items()
            if name not in ("page_id", "card_index")
        }
        for record in by_hand.expected_ingested_records(medium_dir)
        if record["data_source"] in latest_urls.values()
    ]
    existing_rows = read_stored_rows(medium_dir, "raw_matches")
    store = crawl.round_topup_job(spark, medium_dir)
    assert_same_rows(store.filter("NOT is_new").drop("is_new"), existing_rows)
    assert_same_rows(
        store.filter("is_new").drop("is_new", "record_id", "date_added"), expected
    )
    new_ids = {
        row.record_id
        for row in store.filter("is_new AND date_added IS NOT NULL").collect()
    }
    assert len(new_ids) == len(expected) > 0
    assert min(new_ids) > max(row["record_id"] for row in existing_rows)


def test_interrupted_ingest_resumes_without_duplicates(
    spark, messy_dir, tmp_path, caplog
):
    full_df = ingest_crawl(spark, messy_dir, str(tmp_path / "whole"))
    store = tmp_path / "store"
    append_records(full_df.filter("card_index = 1"), str(store))
    existing_files = {path: path.read_bytes() for path in store.glob("*/part-*")}
    resumed_df = ingest_crawl(spark, messy_dir, str(store))
    assert_same_rows(
        resumed_df.drop("record_id", "date_added"),
        full_df.drop("record_id", "date_added"),
    )
    assert resumed_df.select("record_id").distinct().count() == full_df.count()
    assert existing_files and all(
        path.read_bytes() == content for path, content in existing_files.items()
    )
    failed_df = spark.read.parquet(failed_rounds_path(str(store)))
    assert_same_rows(
        failed_df, crawl.round_status(spark, messy_dir).filter("state != 'ok'")
    )
    assert build.round_url(1) in caplog.text


def test_crawls_with_overlapping_page_ids_are_each_ingested_once(spark, tmp_path):
    store = str(tmp_path / "store")
    for year in (2023, 2024):
        page = build.round_page_html(build.card_html(f"Team {year}", "1 x 0", "B"))
        build.append_parquet_file(
            tmp_path / str(year), "crawl_seasons", [build.season(1, 1, 1, year)]
        )
        build.append_parquet_file(
            tmp_path / str(year),
            "round_pages",
            [build.fetch(1, build.round_url(1, year), page)],
        )
        build.append_parquet_file(tmp_path / str(year), "detail_pages", [])
    for year in (2023, 2024, 2023):
        stored_df = ingest_crawl(spark, str(tmp_path / str(year)), store)
    assert sorted(stored_df.select("page_id", "home_team").collect()) == [
        (1, "Team 2023"),
        (1, "Team 2024"),
    ]
    assert read_ingested_fetches(spark, store).count() == 2
    assert spark.read.parquet(failed_rounds_path(store)).isEmpty()


def test_staged_run_orders_by_fetch_and_card_and_can_be_resumed(
    spark, messy_dir, tmp_path
):
    features = crawl.staged_run_job(spark, messy_dir)
    assert features.filter("date_added IS NOT NULL").count() == len(
        by_hand.expected_ingested_records(messy_dir)
    )
    keyed_df = features.selectExpr("page_id * 100 + card_index AS match_id", "*").drop(
        "page_id", "card_index"
    )
    build.append_parquet_file(
        tmp_path, "match_history", collect_rows(keyed_df.select(*MATCH_HISTORY.names))
    )
    assert_same_rows(keyed_df, run_duckdb_query(str(tmp_path), FEATURE_TABLE))

    paths = StagePaths.under(str(tmp_path / "run"))
    assert (
        run_stages(spark, messy_dir, paths, skip_cleaning=True, skip_features=True)
        is None
    )
    assert (
        run_stages(spark, "unused", paths, skip_ingest=True, skip_features=True) is None
    )
    resumed_df = run_stages(
        spark, "unused", paths, skip_ingest=True, skip_cleaning=True
    )
    assert_same_rows(
        resumed_df.drop("record_id", "date_added"), features.drop("date_added")
    )


def test_staged_run_accepts_imported_records(spark, tmp_path):
    paths = StagePaths.under(str(tmp_path))
    create_store(
        build.table(spark, "raw_matches", [build.raw(1), build.raw(2)]), paths.store
    )
    features = run_stages(spark, "unused", paths, skip_ingest=True)
    assert sorted(features.select("record_id", "home_team_wins_so_far").collect()) == [
        (1, 0),
        (2, 1),
    ]


def test_staged_run_reports_empty_store_and_stage_failure(spark, tmp_path, caplog):
    paths = StagePaths.under(str(tmp_path))
    assert run_stages(spark, "unused", paths, skip_ingest=True) is None
    assert "is empty" in caplog.text
    assert not list(tmp_path.iterdir())
    spark.range(1).write.parquet(paths.clean)
    with pytest.raises(
        StageFailedError, match="features stage failed.*match_date.*winning_team"
    ):
        run_stages(spark, "unused", paths, skip_ingest=True, skip_cleaning=True)


def test_fetch_throttles_requests_and_logs_every_response_for_ingest(spark, tmp_path):
    cards = [
        build.card_html("A", "1 x 0", "B", link)
        for link in ("/m/1", "../m/1", "/m/2", None)
    ]
    site = {
        build.round_url(1): build.round_page_html(*cards),
        "https://results.example/m/1": build.detail_page(),
    }
    delay_log = tmp_path / "waits"

    def fake_get(url, timeout):
        return (200, site[url]) if url in site and timeout == 10 else (404, None)

    def record_delay(seconds):
        with delay_log.open("a") as file:
            file.write(f"{seconds}\n")

    build.append_parquet_file(
        tmp_path, "crawl_seasons", [build.season(1, 1, 2), build.season(2, 1, 1)]
    )
    rounds = planned_rounds(read_table(spark, str(tmp_path), "crawl_seasons"))
    for _ in range(2):
        fetch_log = fetch_rounds(
            rounds, str(tmp_path), Fetcher(get=fake_get, sleep=record_delay)
        )
        assert sorted(fetch_log.select("page_kind", "url", "status").collect()) == [
            ("detail", "https://results.example/m/1", 200),
            ("detail", "https://results.example/m/2", 404),
            ("round", build.round_url(1), 200),
            ("round", build.round_url(2), 404),
        ]
    assert [1 <= float(line) <= 2 for line in delay_log.read_text().split()] == [
        True
    ] * 8
    assert (
        len(
            {page["page_id"] for page in read_stored_rows(str(tmp_path), "round_pages")}
        )
        == 4
    )
    ingest_crawl(spark, str(tmp_path), str(tmp_path / "store"))
    stored_df = read_store(spark, str(tmp_path / "store"))
    assert dict(stored_df.groupBy("home_formation").count().collect()) == {
        "4-4-2": 4,
        None: 4,
    }


def test_large_host_respects_task_size_and_connection_limits(spark):
    host = F.when(F.col("id") % 3 == 0, "large").otherwise(F.col("id").cast("string"))
    urls = spark.range(900).select(
        F.format_string("https://%s.example/%d", host, "id").alias("url")
    )
    fetcher = Fetcher(
        connections_per_host=2,
        pages_per_task=100,
        get=lambda *_: (200, ""),
        sleep=lambda _: None,
    )
    fetched_urls = []
    for wave in split_into_waves(urls, fetcher):
        fetch_log = (
            fetcher.fetch(wave)
            .select("url", "page_id", F.spark_partition_id().alias("task"))
            .collect()
        )
        assert len({row.page_id for row in fetch_log}) == len(fetch_log)
        large_host_tasks = [row.task for row in fetch_log if "large" in row.url]
        assert len(set(large_host_tasks)) <= 2 and len(large_host_tasks) <= 200
        fetched_urls += [row.url for row in fetch_log]
    assert sorted(fetched_urls) == sorted(row.url for row in urls.collect())
    assert [wave.count() for wave in split_into_waves(urls.limit(0), fetcher)] == [0]


def test_requests_are_prepared_once_and_each_wave_reads_only_its_own_files(spark):
    urls = spark.range(60).select(
        F.format_string("https://large.example/%d", "id").alias("url")
    )
    prepared_counts = []

    class UrlLengthFetcher(Fetcher):
        def prepare(self, urls):
            prepared_counts.append(urls.count())
            return urls.withColumn("length", F.length("url"))

    waves = list(split_into_waves(urls, UrlLengthFetcher(pages_per_task=20)))
    files = [file for wave in waves for file in wave.inputFiles()]
    assert prepared_counts == [60] and len(waves) == 3 and len(set(files)) == len(files)
    requests = sorted(row for wave in waves for row in wave.collect())
    assert requests == sorted((url, len(url)) for (url,) in urls.collect())


def test_interrupted_crawl_resumes_without_refetching_completed_waves(spark, tmp_path):
    request_log = tmp_path / "asked.txt"
    crawl_dir = str(tmp_path / "crawl")
    request_log.touch()
    urls = [build.round_url(number) for number in range(1, 13)]
    rounds = spark.createDataFrame(pa.table({"url": urls}))

    def make_fetcher(max_requests):
        def fake_get(url, timeout):
            if len(request_log.read_text().split()) >= max_requests:
                raise RuntimeError("stopped on purpose")
            with request_log.open("a") as file:
                file.write(f"{url}\n")
            return 404, None

        return Fetcher(pages_per_task=6, get=fake_get, sleep=lambda _: None)

    started_at = datetime.now(UTC).replace(tzinfo=None)
    with pytest.raises(PythonException, match="stopped on purpose"):
        fetch_rounds(rounds, crawl_dir, make_fetcher(len(urls) - 1))
    saved_urls = [page["url"] for page in read_stored_rows(crawl_dir, "round_pages")]
    request_log.write_text("")
    fetch_log = fetch_rounds(
        rounds, crawl_dir, make_fetcher(len(urls)), resume_since=started_at
    ).collect()
    assert saved_urls and sorted(
        saved_urls + request_log.read_text().split()
    ) == sorted(row.url for row in fetch_log) == sorted(urls)
    assert len({row.page_id for row in fetch_log}) == len(urls)


def test_hosts_in_the_same_task_are_fetched_concurrently():
    sleep_barrier = threading.Barrier(2, timeout=20)
    fetcher = Fetcher(
        get=lambda url, timeout: (200, url), sleep=lambda seconds: sleep_barrier.wait()
    )
    batch = pa.record_batch(
        {"host": ["a", "a", "b", "b"], "url": ["a/1", "a/2", "b/1", "b/2"]}
    )
    assert next(fetcher.fetch_in_turn([batch]))["html"] == batch["url"]


@pytest.fixture
def web(monkeypatch):
    """Mock the network with a dict of path to (status, body, headers). Unregistered paths time out."""
    responses = {}

    def fake_do_open(handler, connection, request, **kwargs):
        if (path := request.full_url.removeprefix(build.BASE_URL)) not in responses:
            raise TimeoutError
        status, body, header_fields = responses[path]
        headers = Message()
        for name, value in header_fields.items():
            headers[name] = value
        return urllib.response.addinfourl(
            io.BytesIO(body), headers, request.full_url, status
        )

    monkeypatch.setattr(urllib.request.AbstractHTTPHandler, "do_open", fake_do_open)
    return responses


def test_http_errors_are_returned_as_status_codes(web):
    web["/s%C3%A3o?a=%41"] = 200, "Olá".encode(), {}
    web["/gone"] = 410, b"", {}
    web["/busy"] = 503, b"Try again later", {}
    assert http_get(f"{build.BASE_URL}/são?a=%41", 10) == (200, "Olá")
    assert http_get(f"{build.BASE_URL}/gone", 10) == (410, None)
    assert http_get(f"{build.BASE_URL}/busy", 10) == (503, "Try again later")
    assert http_get(f"{build.BASE_URL}/slow", 10) == (500, None)
    assert http_get("file:///são?a=%41", 10) == (500, None)


def test_follows_at_most_thirty_redirects(web):
    web |= {
        f"/{hops}": (
            (301, 302, 303, 307, 308)[hops % 5],
            b"",
            {"Location": f"{hops - 1}"},
        )
        for hops in range(32)
    }
    web["/0"] = 200, b"arrived", {"Location": "31"}
    assert http_get(f"{build.BASE_URL}/30", 10) == (200, "arrived")
    assert http_get(f"{build.BASE_URL}/31", 10) == (500, None)


def test_handles_redirect_loops_file_urls_and_missing_location(web, tmp_path):
    (tmp_path / "local").write_text("not on the web")
    web["/circle"] = 302, b"", {"Location": f"{build.BASE_URL}/circle"}
    web["/to-file"] = 302, b"", {"Location": (tmp_path / "local").as_uri()}
    web["/no-location"] = 301, b"Moved", {}
    assert (
        http_get(f"{build.BASE_URL}/circle", 10)
        == http_get(f"{build.BASE_URL}/to-file", 10)
        == (500, None)
    )
    assert http_get(f"{build.BASE_URL}/no-location", 10) == (301, "Moved")


def test_decodes_non_ascii_locations_and_bodies(web):
    web["/old"] = 301, b"", {"Location": "são".encode().decode("latin-1")}
    web["/s%C3%A3o"] = (
        203,
        "Olá".encode("latin-1"),
        {"Content-Type": "text/html; charset=iso-8859-1"},
    )
    web["/unknown"] = (
        200,
        "Olá".encode(),
        {"Content-Type": "text/html; charset=none-such"},
    )
    assert http_get(f"{build.BASE_URL}/old", 10) == (203, "Olá")
    assert http_get(f"{build.BASE_URL}/unknown", 10) == (200, "Olá")
    web["/silent"] = 200, "Olá".encode("latin-1"), {"Content-Type": "text/html"}
    assert http_get(f"{build.BASE_URL}/silent", 10) == (200, "Olá")
