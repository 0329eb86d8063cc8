"""Tests for concurrent appends to a store and recovery from failed writes."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from threading import Barrier

import pyarrow.parquet as pq
import pytest

from tests.support import build
from tests.support.compare import assert_same_rows
from touchline.plans.ingest import ingest_rounds
from touchline.session import session_settings
from touchline.sources import append_table
from touchline.sources.append_table import AppendTable
from touchline.sources.commit_log import CommitLog
from touchline.sources.match_store import create_store, read_store, store_records


def create_raw_matches_df(spark, ids):
    return build.table(
        spark,
        "raw_matches",
        [build.raw(record_id, f"Team {record_id}") for record_id in ids],
    )


def run_concurrently(func, args):
    with ThreadPoolExecutor(len(args)) as executor:
        return list(executor.map(func, args))


def test_commit_retries_with_next_version_on_conflict(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    attempted_versions = []

    def build_entry_with_two_conflicts(version):
        attempted_versions.append(version)
        if version < 2:
            log.commit(lambda _: {"by": "rival"})
        return {"by": "me", "after": version}

    assert (
        log.size(),
        log.commit(build_entry_with_two_conflicts),
        attempted_versions,
    ) == (0, 2, [0, 1, 2])
    assert list(map(log.read, range(log.size()))) == [{"by": "rival"}] * 2 + [
        {"by": "me", "after": 2}
    ]
    assert not list(tmp_path.rglob("_draft*"))


def test_concurrent_commits_get_unique_versions(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    start_barrier = Barrier(8)

    def commit_entries(writer):
        start_barrier.wait()
        return [
            log.commit(lambda version: {"writer": writer, "number": version})
            for _ in range(4)
        ]

    writer_by_version = {
        version: writer
        for writer, versions in enumerate(run_concurrently(commit_entries, range(8)))
        for version in versions
    }
    assert list(map(log.read, range(log.size()))) == [
        {"writer": writer_by_version[n], "number": n} for n in range(32)
    ]


def test_concurrent_appends_get_distinct_ids_without_table_scan(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "store")
    create_store(create_raw_matches_df(spark, [-5, 40]), path)
    assert store_records(create_raw_matches_df(spark, [1]), path) == range(41, 42)
    original_files = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}

    # Block each append until all writers have reserved their IDs.
    reservation_barrier = Barrier(3)
    original_append = AppendTable.append
    monkeypatch.setattr(
        AppendTable,
        "append",
        lambda table, df: (reservation_barrier.wait(60), original_append(table, df)),
    )
    monkeypatch.setattr(AppendTable, "read", None)
    batches = [
        create_raw_matches_df(spark, range(100 * n, 130 * n))
        .drop("record_id")
        .repartition(5)
        for n in (1, 2, 3)
    ]
    id_ranges = run_concurrently(
        lambda batch_df: store_records(batch_df, path), batches
    )
    monkeypatch.undo()

    store_df = read_store(spark, path)
    assert sorted(row.record_id for row in store_df.collect()) == [-5, *range(40, 222)]
    for batch_df, ids in zip(batches, id_ranges):
        stored_batch_df = store_df.filter(
            store_df.record_id.between(ids[0], ids[-1])
        ).select(batch_df.columns)
        assert_same_rows(
            stored_batch_df.drop("date_added"), batch_df.drop("date_added")
        )
        assert re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}", stored_batch_df.first().date_added
        )
    assert all(file.read_bytes() == content for file, content in original_files.items())
    assert pq.read_table(path).num_rows == spark.read.parquet(path).count() == 183


def test_failed_append_leaves_no_visible_rows_and_does_not_block_writers(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "store")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(append_table, "rename", None)
        store_records(create_raw_matches_df(spark, range(3)), path)
    assert read_store(spark, path).collect() == []
    assert store_records(create_raw_matches_df(spark, []), path) == range(0)
    assert store_records(create_raw_matches_df(spark, range(2)), path) == range(4, 6)
    assert sorted(row.record_id for row in read_store(spark, path).collect()) == [4, 5]


def test_appends_to_existing_unpartitioned_parquet_directory(spark, tmp_path):
    create_raw_matches_df(spark, [7, 3]).write.parquet(path := str(tmp_path / "store"))
    store_records(create_raw_matches_df(spark, [1]), path)
    assert sorted(row.record_id for row in read_store(spark, path).collect()) == [
        3,
        7,
        8,
    ]
    with pytest.raises(FileExistsError):
        create_store(create_raw_matches_df(spark, [1]), path)


def test_concurrent_crawls_ingest_into_same_store(spark, tmp_path):
    def ingest_season(year):
        data_dir = tmp_path / str(year)
        url = build.round_url(1, year)
        page = build.round_page_html(
            build.card_html("A", "1 x 0", "B"), build.card_html("C", "2 x 2", "D")
        )
        build.append_parquet_file(data_dir, "round_pages", [build.fetch(1, url, page)])
        build.append_parquet_file(data_dir, "detail_pages", [])
        rounds_df = spark.createDataFrame(
            [(url, "cup")], "url string, competition string"
        )
        ingest_rounds(
            rounds_df, str(data_dir), str(tmp_path / "store"), str(data_dir / "failed")
        )

    run_concurrently(ingest_season, [2023, 2024])
    stored_rows = read_store(spark, str(tmp_path / "store")).collect()
    assert (
        sorted(row.record_id for row in stored_rows) == [1, 2, 3, 4]
        and len({row.data_source for row in stored_rows}) == 2
    )


def test_overlapping_session_settings_restore_original_config(spark):
    config_key = "spark.touchline.example"
    first_override, second_override = (
        session_settings(spark, {config_key: value}) for value in ("1", "2")
    )
    with ExitStack() as stack:
        stack.enter_context(first_override)
        with second_override:
            stack.close()
            assert spark.conf.get(config_key) == "2"
    assert spark.conf.get(config_key, None) is None
