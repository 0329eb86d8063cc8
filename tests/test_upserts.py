"""Tests for keyed table upserts and the fixture merge."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import build
from tests.support.compare import assert_same_rows, collect_rows
from touchline.plans.fixtures import FixtureTable
from touchline.session import session_settings
from touchline.sources import keyed_table
from touchline.sources.keyed_table import NUM_BUCKETS_CONF_KEY, KeyedTable


def values(spark, first_id, last_id, value):
    return spark.range(first_id, last_id + 1, numPartitions=1).withColumn(
        "value", F.lit(value)
    )


def count_scanned_rows(df):
    """Return the Parquet scan's output row count. ``df`` must be a single plain scan that was already collected."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_reads_latest_version_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], bucket_by=["0"], max_changes=2)
    expected = {}
    for version in range(5):
        table.upsert(values(spark, version, version + 2, version))
        expected |= dict.fromkeys(range(version, version + 3), version)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert len(list(tmp_path.glob("*-snapshot-*"))) == 1
    assert dict(table.read(before=2).collect()) == {0: 0, 1: 1, 2: 1, 3: 1}


def test_uncommitted_write_is_ignored_and_replaced(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(values(spark, 1, 2, "old"))
    table.upsert(values(spark, 2, 9, "half written"))
    (tmp_path / "_index" / "v1.json").unlink()
    assert dict(table.read().collect()) == {1: "old", 2: "old"}
    table.upsert(values(spark, 2, 3, "new"))
    assert dict(table.read().collect()) == {1: "old", 2: "new", 3: "new"}


def test_single_row_batch_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_changes=1)
    with session_settings(spark, {NUM_BUCKETS_CONF_KEY: "20"}):
        table.upsert(values(spark, 1, 1000, "first"))
    old_files = set(tmp_path.rglob("*.parquet"))
    for value in ("second", "third"):
        table.upsert(values(spark, 7, 7, value))
    lookup_df = table.read(around=values(spark, 7, 7, None))
    assert lookup_df.collect() == [(7, "third")]
    assert len(list(tmp_path.glob("*-snapshot-*"))) == 1
    written_buckets = {
        path.parent.name for path in set(tmp_path.rglob("*.parquet")) - old_files
    }
    assert len(written_buckets) == 1 and written_buckets == {
        file.split("/")[-2] for file in lookup_df.inputFiles()
    }
    assert dict(table.read().collect()) == dict.fromkeys(range(1, 1001), "first") | {
        7: "third"
    }


def test_thousand_key_lookup_scans_small_fraction_of_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], group_rows=100)
    table.upsert(values(spark, 0, 1_999_999, "stored"))
    lookup_df = table.read(around=spark.range(0, 2_000_000, 2_000))
    assert sorted(lookup_df.collect()) == [
        (key, "stored") for key in range(0, 2_000_000, 2_000)
    ]
    assert count_scanned_rows(lookup_df) < 0.06 * 2_000_000


@pytest.mark.parametrize("pushed_hashes", [2, 100])
def test_lookup_returns_latest_rows_with_hash_pushdown_or_bucket_scan(
    spark, tmp_path, monkeypatch, pushed_hashes
):
    monkeypatch.setattr(keyed_table, "MAX_PUSHED_HASHES", pushed_hashes)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(values(spark, 1, 500, "old"))
    table.upsert(values(spark, 3, 4, "new"))
    keys_df = spark.createDataFrame([(2,), (3,), (3,), (None,), (900,)], "id int")
    assert dict(
        table.read(around=keys_df).join(keys_df, "id", "left_semi").collect()
    ) == {2: "old", 3: "new"}
    assert table.read(around=keys_df.limit(0)).collect() == []


def test_table_created_without_hashes_falls_back_to_bucket_scan(spark, tmp_path):
    df = values(spark, 1, 3, "old")
    folder = "000000000000-changes-0"
    df.write.parquet(str(tmp_path / folder / "_bucket=0"))
    (tmp_path / "_index").mkdir()
    index = {
        "buckets": 1,
        "schema": df.schema.jsonValue(),
        "folders": {"_bucket=0": [folder]},
    }
    (tmp_path / "_index" / "v0.json").write_text(json.dumps(index))
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(values(spark, 3, 3, "new"))
    assert dict(table.read(around=values(spark, 2, 3, None)).collect()) == {
        1: "old",
        2: "old",
        3: "new",
    }


def test_bucket_splitting_bounds_rows_read_as_table_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_PUSHED_HASHES", 0)
    table = KeyedTable(spark, str(tmp_path), ["id"], bucket_bytes=12_000)
    keys_df = values(spark, 1, 10, None)
    counts = []
    for first_id, last_id in ((1, 10_000), (5_001, 40_000), (30_001, 200_000)):
        table.upsert(values(spark, first_id, last_id, last_id))
        counts.append(table.read(around=keys_df).count())
    assert (
        max(counts) < 30_000
        and table.read(around=keys_df).join(keys_df, "id").count() == 10
    )
    assert dict(table.read().groupBy("value").count().collect()) == {
        10_000: 5_000,
        40_000: 25_000,
        200_000: 170_000,
    }
    assert table.read(before=1, around=keys_df).count() == counts[0]


def test_unsplittable_bucket_is_not_rewritten_repeatedly(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["id"], bucket_by=["0"], bucket_bytes=2_000
    )
    for last_id in (5_000, 1, 2):
        table.upsert(values(spark, 1, last_id, last_id))
    assert (
        table.read().count() == 5_000 and len(list(tmp_path.glob("*-snapshot-*"))) == 1
    )


def test_writer_expires_only_its_own_superseded_files(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["id"], bucket_by=["0"]).upsert(
        values(spark, 0, 0, 0)
    )
    previous_run_paths = set(tmp_path.rglob("*"))
    table = KeyedTable(
        spark, str(tmp_path), ["id"], bucket_by=["0"], max_changes=1, kept_versions=2
    )
    for version in range(1, 7):
        table.upsert(values(spark, version, version, version))
    assert [table.read(before=version).count() for version in (6, 7)] == [6, 7]
    assert sorted(file.name for file in tmp_path.glob("_index/v*")) == [
        "v0.json",
        "v5.json",
        "v6.json",
    ]
    assert {int(folder.name[:12]) for folder in tmp_path.glob("0*")} == {0, 4, 5, 6}
    assert previous_run_paths <= set(tmp_path.rglob("*"))


def test_merge_resolves_conflicts_quarantines_invalid_rows_and_is_idempotent(
    spark, tmp_path
):
    def make_match(match_id, home_team, scraped_at):
        return build.match(
            match_id, build.day(1), home_team, "B", 1, 0, scraped_at=scraped_at
        )

    matches = [
        make_match(1, "Tie", "5"),
        make_match(2, "Newer", "5"),
        make_match(3, "Newer", "5"),
        make_match(4, "Unknown", None),
    ]
    records = [
        build.raw(1, "Tie", "adiado", scraped_at="5"),
        build.raw(2, "Newer", scraped_at="4"),
        build.raw(3, "Unknown", scraped_at=""),
        build.raw(4, "New", scraped_at="2"),
        build.raw(5, "New", "0 x 0", scraped_at="1"),
        build.raw(6, None),
    ]
    table = FixtureTable(spark, str(tmp_path))
    results = []
    for _ in range(2):
        table.load(
            build.table(spark, "match_history", [*matches, make_match(6, None, "5")])
        )
        table.merge(build.table(spark, "raw_matches", records))
        results.append(collect_rows(table.fixtures.read()))
    assert_same_rows(*results)
    assert sorted(
        (r["home_team"], r["source_id"], r["action"], r["winning_team"])
        for r in results[0]
    ) == [
        ("New", 4, "inserted", "home"),
        ("Newer", 3, "kept", "home"),
        ("Tie", 1, "updated", None),
        ("Unknown", 3, "updated", "home"),
    ]
    assert sorted(table.quarantine.read().select("origin", "source_id").collect()) == [
        ("crawl", 6),
        ("load", 6),
    ]
