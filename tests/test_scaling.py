"""Test the scaling utilities for exact results, bounded group sizes and expected query plans."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from touchline.queries import histories, standings
from touchline.scaling.dominance import compute_dominance_sums
from touchline.scaling.groups import kept_by
from touchline.scaling.joins import broadcast_if_small, lookup_join
from touchline.scaling.look_back import LookBackSpec
from touchline.scaling.scratch import materialize, scratch_path, scratch_scope
from touchline.scaling.segments import (
    TASK_ROWS_CONFIG_KEY,
    Segments,
    SkewEstimate,
    measure_skew,
)
from touchline.session import session_settings
from touchline.sources.files import exists


def create_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def capture_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("task_rows", [1, 2, 7, 1000])
def test_look_back_matches_reference_for_any_segment_size(spark, task_rows):
    rng = random.Random(task_rows)
    rows = [
        {
            "key": rng.choice(["hot", "hot", None, "ab"[n % 2]]),
            "at": rng.choice([5, rng.randrange(12)]),
            "id": n,
        }
        for n in range(120)
    ]
    expected = []
    for row in rows:
        timeline = sorted(
            (other["at"], other["id"]) for other in rows if other["key"] == row["key"]
        )
        previous_ids = [
            row_id for at, row_id in timeline if (at, row_id) < (row["at"], row["id"])
        ]
        earlier_ids = [row_id for at, row_id in timeline if at < row["at"]]
        aggregates = {
            "previous": previous_ids[-3:],
            "earlier": earlier_ids[-3:] or None,
            "total": sum(previous_ids),
        }
        expected.append(
            row | aggregates | {"lowest": min(row_id for _, row_id in timeline)}
        )
    look_back = LookBackSpec(
        ["key"],
        ["at", "id"],
        depth=3,
        previous={"previous": F.collect_list("id")},
        earlier={"earlier": F.collect_list("id")},
        totals={"total": F.col("id")},
        least={"lowest": F.col("id")},
    )
    with session_settings(spark, {TASK_ROWS_CONFIG_KEY: str(task_rows)}):
        assert_same_rows(look_back.over(create_df(spark, rows)), expected)


@pytest.mark.parametrize("task_rows", [3, 40, 1000])
def test_dominance_sums_match_brute_force(spark, task_rows):
    rng = random.Random(task_rows)
    points = [
        {
            "id": n,
            "g": rng.choice(["a", "a", "b", None]),
            "t": rng.randrange(15),
            "v": rng.randrange(-5, 5),
        }
        | {"weight": rng.randrange(-2, 3)}
        for n in range(300)
    ]

    def sum_dominated_weights(p):
        return sum(
            q["weight"]
            for q in points
            if q["g"] == p["g"] and q["t"] < p["t"] and q["v"] < p["v"]
        )

    with session_settings(spark, {TASK_ROWS_CONFIG_KEY: str(task_rows)}):
        sums_df = compute_dominance_sums(
            create_df(spark, points), ["g"], ["t"], ["v"], ["id"]
        )
        assert_same_rows(
            sums_df,
            [{"id": p["id"], "dominated": sum_dominated_weights(p)} for p in points],
        )


def test_hot_key_with_tied_timestamps_is_segmented_evenly(spark):
    df = spark.range(18_000_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key", "0 AS at", "id"
    )
    skew = measure_skew(df, ["key"])
    segments = Segments(df, ["key"], ["at", "id"], skew)
    segmented_df = segments.with_segment(df, "segment")
    assert (
        segmented_df.groupBy("key", "segment").count().agg(F.max("count")).first()[0]
        < 2 * skew.segment_rows
    )
    assert [part.count() for part in segments.separate(df)] == [12_000_000, 6_000_000]
    assert measure_skew(df.filter("key >= 0"), ["key"]) is None


def test_skew_estimate_is_cached_until_table_changes(spark, tmp_path, tiny_tasks):
    def estimate_skew(key_expr, *extra_exprs):
        return measure_skew(
            spark.read.parquet(str(tmp_path)).selectExpr(
                f"{key_expr} AS key", *extra_exprs
            ),
            ["key"],
        )

    spark.range(100).write.mode("append").parquet(str(tmp_path))
    initial_estimate = estimate_skew("id % 2")
    assert initial_estimate.largest_key_rows == 50
    assert estimate_skew("id % 2", "id + 1 AS other") is initial_estimate
    assert estimate_skew("id % 10") is None
    spark.range(100).write.mode("append").parquet(str(tmp_path))
    assert estimate_skew("id % 2").largest_key_rows == 100


def test_assigns_segments_with_deep_boundary_tree(spark):
    df = spark.range(40_000).selectExpr("'hot' AS key", "id")
    per_row_segments = Segments(
        df, ["key"], ["id"], SkewEstimate(segment_rows=1, largest_key_rows=500_000)
    )
    assert per_row_segments.with_segment(df, "segment").select(
        F.collect_set(F.expr("segment - id"))
    ).first()[0] == [1]


def test_lookup_join_supports_aqe_skew_handling(spark, capsys):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, settings):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert len(collect_rows(joined_df)) == 60_000
        assert "skew=true" in capture_query_plan(joined_df, capsys)


def test_prepartitioned_data_is_not_reshuffled(spark):
    def get_shuffle_nodes(df):
        df.collect()
        final_plan = (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("Initial Plan")[0]
        )
        return [
            line for line in final_plan.splitlines() if "ENSURE_REQUIREMENTS" in line
        ]

    state_df = spark.range(10).selectExpr("id AS other_key")
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast), kept_by(
        spark.range(99).selectExpr("id % 10 AS key"), ["key"]
    ) as keyed_df:
        joined_df = state_df.join(keyed_df, F.expr("key = other_key"))
        cogrouped_df = (
            state_df.groupBy("other_key")
            .cogroup(keyed_df.groupBy("key"))
            .applyInArrow(lambda _, right: right, "key long")
        )
        for result_df in (joined_df, cogrouped_df):
            assert [
                "hashpartitioning(other_key" in line
                for line in get_shuffle_nodes(result_df)
            ] == [True]


def test_broadcasts_only_when_measured_size_is_within_threshold(spark):
    df = spark.range(100).selectExpr("repeat('x', 1000) AS long_text")
    assert broadcast_if_small(df, max_bytes=100_000) is df
    assert broadcast_if_small(df, max_bytes=200_000) is not df


def test_recent_form_prunes_columns_and_shuffles_twice(spark, small_dir, capsys):
    plan = capture_query_plan(standings.recent_form(spark, small_dir), capsys)
    assert plan.count(") Exchange") == 2
    assert not any(
        term in plan
        for term in ("lineup", "stadium", "Join", "Python", "Arrow", "SinglePartition")
    )


def test_lineup_null_check_reads_single_nested_field(spark, small_dir, capsys):
    plan = capture_query_plan(histories.head_to_head(spark, small_dir), capsys)
    assert "home_lineup:array<struct<yellow_card:boolean>>" in plan
    assert plan.count(") Exchange") == 1


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    root = scratch_path(spark, "probe").rpartition("/")[0].removeprefix("file:")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = materialize(outer_df).inputFiles()
    assert not any(exists(spark, file) for file in scoped_files)
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "a"
    ).startswith("hdfs:///shared/a-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(make_cluster_session({}), "a")
