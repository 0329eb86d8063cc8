"""Tests for source mixing against a reference that allocates the budget and sorts each source by hash."""

import random
import re
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, write_tables, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows, run_duckdb_query
from touchline.llm import mixing, queries, queries_sql

SOURCE_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "source": pa.string(), "text": pa.string()}
)
EDGE_CASE_SOURCES = ["b", None, "é", "B", "", "😀", "～"]


def source_document_table(rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SOURCE_DOCUMENT_SCHEMA.names, row)) for row in rows],
        SOURCE_DOCUMENT_SCHEMA,
    )


def create_weights_df(spark, weights):
    return spark.createDataFrame(list(weights), "source string, weight int")


def count_words(text) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def totals(rows, column) -> Counter:
    sums = Counter()
    for row in rows:
        sums[row["source"]] += row[column]
    return sums


def reference_budget_allocation(sizes, weights, budget, max_repeats=2) -> dict:
    """Allocate the budget by weight, repeatedly redistributing any excess over a source's cap to sources below theirs."""
    targets, excess = dict.fromkeys(sizes, Fraction(0)), Fraction(budget) * sum(
        sizes.values()
    )
    while excess and (
        below_cap := [
            source
            for source in weights
            if targets[source] < max_repeats * sizes[source]
        ]
    ):
        for source in below_cap:
            targets[source] += (
                excess * weights[source] / sum(map(weights.get, below_cap))
            )
        excess = sum(
            max(0, targets[source] - max_repeats * sizes[source]) for source in sizes
        )
        targets = {
            source: min(target, max_repeats * sizes[source])
            for source, target in targets.items()
        }
    return targets


@pytest.mark.parametrize("table", ["given", "odd"])
def test_query_targets_match_sql_and_are_met(spark, medium_dir, tmp_path, table):
    edge_case_rows = [
        (n, EDGE_CASE_SOURCES[n % 7], text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 3)
    ] + [(99, "wordless", None)]
    data_dir = (
        medium_dir
        if table == "given"
        else write_tables(tmp_path, documents=source_document_table(edge_case_rows))
    )
    mix_df = queries.source_mix(spark, data_dir)
    assert_same_rows(
        mix_df.drop("taken", "source"),
        run_duckdb_query(data_dir, queries_sql.SOURCE_TARGETS_SQL),
    )
    rows = collect_rows(mix_df)
    sampled_words = totals(rows, "taken")
    assert all(
        abs(sampled_words[row["source"]] - row["target"]) <= 0.5
        and row["taken"] <= 2 * row["size"]
        for row in rows
    )
    assert sampled_words.total() == pytest.approx(
        1.5 * totals(rows, "size").total(), abs=len(sampled_words) / 2
    )


def test_threshold_sampling_matches_sorting_and_mixes_are_nested(spark, monkeypatch):
    # Use few buckets so that even a small source needs several refinement passes.
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    rng = random.Random(0)
    weights = {"hot": 2, "small": 5, None: 1}
    budgets = [0.0, 0.1, 0.7, 1.5, 9.0]
    sources = rng.choices([*weights, "unwanted"], [12, 1, 5, 2], k=1_500)
    docs = source_document_table(
        (n, source, "word " * rng.choice([0, 1, 9, 40, 700]))
        for n, source in enumerate(sources)
    )
    sizes_df = mixing.compute_document_sizes(spark.createDataFrame(docs))
    plan = mixing.plan_mix(
        sizes_df,
        create_weights_df(spark, [*weights.items(), ("unwanted", 0), ("absent", 9)]),
        budgets,
    )
    actual = {
        (row["budget"], row["doc_id"]): row
        for row in collect_rows(
            mixing.compute_sampled_words(sizes_df.repartition(5), plan)
        )
    }

    sorted_rows = sorted(collect_rows(sizes_df), key=lambda row: row["ticket"])
    source_sizes = totals(sorted_rows, "size")
    previous_mix = Counter()
    for budget in budgets:
        targets = reference_budget_allocation(source_sizes, weights, budget)
        remaining = {source: round(target) for source, target in targets.items()}
        mix = Counter()
        for row in sorted_rows * 2:
            n_words = min(row["size"], remaining[row["source"]])
            mix[row["doc_id"]] += n_words
            remaining[row["source"]] -= n_words
        for row in sorted_rows:
            actual_row = actual.pop((budget, row["doc_id"]))
            assert (actual_row["taken"], actual_row["target"]) == (
                mix[row["doc_id"]],
                pytest.approx(targets[row["source"]]),
            )
        assert previous_mix <= mix
        previous_mix = mix
    assert not actual


def test_sampled_documents_match_target_word_counts(spark):
    rows = [(n, "odd", text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None, "no id here"),
        (None, None, "nor me"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(source_document_table(rows)),
        "size",
        "ticket",
        "taken",
        "row",
        "left",
    )
    plan = mixing.plan_mix(
        mixing.compute_document_sizes(docs, seed=3),
        create_weights_df(spark, [("odd", 1), (None, 1)]),
        [1.3],
    )
    sampled_df = mixing.sample_documents(docs, plan, 1.3, seed=3)
    assert (
        sampled_df.dtypes == docs.dtypes
        and "Sort" not in sampled_df._jdf.queryExecution().executedPlan().toString()
    )
    sampled_rows = [
        row | {"words": count_words(row["text"])} for row in collect_rows(sampled_df)
    ]
    assert totals(sampled_rows, "words") == {
        row.source: round(row.target) for row in plan.collect()
    }
    (truncated,) = [
        row for row in sampled_rows if row["text"] not in [text for _, _, text in rows]
    ]
    assert EDGE_CASE_TEXTS[truncated["doc_id"]].startswith(truncated["text"]) and {
        row["size"] for row in sampled_rows
    } == {"mine"}


def test_duplicate_rows_at_threshold_split_remaining_budget(spark):
    sizes_df = mixing.compute_document_sizes(
        spark.createDataFrame(
            source_document_table([(1, "only", "ten words " * 5)] * 300)
        )
    )
    plan = mixing.plan_mix(sizes_df, mixing.assign_cyclic_weights(sizes_df, [1]), [1.3])
    assert [
        row.taken for row in mixing.compute_sampled_words(sizes_df, plan).collect()
    ] == [13] * 300


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "a", " ")]])
def test_handles_empty_table_and_blank_documents(spark, tmp_path, rows):
    mix_df = queries.source_mix(
        spark, write_tables(tmp_path, documents=source_document_table(rows))
    )
    assert sorted(mix_df.drop("source").collect()) == [
        (doc_id, 0, 0, 0.0, 0) for doc_id, _, _ in rows
    ]
