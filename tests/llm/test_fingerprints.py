"""Tests that fingerprint collision rates match the generalized (weighted) Jaccard similarity."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from touchline.llm.fingerprints import (
    fingerprint_texts,
    estimate_jaccard,
    sample_weighted_terms,
)

NUM_SAMPLES = 8_192


def jaccard(first, second):
    return (Counter(first) & Counter(second)).total() / (
        Counter(first) | Counter(second)
    ).total()


def assert_collision_rates(fingerprints_df, expected):
    pairs = fingerprints_df.groupBy(F.expr("doc_id DIV 2").alias("pair"))
    rates = dict(
        pairs.agg(
            estimate_jaccard(F.min("fingerprint"), F.max("fingerprint"))
        ).collect()
    )
    for pair, similarity in enumerate(expected):
        assert rates[pair] == pytest.approx(
            similarity,
            abs=4 * np.sqrt(similarity * (1 - similarity) / NUM_SAMPLES) + 5e-4,
        )


def test_words_are_weighted_by_term_frequency(spark):
    pairs = [
        ("a", "a a"),
        ("a " * 9 + "b", "a " + "b " * 9),
        ("a " * 300, "A " * 200),
        ("a b c", "d e f"),
        ("a b b", "B\n\nb   a"),
        (generate_text(1, 60), generate_text(1, 40) + " " + generate_text(2, 20)),
    ]
    fingerprints_df = fingerprint_texts(
        create_documents_df(spark, [text for pair in pairs for text in pair]),
        samples=NUM_SAMPLES,
    )
    assert_collision_rates(
        fingerprints_df,
        [jaccard(*(text.lower().split() for text in pair)) for pair in pairs],
    )


def test_supports_fractional_weights(spark):
    term_weights = [
        {"a": 0.2, "b": 1.0, "c": 3.5},
        {"a": 0.6, "b": 1.7, "d": 0.1, "e": 0.0},
        {"a": 0.01},
        {"a": 0.03},
    ]
    rows = [
        {"doc_id": n, "term": term, "weight": weights[term]}
        for n, weights in enumerate(term_weights)
        for term in weights
    ]
    fingerprints_df = sample_weighted_terms(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ["doc_id"], NUM_SAMPLES
    )
    assert_collision_rates(fingerprints_df, [jaccard(*term_weights[:2]), 1 / 3])


def test_handles_edge_case_rows(spark):
    docs = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, (3, "one"), (None, "ONE"), (20, EDGE_CASE_TEXTS[-1])]
    )
    rows = fingerprint_texts(
        with_conflicting_columns(docs, "term", "weight", "lane", "fingerprint")
    ).collect()
    fingerprints = dict(rows)
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and {
        len(fingerprint) for fingerprint in fingerprints.values()
    } == {256}
    assert (
        fingerprints[0]
        == fingerprints[1]
        == fingerprints[2]
        != fingerprints[3]
        == fingerprints[None]
        != fingerprints[9]
        == fingerprints[20]
    )
    assert fingerprint_texts(docs.limit(0)).collect() == []


def test_plan_uses_partial_aggregation_and_no_python_udfs(spark, small_dir, capsys):
    fingerprint_texts(spark.read.parquet(f"{small_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert "partial_min" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )
