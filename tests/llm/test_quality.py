"""Tests for the repetition and compression-ratio quality filters. Low-quality samples are synthetic."""

import base64
import random
import re
from collections import Counter

import pytest
import zstandard

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_table,
    create_documents_df,
    write_tables,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    run_duckdb_query,
    read_stored_rows,
)
from touchline.llm import queries
from touchline.llm.quality import (
    CompressionBands,
    drop_low_quality,
    fit_bands,
    assess_quality,
)
from touchline.llm.queries_sql import REPETITION_COUNTS_SQL


def random_base64_text(n_bytes):
    return base64.encodebytes(random.Random(n_bytes).randbytes(n_bytes)).decode()


@pytest.mark.parametrize("odd", [False, True])
def test_repetition_counts_match_sql(spark, small_dir, tmp_path, odd):
    boundary_text = "a b c d e a b c d e " + " ".join(map(str, range(40)))
    data_dir = (
        write_tables(
            tmp_path, documents=document_table([*EDGE_CASE_TEXTS, boundary_text])
        )
        if odd
        else small_dir
    )
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert_same_rows(
        verdicts_df.drop("kept", "reason", "ratio"),
        run_duckdb_query(data_dir, REPETITION_COUNTS_SQL),
    )


def test_query_matches_python_reference(spark, small_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_stored_rows(small_dir, "documents")),
    ]
    rows = sorted(
        queries.quality_verdicts(
            spark, write_tables(tmp_path, documents=document_table(texts))
        ).collect()
    )
    for row, text in zip(rows, (text or "" for text in texts), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [
            line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)
        ]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated_words = len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        )
        repeated_lines = sum(line in lines[:index] for index, line in enumerate(lines))
        counts = (
            len(words),
            len("".join(words)),
            len(re.findall("[#*$%&|<>]", text)),
            repeated_lines,
            repeated_words,
        )
        assert row[1:7] == (
            *counts,
            len(words) < 10 or 100 * repeated_words > 20 * len(words),
        )
        assert row.ratio == (
            len(zstandard.compress(text.encode(), 3)) / len(text.encode())
            if text
            else 1
        )
        assert not (row.kept and row.base_failed)


def test_compression_ratio_limits_are_inclusive(spark):
    text = generate_text(1).encode()
    ratio = len(zstandard.compress(text, 3)) / len(text)
    docs_df = create_documents_df(spark, [text.decode()])
    expected_reasons = {
        (ratio, ratio): None,
        (ratio + 1e-9, 9): "repetitive",
        (0, ratio - 1e-9): "incompressible",
    }
    for limits, reason in expected_reasons.items():
        assert (
            assess_quality(docs_df, CompressionBands(limits=((1, *limits),)))
            .first()
            .reason
            == reason
        )


def test_fitted_bands_reject_more_low_quality_documents_with_few_false_positives(
    spark, medium_dir
):
    default_verdicts = collect_by_key(
        queries.quality_verdicts(spark, medium_dir), "doc_id"
    )
    fitted_verdicts = collect_by_key(
        queries.fitted_quality_verdicts(spark, medium_dir), "doc_id"
    )
    assert default_verdicts.keys() == fitted_verdicts.keys()
    extra_rejections = Counter()
    for label in read_stored_rows(medium_dir, "labels"):
        extra_rejections[label["quality"]] += (
            default_verdicts[label["doc_id"]]["kept"]
            - fitted_verdicts[label["doc_id"]]["kept"]
        )
    assert extra_rejections[0] > extra_rejections[1] <= 3


def test_each_check_reports_its_rejection_reason(spark):
    repetitive_text = " ".join(f"{'la' * 40}{number}" for number in range(40))
    cases = {
        None: "too_short",
        generate_text(1, 12): None,
        generate_text(2, 400): None,
        generate_text(3, 30_000): None,
        generate_text(4, 30) * 3: "repeated_words",
        repetitive_text: "repetitive",
        random_base64_text(3_000): "incompressible",
        f"{generate_text(5, 900)} {repetitive_text}": "repetitive_chunks",
        f"{generate_text(6, 900)} {random_base64_text(2_500)}": "incompressible_chunks",
    }
    verdicts = assess_quality(create_documents_df(spark, cases)).collect()
    assert {row.text: row.reason for row in verdicts} == cases
    assert all(row.kept == (row.reason is None) for row in verdicts)


def test_limits_depend_on_length_and_script():
    (tiny, short, long, wide), upper_limits = CompressionBands().band(
        [20, 200, 20_000, 20_000], [False, False, False, True]
    )
    assert tiny > short > long > wide
    assert upper_limits[0] > upper_limits[1] > upper_limits[2] < upper_limits[3]


def test_fitted_bands_reject_low_quality_text_that_default_bands_accept(spark):
    trusted_df = create_documents_df(
        spark, [None, *(generate_text(seed, 400 + 3 * seed) for seed in range(400))]
    )
    bands = fit_bands(with_conflicting_columns(trusted_df, "size", "ratio"))
    clean = [generate_text(seed, 800) for seed in range(1_000, 1_020)] + [
        generate_text(1, 12),
        generate_text(2, 30_000),
    ]
    unseen_df = create_documents_df(
        spark, [*clean, *(text.replace(" ", " | ") for text in clean[:20])]
    )
    assert drop_low_quality(unseen_df).count() == len(clean) + 20
    assert [row.text for row in drop_low_quality(unseen_df, bands).collect()] == clean
    assert fit_bands(trusted_df.limit(0)) == CompressionBands()


def test_default_bands_do_not_reject_clean_documents(spark, medium_dir):
    verdicts = collect_by_key(queries.quality_verdicts(spark, medium_dir), "doc_id")
    clean = [
        verdicts[label["doc_id"]]
        for label in read_stored_rows(medium_dir, "labels")
        if label["quality"]
    ]
    assert all(row["kept"] != row["base_failed"] for row in clean)


def test_filtering_preserves_duplicate_rows_and_all_columns(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                (None, generate_text(1)),
                (1, generate_text(2)),
                (1, generate_text(2)),
                (2, ""),
            ],
        ),
        "Kept",
    )
    assert_same_rows(drop_low_quality(docs_df), docs_df.filter("text != ''"))
    assert "Kept" not in assess_quality(docs_df).columns
    assert (
        drop_low_quality(docs_df.withColumnRenamed("text", "Text"))
        .select("Text")
        .count()
        == 3
    )
    assert drop_low_quality(docs_df.limit(0)).collect() == []
