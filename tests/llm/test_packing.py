"""Tests that sequence packing preserves all tokens, respects capacity and leaves little unused space."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from math import ceil

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows, read_stored_rows
from touchline.llm import packing, queries
from touchline.llm.chunks import read_tokenizer_json
from touchline.llm.packing_plan import (
    ComplementIndex,
    best_fit_decreasing,
    plan_sequences,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_json(queries.PACKING_TOKENIZER))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def size(plan):
    return sum(pattern.copies for pattern in plan)


def assert_packed_without_gaps(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


def test_complement_index_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        lengths = rng.choices(range(1, 21), k=rng.randint(2, 8))
        index = ComplementIndex(Counter(lengths), 30)
        consumed_length = index.consume(Counter(lengths[:1])).lengths[0]
        remaining = [length for length in lengths if length != consumed_length]
        rebuilt = ComplementIndex(Counter(remaining), 30)
        assert np.array_equal(index.pairs, rebuilt.pairs) and np.array_equal(
            index.triples, rebuilt.triples
        )
        reserved, remaining, gap = (
            Counter(remaining[:1]),
            remaining[1:],
            rng.randint(1, 30),
        )
        solutions = [
            combo
            for n in (1, 2, 3)
            for combo in combinations(sorted(remaining, reverse=True), n)
            if sum(combo) == gap
        ]
        actual = index.complement(gap, reserved)
        assert (
            actual in solutions and len(actual) == len(solutions[0])
            if solutions
            else actual is None
        )


def test_plan_assigns_every_chunk_exactly_once():
    rng = random.Random(1)
    for _ in range(200):
        counts = {
            rng.randint(1, 50): rng.choice([1, 2, 7, 10**12])
            for _ in range(rng.randint(0, 12))
        }
        assigned_counts = Counter()
        for lengths, copies in plan_sequences(counts, 50):
            assert 0 < sum(lengths) <= 50
            assigned_counts.update(
                {length: copies * count for length, count in Counter(lengths).items()}
            )
        assert assigned_counts == counts


def test_best_fit_decreasing_matches_naive_implementation():
    rng = random.Random(2)
    for _ in range(100):
        lengths, gaps = sorted(rng.choices(range(1, 30), k=40), reverse=True), []
        for length in lengths:
            gaps.append(50)
            best_gap = min(gap for gap in gaps if gap >= length)
            gaps[gaps.index(best_gap)] -= length
        actual_gaps = [
            50 - sum(pattern.lengths)
            for pattern in best_fit_decreasing(Counter(lengths), 50)
            for _ in range(pattern.copies)
        ]
        assert sorted(actual_gaps) == sorted(gap for gap in gaps if gap < 50)


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        size(plan_sequences(counts, 100)),
        size(best_fit_decreasing(counts, 100)),
    ) == (900, 1100)


def test_plan_never_uses_more_sequences_than_best_fit():
    rng = np.random.default_rng(0)
    large_samples = [
        rng.integers(1, 2049, 3_000),
        rng.normal(700, 150, 100_000),
        rng.normal(900, 400, 2_000),
    ]
    small_samples = [
        rng.normal(rng.uniform(10, 70), rng.uniform(1, 30), rng.integers(1, 400))
        for _ in range(150)
    ]
    savings = []
    for capacity, samples in ((2048, large_samples), (100, small_samples)):
        for lengths in samples:
            counts = Counter(lengths.astype(int).clip(1, capacity).tolist())
            savings.append(
                size(best_fit_decreasing(counts, capacity))
                - size(plan_sequences(counts, capacity))
            )
    assert (
        min(savings) == 0
        and any(savings[: len(large_samples)])
        and any(savings[len(large_samples) :])
    )


def test_query_chunks_and_packs_all_documents(spark, small_dir, ids_of):
    expected = []
    for row in read_stored_rows(small_dir, "documents"):
        ids = ids_of(row["text"])
        starts = sorted({0, *range(len(ids) % 2048, len(ids), 2048)})
        for chunk_index, (start, chunk) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append(
                (
                    row["doc_id"],
                    chunk_index,
                    start,
                    len(chunk),
                    zlib.crc32(chunk.tobytes()),
                )
            )
    rows = queries.packed_pieces(spark, small_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        assert_packed_without_gaps(rows, 2048)
        <= ceil(sum(row.length for row in rows) / 2048) + 1
    )


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark, ids_of):
    texts = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one"), (3, "another")]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "piece", "length"
    )
    packed_df = packing.pack_documents(docs, queries.PACKING_TOKENIZER, capacity=64)
    rows = collect_rows(packed_df)
    assert_packed_without_gaps(rows, 64)
    assert sum(row["length"] for row in rows) == sum(
        len(ids_of(text)) for _, text in texts
    )
    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    for doc_id in (0, 6, 9):
        doc_rows = sorted(
            (row for row in rows if row["doc_id"] == doc_id),
            key=lambda row: row["piece"],
        )
        chunk_bytes = [
            sequences[row["sequence_id"]][4 * row["offset"] :][: 4 * row["length"]]
            for row in doc_rows
        ]
        assert b"".join(chunk_bytes) == ids_of(EDGE_CASE_TEXTS[doc_id]).tobytes()


def test_assignment_with_skewed_lengths_is_independent_of_partitioning(spark):
    chunks_df = spark.range(3_000).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 3 = 0, 30, id % 100 + 1) AS length"
    )
    chunks_df = with_conflicting_columns(chunks_df, "offset", "number", "salt", "row")
    packed_rows = collect_rows(packing.assign_chunks_to_sequences(chunks_df, 100))
    assert len(packed_rows) == 3_000 and {row["number"] for row in packed_rows} == {
        "mine"
    }
    assert_packed_without_gaps(packed_rows, 100)
    assert_same_rows(
        packing.assign_chunks_to_sequences(chunks_df.repartition(3), 100), packed_rows
    )


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert (
        packing.pack_documents(
            create_documents_df(spark, []), queries.PACKING_TOKENIZER
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.assign_chunks_to_sequences(
            spark.range(3).selectExpr("id AS doc_id", "0 AS piece", "id * 8 AS length"),
            10,
        )
