"""Tests for SimHash near-duplicate detection against a brute-force pairwise comparison."""

import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import read_stored_rows
from touchline.llm import bk_tree, queries, simhash
from touchline.llm.components import find_component_roots


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_cluster_roots(ids, fingerprints, radius=4):
    fingerprints = np.array(fingerprints).astype(np.uint64)
    roots = np.array(ids)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    while not np.array_equal(
        next_roots := np.where(adjacency, roots, roots.max()).min(axis=1), roots
    ):
        roots = next_roots
    return roots.tolist()


def generate_clustered_fingerprints(count):
    rng = np.random.default_rng(count)
    centers = rng.integers(-(2**63), 2**63, count // 10)
    bit_flips = (
        np.packbits(rng.random((count, 64)) < 0.05, axis=1).view(np.int64).ravel()
    )
    return np.unique(
        np.where(np.arange(count) % 3, rng.choice(centers, count), centers[0])
        ^ bit_flips
    )


def test_edge_case_fingerprints_match_reference():
    assert [
        simhash.simhash(text.encode()) % 2**64 for text in EDGE_CASE_TEXTS[1:]
    ] == list(map(plain_simhash, EDGE_CASE_TEXTS[1:]))


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_tree_search_returns_exactly_the_values_within_radius(monkeypatch, radius):
    monkeypatch.setattr(bk_tree, "VISITS_AT_ONCE", 500)
    values = np.append(generate_clustered_fingerprints(600), [0, 0, -1, -1, -1])
    tree_ids = np.arange(len(values)) % 2
    nodes = bk_tree.build_forest(values, tree_ids)
    batches = bk_tree.search(nodes, values, tree_ids, radius)
    matches = {
        pair
        for probes, node_indices in batches
        for pair in zip(probes, nodes["value"][node_indices].astype(np.int64))
    }
    within_radius = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= radius
    ) & (tree_ids[:, None] == tree_ids)
    assert matches == {
        (probe, values[neighbor]) for probe, neighbor in np.argwhere(within_radius)
    }


@pytest.mark.parametrize(
    ("wanted_shards", "n_masks"), [(1, 5), (10**5, 15), (10**7, 35), (10**12, 70)]
)
def test_at_least_one_shard_mask_excludes_any_four_bit_difference(
    wanted_shards, n_masks
):
    masks = simhash.build_shard_masks(4, wanted_shards)
    rng = np.random.default_rng(0)
    assert len(masks) == n_masks
    for _ in range(500):
        difference = sum(2 ** int(bit) for bit in rng.choice(64, 4, replace=False))
        assert any(mask & difference == 0 for mask in masks)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_skewed_shards_preserve_connected_components(spark, max_broadcast_bytes):
    values = generate_clustered_fingerprints(900)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))
    roots = dict(
        find_component_roots(
            simhash.find_hamming_edges(fingerprints_df, 4, 16, max_broadcast_bytes)
        ).collect()
    )
    assert [
        roots.get(value, value) for value in values.tolist()
    ] == reference_cluster_roots(values, values)


def test_long_chain_forms_a_single_component(spark):
    path = np.random.default_rng(0).permutation(40)
    edges = pa.table(
        {
            "node": np.maximum(path[1:], path[:-1]),
            "smaller": np.minimum(path[1:], path[:-1]),
        }
    )
    assert sorted(find_component_roots(spark.createDataFrame(edges)).collect()) == [
        (node, 0) for node in range(1, 40)
    ]


def test_query_matches_brute_force_comparison(spark, small_dir):
    docs = read_stored_rows(small_dir, "documents")
    ids = [row["doc_id"] for row in docs]
    fingerprints = [plain_simhash(row["text"]) for row in docs]
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        reference_cluster_roots(ids, np.array(fingerprints, np.uint64)),
    )
    assert sorted(queries.near_duplicates(spark, small_dir).collect()) == sorted(
        expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 5_000)
    expected = [
        (1, long_text),
        (2, None),
        (3, generate_text(2)),
        (3, generate_text(3)),
        (None, generate_text(4)),
    ]
    duplicates = [
        (7, long_text + " and one more"),
        (None, long_text),
        (8, " \n"),
        (3, generate_text(2)),
        (9, generate_text(2).replace("b", "B")),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, duplicates + expected),
        "fingerprint",
        "root",
        "text_hash",
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        (tuple(row[:2]) for row in deduplicated_df.collect()), key=str
    ) == sorted(expected, key=str)
    groups = (
        simhash.find_near_duplicate_groups(docs_df)
        .select("doc_id", "component_id")
        .collect()
    )
    assert len(groups) == 10
    assert set(groups) == {
        (1, 1),
        (7, 1),
        (None, 1),
        (2, 2),
        (8, 2),
        (3, 3),
        (9, 3),
        (None, None),
    }


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).collect() == []
    assert (
        simhash.find_near_duplicate_groups(create_documents_df(spark, [])).collect()
        == []
    )
