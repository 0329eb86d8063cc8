"""Near-duplicate detection with SimHash: texts match if their 64-bit fingerprints are within a Hamming radius.

Fingerprints are deduplicated before the search. The bits are split into ``radius + k`` blocks, so two matching
fingerprints are equal in at least k blocks. Each combination of k blocks serves as a shard key, which guarantees that
every matching pair shares a shard. Each shard is indexed with a BK-tree and searched in the same task. Oversized
shards are split into several trees of bounded size, which are broadcast to the tasks holding the shard's other
partitions. Tasks emit only the spanning edges of the components they find, never all pairs.
"""

import functools
import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from touchline.llm import bk_tree
from touchline.llm.batches import (
    append_computed_columns,
    to_utf8_bytes,
    filter_by_computed_columns,
    text_or_empty,
)
from touchline.llm.components import find_component_roots, union_sets
from touchline.scaling.groups import dense_ranks, map_group_batches
from touchline.scaling.joins import MAX_BROADCAST_BYTES, broadcast_if_small, lookup_join
from touchline.scaling.scratch import materialize

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
HASH_SEED = 42

# Approximate maximum number of fingerprints per BK-tree. Larger shards are split.
TREE_SIZE = 2_048
# More matching blocks give smaller but more numerous shards. Past this limit, replication costs more than it saves.
MAX_MATCHING_BLOCKS = 4

_SHINGLE_BATCH_SIZE = 2**16
_EDGE_SCHEMA = "node bigint, smaller bigint"


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit fingerprint of a UTF-8 text: the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than one shingle is treated as a
    single shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, the :func:`simhash` of the full ``text``. It is zero if the text is null or has no words."""

    def compute_fingerprints(texts: pa.Array) -> list:
        return [[simhash(text, shingle_words) for text in to_utf8_bytes(texts)]]

    return append_computed_columns(
        docs, text_or_empty(), lambda: compute_fingerprints, "fingerprint bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Texts that are null or have no words get fingerprint zero and are matched like any other. Duplicate rows are
    preserved. Null ids are excluded from the minimum, so ``component_id`` is null only if every ``doc_id`` in the
    component is null. Other columns are ignored, and empty input produces empty output.
    """
    members = _with_component_roots(
        docs.select("doc_id", "text"), shingle_words, radius
    )
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(members, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each near-duplicate group, with its columns unchanged.

    Null ids sort last. Ties on id are broken by text hash, and exact duplicates are reduced to one row.
    """
    key_columns = {
        "id_or_last": F.coalesce("doc_id", F.lit(2**63 - 1)),
        "text_hash": F.xxhash64(text_or_empty()),
    }

    def deduplicate(df: DataFrame) -> DataFrame:
        df = df.withColumns(key_columns)
        members = _with_component_roots(
            df.select(*key_columns, "text"), shingle_words, radius
        )
        key_counts = members.groupBy("root", *key_columns).count()
        representatives = materialize(
            key_counts.groupBy("root").agg(
                F.min(F.struct(*key_columns, "count")).alias("first")
            )
        )
        unique_keys, duplicate_keys = (
            representatives.select("first.*").filter(f"count {condition}").drop("count")
            for condition in ("= 1", "> 1")
        )
        unique_rows = df.join(
            broadcast_if_small(unique_keys), [*key_columns], "left_semi"
        )
        if duplicate_keys.isEmpty():
            return unique_rows
        return unique_rows.union(
            df.join(
                broadcast_if_small(duplicate_keys), [*key_columns], "left_semi"
            ).dropDuplicates([*key_columns])
        )

    return filter_by_computed_columns(
        docs, deduplicate, F.lit(True), reads=["doc_id", "text"]
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    tree_size: int = TREE_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``(node, smaller)`` edges that give the same components as all ``fingerprint`` pairs within ``radius``.

    Falls back to a shuffle join if the trees of oversized shards exceed ``max_broadcast_bytes``.
    """
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    masks = build_shard_masks(
        radius, math.ceil(8 * distinct_fingerprints.count() / tree_size)
    )
    shard_keys = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    entries = distinct_fingerprints.select(
        "fingerprint", F.explode(shard_keys).alias("shard")
    )

    oversized_shards = materialize(
        entries.groupBy("shard").count().filter(F.col("count") > tree_size)
    )
    oversized_entry_count = oversized_shards.select(F.sum("count")).first()[0]
    if not oversized_entry_count:
        return _find_edges_within_shards(entries, radius)
    entries = lookup_join(entries, oversized_shards, ["shard"])
    small_shard_edges = _find_edges_within_shards(
        entries.filter(F.col("count").isNull()).drop("count"), radius
    )

    salt = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / tree_size)).alias(
        "part"
    )
    salted_entries = entries.filter(F.col("count").isNotNull()).select(
        "shard", salt, "fingerprint"
    )
    trees = salted_entries.groupBy("shard", "part").applyInArrow(
        _build_tree_row, "shard bigint, part bigint, tree binary"
    )
    can_broadcast = (
        oversized_entry_count * bk_tree.NODE_DTYPE.itemsize <= max_broadcast_bytes
    )
    return small_shard_edges.union(
        _find_edges_across_trees(trees, radius, broadcast=can_broadcast)
    )


def build_shard_masks(radius: int, target_shards: int) -> list[int]:
    """Return signed bit masks such that any two values within ``radius`` are equal under at least one mask.

    Uses the fewest masks that each distinguish ``target_shards`` values, subject to ``MAX_MATCHING_BLOCKS``.
    """
    if not 0 <= radius < 32:
        raise ValueError(
            "The radius must be from 0 to 31, as unrelated texts differ in about 32 bits"
        )
    sufficient_block_counts = (
        k
        for k in range(1, MAX_MATCHING_BLOCKS)
        if 2 ** (64 * k / (radius + k)) >= target_shards
    )
    matching_blocks = next(sufficient_block_counts, MAX_MATCHING_BLOCKS)
    bits = [2**bit for bit in range(63)] + [-(2**63)]
    block_masks = [
        sum(bits[offset :: radius + matching_blocks])
        for offset in range(radius + matching_blocks)
    ]
    return [
        sum(combination) for combination in combinations(block_masks, matching_blocks)
    ]


def _with_component_roots(
    texts: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Replace ``text`` with its ``fingerprint`` and ``root``, the smallest fingerprint in its connected component."""
    fingerprints = materialize(add_fingerprints(texts, shingle_words).drop("text"))
    roots = find_component_roots(
        find_hamming_edges(fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    return lookup_join(fingerprints, roots, ["fingerprint"]).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _find_edges_within_shards(entries: DataFrame, radius: int) -> DataFrame:
    def search_shards(batch: pa.Table) -> pa.Table:
        fingerprints = batch["fingerprint"].to_numpy()
        tree_ids = dense_ranks(batch["shard"].to_numpy())
        return _find_spanning_edges(
            bk_tree.build_forest(fingerprints, tree_ids), fingerprints, tree_ids, radius
        )

    return map_group_batches(entries, ["shard"], search_shards, _EDGE_SCHEMA)


def _build_tree_row(part: pa.Table) -> pa.Table:
    nodes = bk_tree.build_forest(
        part["fingerprint"].to_numpy(), np.zeros(len(part), dtype=np.int64)
    )
    return (
        part.select(["shard", "part"])
        .slice(0, 1)
        .append_column("tree", pa.array([nodes.tobytes()]))
    )


def _find_edges_across_trees(
    trees: DataFrame, radius: int, broadcast: bool
) -> DataFrame:
    """Query each tree's fingerprints against that tree and all earlier trees in the same shard."""
    deserialize_nodes = functools.partial(np.frombuffer, dtype=bk_tree.NODE_DTYPE)

    def search_tree_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, probe_tree in zip(batch["tree"], batch["prober"]):
                probes = deserialize_nodes(probe_tree.as_py())["value"].astype(np.int64)
                yield from _find_spanning_edges(
                    deserialize_nodes(tree.as_py()),
                    probes,
                    np.zeros_like(probes),
                    radius,
                ).to_batches()

    # Trees are small but expensive to search, so set the partition count to stop AQE coalescing them into a few tasks.
    num_partitions = trees.sparkSession.sparkContext.defaultParallelism
    probe_trees = trees.repartition(num_partitions, "part", "shard").selectExpr(
        "shard", "explode(sequence(0, part)) AS part", "tree AS prober"
    )
    tree_pairs = probe_trees.join(
        F.broadcast(trees) if broadcast else trees.hint("merge"), ["shard", "part"]
    )
    return tree_pairs.select("tree", "prober").mapInArrow(
        search_tree_pairs, _EDGE_SCHEMA
    )


def _find_spanning_edges(
    nodes: np.ndarray, probes: np.ndarray, tree_ids: np.ndarray, radius: int
) -> pa.Table:
    """Search the trees and return an edge from each non-root value to the smallest value in its component."""
    values, value_indices = np.unique(
        np.append(probes, nodes["value"].astype(np.int64)), return_inverse=True
    )
    roots = np.arange(len(values))
    for probe, node in bk_tree.search(nodes, probes, tree_ids, radius):
        union_sets(roots, value_indices[probe], value_indices[len(probes) + node])
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return pa.table({"node": values[non_roots], "smaller": values[roots[non_roots]]})
