"""Approximate nearest neighbors using seeded random projections, with no spatial tree or sample to distribute.

In each hash table, a point's code interleaves the bits of its projections, so every prefix is a locality-sensitive
hash (Tao et al. 2009). A bucket is a fixed-size range of sorted codes: dense regions get fine hashes, sparse regions
get coarse ones, and no bucket is skewed. Tables are added until recall, measured against exact search for a sample of
probe points, reaches the target. Larger datasets therefore need more tables but don't lose recall.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.scaling.groups import (
    matrix_to_lists,
    lists_to_matrix,
    repartition_by_key,
)
from touchline.scaling.kd_tree import NeighborIndex
from touchline.scaling.look_back import number_rows
from touchline.scaling.lottery import ticket
from touchline.scaling.scratch import ScratchTable, materialize, scratch_scope

TARGET_RECALL = 0.95
# Probe points are collected and broadcast. This many estimate recall to within about 0.01.
NUM_PROBES = 1_000
NUM_PROJECTIONS = 12
POINTS_PER_BUCKET = 2_000
HASH_TABLES_PER_ROUND = 2

_NEIGHBORS_SCHEMA = "id bigint, found array<bigint>, distances array<double>"
# Relative tolerance for treating two distances as equal.
_ROUNDING_TOLERANCE = 1e-9


def hashed_neighbors(
    points: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    bucket_points: int = POINTS_PER_BUCKET,
    seed: int = 0,
) -> DataFrame:
    """Return ``k`` approximate nearest ``neighbors`` by ``features`` for each ``id``, excluding the point itself.

    Neighbors are structs of exact Euclidean ``distance`` and ``id``, sorted nearest first. At least a ``recall``
    fraction of the probes' neighbors are within the true k-th nearest distance. The result depends on the points
    and the seed, not on partitioning. ``points`` is scanned several times.
    """
    if not 0 <= recall < 1 or bucket_points < 2 * (k + 1):
        raise ValueError(
            "The recall must be under 1, and half a bucket must hold a point and its neighbors"
        )
    num_points, max_abs = points.selectExpr(
        "count(*)", "max(greatest(array_max(features), -array_min(features)))"
    ).first()
    ground_truth_df = materialize(_compute_probe_ground_truth(points, k, seed))
    top_k = None
    for first_table in count(0, HASH_TABLES_PER_ROUND):
        with scratch_scope():
            table_codes = {
                table_id: _lsh_code([seed, table_id], max_abs or 1.0)
                for table_id in range(first_table, first_table + HASH_TABLES_PER_ROUND)
            }
            candidates_df = _search_buckets(
                points,
                table_codes,
                num_points,
                math.ceil(num_points / bucket_points),
                k,
            )
            top_k = (
                top_k.advance(_keep_k_nearest(top_k.rows.union(candidates_df), k))
                if top_k
                else ScratchTable(_keep_k_nearest(candidates_df, k))
            )
        if _compute_recall(top_k.rows, ground_truth_df) >= recall:
            neighbors = F.expr(
                "sort_array(collect_list(struct(distance, neighbor AS id))) AS neighbors"
            )
            return top_k.rows.groupBy("id").agg(neighbors)


def _lsh_code(seed: list[int], max_abs: float) -> Column:
    """Build one table's LSH code, with 32 bits per randomly shifted projection, for features bounded by ``max_abs``."""

    @F.arrow_udf("binary")
    def hash_features(features: pa.Array) -> pa.Array:
        points = lists_to_matrix(features)
        rng = np.random.default_rng(seed)
        directions = np.linalg.qr(rng.normal(size=(points.shape[1], NUM_PROJECTIONS)))[
            0
        ]
        scale = 4 * max_abs * math.sqrt(points.shape[1])
        projections = points @ directions / scale + rng.uniform(
            0.25, 0.75, directions.shape[1]
        )
        bits = np.unpackbits(
            (projections * 2**32).astype(">u4").view(np.uint8)
        ).reshape(*projections.shape, 32)
        return pa.array(
            map(
                bytes,
                np.packbits(bits.transpose(0, 2, 1).reshape(len(points), -1), axis=1),
            )
        )

    return hash_features("features")


def _search_buckets(
    points: DataFrame,
    table_codes: dict[int, Column],
    num_points: int,
    num_buckets: int,
    k: int,
) -> DataFrame:
    def search_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("id")
        return pa.Table.from_batches([_search_neighbors(bucket, bucket, k)])

    codes = F.stack(
        F.lit(len(table_codes)),
        *(
            arg
            for table_id, code in table_codes.items()
            for arg in (F.lit(table_id), code)
        ),
    )
    hashed_df = points.select("id", "features", codes.alias("table", "code"))
    ranked_df = number_rows(hashed_df, ["table"], ["code", "id"], "rank")
    bucketed_df = ranked_df.selectExpr(
        "id",
        "features",
        "table",
        f"floor((rank - 0.5D) / {num_points} * {num_buckets}) AS bucket",
    )
    return _explode_neighbor_pairs(
        repartition_by_key(bucketed_df, "table", "bucket")
        .groupBy("table", "bucket")
        .applyInArrow(search_bucket, _NEIGHBORS_SCHEMA)
    )


def _compute_probe_ground_truth(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Compute each probe's exact neighbor count and radius by searching the points one batch at a time."""
    probes = (
        points.select("id", "features")
        .orderBy(ticket("id", seed, "probe"))
        .limit(NUM_PROBES)
        .toArrow()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_search_neighbors(batch, probes, k) for batch in batches)

    nearest_df = _keep_k_nearest(
        _explode_neighbor_pairs(
            points.select("id", "features").mapInArrow(
                search_partition, _NEIGHBORS_SCHEMA
            )
        ),
        k,
    )
    return nearest_df.groupBy("id").agg(
        F.count("*").alias("wanted"), F.max("distance").alias("radius")
    )


def _search_neighbors(
    candidates: pa.Table | pa.RecordBatch, queries: pa.Table, k: int
) -> pa.RecordBatch:
    index = NeighborIndex(
        candidates["id"].to_numpy(), lists_to_matrix(candidates["features"]), k
    )
    query_ids = queries["id"].to_numpy()
    neighbor_ids, distances = index.search(
        query_ids, lists_to_matrix(queries["features"]), np.full(len(query_ids), np.inf)
    )
    return pa.record_batch(
        {
            "id": query_ids,
            "found": matrix_to_lists(neighbor_ids),
            "distances": matrix_to_lists(distances),
        }
    )


def _explode_neighbor_pairs(neighbors_df: DataFrame) -> DataFrame:
    pairs_df = neighbors_df.selectExpr(
        "id", "inline(arrays_zip(found, distances)) AS (neighbor, distance)"
    )
    return pairs_df.filter("distance < double('inf')")


def _keep_k_nearest(pairs_df: DataFrame, k: int) -> DataFrame:
    deduplicated_df = (
        pairs_df.repartition("id")
        .groupBy("id", "neighbor")
        .agg(F.min("distance").alias("distance"))
    )
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "neighbor"))
    return (
        deduplicated_df.withColumn("place", rank)
        .filter(F.col("place") <= k)
        .drop("place")
    )


def _compute_recall(pairs_df: DataFrame, ground_truth_df: DataFrame) -> float:
    hit_count = (
        pairs_df.join(F.broadcast(ground_truth_df), "id")
        .filter(f"distance <= radius * (1 + {_ROUNDING_TOLERANCE})")
        .count()
    )
    expected_count = ground_truth_df.select(F.sum("wanted")).first()[0]
    return hit_count / expected_count if expected_count else 1.0
