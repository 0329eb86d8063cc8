"""Connected components, using vectorized union-find within a task and iterative joins across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.scaling.joins import lookup_join
from touchline.scaling.scratch import ScratchTable

# The iteration count grows logarithmically with component size, so no realistic graph approaches this limit.
MAX_ITERATIONS = 100


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each left/right pair in place. Invariant: ``roots[i]`` is the smallest item in i's set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given edges ``(node, smaller)``, return ``(node, root)`` for every node except the smallest in each component.

    Each iteration runs the large-star and small-star steps of Kiveris et al. (2014), which never increase the edge
    count. Neighbors are only ever aggregated to their minimum, so high-degree nodes are safe. Each iteration is
    written to the shared checkpoint directory.
    """
    state = ScratchTable(edges.select("node", "smaller").distinct())
    for _ in range(MAX_ITERATIONS):
        if _is_star_forest(state.rows):
            return state.rows.withColumnRenamed("smaller", "root")
        state = state.advance(_small_star(_large_star(state.rows)).distinct())
    raise RuntimeError(f"Components did not settle in {MAX_ITERATIONS} rounds")


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("smaller").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the minimum of that node and its neighbors."""
    joined_df = lookup_join(
        edges, _min_neighbors(edges).withColumnRenamed("node", "smaller"), ["smaller"]
    )
    return joined_df.select("node", F.coalesce("least", "smaller").alias("smaller"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbor, and reconnect its other smaller neighbors to that minimum."""
    joined_df = lookup_join(edges, _min_neighbors(edges), ["node"])
    return joined_df.selectExpr(
        "if(smaller = least, node, smaller) AS node", "least AS smaller"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, smaller, false) AS (node, is_larger)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("bool_or(is_larger) AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )
