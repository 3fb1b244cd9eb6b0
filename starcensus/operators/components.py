"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.operators.joins import HotKeys, join_lookup
from starcensus.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` with the smallest vertex in its connected component.

    Edges are ``(a, b)`` pairs; vertices with no edge to another vertex are omitted. Each iteration
    assigns random priorities and merges every vertex into the one with the lowest value within two
    hops. The graph shrinks by a constant factor in expectation, so even a long chain takes
    O(log n) iterations, each processing only the contracted graph from the previous one.
    """
    adjacency = materialize(
        edges.where("a != b").selectExpr("stack(2, a, b, b, a) AS (vertex, other)")
    )
    mappings = []
    while not adjacency.isEmpty():
        hot_keys = HotKeys(
            adjacency, ["vertex"]
        )  # Edges are symmetric; both ends share hot keys
        mappings.append(
            materialize(_choose_merge_targets(adjacency, hot_keys, seed=len(mappings)))
        )
        adjacency = materialize(_contract_edges(adjacency, hot_keys, mappings[-1]))

    # Compose the mappings in reverse, from the smallest contracted graph back to the original.
    roots = mappings.pop() if mappings else adjacency.toDF("vertex", "target")
    for mapping in reversed(mappings):
        joined = join_lookup(
            mapping, roots.toDF("target", "root"), ["target"], "left", "vertex"
        )
        roots = materialize(
            joined.selectExpr("vertex", "coalesce(root, target) AS target")
        )
    labels = roots.groupBy("target").agg(F.min("vertex").alias("component"))
    return join_lookup(roots, labels, ["target"], spread_by="vertex").select(
        "vertex", "component"
    )


def _choose_merge_targets(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Choose each vertex's merge ``target``.

    Searching two hops lets all neighbours of a high-degree vertex choose the same target.
    """
    priorities = ", ".join(
        f"named_struct('lot', xxhash64({seed}, {endpoint}), 'vertex', {endpoint})"
        for endpoint in ("vertex", "other")
    )
    one_hop_min = edges.groupBy("vertex").agg(
        F.expr(f"min(least({priorities})) AS winner")
    )
    return (
        hot_keys.join(edges, one_hop_min, spread_by="other")
        .groupBy(F.col("other").alias("vertex"))
        .agg(F.min("winner")["vertex"].alias("target"))
    )


def _contract_edges(
    edges: DataFrame, hot_keys: HotKeys, mapping: DataFrame
) -> DataFrame:
    """Map both endpoints to their merge targets, then drop self-loops and duplicate edges.

    Each of the two passes relabels one endpoint and reverses the edge.
    """
    edges = edges.withColumn("link", F.xxhash64("vertex", "other"))
    for _ in range(2):
        joined = hot_keys.join(edges, mapping, spread_by="link")
        edges = joined.selectExpr("other AS vertex", "target AS other", "link")
    return edges.where("vertex != other").drop("link").distinct()
