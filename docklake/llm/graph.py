"""Duplicate grouping: exact duplicates by digest, and linked records by connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.llm.scratch import CheckpointFn
from docklake.operators.skew import balanced_join


def with_canonical_ids(df: DataFrame) -> DataFrame:
    """Add the minimum ``id`` (``original``) and the row count (``copies``) for each row's ``digest``."""
    canonical_ids = df.groupBy("digest").agg(
        F.min("id").alias("original"), F.count("*").alias("copies")
    )
    return balanced_join(df, canonical_ids, ["digest"], dealt_by=F.xxhash64("id"))


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, computed in memory from the edges ``src`` to ``dst``."""
    root = np.arange(num_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root


def connected_components(edges: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return each id's ``component`` (its minimum reachable id), given edges from an ``id`` to a ``lower`` id.

    The minimum id itself has no output row. Small-star and large-star steps (Kiveris et al., 2014) are applied until
    every component is a star. The edge count never grows, and the number of steps is roughly logarithmic in the
    longest path. No step collects a node's neighbours, so one component can safely span most of the graph.
    """
    edges = checkpoint(edges.select("id", "lower").filter("id != lower").distinct())
    while True:
        endpoints = edges.selectExpr(
            "stack(2, id, 1, 0, lower, 0, 1) AS (node, down, up)"
        )
        degrees = endpoints.groupBy("node").agg(
            F.sum("down").alias("down"), F.sum("up").alias("up")
        )
        has_multiple_parents, has_chains = degrees.selectExpr(
            "any(down > 1)", "any(down > 0 AND up > 0)"
        ).first()
        if not has_multiple_parents and not has_chains:
            return edges.withColumnRenamed("lower", "component")
        if has_multiple_parents:
            edges = checkpoint(_small_star(edges))
        edges = checkpoint(_large_star(edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("lower").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower-id neighbours to its minimum neighbour."""
    joined = balanced_join(
        edges, _min_neighbours(edges), ["id"], dealt_by=F.xxhash64("lower")
    )
    return joined.selectExpr(
        "if(lower = lowest, id, lower) AS id", "lowest AS lower"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("id", "lower")
    joined = balanced_join(
        edges, min_neighbours, ["lower"], dealt_by=F.xxhash64("id"), how="left"
    )
    return joined.selectExpr("id", "coalesce(lowest, lower) AS lower").distinct()
