"""Connected components for graphs of any size, including skewed graphs with a giant component."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwing.llm.skew import SkewAwareLookup
from saltwing.sources.workspace import checkpoint_to_shared_dir

EDGE_SCHEMA = "node long, lower long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component_id` of each `node`, omitting the minimum node of each component.

    Edges are (`node`, `lower`) pairs with lower < node. Each iteration moves both endpoints of every edge to their
    minimum neighbors, which halves paths and merges trees (Liu and Tarjan, "Simple Concurrent Labeling Algorithms
    for Connected Components", 2019). Tasks also contract their local edges. No step collects a node's adjacency
    list, and every iteration is checkpointed.
    """
    while True:
        edges = checkpoint_to_shared_dir(
            edges.distinct().mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        min_neighbors = SkewAwareLookup(_find_unconverged_nodes(edges))
        if not min_neighbors.size.rows:
            return edges.distinct().toDF("node", "component_id")
        edges = min_neighbors.join(
            edges, ["node"], "lower", "left", names=["node", "after_node"]
        )
        edges = min_neighbors.join(
            edges, ["lower"], "node", "left", names=["lower", "after_lower"]
        )
        # Keep each node's edge to its minimum neighbor, and reattach its other edges to that neighbor.
        upper = F.when(
            F.col("after_node") != F.col("lower"), F.col("after_node")
        ).otherwise(F.col("node"))
        lower = F.coalesce("after_lower", "lower")
        edges = edges.where(upper != lower).select(
            F.greatest(upper, lower).alias("node"), F.least(upper, lower).alias("lower")
        )


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to num_nodes - 1 of an in-memory graph with the minimum node of their component."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        left, right = parents[left], parents[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return parents


def spanning_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Build a spanning forest with at most one edge per node and the same connectivity as the given index pairs.

    Within each component, `nodes` must be in ascending order.
    """
    roots = nodes[local_connected_components(len(nodes), left, right)]
    return pa.record_batch({"node": nodes, "lower": roots}).filter(roots < nodes)


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, endpoint_indices = np.unique(
            np.concatenate([batch["node"], batch["lower"]]), return_inverse=True
        )
        yield spanning_edges(nodes, *np.split(endpoint_indices, 2))


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a smaller neighbor but are not yet leaves of a star, each with its minimum neighbor."""
    endpoints = edges.selectExpr("stack(2, node, lower, lower, NULL) AS (node, lower)")
    nodes = endpoints.groupBy("node").agg(
        F.min("lower").alias("least"),
        F.max("lower").alias("greatest"),
        F.bool_or(F.isnull("lower")).alias("is_target"),
    )
    return nodes.where("least < greatest OR least IS NOT NULL AND is_target").select(
        "node", "least"
    )
