"""Group export files that share operations, directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwing.operators.lines import ACCEPTED, has_verdict
from saltwing.schema import OPERATION_KEYS
from saltwing.sources.workspace import checkpoint_to_shared_dir


def group_overlapping_files(validated_lines: DataFrame) -> DataFrame:
    """Return each file with its group's minimum path, file count and operation count."""
    operation = F.when(has_verdict(ACCEPTED), F.struct(*OPERATION_KEYS)).alias(
        "operation"
    )
    file_operations = checkpoint_to_shared_dir(
        validated_lines.select("file_path", operation).distinct()
    )
    # Linking each file to the operation's minimum path gives the same components as linking all pairs.
    min_paths = (
        file_operations.where("operation IS NOT NULL")
        .groupBy("operation")
        .agg(F.min("file_path").alias("lower"))
    )
    edges = (
        file_operations.join(min_paths, "operation")
        .where("file_path > lower")
        .selectExpr("file_path AS node", "lower")
    )
    roots = connected_components(edges).toDF("file_path", "root")
    operation_counts = min_paths.groupBy(F.col("lower").alias("file_path")).agg(
        F.count("*").alias("operations")
    )
    files = (
        file_operations.select("file_path")
        .distinct()
        .join(operation_counts, "file_path", "left")
        .join(roots, "file_path", "left")
        .withColumn("group_path", F.coalesce("root", "file_path"))
    )
    groups = files.groupBy("group_path").agg(
        F.count("*").alias("group_files"),
        F.coalesce(F.sum("operations"), F.lit(0)).alias("group_operations"),
    )
    return files.join(groups, "group_path").select(
        "file_path", "group_path", "group_files", "group_operations"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's minimum node, given edges (`node`, `lower`) with lower < node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Each iteration halves a chain's length, and neither step collects a node's neighbours in one place.
    """
    edges = checkpoint_to_shared_dir(edges.distinct())
    while not _has_converged(edges):
        edges = checkpoint_to_shared_dir(_small_star(_large_star(edges)))
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbour, if it has one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "lower")
    return edges.join(min_neighbours, "lower", "left").select(
        "node", F.coalesce("least", "lower").alias("lower")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's edge to its minimum neighbour, and connect its other lower neighbours to that minimum."""
    node = F.when(F.col("lower") == F.col("least"), F.col("node")).otherwise(
        F.col("lower")
    )
    joined = edges.join(_get_min_neighbours(edges), "node")
    return joined.select(node.alias("node"), F.col("least").alias("lower")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has no other edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, lower, false) AS (node, links_down)"
    )
    has_extra_edges = F.bool_or("links_down") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("unfinished"))
        .where("unfinished")
        .isEmpty()
    )
