"""Fully distributed connected components of a graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.frames import Workspace, hint_merge_join


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    oriented = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    return oriented.filter(F.col("node") != F.col("parent")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour (``root``) of each node with a smaller one. ``settled`` flags degree 1."""
    endpoints = edges.unionByName(
        edges.select(F.col("parent").alias("node")), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("root"), (F.count("*") == 1).alias("settled")
    )
    return nodes.filter(F.col("root").isNotNull())


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to its ``root``, the smallest node in its component.

    Roots themselves are omitted. Each iteration links a node to its minimum neighbour's minimum
    neighbour (pointer jumping) and moves its other edges to smaller nodes, until only stars remain.
    Path lengths halve per iteration, and high-degree nodes are only aggregated or joined, so their
    adjacency lists are never collected.
    """
    edges = workspace.table(_orient_edges(edges, edges[0], edges[1]))
    while True:
        nodes = workspace.table(_min_neighbours(edges))
        if nodes.filter(~F.col("settled")).isEmpty():
            return nodes.select("node", "root")
        grandparents = nodes.select(
            F.col("node").alias("parent"), F.col("root").alias("grandparent")
        )
        joined = edges.join(hint_merge_join(nodes), "node").join(
            hint_merge_join(grandparents), "parent", "left"
        )
        new_src = F.when(F.col("parent") == F.col("root"), F.col("node")).otherwise(
            F.col("root")
        )
        edges = workspace.table(
            _orient_edges(joined, new_src, F.coalesce("grandparent", "parent"))
        )
