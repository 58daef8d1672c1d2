"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.llm.corpus import Counted
from scorewarden.operators.frames import checkpoint


def connected_components(edge_list: DataFrame) -> Counted:
    """Return each node's ``id`` and ``component`` (its smallest reachable id), omitting each component's root.

    ``edge_list`` has two id columns; self-loops and edges with a NULL endpoint are ignored. In each round, a
    node's parent is its smallest neighbour. The edge to the parent is redirected to the grandparent, and the
    node's other edges move to the parent (Liu and Tarjan, "Simple Concurrent Connected Components Algorithms",
    2022). The edge count never grows, and the graph converges to stars in about log2(diameter) rounds.
    High-degree nodes cause no skew, because parents come from an aggregation and a hub's edges are never
    shuffled to a single task.
    """
    oriented = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    edges, num_edges = Counted.of(oriented.filter("high > low"))
    while True:
        parents = checkpoint(edges.groupBy("high").agg(F.min("low").alias("parent")))
        joined = Counted(parents, num_edges).attach_to(edges, "high")
        joined = Counted(parents.toDF("low", "grandparent"), num_edges).attach_to(
            joined, "low", "left"
        )
        is_parent_edge = F.col("low") == F.col("parent")
        endpoints = F.when(is_parent_edge, F.col("high")).otherwise(
            F.col("parent")
        ), F.coalesce("grandparent", "low")
        new_edges = joined.groupBy(
            F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
        )
        new_edges = new_edges.agg(
            F.max(~is_parent_edge | F.col("grandparent").isNotNull()).alias("moved")
        )
        edges, num_edges = Counted.of(new_edges.filter("high > low"))
        if edges.filter("moved").isEmpty():
            return Counted(
                edges.select(
                    F.col("high").alias("id"), F.col("low").alias("component")
                ),
                num_edges,
            )
