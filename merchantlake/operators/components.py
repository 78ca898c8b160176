"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlake.session import state_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; a component is named by one of its nodes.

    In every round each node joins the neighbour (or itself) that comes first
    in an order drawn anew for the round, and edges move to the joined nodes.
    That leaves a fixed share of the nodes on average, also in long chains, so
    the rounds grow with the logarithm of the graph.  A node's neighbours are
    reduced before they are shuffled, however many there are.  Edges with a
    null end are ignored.
    """
    state_root(edges.sparkSession)  # checkpoints need the shared folder
    edges = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    members = nodes.select("node", F.col("node").alias("component"))
    draw = 0
    while not edges.isEmpty():
        draw += 1
        both = edges.union(edges.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b", F.lit(draw)), "b"))
        own = F.struct(F.xxhash64("a", F.lit(draw)), F.col("a").alias("b"))
        joined = both.groupBy("a").agg(F.least(first, own)["b"].alias("to")).checkpoint()
        edges = edges.join(joined, "a").select(F.col("to").alias("a"), "b").join(
            joined.select(F.col("a").alias("b"), F.col("to").alias("to_b")), "b").where("a <> to_b").select(
            F.least("a", "to_b").alias("a"), F.greatest("a", "to_b").alias("b")).distinct().checkpoint()
        members = members.join(joined.withColumnRenamed("a", "component"), "component", "left").select(
            "node", F.coalesce("to", "component").alias("component")).checkpoint()
    return members
