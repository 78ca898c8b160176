"""Connected components of an edge table, without bringing edges to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlake.llm.staging import Keep, staged


def connected_components(edges: DataFrame, keep: Keep = staged) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; the component is its smallest node.

    Alternates two steps until only stars are left: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Both
    keep the components and never add edges, and long chains halve each time.
    Edges with a null end are ignored; no edges give no rows.  ``keep`` stores
    the edges between steps.
    """
    edges = keep(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _to_smallest(large.where("a <> b"))
        linked = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            small.select("a", F.col("low").alias("b")))
        edges = keep(linked.where("a <> b").distinct(), "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _only_stars(edges: DataFrame) -> bool:
    """Whether every larger end has one edge, to a node that is no larger end itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counts.where("up > 1 OR (up = 1 AND down = 1)").isEmpty()


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Every edge (a, b) with ``low``, the least of a and all its neighbours."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return edges.join(least, "a")
