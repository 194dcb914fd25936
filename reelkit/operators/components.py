"""Connected components of a graph too large for one machine, by contraction.

In every round each node joins its least neighbour, if that is less than itself, and the edges are redrawn between
the nodes that are left.  Nodes that join each other vanish, so each round works on a smaller graph
than the one before.  A component ends as its least node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialize


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The least node connected to each node of ``edges`` (a, b), as (node, root).

    Every round's tables are written below ``folder``, which must be new and on shared storage: lost
    executors cost no finished round.  Edges of a very common node are only grouped and
    joined, never paired with each other.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges, f"{folder}/edges-0")
    roots = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn(
        "root", F.col("node"))
    step = 0
    while not edges.isEmpty():
        step += 1
        both = edges.union(edges.select("b", "a"))
        joins = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), f"{folder}/joins-{step}")
        # A node that joins another follows it if that one moves on in the same round.
        onward = joins.select(F.col("a").alias("to"), F.col("to").alias("next"))
        joins = materialize(joins.join(onward, "to").select("a", F.col("next").alias("to")),
                            f"{folder}/jumps-{step}")
        first = joins.select("a", F.col("to").alias("x"))
        second = joins.select(F.col("a").alias("b"), F.col("to").alias("y"))
        edges = edges.join(first, "a").join(second, "b").where("x <> y").select(
            F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()
        edges = materialize(edges, f"{folder}/edges-{step}")
        roots = roots.join(joins.withColumnRenamed("a", "root"), "root", "left").select(
            "node", F.coalesce("to", "root").alias("root"))
        roots = materialize(roots, f"{folder}/roots-{step}")
    return roots
