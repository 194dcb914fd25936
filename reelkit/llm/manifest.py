"""A Merkle manifest: one digest for a whole dataset, and for every row a proof that it belongs to it.

The rows of each group (a language, say) are the leaves of a tree in the order of their ids.  Every run
of ``fanout`` consecutive nodes has a parent, the digest of its digests, until one node is left.
The groups' last nodes are the leaves of a tree of the same kind, whose last node is the root.

A parent's children are spread over one column for each slot, by conditional aggregates.  All columns together
give the parent, and all but a child's own column give its siblings, which are its part of the proof.
Whoever holds the root can check a single row by its proof, without the other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.llm.common import col, stored

# So many levels are folded after one shuffle: the nodes below a common ancestor lie in one task.
LEVELS = 8


def row_digest(*values: Column) -> Column:
    """SHA-256, in hex, of values that cannot run into each other: each follows its length, null is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's place in its ``tree`` (``pos``, from 0) and the tree's size (``count``).

    Rows are sorted over all tasks, so a tree that holds most of them is spread like any other.
    """
    keys = ["tree", *order]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("place", F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("count"))
    return placed.join(parts, ["tree", "part"]).withColumn("pos", F.col("place") + F.col("shift")).drop(
        "place", "part", "shift")


def climb(nodes: DataFrame, largest: int, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Add ``proof`` and ``top`` to nodes (tree, pos, count, node), and return the last node of each tree.

    ``largest`` is the size of the largest tree.  A step of a proof holds the digests ``before`` and ``after``
    the node's own, each joined to one string.
    """
    reach = fanout ** LEVELS
    now = (nodes.withColumn("block", F.floor(F.col("pos") / reach)).repartition("tree", "block")
           .withColumns({"at": F.col("pos"), "left": F.col("count"), "top": F.col("node"),
                         "proof": F.array().cast("array<struct<before: string, after: string>>")}))
    for _ in range(LEVELS):
        now = now.withColumns({"slot": F.col("at") % fanout, "at": F.floor(F.col("at") / fanout)})
        family = Window.partitionBy("tree", "block", "at")
        slots = {f"slot{k}": F.max(F.when(F.col("slot") == k, F.col("top"))).over(family) for k in range(fanout)}
        now = now.withColumns(slots)
        side = lambda own: F.concat(*[F.when(own(F.lit(k), F.col("slot")), F.coalesce(name, F.lit("")))
                                      .otherwise("") for k, name in enumerate(slots)])
        step = F.struct(side(lambda k, slot: k < slot).alias("before"), side(lambda k, slot: k > slot).alias("after"))
        several = F.col("left") > 1
        now = now.withColumns({
            "proof": F.when(several, F.concat("proof", F.array(step))).otherwise(F.col("proof")),
            "top": F.when(several, F.sha2(F.concat_ws("", *slots), 256)).otherwise(F.col("top")),
            "left": F.ceil(F.col("left") / fanout)}).drop("slot", *slots)
    now = now.drop("at")
    tops = stored(now.groupBy("tree", "block").agg(F.first("top").alias("node"), F.first("left").alias("count"))
                  .withColumnRenamed("block", "pos"), "tops")
    if largest <= reach:
        return now.drop("block", "left"), tops.select("tree", "node")
    above, roots = climb(tops, -(-largest // reach), fanout)
    above = above.select("tree", F.col("pos").alias("block"), F.col("top").alias("upper"),
                         F.col("proof").alias("rest"))
    return now.drop("top", "left").join(above, ["tree", "block"]).withColumn(
        "proof", F.concat("proof", "rest")).withColumnRenamed("upper", "top").drop("block", "rest"), roots


def grown(nodes: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    largest = nodes.agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    return climb(nodes, largest, fanout)


def seal(rows: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = 2) -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` and ``proof`` to every row.

    ``leaf`` is the digest of a row.  Groups and rows are ordered by value, nulls first and texts by their
    bytes; a null group is a group of its own, and rows that agree in ``order`` follow by their leaves.  An empty
    table gives an empty result.  All columns travel with the rows, so leave out large ones; columns
    of the names added are replaced.
    """
    rows = rows.drop(*[c for c in rows.columns if c.lower() in ("subroot", "root", "proof")])
    tree = F.coalesce(F.concat(F.lit("="), col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), col(order).alias("order"), col(leaf).alias("node"),
                         F.struct(*[col(c) for c in rows.columns]).alias("row"))
    inside, subroots = grown(numbered(leaves, "order", "node"), fanout)
    tops, _ = grown(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node"),
                             "group"), fanout)
    tops = tops.select(F.col("group").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("rest"))
    return inside.join(tops, "tree").select(
        "row.*", F.col("top").alias("subroot"), "root", F.concat("proof", "rest").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof; the row is unchanged if it is the known root."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one string, from the leaf up and from left to right."""
    return F.aggregate(proof, F.lit(""), lambda text, step: F.concat(text, step["before"], step["after"]))


def document_digest(**changed: Column) -> Column:
    """Digest of a row of documents, with the given columns in place of its own."""
    names = ("doc_id", "source", "lang", "n_chars", "text")
    return row_digest(*[changed.get(name, F.col(name)) for name in names])
