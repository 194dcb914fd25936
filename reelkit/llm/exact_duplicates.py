"""Exact duplicates by naming blocks: equal texts get one integer, different texts never do.

Every text is cut into blocks of fixed size.  All blocks are sorted, and each gets an integer as its name, the same for
equal blocks.  Adjacent names are joined to pairs, which are sorted and named in the same way, so the
names of a text halve from level to level until one is left.  No digest decides, so no two
texts can be mixed up.

Sorting deals out rows by their content and then by their place, so a block that fills a third of the corpus is
spread over many tasks like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.llm.common import col, read_corpus, stored, unused

BLOCK_BYTES = 256
# Blank, tab, line feed, vertical tab, form feed and return do not tell texts apart.
SPACES = r"[\x20\x09-\x0D]+"


def named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replace ``keys`` (never null) by ``name``, an integer that is the same for equal keys only.

    In the sorted rows a name is the number of the first row with its keys.  Keys that go on in the
    next partition are named there again; each partition reports its first and last keys, and
    their names are made equal afterwards: at most two for each partition.
    """
    others = [c for c in rows.columns if c not in keys]
    ordered = (rows.repartitionByRange(*keys, "row", "place").sortWithinPartitions(*keys)
               .withColumn("name", F.monotonically_increasing_id()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            own = [batch.column(k) for k in keys]
            fresh = np.ones(n, bool)
            fresh[1:] = np.any([pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False) for c in own], axis=0)
            start = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
            names = batch.column("name").to_numpy()[start]
            if last and last[0] == [c[0].as_py() for c in own]:
                names[start == 0] = last[1]
            first = first or ([c[0].as_py() for c in own], names[0])
            last = ([c[n - 1].as_py() for c in own], names[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in others] + [pa.nulls(n, c.type) for c in own] + [pa.array(names)],
                names=[*others, *keys, "name"])
        if last:
            types = {f.name: f.type for f in batch.schema}
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(2, types[c]) for c in others]
                + [pa.array([first[0][i], last[0][i]], types[k]) for i, k in enumerate(keys)]
                + [pa.array([first[1], last[1]], pa.int64())], names=[*others, *keys, "name"])

    schema = ordered.select(*others, *keys, "name").schema
    for field in schema:
        field.nullable = True
    found = stored(ordered.mapInArrow(run, schema), "names")
    ends = found.where("row IS NULL").select("name", F.min("name").over(Window.partitionBy(*keys)).alias("least"))
    ends = ends.where("least < name").distinct()
    return (found.where("row IS NOT NULL").drop(*keys).join(F.broadcast(ends), "name", "left")
            .withColumn("name", F.coalesce("least", "name")).drop("least"))


def text_names(texts: DataFrame) -> DataFrame:
    """``level`` and ``name`` for each of ``texts`` (facts, text), equal for equal texts only, with its ``facts``."""
    content = F.col("text").cast("binary")
    # An empty text has one empty block.
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.length(content) - 1, F.lit(0)) / BLOCK_BYTES)
                                    .cast("int")),
                         lambda i: F.substring(content, i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
    cut = (texts.withColumns({"row": F.monotonically_increasing_id(), "blocks": blocks})
           .select("row", "facts", (F.size("blocks") - 1).alias("last"), F.posexplode("blocks").alias("place", "block"))
           .withColumn("facts", F.when(F.col("place") == 0, F.col("facts"))))
    names = named(cut, ["block"])
    facts = names.where("place = 0").select("row", "facts")
    longest = names.agg(F.coalesce(F.max("last"), F.lit(0))).first()[0]
    names, done = names.drop("facts"), []
    for level in range(longest.bit_length() + 1):
        if level:
            left, right = [F.max(F.when(F.col("place") % 2 == side, F.col("name"))) for side in (0, 1)]
            pairs = names.where("last > 0").groupBy(
                "row", F.shiftright("last", 1).alias("half"), F.shiftright("place", 1).alias("pair")).agg(
                left.alias("left"), F.coalesce(right, F.lit(-1)).alias("right"))
            names = named(pairs.withColumnsRenamed({"half": "last", "pair": "place"}), ["left", "right"])
        done.append(names.where("last = 0").select("row", F.lit(level).alias("level"), "name"))
    return reduce(DataFrame.union, done).join(facts, "row").drop("row")


def mark_copies(docs: DataFrame, *carried: str) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): whether it stays, and which row stays for its text.

    Texts are equal if they are so without white space; null counts as empty, and all empty texts are equal.
    The row with the longest original text stays, of these the one with the least doc_id.  Rows
    without a doc_id come last, and of rows that agree in both one stays.  Returns doc_id, keep_id, group_size,
    kept and text_sha256, the digest of the text without white space, and the ``carried`` columns.  An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = docs.select("doc_id", F.char_length(text).alias("chars"), F.regexp_replace(text, SPACES, "").alias("text"),
                        F.struct(F.lit(0), *[col(c) for c in carried]).alias("carried"))
    names = stored(text_names(plain.select("text", F.struct(
        "doc_id", "chars", "carried", F.monotonically_increasing_id().alias("number"),
        F.sha2("text", 256).alias("text_sha256")).alias("facts"))).select("level", "name", "facts.*"), "classes")
    rank = F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "number")
    groups = stored(names.groupBy("level", "name").agg(F.count("*").alias("size"), F.min(rank).alias("best"))
                    .where("size > 1"), "groups")
    best, single = F.col("best"), F.col("size").isNull()
    return names.join(groups, ["level", "name"], "left").select(
        "doc_id", F.when(single, F.col("doc_id")).otherwise(best["doc_id"]).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (single | (best["number"] == F.col("number"))).alias("kept"), "text_sha256",
        *[F.col("carried")[c].alias(c) for c in carried])


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    number, = unused(docs, "number")
    # Written once, so that each row keeps its number.
    rows = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    return rows.join(mark_copies(rows, number).where("kept"), number, "left_semi").drop(number)


def marked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies among all documents."""
    return mark_copies(read_corpus(spark, data_dir, "documents"))
