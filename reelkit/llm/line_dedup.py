"""Removal of repeated runs of lines, by winnowing.

Each window of whole lines with just ``MIN_WORDS`` words selects the line with the least hash as its fingerprint.  Equal
windows select equal lines, so a repeated passage always has a fingerprint that is selected in both
places, and windows whose fingerprint is selected nowhere else need no further look.

The others are joined by all their lines, on both sides of the fingerprint.  Windows start and end at every line,
so together they cover a repeated passage to its ends; all its places but the first are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reelkit.llm.common import WORD, col, read_corpus, stored, unused

MIN_WORDS = 50


def text_lines(docs: DataFrame) -> DataFrame:
    """The lines with words: doc_id, line (number from 1), hash, words, and ``at`` (words before it)."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1))).select(
        "doc_id", (F.col("pos") + 1).alias("line"), F.xxhash64("col").alias("hash"),
        F.regexp_count("col", F.lit(WORD)).alias("words")).where("words > 0 AND doc_id IS NOT NULL")
    before = Window.partitionBy("doc_id").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    # Rows that repeat a document count once.
    return lines.dropDuplicates(["doc_id", "line"]).withColumn(
        "at", F.coalesce(F.sum("words").over(before), F.lit(0)))


def shortest_runs(lines: DataFrame) -> DataFrame:
    """doc_id, ``run`` (its line numbers), ``key`` (hash of its lines) and ``mark`` of the shortest runs at each line.

    ``mark`` is the fingerprint: hash and number of the line with the least hash, the first of equal ones.

    A run from a line on misses the end of a passage, if less than ``MIN_WORDS`` words follow a long
    line there; the run that ends at the last line has it.
    """
    def run(lines_of: WindowSpec) -> Column:
        return F.struct(F.collect_list("line").over(lines_of).alias("run"),
                        F.xxhash64(F.collect_list("hash").over(lines_of)).alias("key"),
                        F.min(F.struct("hash", "line")).over(lines_of).alias("mark"),
                        F.sum("words").over(lines_of).alias("size"))

    document = Window.partitionBy("doc_id")
    ahead = document.orderBy("at").rangeBetween(0, MIN_WORDS - 1)
    behind = document.orderBy(F.col("at") + F.col("words")).rangeBetween(1 - MIN_WORDS, 0)
    return (lines.select("doc_id", F.array(run(ahead), run(behind)).alias("runs"))
            .select("doc_id", F.inline(F.array_distinct("runs"))).where(F.col("size") >= MIN_WORDS).drop("size"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and line number of all lines in runs of ``MIN_WORDS`` or more that come earlier too.

    Earlier means in a document of smaller doc_id, or further up in the same one.  If a run overlaps
    its first place, the lines of the first place are not counted.
    """
    runs = stored(shortest_runs(text_lines(docs)).select("doc_id", "run", "key", "mark.*"), "runs")
    places = runs.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("a"),
                                      F.max(F.struct("doc_id", "line")).alias("b"))
    shared = stored(places.where("a <> b").select("hash"), "fingerprints")
    runs = runs.join(shared, "hash").select("doc_id", "run", "key").withColumn(
        "place", F.struct("doc_id", F.element_at("run", 1).alias("line"), F.element_at("run", -1).alias("last")))
    firsts = runs.groupBy("key").agg(F.min("place").alias("first"), F.max("place").alias("final")).where(
        "first <> final").drop("final")
    again = F.filter("run", lambda line: (F.col("doc_id") != F.col("first.doc_id")) | (line > F.col("first.last")))
    return (runs.join(firsts, "key").where("place <> first")
            .select("doc_id", F.explode(again).alias("line")).distinct())


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Delete the repeated lines from ``text``, and add ``removed_lines``, their number.

    Of every run of lines with 50 or more words, the first occurrence stays.  Other
    texts, also null and empty ones and those without a doc_id, stay as they are; a text that repeats earlier ones
    entirely becomes empty.  Rows that repeat a doc_id, which identifies a text, are cleaned alike.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() == "removed_lines"])
    gone, = unused(docs, "gone")
    removed = repeated_lines(docs).groupBy("doc_id").agg(F.collect_list("line").alias(gone))
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(1), F.size(lines)), F.col(gone))
    cleaned = F.array_join(F.transform(F.array(lines), lambda all_lines: F.array_join(
        F.transform(kept, lambda i: F.element_at(all_lines, i)), "\n")), "")
    return docs.join(removed, "doc_id", "left").select(
        *[F.when(F.col(gone).isNull(), F.col("text")).otherwise(cleaned).alias("text")
          if c == "text" else col(c) for c in docs.columns],
        F.coalesce(F.size(gone), F.lit(0)).alias("removed_lines"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of lines that earlier documents have."""
    return remove_repeated(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
