"""Sharding: contiguous shards whose largest size is as small as possible."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.llm.common import col, read_corpus, unused

GROUPS = 1 << 16
CELLS_PER_SHARD = 1 << 10


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity at which ``shards`` contiguous runs hold all ordered ``sizes``."""
    ends = np.cumsum(sizes)
    low, high = int(sizes.max(initial=0)), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(ends, middle, shards + 1)) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def greedy_cuts(ends: np.ndarray, capacity: int, limit: int) -> list[int]:
    """End index of each run when every run takes all that fits; stops after ``limit`` runs."""
    cuts, at = [], 0
    while at < len(ends) and len(cuts) < limit:
        before = int(ends[at - 1]) if at else 0
        at = int(np.searchsorted(ends, before + capacity, side="right"))
        cuts.append(at)
    return cuts


def assign_groups(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every group of the ordered ``sizes``.

    A group above an even share of what is left fills a shard alone, since it
    alone would set the capacity; the others are cut contiguously at the
    smallest feasible capacity.
    """
    shard_of = np.zeros(len(sizes), dtype=np.int32)
    rest = np.ones(len(sizes), dtype=bool)
    first = 0
    for group in np.argsort(-sizes, kind="stable")[:shards - 1]:
        if sizes[group] * (shards - first) <= sizes[rest].sum():
            break
        shard_of[group], rest[group] = first, False
        first += 1
    left = sizes[rest]
    if len(left):
        cuts = greedy_cuts(np.cumsum(left), smallest_capacity(left, shards - first), len(left))
        shard_of[rest] = first + np.searchsorted(cuts, np.arange(len(left)), side="right")
    return shard_of


def shard_documents(docs: DataFrame, shards: int, size: str, group: str, key: str) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    Rows that agree in ``group`` stay together.  Groups are hashed into a fixed
    number of ordered atoms, so the search for the capacity sees 65,536
    sizes whatever the number of rows.  Slots are numbered in small cells of a
    shard, which also splits a group of many copies over tasks.

    Null sizes count as 0, nulls in ``group`` form one group, repeated rows
    get slots of their own, an empty table gives an empty result, and columns
    named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("shard", "slot")])
    atom, cell, start = unused(docs, "atom", "cell", "start")
    spark = docs.sparkSession
    placed = docs.withColumn(atom, F.pmod(F.xxhash64(col(group)), F.lit(GROUPS)).cast("int"))
    sizes = np.zeros(GROUPS, dtype=np.int64)
    for number, total in placed.groupBy(atom).agg(
            F.coalesce(F.sum(col(size)), F.lit(0)).cast("long")).collect():
        sizes[number] = total
    atoms = spark.createDataFrame(
        list(enumerate(assign_groups(sizes, shards).tolist())), f"`{atom}` INT, shard INT")
    placed = (placed.join(F.broadcast(atoms), atom)
              .withColumn(cell, F.pmod(F.xxhash64(col(key)), F.lit(CELLS_PER_SHARD))))
    before = (Window.partitionBy("shard").orderBy(cell)
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (placed.groupBy("shard", cell).agg(F.count("*").alias(start))
              .withColumn(start, F.coalesce(F.sum(start).over(before), F.lit(0))))
    inside = Window.partitionBy("shard", cell).orderBy(col(key))
    return (placed.withColumn("slot", F.row_number().over(inside).cast("long"))
            .join(F.broadcast(starts), ["shard", cell])
            .withColumn("slot", F.col("slot") - 1 + F.col(start))
            .select(*[col(c) for c in docs.columns], "shard", "slot"))


def shard_texts(docs: DataFrame, shards: int) -> DataFrame:
    """Shard ``docs`` (doc_id, text and others) by the bytes of their texts, plus one for a separator."""
    size, text_hash = unused(docs, "size", "text_hash")
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.withColumns({size: F.octet_length(text) + 1, text_hash: F.xxhash64(text)})
    return shard_documents(sized, shards, size, text_hash, "doc_id").drop(size, text_hash)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 16 shards of nearly equal bytes, equal texts together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return shard_documents(docs, 16, "size", "text_hash", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
