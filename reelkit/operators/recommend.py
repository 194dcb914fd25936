"""Top-k recommendation of unseen items from an MLlib ALS model.

Users and items are dealt to blocks, and every block of users meets every
block of items once.  A block's scores are one matrix product; the items that a
user has seen are struck out before the best ``k`` are picked, so only ``k`` rows
per user and block of items leave it, however much a user has seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import materialize

INT_MAX = 2**31 - 1
NUMBER_PARTS = 1024
USERS_PER_BLOCK = 1 << 14
ITEMS_PER_BLOCK = 1 << 17
# Scores held at once, and size of the groups of items of which first only the best score is looked at.
SCORES = 1 << 22
GROUP = 32


def number_ids(df: DataFrame, folder: str, *cols: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """``df`` with ids that ALS accepts, and the tables (number, id) of the columns that had to be numbered.

    ALS takes ids from 0 to 2^31 - 1.  A column with others gets numbers
    instead: ids are dealt to ``NUMBER_PARTS`` parts by hash and counted in
    each, so no task sees them all.  The numbers are written below
    ``folder``, since a saved model is of no use without them, and so are
    the numbered rows.
    """
    r = df.agg(*[F.min(c).alias(f"{c}_lo") for c in cols],
               *[F.max(c).alias(f"{c}_hi") for c in cols]).first()
    numbers = {}
    for c in cols:
        lo, hi = r[f"{c}_lo"], r[f"{c}_hi"]
        if lo is None or (lo >= 0 and hi <= INT_MAX):
            continue
        part = F.pmod(F.xxhash64("id"), F.lit(NUMBER_PARTS))
        w = Window.partitionBy("part").orderBy("id")
        ids = df.select(F.col(c).alias("id")).distinct().withColumn("part", part)
        numbers[c] = materialize(ids.select(
            ((F.row_number().over(w) - 1).cast("bigint") * NUMBER_PARTS + F.col("part")).alias("number"), "id"),
            f"{folder}/{c}")
        df = (df.join(numbers[c].withColumnRenamed("id", c), c)
              .withColumn(c, F.col("number")).drop("number"))
    return materialize(df, f"{folder}/rows") if numbers else df, numbers


def original_ids(df: DataFrame, numbers: dict[str, DataFrame]) -> DataFrame:
    """``df`` with the ids that ``number_ids`` replaced."""
    columns = df.columns
    for c, ids in numbers.items():
        df = df.join(ids.withColumnRenamed("number", c), c).withColumn(c, F.col("id")).drop("id")
    return df.select(*columns)


def best_unseen(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores of every row (all, if fewer), in no order."""
    n = scores.shape[1]
    if n > 2 * (k + 1) * GROUP:
        # The best k lie in the k groups with the largest maxima, or in the few columns after the groups.
        groups = n // GROUP
        largest = scores[:, :groups].copy()
        for first in range(groups, GROUP * groups, groups):
            np.maximum(largest, scores[:, first:first + groups], out=largest)
        top = np.argpartition(-largest, k - 1, axis=1)[:, :k]
        at = (top[:, :, None] + groups * np.arange(GROUP)).reshape(len(scores), -1)
        rest = np.broadcast_to(np.arange(GROUP * groups, n), (len(scores), n - GROUP * groups))
        at = np.concatenate([at, rest], axis=1)
        return np.take_along_axis(at, best_unseen(np.take_along_axis(scores, at, axis=1), k), axis=1)
    if n <= k:
        return np.broadcast_to(np.arange(n), scores.shape)
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def recommend_unseen(model: ALSModel, seen: DataFrame, k: int, user: str, item: str) -> DataFrame:
    """Up to ``k`` unseen items per user of the model: (user, item, rank, score)."""
    user_blocks = -(-model.userFactors.count() // USERS_PER_BLOCK)
    item_blocks = -(-model.itemFactors.count() // ITEMS_PER_BLOCK)

    def block(c: str, n: int) -> F.Column:
        return F.pmod(F.xxhash64(c), F.lit(max(1, n))).cast("int")

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))

    known = seen.groupBy(F.col(user).cast("int").alias("id")).agg(
        F.collect_set(F.col(item).cast("int")).alias("seen"))
    users = (model.userFactors.join(known, "id", "left")
             .select("id", "features", F.coalesce("seen", F.array().cast("array<int>")).alias("seen"),
                     block("id", user_blocks).alias("ub"), every(item_blocks).alias("ib")))
    items = model.itemFactors.select("id", "features", block("id", item_blocks).alias("ib"),
                                     every(user_blocks).alias("ub"))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        left, right = left.combine_chunks(), right.combine_chunks().sort_by("id")
        ids, item_ids = left["id"].to_numpy(), right["id"].to_numpy()
        out = [np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32)]
        if len(ids) and len(item_ids):
            factors, item_factors = (t["features"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
                                     for t in (left, right))
            lists = left["seen"].combine_chunks()
            row, struck = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
            at = np.minimum(np.searchsorted(item_ids, struck), len(item_ids) - 1)
            here = item_ids[at] == struck
            row, at = row[here], at[here]
            step, found = max(1, SCORES // len(item_ids)), []
            for first in range(0, len(ids), step):
                scores = factors[first:first + step] @ item_factors.T
                low, high = np.searchsorted(row, [first, first + step])
                scores[row[low:high] - first, at[low:high]] = -np.inf
                top = best_unseen(scores, k)
                value = np.take_along_axis(scores, top, axis=1)
                kept = value > -np.inf
                found.append((np.repeat(ids[first:first + step], kept.sum(axis=1)), item_ids[top[kept]], value[kept]))
            out = [np.concatenate(x) for x in zip(*found)]
        return pa.table(out, names=["user", "item", "score"])

    found = (users.groupBy("ub", "ib").cogroup(items.groupBy("ub", "ib"))
             .applyInArrow(best, "user INT, item INT, score FLOAT"))
    w = Window.partitionBy("user").orderBy(F.desc("score"), F.asc("item"))
    return (found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("user").alias(user), F.col("item").alias(item), F.col("rank").cast("int"),
                    F.col("score").cast("double")))
