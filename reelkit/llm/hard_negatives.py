"""Hard negatives: rows of another label that score almost as high with an anchor as its positives do.

A threshold join by inverted index.  Each task keeps its rows by dimension, the most telling dimensions first.  At a
threshold t, a row is left out of the index from the dimension on where the norm of what is left, times that
of the anchor, falls below t: these dimensions alone cannot lift a score to t.  Partial scores are
summed over the index, pairs that cannot reach t with all that is left are dropped, and the others get
their exact score.  If an anchor's windows are not full yet, its threshold is lowered, and the
sums go on from where they stopped.

Anchors are handled in blocks of bounded size, each against all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.llm.common import stored
from reelkit.operators.topk import top_k_per_group

# Components are rounded down to multiples of 1 / STEPS, so scores are whole numbers in any order of addition.
STEPS = 256
POSITIVES, NEGATIVES = 5, 5
# A negative scores at least this share (in percent) of its positive, and at most as much.
LEAST_PERCENT = 80
# Numbers in a block of anchors, which bounds what is broadcast.
BLOCK_NUMBERS = 1 << 21
# Anchors compared at once, and dimensions summed at once.
TILE, CHUNK = 256, 8
# Thresholds as shares of the highest possible score, from the first to the last.
LADDER = (0.9, 0.7, 0.5, 0.35, 0.2, 0.1, 0.0, -1.0)

FOUND = "anchor INT, goal INT, id BIGINT, score BIGINT"


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers; a shorter vector counts as if zeros followed."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = np.floor(
        STEPS * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return rows


def left_norms(rows: np.ndarray) -> np.ndarray:
    """Norm of each row from every chunk of dimensions on, and 0 at the end."""
    squares = np.add.reduceat(rows ** 2, np.arange(0, rows.shape[1], CHUNK), axis=1)
    return np.sqrt(np.pad(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1)))) * (1 + 1e-9)


class Search:
    """The best rows for each goal of some anchors: a range of scores, of rows with or without the anchor's label."""

    def __init__(self, ids, labels, rows, low, high, same: bool, k: int):
        self.ids, self.labels, self.low, self.high, self.same, self.k = ids, labels, low, high, same, k
        # The same order of dimensions everywhere; the first ones weigh most among the anchors.
        self.order = np.argsort(-(rows ** 2).sum(axis=0), kind="stable")
        self.rows = rows[:, self.order]
        self.norms = left_norms(self.rows)
        self.score = np.full((*low.shape, k), -np.inf)
        self.found = np.full((*low.shape, k), np.iinfo(np.int64).max)

    def limits(self, tile: np.ndarray) -> np.ndarray:
        """The score below which a row can no longer enter any goal of each anchor."""
        return np.maximum(self.low[tile], self.score[tile, :, -1]).min(axis=1, initial=np.inf)

    def add(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        rows = rows[:, self.order]
        norms = left_norms(rows)
        for first in range(0, len(self.ids), TILE):
            self.join(np.arange(first, min(first + TILE, len(self.ids))), ids, labels, rows, norms)

    def join(self, tile, ids, labels, rows, norms) -> None:
        passed = (self.labels[tile, None] == labels) != self.same
        passed |= self.ids[tile, None] == ids
        sums = np.zeros(passed.shape)
        depth = np.zeros(len(ids), np.int64)  # chunks of each row summed so far
        reach = self.norms[tile, 0] * norms[:, 0].max(initial=0)
        live = np.arange(len(tile))
        for step in LADDER:
            limit = np.maximum(self.limits(tile[live]), step * reach[live])
            longest = self.norms[tile[live]].max(axis=0, initial=0)
            for chunk in range(norms.shape[1] - 1):
                index = np.flatnonzero((depth == chunk) & (norms[:, chunk] * longest[chunk] >= limit.min()))
                if len(index):
                    own = slice(chunk * CHUNK, (chunk + 1) * CHUNK)
                    sums[np.ix_(live, index)] += self.rows[tile[live], own] @ rows[index, own].T
                    depth[index] = chunk + 1
            left = self.norms[tile[live]][:, depth] * norms[np.arange(len(ids)), depth]
            partial = sums[live]
            open_ = ~passed[live] & (partial + left >= limit[:, None])
            open_ &= partial - left <= self.high[tile[live]].max(axis=1, initial=-np.inf)[:, None]
            a, b = np.nonzero(open_)
            passed[live[a], b] = True
            self.keep(tile[live], a, ids[b], np.einsum("ij,ij->i", self.rows[tile[live[a]]], rows[b]))
            live = live[self.limits(tile[live]) < limit]
            if not len(live):
                break

    def keep(self, tile, anchor, ids, scores) -> None:
        """Let rows with exact scores compete for the places of every goal."""
        goals = self.low.shape[1]
        for goal in range(goals):
            fit = (scores >= self.low[tile, goal][anchor]) & (scores <= self.high[tile, goal][anchor])
            who = np.concatenate([np.repeat(np.arange(len(tile)), self.k), anchor[fit]])
            score = np.concatenate([self.score[tile, goal].ravel(), scores[fit]])
            found = np.concatenate([self.found[tile, goal].ravel(), ids[fit]])
            order = np.lexsort((found, -score, who))
            starts = np.searchsorted(who[order], np.arange(len(tile)))
            best = order[starts[:, None] + np.arange(self.k)]
            self.score[tile, goal], self.found[tile, goal] = score[best], found[best]

    def results(self) -> pa.RecordBatch:
        anchor, goal, place = np.nonzero(np.isfinite(self.score))
        return pa.RecordBatch.from_arrays([
            pa.array(anchor, pa.int32()), pa.array(goal, pa.int32()), pa.array(self.found[anchor, goal, place]),
            pa.array(self.score[anchor, goal, place].astype(np.int64))], names=["anchor", "goal", "id", "score"])


def best_rows(vectors: DataFrame, anchors: tuple, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> DataFrame:
    """For each goal of each anchor the ``k`` highest scores in its range, by ``rank``; ties by the lesser id."""
    shared = vectors.sparkSession.sparkContext.broadcast((*anchors, low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(*shared.value, same, k)
        for batch in batches:
            search.add(batch.column("id").to_numpy(), batch.column("label").to_numpy(),
                       matrix(batch.column("vector"), search.rows.shape[1]))
        yield search.results()

    found = vectors.mapInArrow(run, FOUND)
    best = stored(top_k_per_group(found, ["anchor", "goal"], [F.desc("score"), F.asc("id")], k), "best")
    shared.destroy()
    return best


def mine(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (id, label, vector) that ``is_anchor`` marks.

    An anchor's positives are the five other rows of its label with the highest scores (inner products of
    the rounded vectors).  For each, the result has the five highest-scoring rows of other labels from 80% of the
    positive's score up to that score: anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Fewer are returned where fewer fit, none if the positive's score is negative.

    Ties go to the lesser id.  Rows without an id, label or vector, or with a null or non-finite component, take no
    part; a row is never compared with rows of its own id.  Repeated rows count each time.  An empty
    table gives an empty result.  Scores are exact up to 2**53.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & sound)
    usable = usable.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    anchors = usable.where(is_anchor)
    width = usable.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    width = max(width, 1)
    blocks = -(-anchors.count() * width // BLOCK_NUMBERS)
    mined = []
    for block in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if table.num_rows:
            mined.append(mine_block(usable, table, width))
    if not mined:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id BIGINT, positive_id BIGINT, rank INT, negative_id BIGINT, positive_score BIGINT, "
                "negative_score BIGINT")
    return reduce(DataFrame.unionByName, mined)


def mine_block(vectors: DataFrame, table: pa.Table, width: int) -> DataFrame:
    ids, labels, rows = [table.column(c).combine_chunks() for c in ("id", "label", "vector")]
    anchors = ids.to_numpy(), labels.to_numpy(), matrix(rows, width)
    everything = np.full((len(ids), 1), np.inf)
    positives = best_rows(vectors, anchors, -everything, everything, True, POSITIVES)
    # As many rows as the block has anchors, times POSITIVES.
    found = positives.select("anchor", "rank", "score").toArrow()
    score = np.full((len(ids), POSITIVES), np.nan)
    score[found.column("anchor").to_numpy(), found.column("rank").to_numpy() - 1] = found.column("score").to_numpy()
    low = np.where(np.isnan(score), np.inf, np.ceil(LEAST_PERCENT * score / 100))
    high = np.where(np.isnan(score), -np.inf, score)
    negatives = best_rows(vectors, anchors, low, high, False, NEGATIVES)
    names = vectors.sparkSession.createDataFrame(
        pa.table({"anchor": pa.array(np.arange(len(ids)), pa.int32()), "anchor_id": ids}))
    positives = positives.select("anchor", (F.col("rank") - 1).alias("goal"), F.col("id").alias("positive_id"),
                                 F.col("score").alias("positive_score"))
    return (negatives.join(positives, ["anchor", "goal"]).join(F.broadcast(names), "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
