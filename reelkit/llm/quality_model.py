"""A quality classifier on random-indexing word vectors.

Texts are cut into pieces: runs of letters and digits, and runs of one punctuation mark.  Each piece has a
sparse random index vector, derived from its hash.  The vector of a frequent piece is the sum
of its neighbours' index vectors over the whole corpus, so pieces used alike have similar
vectors; any other piece counts by its index vector.  A document's features are the mean and spread of its vectors.  A network of two
layers turns them into a probability, and a temperature fitted on rows apart calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.common import read_corpus, stored
from reelkit.llm.hashing import BYTES, SPACES, mix, signed, tokens

WIDTH = 48
NONZERO = 4
REACH = 2
# Texts' pieces are turned into vectors in steps of so many, which bounds the memory.
STEP = 100_000
# A piece has a learned vector if it makes up this share of all pieces; hence at most 20,000 have.
MIN_SHARE = 5e-5
# The network is fitted on at most so many labelled documents, chosen by a hash of their id.
TRAINING_ROWS = 20_000
HIDDEN = 32

ALPHANUMERIC = ((BYTES >= 128) | ((BYTES >= 48) & (BYTES <= 57))
                | ((BYTES | 32) >= 97) & ((BYTES | 32) <= 122))
PIECES = np.where(SPACES, 0, np.where(ALPHANUMERIC, 1, BYTES)).astype(np.uint8)


def piece_counts(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, _ in tokens(batch.column("text"), PIECES, fold=False):
                pieces, n = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([signed(pieces), n], names=["piece", "n"])

    return (docs.select("text").mapInArrow(count, "piece BIGINT, n BIGINT")
            .groupBy("piece").agg(F.sum("n").alias("n")))


def index_entries(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the nonzero numbers in each piece's index vector."""
    draws = np.stack([mix(pieces + np.uint64(i + 1)) for i in range(NONZERO)], axis=1)
    return ((draws >> np.uint64(8)) % np.uint64(WIDTH)).astype(np.int64), np.where(draws & np.uint64(1), 1.0, -1.0)


def neighbour_sums(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """For each frequent piece (by place in ``frequent``), the sum of index vectors around it."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        sums = np.zeros(len(known) * WIDTH)
        for batch in batches:
            for _, hashes, rows in tokens(batch.column("text"), PIECES, fold=False):
                at = lookup(known, hashes)
                places, signs = index_entries(hashes)
                row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
                for step in range(1, REACH + 1):
                    left = np.flatnonzero(row[step:] == row[:-step])
                    for own, other in ((left, left + step), (left + step, left)):
                        own, other = own[at[own] >= 0], other[at[own] >= 0]
                        for i in range(NONZERO):
                            sums += np.bincount(at[own] * WIDTH + places[other, i], signs[other, i], len(sums))
        table = sums.reshape(-1, WIDTH)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.FixedSizeListArray.from_arrays(table[used].ravel(), WIDTH).cast(
                pa.list_(pa.float64()))], names=["place", "vector"])

    parts = docs.select("text").mapInArrow(gather, "place BIGINT, vector ARRAY<DOUBLE>")
    return parts.groupBy("place").agg(F.array(*[
        F.sum(F.get("vector", F.lit(i))) for i in range(WIDTH)]).alias("vector"))


def lookup(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


@dataclass
class WordVectors:
    pieces: np.ndarray
    vectors: np.ndarray

    def features(self, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Mean and mean square of the pieces' vectors, and the shares of distinct and of unlearned pieces."""
        lengths = np.diff(rows)
        row = np.repeat(np.arange(len(lengths)), lengths)
        out = np.zeros((len(lengths), 2 * WIDTH + 2))
        # Equal pieces of a row count together.
        pieces, place = np.unique(hashes, return_inverse=True)
        cells, times = np.unique(row * max(1, len(pieces)) + place, return_counts=True)
        owner, piece = np.divmod(cells, max(1, len(pieces)))
        for a in range(0, len(cells), STEP):
            own, n = owner[a:a + STEP], times[a:a + STEP, None]
            vectors, learned = self.of(pieces[piece[a:a + STEP]])
            first = np.flatnonzero(np.diff(own, prepend=-1))
            out[own[first]] += np.add.reduceat(np.hstack([
                vectors * n, vectors ** 2 * n, np.ones_like(n), n * ~learned[:, None]]), first)
        return out / np.maximum(lengths, 1)[:, None]

    def of(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The learned vector of each piece, or else its index vector, of length 1; which are learned."""
        at = lookup(self.pieces, pieces)
        learned = at >= 0
        vectors = np.zeros((len(pieces), WIDTH))
        places, signs = index_entries(pieces)
        for i in range(NONZERO):
            vectors[np.arange(len(pieces)), places[:, i]] += signs[:, i]
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
        vectors[learned] = self.vectors[at[learned]]
        return vectors, learned


def word_vectors(docs: DataFrame) -> WordVectors:
    """Vectors of all frequent pieces of ``docs``, of length 1."""
    counts = stored(piece_counts(docs), "piece-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") >= MIN_SHARE * total).select("piece").toArrow()
    pieces = np.sort(frequent.column("piece").to_numpy().view(np.uint64))
    vectors = np.zeros((len(pieces), WIDTH))
    sums = neighbour_sums(docs, pieces).toArrow()
    if len(sums):
        vectors[sums.column("place").to_numpy()] = np.array(sums.column("vector").to_pylist())
    return WordVectors(pieces, vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None])


@dataclass
class Network:
    """Features, standardised, through one hidden layer to a probability."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def train_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, rate: float = 3e-3,
                  decay: float = 1e-4) -> Network:
    """Fit by Adam on four fifths of the rows, then the temperature on the others.

    Without rows of both labels, the score is the share of label 1 (one half without rows).
    """
    rng = np.random.default_rng(0)
    share = (y.sum() + 1) / (len(y) + 2)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              np.zeros(HIDDEN), np.array(np.log(share / (1 - share)))]
    network = Network(x.mean(axis=0) if len(x) else np.zeros(x.shape[1]),
                      x.std(axis=0) + 1e-6 if len(x) else np.ones(x.shape[1]), layers)
    if len(np.unique(y)) < 2:
        return network
    apart = rng.random(len(y)) < 0.2
    fit_x, fit_y = (x[~apart] - network.centre) / network.scale, y[~apart]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(fit_y))
        for rows in np.array_split(order, max(1, len(order) // 128)):
            step += 1
            w1, b1, w2, b2 = layers
            hidden = np.tanh(fit_x[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-(hidden @ w2 + b2))) - fit_y[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - hidden ** 2)
            slopes = [fit_x[rows].T @ back + decay * w1, back.sum(axis=0),
                      hidden.T @ error + decay * w2, error.sum()]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                layers[i] = layers[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
        network.layers = layers
    if len(np.unique(y[apart])) == 2:
        logits = network.logits(x[apart])
        sign = np.where(y[apart] == 1, 1, -1)
        choices = np.geomspace(0.25, 8, 60)
        network.temperature = float(min(
            choices, key=lambda t: np.logaddexp(0, -sign * logits / t).mean()))
    return network


def add_features(docs: DataFrame, vectors: WordVectors, others: list[str]) -> DataFrame:
    """``features`` of every row's text, beside the columns ``others``."""
    return _per_text(docs, others, vectors, None, "features ARRAY<DOUBLE>")


def add_scores(docs: DataFrame, vectors: WordVectors, network: Network, others: list[str]) -> DataFrame:
    """``score`` of every row's text, beside the columns ``others``."""
    return _per_text(docs, others, vectors, network, "score DOUBLE")


def _per_text(docs, others, vectors, network, result):
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = shared.value
        for batch in batches:
            for first, hashes, rows in tokens(batch.column("text"), PIECES, fold=False):
                x = vectors.features(hashes, rows)
                value = pa.array(network.scores(x)) if network else pa.array(list(x))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(first, len(x)) for c in others] + [value],
                    names=[*others, result.split()[0]])

    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    return docs.select(*others, "text").mapInArrow(run, f"{kept}, {result}")


def held_out(key: Column) -> Column:
    return F.crc32(key.cast("string")) % 3 == 1


def fit(docs: DataFrame, labels: DataFrame) -> tuple[WordVectors, Network]:
    """Word vectors from all ``docs``, and a network from the rows that ``labels`` marks.

    ``labels`` has doc_id and quality (0 or 1).  Null labels are ignored; of a repeated doc_id,
    the larger label counts.
    """
    vectors = word_vectors(docs)
    marks = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(
        F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rows = add_features(docs.join(marks, "doc_id"), vectors, ["doc_id", "quality"]).orderBy(
        "doc_id").toArrow()
    x = np.array(rows.column("features").to_pylist()).reshape(len(rows), 2 * WIDTH + 2)
    return vectors, train_network(x, rows.column("quality").to_numpy().astype(float))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality for every document, learned from two thirds of the labels."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    vectors, network = fit(docs, labels)
    return add_scores(docs, vectors, network, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
