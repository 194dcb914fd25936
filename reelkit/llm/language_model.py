"""Language-model scores from a probabilistic suffix tree over words.

A context of up to ``DEPTH`` words is a state of the tree if it is frequent and its next words differ
enough from those after its shorter suffix.  Each token is predicted by the longest suffix that is a
state.  A state keeps the next words seen often after it; the probability that this leaves
goes to the next shorter state, and finally to word frequencies with one added to each count.

Every sequence with ``MIN_COUNT`` occurrences is in the tree, whatever the size of the corpus, so the tree
is a partitioned table.  A document's score is a sum over the sequences in it: each adds what it
changes in the score of its last word, and, as a state, what it leaves to shorter ones.  The most
common sequences are looked up in a copy on all executors, and the others by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm import packing
from reelkit.llm.common import Workspace, read_corpus
from reelkit.llm.hashing import join, mix, signed, tokens

DEPTH = 2
MIN_COUNT = 3
# Sequences that make up this share of all tokens are common: at most two million of each length.
COMMON_SHARE = 5e-7
# Size of a filter, in words of 64 bits.  A full one lets more rows through, but never loses any.
FILTER_WORDS = 1 << 21
# Bytes of text handled at once: each takes some twenty bytes of memory for every length.
CHUNK = 1 << 20
DISCOUNT = 0.5
# A state must shorten the code of its next words by so many nats for each of them.
MIN_GAIN = 1.0

END = mix(np.array([1], np.uint64))[0]


def with_end(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the end token to every row."""
    n = len(rows) - 1
    return np.insert(hashes, rows[1:], END), rows + np.arange(n + 1)


def sequences(hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: the row and hash of every sequence, and the hashes without its last and first word."""
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    yield row, hashes, np.stack([hashes, hashes])
    for _ in range(DEPTH):
        near = row[1:] == row[:-1]
        parts = np.stack([hashes[:-1][near], hashes[1:][near]])
        row, hashes = row[1:][near], join(*parts)
        yield row, hashes, parts


def filter_of(table: DataFrame) -> np.ndarray:
    """Two bits for every ``key`` of the table, by which ``passes`` knows it."""
    words = table.groupBy(F.col("key").bitwiseAND(F.lit(FILTER_WORDS - 1)).alias("at")).agg(
        F.expr("""bit_or(shiftleft(1L, cast(shiftrightunsigned(key, 58) AS INT))
                         | shiftleft(1L, cast(shiftrightunsigned(key, 52) & 63 AS INT)))""").alias("bits")).toArrow()
    bits = np.zeros(FILTER_WORDS, np.uint64)
    bits[words.column("at").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return bits


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that are not in the filter's table."""
    word = bits[keys & np.uint64(FILTER_WORDS - 1)]
    return (word >> (keys >> np.uint64(58)) & word >> (keys >> np.uint64(52) & np.uint64(63)) & np.uint64(1)) == 1


def count_words(docs: DataFrame) -> DataFrame:
    """Number of each token, by hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sums in gathered(
                with_end(hashes, rows)[0][None, :] for batch in batches
                for _, hashes, rows in tokens(batch.column("text"), chunk=CHUNK)):
            yield pa.RecordBatch.from_arrays([signed(keys[0]), sums], names=["key", "n"])

    return (docs.select("text").mapInArrow(count, "key BIGINT, n BIGINT")
            .groupBy("key").agg(F.sum("n").alias("n")))


def count_sequences(docs: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """key, context, suffix and n of the frequent sequences of a length; ``shorter`` has those one word shorter."""
    shared = docs.sparkSession.sparkContext.broadcast(filter_of(shorter))

    def occurrences(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, hashes, rows in tokens(batch.column("text"), chunk=CHUNK):
            *_, (_, _, parts) = islice(sequences(*with_end(hashes, rows)), length)
            # A sequence is frequent only if it is so without its first and without its last word.
            yield parts[:, passes(shared.value, parts[0]) & passes(shared.value, parts[1])]

    parts = packing.part_count(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sums in gathered(x for batch in batches for x in occurrences(batch)):
            yield packing.dealt(packing.part_of(join(*keys), parts), *keys, sums)

    def add_up(part: pa.Table) -> pa.Table:
        context, suffix, n = packing.gathered(part, np.uint64, np.uint64, np.int64)
        keys, n = _count(np.stack([context, suffix]), n)
        keys, n = keys[:, n >= MIN_COUNT], n[n >= MIN_COUNT]
        return pa.table([signed(join(*keys)), *map(signed, keys), n], names=["key", "context", "suffix", "n"])

    return (docs.select("text").mapInArrow(count, packing.schema(3)).groupBy("part")
            .applyInArrow(add_up, "key BIGINT, context BIGINT, suffix BIGINT, n BIGINT"))


def gathered(parts: Iterator[np.ndarray], most: int = 1 << 20,
             ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count equal columns of the arrays, giving out sums whenever ``most`` columns are held."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for part in parts:
        held.append(_count(part, np.ones(part.shape[1], np.int64)))
        size += len(held[-1][1])
        if size > most:
            merged = _merge(held)
            held, size = [merged], len(merged[1])
            if size > most // 2:
                yield merged
                held, size = [], 0
    if held:
        yield _merge(held)


def _merge(held):
    return _count(np.concatenate([k for k, _ in held], axis=1), np.concatenate([n for _, n in held]))


def _count(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(n):
        return keys, n
    joint = keys[0] if len(keys) == 1 else join(keys[0], keys[1])
    order = np.argsort(joint)
    joint = joint[order]
    first = np.flatnonzero(np.concatenate([[True], joint[1:] != joint[:-1]]))
    return keys[:, order[first]], np.add.reduceat(n[order], first)


def fit(train: DataFrame, kept: Workspace) -> tuple[DataFrame, int, int]:
    """What each sequence adds to a score (key, n, base, gain, known), and the number of tokens and words.

    ``base`` is for the score by word frequencies, up to a constant for each token; ``known`` is 1 for words.
    """
    space = Workspace(train.sparkSession)
    words = space.stored(count_words(train), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    values = words.select("key", "n", F.log10(F.col("n") + 1).alias("base"), F.lit(0.0).alias("gain"),
                          F.lit(1).alias("known"))
    level = words.where(F.col("n") >= MIN_COUNT).select(
        "key", "n", F.log10((F.col("n") + 1) / (total + distinct + 1)).alias("score"))
    for length in range(2, DEPTH + 2):
        level, states = add_level(level, count_sequences(train, level, length), length, space)
        for part in (level, states):
            values = values.unionByName(part.select(
                "key", "n", F.lit(0.0).alias("base"), "gain", F.lit(0).alias("known")))
    values = values.where("known = 1 OR gain <> 0")
    tree = kept.stored(values.groupBy("key").agg(F.max("n").alias("n"), *[
        F.sum(c).alias(c) for c in ("base", "gain", "known")]), "tree")
    space.clear()
    return tree, total, distinct


def add_level(shorter: DataFrame, longer: DataFrame, length: int, space: Workspace) -> tuple[DataFrame, DataFrame]:
    """Score the last words of ``longer`` sequences, and find the contexts that are states.

    ``gain`` is what a sequence adds to the score of its last word, and a state to that of any next word.
    """
    rows = space.stored(longer.join(shorter.select(F.col("key").alias("context"), F.col("n").alias("times")), "context")
                        .join(shorter.select(F.col("key").alias("suffix"), F.col("score").alias("before")), "suffix"),
                        f"sequences-{length}")
    contexts = rows.groupBy("context", "times").agg(F.sum("n").alias("kept"), F.count("*").alias("kinds")).select(
        "context", "kinds", (F.col("times") - F.col("kept")).alias("left"),
        ((F.col("times") - F.col("kept") + DISCOUNT * F.col("kinds")) / F.col("times")).alias("reserve"))
    after = F.log10((F.col("n") - DISCOUNT) / F.col("times") + F.col("reserve") * F.pow(F.lit(10.0), "before"))
    rows = rows.join(contexts, "context").withColumn("after", after)
    states = space.stored(rows.groupBy("context", "times", "kinds", "left", "reserve").agg(
        F.sum(F.col("n") * (F.col("after") - F.col("before"))).alias("shorter")).where(
        F.col("shorter") * float(np.log(10)) + F.col("left") * F.log("reserve") > MIN_GAIN * F.col("kinds")).select(
        F.col("context").alias("key"), F.col("times").alias("n"), F.log10("reserve").alias("gain")), f"states-{length}")
    scored = rows.join(states.select(F.col("key").alias("context"), "gain"), "context", "left")
    return space.stored(scored.select(
        "key", "n", F.when(F.col("gain").isNull(), F.col("before")).otherwise(F.col("after")).alias("score"),
        F.coalesce(F.col("after") - F.col("before") - F.col("gain"), F.lit(0.0)).alias("gain")), f"level-{length}"), states


def looked_up(requests: DataFrame, tree: DataFrame) -> DataFrame:
    """Sums of the tree's values over the ``rest`` (keys) of each ``row``, where any is in the tree."""
    parts = packing.part_count(tree.sparkSession)
    names = ("base", "gain", "known")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("rest").flatten().to_numpy().view(np.uint64)
            rows = np.repeat(batch.column("row").to_numpy(), np.diff(batch.column("rest").offsets.to_numpy()))
            order = np.argsort(keys)
            keys, rows = keys[order], rows[order]
            yield packing.dealt(packing.part_of(keys, parts), keys, rows)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            order = np.argsort(keys)
            yield packing.dealt(packing.part_of(keys[order], parts), keys[order],
                                *[batch.column(c).to_numpy()[order] for c in names])

    def answer(asked: pa.Table, part: pa.Table) -> pa.Table:
        keys, rows = packing.gathered(asked, np.uint64, np.int64)
        known, *values = packing.gathered(part, np.uint64, *[np.float64] * len(names))
        order = np.argsort(known)
        at = np.searchsorted(known[order], keys)
        hit = at < len(known)
        hit[hit] = known[order[at[hit]]] == keys[hit]
        rows, index = np.unique(rows[hit], return_inverse=True)
        sums = [np.bincount(index, x[order[at[hit]]], len(rows)) for x in values]
        # Back to where the rows came from.
        return pa.Table.from_batches([packing.dealt(rows >> 33, rows, *sums)])

    def add_up(part: pa.Table) -> pa.Table:
        rows, *sums = packing.gathered(part, np.int64, *[np.float64] * len(names))
        rows, index = np.unique(rows, return_inverse=True)
        return pa.table([rows, *[np.bincount(index, x, len(rows)) for x in sums]],
                        names=["row", *[f"rest_{c}" for c in names]])

    tree = tree.select("key", *[F.col(c).cast("double").alias(c) for c in names]).mapInArrow(spread, packing.schema(4))
    return (requests.mapInArrow(ask, packing.schema(2)).groupBy("part").cogroup(tree.groupBy("part"))
            .applyInArrow(answer, packing.schema(4)).groupBy("part")
            .applyInArrow(add_up, "row BIGINT, " + ", ".join(f"rest_{c} DOUBLE" for c in names)))


def score_documents(docs: DataFrame, train: DataFrame, key: str = "doc_id") -> DataFrame:
    """Score every row of ``docs`` (text and ``key``) by a tree over ``train``.

    Rows without a key and rows that repeat one are scored each on their own.  Returns the key, n_tokens, n_known (tokens seen in training), train_tokens, base_score and
    score (log10 probabilities by word frequencies alone and by the tree).  Null
    texts are like empty ones: only the end token.
    """
    space = Workspace(docs.sparkSession)
    tree, total, distinct = fit(train, space)
    common = F.col("n") >= COMMON_SHARE * total
    top = tree.where(common).toArrow()
    keys = top.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    sums = np.stack([top.column(c).to_numpy()[order] for c in ("base", "gain", "known")])
    shared = docs.sparkSession.sparkContext.broadcast((keys[order], sums, filter_of(tree.where(~common))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values, others = shared.value
        for batch in batches:
            for first, hashes, rows in tokens(batch.column("text"), chunk=CHUNK):
                hashes, rows = with_end(hashes, rows)
                size = len(rows) - 1
                result, rest = np.zeros((3, size)), []
                for row, found, _ in sequences(hashes, rows):
                    at = np.minimum(np.searchsorted(known, found), max(0, len(known) - 1))
                    hit = known[at] == found if len(known) else np.zeros(len(found), bool)
                    for i in range(3):
                        result[i] += np.bincount(row[hit], values[i, at[hit]], size)
                    other = ~hit & passes(others, found)
                    rest.append((row[other], found[other]))
                row, found = map(np.concatenate, zip(*rest))
                ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=size))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(key).slice(first, size), pa.array(np.diff(rows)), *map(pa.array, result),
                    pa.ListArray.from_arrays(ends, signed(found[np.argsort(row, kind="stable")]))],
                    names=[key, "n_tokens", "base", "gain", "known", "rest"])

    kind = docs.schema[key].dataType.simpleString()
    scores = space.stored(docs.select(key, "text").mapInArrow(
        score, f"`{key}` {kind}, n_tokens BIGINT, base DOUBLE, gain DOUBLE, known DOUBLE, rest ARRAY<BIGINT>")
        .withColumn("row", F.monotonically_increasing_id()), "partial-scores")
    rest = looked_up(scores.select("row", "rest"), tree.where(~common))
    base, gain, seen = (F.col(c) + F.coalesce(f"rest_{c}", F.lit(0)) for c in ("base", "gain", "known"))
    base = base - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return scores.join(rest, "row", "left").select(
        key, "n_tokens", seen.cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"), (base + gain).alias("score"))


def held_out(key: Column) -> Column:
    return F.crc32(key.cast("string")) % 7 == 2


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model of six sevenths of them."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    scores = score_documents(docs, docs.where(~held_out(F.col("doc_id"))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         *[c for c in scores.columns if c != "doc_id"])
