"""Near duplicates by weighted MinHash over word shingles, with hashed darts.

A document is a set of weighted elements: its shingles of five words, weighing as often as they occur.
Hashed darts fall on the regions of its elements, at random but equally in all documents.  Each
dart has a rank and a coordinate; the earliest dart of a coordinate is its value in the
signature.  Two documents share a value with a probability of their weighted Jaccard similarity.
Only about ``k log k`` darts are looked at, whatever the number of elements.

Documents that agree in a band of values become candidates, and an exact comparison follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.llm.common import col, read_corpus, stored, unused
from reelkit.llm.hashing import BASE, INVERSE, join, mix, powers, signed, tokens

SHINGLE = 5
BANDS, ROWS = 20, 6
SIMILARITY = 0.8
# Rounding errors must not turn a pair away before its exact comparison.
SLACK = 1e-6
# Rows handled at once, which bounds the number of darts in memory.
STEP = 2000

# Number of darts in a region of weight 1 and rank length 1: Poisson with mean 1, by its distribution.
DARTS = np.cumsum(np.exp(-1) / np.cumprod(np.maximum(1.0, np.arange(24))))


def uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)) * 2.0 ** -53


def numbered(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each item repeated ``counts`` times, and the number of each repetition from 0."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)


def elements(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit elements of each row, and where they start: every occurrence of a shingle is one.

    A row of fewer words than a shingle has a single one of all its words.
    """
    lengths = np.diff(rows)
    counts = np.where(lengths > 0, np.maximum(lengths - SHINGLE + 1, 1), 0)
    index, offset = numbered(counts)
    at = rows[index] + offset
    shingles = hashes[at].copy()
    for i in range(1, SHINGLE):
        inside = at + i < rows[index + 1]
        shingles[inside] = join(shingles[inside], hashes[at[inside] + i])
    order = np.lexsort((shingles, index))
    ordered = shingles[order]
    fresh = np.ones(len(ordered), bool)
    fresh[1:] = (ordered[1:] != ordered[:-1]) | (index[order][1:] != index[order][:-1])
    place = np.arange(len(ordered))
    occurrence = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return mix(ordered + occurrence.astype(np.uint64)), np.concatenate([[0], np.cumsum(counts)])


def signatures(units: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A value for each of the BANDS * ROWS coordinates of every row; no row may be empty."""
    k = BANDS * ROWS
    values = np.zeros((len(rows) - 1, k), np.uint64)
    pending = np.arange(len(rows) - 1)
    darts = k * np.log(k) + 2 * k
    while len(pending):
        weights = np.diff(rows)[pending]
        limit = darts / weights
        owner, offset = numbered(weights)
        unit = units[rows[pending][owner] + offset]
        region, rank = numbered(np.ceil(limit).astype(np.int64)[owner])
        seed = mix(unit[region] + rank.astype(np.uint64) * np.uint64(BASE))
        hit, number = numbered(np.searchsorted(DARTS, uniform(seed), side="right"))
        dart = mix(seed[hit] + (number + 1).astype(np.uint64))
        time = rank[hit] + uniform(dart)
        row = owner[region[hit]]
        early = time <= limit[row]
        dart, time, row = dart[early], time[early], row[early]
        slot = row * k + (mix(dart) % np.uint64(k)).astype(np.int64)
        order = np.argsort(-time, kind="stable")
        table = np.zeros(len(pending) * k, np.uint64)
        table[slot[order]] = dart[order]  # the earliest is written last
        table = table.reshape(-1, k)
        values[pending] = table
        pending = pending[(table == 0).any(axis=1)]
        darts *= 2  # a coordinate without a dart: look further
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    values = values.reshape(len(values), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
    for i in range(ROWS):
        keys = join(keys, values[:, :, i])
    return keys


def sign(docs: DataFrame) -> DataFrame:
    """doc_id, ``text_hash`` of the word sequence, number of elements and band keys, where a row has words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, rows in tokens(batch.column("text")):
                for a in range(0, len(rows) - 1, STEP):
                    own = rows[a:a + STEP + 1]
                    full = np.flatnonzero(np.diff(own))
                    if not len(full):
                        continue
                    part, own = hashes[own[0]:own[-1]], own - own[0]
                    starts = own[:-1][full]
                    sums = np.add.reduceat(part * powers(BASE, len(part)), starts)
                    text_hash = mix(sums * powers(INVERSE, len(part))[starts] + np.diff(own)[full].astype(np.uint64))
                    # Copies within the step share one signature.
                    _, kept, same = np.unique(text_hash, return_index=True, return_inverse=True)
                    chosen = full[kept]
                    index, offset = numbered(np.diff(own)[chosen])
                    units, ends = elements(part[own[chosen][index] + offset],
                                           np.concatenate([[0], np.cumsum(np.diff(own)[chosen])]))
                    keys = band_keys(signatures(units, ends))[same]
                    yield pa.RecordBatch.from_arrays([
                        batch.column("doc_id").take(pa.array(first + a + full)),
                        signed(text_hash), np.diff(ends)[same],
                        pa.ListArray.from_arrays(np.arange(len(full) + 1, dtype=np.int32) * BANDS,
                                                 signed(np.ascontiguousarray(keys).ravel()))],
                        names=["doc_id", "text_hash", "weight", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id BIGINT, text_hash BIGINT, weight BIGINT, bands ARRAY<BIGINT>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id and its unit elements."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, rows in tokens(batch.column("text")):
                units, ends = elements(hashes, rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(ends) - 1),
                    pa.ListArray.from_arrays(ends.astype(np.int32), signed(units))],
                    names=["doc_id", "units"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id BIGINT, units ARRAY<BIGINT>")


def components(edges: DataFrame) -> DataFrame:
    """The smallest id connected to each id of ``edges`` (a, b), as (id, root).

    Alternates between linking every larger neighbour and every smaller neighbour
    to the smallest one, until all edges point to a root.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a <> b").distinct()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = edges.distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(
            edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        state = now


def with_hubs(members: DataFrame) -> DataFrame:
    """Each text beside the ``hub`` of each of its buckets: (id, hub), without repeats.

    ``members`` has key and id.  The hub of a bucket is the text that shares most buckets with
    others, the likely origin of a group of copies.  Buckets of one text are left out.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    crowded = stored(members.join(sizes, "key"), "crowded")
    shared = crowded.groupBy("id").agg(F.sum("size").alias("shared"))
    ranked = crowded.join(shared, "id")
    hubs = ranked.groupBy("key").agg(F.min(F.struct(-F.col("shared"), "id"))["id"].alias("hub"))
    return stored(ranked.join(hubs, "key").where("id <> hub").select("id", "hub").distinct(), "hubs")


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Similarity of each (id, hub), and the elements that only one of them has."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("hub"), F.col("units").alias("theirs")), "hub")
            .join(sets.select(F.col("doc_id").alias("id"), F.col("units").alias("own")), "id"))
    common = F.size("own") - F.size("added")
    return (both.withColumn("added", F.array_except("own", "theirs"))
            .withColumn("dropped", F.array_except("theirs", "own"))
            .select("id", "hub", "added", "dropped", common.alias("common"),
                    (common / (F.size("theirs") + F.size("added"))).alias("similarity")))


def similar(tested: DataFrame) -> DataFrame:
    return tested.where(F.col("similarity") >= SIMILARITY).select(F.col("id").alias("a"), F.col("hub").alias("b"))


def classes_of(ids: DataFrame, links: DataFrame) -> DataFrame:
    """The ``root`` of every id: the least id that ``links`` connect to it, or itself."""
    return stored(ids.select(F.col("doc_id").alias("id")).join(components(links), "id", "left")
                  .select("id", F.coalesce("root", "id").alias("root")), "roots")


def missed_pairs(tested: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs (id, hub) of texts in different classes, beside the same hub, that can still be similar.

    Write x' for the elements in which x differs from the hub, and r for (1 - s) / (1 + s), where s is
    the similarity required.  Then x and y are similar if x' and y' differ in at most r * (|x| + |y|)
    elements, so x' and y' share at least (|x'| + |y'| - r * (|x| + |y|)) / 2.  With the elements of
    all x' in one order, the rarest first, the first shared one must come early enough in both to
    leave room for the others.  Edits are mostly rare, so few pairs pass, even in a large group.

    ``far`` and ``near`` bound that place before the other text is known, for the text that differs more
    from the hub and for the one that differs less.  If the hub links y, it does not link x.
    """
    ratio = (1 - SIMILARITY) / (1 + SIMILARITY)
    size, differs = F.col("common") + F.size("added"), F.size("added") + F.size("dropped")
    hub_size = F.col("common") + F.size("dropped")
    reach = size * (1 - SIMILARITY) / SIMILARITY
    linked = F.col("similarity") >= SIMILARITY
    least = F.greatest(differs - reach / 2, F.when(linked, (differs + ratio * (hub_size - size)) / 2))
    loose = tested.where(~linked).select("hub").distinct()
    marks = stored(tested.join(loose, "hub", "left_semi").join(roots, "id").select(
        "hub", "id", "root", size.alias("size"), differs.alias("differs"),
        (reach + 1 + SLACK).alias("far"), (differs - least + 1 + SLACK).alias("near"),
        F.explode(F.concat("added", "dropped")).alias("mark")), "marks")
    shared = marks.groupBy("hub", "mark").agg(
        F.count("*").alias("times"), (F.min("root") < F.max("root")).alias("apart")).where("times > 1")
    own = Window.partitionBy("hub", "id")
    # The elements that no other text shares come first, and are only counted.
    place = F.col("differs") - F.count("*").over(own) + F.row_number().over(own.orderBy("times", "mark"))
    early = stored(marks.join(shared, ["hub", "mark"]).withColumn("place", place)
                   .where("apart AND place <= greatest(far, near)")
                   .withColumn("most", F.col("differs") - 2 * F.col("place") + 2 + ratio * F.col("size") + SLACK)
                   .withColumn("least", F.col("differs") - ratio * F.col("size"))
                   .select("hub", "mark", "id", "root", "differs", "place", "far", "near", "most", "least"),
                   "early")
    x, y = early.where("place <= far").alias("x"), early.where("place <= near").alias("y")
    return x.join(y, F.expr("""x.hub = y.hub AND x.mark = y.mark AND x.root <> y.root
                               AND x.differs >= y.differs AND x.most >= y.least AND y.most >= x.least""")
                  ).select(F.col("x.id").alias("id"), F.col("y.id").alias("hub")).distinct()


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id, ``text_id`` and ``class_id`` for every row of ``docs`` (doc_id, text).

    ``text_id`` is the least doc_id with the same words, ``class_id`` the least in the class of
    texts linked by a similarity of 0.8 or more, directly or through others.  A row without
    words is a class of its own, null texts too.  Repeated rows get equal results.

    Every text is compared with one hub in each bucket, not with every other text, so a group of
    thousands of copies costs about one comparison for each.  Of the other pairs in a bucket,
    those in one class need no comparison, and ``missed_pairs`` finds all that can be similar.
    """
    signed_docs = stored(sign(docs), "signatures")
    texts = stored(signed_docs.groupBy("text_hash", "weight").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "texts")
    pairs = with_hubs(texts.select("id", F.explode("bands").alias("key")))
    ids = pairs.select("id").union(pairs.select("hub")).distinct().withColumnRenamed("id", "doc_id")
    # The ids grow with the corpus, so they are not broadcast at any size.
    sets = stored(shingle_sets(docs.join(ids.hint("merge"), "doc_id", "left_semi")
                               .dropDuplicates(["doc_id"])), "sets")
    tested = stored(compared(pairs, sets), "compared")
    links = similar(tested)
    missed = stored(missed_pairs(tested, classes_of(ids, links)), "missed")
    links = stored(links.unionByName(similar(compared(missed, sets))), "similar")
    roots = classes_of(ids, links)
    text_ids = texts.select("text_hash", "weight", F.col("id").alias("text_id")).join(
        roots.withColumnRenamed("id", "text_id"), "text_id", "left")
    classes = signed_docs.select("doc_id", "text_hash", "weight").distinct().join(
        text_ids, ["text_hash", "weight"]).select(
        F.col("doc_id"), "text_id", F.coalesce("root", "text_id").alias("class_id"))
    return docs.select("doc_id").join(classes, "doc_id", "left").select(
        "doc_id", F.coalesce("text_id", "doc_id").alias("text_id"),
        F.coalesce("class_id", "doc_id").alias("class_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the least doc_id of every class of near duplicates, with all its columns.

    Rows that repeat a doc_id are copies too: one of them stays.  Every row without a doc_id counts as
    a document of its own, under a large random id; the result has it without an id again.
    """
    nameless, = unused(docs, "nameless")
    number = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 2) + F.lit(1 << 62)
    # Written once, so that each row keeps its id.
    added = stored(docs.where("doc_id IS NULL").withColumn("doc_id", number), "nameless")
    named = docs.where("doc_id IS NOT NULL").withColumn(nameless, F.lit(False)).unionByName(
        added.withColumn(nameless, F.lit(True)))
    kept = near_duplicate_classes(named).where("doc_id = class_id").select("doc_id").distinct()
    return named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(
        *[F.when(~col(nameless), F.col("doc_id")).alias(c) if c == "doc_id" else col(c) for c in docs.columns])


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates for every document."""
    return near_duplicate_classes(read_corpus(spark, data_dir, "documents"))
