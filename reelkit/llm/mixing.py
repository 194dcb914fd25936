"""Mixing sources to target weights by entropy balancing.

Every document gets a rate between 0 and ``cap``, the expected number of times
that the mix takes it.  Among all rates that give each source its target number
of words, entropy balancing picks those of the highest entropy, where each document's entropy is
weighted by its words plus the mean words.  Their form is ``cap / (1 + exp(-tilt * pull))`` with one
tilt for each source, found by Newton steps on the convex dual problem.  The weights make ``pull``
words / (words + mean words): long documents respond more, but never so much that a smaller source
loses them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.llm.common import WORD, col, read_corpus, stored, unused

TOLERANCE = 1e-5
MAX_STEPS = 200
# Documents above this share of their source are rounded in turn, not by chance.
LARGE_SHARE = 1 / 2000


def source_targets(totals: DataFrame, weights: Sequence[float], share: float,
                   cap: float) -> DataFrame:
    """Add ``target`` to ``totals`` (mix_key, source, source_size; one row for each source).

    Sources in code-point order, null last, take the ``weights`` in turn and
    divide ``share`` times all words by them.  No target exceeds ``cap`` times its
    source; what is cut off goes to the other sources by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = (totals.withColumn("weight", F.get(cycle, place % len(weights)))
            .withColumn("most", cap * F.col("source_size")))
    # Sources reach their cap in the order of most / weight.  The level (words for each
    # unit of weight) is the largest that any number of capped sources leaves the others.
    order = Window.orderBy(F.col("most") / F.col("weight"), "mix_key")
    capped = F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(capped, F.lit(0.0)))
             / weight_left)
    return (rows.withColumn("level", level)
            .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
            .drop("weight", "most", "level"))


def rate(words: Column, mean: Column, tilt: Column, cap: float) -> Column:
    return F.lit(float(cap)) / (1 + F.exp(-tilt * words / (words + mean)))


def final_rate(words: Column, mean: Column, tilt: Column, cap: float) -> Column:
    """The rate, also for sources taken whole ``cap`` times or not at all (no finite tilt)."""
    return (F.when(takes_all(cap), F.lit(float(cap))).when(F.col("target") <= 0, F.lit(0.0))
            .otherwise(rate(words, mean, tilt, cap)))


def takes_all(cap: float) -> Column:
    return F.col("target") >= cap * F.col("source_size") * (1 - TOLERANCE)


def solve_tilts(histogram: DataFrame, sources: DataFrame, cap: float) -> DataFrame:
    """Newton iterations for the tilt of every source, all sources at once.

    ``histogram`` holds the number of documents ``n`` for each mix_key and size.  Each step is
    one aggregation over it.  A step that leaves the interval known to hold the
    solution is replaced by that interval's middle, so the steps always converge.
    """
    state = sources.select(
        "*", F.lit(0.0).alias("tilt"), F.lit(None).cast("double").alias("low"),
        F.lit(None).cast("double").alias("high"),
        (takes_all(cap) | (F.col("target") <= 0)).alias("done"))
    state = stored(state, "tilts")
    for _ in range(MAX_STEPS):
        if not state.where("NOT done").limit(1).count():
            return state
        r = rate(F.col("size"), F.col("mean_size"), F.col("tilt"), cap)
        pull = F.col("size") / (F.col("size") + F.col("mean_size"))
        sums = (histogram.join(state.where("NOT done").select("mix_key", "mean_size", "tilt"),
                               "mix_key")
                .groupBy("mix_key").agg(
                    F.sum(F.col("n") * F.col("size") * r).alias("got"),
                    F.sum(F.col("n") * F.col("size") * pull * r * (1 - r / cap)).alias("slope")))
        gap = F.col("target") - F.col("got")
        low = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("high"))
        # Far from the solution the slope vanishes; steps stay within a factor of the tilt.
        reach = 2 + F.abs("tilt")
        step = F.greatest(-reach, F.least(reach, F.coalesce(F.try_divide(gap, F.col("slope")),
                                                          F.signum(gap) * reach)))
        newton = F.col("tilt") + step
        inside = (F.coalesce(newton > F.col("new_low"), F.lit(True))
                  & F.coalesce(newton < F.col("new_high"), F.lit(True)))
        finished = F.col("done") | F.coalesce(
            F.abs(gap) <= TOLERANCE * F.col("target"), F.lit(False))
        state = stored(
            state.join(sums, "mix_key", "left")
            .withColumns({"new_low": low, "new_high": high})
            .select(*sources.columns,
                    F.when(finished, F.col("tilt")).when(inside, newton)
                    .otherwise((F.col("new_low") + F.col("new_high")) / 2).alias("tilt"),
                    F.col("new_low").alias("low"), F.col("new_high").alias("high"),
                    finished.alias("done")), "tilts")
    raise RuntimeError(f"entropy balancing did not converge in {MAX_STEPS} steps")


def round_in_turn(large: DataFrame, cap: int) -> DataFrame:
    """Copies of each source's large documents, largest first.

    Each takes the whole number of copies that best makes up for what the
    earlier ones took too much or too little.  A source has at most
    1 / ``LARGE_SHARE`` of them, so one row can hold them all.
    """
    start = F.struct(F.lit(0.0).alias("owed"),
                     F.array().cast("array<struct<id:string,size:bigint,copies:int>>").alias("out"))

    def take(acc: Column, doc: Column) -> Column:
        owed = acc["owed"] + doc["rate"] * doc["size"] * doc["n"]
        copies = F.greatest(F.lit(0), F.least(F.lit(cap), F.round(
            owed / (doc["size"] * doc["n"])).cast("int")))
        chosen = F.struct(doc["id"].alias("id"), doc["size"].alias("size"), copies.alias("copies"))
        return F.struct((owed - copies * doc["size"] * doc["n"]).alias("owed"),
                        F.concat(acc["out"], F.array(chosen)).alias("out"))

    docs = F.sort_array(F.collect_list(F.struct("size", "id", "n", "rate")), asc=False)
    return (large.groupBy("mix_key").agg(docs.alias("docs"))
            .select("mix_key", F.inline(F.aggregate("docs", start, take)["out"])))


def balance(docs: DataFrame, words: str, source: str, key: str, weights: Sequence[float],
            share: float = 1.5, cap: int = 2) -> DataFrame:
    """Add ``source_size``, ``target`` (words) and ``copies`` (0 to ``cap``) to every row.

    Null sources form a source of their own.  Rows without words get copies
    like any other row and do not affect the totals; null word counts are 0.
    Rows equal in key, source and words get the same number of copies.  Columns that have one
    of the added names are replaced.  An empty table gives an empty result.
    """
    added = ("source_size", "target", "copies")
    docs = docs.drop(*[c for c in docs.columns if c.lower() in added])
    mix_key, size, ident = unused(docs, "mix_key", "size", "id")
    rows = docs.withColumns({
        mix_key: F.coalesce(F.concat(F.lit("="), col(source)), F.lit("")),
        size: F.coalesce(col(words), F.lit(0)).cast("long"), ident: col(key).cast("string")})
    slim = stored(rows.select(F.col(mix_key).alias("mix_key"), col(source).alias("source"),
                              F.col(size).alias("size"), F.col(ident).alias("id")), "sizes")
    histogram = stored(slim.groupBy("mix_key", "source", "size").agg(F.count("*").alias("n")),
                       "histogram")
    totals = histogram.groupBy("mix_key", "source").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"),
        F.greatest(F.lit(1.0), F.try_divide(F.sum(F.col("n") * F.col("size")), F.sum("n")))
        .alias("mean_size"))
    tilts = solve_tilts(histogram.where("size > 0"), source_targets(totals, weights, share, cap),
                        cap)
    expected = final_rate(F.col("size"), F.col("mean_size"), F.col("tilt"), cap)
    large = (slim.join(tilts, "mix_key").where(F.col("size") > LARGE_SHARE * F.col("source_size"))
             .groupBy("mix_key", "id", "size", expected.alias("rate"))
             .agg(F.count("*").alias("n")))
    turns = stored(round_in_turn(large, cap), "large")
    names = {"mix_key": mix_key, "size": size, "id": ident}
    mean_size, tilt, turn = unused(rows, "mean_size", "tilt", "turn")
    chance = F.pmod(F.xxhash64(F.col(ident), F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    r = final_rate(F.col(size), F.col(mean_size), F.col(tilt), cap)
    return (rows
            .join(tilts.select(F.col("mix_key").alias(mix_key), "source_size", "target",
                               F.col("mean_size").alias(mean_size), F.col("tilt").alias(tilt)),
                  mix_key)
            .join(turns.select(*[F.col(k).alias(v) for k, v in names.items()],
                               F.col("copies").alias(turn)), list(names.values()), "left")
            .select(*[col(c) for c in docs.columns], "source_size", "target",
                    F.coalesce(F.col(turn), F.floor(r + chance).cast("int")).alias("copies")))


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.5, cap: int = 2) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source and others), each as often as the mix takes it.

    Rows without a doc_id are drawn by their text instead.
    """
    words, key = unused(docs, "words", "key")
    counted = docs.withColumns({
        words: F.regexp_count("text", F.lit(WORD)),
        key: F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.xxhash64("text")))})
    mixed = balance(counted, words, "source", key, weights, share, cap)
    again, = unused(mixed, "again")
    return (mixed.withColumn(again, F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select(*[col(c) for c in docs.columns]))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighing 3, 1, 2 in turn, takes from each document."""
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    return balance(docs, "size", "source", "doc_id", weights=(3, 1, 2)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"))
