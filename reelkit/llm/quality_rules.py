"""Quality rules with thresholds that follow each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.common import WORD, col, let, read_corpus, stored, unused

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Ratios that the sketches cover, with the least distance between a group's upper quartile and
# its threshold, so that groups of even texts don't reject small deviations.
ADAPTIVE = {"symbols_per_word": 0.25, "repeated_lines": 0.25, "repeated_words": 0.25,
            "word_length": 3.0}
SPREADS = 4.0
ACCURACY = 10_000


def repeated_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur twice or more, first occurrence included."""
    windows = F.when(F.size(words) < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(ordered, lambda s: F.filter(s, lambda x, i: (
            (F.get(s, i - 1)["h"] == x["h"]) | F.coalesce(
                F.get(s, i + 1)["h"] == x["h"], F.lit(False)))))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        # A window adds the words that the window before it did not cover.
        zero = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("n"))
        return F.aggregate(starts, zero, lambda acc, i: F.struct(
            i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n")))["n"]

    return let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint"))
        .otherwise(covered(hashes)))


def measures(text: Column) -> Column:
    """The counts of one text as a struct of longs; a null text counts like an empty one."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    counts = let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words).alias("n_repeat_words")))
    lengths = let(lines, lambda kept: let(F.array_distinct(kept), lambda distinct: F.struct(
        (F.size(kept) - F.size(distinct)).cast("long").alias("n_dup_lines"),
        (F.char_length(F.array_join(kept, "")) - F.char_length(F.array_join(distinct, "")))
        .cast("long").alias("dup_chars"))))
    symbols = F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))
    return let(counts, lambda c: let(lengths, lambda x: F.struct(
        c["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"),
        symbols.cast("long").alias("n_symbols"), x["n_dup_lines"].alias("n_dup_lines"),
        c["n_repeat_words"].alias("n_repeat_words"), x["dup_chars"].alias("dup_chars"))))


def thresholds(measured: DataFrame) -> DataFrame:
    """One row of upper limits for each lang and source, from quantile sketches.

    The sketches are merged from all partitions, so a group may hold any share
    of the rows.  Only texts that pass the fixed rules count; a limit lies some spreads
    (upper quartile less median) above the upper quartile.
    """
    m = F.col("measures")
    stats = measured.groupBy("lang", "source").agg(*[
        F.percentile_approx(F.when(~fixed_rules_failed(m), ratio(m, name)),
                            F.array(F.lit(0.5), F.lit(0.75)), ACCURACY).alias(name)
        for name in ADAPTIVE])
    return stats.select("lang", "source", *[
        (F.get(name, F.lit(1)) + F.greatest(
            F.lit(slack), SPREADS * (F.get(name, F.lit(1)) - F.get(name, F.lit(0))))).alias(name)
        for name, slack in ADAPTIVE.items()])


def fixed_rules_failed(m: Column) -> Column:
    return ((m["n_words"] < MIN_WORDS)
            | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"]))


def ratio(m: Column, name: str) -> Column:
    top = {"symbols_per_word": m["n_symbols"], "repeated_words": m["n_repeat_words"],
           "word_length": m["word_chars"]}
    if name == "repeated_lines":
        return F.coalesce(F.try_divide(m["dup_chars"], m["word_chars"]), F.lit(0.0))
    return F.coalesce(F.try_divide(top[name], m["n_words"]), F.lit(0.0))


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with lang, source and measures."""
    lang, source = unused(measured, "lang", "source")
    limits = limits.select(F.col("lang").alias(lang), F.col("source").alias(source),
                           F.struct(*ADAPTIVE).alias("limits"))
    m = F.col("measures")
    within = F.lit(True)
    for name in ADAPTIVE:
        within = within & (ratio(m, name) <= F.col("limits")[name])
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col(lang))
                          & F.col("source").eqNullSafe(F.col(source)), "left")
            .withColumn("base_failed", fixed_rules_failed(m))
            # Both must hold.  Unlike an AND, this is not split and pushed down by a later filter,
            # which would measure every text twice.
            .withColumn("kept", F.least(~F.col("base_failed"), F.coalesce(within, F.lit(True))))
            .drop(lang, source, "limits"))


def passing_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, lang, source and any other columns) that pass all rules.

    Null and empty texts fail, null languages and sources form groups of their own, repeated
    rows pass or fail alike, and an empty table gives an empty result.
    """
    # Written once, so that finding the limits and applying them measure each text only once.
    measured = stored(docs.select(F.struct(*[col(c) for c in docs.columns]).alias("row"),
                                  "lang", "source", measures(F.col("text")).alias("measures")), "measured")
    return judge(measured, thresholds(measured)).where("kept").select("row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    measured = stored(read_corpus(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", measures(F.col("text")).alias("measures")), "measures")
    return judge(measured, thresholds(measured)).select(
        "doc_id", *[F.col("measures")[c].alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept")
