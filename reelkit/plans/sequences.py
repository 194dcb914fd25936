"""Orders in which many members come to the same titles."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import valid_plays
from ..sources.tables import read_table

NO_LIMIT = 2**31 - 1


def frequent_orders(visits: DataFrame, min_support: float) -> DataFrame:
    """Every list of titles that at least ``min_support`` of the members came to in this order.

    ``visits`` has one row per member and title: (member_id, movie_id, at).  Lists of one title are
    included.  A title below the support cannot be in any list, so only frequent ones enter the members'
    histories.  There are about (mean titles per member / ``min_support``) of these at most.  That bounds the
    longest history, whatever a shared account has watched, and the list sent to every task, so that the visits
    of a popular title stay spread.  Returns titles, n_members and support.
    """
    total = visits.select("member_id").distinct().count()
    # One member fewer than needed passes here, so that rounding loses nothing; the last filter is exact.
    fewest = max(1, math.ceil(min_support * total) - 1)
    frequent = (visits.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= fewest).select("movie_id"))
    # Titles reached at the same instant have no order: they form one step.
    steps = visits.join(F.broadcast(frequent), "movie_id").groupBy("member_id", "at").agg(
        F.collect_list("movie_id").alias("titles"))
    histories = (steps.groupBy("member_id").agg(F.sort_array(F.collect_list(F.struct("at", "titles"))).alias("h"))
                 .select(F.col("h.titles").alias("sequence"))).persist()
    try:
        found = PrefixSpan(minSupport=(fewest - 0.5) / max(1, histories.count()), maxPatternLength=NO_LIMIT,
                           sequenceCol="sequence").findFrequentSequentialPatterns(histories)
    finally:
        histories.unpersist()
    return (found.where(F.forall("sequence", lambda step: F.size(step) == 1))
            .select(F.flatten("sequence").alias("titles"), F.col("freq").alias("n_members"),
                    (F.col("freq") / F.lit(total)).alias("support"))
            .where(F.col("support") >= min_support))


def title_watch_sequences(spark: SparkSession, data_dir: str, min_support: float = 0.02) -> DataFrame:
    """Frequent lists of two or more titles by first watching, and how often the last follows the others."""
    visits = (valid_plays(read_table(spark, data_dir, "plays"), [], members_only=True)
              .groupBy("member_id", "movie_id").agg(F.min("started_at").alias("at")))
    orders = frequent_orders(visits, min_support)
    shorter = orders.select(F.col("titles").alias("start"), F.col("n_members").alias("n_start"))
    longer = orders.where(F.size("titles") > 1).withColumn(
        "start", F.slice("titles", 1, F.size("titles") - 1))
    return longer.join(shorter, "start").select(
        "titles", "n_members", "support", (F.col("n_members") / F.col("n_start")).alias("confidence"))
