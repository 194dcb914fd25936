"""Frequent title sets and association rules over watchlists.

Itemsets are mined with MLlib's parallel FP-growth.  The support threshold is
turned into an exact minimum basket count first, so "at least 2% of lists"
is decided on integers, not on a rounded floating-point product.  Rules are
derived from the itemset table itself with joins (every subset of a frequent
set is frequent, so each rule's antecedent count is in the table).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.sinks import write_table
from ..sources.tables import read_table


def watchlist_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per watchlist with a non-null list: its distinct non-null title ids."""
    lists = read_table(spark, data_dir, "watchlists").where(F.col("movie_ids").isNotNull())
    return lists.select("list_id", F.array_distinct(
        F.filter("movie_ids", lambda x: x.isNotNull())).alias("items"))


def _min_count(n: int, share: str) -> int:
    return math.ceil(Fraction(share) * n)


def frequent_itemsets(spark: SparkSession, data_dir: str, min_share: str = "0.02"
                      ) -> tuple[DataFrame, int]:
    """(itemset sorted, n_lists, support) for sets in at least ``min_share`` of baskets, and N."""
    baskets = watchlist_baskets(spark, data_dir).cache()
    n = baskets.count()
    if n == 0:
        return spark.createDataFrame([], "itemset array<bigint>, n_lists bigint, support double"), 0
    need = max(_min_count(n, min_share), 1)
    # FP-growth keeps sets with count >= ceil(minSupport * N); aim between need-1 and need.
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / n, minConfidence=1.0).fit(
        baskets.select("items"))
    sets = (model.freqItemsets.where(F.col("freq") >= need)
            .select(F.array_sort("items").alias("itemset"), F.col("freq").alias("n_lists"))
            .withColumn("support", F.col("n_lists") / F.lit(float(n))))
    return sets, n


def watchlist_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every set of titles contained in at least 2% of the watchlists."""
    sets, _ = frequent_itemsets(spark, data_dir)
    path = work_dir(spark, data_dir, "tables", "watchlist_itemsets")
    write_table(sets, path)
    return spark.read.schema("itemset ARRAY<BIGINT>, n_lists BIGINT, support DOUBLE").parquet(path)


def watchlist_association_rules(spark: SparkSession, data_dir: str, min_share: str = "0.02",
                                min_confidence: str = "0.3") -> DataFrame:
    """Rules X -> y with support(X + y) >= 2% and confidence >= 0.3, with lift."""
    sets, n = frequent_itemsets(spark, data_dir, min_share)
    sets = sets.cache()
    conf = Fraction(min_confidence)
    pairs = (sets.where(F.size("itemset") >= 2)
             .select("itemset", "n_lists", F.explode("itemset").alias("consequent"))
             .withColumn("antecedent", F.array_remove("itemset", F.col("consequent"))))
    ante = sets.select(F.col("itemset").alias("antecedent"), F.col("n_lists").alias("n_x"))
    single = sets.where(F.size("itemset") == 1).select(
        F.col("itemset")[0].alias("consequent"), F.col("n_lists").alias("n_y"))
    rules = (pairs.join(ante, "antecedent").join(single, "consequent")
             .where(F.col("n_lists") * conf.denominator >= F.col("n_x") * conf.numerator))
    confidence = F.col("n_lists") / F.col("n_x")
    return rules.select(
        "antecedent", "consequent", (F.col("n_lists") / F.lit(float(n))).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_y") / F.lit(float(n)))).alias("lift"))
