"""Multinomial naive Bayes over a vocabulary of any size.

The model is a table with one row for each term, not a vector on the driver: fitting is one
aggregation by term, scoring one join by term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# No text has an empty term; its row holds the log shares of the two classes.
PRIOR = ""


def fit_term_weights(examples: DataFrame, terms: str, label: str, min_texts: int = 2,
                     smoothing: float = 1.0) -> DataFrame:
    """Log probabilities of every term in both classes: (term, log_positive, log_negative).

    ``examples`` holds an array of terms and a label of 0 or 1 for each text.  Terms in
    fewer than ``min_texts`` texts are left out.
    """
    # Sorted, a text's first copy of each term differs from its neighbour, so that
    # texts and occurrences are counted in one aggregation.
    ordered = examples.select(F.col(label).alias("label"), F.array_sort(terms).alias("ordered"))
    each = ordered.select("label", F.explode(F.transform("ordered", lambda t, i: F.struct(
        t.alias("term"), (~t.eqNullSafe(F.get("ordered", i - 1))).alias("is_first")))).alias("t"))
    counts = (each.groupBy("t.term").agg(F.count_if("t.is_first").alias("texts"),
                                         F.count_if(F.col("label") == 1).alias("positive"),
                                         F.count_if(F.col("label") == 0).alias("negative"))
              .where(F.col("texts") >= min_texts))
    totals = counts.agg(F.count("*").alias("size"), F.coalesce(F.sum("positive"), F.lit(0)).alias("positive"),
                        F.coalesce(F.sum("negative"), F.lit(0)).alias("negative")).first()
    classes = examples.agg(F.count_if(F.col(label) == 1).alias("positive"),
                           F.count_if(F.col(label) == 0).alias("negative"))

    def log_share(side: str, total: float):
        return F.log((F.col(side) + smoothing) / F.lit(float(total))).alias(f"log_{side}")

    every = F.col("positive") + F.col("negative") + 2 * smoothing
    priors = classes.select(F.lit(PRIOR).alias("term"), *[
        F.log((F.col(side) + smoothing) / every).alias(f"log_{side}") for side in ("positive", "negative")])
    return counts.select("term", *[
        log_share(side, max(totals[side] + smoothing * totals["size"], 1.0))
        for side in ("positive", "negative")]).unionByName(priors)


def log_odds(texts: DataFrame, terms: str, keys: list[str], weights: DataFrame) -> DataFrame:
    """``keys`` and ``log_odds``, above 0 where the positive class is likelier, for every text.

    Terms that the model does not know count for nothing; a text without known terms gets the
    odds of the classes.
    """
    gain = F.col("log_positive") - F.col("log_negative")
    prior = weights.where(F.col("term") == PRIOR).select(gain).first()[0]
    return (texts.select(*keys, F.explode_outer(terms).alias("term"))
            .join(weights.select("term", gain.alias("gain")), "term", "left")
            .groupBy(*keys).agg((F.coalesce(F.sum("gain"), F.lit(0.0)) + prior).alias("log_odds")))
