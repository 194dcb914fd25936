"""Cosine similarity between titles' rating vectors.

A title's vector has one entry per member (the member's current rating).

Exact: dot products come from a self-join of ratings on member_id followed by
a per-pair sum with a map-side partial aggregate.  A member's contribution is
the products of all title pairs they rated; for members with very many
ratings that work is split over several tasks by salting: the member's
left-side rows are spread over ``ceil(n / rows_per_task)`` salt values and the
right side is replicated once per salt, so no task multiplies more than
``rows_per_task`` left rows of one member.

Approximate: rating rows of very popular titles and very active members are
thinned out by hash sampling before the self-join (with inverse-probability
weights), the best estimated pairs per title become candidates, and every
candidate's true cosine is computed from the sparse vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def title_norms(ratings: DataFrame) -> DataFrame:
    """Squared norm of each title's rating vector."""
    return ratings.groupBy("movie_id").agg(F.sum(F.col("rating") * F.col("rating")).alias("norm"))


def cosine() -> Column:
    """Cosine from ``dot`` and the squared norms ``na`` and ``nb``.

    Ratings are halves, so both products are exact and equal cosines come out equal.
    """
    return F.sqrt(F.col("dot") * F.col("dot") / (F.col("na") * F.col("nb"))).alias("cosine")


def exact_pair_cosines(ratings: DataFrame, rows_per_task: int = 2000) -> DataFrame:
    """(movie_a, movie_b, cosine) for every pair of distinct titles with a common rater, a < b."""
    counts = ratings.groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
    salts = counts.select("member_id", F.greatest(F.lit(1), F.ceil(F.col("n") / rows_per_task))
                          .cast("int").alias("n_salts"))
    r = ratings.join(salts, "member_id")
    left = r.select("member_id", F.col("movie_id").alias("movie_a"), F.col("rating").alias("ra"),
                    F.pmod(F.xxhash64("movie_id"), F.col("n_salts")).cast("int").alias("salt"))
    right = r.select("member_id", F.col("movie_id").alias("movie_b"), F.col("rating").alias("rb"),
                     F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt"))
    dots = (left.join(right, ["member_id", "salt"])
            .where(F.col("movie_a") < F.col("movie_b"))
            .groupBy("movie_a", "movie_b").agg(F.sum(F.col("ra") * F.col("rb")).alias("dot")))
    norms = title_norms(ratings)
    na = norms.select(F.col("movie_id").alias("movie_a"), F.col("norm").alias("na"))
    nb = norms.select(F.col("movie_id").alias("movie_b"), F.col("norm").alias("nb"))
    return (dots.join(na, "movie_a").join(nb, "movie_b")
            .select("movie_a", "movie_b", cosine()))


def both_directions(pairs: DataFrame) -> DataFrame:
    """(movie_id, neighbour_id, cosine) in both directions of each unordered pair."""
    fwd = pairs.select(F.col("movie_a").alias("movie_id"), F.col("movie_b").alias("neighbour_id"),
                       "cosine")
    back = pairs.select(F.col("movie_b").alias("movie_id"), F.col("movie_a").alias("neighbour_id"),
                        "cosine")
    return fwd.unionByName(back)


def _uniform(*cols: F.Column) -> F.Column:
    """A deterministic pseudo-random number in [0, 1) from the given columns."""
    mask = (1 << 53) - 1
    return F.xxhash64(*cols).bitwiseAND(F.lit(mask)).cast("double") / float(1 << 53)


def sampled_candidates(ratings: DataFrame, candidates: int = 30, title_budget: int = 1000,
                       member_budget: int = 50, seed: int = 29, with_dots: bool = False) -> DataFrame:
    """Likely most similar titles per title, from a sampled self-join.

    A popular title keeps the share ``q = min(1, title_budget / raters)`` of its
    members, those with the smallest hashes.  The hash is of the member alone,
    so of two titles' common raters the smaller ``q`` is kept, not the
    product, and the estimate stays as good when titles gain raters.  Each
    rating of a very active member is kept with probability ``r = min(1,
    member_budget / ratings)``, so no member contributes more than about
    ``member_budget``^2 pairs.  Kept pairs are weighted by
    1 / (min(q_a, q_b) r^2), which makes the summed products an unbiased
    estimate of the dot product; the ``candidates`` best estimates per title
    are returned as unordered pairs (movie_a < movie_b); ``with_dots`` adds the
    dot product ``dot`` where nothing of it was left out (else null).
    """
    per_member = ratings.groupBy("member_id").agg(
        F.least(F.lit(1.0), F.lit(float(member_budget)) / F.count(F.lit(1))).alias("r"))
    rated = ratings.join(per_member, "member_id")
    per_title = rated.groupBy("movie_id").agg(
        F.least(F.lit(1.0), F.lit(float(title_budget)) / F.count(F.lit(1))).alias("q"),
        F.sum(F.col("rating") ** 2).alias("norm"), (F.min("r") == 1).alias("whole"))
    kept = (rated.join(per_title, "movie_id")
            .where(_uniform(F.col("member_id"), F.lit(seed)) < F.col("q"))
            .where(_uniform(F.col("member_id"), F.col("movie_id"), F.lit(seed)) < F.col("r"))
            .select("member_id", "movie_id", (F.col("rating") / F.col("r")).alias("w"), "q", "norm", "whole"))
    # Each title gets its raters' lists, and its pairs are made where they are summed up.
    fields = ("movie_id", "w", "q", "norm")
    rows = F.sort_array(F.collect_list(F.struct(*fields)))
    lists = kept.groupBy("member_id").agg(rows.alias("rows")).select(
        "member_id", *[F.col(f"rows.{c}").alias(f"{c}_b") for c in fields])
    a = (kept.join(lists, "member_id").drop("member_id").withColumnRenamed("movie_id", "movie_a")
         .repartition("movie_a"))
    pairs = (a.select("movie_a", "w", "q", "norm", "whole", F.explode(F.arrays_zip(
                 *[f"{c}_b" for c in fields])).alias("b"))
             .select("movie_a", F.col("b.movie_id_b").alias("movie_b"), (F.col("w") * F.col("b.w_b")).alias("product"),
                     "norm", F.col("b.norm_b").alias("norm_b"), F.least("q", "b.q_b").alias("q"), "whole")
             .where(F.col("movie_a") != F.col("movie_b")))
    est = pairs.groupBy("movie_a", "movie_b").agg(
        F.sum("product").alias("dot"), F.first("q").alias("q"), F.first("whole").alias("whole"),
        (F.sum(F.col("product") / F.col("q")) / (F.sqrt(F.first("norm")) * F.sqrt(F.first("norm_b")))).alias("est"))
    w = Window.partitionBy("movie_a").orderBy(F.desc("est"), F.asc("movie_b"))
    best = est.withColumn("r", F.row_number().over(w)).where(F.col("r") <= candidates)
    found = best.groupBy(F.least("movie_a", "movie_b").alias("movie_a"),
                        F.greatest("movie_a", "movie_b").alias("movie_b")).agg(
        F.max(F.when(F.col("whole") & (F.col("q") == 1), F.col("dot"))).alias("dot"))
    return found if with_dots else found.drop("dot")


def pair_cosines(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """True cosine of given title pairs (movie_a, movie_b, and dot where it is known, else null).

    Where the dot product is unknown, each rating of the title with fewer
    ratings is joined to the same member's rating of the other (a unique key),
    so a popular title costs no more than its partner, and no title's whole
    vector is ever gathered into one row.
    """
    r = ratings.select("member_id", "movie_id", "rating")
    titles = r.groupBy("movie_id").agg(F.sum(F.col("rating") * F.col("rating")).alias("norm"),
                                       F.count(F.lit(1)).alias("n"))
    pairs = (pairs.join(titles.toDF("movie_a", "na", "n_a"), "movie_a")
             .join(titles.toDF("movie_b", "nb", "n_b"), "movie_b"))
    fewer = F.col("n_a") <= F.col("n_b")
    open_pairs = pairs.where(F.col("dot").isNull()).select(
        F.when(fewer, F.col("movie_a")).otherwise(F.col("movie_b")).alias("movie_id"),
        F.when(fewer, F.col("movie_b")).otherwise(F.col("movie_a")).alias("other"),
        (F.col("na") * F.col("nb")).alias("norms"))
    left = r.join(open_pairs, "movie_id").withColumnRenamed("rating", "ra")
    right = r.select("member_id", F.col("movie_id").alias("other"), F.col("rating").alias("rb"))
    dots = (left.join(right, ["member_id", "other"]).groupBy("movie_id", "other", "norms")
            .agg(F.sum(F.col("ra") * F.col("rb")).alias("dot"))
            .select(F.least("movie_id", "other").alias("movie_a"), F.greatest("movie_id", "other").alias("movie_b"),
                    "dot", F.col("norms").alias("na"), F.lit(1.0).alias("nb")))
    known = pairs.where(F.col("dot").isNotNull()).select("movie_a", "movie_b", "dot", "na", "nb")
    return known.unionByName(dots).select("movie_a", "movie_b", cosine())
