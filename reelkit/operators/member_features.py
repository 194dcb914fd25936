"""Per-member activity and spend aggregates.

Each aggregate is one ``groupBy(member_id)`` with a map-side partial aggregate,
so a shared account holding a large share of the plays is combined on every
mapper before the shuffle and never lands in one task as raw rows.  The
aggregates are left-joined onto the member population; joins on the already
hash-partitioned aggregate outputs reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clean import paid_cny, valid_rating
from ..functions.time import utc_ts
from .dedup import first_by


def play_activity(plays: DataFrame, before: str | None = None) -> DataFrame:
    """Per member: distinct plays, distinct titles and watch hours.

    Every distinct ``play_id`` among the member's rows counts (no validity
    filter); title and watch time come from the member's earliest copy of
    the play, and watch hours skip null and negative watch times.
    """
    src = plays.where(F.col("member_id").isNotNull())
    if before:
        src = src.where(F.col("started_at") < utc_ts(before))
    per_play = first_by(src, ["member_id", "play_id"], ["received_at"], ["movie_id", "watch_seconds"])
    ws = F.when(F.col("watch_seconds") >= 0, F.col("watch_seconds"))
    return per_play.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.countDistinct("movie_id").alias("n_titles"),
        (F.coalesce(F.sum(ws), F.lit(0)) / 3600.0).alias("watch_hours"),
    )


def paid_spend(payments: DataFrame, before: str | None = None) -> DataFrame:
    """Per member: yuan paid over distinct payments (``spend`` as decimal)."""
    cond = paid_cny() & F.col("amount").isNotNull()
    if before:
        cond = cond & (F.col("paid_at") < utc_ts(before))
    per_payment = payments.where(cond).select("payment_id", "member_id", "amount").distinct()
    return per_payment.groupBy("member_id").agg(F.sum("amount").alias("spend"))


def rating_activity(ratings: DataFrame) -> DataFrame:
    """Per member: raw rating rows and distinct titles with a valid rating."""
    return ratings.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_rating_rows"),
        F.countDistinct(F.when(valid_rating("rating"), F.col("movie_id"))).alias("n_rated_titles"),
    )


def with_aggregates(population: DataFrame, aggregates: Sequence[DataFrame],
                    zero_fill: Sequence[str]) -> DataFrame:
    """Left-join per-member aggregates onto the population; missing counts become 0."""
    out = population
    for agg in aggregates:
        out = out.join(agg, "member_id", "left")
    return out.fillna(0, subset=list(zero_fill))


def member_activity_spend(members: DataFrame, plays: DataFrame,
                          payments: DataFrame) -> DataFrame:
    """Every member with n_plays, n_titles, watch_hours and spend (yuan, double)."""
    base = members.select("member_id")
    out = with_aggregates(base, [play_activity(plays), paid_spend(payments)],
                          ["n_plays", "n_titles", "watch_hours"])
    return out.withColumn("spend", F.coalesce(F.col("spend").cast("double"), F.lit(0.0)))
