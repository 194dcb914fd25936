"""Accounts that stand out: streams that ran at once, and activity unlike that of other members."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import ACTIVITY_START, utc_ts
from ..operators.dedup import PLAY_TIE_ORDER, distinct_plays
from ..operators.member_features import with_aggregates
from ..operators.timeline import MICROS_PER_SECOND, change, running_totals
from ..sources.tables import read_table


def watched_plays(plays: DataFrame) -> DataFrame:
    """Members' distinct plays in the activity period with a watch time of 1 to 86400 seconds."""
    return distinct_plays(plays, PLAY_TIE_ORDER).where(
        F.col("member_id").isNotNull() & F.col("watch_seconds").between(1, 86_400)
        & (F.col("started_at") >= utc_ts(ACTIVITY_START)) & (F.col("started_at") <= F.col("received_at")))


def concurrent_streams_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: the most plays running at one instant, when first, and the time with two or more.

    Every play is a start and an end on its member's timeline.  A play covers its start but not its end, so
    one that starts as another ends does not overlap it.
    """
    plays = watched_plays(read_table(spark, data_dir, "plays"))
    start = F.unix_micros("started_at")
    end = start + F.col("watch_seconds").cast("bigint") * MICROS_PER_SECOND
    events = (plays.select("member_id", F.explode(F.array(change(start, step=1), change(end, step=-1))).alias("e"))
              .groupBy("member_id", F.col("e.at").alias("at")).agg(F.sum("e.step").alias("step")))
    levels = running_totals(events.withColumn("streams", F.col("step")), "member_id", "at", ["streams"])
    crowded, was_crowded = F.col("streams") >= 2, F.col("streams") - F.col("step") >= 2
    # Crowded time is the sum of the instants at which it ends, less those at which it begins.
    at = F.col("at").cast("decimal(20,0)")
    overlap = F.when(was_crowded & ~crowded, at).when(crowded & ~was_crowded, -at).otherwise(0)
    peak = F.max(F.struct("streams", -F.col("at")))
    return (levels.groupBy("member_id").agg(peak.alias("peak"), F.sum(overlap).alias("overlap"))
            .select("member_id", F.col("peak.streams").alias("peak_streams"),
                    F.timestamp_micros(-F.col("peak.col2")).alias("peak_at"),
                    (F.col("overlap").cast("bigint") / MICROS_PER_SECOND).alias("overlap_seconds")))


CONCURRENT_STREAMS_PER_MEMBER_SQL = """
WITH first_copy AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY play_id ORDER BY received_at, started_at NULLS FIRST, watch_seconds NULLS FIRST,
        member_id NULLS FIRST, movie_id NULLS FIRST) AS rn FROM plays)
  WHERE rn = 1
), used AS (
  SELECT member_id, epoch_us(started_at) AS s, s + watch_seconds::BIGINT * 1000000 AS e FROM first_copy
  WHERE member_id IS NOT NULL AND watch_seconds BETWEEN 1 AND 86400
    AND started_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND started_at <= received_at
), instants AS (
  SELECT member_id, t, SUM(d) AS d FROM (
    SELECT member_id, s AS t, 1 AS d FROM used UNION ALL SELECT member_id, e, -1 FROM used)
  GROUP BY member_id, t
), levels AS (
  SELECT member_id, t, SUM(d) OVER w AS n, lead(t) OVER w AS until
  FROM instants WINDOW w AS (PARTITION BY member_id ORDER BY t)
)
SELECT member_id, MAX(n)::BIGINT AS peak_streams,
       make_timestamptz(arg_max(t, (n, -t))) AS peak_at,
       COALESCE(SUM(until - t) FILTER (n >= 2), 0) / 1e6 AS overlap_seconds
FROM levels GROUP BY member_id
"""


ACTIVITY_COUNTS = ("n_plays", "n_titles", "n_impressions", "n_clicks", "n_rated", "n_reviews")
# Squared distance that 0.1% of normally distributed members exceed (chi-square, six degrees of freedom).
UNUSUAL_BEYOND = 22.458


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six counts for every member, of distinct things so that repeated rows change nothing."""
    def per_member(table: str, **counted: Column) -> DataFrame:
        return (read_table(spark, data_dir, table).where(F.col("member_id").isNotNull())
                .groupBy("member_id").agg(*[F.countDistinct(c).alias(n) for n, c in counted.items()]))

    return with_aggregates(read_table(spark, data_dir, "members").select("member_id"), [
        per_member("plays", n_plays=F.col("play_id"), n_titles=F.col("movie_id")),
        per_member("impressions", n_impressions=F.col("imp_id"),
                   n_clicks=F.when(F.col("clicked") == 1, F.col("imp_id"))),
        per_member("ratings", n_rated=F.col("movie_id")),
        per_member("reviews", n_reviews=F.col("review_id"))], ACTIVITY_COUNTS)


def squared_distance(rows: DataFrame, values: list[Column]) -> Column | None:
    """Squared Mahalanobis distance of each row's ``values`` from their mean; None if it is undefined.

    Only the means and covariances come to the driver; the distance itself is a column expression.
    """
    k = len(values)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    moments = rows.agg(*[F.avg(v) for v in values], *[F.covar_samp(values[i], values[j]) for i, j in pairs]).first()
    if any(m is None or not np.isfinite(m) for m in moments):
        return None
    covariance = np.zeros((k, k))
    for (i, j), c in zip(pairs, moments[k:]):
        covariance[i, j] = covariance[j, i] = c
    if np.linalg.matrix_rank(covariance, hermitian=True) < k:
        return None
    inverse = np.linalg.inv(covariance)
    off = [v - F.lit(m) for v, m in zip(values, moments)]
    return sum(float(inverse[i, j]) * (1 if i == j else 2) * off[i] * off[j] for i, j in pairs)


def unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's distance from the average member over six activity counts, on a log scale.

    The distance allows for counts that rise together: many plays with few titles can stand out more
    than many of both.  It is null if some count is the same for all members or follows from the others.
    """
    counts = activity_counts(spark, data_dir).persist()
    square = squared_distance(counts, [F.log1p(c) for c in ACTIVITY_COUNTS])
    if square is None:
        square = F.lit(None).cast("double")
    # Rounding can leave a member at the very mean slightly below zero.
    return counts.withColumn("_square", square).select(
        "member_id", *ACTIVITY_COUNTS, F.sqrt(F.greatest("_square", F.when(F.col("_square").isNotNull(), 0.0)))
        .alias("distance"), (F.col("_square") > UNUSUAL_BEYOND).alias("unusual"))
