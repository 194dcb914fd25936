"""Viewing activity: sessions, daily and weekly actives, cohorts, watch-time shape.

Every job starts from valid plays: the earliest copy of each play_id, started
in the activity period and not after it was received, with a watch time of
0 to 86400 seconds.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clean import trim_lower
from ..functions.time import (ACTIVITY_END, ACTIVITY_START, date_lit, utc_date, utc_month,
                              utc_ts)
from ..operators.dedup import distinct_plays, valid_plays
from ..operators.sessions import sessionize
from ..sources.tables import read_table

VALID_PLAYS_SQL = """
first_copy AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY play_id ORDER BY received_at, started_at NULLS FIRST, watch_seconds NULLS FIRST,
        member_id NULLS FIRST, movie_id NULLS FIRST, device NULLS FIRST) AS rn FROM plays)
  WHERE rn = 1
), valid AS (
  SELECT * FROM first_copy
  WHERE started_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND started_at <= received_at
    AND watch_seconds BETWEEN 0 AND 86400
)"""


def sessionize_plays(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Viewing sessions per member: a new one after more than 30 idle minutes."""
    plays = valid_plays(read_table(spark, data_dir, "plays"), ["member_id"], members_only=True)
    tagged = sessionize(plays, gap_seconds=gap_minutes * 60)
    return (tagged.groupBy("member_id", "session_index")
            .agg(F.min("started_at").alias("session_start"),
                 F.max("started_at").alias("last_start"),
                 F.count(F.lit(1)).alias("n_plays"),
                 F.sum("watch_seconds").cast("bigint").alias("watch_seconds")))


SESSIONIZE_PLAYS_SQL = f"""
WITH {VALID_PLAYS_SQL},
ordered AS (
  SELECT member_id, play_id, started_at, watch_seconds,
         lag(started_at + to_seconds(watch_seconds)) OVER w AS prev_end
  FROM valid WHERE member_id IS NOT NULL
  WINDOW w AS (PARTITION BY member_id ORDER BY started_at, play_id)
), flagged AS (
  SELECT *, SUM(CASE WHEN prev_end IS NULL OR started_at > prev_end + INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END) OVER (PARTITION BY member_id ORDER BY started_at, play_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_index
  FROM ordered
)
SELECT member_id, session_index::INT AS session_index, MIN(started_at) AS session_start,
       MAX(started_at) AS last_start, COUNT(*) AS n_plays, SUM(watch_seconds)::BIGINT AS watch_seconds
FROM flagged GROUP BY member_id, session_index
"""


def _activity_days(spark: SparkSession) -> DataFrame:
    """One row per UTC day of the activity period."""
    return spark.range(1).select(F.explode(F.sequence(
        date_lit(ACTIVITY_START), F.date_sub(date_lit(ACTIVITY_END), 1))).alias("day"))


def daily_active_members(spark: SparkSession, data_dir: str, window_days: int = 7) -> DataFrame:
    """Per day: distinct members, trailing 7-day distinct members, plays, watch hours.

    The trailing distinct count fans each (member, day) out to the days whose
    window contains it, then counts distinct members per day: exact, and made
    of aggregations that combine map-side.
    """
    plays = (valid_plays(read_table(spark, data_dir, "plays"), ["member_id"], end=ACTIVITY_END,
                         members_only=True)
             .withColumn("day", utc_date("started_at")))
    daily = plays.groupBy("day").agg(
        F.countDistinct("member_id").alias("dau"),
        F.count(F.lit(1)).alias("n_plays"),
        (F.sum("watch_seconds") / 3600.0).alias("watch_hours"))
    member_days = plays.select("member_id", "day").distinct()
    covered = member_days.select(
        "member_id", F.explode(F.sequence("day", F.date_add("day", window_days - 1))).alias("day"))
    weekly = covered.groupBy("day").agg(F.countDistinct("member_id").alias("wau"))
    return (_activity_days(spark).join(daily, "day", "left").join(weekly, "day", "left")
            .select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                             for c in ("dau", "wau", "n_plays")],
                    F.coalesce("watch_hours", F.lit(0.0)).alias("watch_hours")))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of members who signed up in the activity period."""
    members = read_table(spark, data_dir, "members")
    cohorts = (members.where((F.col("signup_at") >= utc_ts(ACTIVITY_START))
                             & (F.col("signup_at") < utc_ts(ACTIVITY_END)))
               .select("member_id", utc_month("signup_at").alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_month = F.trunc(F.date_sub(date_lit(ACTIVITY_END), 1), "month")
    grid = sizes.select("cohort_month", "cohort_size", F.explode(F.sequence(
        F.lit(0), F.months_between(last_month, "cohort_month").cast("int"))).alias("month_offset"))
    active = (valid_plays(read_table(spark, data_dir, "plays"), ["member_id"], end=ACTIVITY_END)
              .where(F.col("member_id").isNotNull())
              .select("member_id", utc_month("started_at").alias("month")).distinct())
    retained = (cohorts.join(active, "member_id")
                .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
                .where(F.col("month_offset") >= 0)
                .groupBy("cohort_month", "month_offset")
                .agg(F.countDistinct("member_id").alias("retained")))
    return (grid.join(retained, ["cohort_month", "month_offset"], "left")
            .select("cohort_month", F.col("month_offset").cast("int"), "cohort_size",
                    F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
                    (F.coalesce("retained", F.lit(0)) / F.col("cohort_size")).alias("retention_rate")))


ACTIVITY_END_SQL = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"

DAILY_ACTIVE_MEMBERS_SQL = f"""
WITH {VALID_PLAYS_SQL}, p AS (
  SELECT member_id, (started_at AT TIME ZONE 'UTC')::DATE AS day, watch_seconds FROM valid
  WHERE member_id IS NOT NULL AND started_at < {ACTIVITY_END_SQL}
), days AS (
  SELECT d::DATE AS day FROM range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)
), daily AS (
  SELECT day, COUNT(DISTINCT member_id) AS dau, COUNT(*) AS n_plays,
         SUM(watch_seconds) / 3600.0 AS watch_hours
  FROM p GROUP BY day
), weekly AS (
  SELECT d.day, COUNT(DISTINCT p.member_id) AS wau
  FROM days d JOIN p ON p.day BETWEEN d.day - 6 AND d.day GROUP BY d.day
)
SELECT day, COALESCE(dau, 0)::BIGINT AS dau, COALESCE(wau, 0)::BIGINT AS wau,
       COALESCE(n_plays, 0)::BIGINT AS n_plays, COALESCE(watch_hours, 0.0)::DOUBLE AS watch_hours
FROM days LEFT JOIN daily USING (day) LEFT JOIN weekly USING (day)
"""

RETENTION_COHORTS_SQL = f"""
WITH {VALID_PLAYS_SQL}, cohorts AS (
  SELECT member_id, date_trunc('month', signup_at AT TIME ZONE 'UTC')::DATE AS cohort_month
  FROM members
  WHERE signup_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND signup_at < {ACTIVITY_END_SQL}
), sizes AS (
  SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month
), grid AS (
  SELECT cohort_month, cohort_size, o AS month_offset,
         (cohort_month + to_months(o))::DATE AS month
  FROM sizes, range(0, 6) t(o) WHERE (cohort_month + to_months(o))::DATE <= DATE '2026-06-01'
), active AS (
  SELECT DISTINCT member_id, date_trunc('month', started_at AT TIME ZONE 'UTC')::DATE AS month
  FROM valid WHERE member_id IS NOT NULL AND started_at < {ACTIVITY_END_SQL}
)
SELECT g.cohort_month, g.month_offset::INT AS month_offset, g.cohort_size,
       COUNT(DISTINCT a.member_id)::BIGINT AS retained,
       COUNT(DISTINCT a.member_id) / g.cohort_size AS retention_rate
FROM grid g JOIN cohorts c ON c.cohort_month = g.cohort_month
LEFT JOIN active a ON a.member_id = c.member_id AND a.month = g.month
GROUP BY g.cohort_month, g.month_offset, g.cohort_size
"""


# Watch-time buckets: [0,60), [60,600), [600,1800), [1800,3600), [3600,7200), [7200,86400].
WATCH_BUCKET_SPLITS = [0.0, 60.0, 600.0, 1800.0, 3600.0, 7200.0, 86400.0]


def _device_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = valid_plays(read_table(spark, data_dir, "plays"), ["device"])
    return plays.select(trim_lower("device").alias("device"),
                        F.col("watch_seconds").cast("double").alias("watch_seconds"))


def bucketize_watch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid plays per (device, watch-time bucket)."""
    bucketed = Bucketizer(splits=WATCH_BUCKET_SPLITS, inputCol="watch_seconds",
                          outputCol="bucket").transform(_device_plays(spark, data_dir))
    return (bucketed.groupBy("device", F.col("bucket").cast("int").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_plays")))


BUCKETIZE_WATCH_SECONDS_SQL = f"""
WITH {VALID_PLAYS_SQL}
SELECT lower(trim(device)) AS device,
       (CASE WHEN watch_seconds < 60 THEN 0 WHEN watch_seconds < 600 THEN 1
             WHEN watch_seconds < 1800 THEN 2 WHEN watch_seconds < 3600 THEN 3
             WHEN watch_seconds < 7200 THEN 4 ELSE 5 END)::INT AS bucket,
       COUNT(*) AS n_plays
FROM valid GROUP BY 1, 2
"""


def exact_percentiles_watch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, p90 and p99 of watch time per device (linear interpolation).

    ``percentile`` keeps a value-to-count map per group, and watch times take
    at most 86401 values, so memory per group stays bounded however many
    plays a device has.
    """
    p = F.percentile("watch_seconds", [0.5, 0.9, 0.99])
    return (_device_plays(spark, data_dir).groupBy("device")
            .agg(F.count(F.lit(1)).alias("n"), p.alias("p"))
            .select("device", "n", *[F.col("p")[i].alias(n) for i, n in
                                     enumerate(["p50", "p90", "p99"])]))


EXACT_PERCENTILES_WATCH_SECONDS_SQL = f"""
WITH {VALID_PLAYS_SQL}
SELECT lower(trim(device)) AS device, COUNT(*) AS n,
       quantile_cont(watch_seconds, 0.5) AS p50, quantile_cont(watch_seconds, 0.9) AS p90,
       quantile_cont(watch_seconds, 0.99) AS p99
FROM valid GROUP BY 1
"""


def approx_percentiles_watch_seconds(spark: SparkSession, data_dir: str,
                                     accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 per device; rank error at most 1/accuracy."""
    p = F.percentile_approx("watch_seconds", [0.5, 0.9, 0.99], accuracy)
    return (_device_plays(spark, data_dir).groupBy("device")
            .agg(F.count(F.lit(1)).alias("n"), p.alias("p"))
            .select("device", "n", *[F.col("p")[i].cast("double").alias(n) for i, n in
                                     enumerate(["p50", "p90", "p99"])]))


def approx_distinct_viewers_per_movie(spark: SparkSession, data_dir: str,
                                      lg_config_k: int = 14) -> DataFrame:
    """Distinct viewers per title from mergeable HyperLogLog sketches."""
    plays = read_table(spark, data_dir, "plays").where(F.col("member_id").isNotNull())
    return (plays.groupBy("movie_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("member_id", lg_config_k))
                 .alias("est_members"))
            .select("movie_id", F.greatest(F.col("est_members"), F.lit(1)).cast("bigint")
                    .alias("est_members")))


def _misra_gries(counters: int):
    """Per-partition frequent-items summary with at most ``counters`` entries."""

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["movie_id"].value_counts()
            summary = summary.add(counts, fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"movie_id": summary.index.astype("int64"),
                            "n": summary.values.astype("int64")})

    return summarize


def approx_top_played_movies(spark: SparkSession, data_dir: str, top: int = 20,
                             counters: int = 4000) -> DataFrame:
    """The most-played titles from a bounded-memory frequent-items summary.

    Each partition of distinct plays keeps a Misra-Gries summary of at most
    ``counters`` titles, which undercounts a title by at most n/(counters+1);
    summaries are added per title, so the total error stays within
    N/(counters+1) and memory per task within ``counters`` entries.
    """
    plays = distinct_plays(read_table(spark, data_dir, "plays"), ["movie_id"]).select("movie_id")
    summaries = plays.mapInPandas(_misra_gries(counters), "movie_id bigint, n bigint")
    merged = summaries.groupBy("movie_id").agg(F.sum("n").alias("est_plays"))
    leaders = merged.orderBy(F.desc("est_plays"), F.asc("movie_id")).limit(top)
    ranked = leaders.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("est_plays"), F.asc("movie_id"))))
    return ranked.select(F.col("rank").cast("int"), "movie_id", "est_plays")

