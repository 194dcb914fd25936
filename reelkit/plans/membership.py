"""Membership over time: the profile a member had at any moment, and how long members stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clean import trim_lower
from ..functions.time import ACTIVITY_END, ACTIVITY_START, MICROS_PER_DAY, utc_ts
from ..operators.dedup import first_by
from ..sources.tables import read_table


def member_changes(updates: DataFrame) -> DataFrame:
    """One change per member and instant: a delete, else the upsert with the greatest (plan, city)."""
    ops = updates.withColumn("op", trim_lower("op")).where(
        F.col("op").isin("upsert", "delete") & F.col("member_id").isNotNull())
    return first_by(ops.withColumn("gone", F.col("op") == "delete"), ["member_id", "changed_at"],
                    ["gone", "plan", "city"], latest=True)


def member_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member and unbroken period with the same plan and city.

    A profile counts as a change at signup, unless the feed has one that early.  Changes that leave
    everything as it was are dropped, so each remaining one ends the period before it.  Repeated changes
    collapse before the one shuffle by member, which both windows share.
    """
    changes = member_changes(read_table(spark, data_dir, "member_updates"))
    profiles = read_table(spark, data_dir, "members").select(
        "member_id", F.col("signup_at").alias("changed_at"), F.lit(False).alias("gone"), "plan", "city")
    events = (changes.withColumn("fed", F.lit(True))
              .unionByName(profiles.withColumn("fed", F.lit(False))))
    member = Window.partitionBy("member_id")
    first_fed = F.min(F.when(F.col("fed"), F.col("changed_at"))).over(member)
    events = events.withColumn("first_fed", first_fed).where(
        F.col("fed") | F.col("first_fed").isNull() | (F.col("changed_at") < F.col("first_fed")))

    in_order = member.orderBy("changed_at")
    # After a delete nothing holds, whatever plan and city the delete itself names.
    state = F.when(~F.col("gone"), F.struct("plan", "city"))
    states = events.withColumn("state", state).withColumns({
        "before": F.lag("state").over(in_order), "turn": F.row_number().over(in_order)})
    turns = states.where((F.col("turn") == 1) | ~F.col("state").eqNullSafe(F.col("before")))
    periods = turns.withColumn("valid_to", F.lead("changed_at").over(in_order))
    return periods.where(F.col("state").isNotNull()).select(
        "member_id", F.col("changed_at").alias("valid_from"), "valid_to", "state.plan", "state.city")


MEMBER_PROFILE_HISTORY_SQL = """
WITH fed AS (
  SELECT member_id, changed_at, lower(trim(op)) = 'delete' AS gone, plan, city FROM member_updates
  WHERE lower(trim(op)) IN ('upsert', 'delete') AND member_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY member_id, changed_at
    ORDER BY lower(trim(op)) = 'delete' DESC, plan DESC NULLS LAST, city DESC NULLS LAST) = 1
), events AS (
  SELECT * FROM fed
  UNION ALL
  SELECT member_id, signup_at, false, plan, city FROM members m
  WHERE NOT EXISTS (SELECT 1 FROM fed f WHERE f.member_id = m.member_id AND f.changed_at <= m.signup_at)
), turns AS (
  SELECT * FROM events
  WINDOW w AS (PARTITION BY member_id ORDER BY changed_at)
  QUALIFY row_number() OVER w = 1 OR gone IS DISTINCT FROM lag(gone) OVER w
    OR (NOT gone AND (plan IS DISTINCT FROM lag(plan) OVER w OR city IS DISTINCT FROM lag(city) OVER w))
), periods AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY member_id ORDER BY changed_at) AS valid_to FROM turns
)
SELECT member_id, changed_at AS valid_from, valid_to, plan, city FROM periods WHERE NOT gone
"""


def member_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier estimate per plan of the share of members still there at each age in days.

    Members who signed up before the activity period are at risk only from the age they had when it began,
    and those who have not left are at risk up to its end.  Members are counted per plan and age at which
    they come and go before anything is ordered, so the windows see one row per plan and day of age.
    """
    begin, finish = utc_ts(ACTIVITY_START), utc_ts(ACTIVITY_END)
    members = (read_table(spark, data_dir, "members").where(F.col("signup_at") < finish)
               .select("member_id", trim_lower("plan").alias("plan"), "signup_at",
                       F.greatest("signup_at", begin).alias("start")))
    deletes = (read_table(spark, data_dir, "member_updates")
               .where((trim_lower("op") == "delete") & (F.col("changed_at") >= begin)
                      & (F.col("changed_at") < finish))
               .select("member_id", "changed_at").distinct())
    left = (members.join(deletes, "member_id").where(F.col("changed_at") >= F.col("start"))
            .groupBy("member_id").agg(F.min("changed_at").alias("left_at")))

    def age(at: F.Column) -> F.Column:
        return F.floor((F.unix_micros(at) - F.unix_micros("signup_at")) / MICROS_PER_DAY).cast("int")

    watched = members.join(left, "member_id", "left").select(
        "plan", age(F.col("start")).alias("first"), age(F.coalesce("left_at", finish)).alias("last"),
        F.col("left_at").isNotNull().cast("bigint").alias("leaves"))

    def event(at: F.Column, come=0, go=0, leave=0) -> F.Column:
        return F.struct(at.alias("age_days"), *[
            (v if isinstance(v, F.Column) else F.lit(v)).cast("bigint").alias(n)
            for n, v in (("come", come), ("go", go), ("n_left", leave))])

    events = watched.select("plan", F.explode(F.array(
        event(F.lit(0)), event(F.col("first"), come=1),
        event(F.col("last"), go=1, leave=F.col("leaves")))).alias("e")).select("plan", "e.*")
    ages = events.groupBy("plan", "age_days").agg(*[F.sum(c).alias(c) for c in ("come", "go", "n_left")])
    upto = Window.partitionBy("plan").orderBy("age_days").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Members are still at risk at the age at which they go.
    ages = ages.withColumn("at_risk", F.sum("come").over(upto) - F.sum("go").over(upto) + F.col("go"))
    stay = F.when(F.col("n_left") > 0, 1 - F.col("n_left") / F.col("at_risk")).otherwise(F.lit(1.0))
    return (ages.withColumn("stay", stay).withColumn("survival", F.product("stay").over(upto))
            .where((F.col("age_days") == 0) | (F.col("n_left") > 0))
            .select("plan", "age_days", "at_risk", "n_left", "survival"))


MEMBER_SURVIVAL_CURVE_SQL = """
WITH watched AS (
  SELECT member_id, lower(trim(plan)) AS plan, signup_at,
         greatest(signup_at, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS start
  FROM members WHERE signup_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
), leaving AS (
  SELECT w.*, (SELECT min(changed_at) FROM member_updates u
               WHERE u.member_id = w.member_id AND lower(trim(op)) = 'delete' AND changed_at >= w.start
                 AND changed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00') AS left_at
  FROM watched w
), spans AS (
  SELECT plan, left_at IS NOT NULL AS leaves,
         (epoch_us(start) - epoch_us(signup_at)) // 86400000000 AS first_age,
         (epoch_us(COALESCE(left_at, TIMESTAMPTZ '2026-07-01 00:00:00+00')) - epoch_us(signup_at))
           // 86400000000 AS last_age
  FROM leaving
), ages AS (
  SELECT plan, 0 AS age_days FROM spans UNION SELECT plan, last_age FROM spans WHERE leaves
), risks AS (
  SELECT a.plan, a.age_days, COUNT(*) FILTER (a.age_days BETWEEN first_age AND last_age) AS at_risk,
         COUNT(*) FILTER (leaves AND last_age = a.age_days) AS n_left
  FROM ages a JOIN spans s ON a.plan IS NOT DISTINCT FROM s.plan GROUP BY a.plan, a.age_days
)
SELECT plan, age_days::INT AS age_days, at_risk, n_left,
       product(CASE WHEN n_left > 0 THEN 1 - n_left / at_risk ELSE 1 END)
         OVER (PARTITION BY plan ORDER BY age_days) AS survival
FROM risks
"""
