"""Subscription income shared among the titles that the paying members watched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clean import paid_cny
from ..functions.time import utc_month
from ..sources.tables import read_table
from .accounts import watched_plays


def title_royalty_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and title: its payers and its part of what they paid, by time watched.

    Each payer's income of a month goes to the titles they watched in that month.  Income of payers who
    watched nothing stays in a row without a title, so that a month's rows add up to all its income.  Plays
    are summed per member, month and title first; joins see at most one row for each title of a member.
    """
    payments = read_table(spark, data_dir, "payments").where(paid_cny() & F.col("amount").isNotNull())
    income = (payments.select("payment_id", "member_id", "paid_at", "amount").distinct()
              .groupBy("member_id", utc_month("paid_at").alias("month")).agg(F.sum("amount").alias("income")))
    watched = (watched_plays(read_table(spark, data_dir, "plays"))
               .groupBy("member_id", utc_month("started_at").alias("month"), "movie_id")
               .agg(F.sum("watch_seconds").alias("seconds")))
    payer = ["member_id", "month"]
    totals = watched.groupBy(*payer).agg(F.sum("seconds").alias("all_seconds"))
    shares = income.join(totals, payer, "left").join(watched, payer, "left")
    share = F.col("income").cast("double") * F.coalesce(F.col("seconds") / F.col("all_seconds"), F.lit(1.0))
    return shares.groupBy("month", "movie_id").agg(
        F.count(F.lit(1)).alias("n_payers"), F.sum(share).alias("income_cny"))


TITLE_ROYALTY_SHARES_SQL = """
WITH first_copy AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY received_at, started_at NULLS FIRST,
    watch_seconds NULLS FIRST, member_id NULLS FIRST, movie_id NULLS FIRST) = 1
), watched AS (
  SELECT member_id, date_trunc('month', started_at AT TIME ZONE 'UTC')::DATE AS month, movie_id,
         SUM(watch_seconds) AS seconds
  FROM first_copy
  WHERE watch_seconds BETWEEN 1 AND 86400 AND started_at <= received_at
    AND started_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  GROUP BY ALL
), income AS (
  SELECT member_id, date_trunc('month', paid_at AT TIME ZONE 'UTC')::DATE AS month, SUM(amount) AS income
  FROM (SELECT DISTINCT payment_id, member_id, paid_at, amount FROM payments
        WHERE lower(trim(status)) = 'paid' AND upper(trim(currency)) = 'CNY' AND amount IS NOT NULL)
  GROUP BY ALL
)
SELECT i.month, w.movie_id, COUNT(*) AS n_payers,
       SUM(i.income::DOUBLE * COALESCE(w.seconds / t.seconds, 1)) AS income_cny
FROM income i
LEFT JOIN (SELECT member_id, month, SUM(seconds) AS seconds FROM watched GROUP BY ALL) t USING (member_id, month)
LEFT JOIN watched w USING (member_id, month)
GROUP BY i.month, w.movie_id
"""
