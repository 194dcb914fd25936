"""Forecasts of title demand and member spend, each with a backtest from an earlier origin.

A forecast made at an origin uses only what was received or paid before it.  The backtest applies the same method
at an earlier origin and sets its forecasts beside what happened.  The holdout errors are written beside
the forecasts: see ``holdout_error``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clean import paid_cny, trim_lower
from ..functions.time import ACTIVITY_END, ACTIVITY_START, MICROS_PER_DAY, utc_micros, utc_ts
from ..operators.dedup import PLAY_TIE_ORDER, distinct_plays
from ..session import work_dir
from ..sources.sinks import materialize, read_written
from ..sources.tables import read_table

WEEK = 7 * MICROS_PER_DAY
FORECAST_WEEKS = 4
DEMAND_BACKTEST = "2026-06-03"
# Weight of the newest week in a title's level: candidates, of which the best on past weeks is taken.
SMOOTHING = (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0)

SPEND_DAYS = 90
SPEND_BACKTEST = "2026-04-02"


def _publish(spark: SparkSession, data_dir: str, name: str, forecast: DataFrame) -> DataFrame:
    """Write a forecast and its holdout errors; ``naive`` is the simple forecast that it has to beat."""
    forecast = materialize(forecast, work_dir(spark, data_dir, "forecasts", name, "rows"))

    def rmse(column: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(column) - F.col("backtest_actual"), F.lit(2.0))))

    materialize(forecast.agg(rmse("backtest_forecast").alias("rmse"), rmse("naive").alias("naive_rmse")),
                work_dir(spark, data_dir, "forecasts", name, "holdout"))
    return forecast.drop("naive")


def holdout_error(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The backtest's root mean squared error, and that of the simple forecast, as last written."""
    return read_written(spark, work_dir(spark, data_dir, "forecasts", name, "holdout"))


def smoothed(series: Column, weight: float) -> Column:
    """Level after the last value of an array, and the summed squares of its one-step errors.

    The first values are averaged until each new one would weigh less than ``weight``.
    """
    def step(state: Column, value: Column) -> Column:
        error, n = value - state["level"], state["n"] + 1
        return F.struct((state["level"] + error * F.greatest(F.lit(weight), 1 / n)).alias("level"),
                        (state["squares"] + F.when(state["n"] > 0, error * error).otherwise(0.0)).alias("squares"),
                        n.alias("n"))

    start = F.struct(F.lit(0.0).alias("level"), F.lit(0.0).alias("squares"), F.lit(0.0).alias("n"))
    return F.aggregate(series, start, step)


def title_levels(plays: DataFrame, movies: DataFrame, origin: str) -> DataFrame:
    """Expected plays a week (``level``) and those of the last week (``naive``) of every title at ``origin``.

    A title's history is a short array: its plays in each whole week of the activity period before the origin.
    """
    weeks = (utc_micros(origin) - utc_micros(ACTIVITY_START)) // WEEK
    age = F.floor((F.lit(utc_micros(origin)) - F.unix_micros("started_at") - 1) / WEEK).cast("int")
    known = plays.where((F.col("received_at") < utc_ts(origin)) & (F.col("started_at") < utc_ts(origin)))
    counts = known.groupBy("movie_id", age.alias("age")).agg(F.count(F.lit(1)).alias("n")).where(F.col("age") < weeks)
    history = counts.groupBy("movie_id").agg(F.map_from_entries(F.collect_list(F.struct("age", "n"))).alias("weeks"))
    series = F.transform(F.sequence(F.lit(weeks - 1), F.lit(0), F.lit(-1)),
                         lambda i: F.coalesce(F.try_element_at("weeks", i), F.lit(0)).cast("double"))
    levels = movies.select("movie_id").join(history, "movie_id", "left").select("movie_id", series.alias("series"))
    levels = levels.select("movie_id", F.element_at("series", -1).alias("naive"),
                           *[smoothed(F.col("series"), w).alias(f"w{i}") for i, w in enumerate(SMOOTHING)])
    errors = levels.agg(*[F.coalesce(F.sum(f"w{i}.squares"), F.lit(0.0)) for i in range(len(SMOOTHING))]).first()
    best = min(range(len(SMOOTHING)), key=lambda i: errors[i])
    return levels.select("movie_id", "naive", F.col(f"w{best}.level").alias("level"))


def title_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays of every title in each of the next four weeks, and the same four weeks earlier beside what came.

    Each title's weekly plays are smoothed exponentially, by one weight for all titles that would have
    predicted the weeks before the origin best.
    """
    movies = read_table(spark, data_dir, "movies")
    plays = distinct_plays(read_table(spark, data_dir, "plays"), PLAY_TIE_ORDER).where(
        (F.col("started_at") >= utc_ts(ACTIVITY_START)) & (F.col("started_at") <= F.col("received_at")))
    plays = materialize(plays.select("movie_id", "started_at", "received_at"),
                        work_dir(spark, data_dir, "forecasts", "title_demand", "plays"))
    week = (F.floor((F.unix_micros("started_at") - utc_micros(DEMAND_BACKTEST)) / WEEK) + 1).cast("int")
    actual = plays.groupBy("movie_id", week.alias("week")).agg(F.count(F.lit(1)).alias("actual"))
    now = title_levels(plays, movies, ACTIVITY_END).select("movie_id", F.col("level").alias("forecast_plays"))
    then = title_levels(plays, movies, DEMAND_BACKTEST).withColumnRenamed("level", "backtest_forecast")
    weeks = F.explode(F.sequence(F.lit(1), F.lit(FORECAST_WEEKS))).alias("week")
    return _publish(spark, data_dir, "title_demand", now.join(then, "movie_id").select("*", weeks).join(
        actual, ["movie_id", "week"], "left").select(
        "movie_id", "week", "forecast_plays", "backtest_forecast",
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("backtest_actual"), "naive"))


def expected_spend(members: DataFrame, payments: DataFrame, origin: str) -> DataFrame:
    """Each member's expected spend in the 90 days from ``origin`` on, by what was paid before.

    Few members pay often enough to be judged by their own history alone.  So both the number of payments
    and their amount are drawn from the member's own mean towards that of all members with the plan, the more so
    the less members of the plan differ in it beyond chance.
    """
    days = (utc_micros(origin) - utc_micros(ACTIVITY_START)) / MICROS_PER_DAY
    own = payments.where((F.col("paid_at") >= utc_ts(ACTIVITY_START)) & (F.col("paid_at") < utc_ts(origin))).groupBy(
        "member_id").agg(F.count(F.lit(1)).alias("n"), F.avg("amount").alias("mean"),
                         F.sum(F.col("amount") * F.col("amount")).alias("squares"))
    rows = members.select("member_id", F.coalesce(trim_lower("plan"), F.lit("")).alias("plan")).join(
        own, "member_id", "left").fillna(0, ["n", "mean", "squares"])
    n, mean = F.col("n"), F.col("mean")
    plans = rows.groupBy("plan").agg(
        F.avg(n).alias("rate"), F.var_pop(n).alias("spread"), F.sum(n).alias("payments"),
        F.sum(n * n).alias("n2"), F.count(F.when(n > 0, 1)).alias("payers"), F.sum(n * mean).alias("total"),
        F.sum(n * mean * mean).alias("between"), F.sum("squares").alias("all_squares"))

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(0.0)

    # Chance alone gives counts a variance equal to their mean; the rest is difference between members.
    plans = plans.withColumns({
        "price": ratio(F.col("total"), F.col("payments")),
        "own_rate": F.greatest(F.lit(0.0), ratio(F.col("spread") - F.col("rate"), F.col("spread"))),
        "within": F.greatest(F.lit(0.0), ratio(F.col("all_squares") - F.col("between"), F.col("payments") - F.col("payers")))})
    plans = plans.withColumn("differ", F.greatest(F.lit(0.0), ratio(
        F.col("between") - F.col("total") * F.col("price") - (F.col("payers") - 1) * F.col("within"),
        F.col("payments") - ratio(F.col("n2"), F.col("payments")))))
    count = F.col("rate") + F.col("own_rate") * (n - F.col("rate"))
    weight = ratio(n * F.col("differ"), n * F.col("differ") + F.col("within"))
    amount = F.col("price") + weight * (mean - F.col("price"))
    return rows.join(plans.drop("n2", "total"), "plan").select(
        "member_id", F.greatest(F.lit(0.0), count * amount * (SPEND_DAYS / days)).alias("expected"))


def member_ltv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's expected spend in the next 90 days, and the same 90 days earlier beside what they spent."""
    members = read_table(spark, data_dir, "members").select("member_id", "plan")
    paid = read_table(spark, data_dir, "payments").where(paid_cny() & F.col("amount").isNotNull()).select(
        "payment_id", "member_id", "paid_at", "amount").distinct()
    paid = materialize(paid, work_dir(spark, data_dir, "forecasts", "member_ltv", "payments"))
    payments = paid.withColumn("amount", F.col("amount").cast("double"))
    now = expected_spend(members, payments, ACTIVITY_END).withColumnRenamed("expected", "forecast_90d")
    then = expected_spend(members, payments, SPEND_BACKTEST).withColumnRenamed("expected", "backtest_forecast")
    origin = utc_ts(SPEND_BACKTEST)
    day = F.expr(f"INTERVAL '{SPEND_DAYS * 24}' HOUR")

    def spend(start: Column, name: str) -> DataFrame:
        return paid.where((F.col("paid_at") >= start) & (F.col("paid_at") < start + day)).groupBy("member_id").agg(
            F.sum("amount").alias(name))

    rows = now.join(then, "member_id").join(spend(origin, "actual"), "member_id", "left").join(
        spend(origin - day, "earlier"), "member_id", "left")
    mean = rows.agg(F.coalesce(F.sum("earlier"), F.lit(0)).cast("double") / F.greatest(F.count(F.lit(1)), F.lit(1))).first()[0]
    return _publish(spark, data_dir, "member_ltv", rows.select(
        "member_id", "forecast_90d", "backtest_forecast",
        F.coalesce("actual", F.lit(0)).cast("decimal(22,2)").alias("backtest_actual"), F.lit(mean).alias("naive")))
