"""Regression jobs: how member activity explains member spend.

The feature table is one row per member (a join of per-member aggregates);
fits run either as an MLlib estimator over that table or, for penalised
least squares over a few features, from one pass of sufficient statistics.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clean import trim_lower
from ..operators import linear
from ..operators.member_features import (member_activity_spend, rating_activity,
                                         with_aggregates)
from ..session import work_dir
from ..sources.sinks import materialize, write_table
from ..sources.tables import read_table

# Held-out rows: members whose id is divisible by five.
HOLDOUT_FOLD = 0
FOLDS = 5


def member_spend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """member_id, plan, n_plays, n_titles, watch_hours, spend for every member."""
    members = read_table(spark, data_dir, "members")
    base = member_activity_spend(members, read_table(spark, data_dir, "plays"),
                                 read_table(spark, data_dir, "payments"))
    return base.join(members.select("member_id", "plan"), "member_id")


def spend_regression_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit spend ~ a + b * n_plays on training members; held-out RMSE per plan.

    Training members have ``member_id % 5 <> 0``.  The member table (one
    pass over plays and payments) is written once; the fit and the scoring of
    held-out members both read the written copy.  The fitted pipeline is
    saved next to the job's other outputs and applied to held-out members;
    the error report is one grouped aggregation.
    """
    table = materialize(member_spend_table(spark, data_dir).withColumn(
        "is_test", (F.col("member_id") % FOLDS) == HOLDOUT_FOLD),
        work_dir(spark, data_dir, "tables", "member_spend"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["n_plays"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="spend", solver="normal",
                         regParam=0.0, standardization=False),
    ])
    model = pipeline.fit(table.where(~F.col("is_test")))
    path = work_dir(spark, data_dir, "models", "spend_by_plays")
    model.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(table.where(F.col("is_test")))
    err = F.col("spend") - F.col("prediction")
    return (scored.groupBy(trim_lower("plan").alias("plan"))
            .agg(F.count(F.lit(1)).alias("n_members"),
                 F.sqrt(F.avg(err * err)).alias("rmse")))


SPEND_REGRESSION_BY_PLAN_SQL = """
WITH plays_per AS (
  SELECT member_id, COUNT(DISTINCT play_id) AS n_plays FROM plays
  WHERE member_id IS NOT NULL GROUP BY member_id
), pay AS (
  SELECT DISTINCT payment_id, member_id, amount FROM payments
  WHERE lower(trim(status)) = 'paid' AND upper(trim(currency)) = 'CNY' AND amount IS NOT NULL
), spend AS (SELECT member_id, SUM(amount)::DOUBLE AS spend FROM pay GROUP BY member_id),
t AS (
  SELECT m.member_id, lower(trim(m.plan)) AS plan, COALESCE(p.n_plays, 0) AS n_plays,
         COALESCE(s.spend, 0) AS spend
  FROM members m LEFT JOIN plays_per p USING (member_id) LEFT JOIN spend s USING (member_id)
), fit AS (
  SELECT REGR_SLOPE(spend, n_plays) AS b, REGR_INTERCEPT(spend, n_plays) AS a
  FROM t WHERE member_id % 5 <> 0
)
SELECT plan, COUNT(*) AS n_members, SQRT(AVG(POWER(spend - (a + b * n_plays), 2))) AS rmse
FROM t CROSS JOIN fit WHERE member_id % 5 = 0 GROUP BY plan
"""


def _standardized_moments(spark: SparkSession, data_dir: str, features: list[str],
                          with_ratings: bool = False):
    table = member_spend_table(spark, data_dir)
    if with_ratings:
        table = with_aggregates(table, [rating_activity(read_table(spark, data_dir, "ratings"))
                                        .select("member_id", F.col("n_rating_rows").alias("n_ratings"))],
                                ["n_ratings"])
    return table, linear.moments(table, features, "spend")[None]


def _coefficient_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def linear_regression_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares and ridge (lambda 1) of spend on standardised n_plays, n_titles.

    Features are standardised by mean and population deviation over all
    members; the fit minimises mean squared error plus lambda * |w|^2.
    """
    feats = ["n_plays", "n_titles"]
    _, m = _standardized_moments(spark, data_dir, feats)
    z = m.affine(m.mean_x, np.where(m.pop_std_x > 0, m.pop_std_x, 1.0))
    rows = []
    for lam in (0.0, 1.0):
        a, w = linear.ridge(z, lam)
        fit_r2 = linear.r2(z, a, w)
        rows.append((lam, "intercept", a, fit_r2))
        rows += [(lam, name, float(wj), fit_r2) for name, wj in zip(feats, w)]
    return _coefficient_rows(spark, rows,
                             "lambda double, term string, coefficient double, r2 double")


def lasso_regression_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1-penalised fit (penalty 1.0) of spend on four standardised activity features."""
    feats = ["n_plays", "n_titles", "watch_hours", "n_ratings"]
    _, m = _standardized_moments(spark, data_dir, feats, with_ratings=True)
    z = m.affine(m.mean_x, np.where(m.pop_std_x > 0, m.pop_std_x, 1.0))
    a, w = linear.lasso(z, 1.0)
    rows = [("intercept", a)] + [(name, float(wj)) for name, wj in zip(feats, w)]
    return _coefficient_rows(spark, rows, "term string, coefficient double")


RIDGE_LAMBDAS = (0.0, 0.01, 0.1, 1.0, 10.0)


def tune_ridge_spend_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick the ridge penalty by five-fold cross-validation on member folds.

    One aggregation pass yields moments per fold; the training moments of a
    fold are the total minus the fold, and standardisation, fit and held-out
    error all follow from them.  The best setting is refitted on all members
    and saved (coefficients with their standardisation) as a small table.
    """
    feats = ["n_plays", "n_titles"]
    table = member_spend_table(spark, data_dir).withColumn(
        "fold", (F.col("member_id") % FOLDS).cast("int"))
    per_fold = linear.moments(table, feats, "spend", by="fold")
    total = None
    for m in per_fold.values():
        total = m if total is None else total + m
    results = []
    for lam in RIDGE_LAMBDAS:
        rmses = []
        for f in range(FOLDS):
            test = per_fold.get(f)
            if test is None or test.n == 0:
                continue
            train = total - test
            scale = np.where(train.pop_std_x > 0, train.pop_std_x, 1.0)
            a, w = linear.ridge(train.affine(train.mean_x, scale), lam)
            held = test.affine(train.mean_x, scale)
            rmses.append(np.sqrt(max(linear.sse(held, a, w), 0.0) / held.n))
        results.append((lam, float(np.mean(rmses))))
    best_lam = min(results, key=lambda r: (r[1], r[0]))[0]
    scale = np.where(total.pop_std_x > 0, total.pop_std_x, 1.0)
    a, w = linear.ridge(total.affine(total.mean_x, scale), best_lam)
    saved = [("intercept", a, 0.0, 1.0)] + [
        (n, float(wj), float(mu), float(sd)) for n, wj, mu, sd in zip(feats, w, total.mean_x, scale)]
    write_table(spark.createDataFrame(saved, "term string, coefficient double, mean double, scale double")
                .coalesce(1), work_dir(spark, data_dir, "models", "ridge_spend"))
    return spark.createDataFrame([(lam, r, lam == best_lam) for lam, r in results],
                                 "lambda double, mean_rmse double, best boolean")
