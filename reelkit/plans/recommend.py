"""Recommendation jobs: explicit-rating and implicit-feedback factor models.

Factor models are MLlib ALS fits on the current ratings (or play counts);
their factors stay distributed, and recommendations skip what a member has
already rated or watched.  Held-out pairs are chosen by key:
(member_id + movie_id) % 5 = 0.
"""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import TRAIN_TEST_BOUNDARY, utc_ts
from ..operators.dedup import PLAY_TIE_ORDER, current_ratings, distinct_plays
from ..operators.recommend import number_ids, original_ids, recommend_unseen
from ..session import work_dir
from ..sources.sinks import materialize, write_table
from ..sources.tables import read_table

DEFAULT_RANK = 10
DEFAULT_REG = 0.1


def _als(rank: int, reg: float, implicit: bool = False, alpha: float = 1.0) -> ALS:
    # A checkpoint holds only the titles' factors, and lets ALS delete the far larger shuffle files of its iteration.
    return ALS(userCol="member_id", itemCol="movie_id", ratingCol="rating", rank=rank,
               regParam=reg, maxIter=15, implicitPrefs=implicit, alpha=alpha, seed=13,
               coldStartStrategy="drop", nonnegative=False, checkpointInterval=1)


def _rating_frame(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Current ratings with ids that ALS accepts, and the numbers of ids that it does not (see ``number_ids``)."""
    cur = current_ratings(read_table(spark, data_dir, "ratings")).select(
        "member_id", "movie_id", "rating")
    cur = cur.withColumn("is_test", (F.col("member_id") % 5 + F.col("movie_id") % 5) % 5 == 0)
    return _model_input(spark, data_dir, name, cur)


def _model_input(spark: SparkSession, data_dir: str, name: str,
                 pairs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """``pairs`` with ids that ALS accepts, written once, as models and lists read them many times."""
    pairs = materialize(pairs, work_dir(spark, data_dir, "tables", f"{name}_pairs"))
    return number_ids(pairs, work_dir(spark, data_dir, "models", f"{name}_ids"), "member_id", "movie_id")


def holdout_rmse(train: DataFrame, test: DataFrame, rank: int, reg: float) -> tuple[float, float]:
    """RMSE of an ALS model and of the training mean on held-out pairs with known member and title."""
    model = _als(rank, reg).fit(train)
    pred = model.transform(test).select("rating", "prediction").cache()
    rmse = RegressionEvaluator(metricName="rmse", labelCol="rating",
                               predictionCol="prediction").evaluate(pred)
    mean = train.agg(F.avg("rating")).first()[0]
    base = pred.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    pred.unpersist()
    return float(rmse), float(base)


def als_top10_recommendations(spark: SparkSession, data_dir: str, k: int = 10,
                              rank: int = DEFAULT_RANK, reg: float = DEFAULT_REG) -> DataFrame:
    """Ten best-scoring unrated titles per rater from a factor model of current ratings.

    A model fitted on the training pairs is scored on held-out pairs (RMSE
    against the training-mean baseline, written as a metrics table); the
    recommendations come from a model fitted on all current ratings, which is
    saved.  Titles without any rating have no factors: they are offered
    (score 0) only to members for whom fewer than ``k`` rated titles remain.
    """
    ratings, numbers = _rating_frame(spark, data_dir, "als_ratings")
    rmse, base = holdout_rmse(ratings.where(~F.col("is_test")), ratings.where(F.col("is_test")),
                              rank, reg)
    write_table(spark.createDataFrame([(rank, reg, rmse, base)],
                                      "rank int, reg_param double, rmse double, baseline_rmse double"),
                work_dir(spark, data_dir, "tables", "als_holdout_metrics"))
    model = _als(rank, reg).fit(ratings)
    model.write().overwrite().save(work_dir(spark, data_dir, "models", "als_ratings"))
    seen = ratings.select("member_id", "movie_id")
    recs = original_ids(recommend_unseen(model, seen, k, "member_id", "movie_id"), numbers)
    seen = original_ids(seen, numbers)
    recs = _fill_with_unrated_titles(spark, data_dir, recs, seen, k)
    path = work_dir(spark, data_dir, "tables", "als_recommendations")
    write_table(recs, path)
    return spark.read.schema("member_id BIGINT, movie_id BIGINT, rank INT, score DOUBLE").parquet(path)


def _fill_with_unrated_titles(spark: SparkSession, data_dir: str, recs: DataFrame,
                              seen: DataFrame, k: int) -> DataFrame:
    """Complete short lists with catalog titles that nobody rated (score 0)."""
    have = recs.groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
    short = seen.select("member_id").distinct().join(have, "member_id", "left").fillna(0, ["n"]) \
        .where(F.col("n") < k)
    if not short.limit(1).count():
        return recs
    cold = (read_table(spark, data_dir, "movies").select("movie_id")
            .join(seen.select("movie_id").distinct(), "movie_id", "left_anti"))
    # Any member needs at most k cold titles; the k smallest ids suffice for all.
    first_cold = [r["movie_id"] for r in cold.orderBy("movie_id").limit(k).collect()]
    if not first_cold:
        return recs
    extra = short.select("member_id", F.explode(F.array(*[F.lit(int(x)) for x in first_cold]))
                         .alias("movie_id"), F.lit(0.0).alias("score"))
    both = recs.select("member_id", "movie_id", "score").unionByName(extra)
    w = Window.partitionBy("member_id").orderBy(F.desc("score"), F.asc("movie_id"))
    return (both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("member_id", "movie_id", F.col("rank").cast("int"), "score"))


ALS_GRID_RANKS = (5, 10, 20)
ALS_GRID_REGS = (0.05, 0.1, 0.3)


def tune_als_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of ALS models over ranks and regularisation; the best is flagged."""
    ratings = _rating_frame(spark, data_dir, "als_grid")[0]
    train, test = ratings.where(~F.col("is_test")), ratings.where(F.col("is_test"))
    rows = []
    for rank in ALS_GRID_RANKS:
        for reg in ALS_GRID_REGS:
            rmse, base = holdout_rmse(train, test, rank, reg)
            rows.append((rank, reg, rmse, base))
    best = min(rows, key=lambda r: (r[2], r[0], r[1]))
    return spark.createDataFrame([(*r, r is best) for r in rows],
                                 "rank int, reg_param double, rmse double, baseline_rmse double, "
                                 "best boolean")


def implicit_als_from_plays(spark: SparkSession, data_dir: str, k: int = 10, rank: int = 20,
                            reg: float = 0.1, alpha: float = 10.0) -> DataFrame:
    """Ten unwatched titles per member from an implicit-feedback factor model of plays.

    Feedback strength is ln(1 + plays of the title by the member) over plays
    before the train/test boundary.
    """
    plays = distinct_plays(read_table(spark, data_dir, "plays"), PLAY_TIE_ORDER).where(
        F.col("member_id").isNotNull() & (F.col("started_at") < utc_ts(TRAIN_TEST_BOUNDARY)))
    counts = (plays.groupBy("member_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("rating", F.log1p(F.col("n").cast("double"))))
    counts, numbers = _model_input(spark, data_dir, "als_implicit_plays", counts)
    model = _als(rank, reg, implicit=True, alpha=alpha).fit(counts)
    model.write().overwrite().save(work_dir(spark, data_dir, "models", "als_implicit_plays"))
    recs = original_ids(recommend_unseen(model, counts.select("member_id", "movie_id"), k,
                                         "member_id", "movie_id"), numbers)
    path = work_dir(spark, data_dir, "tables", "implicit_recommendations")
    write_table(recs, path)
    return spark.read.schema("member_id BIGINT, movie_id BIGINT, rank INT, score DOUBLE").parquet(path)
