"""Churn models: point-in-time member features, training, evaluation and scoring.

Features of a member are computed from activity strictly before that
member's ``as_of`` date.  Activity is first rolled up per (member, day) -- a
map-side combined aggregation that shrinks even a shared account to at most
one row per day -- and only those daily rows are joined with the labelled
population and filtered by date.  The same builder serves training (labels
with their as_of) and scoring (every member as of the end of the period).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier,
                                       RandomForestClassifier)
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clean import trim_lower, trim_upper, valid_rating
from ..functions.time import ACTIVITY_END, date_lit, utc_date
from ..operators.dedup import valid_plays
from ..operators.metrics import confusion, precision_recall_f1, roc_auc
from ..session import work_dir
from ..sources.sinks import path_exists, write_table
from ..sources.tables import read_table
from .click_model import with_probability

NUMERIC_FEATURES = ["n_plays", "watch_hours", "n_titles", "active_days", "days_since_last_play",
                    "plays_last_30d", "plays_last_7d", "n_paid", "spend", "n_failed",
                    "n_refunded", "days_since_last_payment", "n_ratings", "mean_rating",
                    "tenure_days", "age"]
CATEGORICAL_FEATURES = ["plan_c", "gender_c"]
NO_ACTIVITY_DAYS = 365


def _daily_rollups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    plays = valid_plays(read_table(spark, data_dir, "plays"), ["member_id", "movie_id"],
                        members_only=True).withColumn("day", utc_date("started_at"))
    play_days = plays.groupBy("member_id", "day").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("watch_seconds").alias("ws"))
    title_first = plays.groupBy("member_id", "movie_id").agg(F.min("day").alias("day"))
    pay = (read_table(spark, data_dir, "payments").distinct()
           .withColumn("day", utc_date("paid_at"))
           .withColumn("st", trim_lower("status")))
    is_paid = F.col("st") == "paid"
    pay_days = pay.groupBy("member_id", "day").agg(
        F.count(F.when(is_paid, 1)).alias("paid"),
        F.sum(F.when(is_paid & (trim_upper("currency") == "CNY"), F.col("amount"))).alias("cny"),
        F.count(F.when(F.col("st") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("st") == "refunded", 1)).alias("refunded"))
    rate_days = (read_table(spark, data_dir, "ratings").where(valid_rating("rating"))
                 .withColumn("day", utc_date("rated_at"))
                 .groupBy("member_id", "day").agg(F.count(F.lit(1)).alias("ratings"),
                                                  F.sum("rating").alias("rating_sum")))
    return {"plays": play_days, "titles": title_first, "payments": pay_days, "ratings": rate_days}


def churn_features(spark: SparkSession, data_dir: str, population: DataFrame) -> DataFrame:
    """Features for ``population`` (member_id, as_of DATE[, other columns])."""
    roll = _daily_rollups(spark, data_dir)
    pop = population.select("member_id", "as_of")

    def before(name: str) -> DataFrame:
        return roll[name].join(pop, "member_id").where(F.col("day") < F.col("as_of"))

    gap = F.datediff(F.col("as_of"), F.col("day"))
    plays = before("plays").groupBy("member_id").agg(
        F.sum("plays").alias("n_plays"), (F.sum("ws") / 3600.0).alias("watch_hours"),
        F.count(F.lit(1)).alias("active_days"), F.min(gap).alias("days_since_last_play"),
        F.sum(F.when(gap <= 30, F.col("plays"))).alias("plays_last_30d"),
        F.sum(F.when(gap <= 7, F.col("plays"))).alias("plays_last_7d"))
    titles = before("titles").groupBy("member_id").agg(F.count(F.lit(1)).alias("n_titles"))
    pays = before("payments").groupBy("member_id").agg(
        F.sum("paid").alias("n_paid"), F.sum("cny").cast("double").alias("spend"),
        F.sum("failed").alias("n_failed"), F.sum("refunded").alias("n_refunded"),
        F.min(F.when(F.col("paid") > 0, gap)).alias("days_since_last_payment"))
    rates = before("ratings").groupBy("member_id").agg(
        F.sum("ratings").alias("n_ratings"),
        (F.sum("rating_sum") / F.sum("ratings")).alias("mean_rating"))
    members = read_table(spark, data_dir, "members")
    g = trim_lower("gender")
    prof = members.select(
        "member_id", trim_lower("plan").alias("plan_c"),
        F.when(g.isin("m", "male"), "m").when(g.isin("f", "female"), "f").otherwise("unknown")
        .alias("gender_c"),
        utc_date("signup_at").alias("signup_day"),
        F.when(F.col("birth_year").between(1930, 2010), 2026 - F.col("birth_year")).alias("age"))
    out = population
    for part in (plays, titles, pays, rates):
        out = out.join(part, "member_id", "left")
    out = out.join(prof, "member_id", "left")
    out = out.withColumn("tenure_days", F.datediff("as_of", "signup_day"))
    fills = {c: 0 for c in NUMERIC_FEATURES}
    fills.update(days_since_last_play=NO_ACTIVITY_DAYS, days_since_last_payment=NO_ACTIVITY_DAYS,
                 mean_rating=0.0, age=0, tenure_days=0)
    out = out.fillna(fills).fillna({"plan_c": "unknown", "gender_c": "unknown"})
    return out.select(*population.columns, *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
                      *CATEGORICAL_FEATURES)


def labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "churn_labels")
    return churn_features(spark, data_dir, labels).withColumn(
        "label", F.col("churned").cast("double")).withColumn(
        "is_test", (F.col("member_id") % 5) == 0)


def _prep_stages() -> list:
    return [StringIndexer(inputCols=CATEGORICAL_FEATURES,
                          outputCols=[f"{c}_i" for c in CATEGORICAL_FEATURES], handleInvalid="keep"),
            VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_i" for c in CATEGORICAL_FEATURES],
                            outputCol="features")]


def churn_model_path(spark: SparkSession, data_dir: str) -> str:
    return work_dir(spark, data_dir, "models", "churn_model")


def train_churn_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    examples = labelled_examples(spark, data_dir)
    path = work_dir(spark, data_dir, "tables", "churn_examples")
    write_table(examples, path)
    examples = spark.read.parquet(path)
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=60, maxDepth=3,
                        stepSize=0.1, minInstancesPerNode=10, seed=11)
    model = Pipeline(stages=[*_prep_stages(), gbt]).fit(examples.where(~F.col("is_test")))
    model.write().overwrite().save(churn_model_path(spark, data_dir))
    return model, examples


def churn_model_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the churn classifier on member_id % 5 <> 0 and report held-out quality.

    The feature table of the labelled members, the fitted pipeline and the
    scored test members are all written under the job's work folder.
    """
    model, examples = train_churn_model(spark, data_dir)
    test = examples.where(F.col("is_test"))
    scored = with_probability(model.transform(test)).select("member_id", "label", "prediction",
                                                             "probability_1")
    path = work_dir(spark, data_dir, "tables", "churn_test_scores")
    write_table(scored, path)
    scored = spark.read.parquet(path)
    auc = roc_auc(scored, "probability_1", "label")
    _, _, f1 = precision_recall_f1(confusion(scored, F.col("prediction") == 1.0, "label"))
    counts = examples.agg(F.count(F.when(~F.col("is_test"), 1)).alias("n_train"),
                          F.count(F.when(F.col("is_test"), 1)).alias("n_test"),
                          F.avg(F.when(F.col("is_test"), F.col("label"))).alias("rate")).first()
    return spark.createDataFrame(
        [(int(counts["n_train"]), int(counts["n_test"]), float(counts["rate"]), auc,
          float(f1 or 0.0))],
        "n_train bigint, n_test bigint, test_churn_rate double, auc double, f1 double")


def score_churn_all_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability for every member, features as of the end of the activity period."""
    path = churn_model_path(spark, data_dir)
    model = (PipelineModel.load(path) if path_exists(spark, path)
             else train_churn_model(spark, data_dir)[0])
    pop = read_table(spark, data_dir, "members").select(
        "member_id", date_lit(ACTIVITY_END).alias("as_of"))
    scored = with_probability(model.transform(churn_features(spark, data_dir, pop)))
    out = scored.select("member_id", F.col("probability_1").alias("probability"))
    path = work_dir(spark, data_dir, "tables", "churn_scores")
    write_table(out, path)
    return spark.read.schema("member_id BIGINT, probability DOUBLE").parquet(path)


def decision_tree_churn(spark: SparkSession, data_dir: str, max_depth: int = 5) -> DataFrame:
    """Depth-limited decision tree; churn probability of each held-out member."""
    examples = labelled_examples(spark, data_dir).cache()
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth,
                                  minInstancesPerNode=5, seed=3)
    model = Pipeline(stages=[*_prep_stages(), tree]).fit(examples.where(~F.col("is_test")))
    model.write().overwrite().save(work_dir(spark, data_dir, "models", "churn_tree"))
    scored = with_probability(model.transform(examples.where(F.col("is_test"))))
    return scored.select("member_id", F.col("probability_1").alias("probability"))


def random_forest_churn_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest churn model: importance of every input feature, and its test AUC.

    Importances are MLlib's impurity-based importances, normalised to sum to
    one; a feature that never splits (e.g. constant in training) gets 0.
    The test AUC is written next to the saved forest.
    """
    examples = labelled_examples(spark, data_dir).cache()
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=100,
                                    maxDepth=6, minInstancesPerNode=5, seed=5)
    model = Pipeline(stages=[*_prep_stages(), forest]).fit(examples.where(~F.col("is_test")))
    model.write().overwrite().save(work_dir(spark, data_dir, "models", "churn_forest"))
    scored = with_probability(model.transform(examples.where(F.col("is_test"))))
    auc = roc_auc(scored, "probability_1", "label")
    write_table(spark.createDataFrame([(auc,)], "test_auc double"),
                work_dir(spark, data_dir, "tables", "churn_forest_metrics"))
    names = NUMERIC_FEATURES + [f"{c}_i" for c in CATEGORICAL_FEATURES]
    imp = model.stages[-1].featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    return spark.createDataFrame([(n, float(v) / total) for n, v in zip(names, imp)],
                                 "feature string, importance double")
