"""Click-through models over ad impressions.

Feature preparation is part of the saved MLlib pipeline: a SQL stage
normalises raw columns (trimmed lower-case categories, log bid, UTC hour,
missing position as 0 with an indicator), indexers with ``handleInvalid =
"keep"`` give unseen or null categories their own slot, and one-hot encoders
and an assembler build the vector.  Scoring jobs therefore only join member
attributes and apply the loaded pipeline.

Logged-out impressions have no member; their join key is replaced by a value
no member has (minus the impression id), so they spread over all partitions
instead of piling up on the null key.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clean import trim_lower
from ..operators.metrics import log_loss, roc_auc
from ..session import work_dir
from ..sources.sinks import path_exists, materialize, write_table
from ..sources.tables import read_table
from .impressions import distinct_impressions, is_training_impression, slot_baseline_scores

IMPRESSION_COLUMNS = ["shown_at", "member_id", "slot", "device", "os", "position",
                      "bid_price", "clicked"]
CATEGORICAL = ["slot_c", "device_c", "os_c", "gender_c", "plan_c", "hour_c"]
NUMERIC = ["position_n", "position_missing", "log_bid", "age_n", "age_missing", "is_member"]

PREPARE_SQL = """
SELECT *,
  lower(trim(slot)) AS slot_c, lower(trim(device)) AS device_c, lower(trim(os)) AS os_c,
  CAST(pmod(floor(unix_micros(shown_at) / 3600000000), 24) AS STRING) AS hour_c,
  CAST(coalesce(position, 0) AS DOUBLE) AS position_n,
  CAST(position IS NULL AS DOUBLE) AS position_missing,
  ln(greatest(bid_price, 1e-6)) AS log_bid,
  CAST(coalesce(2026 - birth_year, 0) AS DOUBLE) AS age_n,
  CAST(birth_year IS NULL AS DOUBLE) AS age_missing,
  CAST(member_known AS DOUBLE) AS is_member
FROM __THIS__
"""


def member_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member columns used by click models: normalised gender and plan, valid birth year."""
    members = read_table(spark, data_dir, "members")
    g = trim_lower("gender")
    gender = (F.when(g.isin("m", "male"), "m").when(g.isin("f", "female"), "f")
              .otherwise("unknown"))
    return members.select(
        F.col("member_id").alias("m_id"), gender.alias("gender_c"),
        trim_lower("plan").alias("plan_c"),
        F.when(F.col("birth_year").between(1930, 2010), F.col("birth_year")).alias("birth_year"))


def click_examples(spark: SparkSession, data_dir: str, labelled_only: bool = True) -> DataFrame:
    """One row per impression with the viewer's member attributes joined on."""
    imp = distinct_impressions(spark, data_dir, IMPRESSION_COLUMNS)
    if labelled_only:
        imp = imp.where(F.col("clicked").isNotNull())
    return join_members(imp, member_attributes(spark, data_dir))


def join_members(imp: DataFrame, members: DataFrame) -> DataFrame:
    key = F.coalesce(F.col("member_id"), -F.col("imp_id") - 1)
    out = imp.withColumn("_k", key).join(members, F.col("_k") == F.col("m_id"), "left")
    return out.withColumn("member_known", F.col("m_id").isNotNull()).drop("_k", "m_id")


def feature_stages() -> list:
    """Pipeline stages that turn raw impression + member columns into ``features``."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep",
                              stringOrderType="frequencyDesc") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                            outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + NUMERIC,
                                outputCol="features")
    return [SQLTransformer(statement=PREPARE_SQL), *indexers, encoder, assembler]


def click_model_path(spark: SparkSession, data_dir: str) -> str:
    return work_dir(spark, data_dir, "models", "click_model")


def with_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("probability_1", vector_to_array("probability")[1])


def train_click_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    """Fit the click pipeline on impressions before June; returns it and all labelled rows.

    The labelled examples are written once and read back: the feature
    preparation fits, the regression, scoring and counting all read them,
    and the written copy spares each of those passes the impression
    de-duplication and the member join.
    """
    rows = materialize(
        click_examples(spark, data_dir).withColumn("label", F.col("clicked").cast("double")),
        work_dir(spark, data_dir, "tables", "click_examples"))
    train = rows.where(is_training_impression())
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001,
                            elasticNetParam=0.0, maxIter=200)
    model = Pipeline(stages=[*feature_stages(), lr]).fit(train)
    model.write().overwrite().save(click_model_path(spark, data_dir))
    return model, rows


def ctr_model_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the click model on earlier impressions; AUC and log loss on later ones.

    The fitted pipeline (with its feature preparation) is saved, and scored
    test impressions are written for later comparison with batch scoring.
    """
    model, rows = train_click_model(spark, data_dir)
    train = rows.where(is_training_impression())
    test = rows.where(~is_training_impression())
    scored = with_probability(model.transform(test)).select("imp_id", "label", "probability_1")
    path = work_dir(spark, data_dir, "tables", "click_test_scores")
    write_table(scored.select("imp_id", F.col("probability_1").alias("probability")), path)
    scored = spark.read.parquet(path).join(test.select("imp_id", "label"), "imp_id")
    stats = test.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).first()
    auc = roc_auc(scored, "probability", "label")
    ll = log_loss(scored, "probability", "label")
    n_train = train.count()
    return spark.createDataFrame(
        [(n_train, int(stats["n"]), float(stats["rate"]), auc, ll)],
        "n_train bigint, n_test bigint, test_positive_rate double, auc double, logloss double")


def load_click_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved click pipeline, trained first if this dataset has none yet."""
    path = click_model_path(spark, data_dir)
    if path_exists(spark, path):
        return PipelineModel.load(path)
    return train_click_model(spark, data_dir)[0]


def score_impressions(model: PipelineModel, impressions: DataFrame, members: DataFrame) -> DataFrame:
    """Click probability for each impression row (any label, unseen categories allowed)."""
    scored = with_probability(model.transform(join_members(impressions, members)))
    return scored.select("imp_id", F.col("probability_1").alias("probability"))


def score_impressions_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct impression with the saved click model and write the scores."""
    model = load_click_model(spark, data_dir)
    imp = distinct_impressions(spark, data_dir, IMPRESSION_COLUMNS)
    scored = score_impressions(model, imp, member_attributes(spark, data_dir))
    path = work_dir(spark, data_dir, "tables", "impression_scores")
    write_table(scored, path)
    return spark.read.schema("imp_id BIGINT, probability DOUBLE").parquet(path)


def class_weighted_logistic_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic click model with class-balancing weights.

    Weight of a row: n / (2 * n_c) for its class c.  With an intercept, the
    weighted mean fitted probability then equals the weighted label mean,
    0.5, at the optimum.
    """
    imp = (distinct_impressions(spark, data_dir, ["shown_at", "slot", "device", "position",
                                                   "bid_price", "clicked"])
           .where(F.col("clicked").isNotNull() & is_training_impression()))
    counts = {r["clicked"]: r["n"] for r in imp.groupBy("clicked").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    weight = F.lit(0.0)
    for c, nc in counts.items():
        weight = F.when(F.col("clicked") == c, F.lit(n / (2.0 * nc))).otherwise(weight)
    rows = imp.select(trim_lower("slot").alias("slot_c"), trim_lower("device").alias("device_c"),
                      F.coalesce("position", F.lit(0)).cast("double").alias("position_n"),
                      F.log("bid_price").alias("log_bid"),
                      F.col("clicked").cast("double").alias("label"), weight.alias("w"))
    stages = [StringIndexer(inputCols=["slot_c", "device_c"], outputCols=["slot_i", "device_i"],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=["slot_i", "device_i"], outputCols=["slot_v", "device_v"],
                            dropLast=True),
              VectorAssembler(inputCols=["slot_v", "device_v", "position_n", "log_bid"],
                              outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", weightCol="w",
                                 regParam=0.0, maxIter=500, tol=1e-12)]
    model = Pipeline(stages=stages).fit(rows)
    model.write().overwrite().save(work_dir(spark, data_dir, "models", "weighted_click_model"))
    scored = with_probability(model.transform(rows)).cache()
    wmean = scored.agg((F.sum(F.col("w") * F.col("probability_1")) / F.sum("w"))).first()[0]
    auc = roc_auc(scored, "probability_1", "label")
    scored.unpersist()
    return spark.createDataFrame([(n, int(counts.get(1, 0)), float(wmean), auc)],
                                 "n bigint, n_clicks bigint, weighted_mean_probability double, "
                                 "train_auc double")


def gbt_ctr_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees for clicks, compared with the slot click-rate baseline.

    Trees take the indexed slot and device as categorical features directly
    (no one-hot), with position and log bid; shallow trees with a minimum
    leaf size keep the rare clicks from being memorised.
    """
    rows = click_examples(spark, data_dir).withColumn("label", F.col("clicked").cast("double"))
    train = rows.where(is_training_impression())
    test = rows.where(~is_training_impression())
    cats = ["slot_c", "device_c"]
    stages = [SQLTransformer(statement=PREPARE_SQL),
              *[StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats],
              VectorAssembler(inputCols=[f"{c}_i" for c in cats]
                              + ["position_n", "position_missing", "log_bid"], outputCol="features"),
              GBTClassifier(featuresCol="features", labelCol="label", maxIter=60, maxDepth=2,
                            stepSize=0.1, minInstancesPerNode=20, maxBins=64, seed=7)]
    model = Pipeline(stages=stages).fit(train)
    model.write().overwrite().save(work_dir(spark, data_dir, "models", "gbt_click_model"))
    scored = with_probability(model.transform(test))
    auc = roc_auc(scored, "probability_1", "label")
    base, _ = slot_baseline_scores(spark, data_dir)
    baseline_auc = roc_auc(base, "score", "clicked")
    return spark.createDataFrame([(test.count(), auc, baseline_auc)],
                                 "n_test bigint, auc double, baseline_auc double")
