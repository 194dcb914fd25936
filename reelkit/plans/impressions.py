"""Ad impression features and click baselines: indexing, encoding, tests, drift, sampling.

Impressions are re-delivered as exact copies, so one row per ``imp_id`` is the
distinct projection of the needed columns (a hash aggregate on all of them).
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clean import trim_lower, valid_watch_seconds
from ..functions.time import MICROS_PER_DAY, TRAIN_TEST_BOUNDARY, utc_date, utc_ts
from ..operators.dedup import PLAY_TIE_ORDER, distinct_plays
from ..operators.metrics import confusion, precision_recall_f1, roc_auc
from ..operators.quantiles import exact_quantiles
from ..operators.timeline import change, totals_before
from ..sources.tables import read_table

INDEXED_FEATURES = ["slot", "device", "os"]


def distinct_impressions(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """One row per imp_id with ``cols`` (copies of an impression are identical)."""
    need = list(dict.fromkeys(["imp_id", *cols]))
    return read_table(spark, data_dir, "impressions").select(*need).distinct()


def ad_frequency_capping_report(spark: SparkSession, data_dir: str, cap: int = 1) -> DataFrame:
    """Impressions per member, ad and UTC day, and whether they exceed ``cap``."""
    shown = distinct_impressions(spark, data_dir, ["member_id", "ad_id", "shown_at"]).where(
        F.col("member_id").isNotNull())
    return (shown.groupBy("member_id", "ad_id", utc_date("shown_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_impressions"))
            .withColumn("over_cap", F.col("n_impressions") > cap))


AD_FREQUENCY_CAPPING_REPORT_SQL = """
SELECT member_id, ad_id, (shown_at AT TIME ZONE 'UTC')::DATE AS day,
       COUNT(DISTINCT imp_id) AS n_impressions, n_impressions > 1 AS over_cap
FROM impressions WHERE member_id IS NOT NULL GROUP BY ALL
"""


def impression_history_features(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """What was known of the member and the ad just before each impression.

    A row counts from the instant at which it is known until it is ``days`` old.  So an impression
    changes its member's totals when it is shown and once more when it leaves the week; a play
    does so when it has both started and been received.  The features are the totals just before
    ``shown_at``, read off one sorted timeline per member and one per ad, and later rows cannot touch them.
    """
    shown = distinct_impressions(spark, data_dir, ["shown_at", "member_id", "ad_id", "clicked"]).withColumn(
        "at", F.unix_micros("shown_at"))
    week = days * MICROS_PER_DAY
    clicked = F.coalesce((F.col("clicked") == 1).cast("bigint"), F.lit(0))

    ad_changes = shown.where(F.col("clicked").isNotNull()).select(
        "ad_id", "at", F.lit(1).alias("ad_labelled"), clicked.alias("ad_clicks"))
    shown = totals_before(shown, ad_changes, "ad_id", "at", ["ad_labelled", "ad_clicks"])

    plays = distinct_plays(read_table(spark, data_dir, "plays"), PLAY_TIE_ORDER).where(
        F.col("member_id").isNotNull() & valid_watch_seconds())
    start, seconds = F.unix_micros("started_at"), F.col("watch_seconds")
    known = F.greatest(start, F.unix_micros("received_at"))
    watched = plays.where(known < start + week).select("member_id", F.explode(F.array(
        change(known, impressions=0, clicks=0, seconds=seconds),
        change(start + week, impressions=0, clicks=0, seconds=-seconds))).alias("e"))
    members = shown.where(F.col("member_id").isNotNull())
    seen = members.select("member_id", F.explode(F.array(
        change(F.col("at"), impressions=1, clicks=clicked, seconds=0),
        change(F.col("at") + week, impressions=-1, clicks=-clicked, seconds=0))).alias("e"))
    totals = ["impressions", "clicks", "seconds"]
    known_members = totals_before(members, seen.unionByName(watched).select("member_id", "e.*"),
                                  "member_id", "at", totals)
    return known_members.unionByName(shown.where(F.col("member_id").isNull()), allowMissingColumns=True).select(
        "imp_id", "shown_at", F.col("impressions").alias("member_impressions_7d"),
        F.col("clicks").alias("member_clicks_7d"), F.col("seconds").alias("member_watch_seconds_7d"),
        F.when(F.col("ad_labelled") > 0, F.col("ad_clicks") / F.col("ad_labelled")).alias("ad_ctr_before"),
        "clicked")


IMPRESSION_HISTORY_FEATURES_SQL = """
WITH i AS (SELECT DISTINCT imp_id, shown_at, member_id, ad_id, clicked FROM impressions),
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY play_id ORDER BY received_at, started_at NULLS FIRST, watch_seconds NULLS FIRST,
        member_id NULLS FIRST, movie_id NULLS FIRST) AS rn FROM plays)
  WHERE rn = 1 AND watch_seconds BETWEEN 0 AND 86400
), own AS (
  SELECT i.imp_id, COUNT(h.imp_id) AS n, COUNT(*) FILTER (h.clicked = 1) AS c
  FROM i LEFT JOIN i h ON h.member_id = i.member_id AND h.shown_at < i.shown_at
    AND h.shown_at >= i.shown_at - INTERVAL 168 HOUR
  GROUP BY i.imp_id
), watched AS (
  SELECT i.imp_id, COALESCE(SUM(p.watch_seconds), 0) AS s
  FROM i LEFT JOIN p ON p.member_id = i.member_id AND p.started_at < i.shown_at
    AND p.started_at >= i.shown_at - INTERVAL 168 HOUR AND p.received_at < i.shown_at
  GROUP BY i.imp_id
), ads AS (
  SELECT imp_id, SUM((clicked = 1)::INT) OVER w / NULLIF(COUNT(clicked) OVER w, 0) AS ctr
  FROM i WINDOW w AS (PARTITION BY ad_id ORDER BY shown_at
                      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT imp_id, shown_at, CASE WHEN member_id IS NOT NULL THEN n END AS member_impressions_7d,
       CASE WHEN member_id IS NOT NULL THEN c END AS member_clicks_7d,
       CASE WHEN member_id IS NOT NULL THEN s::BIGINT END AS member_watch_seconds_7d,
       ctr AS ad_ctr_before, clicked
FROM i JOIN own USING (imp_id) JOIN watched USING (imp_id) JOIN ads USING (imp_id)
"""


def is_training_impression():
    return F.col("shown_at") < utc_ts(TRAIN_TEST_BOUNDARY)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorical feature value: training count and frequency index (0 = most frequent)."""
    imp = distinct_impressions(spark, data_dir, ["shown_at", *INDEXED_FEATURES]).where(
        is_training_impression())
    pairs = ", ".join(f"'{c}', lower(trim({c}))" for c in INDEXED_FEATURES)
    melted = imp.selectExpr(f"stack({len(INDEXED_FEATURES)}, {pairs}) AS (column_name, value)")
    counts = (melted.where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return counts.select("column_name", "value", "n",
                         (F.row_number().over(w) - 1).cast("int").alias("idx"))


INDEX_CATEGORIES_SQL = """
WITH imp AS (
  SELECT DISTINCT imp_id, lower(trim(slot)) AS slot, lower(trim(device)) AS device,
         lower(trim(os)) AS os
  FROM impressions WHERE shown_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
), long AS (
  SELECT 'slot' AS column_name, slot AS value FROM imp UNION ALL
  SELECT 'device', device FROM imp UNION ALL SELECT 'os', os FROM imp
), c AS (SELECT column_name, value, COUNT(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n,
       (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1)::INT AS idx
FROM c
"""


def one_hot_slot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot slot vectors with the training frequency order, last category dropped.

    The category order is fitted with MLlib's frequency-ordered
    ``StringIndexer`` (ties alphabetical) on training impressions; the fitted
    labels are a model-sized list, and the vectors are built as an array
    expression, so scoring stays in the JVM.
    """
    imp = distinct_impressions(spark, data_dir, ["shown_at", "slot"]).withColumn(
        "slot_n", trim_lower("slot"))
    indexer = StringIndexer(inputCol="slot_n", outputCol="slot_idx",
                            stringOrderType="frequencyDesc", handleInvalid="skip")
    labels = indexer.fit(imp.where(is_training_impression() & F.col("slot_n").isNotNull())).labels
    width = max(len(labels) - 1, 0)
    vec = F.array(*[F.when(F.col("slot_n") == F.lit(labels[i]), 1.0).otherwise(0.0)
                    for i in range(width)]) if width else F.array().cast("array<double>")
    return imp.select("imp_id", vec.cast("array<double>").alias("slot_vec"))


def chi_square_click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square test of independence between clicks and slot, device, position."""
    imp = distinct_impressions(spark, data_dir, ["slot", "device", "position", "clicked"]).where(
        F.col("clicked").isNotNull())
    rows = []
    for feature, expr in [("slot", trim_lower("slot")), ("device", trim_lower("device")),
                          ("position", F.col("position").cast("string"))]:
        data = imp.select(expr.alias("v"), F.col("clicked").cast("double").alias("label")).where(
            F.col("v").isNotNull())
        idx = StringIndexer(inputCol="v", outputCol="v_idx").fit(data).transform(data)
        vec = VectorAssembler(inputCols=["v_idx"], outputCol="features").transform(idx)
        res = ChiSquareTest.test(vec, "features", "label", flatten=True).first()
        rows.append((feature, int(data.count()), int(res["degreesOfFreedom"]),
                     float(res["statistic"]), float(res["pValue"])))
    return spark.createDataFrame(rows, "feature string, n bigint, dof int, statistic double, "
                                       "p_value double")


# Bin fractions of zero are replaced by this value in the stability index.
PSI_FLOOR = 0.0001
PSI_DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def _floored(c: str):
    return F.when(F.col(c) == 0, PSI_FLOOR).otherwise(F.col(c))


def feature_drift_psi(spark: SparkSession, data_dir: str,
                      reference: tuple[str, str] = ("2026-01-01", "2026-02-01"),
                      current: tuple[str, str] = ("2026-06-01", "2026-07-01")) -> DataFrame:
    """Population stability index of bid_price, slot and device, January vs June.

    bid_price is binned at the reference period's exact deciles (found without
    holding all reference prices in one buffer); categorical
    features get one bin per value seen in either period.  One scan tags each
    impression with its period and every feature with its bin, and a single
    aggregation counts both periods side by side.
    """
    imp = distinct_impressions(spark, data_dir, ["shown_at", "bid_price", "slot", "device"])
    ts = F.col("shown_at")
    period = (F.when((ts >= utc_ts(reference[0])) & (ts < utc_ts(reference[1])), "ref")
              .when((ts >= utc_ts(current[0])) & (ts < utc_ts(current[1])), "cur"))
    tagged = imp.withColumn("period", period).where(F.col("period").isNotNull())
    reference, current = "ref", "cur"
    deciles = exact_quantiles(tagged.where(F.col("period") == reference), "bid_price",
                              PSI_DECILES)[None]
    cuts = [] if None in deciles else deciles
    bin_expr = sum((F.when(F.col("bid_price") > F.lit(q), 1).otherwise(0) for q in cuts),
                   F.lit(0))
    long = tagged.select("period", F.explode(F.array(
        F.struct(F.lit("bid_price").alias("feature"), bin_expr.cast("string").alias("value")),
        F.struct(F.lit("slot").alias("feature"), trim_lower("slot").alias("value")),
        F.struct(F.lit("device").alias("feature"), trim_lower("device").alias("value")),
    )).alias("f")).select("period", "f.feature", "f.value")
    counts = (long.groupBy("feature", "value")
              .agg(F.count(F.when(F.col("period") == reference, 1)).alias("n_ref"),
                   F.count(F.when(F.col("period") == current, 1)).alias("n_cur")))
    by_feature = Window.partitionBy("feature")
    frac = counts.select(
        "feature",
        F.coalesce(F.try_divide("n_ref", F.sum("n_ref").over(by_feature)), F.lit(0.0)).alias("r"),
        F.coalesce(F.try_divide("n_cur", F.sum("n_cur").over(by_feature)), F.lit(0.0)).alias("c"))
    r, c = _floored("r"), _floored("c")
    return frac.groupBy("feature").agg(F.sum((c - r) * F.log(c / r)).alias("psi"))


def stratified_sample_impressions(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                                  seed: int = 42) -> DataFrame:
    """All clicked impressions and a hash-seeded tenth of the others, with inverse weights.

    The keep decision is a function of (seed, imp_id) alone, so the sample is
    the same whatever the partitioning, and needs no shuffle.
    """
    imp = distinct_impressions(spark, data_dir, ["clicked"]).where(F.col("clicked").isNotNull())
    mask = (1 << 53) - 1
    u = (F.xxhash64(F.lit(seed), F.col("imp_id")).bitwiseAND(F.lit(mask)).cast("double")
         / float(1 << 53))
    kept = imp.where((F.col("clicked") == 1) | (u < fraction))
    return kept.select("imp_id", F.col("clicked").cast("int"),
                       F.when(F.col("clicked") == 1, 1.0).otherwise(1.0 / fraction).alias("weight"))


def slot_click_rates(train: DataFrame) -> tuple[DataFrame, float]:
    """Training click rate per slot, and the overall training rate."""
    rates = train.groupBy("slot").agg(F.avg("clicked").alias("slot_rate"))
    overall = float(train.agg(F.avg("clicked")).first()[0])
    return rates, overall


def slot_baseline_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, float]:
    """Test impressions scored by their slot's training click rate; and that overall rate."""
    imp = distinct_impressions(spark, data_dir, ["shown_at", "slot", "clicked"]).where(
        F.col("clicked").isNotNull())
    rates, overall = slot_click_rates(imp.where(is_training_impression()))
    test = imp.where(~is_training_impression()).join(rates, "slot", "left")
    return test.withColumn("score", F.coalesce("slot_rate", F.lit(overall))), overall


SLOT_BASELINE_CLASSIFICATION_METRICS_SQL = """
WITH imp AS (
  SELECT DISTINCT imp_id, shown_at, slot, clicked FROM impressions WHERE clicked IS NOT NULL
), train AS (
  SELECT * FROM imp WHERE shown_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
), rates AS (
  SELECT slot, AVG(clicked) AS rate FROM train GROUP BY slot
), overall AS (
  SELECT AVG(clicked) AS t FROM train
), scored AS (
  SELECT i.clicked = 1 AS positive, COALESCE(r.rate, o.t) AS score, o.t
  FROM imp i LEFT JOIN rates r USING (slot) CROSS JOIN overall o
  WHERE i.shown_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
), by_score AS (
  SELECT score, COUNT(*) FILTER (WHERE positive) AS pos, COUNT(*) FILTER (WHERE NOT positive) AS neg
  FROM scored GROUP BY score
), below AS (
  SELECT *, COALESCE(SUM(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         AS neg_below
  FROM by_score
), auc AS (
  SELECT (SUM(pos * (neg_below + neg / 2.0)) / (SUM(pos) * SUM(neg)))::DOUBLE AS auc FROM below
), c AS (
  SELECT COUNT(*) FILTER (WHERE score > t AND positive) AS tp,
         COUNT(*) FILTER (WHERE score > t AND NOT positive) AS fp,
         COUNT(*) FILTER (WHERE NOT score > t AND NOT positive) AS tn,
         COUNT(*) FILTER (WHERE NOT score > t AND positive) AS fn
  FROM scored
), pr AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
  FROM c
)
SELECT auc, tp, fp, tn, fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM auc, pr
"""


def slot_baseline_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and thresholded metrics of scoring later impressions by slot click rate."""
    scored, t = slot_baseline_scores(spark, data_dir)
    scored = scored.cache()
    auc = roc_auc(scored, "score", "clicked")
    c = confusion(scored, F.col("score") > F.lit(t), "clicked")
    precision, recall, f1 = precision_recall_f1(c)
    scored.unpersist()
    return spark.createDataFrame(
        [(auc, c["tp"], c["fp"], c["tn"], c["fn"], precision, recall, f1)],
        "auc double, tp bigint, fp bigint, tn bigint, fn bigint, precision double, "
        "recall double, f1 double")
