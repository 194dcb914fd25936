"""Member feature preparation: point-in-time features, genre pivot, folds, scaling.

Scaling statistics (means, deviations, extremes, medians) are fitted on
training members only, in one aggregation, and applied as column arithmetic;
test members never influence them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clean import CATALOG_GENRES, genre_column_name, normalized_genres, paid_cny
from ..functions.time import MICROS_PER_DAY, TRAIN_TEST_BOUNDARY, utc_ts
from ..operators.dedup import current_ratings, valid_plays
from ..operators.member_features import member_activity_spend
from ..sources.tables import read_table
from .activity import VALID_PLAYS_SQL
from .catalog import GENRES_SQL

FOLDS = 5


def is_training_member(member: str = "member_id"):
    return (F.col(member) % FOLDS) != 0


def member_features_at(spark: SparkSession, data_dir: str,
                       cutoff: str = TRAIN_TEST_BOUNDARY) -> DataFrame:
    """One feature row per member from activity strictly before ``cutoff`` (UTC).

    Later rows are dropped first, before the copies of a play are compared, so they can never change the
    result: a play counts even if its earliest copy claims to start after the cutoff.
    """
    members = read_table(spark, data_dir, "members").select("member_id")
    cut = utc_ts(cutoff)
    earlier = read_table(spark, data_dir, "plays").where(F.col("started_at") < cut)
    plays = valid_plays(earlier, ["member_id", "movie_id"], members_only=True)
    play_feats = plays.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.sum("watch_seconds").cast("bigint").alias("watch_seconds_total"),
        F.countDistinct("movie_id").alias("distinct_titles"),
        F.max("started_at").alias("last_play_at"))
    payments = read_table(spark, data_dir, "payments")
    spend = (payments.where(paid_cny() & (F.col("paid_at") < cut) & F.col("amount").isNotNull())
             .select("payment_id", "member_id", "amount").distinct()
             .groupBy("member_id").agg(F.sum("amount").alias("spend_cny")))
    rated = (current_ratings(read_table(spark, data_dir, "ratings"), before=cutoff)
             .groupBy("member_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                       F.avg("rating").alias("mean_rating")))
    out = members.join(play_feats, "member_id", "left").join(spend, "member_id", "left") \
        .join(rated, "member_id", "left")
    days = F.floor((F.unix_micros(cut) - F.unix_micros("last_play_at")) / MICROS_PER_DAY)
    return out.select(
        "member_id",
        F.coalesce("n_plays", F.lit(0)).cast("bigint").alias("n_plays"),
        F.coalesce("watch_seconds_total", F.lit(0)).cast("bigint").alias("watch_seconds_total"),
        F.coalesce("distinct_titles", F.lit(0)).cast("bigint").alias("distinct_titles"),
        "last_play_at",
        days.cast("int").alias("days_since_last_play"),
        F.coalesce("spend_cny", F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("spend_cny"),
        F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
        "mean_rating")


def member_feature_table(spark: SparkSession, data_dir: str,
                         cutoff: str = TRAIN_TEST_BOUNDARY) -> DataFrame:
    """Point-in-time member features (default cutoff 2026-06-01 00:00 UTC)."""
    return member_features_at(spark, data_dir, cutoff)


MEMBER_FEATURE_TABLE_SQL = """
WITH first_copy AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY play_id ORDER BY received_at, started_at NULLS FIRST, watch_seconds NULLS FIRST,
        member_id NULLS FIRST, movie_id NULLS FIRST, device NULLS FIRST) AS rn FROM plays
    WHERE started_at < TIMESTAMPTZ '2026-06-01 00:00:00+00')
  WHERE rn = 1
), valid AS (
  SELECT * FROM first_copy
  WHERE member_id IS NOT NULL AND started_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND started_at <= received_at
    AND watch_seconds BETWEEN 0 AND 86400
), p AS (
  SELECT member_id, COUNT(*) AS n_plays, SUM(watch_seconds)::BIGINT AS watch_seconds_total,
         COUNT(DISTINCT movie_id) AS distinct_titles, MAX(started_at) AS last_play_at
  FROM valid GROUP BY member_id
), pay AS (
  SELECT member_id, SUM(amount) AS spend_cny FROM (
    SELECT DISTINCT payment_id, member_id, amount FROM payments
    WHERE lower(trim(status)) = 'paid' AND upper(trim(currency)) = 'CNY' AND amount IS NOT NULL
      AND paid_at < TIMESTAMPTZ '2026-06-01 00:00:00+00') GROUP BY member_id
), cur AS (
  SELECT member_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating FROM ratings
  WHERE rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)
    AND rated_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
  GROUP BY member_id, movie_id
), r AS (SELECT member_id, COUNT(*) AS n_ratings, AVG(rating) AS mean_rating FROM cur GROUP BY member_id)
SELECT m.member_id, COALESCE(n_plays, 0) AS n_plays,
       COALESCE(watch_seconds_total, 0)::BIGINT AS watch_seconds_total,
       COALESCE(distinct_titles, 0) AS distinct_titles, last_play_at,
       floor((epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(last_play_at)) / 86400000000)::INT
         AS days_since_last_play,
       COALESCE(spend_cny, 0)::DECIMAL(22,2) AS spend_cny, COALESCE(n_ratings, 0) AS n_ratings, mean_rating
FROM members m LEFT JOIN p USING (member_id) LEFT JOIN pay USING (member_id)
  LEFT JOIN r USING (member_id)
"""


def member_genre_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's watch seconds per catalog genre, one column per genre.

    Watch time is summed per (member, title) before it meets the catalog, and
    the pivot lists its 18 values explicitly, so Spark needs no extra pass to
    discover them.
    """
    plays = valid_plays(read_table(spark, data_dir, "plays"), ["member_id", "movie_id"],
                        members_only=True)
    per_title = plays.groupBy("member_id", "movie_id").agg(
        F.sum("watch_seconds").cast("bigint").alias("ws"))
    genres = (read_table(spark, data_dir, "movies")
              .select("movie_id", F.explode(normalized_genres("genres")).alias("genre")))
    names = [g.lower() for g in CATALOG_GENRES]
    wide = (per_title.join(genres.where(F.col("genre").isin(names)), "movie_id")
            .groupBy("member_id").pivot("genre", names).agg(F.sum("ws")))
    members = plays.select("member_id").distinct()
    out = members.join(wide, "member_id", "left")
    return out.select("member_id", *[F.coalesce(F.col(f"`{g}`"), F.lit(0)).cast("bigint")
                                     .alias(genre_column_name(g)) for g in names])


def _genre_sum_sql(genre: str) -> str:
    return (f"COALESCE(SUM(watch_seconds) FILTER (WHERE genre = '{genre}'), 0)::BIGINT "
            f"AS {genre_column_name(genre)}")


MEMBER_GENRE_PIVOT_SQL = f"""
WITH {VALID_PLAYS_SQL}, {GENRES_SQL}, p AS (
  SELECT member_id, movie_id, watch_seconds FROM valid WHERE member_id IS NOT NULL
), g AS (
  SELECT member_id, genre, watch_seconds FROM p JOIN genres USING (movie_id)
)
SELECT m.member_id, {", ".join(_genre_sum_sql(x.lower()) for x in CATALOG_GENRES)}
FROM (SELECT DISTINCT member_id FROM p) m LEFT JOIN g USING (member_id)
GROUP BY m.member_id
"""


def member_holdout_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable fold (member_id % 5) and split for every member seen anywhere."""
    ids = None
    for t in ["members", "plays", "ratings", "impressions", "payments", "churn_labels"]:
        part = read_table(spark, data_dir, t).select("member_id").where(F.col("member_id").isNotNull())
        ids = part if ids is None else ids.unionByName(part)
    fold = (F.col("member_id") % FOLDS).cast("int")
    return (ids.distinct()
            .select("member_id", fold.alias("fold"),
                    F.when(fold == 0, "test").otherwise("train").alias("split")))


MEMBER_HOLDOUT_FOLDS_SQL = """
SELECT member_id, (member_id % 5)::INT AS fold,
       CASE WHEN member_id % 5 = 0 THEN 'test' ELSE 'train' END AS split
FROM (SELECT member_id FROM members UNION SELECT member_id FROM plays
      UNION SELECT member_id FROM ratings UNION SELECT member_id FROM impressions
      UNION SELECT member_id FROM payments UNION SELECT member_id FROM churn_labels)
WHERE member_id IS NOT NULL
"""


def impute_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing or impossible birth years with the training members' lower median.

    The lower median of a few dozen distinct years is taken from the exact
    per-year histogram of training members (a tiny aggregate), not from an
    approximate quantile.
    """
    members = read_table(spark, data_dir, "members").select("member_id", "birth_year")
    valid = F.col("birth_year").between(1930, 2010)
    hist = (members.where(is_training_member() & valid).groupBy("birth_year")
            .agg(F.count(F.lit(1)).alias("n")).orderBy("birth_year").collect())
    total = sum(r["n"] for r in hist)
    median = None
    if total:
        target, seen = (total - 1) // 2, 0
        for r in hist:
            seen += r["n"]
            if seen > target:
                median = r["birth_year"]
                break
    return members.select(
        "member_id",
        F.when(valid, F.col("birth_year")).otherwise(F.lit(median).cast("int")).alias("birth_year_filled"),
        (~valid | F.col("birth_year").isNull()).alias("imputed"))


IMPUTE_BIRTH_YEAR_SQL = """
WITH m AS (
  SELECT birth_year AS y FROM members
  WHERE member_id % 5 <> 0 AND birth_year BETWEEN 1930 AND 2010
), med AS (SELECT quantile_disc(y, 0.5) AS med FROM m)
SELECT member_id,
       CASE WHEN birth_year BETWEEN 1930 AND 2010 THEN birth_year ELSE med END::INT AS birth_year_filled,
       NOT COALESCE(birth_year BETWEEN 1930 AND 2010, FALSE) AS imputed
FROM members CROSS JOIN med
"""


def _scaled_activity(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    table = member_activity_spend(read_table(spark, data_dir, "members"),
                                  read_table(spark, data_dir, "plays"),
                                  read_table(spark, data_dir, "payments"))
    feats = ["n_plays", "watch_hours", "spend"]
    table = table.select("member_id", *[F.col(c).cast("double").alias(c) for c in feats])
    train = table.where(is_training_member())
    if method == "standard":
        stats = train.agg(*[F.avg(c).alias(f"{c}_a") for c in feats],
                          *[F.stddev_samp(c).alias(f"{c}_b") for c in feats]).first()
        out = []
        for c in feats:
            mean, sd = stats[f"{c}_a"], stats[f"{c}_b"]
            z = ((F.col(c) - F.lit(mean)) / F.lit(sd)) if sd and sd > 0 else F.lit(0.0)
            out.append(z.alias(f"z_{c}"))
    else:
        stats = train.agg(*[F.min(c).alias(f"{c}_a") for c in feats],
                          *[F.max(c).alias(f"{c}_b") for c in feats]).first()
        out = []
        for c in feats:
            lo, hi = stats[f"{c}_a"], stats[f"{c}_b"]
            s = ((F.col(c) - F.lit(lo)) / F.lit(hi - lo)) if hi is not None and hi > lo else F.lit(0.5)
            out.append(s.alias(f"s_{c}"))
    return table.select("member_id", *out)


def standardize_member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of n_plays, watch_hours and spend with training-member mean and sample deviation."""
    return _scaled_activity(spark, data_dir, "standard")


def minmax_scale_member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-range scaling of n_plays, watch_hours and spend fitted on training members."""
    return _scaled_activity(spark, data_dir, "minmax")
