"""Ingestion of raw platform tables into clean tables.

Each job reads the raw files with a fixed schema, drops re-deliveries, splits
rows into the clean table and a quarantine (with the reason per row), and
overwrites both in a deterministic location, so a rerun over the same input
leaves exactly the same tables.  Clean event tables are partitioned by UTC
day, so downstream jobs prune by date at the folder level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clean import CATALOG_GENRES, trim_lower, trim_upper, valid_rating
from ..functions.text import clean_text
from ..functions.time import ACTIVITY_START, utc_date, utc_ts
from ..operators.dedup import PLAY_TIE_ORDER, first_by
from ..session import work_dir
from ..sources.buckets import BucketTable, by_key
from ..sources.sinks import read_written, write_table
from ..sources.tables import read_table


def _split(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``) of ``df``; ``reason`` is null for clean rows."""
    tagged = df.withColumn("_reason", reason)
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantine = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return clean, quarantine


def _first_reason(*rules: tuple[Column, str]) -> Column:
    """The label of the first rule whose condition holds (null when none does)."""
    out = None
    for cond, label in rules:
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def _publish(spark: SparkSession, data_dir: str, name: str, clean: DataFrame,
             quarantine: DataFrame | None, partition_by: str | None, schema: str) -> DataFrame:
    path = work_dir(spark, data_dir, "tables", name)
    write_table(clean, path, partition_by)
    if quarantine is not None:
        write_table(quarantine, work_dir(spark, data_dir, "tables", f"{name}_quarantine"))
    return read_written(spark, path, schema)


PLAYS_CLEAN_SCHEMA = ("play_id BIGINT, member_id BIGINT, movie_id BIGINT, started_at TIMESTAMP, "
                      "received_at TIMESTAMP, watch_seconds INT, device STRING, app_version STRING, "
                      "os STRING, network STRING, play_date DATE")


def ingest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean play table: one row per valid play_id, partitioned by play_date."""
    raw = read_table(spark, data_dir, "plays")
    kept = first_by(raw, ["play_id"], ["received_at"],
                    [*PLAY_TIE_ORDER, "device", "client"])
    reason = _first_reason(
        (F.col("started_at") < utc_ts(ACTIVITY_START), "started_before_period"),
        (F.col("started_at") > F.col("received_at"), "started_after_received"),
        (F.col("watch_seconds").isNull(), "watch_seconds_missing"),
        (~F.col("watch_seconds").between(0, 86400), "watch_seconds_out_of_range"))
    shaped = kept.select(
        "play_id", "member_id", "movie_id", "started_at", "received_at", "watch_seconds",
        trim_lower("device").alias("device"),
        F.col("client.app_version").alias("app_version"), F.col("client.os").alias("os"),
        F.col("client.network").alias("network"),
        utc_date("started_at").alias("play_date"))
    clean, quarantine = _split(shaped, reason)
    return _publish(spark, data_dir, "plays_clean", clean, quarantine, "play_date",
                    PLAYS_CLEAN_SCHEMA)


PAYMENTS_CLEAN_SCHEMA = ("payment_id BIGINT, member_id BIGINT, paid_at TIMESTAMP, "
                         "amount DECIMAL(12,2), currency STRING, status STRING, plan STRING, "
                         "paid_date DATE")


def ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payment table: normalised status, currency and plan; one row per payment_id."""
    raw = read_table(spark, data_dir, "payments").distinct()
    shaped = raw.select(
        "payment_id", "member_id", "paid_at", "amount",
        trim_upper("currency").alias("currency"), trim_lower("status").alias("status"),
        trim_lower("plan").alias("plan"), utc_date("paid_at").alias("paid_date"))
    reason = _first_reason(
        (F.col("amount").isNull(), "amount_missing"),
        (F.col("amount") <= 0, "amount_not_positive"),
        (~F.col("status").isin("paid", "refunded", "failed") | F.col("status").isNull(),
         "unknown_status"),
        (~F.col("currency").rlike(r"^[A-Z]{3}\z") | F.col("currency").isNull(), "bad_currency"))
    clean, quarantine = _split(shaped, reason)
    return _publish(spark, data_dir, "payments_clean", clean, quarantine, "paid_date",
                    PAYMENTS_CLEAN_SCHEMA)


INGEST_PAYMENTS_SQL = """
WITH p AS (
  SELECT DISTINCT payment_id, member_id, paid_at, amount, upper(trim(currency)) AS currency,
         lower(trim(status)) AS status, lower(trim(plan)) AS plan
  FROM payments
)
SELECT *, (paid_at AT TIME ZONE 'UTC')::DATE AS paid_date FROM p
WHERE amount > 0 AND status IN ('paid', 'refunded', 'failed')
  AND regexp_full_match(currency, '[A-Z]{3}')
"""


IMPRESSIONS_CLEAN_SCHEMA = ("imp_id BIGINT, shown_at TIMESTAMP, member_id BIGINT, ad_id BIGINT, "
                            "slot STRING, device STRING, os STRING, position INT, "
                            "bid_price DOUBLE, clicked INT, shown_date DATE")


def ingest_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean impression table: one row per labelled imp_id, partitioned by shown_date."""
    raw = read_table(spark, data_dir, "impressions").distinct()
    shaped = raw.select(
        "imp_id", "shown_at", "member_id", "ad_id", "slot", trim_lower("device").alias("device"),
        "os", F.when(F.col("position").between(1, 10), F.col("position")).alias("position"),
        "bid_price", "clicked", utc_date("shown_at").alias("shown_date"))
    reason = _first_reason((F.col("clicked").isNull(), "click_label_missing"),
                           (~F.col("clicked").isin(0, 1), "click_label_invalid"))
    clean, quarantine = _split(shaped, reason)
    return _publish(spark, data_dir, "impressions_clean", clean, quarantine, "shown_date",
                    IMPRESSIONS_CLEAN_SCHEMA)


REVIEWS_CLEAN_SCHEMA = ("review_id BIGINT, member_id BIGINT, movie_id BIGINT, posted_at TIMESTAMP, "
                        "stars INT, body_clean STRING, first_of_text BOOLEAN")


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean review table with cleaned text and a first-of-its-text flag.

    The first review of each text is found by a grouped minimum and joined
    back on ``review_id``, which is unique: a heavily repeated spam text does
    not gather its copies into one task the way a window over the text would.
    """
    raw = read_table(spark, data_dir, "reviews")
    shaped = raw.select("review_id", "member_id", "movie_id", "posted_at", "stars",
                        clean_text("body").alias("body_clean"), F.col("body").isNull().alias("_null"))
    reason = _first_reason(
        (F.col("_null"), "body_missing"),
        (F.col("body_clean") == "", "body_empty"),
        (F.col("stars").isNull(), "stars_missing"),
        (~F.col("stars").between(1, 5), "stars_out_of_range"))
    clean, quarantine = _split(shaped, reason)
    path = work_dir(spark, data_dir, "tables", "reviews_stage")
    write_table(clean.drop("_null"), path)
    staged = spark.read.parquet(path)
    firsts = (staged.groupBy("body_clean").agg(F.min("review_id").alias("review_id"))
              .select("review_id", F.lit(True).alias("first_of_text")))
    out = (staged.join(firsts, "review_id", "left")
           .withColumn("first_of_text", F.coalesce("first_of_text", F.lit(False))))
    return _publish(spark, data_dir, "reviews_clean", out.select(
        "review_id", "member_id", "movie_id", "posted_at", "stars", "body_clean", "first_of_text"),
        quarantine.drop("_null"), None, REVIEWS_CLEAN_SCHEMA)


MOVIES_CLEAN_SCHEMA = ("movie_id BIGINT, title STRING, genres ARRAY<STRING>, n_genres INT, "
                       "release_year INT, runtime_min INT, lang STRING, synopsis STRING")


def canonical_genres(genres: Column | str) -> Column:
    """Genre names matched case-insensitively to the catalog spelling, unknown ones dropped,
    each once, sorted; null or empty gives an empty list."""
    lookup = F.create_map(*[x for g in CATALOG_GENRES for x in (F.lit(g.lower()), F.lit(g))])
    g = F.coalesce(F.col(genres) if isinstance(genres, str) else genres,
                   F.array().cast("array<string>"))
    mapped = F.transform(g, lambda x: F.element_at(lookup, F.lower(F.trim(x))))
    return F.array_sort(F.array_distinct(F.filter(mapped, lambda x: x.isNotNull())))


def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean catalog: tidy titles, canonical genre names, non-positive runtimes as null."""
    raw = read_table(spark, data_dir, "movies")
    genres = canonical_genres("genres")
    clean = raw.select(
        "movie_id", F.trim(F.regexp_replace("title", r"(?U)\s+", " ")).alias("title"),
        genres.alias("genres"), F.size(genres).cast("int").alias("n_genres"), "release_year",
        F.when(F.col("runtime_min") > 0, F.col("runtime_min")).alias("runtime_min"),
        "lang", "synopsis")
    return _publish(spark, data_dir, "movies_clean", clean, None, None, MOVIES_CLEAN_SCHEMA)


CURRENT_RATINGS_SCHEMA = "member_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP"


def merge_ratings(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of rating events into a current-ratings table.

    The result keeps, per (member, title), the valid rating with the latest
    rated_at (ties to the larger rating).  The rule is a commutative,
    idempotent "max", so batches can be merged in any split or order, and a
    replayed batch changes nothing.
    """
    events = batch.where(valid_rating("rating")).select("member_id", "movie_id", "rating", "rated_at")
    both = current.select("member_id", "movie_id", "rating", "rated_at").unionByName(events)
    return first_by(both, ["member_id", "movie_id"], ["rated_at", "rating"], latest=True)


def merge_into_table(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the current-ratings table at ``root``, rewriting only the buckets of its members."""
    table = BucketTable(spark, root, CURRENT_RATINGS_SCHEMA, by_key("member_id"))
    table.merge(batch, merge_ratings)
    return table.read()


def merge_ratings_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ratings table into the current-ratings table of this dataset."""
    root = work_dir(spark, data_dir, "tables", "ratings_current_buckets")
    return merge_into_table(spark, root, read_table(spark, data_dir, "ratings"))


MERGE_RATINGS_CURRENT_SQL = """
SELECT member_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
FROM ratings WHERE rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)
GROUP BY member_id, movie_id
"""


MEMBERS_CURRENT_SCHEMA = ("member_id BIGINT, signup_at TIMESTAMP, gender STRING, birth_year INT, "
                          "city STRING, occupation STRING, plan STRING, updated_at TIMESTAMP")


def latest_member_changes(updates: DataFrame) -> DataFrame:
    """The deciding change per member: latest changed_at, then delete, then the
    greatest (plan, city) with nulls lowest.  Changes without a member id are
    ignored: they name no member."""
    ops = (updates.withColumn("op", trim_lower("op"))
           .where(F.col("op").isin("upsert", "delete") & F.col("member_id").isNotNull()))
    ops = ops.withColumn("is_delete", (F.col("op") == "delete").cast("int"))
    return first_by(ops, ["member_id"], ["changed_at", "is_delete", "plan", "city"], latest=True)


APPLY_MEMBER_UPDATES_SQL = """
WITH u AS (
  SELECT member_id, lower(trim(op)) AS op, changed_at, plan, city FROM member_updates
  WHERE lower(trim(op)) IN ('upsert', 'delete') AND member_id IS NOT NULL
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY member_id
      ORDER BY changed_at DESC NULLS LAST, (op = 'delete') DESC, plan DESC NULLS LAST,
               city DESC NULLS LAST) AS rn
    FROM u) WHERE rn = 1
)
SELECT COALESCE(m.member_id, l.member_id) AS member_id, m.signup_at, m.gender, m.birth_year,
       CASE WHEN l.member_id IS NULL THEN m.city ELSE l.city END AS city, m.occupation,
       CASE WHEN l.member_id IS NULL THEN m.plan ELSE l.plan END AS plan,
       l.changed_at AS updated_at
FROM members m FULL JOIN latest l ON m.member_id = l.member_id
WHERE l.member_id IS NULL OR l.op = 'upsert'
"""


def apply_member_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member profiles after the change feed: upserts applied, deletes removed."""
    members = read_table(spark, data_dir, "members")
    changes = latest_member_changes(read_table(spark, data_dir, "member_updates"))
    m, c = members.alias("m"), changes.alias("c")
    joined = m.join(c, F.col("m.member_id") == F.col("c.member_id"), "full_outer")
    has_change = F.col("c.member_id").isNotNull()
    out = joined.where(~has_change | (F.col("c.is_delete") == 0)).select(
        F.coalesce("m.member_id", "c.member_id").alias("member_id"),
        F.col("m.signup_at"), F.col("m.gender"), F.col("m.birth_year"),
        F.when(has_change, F.col("c.city")).otherwise(F.col("m.city")).alias("city"),
        F.col("m.occupation"),
        F.when(has_change, F.col("c.plan")).otherwise(F.col("m.plan")).alias("plan"),
        F.when(has_change, F.col("c.changed_at")).alias("updated_at"))
    return _publish(spark, data_dir, "members_current", out, None, None, MEMBERS_CURRENT_SCHEMA)
