"""Catalog and rating analytics: title statistics, genres, popularity, baselines.

Ratings are first reduced to the current rating per (member, title); title
level results are aggregated before they meet the catalog, so the join with
``movies`` is between two per-title tables.  Joins with the catalog are left
to adaptive execution: it broadcasts the catalog side when its measured size
is under the broadcast threshold and keeps a shuffle join (with skew
splitting) otherwise.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clean import normalized_genres
from ..functions.time import utc_ts
from ..operators.dedup import current_ratings, valid_plays
from ..operators.topk import top_k_per_group
from ..sources.tables import read_table
from .activity import VALID_PLAYS_SQL

# Prior weight (in ratings) of the damped mean.
DAMPING_RATINGS = 10


def title_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre): genres trimmed and lower-cased, once per title."""
    return (movies.select("movie_id", F.explode(normalized_genres("genres")).alias("genre")))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated title: count and mean of current ratings, and a damped mean.

    damped_mean = (sum + 10 * C) / (n + 10), C the mean of all current ratings.
    """
    cur = current_ratings(read_table(spark, data_dir, "ratings"))
    per_title = cur.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                            F.sum("rating").alias("total"))
    overall = per_title.agg((F.sum("total") / F.sum("n_ratings")).alias("c")).first()["c"]
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title")
    return (per_title.join(movies, "movie_id", "left")
            .select("movie_id", "title", "n_ratings",
                    (F.col("total") / F.col("n_ratings")).alias("mean_rating"),
                    ((F.col("total") + F.lit(DAMPING_RATINGS * (overall or 0.0)))
                     / (F.col("n_ratings") + DAMPING_RATINGS)).alias("damped_mean")))


CURRENT_RATINGS_SQL = """
current AS (
  SELECT member_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating,
         max(rated_at) AS rated_at
  FROM ratings WHERE rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)
  GROUP BY member_id, movie_id
)"""

MOVIE_RATING_STATS_SQL = f"""
WITH {CURRENT_RATINGS_SQL},
c AS (SELECT AVG(rating) AS c FROM current)
SELECT r.movie_id, m.title, COUNT(*) AS n_ratings, AVG(r.rating) AS mean_rating,
       (SUM(r.rating) + 10 * ANY_VALUE(c.c)) / (COUNT(*) + 10) AS damped_mean
FROM current r LEFT JOIN movies m USING (movie_id) CROSS JOIN c
GROUP BY r.movie_id, m.title
"""


def rating_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: current ratings, distinct rated titles and raters, mean rating."""
    cur = current_ratings(read_table(spark, data_dir, "ratings"))
    genres = title_genres(read_table(spark, data_dir, "movies"))
    return (cur.join(genres, "movie_id")
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.countDistinct("movie_id").alias("n_titles"),
                 F.countDistinct("member_id").alias("n_members"),
                 F.avg("rating").alias("mean_rating")))


GENRES_SQL = """
genres AS (
  SELECT DISTINCT movie_id, g AS genre FROM (
    SELECT movie_id, lower(trim(unnest(genres))) AS g FROM movies) WHERE g IS NOT NULL AND g <> ''
)"""

RATING_BY_GENRE_SQL = f"""
WITH {CURRENT_RATINGS_SQL}, {GENRES_SQL}
SELECT genre, COUNT(*) AS n_ratings, COUNT(DISTINCT movie_id) AS n_titles,
       COUNT(DISTINCT member_id) AS n_members, AVG(rating) AS mean_rating
FROM current JOIN genres USING (movie_id) GROUP BY genre
"""


def popular_movies_per_genre(spark: SparkSession, data_dir: str, top: int = 10,
                             since: str = "2026-06-01", until: str = "2026-07-01") -> DataFrame:
    """Top titles per genre by distinct viewers among valid plays of the last 30 days.

    Viewers are counted per title first (a title-sized table), then joined to
    the catalog's genres and ranked per genre.
    """
    plays = valid_plays(read_table(spark, data_dir, "plays"), ["member_id", "movie_id"],
                        start=since, end=until, members_only=True)
    viewers = plays.groupBy("movie_id").agg(F.countDistinct("member_id").alias("n_members"))
    movies = read_table(spark, data_dir, "movies")
    catalog = title_genres(movies).join(movies.select("movie_id", "title"), "movie_id")
    ranked = top_k_per_group(viewers.join(catalog, "movie_id"), "genre",
                             [F.desc("n_members"), F.asc("movie_id")], top)
    return ranked.select("genre", "rank", "movie_id", "title", "n_members")


POPULAR_MOVIES_PER_GENRE_SQL = f"""
WITH {VALID_PLAYS_SQL}, {GENRES_SQL}, viewers AS (
  SELECT movie_id, COUNT(DISTINCT member_id) AS n_members FROM valid
  WHERE member_id IS NOT NULL AND started_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND started_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
  GROUP BY movie_id
), ranked AS (
  SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY n_members DESC, movie_id) AS rank,
         movie_id, title, n_members
  FROM viewers JOIN genres USING (movie_id) JOIN movies USING (movie_id)
)
SELECT genre, rank::INT AS rank, movie_id, title, n_members FROM ranked WHERE rank <= 10
"""


def title_completion_rate(spark: SparkSession, data_dir: str, share: float = 0.9) -> DataFrame:
    """Per catalog title: valid plays, and how many of them reach ``share`` of the runtime.

    Plays are counted by title and watch time before they meet the catalog, so the most
    played title brings at most one row per second of a day to the join.  Titles nobody
    played stay, with zero plays and no rate; titles without a runtime have no rate either.
    """
    counts = (valid_plays(read_table(spark, data_dir, "plays"), ["movie_id"])
              .groupBy("movie_id", "watch_seconds").agg(F.count(F.lit(1)).alias("n")))
    movies = read_table(spark, data_dir, "movies").select("movie_id", "runtime_min").distinct()
    # Decimal arithmetic: a play of exactly the required length is complete.
    needed = F.lit(Decimal(str(share))) * F.col("runtime_min") * 60
    per_title = movies.join(counts, "movie_id", "left").groupBy("movie_id", "runtime_min").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_plays"),
        F.coalesce(F.sum(F.when(F.col("watch_seconds") >= needed, F.col("n"))), F.lit(0)).alias("reached"))
    completed = F.when(F.col("runtime_min") > 0, F.col("reached")).cast("bigint")
    return per_title.select("movie_id", F.col("n_plays").cast("bigint").alias("n_plays"),
                            completed.alias("n_completed"),
                            F.try_divide(completed.cast("double"), F.col("n_plays").cast("double"))
                            .alias("completion_rate"))


TITLE_COMPLETION_RATE_SQL = f"""
WITH {VALID_PLAYS_SQL}
SELECT m.movie_id, COUNT(play_id) AS n_plays,
       CASE WHEN runtime_min > 0 THEN COUNT(play_id) FILTER (10 * watch_seconds >= 9 * 60 * runtime_min)
       END AS n_completed,
       n_completed / NULLIF(n_plays, 0) AS completion_rate
FROM (SELECT DISTINCT movie_id, runtime_min FROM movies) m LEFT JOIN valid v ON v.movie_id = m.movie_id
GROUP BY m.movie_id, runtime_min
"""


def _pair_is_test(member: str = "member_id", movie: str = "movie_id"):
    return ((F.col(member) + F.col(movie)) % 5) == 0


def movie_mean_baseline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the per-title mean rating as predictor of held-out ratings, per genre.

    Held-out pairs: (member_id + movie_id) % 5 = 0.  Titles without training
    ratings fall back to the global training mean.  Pairs count in each genre
    of their title, or in genre null when the title is unknown or has none.
    """
    cur = current_ratings(read_table(spark, data_dir, "ratings")).withColumn(
        "is_test", _pair_is_test())
    train = cur.where(~F.col("is_test"))
    title_mean = train.groupBy("movie_id").agg(F.avg("rating").alias("title_mean"))
    global_mean = train.agg(F.avg("rating")).first()[0]
    test = (cur.where(F.col("is_test")).join(title_mean, "movie_id", "left")
            .withColumn("pred", F.coalesce("title_mean", F.lit(global_mean).cast("double"))))
    genres = title_genres(read_table(spark, data_dir, "movies"))
    scored = test.join(genres, "movie_id", "left")
    err = F.col("rating") - F.col("pred")
    out = scored.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"),
        (F.var_pop("rating") * F.count(F.lit(1))).alias("sst"))
    return out.select("genre", "n", "rmse", "mae",
                      F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"))


MOVIE_MEAN_BASELINE_EVALUATION_SQL = f"""
WITH {CURRENT_RATINGS_SQL}, {GENRES_SQL}, split AS (
  SELECT *, (member_id + movie_id) % 5 = 0 AS is_test FROM current
), title_mean AS (
  SELECT movie_id, AVG(rating) AS title_mean FROM split WHERE NOT is_test GROUP BY movie_id
), pred AS (
  SELECT s.movie_id, s.rating,
         COALESCE(t.title_mean, (SELECT AVG(rating) FROM split WHERE NOT is_test)) AS pred
  FROM split s LEFT JOIN title_mean t USING (movie_id) WHERE s.is_test
), stats AS (
  SELECT genre, COUNT(*) AS n, SQRT(AVG(POWER(rating - pred, 2))) AS rmse,
         AVG(ABS(rating - pred)) AS mae, SUM(POWER(rating - pred, 2)) AS sse,
         VAR_POP(rating) * COUNT(*) AS sst
  FROM pred LEFT JOIN genres USING (movie_id) GROUP BY genre
)
SELECT genre, n, rmse, mae, CASE WHEN sst > 0 THEN 1 - sse / sst END AS r2 FROM stats
"""


def _top_titles(counts: DataFrame, depth: int) -> DataFrame:
    """The ``depth`` titles with the most training pairs, ties by id: (movie_id, pop_rank).

    Every task hands on its own ``depth`` best titles, so the catalog is never sorted in one place.
    """
    order = [F.desc("n"), F.asc("movie_id")]
    return (counts.orderBy(*order).limit(depth)
            .select("movie_id", F.row_number().over(Window.orderBy(*order)).alias("pop_rank")))


def popularity_baseline_precision_at_10(spark: SparkSession, data_dir: str,
                                        k: int = 10) -> DataFrame:
    """Precision and recall at 10 of recommending the most-rated unseen titles.

    A member's list is the first ``k`` titles of the popularity ranking the
    member has no training pair for.  Rather than building every list, the
    job finds, per member, how deep into the ranking the list reaches: with
    the top ``depth`` titles, a member whose training titles there number
    ``c`` has a complete list when ``depth - c >= k``.  The depth doubles for
    the few members not yet resolved, so each step only touches training
    pairs among a bounded set of top titles.
    """
    cur = current_ratings(read_table(spark, data_dir, "ratings")).withColumn(
        "is_test", _pair_is_test())
    train = cur.where(~F.col("is_test")).select("member_id", "movie_id")
    relevant = cur.where(F.col("is_test") & (F.col("rating") >= 4)).select("member_id", "movie_id")
    counts = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).cache()
    n_titles = counts.count()
    rel_counts = relevant.groupBy("member_id").agg(F.count(F.lit(1)).alias("n_relevant"))
    pending = rel_counts.select("member_id")
    hits_parts = []
    depth = 2 * k
    while True:
        final = depth >= n_titles
        top = _top_titles(counts, depth)
        seen = (train.join(pending, "member_id", "left_semi")
                .join(top, "movie_id").select("member_id", "pop_rank"))
        n_seen = seen.groupBy("member_id").agg(F.count(F.lit(1)).alias("c"))
        status = pending.join(n_seen, "member_id", "left").fillna(0, ["c"])
        done = status if final else status.where(F.lit(depth) - F.col("c") >= k)
        done_ids = done.select("member_id")
        rel_top = (relevant.join(done_ids, "member_id", "left_semi")
                   .join(top, "movie_id").select("member_id", F.col("pop_rank").alias("r")))
        ahead = (rel_top.join(seen.withColumnRenamed("pop_rank", "s"), "member_id", "left")
                 .groupBy("member_id", "r")
                 .agg(F.count(F.when(F.col("s") < F.col("r"), 1)).alias("seen_ahead")))
        hits = (ahead.where(F.col("r") - F.col("seen_ahead") <= k)
                .groupBy("member_id").agg(F.count(F.lit(1)).alias("hits")))
        hits_parts.append(done_ids.join(hits, "member_id", "left").fillna(0, ["hits"]))
        if final:
            break
        pending = status.where(F.lit(depth) - F.col("c") < k).select("member_id").cache()
        if pending.isEmpty():
            break
        depth *= 2
    per_member = hits_parts[0]
    for part in hits_parts[1:]:
        per_member = per_member.unionByName(part)
    result = (per_member.join(rel_counts, "member_id")
              .agg(F.count(F.lit(1)).alias("n_members"),
                   F.avg(F.col("hits") / k).alias("precision_at_10"),
                   F.avg(F.col("hits") / F.col("n_relevant")).alias("recall_at_10")))
    return result
