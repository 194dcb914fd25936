"""Unsupervised models: genre clusters of titles, member segments, principal components."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clean import CATALOG_GENRES, normalized_genres
from ..operators.clustering import lloyd_fixed_point
from ..operators.dedup import valid_plays
from ..operators.member_features import paid_spend, with_aggregates
from ..session import work_dir
from ..sources.sinks import materialize, write_table
from ..sources.tables import read_table


def _save_centers(spark: SparkSession, centers: list[list[float]], names: list[str], path: str):
    rows = [(i, *[float(x) for x in c]) for i, c in enumerate(centers)]
    schema = "cluster int, " + ", ".join(f"`{n}` double" for n in names)
    write_table(spark.createDataFrame(rows, schema).coalesce(1), path)


def movie_genre_clusters(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 1) -> DataFrame:
    """Cluster titles into eight groups by their 18-genre indicator vectors."""
    movies = read_table(spark, data_dir, "movies")
    g = normalized_genres("genres")
    names = [x.lower() for x in CATALOG_GENRES]
    vec = movies.select("movie_id", *[F.array_contains(g, n).cast("double").alias(n) for n in names])
    data = VectorAssembler(inputCols=names, outputCol="features").transform(vec)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features",
                   predictionCol="cluster").fit(data)
    assigned, centers = lloyd_fixed_point(model.transform(data), "features", "cluster")
    work_dir(spark, data_dir)
    _save_centers(spark, centers, names, work_dir(spark, data_dir, "models", "genre_cluster_centres"))
    return assigned.select("movie_id", F.col("cluster").cast("int"))


def member_log_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: ln(1+x) of valid plays, watch hours, distinct titles and yuan spend."""
    plays = valid_plays(read_table(spark, data_dir, "plays"), ["member_id", "movie_id"])
    act = (plays.where(F.col("member_id").isNotNull()).groupBy("member_id")
           .agg(F.count(F.lit(1)).alias("p"), (F.sum("watch_seconds") / 3600.0).alias("w"),
                F.countDistinct("movie_id").alias("t")))
    base = read_table(spark, data_dir, "members").select("member_id")
    table = with_aggregates(base, [act, paid_spend(read_table(spark, data_dir, "payments"))],
                            ["p", "w", "t", "spend"])
    return table.select("member_id",
                        F.log1p(F.col("p").cast("double")).alias("x_plays"),
                        F.log1p(F.col("w").cast("double")).alias("x_watch"),
                        F.log1p(F.col("t").cast("double")).alias("x_titles"),
                        F.log1p(F.col("spend").cast("double")).alias("x_spend"))


LOG_FEATURES = ["x_plays", "x_watch", "x_titles", "x_spend"]


def written_log_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``member_log_activity`` written once to the dataset's work folder and read back.

    Fits read their input several times (statistics, iterations, scoring);
    reading the member-sized written table keeps them from re-scanning and
    re-de-duplicating the play log each time, and survives executor loss.
    """
    return materialize(member_log_activity(spark, data_dir),
                       work_dir(spark, data_dir, "tables", "member_log_activity"))


def standardized(df: DataFrame, cols: list[str]) -> DataFrame:
    """Columns standardised by their mean and population deviation (0 when constant)."""
    stats = df.agg(*[F.avg(c).alias(f"{c}_m") for c in cols],
                   *[F.stddev_pop(c).alias(f"{c}_s") for c in cols]).first()
    out = []
    for c in cols:
        m, s = stats[f"{c}_m"] or 0.0, stats[f"{c}_s"] or 0.0
        out.append(((F.col(c) - m) / s if s > 0 else F.lit(0.0)).alias(c))
    return df.select(*[x for x in df.columns if x not in cols], *out)


def member_segments_kmeans(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 3) -> DataFrame:
    """Five member segments by k-means on standardised log activity and spend."""
    z = standardized(written_log_activity(spark, data_dir), LOG_FEATURES)
    data = VectorAssembler(inputCols=LOG_FEATURES, outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features",
                   predictionCol="segment").fit(data)
    assigned, centers = lloyd_fixed_point(model.transform(data), "features", "segment")
    _save_centers(spark, centers, LOG_FEATURES, work_dir(spark, data_dir, "models", "segment_centres"))
    return assigned.select("member_id", F.col("segment").cast("int"))


def pca_member_features(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """First principal components of standardised member activity and spend.

    MLlib's PCA builds the 4x4 covariance matrix in one distributed pass;
    each component is signed so that its largest-magnitude loading is positive.
    """
    z = standardized(written_log_activity(spark, data_dir), LOG_FEATURES)
    data = VectorAssembler(inputCols=LOG_FEATURES, outputCol="features").transform(z)
    model = PCA(k=k, inputCol="features", outputCol="pc").fit(data)
    pcs = model.pc.toArray()
    ratios = model.explainedVariance.toArray()
    rows = []
    for j in range(k):
        v = pcs[:, j]
        if v[abs(v).argmax()] < 0:
            v = -v
        rows.append((j + 1, float(ratios[j]), *[float(x) for x in v]))
    return spark.createDataFrame(rows, "component int, explained_variance_ratio double, "
                                       "l_plays double, l_watch double, l_titles double, "
                                       "l_spend double")
