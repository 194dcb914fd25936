"""Similar titles by cosine of their rating vectors: exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import current_ratings
from ..operators.similarity import (both_directions, exact_pair_cosines, pair_cosines,
                                    sampled_candidates)
from ..operators.topk import top_k_per_group
from ..sources.tables import read_table


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings(read_table(spark, data_dir, "ratings")).select(
        "member_id", "movie_id", "rating")


def similar_movies_cosine(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each rated title's ten most cosine-similar titles (cosine > 0), exactly."""
    pairs = exact_pair_cosines(_ratings(spark, data_dir)).where(F.col("cosine") > 0)
    ranked = top_k_per_group(both_directions(pairs), "movie_id",
                             [F.desc("cosine"), F.asc("neighbour_id")], k)
    return ranked.select("movie_id", F.col("rank").cast("int"), "neighbour_id", "cosine")


def approx_similar_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each rated title's likely ten most similar titles, with their true cosines.

    Candidates come from a sampled self-join (thinning popular titles and
    very active members); only candidates are scored exactly, most of them from the same join.
    """
    ratings = _ratings(spark, data_dir).cache()
    cand = sampled_candidates(ratings, candidates=3 * k, with_dots=True).cache()
    scored = pair_cosines(ratings, cand).where(F.col("cosine") > 0)
    ranked = top_k_per_group(both_directions(scored), "movie_id",
                             [F.desc("cosine"), F.asc("neighbour_id")], k)
    return ranked.select("movie_id", "neighbour_id", "cosine")
