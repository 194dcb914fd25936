"""Rings of accounts that post the same review texts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_text
from ..operators.components import connected_components
from ..session import work_dir
from ..sources.sinks import materialize
from ..sources.tables import read_table


def review_spam_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members tied together by equal cleaned review texts, directly or through other members.

    Each text links its members to the least of them, not to each other, so a text posted by very many
    members costs one link for each.  Texts are compared by their SHA-256 digests.
    """
    folder = work_dir(spark, data_dir, "review_spam_rings", uuid.uuid4().hex)
    reviews = read_table(spark, data_dir, "reviews").where(F.col("member_id").isNotNull()).select(
        "member_id", clean_text("body").alias("text"))
    posts = materialize(reviews.where(F.col("text") != "").groupBy("member_id", F.sha2("text", 256).alias("text"))
                        .agg(F.count(F.lit(1)).alias("n")), f"{folder}/posts")
    common = posts.groupBy("text").agg(F.min("member_id").alias("first"), F.max("member_id").alias("last")).where(
        "first < last").select("text", "first")
    shared = materialize(posts.join(common, "text").select("member_id", "first", "n"), f"{folder}/shared")
    rings = connected_components(shared.select(F.col("member_id").alias("a"), F.col("first").alias("b")), folder)
    sizes = rings.groupBy("root").agg(F.count(F.lit(1)).alias("ring_size"))
    members = shared.groupBy("member_id").agg(F.sum("n").alias("n_shared_reviews"))
    return (members.join(rings.withColumnRenamed("node", "member_id"), "member_id").join(sizes, "root")
            .select("member_id", F.col("root").alias("ring_id"), "ring_size", "n_shared_reviews"))
