"""Streaming jobs over ad impressions and ratings: hourly slot CTR, scoring with the
saved click model, and the current-ratings upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.click_model import (IMPRESSION_COLUMNS, load_click_model, member_attributes,
                                score_impressions)
from ..plans.ingest import CURRENT_RATINGS_SCHEMA, merge_ratings
from ..session import work_dir
from ..sources.buckets import BucketTable, by_day, by_key
from ..sources.tables import stream_table
from .sinks import STATE_LAYOUT, StreamJob, append_handler, merging_handler, run_stream

FIRST_IMPRESSION = ("imp_id", "shown_at")


def _impressions(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    return stream_table(spark, data_dir, "impressions").select(
        *list(dict.fromkeys(["imp_id", *cols])))


def stream_ctr_by_slot_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly impressions, labelled impressions, clicks and CTR per ad slot.

    Each impression counts once (its first delivery).  Per micro-batch the
    counts per (slot, hour of shown_at) are added into a table with a bucket per day.
    """
    imp = _impressions(spark, data_dir, ["shown_at", "slot", "clicked"])
    root = work_dir(spark, data_dir, "streams", STATE_LAYOUT, "ctr_by_slot_hourly")
    schema = ("slot STRING, window_start TIMESTAMP, n_impressions BIGINT, n_labelled BIGINT, "
              "n_clicks BIGINT")

    def summarize(batch: DataFrame) -> DataFrame:
        return (batch.withColumn("window_start", F.window("shown_at", "1 hour").getField("start"))
                .groupBy("slot", "window_start")
                .agg(F.count(F.lit(1)).alias("n_impressions"),
                     F.count("clicked").alias("n_labelled"),
                     F.count(F.when(F.col("clicked") == 1, 1)).alias("n_clicks")))

    def merge(current: DataFrame, part: DataFrame) -> DataFrame:
        return (current.unionByName(part).groupBy("slot", "window_start")
                .agg(*[F.sum(c).cast("bigint").alias(c)
                       for c in ("n_impressions", "n_labelled", "n_clicks")]))

    handle, read = merging_handler(
        BucketTable(spark, root, schema, by_day("window_start")), merge, summarize)
    table = run_stream(StreamJob(imp, root, handle, read), FIRST_IMPRESSION)
    return table.withColumn("ctr", F.when(F.col("n_labelled") > 0,
                                          F.col("n_clicks") / F.col("n_labelled")))


def stream_score_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each impression once with the saved click model; append to a sink.

    The model is loaded once per query start; member attributes are a static
    side joined to every micro-batch.
    """
    model = load_click_model(spark, data_dir)
    members = member_attributes(spark, data_dir)
    root = work_dir(spark, data_dir, "streams", STATE_LAYOUT, "score_impressions")
    handle, read = append_handler(spark, root, "imp_id BIGINT, probability DOUBLE",
                                  lambda df: score_impressions(model, df, members))
    imp = _impressions(spark, data_dir, IMPRESSION_COLUMNS)
    return run_stream(StreamJob(imp, root, handle, read), FIRST_IMPRESSION)


def stream_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every micro-batch of rating events into the current-ratings table."""
    ratings = stream_table(spark, data_dir, "ratings")
    root = work_dir(spark, data_dir, "streams", STATE_LAYOUT, "ratings_upsert")
    handle, read = merging_handler(
        BucketTable(spark, root, CURRENT_RATINGS_SCHEMA, by_key("member_id")), merge_ratings)
    return run_stream(StreamJob(ratings, root, handle, read))
