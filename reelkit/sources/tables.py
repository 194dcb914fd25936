"""Raw tables of the streaming platform, read with fixed schemas.

Reading with a declared schema (instead of trusting whatever the files say)
keeps a job's plan stable when a producer adds or reorders columns, and lets
Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark DDL of every raw table the jobs read.
SCHEMAS: dict[str, str] = {
    "members": "member_id BIGINT, signup_at TIMESTAMP, gender STRING, birth_year INT, "
               "city STRING, occupation STRING, plan STRING",
    "movies": "movie_id BIGINT, title STRING, genres ARRAY<STRING>, release_year INT, "
              "runtime_min INT, lang STRING, synopsis STRING",
    "plays": "play_id BIGINT, member_id BIGINT, movie_id BIGINT, started_at TIMESTAMP, "
             "received_at TIMESTAMP, watch_seconds INT, device STRING, "
             "client STRUCT<app_version: STRING, os: STRING, network: STRING>",
    "ratings": "member_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP",
    "impressions": "imp_id BIGINT, shown_at TIMESTAMP, member_id BIGINT, ad_id BIGINT, "
                   "slot STRING, device STRING, os STRING, position INT, "
                   "bid_price DOUBLE, clicked INT",
    "reviews": "review_id BIGINT, member_id BIGINT, movie_id BIGINT, posted_at TIMESTAMP, "
               "stars INT, body STRING",
    "payments": "payment_id BIGINT, member_id BIGINT, paid_at TIMESTAMP, "
                "amount DECIMAL(12,2), currency STRING, status STRING, plan STRING",
    "churn_labels": "member_id BIGINT, as_of DATE, churned INT",
    "watchlists": "list_id BIGINT, member_id BIGINT, created_at TIMESTAMP, name STRING, "
                  "movie_ids ARRAY<BIGINT>",
    "member_updates": "member_id BIGINT, changed_at TIMESTAMP, op STRING, plan STRING, "
                      "city STRING",
}

RAW_TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a file stream with its fixed schema.

    The stream watches the table ``<name>.parquet`` and later deliveries
    ``<name>-<anything>.parquet``, each a file or a folder of part files; new
    files are picked up by the next micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}{{,-*}}.parquet")
