"""From raw documents to the shards of a training corpus.

Stages: quality rules, near-duplicate removal, benchmark decontamination, mixing of the sources
and sharding.  Each stage takes (spark, docs, data_dir), where ``docs`` has the columns of
the documents table, and works on what the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from reelkit.llm.common import read_corpus, stored

SHARDS = 16
SOURCE_WEIGHTS = (3, 1, 2)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.passing_documents(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.one_of_each(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    cleaned = decontamination.remove_copied(docs, read_corpus(spark, data_dir, "benchmark"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix(docs, SOURCE_WEIGHTS)


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return sharding.shard_texts(docs, SHARDS)


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_copy),
    ("decontamination", remove_benchmarks),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
