"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.session import checkpoint_root
from reelkit.sources.sinks import materialize
from reelkit.sources.tables import table_path

# A word is a run of characters other than blank, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and continue from the written copy.

    The copy outlives lost executors, and every later use reads the same rows.
    """
    folder = f"{checkpoint_root(df.sparkSession)}/reelkit/llm/{uuid.uuid4().hex}/{name}"
    return materialize(df, folder)


class Workspace:
    """A new folder in shared storage for the large intermediate tables of one operator.

    The shuffle files behind a table are deleted as soon as it is written, not some time later, and the tables
    with ``clear``, after which no frame may depend on them.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/reelkit/llm/{uuid.uuid4().hex}"

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        before = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            return materialize(df, f"{self.folder}/{name}")
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)

    def clear(self) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def unused(df: DataFrame, *stems: str) -> list[str]:
    """Column names made from ``stems`` that do not clash with a column of ``df``."""
    taken = {c.lower() for c in df.columns}
    names = []
    for stem in stems:
        name = f"_{stem}"
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        names.append(name)
    return names


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def col(name: str) -> Column:
    """The column of exactly this name, even if the name holds dots."""
    return F.col("`" + name.replace("`", "``") + "`")
