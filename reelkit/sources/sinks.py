"""Writing job outputs.

Every job writes a whole table to a deterministic folder with overwrite, so a
rerun on the same input replaces its own previous output and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: str | list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Overwrite ``path`` with ``df``, optionally partitioned into sub-folders.

    A partitioned write first rebalances rows by the partition columns, so
    each task writes few folders (one file per folder and task instead of
    one per folder for every task), while adaptive execution splits a
    folder that is too large over several tasks.
    """
    if partition_by:
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        df = df.hint("rebalance", *[F.col(c) for c in cols])
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*cols)
    writer.save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system the path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def latest_version(spark: SparkSession, root: str, below: int | None = None, marker: str = "_SUCCESS") -> int:
    """Highest ``N`` with a finished folder ``root/v=N`` (0 when none), optionally only below a limit.

    A version is finished once ``marker`` is in it, which the job that writes it adds last.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return 0
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    versions = sorted((int(n[2:]) for n in names if n.startswith("v=")), reverse=True)
    return next((v for v in versions if (below is None or v < below)
                 and fs.exists(hadoop.Path(f"{root}/v={v}/{marker}"))), 0)


def read_written(spark: SparkSession, path: str, schema: str | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Read back a table written by :func:`write_table`."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and continue from the written copy.

    Used to cut long lineage (iterative jobs, results read several times) in a
    way that survives the loss of executors: the copy sits in shared storage,
    not in executor memory or local disk.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
