"""Tables that take batch after batch and rewrite only the buckets a batch touches.

Rows are spread over a fixed number of buckets.  A merge reads the buckets that its batch has rows for, and writes them
anew under the number of the new version.  Last comes a small list that names the version of every bucket.
Readers follow the newest finished list, so a merge shows as a whole or not at all, and a merge that is repeated
after a failure starts from the version before it and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_DAY
from .sinks import latest_version, path_exists, write_table

BUCKETS = 32


def by_key(*columns: str) -> Column:
    """Bucket of a row by the hash of its key: for batches that touch keys of all ages."""
    return F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)).cast("int")


def by_day(time: str) -> Column:
    """Bucket of a row by its UTC day: for batches whose rows are mostly of a few days."""
    return F.pmod(F.floor(F.unix_micros(time) / MICROS_PER_DAY), F.lit(BUCKETS)).cast("int")


@dataclass
class BucketTable:
    """A table below ``root`` whose rows lie in the bucket that ``bucket`` gives from their columns."""

    spark: SparkSession
    root: str
    schema: str
    bucket: Column

    def latest(self, below: int | None = None) -> int:
        return latest_version(self.spark, f"{self.root}/versions", below)

    def versions(self, version: int) -> dict[int, int]:
        """The version in which each bucket was last written, as of ``version``."""
        if version <= 0:
            return {}
        rows = self.spark.read.schema("bucket INT, written INT").parquet(f"{self.root}/versions/v={version}")
        return dict(map(tuple, rows.collect()))

    def _read(self, versions: dict[int, int]) -> DataFrame:
        paths = [self._folder(bucket, written) for bucket, written in sorted(versions.items())]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _folder(self, bucket: int, written: int) -> str:
        return f"{self.root}/data/v={written}/bucket={bucket}"

    def read(self) -> DataFrame:
        return self._read(self.versions(self.latest()))

    def merge(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame],
              version: int | None = None) -> None:
        """Write ``merge(current, changes)`` for the touched buckets, as ``version`` or else the next one.

        ``current`` has the rows of these buckets only, and ``changes`` must have the columns that tell the bucket.
        """
        version = version or self.latest() + 1
        before = self.versions(self.latest(below=version))
        touched = [row[0] for row in changes.select(self.bucket).distinct().collect()]
        merged = merge(self._read({b: v for b, v in before.items() if b in touched}), changes)
        write_table(merged.withColumn("bucket", self.bucket), f"{self.root}/data/v={version}", "bucket")
        # A bucket that lost all its rows has no folder.
        after = {b: v for b, v in before.items() if b not in touched} | {
            b: version for b in touched if path_exists(self.spark, self._folder(b, version))}
        write_table(self.spark.createDataFrame(sorted(after.items()), "bucket INT, written INT").coalesce(1),
                    f"{self.root}/versions/v={version}")
