"""Merges into buckets: a small batch rewrites only its own, and a repeated merge changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelkit.sources.buckets import BucketTable, by_key


def add(current, changes):
    return current.unionByName(changes).groupBy("k").agg(F.sum("n").alias("n")).where("n <> 0")


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path), "k BIGINT, n BIGINT", by_key("k"))
    assert table.read().isEmpty()
    table.merge(spark.range(500).selectExpr("id AS k", "1L AS n"), add, version=1)
    few = spark.createDataFrame([(7, 5), (9, -1)], "k BIGINT, n BIGINT")
    touched = {r[0] for r in few.select(by_key("k")).collect()}
    for _ in range(2):  # the second time as after a failure
        table.merge(few, add, version=2)
        got = dict(map(tuple, table.read().collect()))
        assert got == {k: 6 if k == 7 else 1 for k in range(500) if k != 9}
    written = {int(d[7:]) for d in os.listdir(tmp_path / "data" / "v=2") if d.startswith("bucket=")}
    assert written == touched and table.latest() == 2


def test_unfinished_merges_are_not_seen(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path), "k BIGINT, n BIGINT", by_key("k"))
    table.merge(spark.createDataFrame([(1, 1)], "k BIGINT, n BIGINT"), add)
    os.makedirs(tmp_path / "versions" / "v=2")
    assert [tuple(r) for r in table.read().collect()] == [(1, 1)]
    table.merge(spark.createDataFrame([(1, -1)], "k BIGINT, n BIGINT"), add)
    assert table.read().isEmpty()
