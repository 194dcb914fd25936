"""URL filtering by a sort-merge range join.

A host with its labels reversed (``com.example.blog.``) starts with the key of every host above it,
so in sorted order a rule covers one interval of urls.  Sweeping the sorted urls keeps a stack of the
rules whose intervals are open.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelkit.llm.common import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """``blog.example.com`` as ``com.example.blog.``; an empty host has an empty key."""
    return F.when(host == "", "").otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit(".")))


class OpenRules:
    """Stack of the rules whose host covers the current key."""

    def __init__(self) -> None:
        self.levels: list[tuple[str, dict[str, tuple[str, str]], list[int]]] = []

    def move_to(self, key: str) -> None:
        while self.levels and not key.startswith(self.levels[-1][0]):
            self.levels.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        self.move_to(key)
        if not self.levels or self.levels[-1][0] != key:
            self.levels.append((key, {}, []))
        _, rules, lengths = self.levels[-1]
        if len(path) not in lengths:
            lengths.append(len(path))
            lengths.sort(reverse=True)
        if rules.get(path, ("", ""))[1] != "block":
            rules[path] = (rule, verdict)

    def best(self, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits; of equally long ones, that of the longer host."""
        found: tuple[str | None, str | None] = (None, None)
        for _, rules, lengths in self.levels:
            for n in lengths:
                hit = rules.get(path[:n]) if n <= len(path) else None
                if hit:
                    if found[0] is None or len(hit[0]) >= len(found[0]):
                        found = hit
                    break
        return found


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Return page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains where
    the url's path starts with the rule's; the longest wins, and no rule means ``default``.
    Where one rule has both verdicts, block wins.  Null urls and urls without ``://`` have an
    empty host and path; rules with a null are ignored.  Repeated rows stay, other columns
    are left out.

    Urls are dealt out by ranges of (key, page_id), so a host with any share
    of the rows spreads over tasks.  Every rule goes to the ranges that it overlaps.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"),
                        url_path(F.col("url")).alias("path"))
    ranged = stored(
        urls.withColumn("key", host_key(F.col("host"))).repartitionByRange("key", "page_id")
        .withColumn("part", F.spark_partition_id()), "ranges")
    bounds = ranged.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    rows = bounds.collect()  # one for each partition
    named = (rules.dropna(subset=["host", "path", "verdict"])
             .withColumn("host", F.translate("host", UPPER, LOWER))
             .withColumn("key", host_key(F.col("host"))))
    overlaps = F.array(*[F.struct(F.lit(r["part"]).alias("part"), F.lit(r["low"]).alias("low"),
                                  F.lit(r["high"]).alias("high")) for r in rows]) if rows else \
        F.array().cast("array<struct<part:int,low:string,high:string>>")
    dealt = named.withColumn("part", F.explode(F.transform(F.filter(
        overlaps, lambda p: (p["high"] >= F.col("key")) & (
            (p["low"] <= F.col("key")) | p["low"].startswith(F.col("key")))),
        lambda p: p["part"])))
    both = ranged.withColumn("verdict", F.lit(None).cast("string")).unionByName(
        dealt.select(F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"),
                     "host", "path", "key", "part", "verdict"))
    schema = T.StructType([pages.schema["page_id"]]).add("host", "string").add(
        "path", "string").add("rule", "string").add("verdict", "string")
    swept = (both.repartition("part")
             .sortWithinPartitions("part", "key", F.col("verdict").asc_nulls_last()))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, open_rules = None, OpenRules()
        for batch in batches:
            keep, chosen, verdicts = [], [], []
            columns = [batch.column(c).to_pylist() for c in ("part", "key", "host", "path", "verdict")]
            for i, (p, key, host, path, verdict) in enumerate(zip(*columns)):
                if p != part:
                    part, open_rules = p, OpenRules()
                if verdict is not None:
                    open_rules.add(key, path, host + path, verdict)
                    continue
                open_rules.move_to(key)
                rule, said = open_rules.best(path)
                keep.append(i)
                chosen.append(rule)
                verdicts.append(said or default)
            urls_only = batch.take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [urls_only.column(c) for c in ("page_id", "host", "path")]
                + [pa.array(chosen, pa.string()), pa.array(verdicts, pa.string())],
                names=["page_id", "host", "path", "rule", "verdict"])

    return swept.mapInArrow(sweep, schema)
