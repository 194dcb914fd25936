"""Spam rings, erasure and concurrent streams: brute force and the laws they promise."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import defaultdict

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelkit.operators.components import connected_components
from reelkit.plans import accounts, erasure, review_rings
from reelkit.sources.tables import read_table


def union_find(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in list(root)}


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(40)], [(100, i) for i in range(40)], [(0, i) for i in range(1, 40)],
    [(i, 1000 - i) for i in range(30)] + [(i + 1, 1000 - i) for i in range(29)] + [(5000, 5001), (7, 7)], []])
def test_components_match_union_find(spark, tmp_path, edges):
    got = connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT"), str(tmp_path))
    assert dict(map(tuple, got.collect())) == union_find([e for e in edges if e[0] != e[1]])


def clean(body: str) -> str:
    body = re.sub(r"<[^>]*>", " ", unicodedata.normalize("NFKC", body))
    return re.sub(r"\s+", " ", body).strip()


def rings_by_hand(reviews: pd.DataFrame):
    posts = [(m, clean(b)) for m, b in zip(reviews.member_id, reviews.body) if isinstance(b, str)]
    posters = defaultdict(set)
    for member, text in posts:
        if text:
            posters[text].add(member)
    shared = {t for t, who in posters.items() if len(who) > 1}
    root = union_find([(min(posters[t]), m) for t in shared for m in posters[t]])
    return sorted((m, r, sum(x == r for x in root.values()), sum(p == m and t in shared for p, t in posts))
                  for m, r in root.items())


def test_rings_match_union_find(spark, odd_dir):
    want = rings_by_hand(pd.read_parquet(os.path.join(odd_dir, "reviews.parquet")))
    got = review_rings.review_spam_rings(spark, odd_dir)
    assert got.columns == ["member_id", "ring_id", "ring_size", "n_shared_reviews"]
    assert want and sorted(map(tuple, got.collect())) == want


def test_a_text_of_very_many_members_is_one_ring(spark, tmp_path):
    # Made-up reviews: one promotional text by 500 members, of whom one shares another text with member 9000.
    rows = [(i, "Buy  now<br/>") for i in range(500)] + [(499, "nice"), (9000, "nice "), (9001, "mine"), (9001, "mine"),
                                                         (9002, None), (9003, "<p>"), (9004, "")]
    pq.write_table(pa.table({
        "review_id": pa.array(range(len(rows)), pa.int64()), "member_id": pa.array([r[0] for r in rows], pa.int64()),
        "body": [r[1] for r in rows]}), tmp_path / "reviews.parquet")
    got = review_rings.review_spam_rings(spark, str(tmp_path)).collect()
    assert {(r.ring_id, r.ring_size) for r in got} == {(0, 501)} and len(got) == 501
    assert {r.member_id: r.n_shared_reviews for r in got}[499] == 2


def test_erasing_again_erases_nothing(spark, odd_dir):
    first = erasure.erase_deleted_members(spark, odd_dir).collect()
    folder = erasure.erased_tables_dir(spark, odd_dir)
    assert sum(r.rows_erased for r in first) > 0
    again = erasure.erase_deleted_members(spark, folder).collect()
    assert {(r.table_name, 0, r.rows_kept) for r in first} == set(map(tuple, again))
    for r in first:
        assert r.rows_erased + r.rows_kept == read_table(spark, odd_dir, r.table_name).count()


def test_erased_tables_are_seen_only_when_complete(spark, tmp_path, odd_dir, monkeypatch):
    folder = str(tmp_path / "tables")
    os.makedirs(folder)
    for name in erasure.MEMBER_TABLES:
        os.symlink(os.path.join(odd_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    monkeypatch.setattr(erasure, "MEMBER_TABLES", ("members", "no_such_table"))
    with pytest.raises(KeyError):
        erasure.erase_deleted_members(spark, folder)
    assert erasure.erased_tables_dir(spark, folder) is None
    monkeypatch.undo()
    erasure.erase_deleted_members(spark, folder)
    assert erasure.erased_tables_dir(spark, folder).endswith("v=1")


def test_streams_that_touch_do_not_overlap(spark, tmp_path):
    rows = [(1, 7, 0, 60), (2, 7, 60, 60), (3, 7, 90, 3600), (4, 7, 100, 5), (4, 7, 100, 5), (5, 8, 0, 86_400),
            (6, 8, 50_000, 100), (7, 8, 50_050, 100), (8, 9, 0, 0), (9, None, 0, 10)]
    day = pd.Timestamp("2026-03-01", tz="UTC")
    at = pa.array([day + pd.Timedelta(seconds=r[2]) for r in rows], pa.timestamp("us", tz="UTC"))
    pq.write_table(pa.table({
        "play_id": pa.array([r[0] for r in rows], pa.int64()), "member_id": pa.array([r[1] for r in rows], pa.int64()),
        "movie_id": pa.array([1] * len(rows), pa.int64()), "started_at": at, "received_at": at,
        "watch_seconds": pa.array([r[3] for r in rows], pa.int32())}), tmp_path / "plays.parquet")
    got = accounts.concurrent_streams_per_member(spark, str(tmp_path)).withColumn("peak_at", F.unix_seconds("peak_at"))
    start = int(day.timestamp())
    assert sorted(map(tuple, got.collect())) == [(7, 3, start + 100, 30.0), (8, 3, start + 50_050, 150.0)]
