"""Watching orders and unusual accounts against brute force."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelkit.plans import accounts, sequences


def orders_by_hand(visits, min_support):
    members = {}
    for member, title, at in visits:
        members.setdefault(member, {})[title] = at
    titles = sorted({t for _, t, _ in visits})
    found = {}
    for size in range(1, len(titles) + 1):
        level = {}
        for order in itertools.permutations(titles, size):
            n = sum(all(t in seen for t in order) and all(seen[a] < seen[b] for a, b in zip(order, order[1:]))
                    for seen in members.values())
            if n / len(members) >= min_support:
                level[order] = n
        if not level:
            break
        found |= level
    return found


@pytest.mark.parametrize("seed,min_support", [(1, 0.2), (2, 0.1), (3, 0.3)])
def test_frequent_orders_match_brute_force(spark, seed, min_support):
    rng = random.Random(seed)
    # Few instants, so that titles are often reached at the same time, and mostly in one order.
    visits = [(m, t, t + rng.randrange(4)) for m in range(30) for t in range(6) if rng.random() < 0.7]
    frame = spark.createDataFrame(visits, "member_id BIGINT, movie_id BIGINT, at BIGINT")
    got = {tuple(r.titles): r.n_members for r in sequences.frequent_orders(frame, min_support).collect()}
    assert got == orders_by_hand(visits, min_support)
    assert any(len(order) > 2 for order in got)


def test_support_of_exactly_the_limit_is_kept(spark):
    visits = [(m, t, t) for m in range(50) for t in (1, 2) if m < 7 or t == 1]
    frame = spark.createDataFrame(visits, "member_id BIGINT, movie_id BIGINT, at BIGINT")
    assert {tuple(r.titles) for r in sequences.frequent_orders(frame, 0.14).collect()} == {(1,), (2,), (1, 2)}


def test_every_shorter_list_is_a_row_too(spark, small_dir):
    rows = {tuple(r.titles): r for r in sequences.title_watch_sequences(spark, small_dir, 0.04).collect()}
    assert rows
    for titles, row in rows.items():
        assert len(set(titles)) == len(titles) and 0.04 <= row.support <= row.confidence <= 1
        if len(titles) > 2:
            assert all(titles[:i] + titles[i + 1:] in rows for i in range(len(titles)))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_unusual_accounts_match_numpy(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = accounts.unusual_accounts(spark, data).toPandas().set_index("member_id").sort_index()
    table = {t: pd.read_parquet(os.path.join(data, f"{t}.parquet")) for t in
             ("members", "plays", "impressions", "ratings", "reviews")}
    clicks = table["impressions"][table["impressions"].clicked == 1]
    counts = pd.DataFrame({
        "n_plays": table["plays"].groupby("member_id").play_id.nunique(),
        "n_titles": table["plays"].groupby("member_id").movie_id.nunique(),
        "n_impressions": table["impressions"].groupby("member_id").imp_id.nunique(),
        "n_clicks": clicks.groupby("member_id").imp_id.nunique(),
        "n_rated": table["ratings"].groupby("member_id").movie_id.nunique(),
        "n_reviews": table["reviews"].groupby("member_id").review_id.nunique(),
    }).reindex(sorted(table["members"].member_id)).fillna(0).astype(int)
    assert (got[counts.columns] == counts).all().all()
    x = np.log1p(counts.to_numpy())
    off = x - x.mean(0)
    square = np.einsum("ni,ij,nj->n", off, np.linalg.inv(np.cov(x.T)), off)
    assert np.allclose(got.distance ** 2, square)
    assert (got.unusual.astype(bool) == (square > 22.458)).all()
    assert np.isclose((got.distance ** 2).mean(), 6 * (len(x) - 1) / len(x))


def test_no_distance_without_an_inverse(spark):
    rows = spark.range(20).select(F.col("id").cast("double").alias("a"), (F.col("id") * 2.0).alias("b"))
    assert accounts.squared_distance(rows, [F.col("a"), F.col("b")]) is None
    assert accounts.squared_distance(rows.limit(1), [F.col("a")]) is None
