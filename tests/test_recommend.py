"""Unseen-item lists against all scores of a small model, and factor models of ids beyond 32 bits."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from reelkit.operators.recommend import best_unseen, recommend_unseen
from reelkit.plans import recommend


def test_lists_match_all_scores(spark):
    rng = random.Random(2)
    # Most users have seen three of 120 items; a few have seen up to all but two.
    wanted = {u: 3 for u in range(400)} | {400: 20, 401: 50, 402: 118, 403: 120}
    rows = [(u, i, float(rng.randint(1, 5))) for u, n in wanted.items() for i in rng.sample(range(120), n)]
    seen = spark.createDataFrame(rows, "user INT, item INT, stars DOUBLE")
    model = ALS(userCol="user", itemCol="item", ratingCol="stars", rank=4, maxIter=3, seed=1).fit(seen)
    got = {}
    for r in recommend_unseen(model, seen, 5, "user", "item").collect():
        got.setdefault(r["user"], []).append((r["rank"], r["item"], r["score"]))
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    known = {(u, i) for u, i, _ in rows}
    for r in model.userFactors.collect():
        scores = sorted((float(np.dot(r["features"], v)) for i, v in items.items() if (r["id"], i) not in known),
                        reverse=True)[:5]
        mine = sorted(got.pop(r["id"], []))
        assert [rank for rank, _, _ in mine] == list(range(1, len(scores) + 1))
        assert [score for _, _, score in mine] == pytest.approx(scores, abs=1e-4)
        assert not any((r["id"], item) in known for _, item, _ in mine)
    assert not got


def test_best_scores_of_long_rows():
    scores = np.random.default_rng(4).normal(size=(50, 3001)).astype(np.float32)
    scores[:, ::7] = -np.inf
    found = np.sort(np.take_along_axis(scores, best_unseen(scores, 5), axis=1), axis=1)
    assert (found == np.sort(scores, axis=1)[:, -5:]).all()


@pytest.fixture(scope="module")
def wide_ids(spark, tmp_path_factory):
    """Made-up ratings and plays of members and titles whose ids need 64 bits, some of them negative."""
    folder = tmp_path_factory.mktemp("wide-ids")
    rng = random.Random(6)
    members = [7 * 10**12 + i for i in range(40)] + [-3 - i for i in range(5)]
    titles = [9 * 10**15 + i for i in range(30)]
    pairs = [(m, t) for m in members for t in rng.sample(titles, 12)]
    spark.createDataFrame([(m, t, (m + t) % 9 / 2 + 0.5) for m, t in pairs],
                          "member_id BIGINT, movie_id BIGINT, rating DOUBLE").selectExpr(
        "*", "timestamp'2026-03-01' AS rated_at").write.parquet(f"{folder}/ratings.parquet")
    spark.createDataFrame([(i, m, t) for i, (m, t) in enumerate(pairs)],
                          "play_id BIGINT, member_id BIGINT, movie_id BIGINT").selectExpr(
        "*", "timestamp'2026-03-01' AS started_at", "timestamp'2026-03-02' AS received_at",
        "600 AS watch_seconds").write.parquet(f"{folder}/plays.parquet")
    spark.createDataFrame([(t,) for t in titles], "movie_id BIGINT").write.parquet(f"{folder}/movies.parquet")
    return str(folder), pairs, members, titles


@pytest.mark.parametrize("job", [recommend.als_top10_recommendations, recommend.implicit_als_from_plays])
def test_recommendations_keep_wide_ids(spark, wide_ids, job):
    folder, pairs, members, titles = wide_ids
    rows = job(spark, folder).collect()
    assert {r["member_id"] for r in rows} == set(members)
    assert len(rows) == len({(r["member_id"], r["movie_id"]) for r in rows}) == 10 * len(members)
    assert {r["movie_id"] for r in rows} <= set(titles)
    assert not {(r["member_id"], r["movie_id"]) for r in rows} & set(pairs)


@pytest.mark.parametrize("first", [5, 5 * 10**12])
def test_models_read_stored_pairs(spark, tmp_path, first):
    """Every pass of a model reads finished rows, instead of picking current ratings or joining numbers again."""
    pairs = spark.range(first, first + 20).selectExpr("id AS member_id", "id % 4 AS movie_id", "1.5D AS rating")
    rows, numbers = recommend._model_input(spark, str(tmp_path), "test", pairs.repartition(3, "movie_id"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert sorted(rows.columns) == ["member_id", "movie_id", "rating"]
    assert rows.where("member_id BETWEEN 0 AND 2147483647").select("member_id").distinct().count() == 20
    assert set(numbers) == ({"member_id"} if first > 2**31 else set())


def test_grid_of_factor_models_takes_wide_ids(spark, wide_ids):
    rows = recommend.tune_als_rank(spark, wide_ids[0]).collect()
    assert len(rows) == 9 and sum(r["best"] for r in rows) == 1
    assert all(r["rmse"] > 0 for r in rows)
