"""Operators checked against brute force on small inputs built by the tests."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
import pandas as pd
from pyspark.sql import functions as F

from reelkit.operators import linear
from reelkit.operators.clustering import lloyd_fixed_point
from reelkit.operators.dedup import current_ratings, first_by
from reelkit.operators.sessions import sessionize
from reelkit.operators.similarity import exact_pair_cosines


def _moments_of(x: np.ndarray, y: np.ndarray) -> linear.Moments:
    return linear.Moments(float(len(y)), x.sum(0), float(y.sum()), x.T @ x, x.T @ y, float(y @ y))


def test_ridge_matches_normal_equations():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3)) * [1, 5, 0.1]
    y = x @ [2.0, -1.0, 4.0] + 3 + rng.normal(size=200)
    for lam in (0.0, 0.5, 10.0):
        a, w = linear.ridge(_moments_of(x, y), lam)
        xc, yc = x - x.mean(0), y - y.mean()
        want = np.linalg.solve(xc.T @ xc / len(y) + lam * np.eye(3), xc.T @ yc / len(y))
        assert np.allclose(w, want) and np.isclose(a, y.mean() - want @ x.mean(0))


def _lasso_brute(x, y, lam, iters=20000):
    xc, yc = x - x.mean(0), y - y.mean()
    n, d = xc.shape
    w = np.zeros(d)
    c = xc.T @ xc / n
    for _ in range(iters):
        for j in range(d):
            rho = xc[:, j] @ (yc - xc @ w + xc[:, j] * w[j]) / n
            w[j] = np.sign(rho) * max(abs(rho) - lam, 0) / c[j, j]
    return w


def test_lasso_exact_minimiser_and_zeros():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 4))
    x[:, 1] = x[:, 0] * 0.9 + 0.1 * rng.normal(size=300)
    y = 3 * x[:, 0] + 0.05 * x[:, 2] + rng.normal(size=300)
    for lam in (0.01, 0.3, 1.0):
        _, w = linear.lasso(_moments_of(x, y), lam)
        want = _lasso_brute(x, y, lam)
        assert np.allclose(w, want, atol=1e-6)
        assert all((wj == 0) == (abs(v) < 1e-12) for wj, v in zip(w, want))


def test_first_by_is_independent_of_partitioning(spark):
    # Made-up re-delivered rows with ties on the ordering column.
    rows = [(1, 10, "b"), (1, 10, "a"), (1, 12, "c"), (2, 5, None), (2, 5, "z"), (3, 7, "x")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    one = sorted(first_by(df, ["k"], ["t"], ["v"]).collect())
    many = sorted(first_by(df.repartition(5, "v"), ["k"], ["t"], ["v"]).collect())
    assert one == many
    assert [(r.k, r.t, r.v) for r in one] == [(1, 10, "a"), (2, 5, None), (3, 7, "x")]


def test_current_ratings_latest_valid_then_larger(spark):
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    later = ts + dt.timedelta(hours=1)
    rows = [(1, 5, 4.0, ts), (1, 5, 2.5, later), (1, 5, 3.0, later), (1, 5, 6.0, later + dt.timedelta(1)),
            (2, 5, None, ts), (2, 6, 0.5, ts), (2, 6, 0.5, ts), (3, 7, 2.2, ts)]
    df = spark.createDataFrame(rows, "member_id long, movie_id long, rating double, rated_at timestamp")
    got = {(r.member_id, r.movie_id): r.rating for r in current_ratings(df).collect()}
    assert got == {(1, 5): 3.0, (2, 6): 0.5}


def _sessions_reference(p: pd.DataFrame, gap: int) -> list[tuple]:
    out = []
    for m, g in p.sort_values(["member_id", "started_at", "play_id"]).groupby("member_id"):
        idx, prev_end = 0, None
        for r in g.itertuples():
            t = r.started_at.value // 1000
            if prev_end is None or t > prev_end + gap * 1_000_000:
                idx += 1
            prev_end = t + int(r.watch_seconds) * 1_000_000
            out.append((r.play_id, idx))
    return sorted(out)


def test_chunked_sessionize_equals_member_window(spark):
    rng = np.random.default_rng(3)
    base = pd.Timestamp("2026-02-01", tz="UTC")
    n = 600
    # Made-up plays: one very active member, a few others, starts clustered near hour edges.
    p = pd.DataFrame({
        "play_id": np.arange(n),
        "member_id": np.where(rng.random(n) < 0.6, 1, rng.integers(2, 6, n)),
        "started_at": base + pd.to_timedelta(np.sort(rng.integers(0, 3 * 86400, n)) // 600 * 600
                                             + rng.integers(-90, 90, n), unit="s"),
        "watch_seconds": rng.integers(0, 5000, n).astype("int32"),
    })
    p.loc[5, "started_at"] = p.loc[4, "started_at"]
    df = spark.createDataFrame(p)
    got = sorted((r.play_id, r.session_index) for r in sessionize(df, chunk_seconds=3600).collect())
    assert got == _sessions_reference(p, 1800)


def test_exact_cosine_with_salting_matches_dense(spark):
    rng = np.random.default_rng(4)
    rows = {(m, t): float(rng.integers(1, 11)) / 2 for m in range(40) for t in range(25)
            if rng.random() < (0.9 if m == 0 else 0.2)}
    df = spark.createDataFrame([(m, t, r) for (m, t), r in rows.items()],
                               "member_id long, movie_id long, rating double")
    got = {(r.movie_a, r.movie_b): r.cosine for r in exact_pair_cosines(df, rows_per_task=3).collect()}
    mat = np.zeros((25, 40))
    for (m, t), r in rows.items():
        mat[t, m] = r
    norms = np.linalg.norm(mat, axis=1)
    for a, b in itertools.combinations(range(25), 2):
        dot = mat[a] @ mat[b]
        if dot > 0:
            assert abs(got[(a, b)] - dot / (norms[a] * norms[b])) < 1e-12
        else:
            assert (a, b) not in got


def test_lloyd_fixed_point_assigns_nearest_mean(spark):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(c, 0.5, size=(50, 2)) for c in ((0, 0), (5, 5), (0, 5))])
    df = VectorAssembler(inputCols=["x", "y"], outputCol="f").transform(
        spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "id int, x double, y double"))
    model = KMeans(k=3, seed=1, featuresCol="f", predictionCol="c", maxIter=2).fit(df)
    out, centers = lloyd_fixed_point(model.transform(df), "f", "c")
    lab = {r.id: r.c for r in out.collect()}
    cen = np.array(centers)
    for i, p in enumerate(pts):
        d = ((cen - p) ** 2).sum(1)
        assert d[lab[i]] <= d.min() * (1 + 1e-9)
    means = pd.DataFrame(pts).groupby(pd.Series(lab)).mean().to_numpy()
    assert np.allclose(means, cen)


def test_uniform_sampling_weights_are_reproducible(spark):
    from reelkit.operators.similarity import _uniform
    df = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") * 7).alias("b"))
    u1 = [r.u for r in df.select(_uniform(F.col("a"), F.col("b")).alias("u")).collect()]
    u2 = [r.u for r in df.repartition(7).orderBy("a").select(_uniform(F.col("a"), F.col("b")).alias("u")).collect()]
    assert u1 == u2 and all(0 <= u < 1 for u in u1) and 0.4 < np.mean(u1) < 0.6


def _gap_sessions(starts: list[dt.datetime], gap: dt.timedelta) -> list[tuple]:
    """(first, last + gap, count) of runs of sorted starts less than ``gap`` apart."""
    out, run = [], []
    for s in sorted(starts):
        if run and s - run[-1] >= gap:
            out.append((run[0], run[-1] + gap, len(run)))
            run = []
        run.append(s)
    if run:
        out.append((run[0], run[-1] + gap, len(run)))
    return out


def test_incremental_session_merge_equals_one_pass(spark):
    from reelkit.streaming.plays import merge_sessions
    t0 = dt.datetime(2026, 3, 1, 22, 50, tzinfo=dt.timezone.utc)
    m = dt.timedelta(minutes=1)
    batches = [
        # Member 1: a play every 20 minutes for six hours, across several hours and a day.
        [(1, t0 + 20 * i * m) for i in range(0, 18, 2)] + [(2, t0), (2, t0 + 40 * m), (3, t0)],
        # Odd rows: the missing plays of member 1's chain arrive later, a play bridges
        # member 2's two sessions, a start repeats exactly, and a gap of exactly 30 minutes.
        [(1, t0 + 20 * i * m) for i in range(1, 18, 2)] + [(2, t0 + 20 * m), (3, t0),
                                                            (3, t0 + 30 * m), (4, t0 + 59 * m)],
        [(4, t0 + 61 * m), (4, t0 + 200 * m), (2, t0 + 69 * m)],
    ]
    schema = "member_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, n_plays BIGINT"
    current = spark.createDataFrame([], schema)
    for rows in batches:
        plays = spark.createDataFrame(rows, "member_id BIGINT, started_at TIMESTAMP")
        current = spark.createDataFrame(merge_sessions(current, plays).collect(), schema)
    got = sorted((r.member_id, r.session_start.replace(tzinfo=dt.timezone.utc),
                  r.session_end.replace(tzinfo=dt.timezone.utc), r.n_plays)
                 for r in current.collect())
    by_member: dict[int, list] = {}
    for rows in batches:
        for member, start in rows:
            by_member.setdefault(member, []).append(start)
    want = sorted((member, *s) for member, starts in by_member.items()
                  for s in _gap_sessions(starts, 30 * m))
    assert got == want


def test_blank_text_is_any_unicode_white_space(spark):
    from reelkit.plans.profiling import BLANK_TEXT
    values = ["", " ", "\t\n", "　", "  ", " a ", "a", "\n\nb"]
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = [r.b for r in df.select(F.col("v").rlike(BLANK_TEXT).alias("b")).collect()]
    assert got == [v.strip() == "" for v in values]


def test_exact_quantiles_match_numpy_interpolation(spark):
    from reelkit.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(4)
    rows = [("a", float(x)) for x in rng.normal(size=3000)]
    rows += [("b", 7.0)] * 500 + [("b", 1.0), ("b", None)]   # a hot repeated value and a null
    rows += [("c", 2.5), ("d", None)]                         # one value; no values at all
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    probs = [0.1, 0.5, 0.9, 0.0, 1.0]
    got = exact_quantiles(df, "v", probs, by="g", accuracy=200)
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert np.allclose(got[g], np.quantile(vals, probs)), g
    assert "d" not in got
    whole = exact_quantiles(df, "v", [0.5])
    assert np.isclose(whole[None][0], np.median([v for _, v in rows if v is not None]))


def test_sampled_candidates_keep_common_raters_of_popular_titles(spark):
    """Twenty pairs of titles, each rated by the same 2,000 members, of whom about 20 are sampled."""
    from reelkit.operators.similarity import sampled_candidates
    ratings = spark.range(80_000).selectExpr(
        "id div 2 AS member_id", "(id div 4000) * 2 + id % 2 AS movie_id", "4.0D AS rating")
    got = sampled_candidates(ratings, candidates=1, title_budget=20).collect()
    assert {tuple(r) for r in got} == {(2 * i, 2 * i + 1) for i in range(20)}


def test_candidates_bring_the_dot_products_that_lost_nothing(spark):
    """Titles 0 to 5 keep all raters, title 6 is thinned; every candidate still gets its true cosine."""
    from reelkit.operators.similarity import pair_cosines, sampled_candidates
    rows = [(m, t, (m * t) % 10 / 2 + 0.5) for m in range(60) for t in range(7) if t == 6 or m % (t + 2) == 0]
    ratings = spark.createDataFrame(rows, "member_id BIGINT, movie_id BIGINT, rating DOUBLE")
    found = sampled_candidates(ratings, title_budget=40, with_dots=True)
    vectors = [{m: v for m, t, v in rows if t == title} for title in range(7)]
    dots = {(a, b): sum(vectors[a][m] * vectors[b].get(m, 0) for m in vectors[a]) for a in range(7) for b in range(7)}
    got = {(r["movie_a"], r["movie_b"]): r["dot"] for r in found.collect()}
    assert len(got) == 21
    assert got == {(a, b): None if b == 6 else dots[a, b] for a, b in got}
    cosines = {(r["movie_a"], r["movie_b"]): r["cosine"] for r in pair_cosines(ratings, found).collect()}
    assert cosines == pytest.approx({(a, b): dots[a, b] / (dots[a, a] * dots[b, b]) ** 0.5 for a, b in got})
