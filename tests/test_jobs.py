"""Jobs without a closed SQL form, checked by brute force or by the laws they promise."""

from __future__ import annotations

import itertools
import os
import re
import tempfile
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import functions as F

from reelkit.plans import (activity, baskets, catalog, churn, click_model, impressions, recommend,
                           segments)
from reelkit.session import work_dir


def _clean(body: str) -> str:
    body = unicodedata.normalize("NFKC", body)
    body = re.sub(r"<[^>]*>", " ", body)
    return re.sub(r"\s+", " ", body).strip()


def _tokens(body: str) -> list[str]:
    return regex.findall(r"\p{Han}|[[\p{L}\p{Nd}]--\p{Han}]+", _clean(body).lower(), flags=regex.V1)


def _valid_plays(sf_dir: str) -> pd.DataFrame:
    p = pd.read_parquet(os.path.join(sf_dir, "plays.parquet"))
    p = p.sort_values(["play_id", "received_at"]).drop_duplicates("play_id")
    return p[(p.started_at >= pd.Timestamp("2026-01-01", tz="UTC")) & (p.started_at <= p.received_at)
             & p.watch_seconds.between(0, 86400)]


def _reviews_dir(rows: list[tuple]) -> str:
    folder = tempfile.mkdtemp(prefix="reelkit-reviews-")
    table = pa.table({
        "review_id": pa.array([r[0] for r in rows], pa.int64()),
        "member_id": pa.array([r[1] for r in rows], pa.int64()),
        "movie_id": pa.array([500000] * len(rows), pa.int64()),
        "posted_at": pa.array([pd.Timestamp("2026-03-01", tz="UTC")] * len(rows), pa.timestamp("us", tz="UTC")),
        "stars": pa.array([r[2] for r in rows], pa.int32()),
        "body": pa.array([r[3] for r in rows], pa.string()),
    })
    pq.write_table(table, os.path.join(folder, "reviews.parquet"))
    return folder


# Made-up review bodies with odd forms: full-width letters, tags, tabs, emoji, no-break
# spaces, Chinese without spaces, empty and null bodies, and near copies.
ODD_REVIEWS = [
    (1, 1, 5, "Ｇｒｅａｔ movie!<br/>Loved\tit 😀  100%"),
    (2, 2, 1, "great MOVIE! loved it 😀 100%"),
    (3, 3, 4, "这部电影真的很好看，演员很棒"),
    (4, 4, 2, "   "),
    (5, 5, None, None),
    (6, 6, 3, "<p>The plot was slow but the music was beautiful and the cast did well.</p>"),
    (7, 7, 3, "The plot was slow but the music was beautiful and the cast did well!"),
    (8, 8, 4, "The plot was slow but the music was beautiful and the cast did well."),
    (9, 9, 5, "Great movie! loved it 😀 100%"),
    (10, 10, 2, "completely different words about a boring evening in the rain"),
    (11, 11, 4, "<unclosed tag at the end"),
]


def _near_duplicate_truth(bodies: pd.DataFrame) -> dict[tuple[int, int], float]:
    """Jaccard similarity of every pair of distinct cleaned texts, by brute force."""
    texts: dict[str, int] = {}
    for rid, body in zip(bodies.review_id, bodies.body):
        if isinstance(body, str) and _clean(body):
            t = _clean(body).lower()
            texts[t] = min(texts.get(t, rid), rid)
    sh = {rid: {t[i:i + 5] for i in range(max(len(t) - 4, 1))} for t, rid in texts.items()}
    return {(a, b): len(sh[a] & sh[b]) / len(sh[a] | sh[b])
            for a, b in itertools.combinations(sorted(sh), 2)}


def test_approximate_percentiles_within_rank_error(spark, sf_dir):
    p = _valid_plays(sf_dir)
    p["device"] = p.device.str.strip().str.lower()
    got = {r.device: r for r in activity.approx_percentiles_watch_seconds(spark, sf_dir).collect()}
    for dev, g in p.groupby(p.device.fillna("<null>")):
        v = np.sort(g.watch_seconds.to_numpy())
        n = len(v)
        row = got[None if dev == "<null>" else dev]
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert est in set(v)
            assert (v < est).sum() <= (q + 0.01) * n and (v <= est).sum() >= (q - 0.01) * n


def test_distinct_viewers_and_top_titles_within_bounds(spark, sf_dir):
    p = pd.read_parquet(os.path.join(sf_dir, "plays.parquet"))
    true = p[p.member_id.notna()].groupby("movie_id").member_id.nunique()
    est = {r.movie_id: r.est_members for r in activity.approx_distinct_viewers_per_movie(spark, sf_dir).collect()}
    err = np.array([abs(est[m] - t) for m, t in true.items()])
    assert (err <= 0.05 * true.to_numpy()).mean() >= 0.95
    assert (err <= 0.15 * true.to_numpy() + 1).all()
    plays = p.drop_duplicates("play_id")
    counts = plays.movie_id.value_counts()
    n = len(plays)
    top = activity.approx_top_played_movies(spark, sf_dir).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(abs(r.est_plays - counts[r.movie_id]) <= 0.001 * n for r in top)
    twentieth = counts.sort_values(ascending=False).iloc[min(19, len(counts) - 1)]
    must = set(counts[counts > twentieth + 0.002 * n].index)
    assert must <= {r.movie_id for r in top}


def test_stratified_sample_is_deterministic_and_sized(spark, sf_dir):
    a = impressions.stratified_sample_impressions(spark, sf_dir)
    rows = a.collect()
    again = sorted(tuple(r) for r in impressions.stratified_sample_impressions(spark, sf_dir).collect())
    assert sorted(tuple(r) for r in rows) == again
    imp = pd.read_parquet(os.path.join(sf_dir, "impressions.parquet")).drop_duplicates("imp_id")
    imp = imp[imp.clicked.notna()]
    n0, n1 = (imp.clicked == 0).sum(), (imp.clicked == 1).sum()
    kept0 = sum(1 for r in rows if r.clicked == 0)
    assert sum(1 for r in rows if r.clicked == 1) == n1
    assert abs(kept0 - 0.1 * n0) <= 4 * np.sqrt(0.09 * n0)
    assert len({r.imp_id for r in rows}) == len(rows)


def test_popularity_baseline_matches_brute_force(spark, sf_dir):
    r = pd.read_parquet(os.path.join(sf_dir, "ratings.parquet"))
    r = r[r.rating.isin([x / 2 for x in range(1, 11)])]
    r = r.sort_values(["member_id", "movie_id", "rated_at", "rating"]).groupby(["member_id", "movie_id"]).tail(1)
    test = (r.member_id + r.movie_id) % 5 == 0
    train, held = r[~test], r[test]
    cnt = train.groupby("movie_id").size().reset_index(name="n").sort_values(["n", "movie_id"], ascending=[False, True])
    ranking = cnt.movie_id.tolist()
    seen = train.groupby("member_id").movie_id.apply(set).to_dict()
    rel = held[held.rating >= 4].groupby("member_id").movie_id.apply(set)
    prec, rec = [], []
    for m, rs in rel.items():
        s = seen.get(m, set())
        lst = [t for t in ranking if t not in s][:10]
        hits = len(rs & set(lst))
        prec.append(hits / 10)
        rec.append(hits / len(rs))
    got = catalog.popularity_baseline_precision_at_10(spark, sf_dir).first()
    assert got.n_members == len(rel)
    assert abs(got.precision_at_10 - np.mean(prec)) < 1e-12 and abs(got.recall_at_10 - np.mean(rec)) < 1e-12


def test_frequent_itemsets_and_rules_match_apriori(spark, sf_dir):
    w = pd.read_parquet(os.path.join(sf_dir, "watchlists.parquet"))
    bs = [frozenset(x for x in lst if x is not None) for lst in w.movie_ids if lst is not None]
    n = len(bs)
    need = -(-2 * n // 100)
    freq, level = {}, [frozenset([i]) for i in {i for b in bs for i in b}]
    while level:
        counts = {s: sum(1 for b in bs if s <= b) for s in level}
        keep = {s: c for s, c in counts.items() if c >= need}
        freq.update(keep)
        items = sorted({i for s in keep for i in s})
        level = list({s | {i} for s in keep for i in items if i not in s and all(
            (s | {i}) - {j} in keep for j in s | {i})})
    got = {tuple(r.itemset): r.n_lists for r in baskets.watchlist_frequent_itemsets(spark, sf_dir).collect()}
    assert got == {tuple(sorted(s)): c for s, c in freq.items()}
    rules = baskets.watchlist_association_rules(spark, sf_dir).collect()
    want = 0
    for s, c in freq.items():
        for y in s:
            x = s - {y}
            if x and 10 * c >= 3 * freq[x]:
                want += 1
    assert len(rules) == want
    for r in rules[:50]:
        x = frozenset(r.antecedent)
        both = freq[x | {r.consequent}]
        assert abs(r.confidence - both / freq[x]) < 1e-12
        assert abs(r.lift - r.confidence / (freq[frozenset([r.consequent])] / n)) < 1e-12


def test_clusters_and_segments_are_lloyd_fixed_points(spark, sf_dir):
    seg = segments.member_segments_kmeans(spark, sf_dir)
    assert seg.select("segment").distinct().count() == 5
    z = segments.standardized(segments.member_log_activity(spark, sf_dir), segments.LOG_FEATURES)
    df = z.join(seg, "member_id").toPandas()
    x = df[segments.LOG_FEATURES].to_numpy()
    means = df.groupby("segment")[segments.LOG_FEATURES].mean()
    d = ((x[:, None, :] - means.to_numpy()[None]) ** 2).sum(2)
    own = d[np.arange(len(df)), means.index.get_indexer(df.segment)]
    assert (own <= d.min(1) * (1 + 1e-9) + 1e-12).all()
    clusters = segments.movie_genre_clusters(spark, sf_dir).toPandas()
    assert clusters.cluster.between(0, 7).all() and clusters.movie_id.is_unique


def test_pca_matches_numpy(spark, sf_dir):
    z = segments.standardized(segments.member_log_activity(spark, sf_dir),
                              segments.LOG_FEATURES).toPandas()[segments.LOG_FEATURES].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False, bias=True))
    order = np.argsort(vals)[::-1]
    got = segments.pca_member_features(spark, sf_dir).orderBy("component").collect()
    for j, row in enumerate(got):
        v = vecs[:, order[j]]
        v = v if v[np.abs(v).argmax()] > 0 else -v
        assert np.allclose([row.l_plays, row.l_watch, row.l_titles, row.l_spend], v, atol=1e-8)
        assert abs(row.explained_variance_ratio - vals[order[j]] / vals.sum()) < 1e-9


def test_click_models_meet_quality_laws(spark, sf_dir):
    ctr = click_model.ctr_model_train_evaluate(spark, sf_dir).first()
    assert ctr.auc >= 0.6
    rate = ctr.test_positive_rate
    imp = pd.read_parquet(os.path.join(sf_dir, "impressions.parquet")).drop_duplicates("imp_id")
    train_rate = imp[imp.clicked.notna() & (imp.shown_at < pd.Timestamp("2026-06-01", tz="UTC"))].clicked.mean()
    base = -(rate * np.log(train_rate) + (1 - rate) * np.log(1 - train_rate))
    assert ctr.logloss < base
    weighted = click_model.class_weighted_logistic_ctr(spark, sf_dir).first()
    assert abs(weighted.weighted_mean_probability - 0.5) < 1e-4 and weighted.train_auc >= 0.6
    gbt = click_model.gbt_ctr_classifier(spark, sf_dir).first()
    assert gbt.auc >= 0.6 and gbt.auc >= gbt.baseline_auc - 0.01
    scores = click_model.score_impressions_saved_model(spark, sf_dir)
    assert scores.count() == imp.imp_id.nunique()
    assert scores.where("probability IS NULL OR probability < 0 OR probability > 1").count() == 0
    test_scores = spark.read.parquet(work_dir(spark, sf_dir, "tables", "click_test_scores"))
    diff = test_scores.join(scores.withColumnRenamed("probability", "p2"), "imp_id").where(
        "abs(probability - p2) > 1e-12").count()
    assert diff == 0


def test_churn_models_meet_quality_laws(spark, sf_dir):
    from reelkit.operators.metrics import roc_auc
    res = churn.churn_model_train_evaluate(spark, sf_dir).first()
    assert res.auc >= 0.65 and 0 <= res.f1 <= 1
    scores = churn.score_churn_all_members(spark, sf_dir)
    labels = spark.read.parquet(os.path.join(sf_dir, "churn_labels.parquet"))
    means = {r.churned: r.m for r in scores.join(labels, "member_id").groupBy("churned")
             .agg({"probability": "avg"}).withColumnRenamed("avg(probability)", "m").collect()}
    assert means[1] > means[0]
    assert sorted(scores.collect()) == sorted(churn.score_churn_all_members(spark, sf_dir).collect())
    tree = churn.decision_tree_churn(spark, sf_dir)
    assert tree.select("probability").distinct().count() <= 32
    assert roc_auc(tree.join(labels, "member_id"), "probability", "churned") >= 0.62
    assert tree.where("member_id % 5 <> 0").count() == 0
    imp = churn.random_forest_churn_importance(spark, sf_dir).toPandas()
    assert abs(imp.importance.sum() - 1) < 1e-9 and (imp.importance >= 0).all()


def test_rating_models_beat_baselines(spark, sf_dir):
    recs = recommend.als_top10_recommendations(spark, sf_dir)
    metrics = spark.read.parquet(work_dir(spark, sf_dir, "tables", "als_holdout_metrics")).first()
    assert metrics.rmse < metrics.baseline_rmse
    pdf = recs.toPandas()
    assert not pdf.duplicated(["member_id", "movie_id"]).any()
    assert not pdf.duplicated(["member_id", "rank"]).any()
    r = pd.read_parquet(os.path.join(sf_dir, "ratings.parquet"))
    rated = set(zip(r[r.rating.isin([x / 2 for x in range(1, 11)])].member_id,
                    r[r.rating.isin([x / 2 for x in range(1, 11)])].movie_id))
    assert not any((m, t) in rated for m, t in zip(pdf.member_id, pdf.movie_id))
    ordered = pdf.sort_values(["member_id", "rank"])
    assert (ordered.groupby("member_id").score.diff().dropna() <= 1e-12).all()


def test_implicit_recommendations_beat_half_of_popularity(spark, sf_dir):
    recs = recommend.implicit_als_from_plays(spark, sf_dir).toPandas()
    p = pd.read_parquet(os.path.join(sf_dir, "plays.parquet")).drop_duplicates("play_id")
    p = p[p.member_id.notna()]
    cut = pd.Timestamp("2026-06-01", tz="UTC")
    before, after = p[p.started_at < cut], p[p.started_at >= cut]
    seen = before.groupby("member_id").movie_id.apply(set).to_dict()
    new = {m: set(g) - seen.get(m, set()) for m, g in after.groupby("member_id").movie_id}
    new = {m: s for m, s in new.items() if s}
    popular = before.movie_id.value_counts().index.tolist()
    lists = recs.groupby("member_id").movie_id.apply(set).to_dict()
    model_hits = np.mean([bool(lists.get(m, set()) & s) for m, s in new.items()])
    pop_hits = np.mean([bool(set([t for t in popular if t not in seen.get(m, set())][:10]) & s)
                        for m, s in new.items()])
    assert model_hits >= 0.5 * pop_hits


def test_top_played_titles_within_bounds_on_odd_tables(spark, odd_dir):
    p = pd.read_parquet(os.path.join(odd_dir, "plays.parquet"))
    plays = p.sort_values(["play_id", "received_at"]).drop_duplicates("play_id")
    counts = plays.movie_id.value_counts()
    n = len(plays)
    got = activity.approx_top_played_movies(spark, odd_dir).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert len({r.movie_id for r in got}) == len(got) == min(20, len(counts))
    assert all(abs(r.est_plays - counts[r.movie_id]) <= 0.001 * n for r in got)
    twentieth = counts.sort_values(ascending=False).iloc[min(20, len(counts)) - 1]
    must = set(counts[counts > twentieth + 0.002 * n].index)
    assert must <= {r.movie_id for r in got}


def test_play_ingestion_keeps_every_play_once(spark, odd_dir):
    from reelkit.plans import ingest
    clean = ingest.ingest_plays(spark, odd_dir)
    quarantine = spark.read.parquet(work_dir(spark, odd_dir, "tables", "plays_clean_quarantine"))
    kept = [r.play_id for r in clean.select("play_id").collect()]
    held = [r.play_id for r in quarantine.select("play_id").collect()]
    raw = pd.read_parquet(os.path.join(odd_dir, "plays.parquet"))
    assert len(kept) == len(set(kept)) and len(held) == len(set(held))
    assert not set(kept) & set(held) and set(kept) | set(held) == set(raw.play_id)
    dates = clean.select("play_date", F.to_date("started_at").alias("d")).collect()
    assert all(r.play_date == r.d for r in dates)
    # Rerunning replaces the output instead of adding to it.
    assert ingest.ingest_plays(spark, odd_dir).count() == len(kept)


def test_feature_drift_psi_matches_brute_force(spark, sf_dir):
    imp = pd.read_parquet(os.path.join(sf_dir, "impressions.parquet")).drop_duplicates("imp_id")
    ts = imp.shown_at
    ref = imp[(ts >= pd.Timestamp("2026-01-01", tz="UTC")) & (ts < pd.Timestamp("2026-02-01", tz="UTC"))]
    cur = imp[(ts >= pd.Timestamp("2026-06-01", tz="UTC")) & (ts < pd.Timestamp("2026-07-01", tz="UTC"))]
    cuts = np.quantile(ref.bid_price.dropna(), [i / 10 for i in range(1, 10)])

    def bins(frame, feature):
        if feature == "bid_price":
            return frame.bid_price.map(lambda v: str(int((v > cuts).sum())) if v == v else "0")
        return frame[feature].map(lambda v: v.strip().lower() if isinstance(v, str) else None)

    want = {}
    for feature in ("bid_price", "slot", "device"):
        r = bins(ref, feature).fillna("<null>").value_counts(normalize=True)
        c = bins(cur, feature).fillna("<null>").value_counts(normalize=True)
        keys = set(r.index) | set(c.index)
        rv = np.array([max(r.get(k, 0.0), 0.0001) for k in keys])
        cv = np.array([max(c.get(k, 0.0), 0.0001) for k in keys])
        want[feature] = float(((cv - rv) * np.log(cv / rv)).sum())
    got = {r.feature: r.psi for r in impressions.feature_drift_psi(spark, sf_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want), (got, want)
