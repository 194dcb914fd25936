"""Term counts, category encodings and feature scaling against plain pandas."""

from __future__ import annotations

import unicodedata

import pandas as pd
import pytest
import regex

from reelkit.plans import features, impressions


def review_terms(folder: str) -> pd.DataFrame:
    rows = pd.read_parquet(f"{folder}/reviews.parquet").dropna(subset=["body"]).drop_duplicates("review_id")
    plain = rows.body.map(lambda b: regex.sub(r"<[^>]*>", " ", unicodedata.normalize("NFKC", b)).lower())
    return rows.assign(terms=plain.map(lambda b: regex.findall(r"\p{Han}|[[\p{L}\p{Nd}]--\p{Han}]+", b, regex.V1)))


def test_slot_vectors_and_click_dependence(spark, sf_dir):
    rows = pd.read_parquet(f"{sf_dir}/impressions.parquet").drop_duplicates("imp_id")
    for name in ("slot", "device"):
        rows[name] = rows[name].str.strip().str.lower()
    shown = pd.to_datetime(rows.shown_at, utc=True)
    counts = rows.slot[shown < pd.Timestamp("2026-06-01", tz="UTC")].value_counts()
    order = sorted(counts.index, key=lambda s: (-counts[s], s))
    got = {r["imp_id"]: r["slot_vec"] for r in impressions.one_hot_slot_encoding(spark, sf_dir).collect()}
    assert got == {i: [float(s == slot) for s in order[:-1]] for i, slot in zip(rows.imp_id, rows.slot)}

    got = {r["feature"]: r for r in impressions.chi_square_click_features(spark, sf_dir).collect()}
    assert set(got) == {"slot", "device", "position"}
    for name, row in got.items():
        used = rows.dropna(subset=[name, "clicked"])
        cells = pd.crosstab(used[name], used.clicked.astype(int)).to_numpy().astype(float)
        expected = cells.sum(1, keepdims=True) * cells.sum(0, keepdims=True) / cells.sum()
        assert row["n"] == len(used) and row["dof"] == (cells.shape[0] - 1) * (cells.shape[1] - 1)
        assert row["statistic"] == pytest.approx(((cells - expected) ** 2 / expected).sum())
        assert 0 <= row["p_value"] <= 1


def test_scaling_uses_training_members_only(spark, sf_dir):
    members = pd.read_parquet(f"{sf_dir}/members.parquet").member_id.drop_duplicates()
    plays = pd.read_parquet(f"{sf_dir}/plays.parquet").drop_duplicates(["member_id", "play_id"])
    x = plays.groupby("member_id").size().reindex(members, fill_value=0).astype(float)
    train = x[x.index % 5 != 0]
    for job, column, want in (
            (features.standardize_member_features, "z_n_plays", (x - train.mean()) / train.std()),
            (features.minmax_scale_member_features, "s_n_plays", (x - train.min()) / (train.max() - train.min()))):
        got = job(spark, sf_dir).toPandas().set_index("member_id")[column]
        assert len(got) == len(want)
        assert (got.reindex(want.index) - want).abs().max() < 1e-9
