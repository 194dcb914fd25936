"""Mined negatives against a full comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkit.llm import hard_negatives

SCHEMA = "id BIGINT, label INT, vector ARRAY<FLOAT>"


def expected(rows, every):
    sound = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, a in sound:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, other, v in sound if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(s, i) for s, i, other in scored if other != label and -80 * p <= -100 * s <= -100 * p][:5]
            found += [(anchor, positive, rank + 1, i, -p, -s) for rank, (s, i) in enumerate(fit)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_negatives_match_full_comparison(spark, monkeypatch, spread):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 20))
    rows = [(i, int(i % 4), np.float32(centres[(i + (i % 7 == 0)) % 4] + spread * rng.normal(size=20)).tolist())
            for i in range(400)]
    rows += [(1000 + i, 1, rows[40][2]) for i in range(30)]  # ties
    rows += [(2000, None, rows[0][2]), (2010, 1, None), (2020, 1, [float("nan")] * 20), (2030, 2, [None] * 20),
             (2040, 2, [float("inf")] * 20), (2050, 3, [0.0] * 20), (2060, 3, [-x for x in rows[3][2]]),
             (2070, 1, rows[1][2][:9]), (None, 1, rows[1][2]), (2080, 9, rows[1][2])]
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", 500)  # several blocks of anchors
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives.mine(vectors, F.col("id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = expected(rows, 10)
    assert len(want) > 200
    assert sorted(map(tuple, got.collect())) == want


def test_tables_without_vectors_or_anchors(spark):
    vectors = spark.createDataFrame([(1, 1, [1.0])], SCHEMA)
    assert hard_negatives.mine(vectors, F.col("id") % 10 == 0).isEmpty()
    assert hard_negatives.mine(vectors.limit(0), F.lit(True)).isEmpty()
    assert hard_negatives.mine(vectors, F.lit(True)).isEmpty()
