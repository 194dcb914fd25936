"""Naive Bayes by tables against a plain Python version, and the text models on the review tables."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelkit.operators.naive_bayes import fit_term_weights, log_odds
from reelkit.plans import text_models

SCHEMA = "id BIGINT, label DOUBLE, terms ARRAY<STRING>"


def odds_by_hand(train, terms):
    texts = Counter(t for _, _, words in train for t in set(words or []))
    known = {t for t, n in texts.items() if n >= 2}
    odds = 0.0
    for label, sign in ((1.0, 1), (0.0, -1)):
        mine = [words or [] for _, y, words in train if y == label]
        counts = Counter(t for words in mine for t in words if t in known)
        odds += sign * math.log((len(mine) + 1) / (len(train) + 2))
        for t in terms or []:
            if t in known:
                odds += sign * math.log((counts[t] + 1) / (sum(counts.values()) + len(known)))
    return odds


def test_log_odds_match_plain_python(spark):
    rng = random.Random(5)
    # Every text repeats one very common term; some terms occur once, often in one text only.
    rows = [(i, float(rng.random() < 0.6), ["the"] * 3 + [f"w{int(rng.expovariate(0.05))}" for _ in range(9)])
            for i in range(200)] + [(200, 1.0, []), (201, 0.0, None), (202, 1.0, ["once", "once"])]
    weights = fit_term_weights(spark.createDataFrame(rows, SCHEMA), "terms", "label")
    asked = rows[:40] + [(300, 0.0, []), (301, 0.0, None), (302, 0.0, ["once", "never seen"])]
    got = {r["id"]: r["log_odds"] for r in
           log_odds(spark.createDataFrame(asked, SCHEMA), "terms", ["id"], weights).collect()}
    assert got == {i: pytest.approx(odds_by_hand(rows, terms)) for i, _, terms in asked}


def test_no_examples(spark):
    none = spark.createDataFrame([], SCHEMA)
    weights = fit_term_weights(none, "terms", "label")
    assert log_odds(none, "terms", ["id"], weights).isEmpty()
    one = spark.createDataFrame([(1, 0.0, ["a"])], SCHEMA)
    assert log_odds(one, "terms", ["id"], weights).first()["log_odds"] == 0


def test_sentiment_beats_the_larger_class(spark, sf_dir):
    r = text_models.review_sentiment_naive_bayes(spark, sf_dir).first()
    assert r["n_train"] > r["n_test"] > 0
    assert r["accuracy"] > max(0.65, r["test_positive_rate"], 1 - r["test_positive_rate"])


def test_every_review_gets_a_topic_mixture(spark, small_dir):
    got = text_models.lda_review_topics(spark, small_dir, k=3, max_iter=3)
    sums = got.select("topic", F.aggregate("topic_mixture", F.lit(0.0), lambda a, x: a + x).alias("s")).collect()
    assert sums and all(r["topic"] in range(3) and r["s"] == pytest.approx(1) for r in sums)
