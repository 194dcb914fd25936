"""Mixing against targets found by plain Python, on sources of very different sizes."""

from __future__ import annotations

import random

import pytest

from reelkit.llm import mixing

SCHEMA = "doc_id BIGINT, source STRING, words BIGINT, tilt STRING"


def targets_by_hand(sizes, weights, share, cap):
    """Raise every open source by weight until all words are given out or all sources are full."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, share * sum(sizes.values())
    while len(full) < len(sizes):
        open_weight = sum(weight[s] for s in sizes if s not in full)
        over = [s for s in sizes if s not in full and left * weight[s] / open_weight > cap * sizes[s]]
        if not over:
            return full | {s: left * weight[s] / open_weight for s in sizes if s not in full}
        for s in over:
            full[s] = cap * sizes[s]
        left = share * sum(sizes.values()) - sum(full.values())
    return full


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sources_meet_targets_found_by_hand(spark, seed):
    rng = random.Random(seed)
    # One source holds most rows, one holds a very long document, one has no name.
    rows = [(i, rng.choice(["hot"] * 6 + ["b", "ä", None]), rng.randint(0, 400), "x") for i in range(6000)]
    rows += [(6000, "b", 20_000, "x"), (6001, "tiny", 7, "x"), (6002, "hot", None, None)]
    sizes = {}
    for _, source, words, _ in rows:
        sizes[source] = sizes.get(source, 0) + (words or 0)
    want = targets_by_hand(sizes, (3, 1, 2), 1.5, 2)
    got = mixing.balance(spark.createDataFrame(rows, SCHEMA), "words", "source", "doc_id", (3, 1, 2)).collect()
    assert sorted((r["doc_id"], r["tilt"]) for r in got if r["tilt"]) == sorted((r[0], "x") for r in rows if r[3])
    assert len(got) == len(rows) and {r["copies"] for r in got} <= {0, 1, 2}
    for source, target in want.items():
        mine = [r for r in got if r["source"] == source]
        assert {r["source_size"] for r in mine} == {sizes[source]}
        assert all(r["target"] == pytest.approx(target) for r in mine)
        taken = sum(r["copies"] * (r["words"] or 0) for r in mine)
        assert abs(taken - target) <= max(0.06 * target, 7)


def test_rows_without_an_id_are_drawn_one_by_one(make_docs):
    # All texts have the same number of words, so only the draw tells them apart.
    rows = [(None, f"a b w{i}", "en", f"s{i % 2}", 0) for i in range(400)] + [(None, None, None, None, None)]
    docs = make_docs(rows)
    got = mixing.mix(docs, (3, 1), share=1.2)
    assert got.columns == docs.columns
    taken = [r["text"] for r in got.collect() if r["source"] == "s1"]
    # The target of s1 is 360 of its 600 words.
    assert 90 <= len(taken) <= 150 and len(set(taken)) == len(taken)
