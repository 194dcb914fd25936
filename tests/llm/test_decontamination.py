"""Copied words against a brute-force search for every window, in one block of items or several."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from reelkit.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def found_by_hand(text, items, window=10):
    """(copied word numbers, ids of the items with a window in the text)"""
    doc, hit, owners = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                owners.add(name)
    return len(doc), hit, owners


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)

    # Two letters and an accented one: runs repeat often, within and between texts.
    def text(n):
        return " ".join(rng.choice(["a", "B", "é"]) for _ in range(n))

    items = [(f"i{n}", text(rng.choice([4, 9, 10, 11, 30]))) for n in range(12)]
    items += [("copy", items[0][1]), ("empty", " . "), ("null", None)]
    docs = [(n, text(rng.choice([0, 3, 12, 60, 300]))) for n in range(60)]
    docs += [(100, None), (101, items[5][1] + " x " + items[5][1]), (101, items[5][1]), (102, "x " * 5000)]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_matches_brute_force(spark, corpus, block_bytes):
    docs, items = corpus
    found = decontamination.find_copied(
        spark.createDataFrame(docs, "doc_id BIGINT, text STRING"),
        spark.createDataFrame(items, "item_id STRING, text STRING"), block_bytes=block_bytes).collect()
    assert len(found) == len(docs)
    partly = 0
    for row in found:
        n, hit, owners = found_by_hand(row["text"], items)
        assert row["n_words"] == n
        assert [w for s in row["spans"] for w in range(s["first"], s["after"])] == sorted(hit)
        assert row["items"] == sorted(owners)
        partly += 0 < len(hit) < n
    assert partly > 5


def test_report_matches_brute_force(spark, corpus, tmp_path):
    docs, items = corpus
    spark.createDataFrame(docs, "doc_id BIGINT, text STRING").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id STRING, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    want = []
    for doc_id, text in docs:
        n, hit, owners = found_by_hand(text, items)
        digest = hashlib.sha256(",".join(sorted(owners)).encode()).hexdigest()
        want.append((doc_id, n, len(hit), len(owners), digest, bool(hit)))
    got = decontamination.contamination_report(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == sorted(want)
