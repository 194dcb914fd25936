"""Copies found by block names against a comparison of whole texts."""

from __future__ import annotations

import hashlib
import random
import re

from reelkit.llm import exact_duplicates


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return sorted((doc_id, min(group)[1], len(group), min(group)[1] == doc_id,
                   hashlib.sha256(plain.encode()).hexdigest())
                  for plain, group in groups.items() for _, doc_id in group)


def test_copies_match_whole_texts(make_docs):
    rng = random.Random(2)
    part = ["ab" * 128, "ba" * 128, "é" * 128, "x" * 255]
    texts = ["".join(rng.choices(part, k=rng.randint(0, 9))) for _ in range(300)]
    texts += [None, "", " \n\t", "a b", "ab", "a b", "a" * 256, "a" * 257, "a" * 100_000, "a" * 99_999 + "b"]
    texts += ["hot text"] * 200 + [" hot  text"] + ["a" * 100_000] * 3
    rows = list(enumerate(texts))
    got = exact_duplicates.mark_copies(make_docs(rows, "doc_id BIGINT, text STRING").repartition(7))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_one_row_stays_of_repeated_and_nameless_ones(make_docs):
    docs = make_docs([(1, "same", 5), (1, "same", 5), (None, "sa me", 6), (None, "other", 7), (None, "other", 7),
                      (2, None, 8)], "doc_id BIGINT, text STRING, kept INT")
    got = exact_duplicates.without_copies(docs)
    assert got.columns == docs.columns
    assert sorted(r["kept"] for r in got.collect()) == [6, 7, 8]
    assert exact_duplicates.without_copies(docs.limit(0)).isEmpty()
