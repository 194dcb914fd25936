"""Repeated passages against a comparison of all runs of lines."""

from __future__ import annotations

import random

import pytest

from reelkit.llm import line_dedup


def lines_kept(texts: dict[int, str]) -> dict[int, str]:
    """Delete every line of a run of 50 words or more that comes earlier too, by comparing all runs."""
    rows = {key: [(i, line) for i, line in enumerate(text.split("\n")) if line.split()] for key, text in texts.items()}
    first, gone = {}, set()
    for key in sorted(rows):
        lines = rows[key]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[a:b])
                if sum(len(line.split()) for line in run) < 50:
                    continue
                place = first.setdefault(run, (key, lines[a][0], lines[b - 1][0]))
                gone |= {(key, i) for i, _ in lines[a:b]
                         if place != (key, lines[a][0], lines[b - 1][0]) and (place[0] != key or i > place[2])}
    return {key: "\n".join(line for i, line in enumerate(text.split("\n")) if (key, i) not in gone)
            for key, text in texts.items()}


@pytest.mark.parametrize("seed", range(3))
def test_passages_match_a_comparison_of_all_runs(make_docs, seed):
    rng = random.Random(seed)
    lines = [" ".join(f"w{rng.randint(0, 99)}" for _ in range(rng.choice([1, 5, 12, 20, 60]))) for _ in range(40)]
    texts = {}
    for key in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randint(0, 39)
            parts += lines[start:start + rng.randint(1, 9)] + [f"only here {key} {len(parts)}"] * rng.randint(0, 1)
        texts[key] = "\n".join(parts)
    docs = make_docs(list(texts.items()), "doc_id BIGINT, text STRING")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated(docs).collect()}
    assert got == lines_kept(texts)
