"""Scores against a suffix tree in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from reelkit.llm import language_model


def tree_scores(train: list[str], texts: list[str]) -> list[float]:
    """Each word is predicted by the longest suffix that is a state, with what it leaves going to the next."""
    rows = [text.lower().split() + ["<end>"] for text in train]
    words = Counter(word for row in rows for word in row)
    floor = sum(words.values()) + len(words) + 1
    counts = [Counter(tuple(row[i:i + n]) for row in rows for i in range(len(row) - n + 1)) for n in (1, 2, 3)]
    frequent = {s: n for c in counts for s, n in c.items() if n >= language_model.MIN_COUNT}
    following = defaultdict(dict)
    for sequence, n in frequent.items():
        if len(sequence) > 1:
            following[sequence[:-1]][sequence[-1]] = n
    states = {}

    def probability(context, word):
        while context and context not in states:
            context = context[1:]
        if not context:
            return (words[word] + 1) / floor
        times, left = frequent[context], states[context]
        seen = following[context].get(word)
        own = (seen - language_model.DISCOUNT) / times if seen else 0
        return own + left * probability(context[1:], word)

    for context in sorted(following, key=len):
        times, after = frequent[context], following[context]
        reserve = (times - sum(after.values()) + language_model.DISCOUNT * len(after)) / times
        gain = sum(n * math.log(((n - language_model.DISCOUNT) / times + reserve * probability(context[1:], word))
                                / probability(context[1:], word)) for word, n in after.items())
        if gain + (times - sum(after.values())) * math.log(reserve) > language_model.MIN_GAIN * len(after):
            states[context] = reserve
    scores = []
    for text in texts:
        row = text.lower().split() + ["<end>"]
        scores.append(sum(math.log10(probability(tuple(row[max(0, i - language_model.DEPTH):i]), word))
                          for i, word in enumerate(row)))
    return scores


def test_scores_match_a_tree_in_plain_python(make_docs):
    rng = random.Random(8)
    phrases = ["the cat sat on the mat", "a dog ran", "on the mat a cat", "The Dog sat", "the end of the day"]
    texts = [" ".join(rng.choices(phrases + [f"rare{rng.randint(0, 40)}"], k=rng.randint(0, 9))) for _ in range(150)]
    docs = make_docs(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    got = language_model.score_documents(docs, docs.where("doc_id < 100"))
    scores = [r["score"] for r in got.orderBy("doc_id").collect()]
    assert scores == pytest.approx(tree_scores(texts[:100], texts), abs=1e-6)


def test_rows_without_or_with_repeated_ids_are_scored_each(make_docs):
    docs = make_docs([(1, "a b c"), (1, "a b c d e"), (None, "a b"), (None, None), (2, "a b " * 10)],
                     "doc_id BIGINT, text STRING")
    got = language_model.score_documents(docs, docs)
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"]) for r in got.collect()) == [
        (0, 1, 1), (0, 3, 3), (1, 4, 4), (1, 6, 6), (2, 21, 21)]
