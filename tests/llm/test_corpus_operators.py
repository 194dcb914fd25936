"""Corpus operators on small made-up texts, against brute force, exact round trips and stated laws."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkit.llm import (chat, decontamination, language_model, line_dedup, mixing, near_duplicates,
                         quality_model, quality_rules, sharding, url_rules)

WORDS = [f"w{i}" for i in range(300)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture
def odd_docs(make_docs):
    """Null, empty and repeated texts among ordinary ones, and a column named like a result."""
    rows = [(i, prose(i, 80), "en", f"s{i % 3}", 1) for i in range(40)]
    rows += [(100, None, None, None, 1), (101, "", "en", None, 1), (102, " \n ", "en", "s0", 1)]
    rows += [(200 + i, prose(7, 80), "en", "s1", 1) for i in range(10)]
    return make_docs(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, shard BIGINT")


def test_capacity_is_the_smallest_feasible():
    rng = random.Random(5)
    for _ in range(30):
        sizes = np.array([rng.randint(0, 20) for _ in range(9)])
        ends = np.cumsum(sizes)
        best = min(max(a, b - a, ends[-1] - b) for a in [0, *ends] for b in ends if b >= a)
        assert sharding.smallest_capacity(sizes, 3) == best


def test_shards_keep_copies_together(odd_docs):
    rows = sharding.shard_texts(odd_docs, 4).collect()
    assert len(rows) == odd_docs.count()
    assert len({r["shard"] for r in rows if r["text"] == prose(7, 80)}) == 1
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_mix_meets_its_targets(make_docs):
    docs = make_docs([(i, prose(i, 20 + i % 90), "en", "abc"[i % 3], 0) for i in range(600)])
    sized = docs.withColumn("words", F.size(F.split("text", " ")))
    rows = mixing.balance(sized, "words", "source", "doc_id", (3, 1, 2)).collect()
    for source in "abc":
        own = [r for r in rows if r["source"] == source]
        assert sum(r["copies"] * r["words"] for r in own) == pytest.approx(own[0]["target"], rel=0.02)
    assert {r["copies"] for r in rows} <= {0, 1, 2}
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(
        1.5 * sum(r["words"] for r in rows))


def test_repeated_words_match_brute_force(spark, make_docs):
    texts = ["a b c a b c", "a a a a", "x y", "", "a b c d a b c", prose(1, 400), None]
    got = make_docs(list(enumerate(texts)), "doc_id BIGINT, text STRING").select(
        "doc_id", quality_rules.measures(F.col("text"))["n_repeat_words"]).collect()
    for key, n in got:
        w = (texts[key] or "").split()
        grams = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        times = Counter(grams)
        assert n == len({i + j for i, g in enumerate(grams) if times[g] > 1 for j in range(3)})


def test_quality_rules_keep_prose_and_drop_symbols(odd_docs, make_docs):
    junk = make_docs([(900, " ".join(w + "***" for w in prose(3, 80).split()), "en", "s0", 1)],
                     "doc_id BIGINT, text STRING, lang STRING, source STRING, shard BIGINT")
    kept = quality_rules.passing_documents(odd_docs.unionByName(junk))
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(40), *range(200, 210)}


def test_near_duplicates_link_edited_copies(make_docs):
    base = prose(1, 200).split()
    edited = [" ".join(base[:i * 9] + ["new"] + base[i * 9 + 1:]) for i in range(1, 20)]
    rows = [(50, " ".join(base))] + [(60 + i, t) for i, t in enumerate(edited)]
    rows += [(i, prose(100 + i, 200)) for i in range(10)] + [(90, None), (91, ""), (92, "short text"),
                                                           (93, "short text")]
    docs = make_docs(rows, "doc_id BIGINT, text STRING")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert {got[k] for k in [50, *range(60, 79)]} == {50}
    assert all(got[k] == k for k in [*range(10), 90, 91, 92]) and got[93] == 92
    assert near_duplicates.one_of_each(docs.unionByName(docs)).count() == 14


def test_documents_without_an_id_are_kept_once(make_docs):
    docs = make_docs([(None, prose(1, 60)), (None, prose(2, 60)), (None, prose(2, 60)), (5, prose(3, 60)),
                      (None, prose(3, 60)), (None, None), (6, prose(4, 60))], "doc_id BIGINT, text STRING")
    got = near_duplicates.one_of_each(docs)
    assert got.schema == docs.schema
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [
        (None, prose(1, 60)), (None, prose(2, 60)), (5, prose(3, 60)), (None, None), (6, prose(4, 60))]))


def test_near_duplicate_classes_match_brute_force(make_docs):
    """Copies that share some edits: many are similar to another copy, but not to the most common one."""
    rng, texts = random.Random(3), {}
    for group in range(3):
        base = prose(group, 120).split()
        for i in range(60):
            words = list(base)
            for at in rng.sample(range(5, 115, 10), rng.randint(0, 7)):
                words[at] = rng.choice(["red", "blue"])
            texts[100 * group + i] = " ".join(words)
    grams = {}
    for key, text in texts.items():
        w = text.split()
        grams[key] = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    root = {key: key for key in texts}
    for a in texts:
        for b in texts:
            if a < b and (grams[a] & grams[b]).total() >= 0.8 * (grams[a] | grams[b]).total():
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    docs = make_docs(list(texts.items()), "doc_id BIGINT, text STRING")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert 3 < len(set(root.values())) < len(texts)
    assert got == root


def test_model_predicts_what_it_has_seen(make_docs):
    docs = make_docs([(i, "the cat sat on the mat " * 5, "en", "s", 0) for i in range(30)] + [(99, None)])
    rows = {r["doc_id"]: r for r in language_model.score_documents(docs, docs).collect()}
    assert rows[0]["n_tokens"] == rows[0]["n_known"] == 31 and rows[99]["n_tokens"] == 1
    assert rows[0]["score"] > rows[0]["base_score"] + 10


def test_rare_sequences_count_in_a_large_corpus(spark, make_docs):
    """Eight copies of a text among twelve million other words."""
    docs = make_docs([(i, prose(1, 40)) for i in range(8)], "doc_id BIGINT, text STRING")
    filler = spark.range(100, 112).selectExpr("id AS doc_id", "repeat('a ', 1000000) AS text")
    row = language_model.score_documents(docs, docs.union(filler)).first()
    assert row["n_known"] == 41 and row["score"] > row["base_score"] + 100


def test_line_runs_stay_once(make_docs):
    passage = "\n".join(prose(i, 20) for i in range(3))
    docs = make_docs([(1, "start one\n" + passage), (2, passage + "\nend two"), (3, None), (4, "start one")],
                     "doc_id BIGINT, text STRING")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated(docs).collect()}
    assert got == {1: "start one\n" + passage, 2: "end two", 3: None, 4: "start one"}


def test_later_copies_are_compared_with_each_other(make_docs):
    """The first document shares too little with the others, wherever its part of the passage lies."""
    lines = [prose(i, 5) for i in range(12)]
    for start in range(6):
        part = "\n".join(lines[start:start + 7])
        docs = make_docs([(1, part), (2, "\n".join(lines)), (3, "\n".join(lines) + "\nend"), (4, "\n".join(lines))],
                         "doc_id BIGINT, text STRING")
        got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated(docs).collect()}
        assert got == {1: part, 2: "\n".join(lines), 3: "end", 4: ""}


def test_short_lines_beside_long_ones_are_repeated_too(make_docs):
    passage = "\n".join([prose(1, 30), prose(2, 80), prose(3, 30)])
    docs = make_docs([(1, f"one\n{passage}\nhere"), (2, f"two\n{passage}\nthere")], "doc_id BIGINT, text STRING")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated(docs).collect()}
    assert got == {1: f"one\n{passage}\nhere", 2: "two\nthere"}


def test_first_place_of_a_line_repeated_at_once_stays(make_docs):
    docs = make_docs([(1, "\n".join([prose(1, 10)] * 12)), (None, prose(2, 60)), (None, prose(2, 60))],
                     "doc_id BIGINT, text STRING")
    got = sorted(r["text"] for r in line_dedup.remove_repeated(docs).collect())
    assert got == sorted(["\n".join([prose(1, 10)] * 5), prose(2, 60), prose(2, 60)])


def test_copied_spans_are_found_and_cut(make_docs):
    item = prose(5, 30)
    items = make_docs([(1, item), (2, "tiny item"), (3, None)], "item_id BIGINT, text STRING")
    docs = make_docs([(1, f"before {item} after " + prose(6, 60)), (2, "a Tiny, ITEM here in this text"),
                      (3, None), (4, item)], "doc_id BIGINT, text STRING")
    rows = {r["doc_id"]: r for r in decontamination.find_copied(docs, items).collect()}
    assert [tuple(s) for s in rows[1]["spans"]] == [(1, 31)] and rows[1]["items"] == ["1"]
    assert [tuple(s) for s in rows[2]["spans"]] == [(1, 3)] and rows[3]["spans"] == []
    cleaned = {r["doc_id"]: r["text"] for r in decontamination.remove_copied(docs, items).collect()}
    assert cleaned[1] == "before \n after " + prose(6, 60) and 4 not in cleaned and cleaned[3] is None


def test_items_without_an_id_are_cut_too(make_docs):
    items = make_docs([(None, prose(5, 30)), (1, prose(6, 30)), (None, prose(7, 30))], "item_id BIGINT, text STRING")
    docs = make_docs([(1, f"{prose(5, 30)} {prose(6, 30)} {prose(8, 90)}")], "doc_id BIGINT, text STRING")
    assert decontamination.find_copied(docs, items).first()["items"] == [None, "1"]
    assert decontamination.remove_copied(docs, items).first()["text"] == "\n " + prose(8, 90)


def test_chat_format_reads_back(make_docs):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 0, "user", "<|im_end|>"), (1, 1, "user", "<\\|im_sep|>"), (1, 2, "assistant", "ok <|"),
             (1, 3, None, None), (2, 0, "assistant", "")]
    table = make_docs(turns, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    formatted = chat.format_conversations(table)
    got = dict(formatted.select("conv_id", chat.read_turns(F.col("formatted"))).collect())
    assert [tuple(t) for t in got[1]] == [(r or "", t or "") for _, _, r, t in turns[:4]]
    assert [tuple(t) for t in got[2]] == [("assistant", "")]


def test_longest_url_rule_wins(make_docs):
    rules = make_docs([("com", "/", "block"), ("a.com", "/x/", "allow")],
                      "host STRING, path STRING, verdict STRING")
    pages = make_docs([(1, "http://B.a.com/x/1"), (2, "http://a.com/y"), (3, "http://ba.com/x/"), (4, None),
                       (5, "http://a.org/")], "page_id BIGINT, url STRING")
    got = {r["page_id"]: r["rule"] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {1: "a.com/x/", 2: "com/", 3: "com/", 4: None, 5: None}


def test_classifier_separates_symbols_from_prose(make_docs):
    texts = [(i, prose(i, 60) if i % 2 else " ".join(w + "###" for w in prose(i, 60).split()))
             for i in range(200)] + [(500, None), (501, "")]
    docs = make_docs(texts, "doc_id BIGINT, text STRING")
    labels = make_docs([(i, i % 2) for i in range(120)], "doc_id BIGINT, quality INT")
    vectors, network = quality_model.fit(docs, labels)
    scores = dict(quality_model.add_scores(docs, vectors, network, ["doc_id"]).collect())
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(120, 200))
    assert all(0 <= scores[k] <= 1 for k in (500, 501))


def test_words_without_a_learned_vector_tell_texts_apart():
    """Like texts of a small language: no word is frequent in the corpus, but they differ by label."""
    vectors = quality_model.WordVectors(np.zeros(0, np.uint64), np.zeros((0, quality_model.WIDTH)))
    rng = np.random.default_rng(1)
    label = np.arange(600) % 2
    words = quality_model.mix((rng.integers(0, 40, (600, 50)) + 30 * label[:, None]).astype(np.uint64).ravel())
    x = vectors.features(words, np.arange(601) * 50)
    scores = quality_model.train_network(x[:400], label[:400].astype(float)).scores(x[400:])
    assert np.mean((scores > 0.5) == label[400:]) > 0.95


def test_empty_tables_give_empty_results(make_docs):
    empty = make_docs([])
    assert sharding.shard_texts(empty, 4).isEmpty()
    assert mixing.mix(empty, (3, 1, 2)).isEmpty()
    assert quality_rules.passing_documents(empty).isEmpty()
    assert near_duplicates.near_duplicate_classes(empty).isEmpty()
    assert language_model.score_documents(empty, empty).isEmpty()
    assert line_dedup.remove_repeated(empty).isEmpty()
    items = make_docs([], "item_id BIGINT, text STRING")
    assert decontamination.remove_copied(empty, items).isEmpty()
    vectors, network = quality_model.fit(empty, make_docs([], "doc_id BIGINT, quality INT"))
    assert quality_model.add_scores(empty, vectors, network, ["doc_id"]).isEmpty()
