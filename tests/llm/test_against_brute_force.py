"""Url rules and chat formatting against plain Python over random input with odd rows."""

from __future__ import annotations

import hashlib
import random

import pytest

from reelkit.llm import chat, url_rules


def split_url(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.index(c) for c in "?#" if c in rest] + [len(rest)])
    host, slash, path = rest[:end].partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def judged_by_hand(url, rules):
    host, path = split_url(url)
    fitting = [(len(h + p), len(h), h + p, verdict) for h, p, verdict in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, _, rule, verdict = max(fitting, default=(0, 0, None, "allow"))
    return host, path, rule, verdict


def test_url_rules_match_brute_force(spark):
    rng = random.Random(3)
    labels = ["a", "b", "ab", "B-a"]
    hosts = [".".join(rng.choice(labels) for _ in range(rng.randint(1, 4))) for _ in range(60)]
    paths = ["", "/", "/x", "/x/y", "/xy", "/x/y/z.html"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=/x', '#://a/x'])}"
            for _ in range(600)]
    urls += [None, "", "a.b/x", "http://", "http:///x", "x://a", "https://a.b?u=http://b/x", "http://É.a/x"]
    urls += ["http://hot.a/x"] * 500
    rules = {(h.lower(), p): rng.choice(["allow", "block"])
             for h, p in [(rng.choice(hosts), rng.choice(paths[1:])) for _ in range(40)]}
    rules = [(h, p, v) for (h, p), v in rules.items()]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host STRING, path STRING, verdict STRING"))
    want = {i: judged_by_hand(url, rules) for i, url in enumerate(urls)}
    rows = got.collect()
    assert len(rows) == len(urls)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == want
    assert len({rule for _, _, rule, _ in want.values()}) > 10


def test_no_rules_and_no_pages(spark):
    no_rules = spark.createDataFrame([], "host STRING, path STRING, verdict STRING")
    one = spark.createDataFrame([(1, "http://a/x")], "page_id BIGINT, url STRING")
    assert [tuple(r) for r in url_rules.judge_urls(one, no_rules).collect()] == [(1, "a", "/x", None, "allow")]
    assert url_rules.judge_urls(one.where("false"), no_rules).isEmpty()


@pytest.mark.parametrize("seed", [1, 2])
def test_chat_digests_match_the_turns(spark, seed):
    rng = random.Random(seed)
    # Texts made up for this test from the template's own control strings, whole and in pieces.
    parts = ["<|im_end|>", "<|im_start|>", "<|im_sep|>", "<\\|", "<", "|", "\\", "\n", "assistant", "ok", "é", ""]
    turns = [(c, t, rng.choice(["user", "assistant", "system", "a b|", ""]),
              "".join(rng.choice(parts) for _ in range(rng.randint(0, 8))))
             for c in range(40) for t in range(rng.randint(1, 7))]
    turns += [(100, 0, None, None), (101, 0, "assistant", None), (102, 0, "assistant", "long " * 50_000)]
    frame = spark.createDataFrame(turns, "conv_id BIGINT, turn INT, role STRING, text STRING")
    got = {r.conv_id: r for r in chat.reading_report(chat.format_conversations(frame)).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv in {t[0] for t in turns}:
        mine = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in mine if role == "assistant")
        row = got.pop(conv)
        assert row.n_turns == len(mine)
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in mine))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), digest(learned))
    assert not got


def test_no_turns_give_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id BIGINT, turn INT, role STRING, text STRING")
    assert chat.reading_report(chat.format_conversations(none)).isEmpty()
