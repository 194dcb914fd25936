"""The manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from reelkit.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str], fanout: int) -> tuple[str, list[str]]:
    """The last node, and the siblings of every leaf in one string."""
    proofs, above = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for own in run:
                for leaf in above[own]:
                    proofs[leaf] += "".join(nodes[i] for i in run if i != own)
        above = [[leaf for i in run for leaf in above[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize(("fanout", "levels"), [(2, 8), (2, 2), (3, 1)])
def test_tree_matches_plain_python(make_docs, monkeypatch, fanout, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(i, f"text {i}", None if i % 7 == 0 else "ab"[i % 2] if i != 50 else "é", "s", i) for i in range(60)]
    rows += [(61, None, "a", None, None), (61, "again", "a", None, None), (None, "", "b", "", 0), (None, "", "b", "", 0)]
    docs = make_docs(rows).withColumn("root", F.lit("a column named like a result"))
    sealed = manifest.seal(docs.withColumn("leaf", manifest.document_digest()), "lang", "doc_id", fanout=fanout)
    got = sealed.withColumns({"siblings": manifest.siblings(F.col("proof")),
                              "folded": manifest.folded(F.col("leaf"), F.col("proof"))}).collect()

    def field(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for doc_id, text, lang, source, n_chars in rows:
        leaf = digest(*[field(v) for v in (doc_id, source, lang, n_chars, text)])
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    inside = {lang: tree([leaf for *_, leaf in sorted(groups[lang])], fanout) for lang in order}
    root, above = tree([inside[lang][0] for lang in order], fanout)
    want = [(leaf, inside[lang][0], root, proof + upper) for lang, upper in zip(order, above)
            for (*_, leaf), proof in zip(sorted(groups[lang]), inside[lang][1])]
    assert sorted((r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in got) == sorted(want)
    assert all(r["folded"] == root for r in got)


def test_a_changed_row_does_not_fold_to_the_root(make_docs):
    docs = make_docs([(i, f"text {i}", "en", "s", i) for i in range(9)])
    leaves = docs.select("doc_id", "lang", manifest.document_digest().alias("leaf"),
                         manifest.document_digest(n_chars=F.col("n_chars") + 1).alias("changed"))
    row = manifest.seal(leaves, "lang", "doc_id").select(
        "root", manifest.folded(F.col("changed"), F.col("proof")).alias("folded")).collect()
    assert all(r["folded"] != r["root"] for r in row)


def test_single_rows_and_empty_tables(make_docs):
    docs = make_docs([(1, "only", "en", "s", 4)]).withColumn("leaf", manifest.document_digest())
    row = manifest.seal(docs, "lang", "doc_id").first()
    assert row["root"] == row["subroot"] == row["leaf"] and row["proof"] == []
    assert manifest.seal(docs.limit(0), "lang", "doc_id").isEmpty()
