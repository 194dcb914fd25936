"""The whole pipeline on a small corpus, and the loss mask of formatted conversations."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

import corpus_pipeline
from reelkit.llm import chat


def test_pipeline_drops_junk_copies_and_test_items(spark, make_docs, tmp_path):
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randint(0, 999)}" for _ in range(90)) for _ in range(40)]
    item = " ".join(f"q{i}" for i in range(20))
    rows = [(i, text, "en", f"s{i % 2}", len(text)) for i, text in enumerate(texts)]
    rows += [(100, texts[0], "en", "s0", 1), (101, texts[1] + " " + item, "en", "s1", 1), (102, "too short", "en", "s0", 9),
             (103, None, None, None, None)]
    make_docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    make_docs([(1, item)], "item_id BIGINT, text STRING").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in got} <= set(range(40)) | {101}
    assert len({r["doc_id"] for r in got}) > 20
    assert not any("q1 q2" in r["text"] for r in got)
    assert {r["shard"] for r in got} <= set(range(corpus_pipeline.SHARDS))


def test_loss_mask_covers_each_assistant_text_once(make_docs):
    # Made-up turns, one of which holds the template's own control strings.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|>a"), (1, 2, "assistant", "b\n"), (1, 3, "user", "c"),
             (1, 4, "assistant", None), (1, 5, "assistant", "é"), (2, 0, "user", "only a question")]
    table = make_docs(turns, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    got = {r["conv_id"]: r for r in chat.reading_report(chat.format_conversations(table)).collect()}
    for conv, learned in ((1, "<|im_end|>ab\né"), (2, "")):
        assert got[conv]["loss_chars"] == len(learned)
        assert got[conv]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        told = "".join(f"{role}\n{text or ''}\n" for c, _, role, text in turns if c == conv)
        assert got[conv]["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
    assert chat.format_conversations(table.where(F.lit(False))).isEmpty()
