"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton knows every run of words in any item.  Streaming a document's words through it
keeps, at each word, the longest run that ends there and also stands in an item.  A run of
``WINDOW`` words marks the words as copied, and so does a shorter item that occurs whole.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelkit.llm.common import Workspace, col, read_corpus, unused

WINDOW = 10
# Items are matched in blocks of about so many bytes, which bounds the automaton in a task.
BLOCK_BYTES = 8 << 20

# Bytes of a word: digits, lower-case letters and everything beyond ASCII; A-Z are lower-cased.
WORD_BYTES = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
FOLD = bytes(b if WORD_BYTES.match(bytes([b])) else 32 for b in range(256)).lower()

SPANS = "array<struct<first:int,after:int>>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


class ItemAutomaton:
    """Suffix automaton over the words of many items, with the items that own each window.

    Most states have one way on, which lies in two arrays; only the others have a dict.  That takes about
    30 bytes for each byte of the items.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.word, self.to = array("i", [-1]), array("i", [-1])
        self.more: dict[int, dict[int, int]] = {}
        self.link, self.length = array("i", [0]), array("i", [0])
        self.names: list[str | None] = []
        ends, places = array("i"), [0]
        whole: dict[int, list[int]] = {}
        for item, (name, words) in enumerate(items):
            self.names.append(name)
            state = 0
            for word in words:
                state = self._extend(state, self.numbers.setdefault(word, len(self.numbers)))
                ends.append(state)
            places.append(len(ends))
            if 0 < len(words) < window:
                whole.setdefault(state, []).append(item)
        # For each state: the state of its last ``window`` words, and the short items it ends with.
        self.window_state = array("i", bytes(4 * len(self.to)))
        self.short: dict[int, tuple[tuple[int, int], ...]] = {}
        for s in array("i", np.argsort(np.array(self.length), kind="stable").astype("int32").tobytes())[1:]:
            up = self.link[s]
            if self.length[s] >= window:
                self.window_state[s] = s if self.length[up] < window else self.window_state[up]
            if up in self.short or s in whole:
                self.short[s] = self.short.get(up, ()) + tuple((self.length[s], x) for x in whole.get(s, ()))
        # The first item with each window, and any others.
        self.owner = array("i", [-1]) * len(self.to)
        self.owners: dict[int, set[int]] = {}
        for item, (first, after) in enumerate(zip(places, places[1:])):
            for s in ends[first + window - 1:after]:
                w = self.window_state[s]
                if self.owner[w] < 0:
                    self.owner[w] = item
                elif self.owner[w] != item:
                    self.owners.setdefault(w, set()).add(item)

    def _follow(self, state: int, word: int) -> int:
        """The state after ``word``, or -1."""
        if self.word[state] == word:
            return self.to[state]
        return self.more[state].get(word, -1) if state in self.more else -1

    def _lead(self, state: int, word: int, target: int) -> None:
        if self.word[state] in (-1, word):
            self.word[state], self.to[state] = word, target
        else:
            self.more.setdefault(state, {})[word] = target

    def _extend(self, last: int, word: int) -> int:
        known = self._follow(last, word)
        if known >= 0:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._clone(last, word, known)
        new = self._state(-1, -1, self.length[last] + 1, 0)
        at = last
        while (target := self._follow(at, word)) < 0:
            self._lead(at, word, new)
            if at == 0:
                return new
            at = self.link[at]
        self.link[new] = (target if self.length[target] == self.length[at] + 1
                          else self._clone(at, word, target))
        return new

    def _state(self, word: int, to: int, length: int, link: int) -> int:
        self.word.append(word)
        self.to.append(to)
        self.length.append(length)
        self.link.append(link)
        return len(self.to) - 1

    def _clone(self, at: int, word: int, target: int) -> int:
        copy = self._state(self.word[target], self.to[target], self.length[at] + 1, self.link[target])
        if target in self.more:
            self.more[copy] = dict(self.more[target])
        self.link[target] = copy
        while self._follow(at, word) == target:
            self._lead(at, word, copy)
            if at == 0:
                break
            at = self.link[at]
        return copy

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set[str | None]]:
        """Merged spans [first, after) of copied words, and the items they come from."""
        only, to, more, link, length = self.word, self.to, self.more, self.link, self.length
        numbers, short, window = self.numbers, self.short, self.window
        spans: list[list[int]] = []
        found: set[int] = set()
        state = run = 0
        for i, text in enumerate(words):
            word = numbers.get(text)
            if word is None:
                state = run = 0
                continue
            while only[state] != word and (state not in more or word not in more[state]):
                # Every known word leads on from the first state, so this ends there at the latest.
                state = link[state]
                run = length[state]
            state = to[state] if only[state] == word else more[state][word]
            run += 1
            size = 0
            if run >= window:
                size = window
                w = self.window_state[state]
                found.add(self.owner[w])
                if w in self.owners:
                    found |= self.owners[w]
            if state in short:
                for n, item in short[state]:
                    if n <= run:
                        size = max(size, n)
                        found.add(item)
            if size:
                first = i + 1 - size
                while spans and spans[-1][0] >= first:
                    spans.pop()
                if spans and spans[-1][1] >= first:
                    spans[-1][1] = i + 1
                else:
                    spans.append([first, i + 1])
        return spans, {self.names[x] for x in found}


def find_copied(docs: DataFrame, items: DataFrame, text: str = "text", keep_text: bool = True,
                item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``spans`` (of word numbers) and ``items`` (their ids) to every row.

    Null texts have no words; items without words are never found.  Items without an id are
    matched like others, and are a single null in ``items``.  Without ``keep_text``
    the result lacks the text.  Columns that have one of the added names are replaced.

    Items are matched in blocks of about ``block_bytes``.  Only one block is held at a time, by the driver and
    by each task, however many there are; each further block costs one more pass over the rows.
    """
    spark = docs.sparkSession
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("n_words", "spans", "items")])
    rows = items.where(col(item_text).isNotNull()).select(
        col(item_id).cast("string").alias("id"), col(item_text).cast("binary").alias("text"))
    blocks = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes
    found, names, before = docs, [], None
    for number in range(blocks):
        name, = unused(found, f"found{number}")
        names.append(name)
        last = number == blocks - 1
        block = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == number).collect()
        shared = spark.sparkContext.broadcast([(r["id"], bytes(r["text"])) for r in block])
        found = scan_block(found, shared, text, name, keep_text or not last)
        if not last:
            space = Workspace(spark)
            found = space.stored(found, "scanned")
            shared.destroy()
            if before:
                before.clear()
            before = space
    spans = F.flatten(F.array(*[col(n)["spans"] for n in names]))
    owners = F.array_distinct(F.flatten(F.array(*[col(n)["items"] for n in names])))
    kept = [col(c) for c in docs.columns if keep_text or c != text]
    return found.select(*kept, col(names[0])["n_words"].alias("n_words"),
                        merged(spans).alias("spans"), F.sort_array(owners).alias("items"))


def scan_block(docs: DataFrame, block: Broadcast, text: str, name: str, keep_text: bool) -> DataFrame:
    kept = [f for f in docs.schema.fields if keep_text or f.name != text]
    span = T.StructType().add("first", "integer").add("after", "integer")
    result = (T.StructType().add("n_words", "long").add("spans", T.ArrayType(span))
              .add("items", T.ArrayType(T.StringType())))
    arrow = pa.struct([
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())]))),
        ("items", pa.list_(pa.string()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ItemAutomaton((k, words_of(t)) for k, t in block.value)
        for batch in batches:
            rows = []
            for value in batch.column(text).cast(pa.binary()):
                words = words_of(value.as_py())
                spans, found = automaton.scan(words)
                rows.append({"n_words": len(words), "items": list(found),
                             "spans": [{"first": a, "after": b} for a, b in spans]})
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept] + [pa.array(rows, arrow)],
                names=[f.name for f in kept] + [name])

    return docs.mapInArrow(scan, T.StructType([*kept, T.StructField(name, result)]))


def merged(spans: Column) -> Column:
    """Spans joined where they overlap or touch."""
    zero = F.array().cast(SPANS)

    def add(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.array(F.struct(last["first"].alias("first"),
                                  F.greatest(last["after"], s["after"]).alias("after")))
        return F.when((F.size(done) > 0) & (last["after"] >= s["first"]),
                      F.concat(F.slice(done, 1, F.greatest(F.lit(0), F.size(done) - 1)), joined)
                      ).otherwise(F.concat(done, F.array(s)))

    return F.when(F.size(spans) < 2, spans).otherwise(
        F.aggregate(F.sort_array(spans), zero, add))


def n_copied(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["after"] - s["first"])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how many of its words are copied from benchmark items, and which."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    found = find_copied(docs, read_corpus(spark, data_dir, "benchmark"), keep_text=False)
    return found.select(
        "doc_id", "n_words", n_copied(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def remove_copied(docs: DataFrame, items: DataFrame, max_share: float = 0.5) -> DataFrame:
    """Cut copied spans out of ``text``; drop rows of which more than ``max_share`` is copied.

    A line feed takes the place of each span.  Texts without copied words stay as
    they are, null and empty ones too.  The result has the columns of ``docs``.
    """
    found = find_copied(docs, items)
    share = F.try_divide(n_copied(F.col("spans")), F.col("n_words"))
    kept = found.where(F.coalesce(share, F.lit(0.0)) <= max_share)
    # Spark may call the function for every row, so only texts to cut are handed to it.
    pieces = F.udf(lambda text, found: text and without(text, found), "string")
    return kept.withColumn("text", F.when(F.size("spans") > 0, pieces(F.when(F.size("spans") > 0, F.col("text")), "spans"))
                           .otherwise(F.col("text"))).select(*[col(c) for c in docs.columns])


def without(text: str, spans: list[dict[str, int]]) -> str:
    data = text.encode()
    places = [m.span() for m in WORD_BYTES.finditer(data)]
    parts, at = [], 0
    for span in spans:
        parts.append(data[at:places[span["first"]][0]])
        at = places[span["after"] - 1][1]
    return b"\n".join([*parts, data[at:]]).decode()
