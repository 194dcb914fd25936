"""Hashes of all tokens in a column of texts, without a Python loop over tokens.

A column's texts lie one after another in one buffer.  Tokens are found by comparing the classes of
neighbouring bytes, and each is hashed by a polynomial over its bytes modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are processed in chunks of so many bytes, which bounds the working memory; a longer text is
# a chunk of its own.
CHUNK_BYTES = 4 << 20

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

BYTES = np.arange(256, dtype=np.uint8)
SPACES = np.isin(BYTES, [0x20, *range(0x09, 0x0E)])
FOLD_CASE = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)

# Byte classes: 0 separates tokens, and a token is a run of one class.
WORDS = np.where(SPACES, 0, 1).astype(np.uint8)

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        factors = np.full(max(n, CHUNK_BYTES), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hashes of its first part and its last token."""
    return mix(left * np.uint64(0xD1342543DE82EF95) + right)


def tokens(column: pa.Array, classes: np.ndarray = WORDS, fold: bool = True, chunk: int = CHUNK_BYTES,
           ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For chunks of rows: first row, token hashes, and where each row's tokens start (and end).

    Null texts have no tokens.  With ``fold``, A-Z count as a-z.  A chunk has ``chunk`` bytes or a single text.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        after = int(np.searchsorted(ends, ends[row] + chunk, side="right")) - 1
        after = min(max(after, row + 1), len(column))
        text = data[ends[row]:ends[after]]
        yield row, *_chunk(FOLD_CASE[text] if fold else text, classes,
                           ends[row:after + 1] - ends[row])
        row = after


def _chunk(text: np.ndarray, classes: np.ndarray, rows: np.ndarray):
    if not len(text):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    kind = classes[text]
    change = np.empty(len(text), bool)
    change[0] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:])
    change[rows[:-1][rows[:-1] < len(text)]] = True
    edges = np.flatnonzero(change)
    sums = np.add.reduceat((text.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(text)), edges)
    real = kind[edges] != 0
    starts = edges[real]
    lengths = np.diff(edges, append=len(text))[real].astype(np.uint64)
    hashes = mix(sums[real] * powers(INVERSE, len(text))[starts] + lengths)
    return hashes, np.searchsorted(starts, rows)


def signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)
