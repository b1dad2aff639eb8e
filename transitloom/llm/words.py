"""Words of UTF-8 texts as numpy arrays: spans, 64-bit hashes and n-gram hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All these are single bytes in UTF-8, so splitting
bytes equals splitting characters. The functions work on many documents at
once, without a Python step for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in pieces of about this many bytes; a document is never split.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20240229).integers(1, 2**63, size=256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP = np.ones(1, np.uint64)
_DOWN = np.ones(1, np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for texts of up to n bytes."""
    global _UP, _DOWN
    if len(_UP) < n:
        size = max(n, CHUNK_BYTES * 2)
        _UP, _DOWN = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _UP, _DOWN


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some documents, in order."""

    data: np.ndarray  #: the bytes of all the documents
    start: np.ndarray  #: where each word begins in data
    end: np.ndarray  #: where it ends
    first: np.ndarray  #: for each document the index of its first word, and at last the number of words

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash for each word; with lower, A-Z count as a-z."""
        if not len(self.start):
            return np.empty(0, np.uint64)
        up, down = _tables(len(self.data) + 1)
        table = _RANDOM[_LOWER] if lower else _RANDOM
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(table[self.data] * up[: len(self.data)], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * down[self.start])

    def counts(self) -> np.ndarray:
        """The number of words of each document."""
        return np.diff(self.first)


def buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the n+1 offsets of a string column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def words_of(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = _SPACE) -> Words:
    """Find the words of documents that lie one after the other in data; ``between`` says of each byte whether it parts words."""
    space = between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True  # documents end words too
    inside = ~space
    start = np.flatnonzero(inside & np.concatenate(([True], space[:-1])) | inside & edge[:-1]) if len(data) else np.empty(0, np.int64)
    end = np.flatnonzero(inside & (np.concatenate((space[1:], [True])) | edge[1:])) + 1 if len(data) else np.empty(0, np.int64)
    return Words(data, start, end, np.searchsorted(start, bounds))


def chunks(
    texts: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES, between: np.ndarray = _SPACE
) -> Iterator[tuple[int, int, Words]]:
    """Split a text column into runs of whole documents of about size bytes: first row, last row + 1, words."""
    data, bounds = buffers(texts)
    row = 0
    while row < len(bounds) - 1:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        part = bounds[row : stop + 1]
        yield row, stop, words_of(data[part[0] : part[-1]], part - part[0], between)
        row = stop


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n words that begin at each word; runs that cross a document's end are the caller's to leave out."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + len(out)]
    return mix(out)
