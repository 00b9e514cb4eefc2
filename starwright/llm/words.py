"""Words and word windows of Arrow text columns as numpy arrays.

Operators that look at every word of a corpus run inside Spark tasks on Arrow
batches.  They share this module: it finds the words of many texts at once and
gives each a 64-bit hash, so that windows of words can be compared as
integers.  Hashes depend only on the words, never on the batch, process or
machine.  Texts are UTF-8; every separator is an ASCII byte, so splitting
bytes splits characters rightly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in slices of about so many bytes, which bounds the memory
#: of the arrays made for them (a longer text is a slice of its own).
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C17)
_WORD_BASE = np.uint64(0xC2B2AE3D27D4EB53)


@dataclass(frozen=True)
class WordRule:
    """Which bytes make up words, and the value each adds to a word's hash."""

    inside: np.ndarray
    value: np.ndarray


def _rule(separators: list[int], fold_case: bool) -> WordRule:
    inside = np.ones(256, dtype=bool)
    inside[separators] = False
    value = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        upper = np.arange(65, 91)
        inside[upper] = inside[upper + 32]
        value[upper] = value[upper + 32]
    return WordRule(inside, value)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_SPACES = [9, 10, 11, 12, 13, 32]
#: Runs without white space, as written.
SPACED = _rule(_SPACES, fold_case=False)
#: Runs without white space, A-Z read as a-z.
SPACED_FOLDED = _rule(_SPACES, fold_case=True)
#: Runs of digits, letters and non-ASCII characters, A-Z read as a-z.
ALNUM_FOLDED = _rule([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)], fold_case=True)


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 1 << 64))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: np.uint64):
        self.bases = (base, _inverse(base))
        self.tables = self._make(1 << 12)

    def _make(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        made = []
        for base in self.bases:
            row = np.full(n, base, dtype=np.uint64)
            row[0] = 1
            made.append(np.multiply.accumulate(row))
        return made[0], made[1]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            self.tables = self._make(max(n, 2 * len(self.tables[0])))
        return self.tables


BYTE_POWERS, _WORD_POWERS = _Powers(_BASE), _Powers(_WORD_BASE)


@dataclass(frozen=True)
class Words:
    """The words of a slice of texts, in order.

    ``data`` holds the texts' bytes, each text followed by a line feed.  Word
    ``i`` is ``data[start[i]:end[i]]``; text ``t`` has the words
    ``first[t]:first[t + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word, and hash, of every run of ``size`` words inside one text."""
        n = len(self.hash)
        if n < size:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        powers, inverse = _WORD_POWERS.upto(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hash * powers[:n], out=total[1:])
        spans = mix((total[size:] - total[:-size]) * inverse[:n - size + 1])
        left = np.repeat(self.first[1:], self.counts)[:n - size + 1] - np.arange(n - size + 1)
        at = np.flatnonzero(left >= size)
        return at, spans[at]


def split_words(texts: pa.Array, rule: WordRule) -> Words:
    """The words of ``texts`` (nulls have none)."""
    kind = texts.type
    joined = pc.binary_join_element_wise(
        texts, pa.scalar("", kind), pa.scalar("\n", kind), null_handling="replace")
    wide = np.int64 if pa.types.is_large_string(kind) else np.int32
    offsets = np.frombuffer(joined.buffers()[1], wide)[joined.offset:joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = rule.inside[data]
    # Every text ends with a separator, so words never run over into the next.
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edges[0::2], edges[1::2]
    powers, inverse = BYTE_POWERS.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(rule.value[data] * powers[:len(data)], out=total[1:])
    hashed = mix((total[end] - total[start]) * inverse[start])
    return Words(data, start, end, np.searchsorted(start, offsets), hashed)


def text_slices(texts: pa.Array | pa.ChunkedArray,
                limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into (index of the first text, texts) of about ``limit`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks)
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
                      .astype(np.int64) + 1)
    at = 0
    while at < len(texts):
        done = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """``values`` cut at the indexes ``cuts`` into one binary cell per piece."""
    raw = np.ascontiguousarray(values)
    offsets = (np.asarray(cuts) * raw.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(raw)])


def unpacked(cells: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of binary cells in a row, and how many each cell has."""
    parts = [np.frombuffer(c.as_buffer(), dtype) for c in cells if c.is_valid]
    counts = np.fromiter((len(p) for p in parts), np.int64, len(parts))
    return (np.concatenate(parts) if parts else np.empty(0, dtype)), counts
