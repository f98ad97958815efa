"""Words of whole Arrow columns, found and hashed with array operations.

A word is a run of bytes other than ASCII white space (space and 0x09-0x0D),
so this works on UTF-8 without decoding it.  Hashes are 64 bits wide; two
words or word sequences count as equal when their hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Texts are handled in runs of about this many bytes, a longer text alone.
RUN_BYTES = 2 << 20
#: Bytes whose hash terms are held at once.
HASH_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C55  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64; kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, HASH_BYTES), base, np.uint64)
        factors[0] = 1
        have = _powers[base] = np.multiply.accumulate(factors)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes values[start:end] for ascending starts, whatever precedes them."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, first + HASH_BYTES, "right")))
        last = int(ends[to - 1])
        terms = (values[first:last].astype(np.uint64) + np.uint64(1)) * powers(_BASE, last - first)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        s = starts[at:to] - first
        part = (total[ends[at:to] - first] - total[s]) * powers(_INVERSE, last - first + 1)[s]
        out[at:to] = mix(part + (ends[at:to] - starts[at:to]).astype(np.uint64))
        at = to
    return out


def sequence_hash(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each i with a full sequence, a hash of hashes[i:i + length]."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(length):
        out = (out + hashes[j : j + n]) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    return mix(out)


@dataclass
class Words:
    """Words of the texts ``lo`` to ``hi`` of a column."""

    lo: int
    hi: int
    data: np.ndarray  #: bytes of these texts
    text_start: np.ndarray  #: offsets of the texts in data, and its length
    start: np.ndarray  #: of each word
    end: np.ndarray
    text: np.ndarray  #: index of each word's text, from 0 for ``lo``
    first: np.ndarray  #: index of each text's first word, and the number of words

    def hashes(self, lower: bool = False) -> np.ndarray:
        return spans_hash(LOWER[self.data] if lower else self.data, self.start, self.end)

    def full(self, length: int) -> np.ndarray:
        """Whether ``length`` words from each word on lie in one text; for
        the words that any such sequence could start at."""
        n = max(0, len(self.text) - length + 1)
        return self.text[:n] == self.text[len(self.text) - n :]


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)), offsets


def words_of(column: pa.Array) -> Iterator[Words]:
    """The words of a string column, in runs of texts that bound the memory."""
    if not len(column):
        return
    data, offsets = buffers(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + RUN_BYTES, "right")) - 1)
        base = int(offsets[lo])
        part, text_start = data[base : int(offsets[hi])], offsets[lo : hi + 1] - base
        inside = ~SPACE[part]
        edge = np.zeros(len(part) + 1, bool)  # a text starts or ends here
        edge[text_start] = True
        before = np.concatenate([[False], inside[:-1]]) if len(part) else inside
        after = np.concatenate([inside[1:], [False]]) if len(part) else inside
        start = np.flatnonzero(inside & (~before | edge[:-1]))
        end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        first = np.searchsorted(start, text_start)
        yield Words(lo, hi, part, text_start, start, end, np.repeat(np.arange(hi - lo), np.diff(first)), first)
        lo = hi
