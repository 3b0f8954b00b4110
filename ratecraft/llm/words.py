"""Word tables over batches of whole texts, held as NumPy arrays.

A batch of documents is one UTF-8 buffer plus document offsets.  Words are
found, hashed and combined into windows for the whole buffer at once, so the
cost per word is a few array passes and no Python object is made per word.

Hashes are 64 bits wide and the same on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; bounds the memory of a Python worker.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 12


def spaces_only() -> np.ndarray:
    """Separator table for words of anything but ASCII white space."""
    table = np.zeros(256, dtype=bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def alphanumeric() -> np.ndarray:
    """Separator table for words of ASCII letters, digits and all non-ASCII characters."""
    table = np.ones(256, dtype=bool)
    table[0x30:0x3A] = table[0x41:0x5B] = table[0x61:0x7B] = table[0x80:] = False
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; other letters stay."""
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 0x20
    return table[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i < n, built from two short tables."""
    low = np.full(_BLOCK, base, dtype=np.uint64)
    high = np.full(n // _BLOCK + 1, pow(base, _BLOCK, 1 << 64), dtype=np.uint64)
    low[0] = high[0] = 1
    return np.multiply.outer(np.cumprod(high, dtype=np.uint64), np.cumprod(low, dtype=np.uint64)).ravel()[:n]


class SpanHasher:
    """Hashes of any spans of one sequence, from one running sum.

    The hash of a span is the polynomial of its values in an odd base modulo
    2 ** 64, scrambled; equal spans hash alike wherever they stand."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _powers(_BASE, n), out=self._sums[1:])
        self._unshift = _powers(pow(_BASE, -1, 1 << 64), n + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._unshift[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a batch: byte spans, hashes and where each document's words begin."""

    data: np.ndarray  #: the batch's text bytes
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    hashes: np.ndarray  #: 64-bit hash of each word
    first: np.ndarray  #: index of each document's first word; one more entry closes the last
    spans: SpanHasher  #: hashes of byte spans

    def counts(self) -> np.ndarray:
        """Words per document."""
        return np.diff(self.first)

    def doc_of(self) -> np.ndarray:
        """Document number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    @cached_property
    def pairs(self) -> SpanHasher:
        """Hashes of spans of words."""
        return SpanHasher(self.hashes)

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each document's kept words, joined by one space."""
        at = np.flatnonzero(kept)
        sizes = self.ends[at] - self.starts[at] + 1
        stops = np.concatenate([[0], np.cumsum(sizes)])
        source = np.arange(stops[-1]) + np.repeat(self.starts[at] - stops[:-1], sizes)
        out = self.data[np.minimum(source, max(len(self.data) - 1, 0))] if len(at) else np.zeros(0, dtype=np.uint8)
        bounds = stops[np.searchsorted(at, self.first)]
        out[stops[1:] - 1] = 0x20
        last = bounds[1:][np.diff(bounds) > 0] - 1  # no space after a document's last word
        shorter = np.cumsum(np.concatenate([[0], np.diff(bounds) > 0]))
        return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds - shorter), pa.py_buffer(np.delete(out, last))]).cast(pa.string())

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(index of the first word, hash) of every window of ``size`` words inside one document."""
        n = len(self.hashes)
        if n < size:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        doc = self.doc_of()
        at = np.flatnonzero(doc[: n - size + 1] == doc[size - 1:])
        return at, self.pairs(at, at + size)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string array; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), at - at[0]
    return np.frombuffer(data, dtype=np.uint8)[at[0]: at[-1]], at - at[0]


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """The words between separators; a document's end also ends a word."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    # Words that touch across a document border are cut there.
    inner = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    cut = inner[(inside[inner] == 1) & (inside[inner + 1] == 1)]
    if len(cut):
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    spans = SpanHasher(data.astype(np.uint64) + np.uint64(1))
    return Words(data, starts, ends, spans(starts, ends), np.searchsorted(starts, offsets), spans)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``most`` bytes of text and at most ``rows`` rows; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at, size = 0, np.cumsum(np.diff(text_buffer(batch.column(column))[1]))
        while at < batch.num_rows:
            before = size[at - 1] if at else 0
            end = max(at + 1, min(at + rows, int(np.searchsorted(size, before + most, side="right"))))
            yield batch.slice(at, end - at)
            at = end


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it has occurred before."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    any_other, earlier = np.empty(len(keys), dtype=bool), np.empty(len(keys), dtype=bool)
    any_other[order], earlier[order] = same[1:] | same[:-1], same[:-1]
    return any_other, earlier


def covered(starts: np.ndarray, size: int | np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window of ``size`` that begins at one of ``starts``."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + size, minlength=n + 1)
    return np.cumsum(change[:n]) > 0
