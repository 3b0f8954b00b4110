"""An FM-index over a sequence of small integers, searched for many phrases at once.

The index is the Burrows-Wheeler transform of the sequence, held as a wavelet
matrix that counts any symbol before any position in one step per bit.
Symbol 0 ends a stretch of text; no phrase holds it.
"""

from __future__ import annotations

import numpy as np

#: Every so many symbols of a stretch, the text position is kept.
SAMPLE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the length compared."""
    n = len(text)
    # Each stretch ends in a symbol of its own, so no comparison runs past an end.
    rank = np.where(text == 0, np.cumsum(text == 0) - 1, text.astype(np.int64) + np.count_nonzero(text == 0))
    length = 1
    order = np.argsort(rank, kind="stable")
    while True:
        ordered = rank[order]
        fresh = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = fresh
        if fresh[-1] == n - 1:
            return order
        later = np.full(n, -1, dtype=np.int64)
        later[:-length] = rank[length:]
        rank = rank * (n + 1) + later + 1
        order = np.argsort(rank, kind="stable")
        length *= 2


class FmIndex:
    def __init__(self, text: np.ndarray):
        """``text`` ends with 0 and is not empty."""
        self.n = len(text)
        order = suffix_order(text)
        self._bwt = text[order - 1]
        self._before = np.concatenate([[0], np.cumsum(np.bincount(text))])  # positions of smaller symbols
        self._levels: list[tuple[int, np.ndarray, int]] = []
        rest = self._bwt
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (rest >> bit) & 1 == 1
            zeros = np.concatenate([[0], np.cumsum(~ones)])
            self._levels.append((bit, zeros, int(zeros[-1])))
            rest = np.concatenate([rest[~ones], rest[ones]])
        self._blocks = self._descend(np.arange(int(text.max()) + 1), np.zeros(int(text.max()) + 1, dtype=np.int64))
        # Positions within each stretch; its first one is always kept, so no walk leaves it.
        ends = np.flatnonzero(text == 0)
        stretch = np.searchsorted(ends, np.arange(self.n))
        within = np.arange(self.n) - np.concatenate([[0], ends + 1])[stretch]
        self._kept = (within % SAMPLE_EVERY == 0)[order]
        self._kept_rows = np.flatnonzero(self._kept)
        self._positions = order[self._kept_rows]

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, zeros, total in self._levels:
            low = zeros[at]
            at = np.where((symbols >> bit) & 1 == 1, total + at - low, low)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each row of the transform."""
        return self._descend(symbols, at) - self._blocks[symbols]

    def search(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows (first, end) of the suffixes that start with each phrase, read from its last symbol back.

        Phrases are spans of one array of ``symbols``."""
        first, end = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), self.n, dtype=np.int64)
        back = 1
        while len(going := np.flatnonzero((ends - back >= starts) & (end > first))):
            symbol = symbols[ends[going] - back]
            known = symbol < len(self._blocks)
            end[going[~known]] = 0
            going, symbol = going[known], symbol[known]
            first[going] = self._before[symbol] + self.rank(symbol, first[going])
            end[going] = self._before[symbol] + self.rank(symbol, end[going])
            back += 1
        return first, end

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row: step back through the text to a kept position."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        walking = np.flatnonzero(~self._kept[rows])
        while len(walking):
            symbols = self._bwt[rows[walking]]
            rows[walking] = self._before[symbols] + self.rank(symbols, rows[walking])
            steps[walking] += 1
            walking = walking[~self._kept[rows[walking]]]
        return self._positions[np.searchsorted(self._kept_rows, rows)] + steps
