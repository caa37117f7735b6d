"""An FM-index over integer symbols: counts and finds phrases by backward search."""

from __future__ import annotations

import numpy as np

#: A suffix's position is kept if it is a multiple of this, or begins a stretch.
SAMPLED = 32


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order; 0 ends a stretch, and the suffixes that begin there sort by position.

    Ranks by ever longer prefixes are doubled until they are distinct, which the separators make happen once the
    prefixes are as long as the longest stretch.
    """
    ends = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    length = 1
    while True:
        key = rank * (rank.max() + 2)
        key[:-length] += rank[length:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if rank[order[-1]] == len(text) - 1:
            return order
        length *= 2


class WaveletMatrix:
    """Answers how often a symbol occurs before a place, for many symbols and places at once."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max()).bit_length())
        self.zeros = []
        for bit in range(self.bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate(([0], np.cumsum(~ones, dtype=np.int32))))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        start = np.zeros_like(places)
        for level, zeros in enumerate(self.zeros):
            one = (symbols >> (self.bits - 1 - level) & 1).astype(bool)
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            places = np.where(one, zeros[-1] + places - zeros[places], zeros[places])
        return places - start

    def at(self, places: np.ndarray) -> np.ndarray:
        """The symbols at the places."""
        symbols = np.zeros_like(places)
        for zeros in self.zeros:
            one = zeros[places + 1] == zeros[places]
            symbols = symbols * 2 + one
            places = np.where(one, zeros[-1] + places - zeros[places], zeros[places])
        return symbols


class FMIndex:
    """Index of a text of symbols from 1 on, in which 0 ends each stretch; no phrase reaches over a 0."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        before = text[order - 1]
        self.last = WaveletMatrix(before)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text))))
        kept = (order % SAMPLED == 0) | (before == 0)
        self.n_kept = np.concatenate(([0], np.cumsum(kept)))
        self.positions = order[kept]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; ``phrases`` has one row per phrase, all of a length."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.first[-1])
        for symbols in phrases.T[::-1]:
            known = symbols < len(self.first) - 1
            symbols = np.where(known, symbols, 0)
            low, high = (self.first[symbols] + self.last.rank(symbols, x) for x in (low, high))
            high = np.where(known, high, low)
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes begin: walk back to one whose position is kept."""
        found, steps = np.empty_like(suffixes), 0
        open_, now = np.arange(len(suffixes)), suffixes
        while len(open_):
            kept = self.n_kept[now + 1] > self.n_kept[now]
            found[open_[kept]] = self.positions[self.n_kept[now[kept]]] + steps
            open_, now = open_[~kept], now[~kept]
            symbols = self.last.at(now)
            now = self.first[symbols] + self.last.rank(symbols, now)
            steps += 1
        return found
