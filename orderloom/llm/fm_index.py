"""A compressed full-text index over short passages, searched for all passages at once.

The symbols are words, given as numbers.  The index holds the Burrows-Wheeler transform in a
wavelet matrix: one bit vector for each bit of a symbol, with running counts per 64 bits.
"""

from __future__ import annotations

import numpy as np

#: Passages of at most so many words are ordered and searched in full.
DEPTH = 32


class BitVector:
    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def ones(self, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` bits are set."""
        word = at >> 6
        part = self.words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(part)


class WaveletMatrix:
    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for k in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            bits = (symbols >> k & 1).astype(bool)
            self.levels.append((k, BitVector(bits), len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.base = self._down(np.arange(alphabet), np.zeros(alphabet, np.int64))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for k, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> k & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs among the first ``at`` ones."""
        return self._down(symbol, at) - self.base[symbol]


class FmIndex:
    """Index over passages of words; ``first`` has each passage's first word and the total."""

    def __init__(self, passages: np.ndarray, first: np.ndarray, window: int):
        size = np.diff(first)
        self.begin = first[:-1] + np.arange(len(size))  # a closing zero follows each passage
        text = np.zeros(len(passages) + len(size), np.int64)
        places = np.arange(len(passages)) + np.repeat(np.arange(len(size)), size)
        names, coded = np.unique(passages, return_inverse=True)
        text[places] = coded + 1
        self.text, self.size = text, size
        ranks, depth = text, 1
        window_rank = None
        while depth < DEPTH:
            if depth <= window < 2 * depth:  # the first `window` words: two overlapping stretches
                window_rank = np.unique(ranks * (len(text) + 1) + np.roll(ranks, depth - window), return_inverse=True)[1]
            ranks = np.unique(ranks * (len(text) + 1) + np.roll(ranks, -depth), return_inverse=True)[1]
            depth *= 2
        order = np.argsort(ranks, kind="stable")
        self.order = order
        self.window_of_row = window_rank[order]
        self.tree = WaveletMatrix(np.roll(text, 1)[order], len(names) + 1)
        self.smaller = np.searchsorted(text[order], np.arange(len(names) + 2))

    def earliest(self, place: np.ndarray) -> np.ndarray:
        """For each row of the index, the least ``place`` among rows that open with the same window."""
        least = np.full(self.window_of_row.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, self.window_of_row, place[self.order])
        return least[self.window_of_row]

    def search(self, least_words: int):
        """Searches every passage backwards, all of them one word at a time.

        Yields (passage, offset, row): from that offset on the passage matches the index with at
        least ``least_words`` words, first in this row.
        """
        longest = np.argsort(-self.size, kind="stable")
        running = np.searchsorted(-self.size[longest], -np.arange(self.size.max(initial=0)), "left")
        low, high = np.zeros(len(longest), np.int64), np.full(len(longest), len(self.text))
        for done, k in enumerate(running):
            offset = self.size[longest[:k]] - 1 - done
            symbol = self.text[self.begin[longest[:k]] + offset]
            low = self.smaller[symbol] + self.tree.rank(symbol, low[:k])
            high = self.smaller[symbol] + self.tree.rank(symbol, high[:k])
            if done + 1 >= least_words:
                hit = low < high
                yield longest[:k][hit], offset[hit], low[hit]
