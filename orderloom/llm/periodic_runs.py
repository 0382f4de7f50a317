"""Finds stretches of text that repeat themselves at once, such as looping boilerplate.

The words of a block of documents become a run-length grammar by recompression: stretches of one
symbol turn into one symbol each, then pairs of neighbours do, and so on in turns.  What a
pair becomes depends on its two symbols alone, so equal texts get equal symbols but for their
edges.  How far two places of the text agree is then read off in a few steps: up to larger
symbols while they are equal, past them, and down again where they differ.

A run with period q that is at least four periods long holds a multiple of 3q where the word
equals the one q further on.  So only those places are looked at, for every q: about a third of
n times the logarithm of n in all.  Each is extended in both directions with the grammar.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import words

#: A run spans so many periods and words, or more.
LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Places that are extended at a time.
BATCH = 1 << 20


@dataclass
class Direction:
    """The links of all symbols for reading the text one way; -1 where there is none.

    ``up`` is the larger symbol that begins (in reading order) with this one, ``down`` the smaller
    one that this begins with, ``same`` how many equal symbols follow in a row, itself included.
    """

    step: int
    up: np.ndarray
    down: np.ndarray
    same: np.ndarray


def _run_lengths(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each symbol begins a stretch of equal ones, and the stretches' lengths."""
    begins = np.append(True, symbols[1:] != symbols[:-1])
    at = np.flatnonzero(begins)
    return begins, np.diff(np.append(at, len(symbols)))


class Grammar:
    """All levels of a run-length grammar over ``text``, one after another in flat arrays."""

    def __init__(self, text: np.ndarray):
        names, sizes, begins = [text], [np.ones(len(text), np.int64)], []
        turn, unchanged = 0, 0
        while len(names[-1]) > 1 and unchanged < 8:
            symbols, size = names[-1], sizes[-1]
            if turn % 2 == 0:
                begin, count = _run_lengths(symbols)
                at = np.flatnonzero(begin)
                name = np.where(count > 1, words.mix(symbols[at] + count.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), symbols[at])
            else:
                # A bit of each symbol, another one on each level, says whether it may open or close a pair.
                opens = words.mix(symbols + np.uint64(turn)) >> np.uint64(63) == 1
                begin = np.append(True, ~(opens[:-1] & ~opens[1:]))
                at = np.flatnonzero(begin)
                pair = np.diff(np.append(at, len(symbols))) == 2
                name = symbols[at]
                name[pair] = words.mix(words.mix(name[pair]) + symbols[at[pair] + 1])
            turn += 1
            unchanged = unchanged + 1 if len(at) == len(symbols) else 0
            if unchanged:
                continue
            names.append(name)
            sizes.append(np.add.reduceat(size, at))
            begins.append(begin)
        self.name, self.size = np.concatenate(names), np.concatenate(sizes)
        self.ahead, self.back = (Direction(step, *(np.full(len(self.name), -1) for _ in range(2)), np.ones(len(self.name), np.int64))
                                 for step in (1, -1))
        low = 0
        for level, symbols in enumerate(names):
            begin, count = _run_lengths(symbols)
            place = np.arange(len(symbols)) - np.repeat(np.flatnonzero(begin), count)
            self.ahead.same[low:low + len(symbols)] = np.repeat(count, count) - place
            self.back.same[low:low + len(symbols)] = place + 1
            if level < len(begins):
                high = low + len(symbols)
                first = np.flatnonzero(begins[level])
                parents = np.arange(high, high + len(first))
                for way, ends in ((self.ahead, first), (self.back, np.append(first[1:], len(symbols)) - 1)):
                    way.up[low + ends] = parents
                    way.down[parents] = low + ends
            low += len(symbols)

    def agree(self, a: np.ndarray, b: np.ndarray, way: Direction) -> np.ndarray:
        """For how many words the text agrees from places ``a`` and ``b`` on.

        The text's first and last symbols must be unlike all others.
        """
        length, live = np.zeros(len(a), np.int64), np.arange(len(a))
        while len(live):
            over_a, over_b = way.up[a], way.up[b]
            rise = (over_a >= 0) & (over_b >= 0) & (self.name[over_a] == self.name[over_b])
            equal = self.name[a] == self.name[b]
            skip = np.where(equal & ~rise, np.minimum(way.same[a], way.same[b]), 0)
            length[live] += skip * self.size[a]
            a = np.where(rise, over_a, np.where(equal, a + way.step * skip, way.down[a]))
            b = np.where(rise, over_b, np.where(equal, b + way.step * skip, way.down[b]))
            going = a >= 0
            live, a, b = live[going], a[going], b[going]
        return length


def _candidates(text: np.ndarray, longest: int):
    """Batches of (place, period) on the grid whose word returns after a period."""
    places, periods, found = [], [], 0
    for period in range(1, longest // LEAST_PERIODS + 1):
        grid = (LEAST_PERIODS - 1) * period
        at = np.flatnonzero(text[:len(text) - period:grid] == text[period::grid]) * grid
        places.append(at)
        periods.append(np.full(len(at), period))
        found += len(at)
        if found >= BATCH:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, found = [], [], 0
    if found:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(text: np.ndarray, longest: int) -> np.ndarray:
    """(start, end, period) of all runs, in order; ``longest`` bounds the length of a run.

    The text's first and last symbols must be unlike all others.
    """
    grammar, runs = None, np.zeros((0, 3), np.int64)
    for place, period in _candidates(text, longest):
        grammar = grammar or Grammar(text)
        end = place + period + grammar.agree(place, place + period, grammar.ahead)
        start = place + 1 - grammar.agree(place, place + period, grammar.back)
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        runs = np.unique(np.concatenate([runs, np.stack([start, end, period], 1)[long]]), axis=0)
    # A stretch also returns after multiples of its period, which the same bounds give away.
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]]


def _block_runs(block: words.Block) -> tuple[np.ndarray, np.ndarray]:
    """The runs of all documents of a block and the number of each run's document."""
    at = np.arange(len(block.starts)) + 1 + block.doc_of_word()
    text = words.mix(np.arange(1, len(at) + len(block.rows) + 2, dtype=np.uint64))  # what is left closes the documents
    text[at] = block.hashes()
    runs = find_runs(text, int(block.counts.max(initial=0)))
    opens = block.first + np.arange(len(block.first))
    doc = np.searchsorted(opens, runs[:, 0], "left") - 1
    runs[:, :2] -= (np.arange(len(block.first)) + 1)[doc][:, None]
    return runs, doc


def _runs_and_rest(batches):
    for batch in batches:
        for block in words.blocks(batch.column(1), words.not_space(), lower=False):
            runs, doc = _block_runs(block)
            change = np.zeros(len(block.starts) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 1], -1)
            start = runs[:, 0] - block.first[doc]
            order = np.lexsort((runs[:, 2], start, doc))
            values = [pa.array(x[order]) for x in (start, runs[:, 1] - runs[:, 0], runs[:, 2])]
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[order], np.arange(len(block.rows) + 1)).astype(np.int32)),
                                             pa.StructArray.from_arrays(values, ["start", "length", "period"]))
            yield pa.record_batch([batch.column(0).slice(block.rows.start, len(block.rows)), lists,
                                   words.joined(block, np.cumsum(change[:-1]) == 0).cast(pa.large_string()).cast(pa.string())],
                                  ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document and its text without their repetitions.

    A run is a longest stretch of words in which every word equals the one ``period`` words
    before it, for the smallest such period, over at least four periods and six words.  Returns
    for each row of ``docs`` (doc_id, text): doc_id, runs (an array of start, length and period in
    words, by start, then period) and collapsed: the words joined by single spaces, without those
    that lie in any run behind its first period.

    Null texts and texts without words have no runs and an empty rest.  Equal rows get equal
    results, null ids stay null and other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _runs_and_rest, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
