"""Splits whole Arrow batches of text into words with a few numpy passes.

The text operators of this package look at every word of every document.  A
Python loop over words would cost more than the work itself, so the words of a
whole block of documents are found and hashed together, straight on the UTF-8
bytes that Arrow holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that one block holds at most, unless a single document is longer.
BLOCK_BYTES = 2 << 20
#: Hashing takes some forty bytes of memory for each byte of text, so a block's words are hashed in
#: pieces of about this size.
HASHED_BYTES = 1 << 18

SPACE_BYTES = bytes([0x20, *range(0x09, 0x0E)])

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1


def not_space() -> np.ndarray:
    """Marks the bytes of words that white space separates."""
    table = np.ones(256, bool)
    table[list(SPACE_BYTES)] = False
    return table


def letters_and_digits() -> np.ndarray:
    """Marks ASCII digits, lower-case ASCII letters and every byte of other characters."""
    table = np.zeros(256, bool)
    table[0x30:0x3A] = table[0x61:0x7B] = table[0x80:] = True
    return table


def _lowering() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 0x20
    return table


_LOWER = _lowering()


def _powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64, by doubling."""
    out = np.ones(max(count, 1), np.uint64)
    done = 1
    while done < count:
        step = np.uint64(pow(base, done, 1 << 64))
        take = min(done, count - done)
        out[done:done + take] = out[:take] * step
        done += take
    return out


_power_tables: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    table = _power_tables.get(base)
    if table is None or len(table) < count:
        table = _power_tables[base] = _powers(base, next(n for n in (2 * HASHED_BYTES, BLOCK_BYTES + 1, count) if n >= count))
    return table[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits of the result (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every pair, equal for equal runs of values."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(_BASE, n), out=sums[1:])
    out = (sums[ends] - sums[starts]) * powers(_BASE_INVERSE, n + 1)[starts]
    return mix(out + (ends - starts).astype(np.uint64))


class Rolling:
    """Hashes many stretches of ``values``, equal for equal stretches, from one pass over them."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), out=self.sums[1:])
        self.back = powers(_BASE_INVERSE, len(values) + 1)

    def windows(self, length: int) -> np.ndarray:
        """One hash for every stretch of this length."""
        out = self.sums[length:] - self.sums[:-length]
        out *= self.back[:len(out)]
        return mix(out)

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


@dataclass
class Block:
    """The words of some documents, in document order.

    ``rows`` are the documents' positions in the Arrow batch; ``first[i]`` to
    ``first[i + 1]`` are the words of the i-th of them; ``starts`` and ``ends``
    are the words' places in ``data``.
    """

    rows: range
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows)), self.counts)

    def hashes(self) -> np.ndarray:
        cuts = np.searchsorted(self.starts, np.arange(0, len(self.data) + HASHED_BYTES, HASHED_BYTES))
        out = np.zeros(len(self.starts), np.uint64)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if a < b:
                low, high = self.starts[a], self.ends[b - 1]
                out[a:b] = range_hashes(_BYTE_CODES[self.data[low:high]], self.starts[a:b] - low, self.ends[a:b] - low)
        return out


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large string or binary column and the n + 1 offsets of its values."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8),
            np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the n + 1 offsets of its values; nulls count as empty."""
    return buffers(column.cast(pa.large_string()).fill_null(""))


def blocks(column: pa.Array, word_bytes: np.ndarray, lower: bool,
           block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cuts a text column into blocks of whole documents and finds their words."""
    data, offsets = text_buffers(column)
    at, n = 0, len(offsets) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        part = data[offsets[at]:offsets[end]]
        if lower:
            part = _LOWER[part]
        local = offsets[at:end + 1] - offsets[at]
        inside = np.zeros(len(part) + 1, bool)
        inside[:-1] = word_bytes[part]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[local[:-1]] = inside[local[:-1]]
        starts = np.flatnonzero(opens)
        closes = np.zeros(len(part) + 1, bool)
        closes[1:] = inside[:-1] & ~inside[1:]
        closes[local[1:]] |= (inside[local[1:] - 1] & (local[1:] > 0))
        ends = np.flatnonzero(closes)
        yield Block(range(at, end), part, local, starts, ends, np.searchsorted(starts, local))
        at = end


def joined(block: Block, kept: np.ndarray) -> pa.Array:
    """The kept words of each document of a block, joined by one space, as binary values."""
    last = np.flatnonzero(kept)
    doc = np.searchsorted(block.first, last, "right")
    ends = block.ends.copy()
    # All but a document's last kept word take the white space behind them along.
    ends[last[:-1][doc[1:] == doc[:-1]]] += 1
    change = np.zeros(len(block.data) + 1, np.int8)
    change[block.starts[last]] = 1
    change[ends[last]] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8).view(bool)
    data = block.data[inside]
    data[not_space()[data] ^ True] = 0x20
    sizes = np.append(0, np.cumsum((ends - block.starts)[last]))
    offsets = sizes[np.searchsorted(last, block.first)]
    return pa.Array.from_buffers(pa.large_binary(), len(block.rows), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
