"""Merges the Burrows-Wheeler transforms of several texts without sorting their suffixes again.

A transform lists, for all places of a text in the order of what follows them, the byte before
each place (here: the four bytes).  Merging starts with all places of all texts tied, one text
after another.  Each round moves every place some bytes to the left: a stable sort by the bytes
before them turns the order by the next ``n`` bytes into that by the next ``n + 4``.  All that
changes is how the texts interleave, so a round needs two bytes and a text number a place.
Where a round first parts two neighbours, their common prefix ends.

Texts are read as circles; whoever asks about a stretch of bytes knows whether it fits its text.
"""

from __future__ import annotations

import numpy as np


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """All places of a text, ordered by the ``depth`` bytes (8 or more) from each on."""
    keys = np.zeros(len(text), np.uint64)
    for k in range(8):
        keys = keys << np.uint64(8) | np.roll(text, -k)
    ranks, done = _ranks(keys), 8
    while done < depth:
        step = min(done, depth - done)
        ranks = _ranks(ranks * len(text) + np.roll(ranks, -step))
        done += step
    return np.argsort(ranks, kind="stable")


def transform(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The four bytes before each place, as a number."""
    out = np.zeros(len(order), np.uint32)
    for back in range(4, 0, -1):
        out = out << 8 | text.take(order - back, mode="wrap")
    return out


def merge(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleaves transforms that are ordered by ``depth`` bytes or more.

    ``depth`` is even.  Returns, for the merged order, the rows of the transforms (numbered through,
    one transform after another) and how many bytes each row has in common with the one before it:
    ``depth`` at most, and rounded down to what a round adds.
    """
    sizes = [len(t) for t in transforms]
    before = np.concatenate(transforms)
    names, ranks = np.unique(before, return_inverse=True)
    # Where four bytes take more values than fit in two, a round moves by the last two only.
    step, before = (4, ranks) if len(names) <= 1 << 16 and depth % 4 == 0 else (2, before & 0xFFFF)
    transforms = np.split(before.astype(np.uint16), np.cumsum(sizes)[:-1])
    text = np.repeat(np.arange(len(transforms), dtype=np.uint8 if len(transforms) <= 256 else np.uint16), sizes)
    common = np.full(len(text), depth)
    common[:1] = 0
    parted = np.arange(len(text)) == 0
    for known in range(0, depth, step):
        before = np.empty(len(text), np.uint16)
        for number, symbols in enumerate(transforms):
            before[text == number] = symbols
        order = np.argsort(before, kind="stable")
        block = np.cumsum(parted, dtype=np.int32)[order]
        before, text = before[order], text[order]
        parts = np.append(True, (before[1:] != before[:-1]) | (block[1:] != block[:-1]))[:len(text)]
        new = parts & ~parted
        if not new.any():
            break
        common[new] = known
        parted = parts
    merged = np.empty(len(text), np.int64)
    merged[np.argsort(text, kind="stable")] = np.arange(len(text))
    return merged, common
