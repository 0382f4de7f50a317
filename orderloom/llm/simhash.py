"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A document's fingerprint is the bitwise majority of its shingles' hashes, so texts
that share most shingles get fingerprints a few bits apart.  Fingerprints within the
given distance are linked, and linked documents form a component.

Equal fingerprints are merged first, so a group of exact copies costs one row.  Two
fingerprints at most ``max_distance`` bits apart agree in full on some choice of bands;
each fingerprint is therefore filed under its bits in every such choice, and only
fingerprints filed together are compared.  The comparison is bit-sliced: bit k of 64
fingerprints lies in one machine word, carry-save counters add up 64 distances at once,
and words in which every distance already exceeds the radius are abandoned.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import words
from orderloom.llm.components import connected_components
from orderloom.llm.stored import stored

HASH_SEED = 42
BITS = 64
#: Fingerprints with one key that are compared with each other; more are split by further bits.
CROWD = 1 << 10

_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Bits of every byte value, lowest first.
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def _majority(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes."""
    if len(hashes) < 256:
        ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    else:
        in_bytes = hashes.view(np.uint8).reshape(-1, 8)
        ones = np.concatenate([np.bincount(in_bytes[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles; zero for a text without words."""
    found = text.lower().split()  # both treat ASCII only: A-Z, and the six ASCII white-space bytes
    if not found:
        return 0
    joined, digest = b" ".join(found), xxhash.xxh64_intdigest
    if len(found) <= shingle_words:
        return digest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = np.concatenate([[0], ends[:-shingle_words]]).tolist()
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist())]
    return _majority(np.array(hashes, np.uint64))


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, version, fp) for every row; fp holds the 64 bits as a signed integer, version hashes the text."""
    def run(batches):
        for batch in batches:
            data, offsets = words.text_buffers(batch.column(2))
            data = memoryview(data)
            fps = [fingerprint(bytes(data[a:b]), shingle_words) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(np.array(fps, np.uint64).view(np.int64))],
                                  ["doc_id", "version", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, version long, fp long")


def band_masks(max_distance: int) -> list[int]:
    """Bit masks such that any two values at most ``max_distance`` apart agree under one of them.

    The 64 bits are cut into ``max_distance + 2`` bands.  Differing bits touch at most
    ``max_distance`` of them, so two bands at least are equal.
    """
    bands = max_distance + 2
    edges = [BITS * k // bands for k in range(bands + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(masks, 2)]


def _planes(values: np.ndarray) -> np.ndarray:
    """planes[k] holds bit k of all values, 64 values to a word, with a spare word at the end."""
    n = -(-len(values) // 64) + 1
    padded = np.zeros(n * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def _near_at_shift(planes: np.ndarray, shift: int, at: np.ndarray, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Positions i with value i within the radius of value i + shift.

    ``at`` are the words to look at, ``wanted`` marks the positions of interest in each.
    """
    far, skip = shift >> 6, np.uint64(shift & 63)
    counters = [np.zeros(len(at), np.uint64) for _ in range(radius.bit_length())]
    over, last = ~wanted, planes.shape[1] - 1
    for k in range(BITS):
        row = planes[k]
        other = row[np.minimum(at + far, last)]
        if skip:
            other = (other >> skip) | (row[np.minimum(at + far + 1, last)] << (np.uint64(64) - skip))
        carry = row[at] ^ other
        for c in counters:
            c ^= carry
            carry = carry & ~c
        over |= carry
        if k % 8 == 7:
            if radius + 1 < 1 << len(counters):  # a radius of another form than 2**n - 1
                over |= _exceeds(counters, radius)
            alive = over != _ONES
            if not alive.all():
                at, over, counters = at[alive], over[alive], [c[alive] for c in counters]
                if not len(at):
                    return at
    hits = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").reshape(-1, 64)
    word, bit = np.nonzero(hits)
    return at[word] * 64 + bit


def _exceeds(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Marks the lanes whose binary counters show more than the radius."""
    more, same = np.zeros_like(counters[0]), np.full_like(counters[0], _ONES)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            same = same & counters[k]
        else:
            more = more | (same & counters[k])
            same = same & ~counters[k]
    return more


def near_links(keys: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all values within the radius and with the same key.

    ``keys`` are sorted.  Of the pairs in reach only those are returned that connect
    values not yet connected, so there are fewer links than values.
    """
    n = len(keys)
    group_end = np.searchsorted(keys, keys, "right") if n else np.zeros(0, np.int64)
    room = group_end - np.arange(n)  # a partner at this distance or more has another key
    planes, root, a, b = _planes(values), np.arange(n), [], []

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    left = np.flatnonzero(room > 1)
    shift = 1
    while len(left):
        word, first = np.unique(left >> 6, return_index=True)
        wanted = np.bitwise_or.reduceat(np.uint64(1) << (left & 63).astype(np.uint64), first)
        hits = _near_at_shift(planes, shift, word, wanted, radius)
        joined = False
        for i in hits[root[hits] != root[hits + shift]].tolist():
            x, y = top(i), top(i + shift)
            if x != y:
                root[max(x, y)] = min(x, y)
                a.append(i)
                b.append(i + shift)
                joined = True
        while joined and (root != root[root]).any():
            root = root[root]
        shift += 1
        left = left[room[left] > shift]
    return values[a], values[b]


def crowd_links(keys: np.ndarray, values: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The same links as ``near_links``, with crowded keys split further.

    Values with one key differ in some bits only.  Those are cut into ``radius + 1`` parts, one
    of which is equal in any two values within the radius.
    """
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[:len(keys)]
    sizes = np.diff(np.append(begins, len(keys)))
    few = np.repeat(sizes <= CROWD, sizes)
    found = [near_links(keys[few], values[few], radius)]
    for begin, size in zip(begins[sizes > CROWD].tolist(), sizes[sizes > CROWD].tolist()):
        group = values[begin:begin + size]
        differ = int(np.bitwise_or.reduce(group) ^ np.bitwise_and.reduce(group))
        bits = [k for k in range(BITS) if differ >> k & 1]
        if len(bits) <= radius:  # no two of them are further apart
            found.append((group[:-1], group[1:]))
            continue
        for part in range(radius + 1):
            key = group & np.uint64(sum(1 << k for k in bits[part::radius + 1]))
            order = np.argsort(key, kind="stable")
            found += crowd_links(key[order], group[order], radius)
    return found


def fingerprint_links(fps: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that join all within the distance."""
    masks = band_masks(max_distance)
    filed = fps.select("fp", F.explode(F.array(*[
        F.struct(F.lit(k).alias("band"), F.col("fp").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("bits"))
        for k, m in enumerate(masks)])).alias("at"))

    def run(batches):
        held_keys, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([held_keys, batch.column(0).to_numpy(zero_copy_only=False)])
            values = np.concatenate([held, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last key may go on
            held_keys, held = keys[cut:], values[cut:]
            yield from crowd_links(keys[:cut], values[:cut], max_distance)
        yield from crowd_links(held_keys, held, max_distance)

    def links(batches):
        for a, b in run(batches):
            yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (filed.select(F.xxhash64("at.band", "at.bits").alias("key"), "fp")
            .repartition("key").sortWithinPartitions("key", "fp").mapInArrow(links, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint, component_id, version, first.

    fingerprint is 16 hexadecimal digits.  component_id is the smallest doc_id that can be
    reached over fingerprints at most ``max_distance`` bits apart; ``first`` marks the document
    it belongs to, and version is a hash of the text that tells documents with one doc_id
    apart.  Null and empty texts have fingerprint zero and are linked like any other.  Repeated
    rows are returned as often as they come.  A null doc_id is a component_id only if the whole
    component has no other.  Other columns of ``docs`` are ignored.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    groups = rows.groupBy("fp").agg(F.min(order).alias("least"))
    parts = connected_components(fingerprint_links(groups.select("fp"), max_distance))
    named = stored(groups.join(parts, groups.fp == parts.node, "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("part")), "groups")
    least = named.groupBy("part").agg(F.min("least").alias("top"))
    return (rows.join(named.select("fp", "part").join(least, "part").select("fp", "top"), "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    F.col("top.doc_id").alias("component_id"), "version", (order == F.col("top")).alias("first")))
