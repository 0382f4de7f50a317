"""A manifest that proves, row by row, that a table is still what it was.

Every row is a leaf of a SHA-256 tree with eight children a node.  The leaves of one group
(such as a language) form a tree in key order, and the groups' roots form the tree of the
whole table.  Digests are hashed as hex text, 64 bytes each, which is exactly one block of
SHA-256.  So the hash state before each child slot is just 32 bytes, and a parent keeps a copy
of each.  To fold a changed leaf into a new root, every parent on its way resumes the state
before its slot and reads only the new digest and the siblings to its right.

A tree is stored in subtrees of 4,096 leaves, one row each: the digests of all levels and the
kept states.  Building and folding handle one subtree a group, whatever the size of a tree.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.stored import stored

FANOUT = 8
#: Levels of a stored subtree, and its leaves.
LEVELS = 4
WIDTH = FANOUT ** LEVELS

_PRIMES = [n for n in range(2, 312) if all(n % k for k in range(2, math.isqrt(n) + 1))]


def _cube_root(value: int) -> int:
    low, high = 0, 1 << (value.bit_length() // 3 + 1)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if middle ** 3 <= value else (low, middle - 1)
    return low


#: SHA-256 starts from the fractions of the first primes' square roots and adds those of their cube roots.
_START = np.array([[math.isqrt(p << 64) & 0xFFFFFFFF] for p in _PRIMES[:8]], np.uint32)
_ROUNDS = [_cube_root(p << 96) & 0xFFFFFFFF for p in _PRIMES]


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x >> bits | x << (32 - bits)


def absorb(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Runs one 64-byte block through SHA-256 for every column of ``state`` (8, n) and ``block`` (16, n)."""
    words = list(block)
    for t in range(16, 64):
        x, y = words[t - 15], words[t - 2]
        words.append(words[t - 16] + words[t - 7] + (_turn(x, 7) ^ _turn(x, 18) ^ x >> 3)
                     + (_turn(y, 17) ^ _turn(y, 19) ^ y >> 10))
    a, b, c, d, e, f, g, h = state
    for constant, word in zip(_ROUNDS, words):
        up = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + (e & f ^ ~e & g) + constant + word
        down = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + (a & b ^ a & c ^ b & c)
        a, b, c, d, e, f, g, h = up + down, a, b, c, d + up, e, f, g
    return state + np.stack([a, b, c, d, e, f, g, h])


def hex_block(digest: np.ndarray) -> np.ndarray:
    """The hex text of digests (8, n) as blocks (16, n)."""
    x = np.stack([digest >> 16, digest & 0xFFFF], 1).reshape(16, -1)
    x = (x | x << 8) & 0x00FF00FF
    x = (x | x << 4) & 0x0F0F0F0F
    return x + 0x30303030 + (x + 0x06060606 >> 4 & 0x01010101) * 39


def _closed(state: np.ndarray, children: np.ndarray) -> np.ndarray:
    """The digests of parents that have read ``children`` digests each."""
    block = np.zeros((16, len(children)), np.uint32)
    block[0], block[15] = 1 << 31, children * 512
    return absorb(state, block)


def _children(nodes: int) -> np.ndarray:
    return np.minimum(FANOUT, nodes - np.arange(0, nodes, FANOUT))


def grow(digest: np.ndarray, whole: bool) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """The levels above some leaves (8, n): each level's digests, its parents' states, and the top.

    States have the shape (slot, 8, parents).  A ``whole`` tree ends at its only node, a part of
    a larger one after ``LEVELS`` levels.
    """
    levels, states = [], []
    while digest.shape[1] > 1 if whole else len(levels) < LEVELS:
        children = _children(digest.shape[1])
        state = np.repeat(_START, len(children), 1)
        before = np.empty((FANOUT, *state.shape), np.uint32)
        for slot in range(FANOUT):
            before[slot] = state
            child = digest[:, slot::FANOUT]
            state[:, :child.shape[1]] = absorb(state[:, :child.shape[1]], hex_block(child))
        levels.append(digest)
        states.append(before)
        digest = _closed(state, children)
    return levels, states, digest


def fold(digest: np.ndarray, place: np.ndarray, levels: list[np.ndarray], states: list[np.ndarray]) -> np.ndarray:
    """The tops of a subtree if, one at a time, the leaves at ``place`` had these digests (8, n)."""
    for nodes, before in zip(levels, states):
        parent, slot = place // FANOUT, place % FANOUT
        children = _children(nodes.shape[1])[parent]
        state = absorb(np.ascontiguousarray(before[slot, :, parent].T), hex_block(digest))
        for step in range(1, FANOUT):
            more = np.flatnonzero(slot + step < children)
            if len(more):
                state[:, more] = absorb(state[:, more], hex_block(nodes[:, place[more] + step]))
        digest, place = _closed(state, children), parent
    return digest


def siblings(place: int, texts: list[bytes]) -> list[tuple[bytes, bytes]]:
    """The hex digests left and right of a leaf and of each node above it; ``texts`` has all of each level."""
    out = []
    for text in texts:
        begin, at = place // FANOUT * FANOUT * 64, place * 64
        out.append((text[begin:at], text[at + 64:begin + FANOUT * 64]))
        place //= FANOUT
    return out


def _numbers(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Binary digests as (8, n)."""
    return np.frombuffer(b"".join(column.to_pylist()), ">u4").reshape(-1, 8).T.astype(np.uint32)


def _packed(array: np.ndarray) -> bytes:
    return array.astype(">u4").tobytes()


def _hex_texts(levels: list[np.ndarray]) -> list[bytes]:
    return [_packed(hex_block(nodes).T) for nodes in levels]


def _unpacked(row: dict) -> tuple[list[np.ndarray], list[np.ndarray]]:
    read = lambda data, *shape: np.frombuffer(data, ">u4").reshape(*shape).astype(np.uint32)
    return [read(x, 8, -1) for x in row["levels"]], [read(x, FANOUT, 8, -1) for x in row["states"]]


def _subtree(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    first = nodes.slice(0, 1).to_pylist()[0]
    levels, states, top = grow(_numbers(nodes["digest"]), first["size"] <= WIDTH)
    return pa.table({
        "tree": [first["tree"]], "place": [first["place"] // WIDTH], "size": [-(-first["size"] // WIDTH)],
        "digest": [_packed(top)], "levels": pa.array([[_packed(x) for x in levels]], pa.list_(pa.binary())),
        "states": pa.array([[_packed(x) for x in states]], pa.list_(pa.binary()))})


_NODE = "tree string, place long, size long, digest binary"


def _block() -> Column:
    """The subtree that a leaf belongs to."""
    return F.floor(F.col("place") / WIDTH).alias("block")


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The subtrees over ``nodes`` (tree, place, size, digest), those over their tops, and so on to the roots."""
    tiers = []
    while not tiers or not tiers[-1].where("size > 1").isEmpty():
        below = tiers[-1] if tiers else nodes
        tiers.append(stored(below.select("tree", "place", "size", "digest").groupBy("tree", _block()).applyInArrow(
            _subtree, f"{_NODE}, levels array<binary>, states array<binary>"), "subtrees"))
    return tiers


_STEPS = "steps array<struct<before: binary, left: binary, right: binary>>"


def _steps_down(batches):
    """For every leaf of the given subtrees, the steps from it to the root."""
    for batch in batches:
        for row in batch.to_pylist():
            levels, states = _unpacked(row)
            texts, leaves = _hex_texts(levels), levels[0].shape[1] if levels else 1
            steps = []
            for leaf in range(leaves):
                at, own = leaf, []
                for before, (left, right) in zip(states, siblings(leaf, texts)):
                    own.append({"before": _packed(before[at % FANOUT, :, at // FANOUT]), "left": left, "right": right})
                    at //= FANOUT
                steps.append(own + row["steps"])
            yield pa.record_batch([
                pa.array([row["tree"]] * leaves), pa.array(row["place"] * WIDTH + np.arange(leaves)),
                pa.array(steps, pa.list_(pa.struct([(n, pa.binary()) for n in ("before", "left", "right")])))],
                ["tree", "place", "steps"])


def _ways_up(tiers: list[DataFrame], ways: DataFrame) -> DataFrame:
    """(tree, place, steps) for the leaves of the lowest of ``tiers``, given those of the highest one's tops."""
    for tier in reversed(tiers):
        ways = tier.join(ways, ["tree", "place"]).select("tree", "place", "levels", "states", "steps").mapInArrow(
            _steps_down, f"tree string, place long, {_STEPS}")
    return ways


def _prove(leaves: pa.Table, subtree: pa.Table) -> pa.Table:
    row = subtree.to_pylist()[0]
    levels, states = _unpacked(row)
    place = leaves["place"].to_numpy() % WIDTH
    folded = fold(_numbers(leaves["received"]), place, levels, states)
    for step in row["steps"]:
        state = np.repeat(np.frombuffer(step["before"], ">u4").astype(np.uint32)[:, None], len(place), 1)
        state = absorb(state, hex_block(folded))
        right = np.frombuffer(step["right"], ">u4").astype(np.uint32).reshape(-1, 16)
        for block in right:
            state = absorb(state, np.repeat(block[:, None], len(place), 1))
        folded = _closed(state, np.full(len(place), len(step["left"] + step["right"]) // 64 + 1))
    texts, above = _hex_texts(levels), b"".join(s["left"] + s["right"] for s in row["steps"])
    proof = [hashlib.sha256(b"".join([x for pair in siblings(p, texts) for x in pair] + [above])).digest() for p in place.tolist()]
    data = _packed(folded.T)
    return pa.table({"key": leaves["key"], "leaf": leaves["digest"], "subroot": pa.array([row["subroot"]] * len(place), pa.binary()),
                     "proof": pa.array(proof, pa.binary()),
                     "folded": pa.array([data[i:i + 32] for i in range(0, len(data), 32)], pa.binary())})


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds each row's place in its tree, from 0, and the tree's size.

    Rows are sorted over all tasks at once, so a tree with most of the rows is no burden; only one
    row a task and tree goes through the window.
    """
    keys = [F.col("tree"), *(F.col(c).asc_nulls_first() for c in order)]
    rows = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("at", F.monotonically_increasing_id()), "leaves")
    stretch = F.shiftright("at", 33).alias("stretch")
    each = Window.partitionBy("tree")
    stretches = rows.groupBy("tree", stretch).agg(F.count("*").alias("n"), F.min("at").alias("start")).select(
        "tree", "stretch", F.sum("n").over(each).alias("size"),
        (F.sum("n").over(each.orderBy("stretch")) - F.col("n") - F.col("start")).alias("shift"))
    return rows.select("*", stretch).join(stretches, ["tree", "stretch"]).withColumn(
        "place", F.col("at") + F.col("shift")).drop("at", "shift", "stretch")


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of some columns: each as its byte count, a colon and its text, or a dash where it is null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                     for t in texts)), 256))


def prove(rows: DataFrame, key: str, group: str, fields: list[str], received: dict[str, Column] | None = None) -> DataFrame:
    """Proves each row against the manifest of all ``rows``.

    Leaves hash ``fields``; those of one ``group`` are ordered by ``key``.  ``received`` says what
    came in for some fields, in a copy that is to be checked (nothing: the rows themselves).
    Returns for each row: key, leaf, subroot (of its group), root, proof_sha256 (the digest of all
    siblings on its way up), folded_root (what the root would be with the received row) and
    verified, whether that is the root.  Digests are lower-case hex.

    Nulls count as values of their own; a null group comes first, as does a null key.  Rows
    with equal keys are ordered by their digests, and equal rows are leaves of their own.  No rows
    give no result.  Columns outside ``fields``, ``key`` and ``group`` are ignored.
    """
    received = received or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _numbered(rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf_digest(*fields).alias("digest"),
                                   leaf_digest(*(received.get(f, f) for f in fields)).alias("received")),
                       "key", "digest", "received")
    tiers = _tiers(leaves)
    subroots = tiers[-1].select("tree", F.col("digest").alias("subroot"))
    groups = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("subroot").alias("digest")), "group")
    top = _tiers(groups)
    ends = top[-1].select("tree", "place", F.array().cast(_STEPS.split(" ", 1)[1]).alias("steps"))
    ways = (_ways_up(top, ends).join(groups, ["tree", "place"])
            .select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "steps"))
    subtrees = tiers[0].join(_ways_up(tiers[1:], ways), ["tree", "place"]).join(subroots, "tree")
    proved = leaves.groupBy("tree", _block()).cogroup(
        subtrees.select("tree", "levels", "states", "steps", "subroot", F.col("place").alias("block")).groupBy("tree", "block")) \
        .applyInArrow(_prove, f"key {rows.schema[key].dataType.simpleString()}, leaf binary, subroot binary, proof binary, folded binary")
    text = lambda column: F.lower(F.hex(column))
    last = top[-1].first()
    root = F.lit(last.digest.hex() if last else "")
    return proved.select(
        F.col("key").alias(key), text("leaf").alias("leaf"), text("subroot").alias("subroot"), root.alias("root"),
        text("proof").alias("proof_sha256"), text("folded").alias("folded_root"), (text("folded") == root).alias("verified"))
