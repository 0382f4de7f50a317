"""Manifest proofs against a plain recursive tree over small made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from orderloom.llm import merkle

FIELDS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, place int, digest string, tree string"


def digest(texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def climb(nodes, at, proof):
    """The top over ``nodes``; adds the siblings of the node at ``at`` and of those above it."""
    while len(nodes) > 1:
        begin = at // 8 * 8
        proof += nodes[begin:at] + nodes[at + 1:begin + 8]
        nodes, at = [digest(nodes[i:i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0]


def expected(rows, change):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: sorted((r[0] is not None, r[0] or 0, bytes.fromhex(leaf(r)), leaf(change(r))) for r in groups[g]) for g in order}
    subroots = [climb([x[2].hex() for x in leaves[g]], 0, []) for g in order]
    root = climb(subroots, 0, [])
    out = []
    for i, g in enumerate(order):
        nodes = [x[2].hex() for x in leaves[g]]
        for at, (known, key, own, received) in enumerate(leaves[g]):
            proof = []
            climb(nodes, at, proof)
            climb(subroots, i, proof)
            changed = climb(nodes[:at] + [received] + nodes[at + 1:], 0, []) if received != own.hex() else subroots[i]
            folded = climb(subroots[:i] + [changed] + subroots[i + 1:], 0, [])
            out.append((key if known else None, own.hex(), subroots[i], root, digest(proof), folded, folded == root))
    return out


def proofs(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)
    return [tuple(r) for r in merkle.prove(docs, "doc_id", "lang", FIELDS, {"text": F.translate("text", "AB", "ab")}).collect()]


def lowered(row):
    return (*row[:2], row[2] and row[2].replace("A", "a").replace("B", "b"))


def in_order(rows):
    return sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))


def test_proofs_match_a_plain_tree(spark):
    draw = random.Random(1)
    langs = [None, "", "de", "en", "é", "fr", "zz", "=", "-", "x1"]
    rows = [(i, draw.choice(langs), draw.choice(["A text", "text", "", None, "Bœuf " * 50])) for i in range(300)]
    rows += [(3, "de", "other text"), (None, "de", "A"), (None, "de", None), (None, None, None), (7, "de", "twice"), (7, "de", "twice"),
             (900, "alone", "A" * 1_000_000)]
    assert in_order(proofs(spark, rows)) == in_order(expected(rows, lowered))


def test_a_tree_of_several_subtrees(spark):
    rows = [(i, "en" if i % 9 else "de", "A" if i % 1500 == 0 else "b") for i in range(merkle.WIDTH + 800)]
    got = {r[0]: r for r in proofs(spark, rows)}
    changed = expected([r for r in rows], lambda r: lowered(r) if r[0] in (1500, 4500) else r)
    for row in changed:
        if row[0] % 1500 or row[0] in (1500, 4500):
            assert got[row[0]] == row
    assert [i for i in sorted(got) if not got[i][-1]] == [0, 1500, 3000, 4500]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_tables_without_a_tree(spark, rows):
    assert proofs(spark, rows) == (expected(rows, lowered) if rows else [])
