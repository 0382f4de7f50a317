"""Removal of repeated strings against a plain loop over small made-up documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import bwt_merge, repeated_passages, repeated_strings


def test_merged_transforms_equal_one_sort():
    draw = np.random.default_rng(4)
    texts = [draw.integers(0, 3, n).astype(np.uint8) for n in (700, 1, 90, 400)]
    texts.append(np.tile(texts[0][:150], 3))
    orders = [bwt_merge.suffix_order(t, 12) for t in texts]
    rows, common = bwt_merge.merge([bwt_merge.transform(t, o) for t, o in zip(texts, orders)], 12)
    assert sorted(rows) == list(range(sum(map(len, texts))))
    circles = [bytes(np.resize(np.roll(t, -k), 12)) for t, o in zip(texts, orders) for k in o]
    merged = [circles[r] for r in rows]
    assert merged == sorted(circles)
    shared = [0] + [next((i // 4 * 4 for i in range(12) if a[i] != b[i]), 12) for a, b in zip(merged, merged[1:])]
    assert common.tolist() == shared


def plain(rows, window):
    """First starts of all windows by document order, then the bytes that later ones cover."""
    seen, out = {}, []
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1):
            if seen.setdefault(data[i:i + window], (key, i)) != (key, i):
                gone[i:i + window] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(int)))
        spans = [(a, b - a) for a, b in edges.reshape(-1, 2).tolist()]
        out.append((key, len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone])))
    return out


def rows():
    draw = random.Random(8)
    passage = lambda n: "".join(draw.choices("abé –", k=n))
    shared = [passage(400) for _ in range(5)]
    for i in range(150):
        text = ""
        for _ in range(draw.randrange(1, 5)):
            at = draw.randrange(300)
            text += draw.choice(shared)[at:at + draw.randrange(200)] + passage(draw.randrange(30))
        yield i, text
    yield from ((200, shared[0]), (201, shared[0]), (202, None), (203, ""), (204, "short"), (205, "-" * 5_000), (206, "ab" * 900),
                (207, "x" + "-" * 300), (None, shared[1] + "last"))


def result(spark, data, window):
    docs = spark.createDataFrame([(*r, 1, 2) for r in data], "doc_id long, text string, start int, id int").repartition(3)
    return [(r.doc_id, r.n_bytes, r.n_removed, [tuple(s) for s in r.spans], bytes(r.kept))
            for r in repeated_strings.without_repeated_strings(docs, window).collect()]


@pytest.mark.parametrize("window, crowd", [(100, 500), (30, 3)])
def test_removal_matches_a_plain_loop(spark, monkeypatch, window, crowd):
    data = list(rows())
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    got = result(spark, data, window)
    assert sorted(got, key=lambda r: (r[0] is None, r[0])) == plain(data, window)


def test_equal_rows_are_one_document(spark):
    text = "".join(random.Random(1).choices("abcdef", k=500))
    got = result(spark, [(1, text), (1, text), (2, text), (None, "other" + text)], 100)
    assert sorted((r[0] or 9, r[2]) for r in got) == [(1, 0), (1, 0), (2, 500), (9, 500)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_strings.without_repeated_strings(docs).collect() == []


def test_pieces_do_not_depend_on_slabs(monkeypatch):
    """Windows that cross the edge of a slab, and transforms of several shards."""
    text = "".join(random.Random(2).choices("ab", k=3_000)).encode()
    texts = [text, text[700:2_100], text[:60]]
    monkeypatch.setattr(repeated_strings, "SHARD_BYTES", 500)
    where, offset, group = repeated_strings.equal_windows([*texts, text[5:105] * 8], 40)
    found = {}
    for t, o, g in zip(where.tolist(), offset.tolist(), group.tolist()):
        found.setdefault(g, set()).add(([*texts, text[5:105] * 8][t])[o:o + 40])
    assert all(len(x) == 1 for x in found.values())
    assert len(set().union(*found.values())) == len(found)
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    monkeypatch.setattr(repeated_strings, "SLAB", 256)
    windows = [(d, s + k) for docs, starts, counts, *_ in repeated_strings._pieces(data, ends, 40, np.zeros(0, np.uint64))
               for d, s, n in zip(docs.tolist(), starts.tolist(), counts.tolist()) for k in range(n)]
    assert sorted(windows) == [(d, s) for d, t in enumerate(texts) for s in range(len(t) - 39)]
