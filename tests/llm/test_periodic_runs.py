"""Periodic runs against a plain loop over small made-up documents."""

import random

import numpy as np
from pyspark.sql import functions as F

from orderloom.llm import periodic_runs


def plain_runs(words):
    """Every maximal stretch for every period, then the smallest period of each stretch."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(6, 4 * period):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words, runs):
    drop = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)


def texts():
    draw = random.Random(3)
    for _ in range(300):
        out = []
        for _ in range(draw.randrange(5)):
            cycle = draw.choices("ab" if draw.random() < .5 else "abcdé", k=draw.randrange(1, 9))
            out += draw.choices("abc", k=draw.randrange(6)) + (cycle * 12)[:draw.randrange(len(cycle) * 12)]
        yield draw.choice([" ", "\n ", "\t"]).join(out)
    yield from ("", "  \n", None, "a", " a a a a a ", "a a a a a a", "loop " * 30_000, "go round " * 2_000 + "out",
                " ".join(f"w{i % 700}" for i in range(5_000)), " ".join(str(i) for i in range(3_000)))


def test_runs_match_a_plain_loop(spark):
    rows = [(i if i % 50 else None, text, 1, "x") for i, text in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string").coalesce(1)
    got = periodic_runs.periodic_runs(docs).collect()
    assert len(got) == len(rows)
    for (key, text, *_), row in zip(rows, got):
        words = (text or "").split()
        want = plain_runs(words)
        assert (row.doc_id, [tuple(r) for r in row.runs]) == (key, want), text[:200]
        assert row.collapsed == collapsed(words, want)
    assert periodic_runs.periodic_runs(docs.where(F.lit(False))).collect() == []


def test_grammar_extensions_are_exact():
    draw = np.random.default_rng(2)
    text = np.concatenate([[100], np.tile(draw.integers(0, 3, 40), 9), draw.integers(0, 2, 300), np.zeros(60), [101]]).astype(np.uint64)
    grammar = periodic_runs.Grammar(text)
    a, b = draw.integers(1, len(text) - 1, (2, 3_000))
    a, b = a[a != b], b[a != b]

    def plain(i, j, step):
        n = 0
        while text[i] == text[j]:
            i, j, n = i + step, j + step, n + 1
        return n

    for way in (grammar.ahead, grammar.back):
        assert grammar.agree(a, b, way).tolist() == [plain(i, j, way.step) for i, j in zip(a.tolist(), b.tolist())]
