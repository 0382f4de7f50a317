"""Exact money arithmetic against brute force with Python fractions."""

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from orderloom.functions.money import micro_units, money_mean, money_total, r2, score_percent


def half_even_cents(value: Fraction) -> float:
    cents = value * 100
    floor = cents.numerator // cents.denominator
    rest = cents - floor
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and floor % 2 == 1):
        floor += 1
    return floor / 100


def test_totals_and_means_round_half_even_on_exact_values(spark):
    rng = random.Random(7)
    groups = []
    for g in range(300):
        n = rng.choice([1, 2, 2, 3, 4, 8])
        amounts = [round(rng.uniform(0, 500), rng.choice([2, 3])) for _ in range(n)]
        groups.append((g, amounts))
    # Hand-made ties: means that land exactly on half a cent.
    groups.append((1000, [5.02, 5.03]))
    groups.append((1001, [5.03, 5.04]))
    groups.append((1002, [0.005]))
    rows = [(g, a) for g, amounts in groups for a in amounts]
    df = spark.createDataFrame(rows, "g INT, amount DOUBLE")
    out = df.groupBy("g").agg(F.sum(micro_units("amount")).alias("s"), F.count("amount").alias("n")) \
        .select("g", money_total("s").alias("total"), money_mean("s", "n").alias("mean"))
    got = {r.g: (r.total, r.mean) for r in out.collect()}
    for g, amounts in groups:
        exact = sum(Fraction(Decimal(repr(a))) for a in amounts)
        assert got[g] == (half_even_cents(exact), half_even_cents(exact / len(amounts))), g


def test_r2_matches_numpy_rounding(spark):
    import numpy as np

    values = [i / 1000 for i in range(0, 20000, 7)] + [10.005, 0.125, 0.545, 1.015, -2.675]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    got = [r[0] for r in df.select(r2("x")).collect()]
    assert got == [float(np.round(v, 2)) for v in values]


def test_score_matches_python_round(spark):
    pairs = [(a, t) for t in (1, 3, 7, 13, 400, 4000, 7919) for a in range(0, t + 1, max(1, t // 50))]
    df = spark.createDataFrame(pairs, "a LONG, t LONG")
    got = [r[0] for r in df.select(score_percent("a", "t")).collect()]
    assert got == [round((a / t) * 100, 2) for a, t in pairs]
