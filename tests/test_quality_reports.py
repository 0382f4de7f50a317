"""Quality counters, rejection reasons, profiles and repeated ids, with expected values by hand."""

import pytest

from orderloom.operators.profiling import column_profile, duplicate_ids
from orderloom.operators.quality import quality_measures, rejection_counts

SCHEMA = "ingest_seq long, run_id long, order_id long, city string, amount double, status string"
NAN = float("nan")


@pytest.fixture(scope="module")
def raw(spark):
    # Invented for this test: one id is delivered a hundred times, and its first copy is unfinished.
    rows = [
        (1, 1, 501, "Lyon", 30.0, "completed"),
        (2, 1, 501, "Lyon", 31.0, "completed"),
        (3, 1, None, "Graz", 5.0, "completed"),
        (4, 2, None, "", NAN, "pending"),
        (5, 2, 502, None, 12.0, "completed"),
        (6, 2, 503, "Graz", -4.0, "completed"),
        (7, 2, 501, "Lyon", 0.0, "completed"),
    ] + [(100 + i, 2, 504, "Lyon", 9.0, "completed" if i else "pending") for i in range(100)]
    return spark.createDataFrame(rows, SCHEMA)


def test_one_batch(raw):
    report = quality_measures(raw)
    assert "Join" not in report._jdf.queryExecution().toString()
    assert report.first().asDict() == {
        "total_raw_rows": 107, "duplicate_order_ids": 102, "null_amount_count": 1, "negative_amount_count": 1,
        "null_city_count": 2, "accepted_rows": 2, "rejected_rows": 105, "data_quality_score": 1.87}


def test_each_run_is_a_batch(raw):
    got = {r.run_id: (r.total_raw_rows, r.duplicate_order_ids, r.accepted_rows, r.data_quality_score)
           for r in quality_measures(raw, ["run_id"]).collect()}
    assert got == {1: (3, 1, 2, 66.67), 2: (104, 99, 0, 0.0)}


def test_no_rows(raw):
    assert set(quality_measures(raw.where("false")).first()) == {0, 0.0}
    assert rejection_counts(raw.where("false")).count() == 0


def test_rejection_reasons(raw):
    assert {r.reason: r.row_count for r in rejection_counts(raw).collect()} == {
        "duplicate": 102, "accepted": 2, "missing_city": 1, "non_positive_amount": 1, "not_completed": 1}


def test_column_profile(raw):
    got = {r.column_name: tuple(r)[1:] for r in column_profile(raw, columns=["amount", "city"]).collect()}
    # rows, nulls, blanks, distinct values, NaN, negative, zero
    assert got == {"amount": (107, 0, 0, 8, 1, 1, 1), "city": (107, 1, 1, 3, 0, 0, 0)}


def test_repeated_ids(spark, raw):
    compare = ["city", "amount", "status"]
    assert sorted(map(tuple, duplicate_ids(raw, compare).collect())) == [
        (501, 3, 2, 1, 7, True), (504, 100, 1, 100, 199, True)]
    odd = spark.createDataFrame([
        (1, 1, 7, None, 1.0, "x"), (2, 1, 7, "x", 1.0, None),  # a null in another column is a difference
        (3, 1, 8, None, NAN, "x"), (4, 1, 8, None, NAN, "x"),
    ], SCHEMA)
    assert {r.order_id: r.conflicting for r in duplicate_ids(odd, compare).collect()} == {7: True, 8: False}
