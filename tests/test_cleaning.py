"""Cleaning profiles, quality report and daily revenue on small hand-made batches."""

import datetime as dt
import math

from pyspark.sql import functions as F

from orderloom.operators.cleaning import LENIENT, STRICT, clean_extract, clean_orders
from orderloom.operators.quality import quality_report, raw_overview
from orderloom.operators.revenue import daily_revenue
from orderloom.schemas import EXTRACT_LINE, RAW_ORDER

D = dt.date


def raw(spark, rows):
    """rows: (ingest_seq, order_id, customer_id, order_date, city, amount, status)."""
    full = [(seq, 1, oid, cust, day, city, amount, status, "web_shop")
            for seq, oid, cust, day, city, amount, status in rows]
    return spark.createDataFrame(full, RAW_ORDER)


# Orders made up for these tests: a bakery's day, with a copy that disagrees, a refund and gaps.
BAKERY = [
    (10, 71, 5, D(2026, 3, 2), "Lyon", 12.5, "completed"),
    (11, 72, 5, D(2026, 3, 2), "Lyon", 0.0, "completed"),
    (12, 71, 5, D(2026, 3, 3), "Nice", 99.0, "completed"),
    (13, 73, 6, D(2026, 2, 28), "Nice", 7.25, "completed"),
    (14, 74, 6, D(2026, 3, 2), None, math.nan, "pending"),
    (15, 75, 8, D(2026, 3, 2), "", -3.0, "completed"),
    (16, 75, 8, D(2026, 3, 2), "Metz", 4.0, "completed"),
    (17, None, 9, D(2026, 3, 2), "Metz", 4.0, "cancelled"),
]


def test_strict_cleaning_judges_the_first_copy_alone(spark):
    out = clean_orders(raw(spark, BAKERY), STRICT).orderBy("order_id").collect()
    assert [(r.order_id, r.amount_with_tax, r.month) for r in out] == [(71, 15.0, "2026-03"), (73, 8.7, "2026-02")]


def test_quality_report_counts_every_defect(spark):
    r = quality_report(raw(spark, BAKERY), D(2026, 3, 4)).first().asDict()
    assert r == {"check_date": D(2026, 3, 4), "total_raw_rows": 8, "duplicate_order_ids": 2, "null_amount_count": 1,
                 "negative_amount_count": 1, "null_city_count": 2, "accepted_rows": 2, "rejected_rows": 6,
                 "data_quality_score": 25.0}


def test_raw_overview_includes_copies(spark):
    assert tuple(raw_overview(raw(spark, BAKERY)).first()) == (8, 1, 1, 2, 2)


def test_lenient_profile_keeps_free_orders(spark):
    lines = [(seq, oid, city, amount, status, str(day)) for seq, oid, _, day, city, amount, status in BAKERY if oid]
    out = clean_extract(spark.createDataFrame(lines, EXTRACT_LINE)).orderBy("line_no").collect()
    assert [(r.order_id, r.amount_with_tax, r.order_date.day) for r in out] == [(71, 14.0, 2), (72, 0.0, 2), (73, 8.12, 28)]


def test_daily_revenue_rounds_the_mean_once(spark):
    orders = [(k, 80 + k, 1, D(2026, 4, 5), "Lyon", amount, "completed") for k, amount in enumerate([10.0, 10.0, 10.01])]
    orders.append((9, 99, 1, D(2026, 4, 7), "Lyon", 0.5, "completed"))
    gold = {r.order_date.day: tuple(r)[1:] for r in daily_revenue(clean_orders(raw(spark, orders))).collect()}
    assert gold == {5: (3, 30.01, 10.0), 7: (1, 0.5, 0.5)}


def _edge(spark, profile, rows):
    if profile is STRICT:
        return clean_orders(raw(spark, rows), STRICT).orderBy("ingest_seq").collect()
    lines = [(seq, oid, city, amount, status, str(day)) for seq, oid, _, day, city, amount, status in rows]
    return clean_extract(spark.createDataFrame(lines, EXTRACT_LINE)).orderBy("line_no").collect()


def test_dedup_runs_before_the_rules(spark):
    rows = [(0, 7, 1, D(2026, 2, 1), "A", 10.0, "cancelled"),
            (1, 7, 1, D(2026, 2, 1), "A", 10.0, "completed"),
            (2, 8, 1, D(2026, 2, 1), "A", 10.0, "completed"),
            (3, 8, 1, D(2026, 2, 1), "A", 20.0, "completed")]
    for profile in (STRICT, LENIENT):
        out = _edge(spark, profile, rows)
        assert [(r.order_id, r.amount) for r in out] == [(8, 10.0)]


def test_amount_edge_cases(spark):
    amounts = [0.0, math.nan, 0.004, -0.004, 10.005, 0.125, 0.545, 1.015]
    rows = [(i, 100 + i, 1, D(2026, 3, 1), "A", a, "completed") for i, a in enumerate(amounts)]
    strict = {r.order_id: (r.amount, r.amount_with_tax) for r in _edge(spark, STRICT, rows)}
    lenient = {r.order_id: (r.amount, r.amount_with_tax) for r in _edge(spark, LENIENT, rows)}
    assert sorted(strict) == [102, 104, 105, 106, 107]
    assert strict[104] == (10.005, 12.01)
    assert strict[105][0] == 0.125
    assert sorted(lenient) == [100, 102, 104, 105, 106, 107]
    assert lenient[100] == (0.0, 0.0)
    assert lenient[102] == (0.0, 0.0)
    assert lenient[104] == (10.01, 11.21)
    assert [lenient[k][0] for k in (105, 106, 107)] == [0.12, 0.55, 1.01]


def test_nan_amount_counts_as_missing(spark):
    rows = [(0, 1, 1, D(2026, 1, 1), "A", math.nan, "completed"),
            (1, 2, 1, D(2026, 1, 1), "A", 0.0, "completed")]
    r = quality_report(raw(spark, rows), D(2026, 1, 2)).first()
    assert (r.null_amount_count, r.negative_amount_count, r.accepted_rows) == (1, 0, 0)


def test_city_and_status_edge_cases(spark):
    rows = [(0, 1, 1, D(2026, 1, 1), " ", 5.0, "completed"),
            (1, 2, 1, D(2026, 1, 1), "Ташкент", 5.0, "completed"),
            (2, 3, 1, D(2026, 1, 1), "A", 5.0, "Completed"),
            (3, 4, 1, D(2026, 1, 1), "A", 5.0, None),
            (4, 5, 1, D(2026, 1, 1), "A", 5.0, "completed ")]
    for profile in (STRICT, LENIENT):
        assert [r.order_id for r in _edge(spark, profile, rows)] == [1, 2]


def test_score_of_one_in_four_thousand_rounds_like_python(spark):
    rows = [(i, i, 1, D(2026, 1, 1), "A", 5.0, "completed" if i == 0 else "pending")
            for i in range(4000)]
    assert quality_report(raw(spark, rows), D(2026, 1, 2)).first().data_quality_score == 0.03


def test_empty_batch(spark):
    empty = spark.createDataFrame([], RAW_ORDER)
    assert daily_revenue(clean_orders(empty)).count() == 0
    r = quality_report(empty, D(2026, 1, 2)).first()
    assert (r.total_raw_rows, r.accepted_rows, r.data_quality_score) == (0, 0, 0.0)


def test_null_ids_are_one_id(spark):
    rows = [(0, None, 1, D(2026, 1, 1), "A", 5.0, "completed"),
            (1, None, 1, D(2026, 1, 1), "A", 6.0, "completed")]
    r = quality_report(raw(spark, rows), D(2026, 1, 2)).first()
    assert (r.duplicate_order_ids, r.accepted_rows) == (1, 1)
    kept = clean_orders(raw(spark, rows)).collect()
    assert [k.amount for k in kept] == [5.0]


def test_bad_date_fails_only_when_the_line_survives(spark):
    lines = [(0, 1, "A", 5.0, "cancelled", "not a date"),
             (1, 2, "A", 5.0, "completed", "2026-02-03")]
    out = clean_extract(spark.createDataFrame(lines, EXTRACT_LINE)).collect()
    assert [r.order_id for r in out] == [2]
    bad = [(0, 1, "A", 5.0, "completed", "2026-02-30")]
    try:
        clean_extract(spark.createDataFrame(bad, EXTRACT_LINE)).collect()
    except Exception as exc:
        assert "unparseable order_date" in str(exc)
    else:
        raise AssertionError("a surviving bad date must fail the job")


def test_id_beyond_32_bits_fails_lenient_cleaning(spark):
    lines = [(0, 2**31, "A", 5.0, "completed", "2026-02-03")]
    try:
        clean_extract(spark.createDataFrame(lines, EXTRACT_LINE)).collect()
    except Exception as exc:
        assert "beyond 32 bits" in str(exc)
    else:
        raise AssertionError("an id beyond 32 bits must fail the job")


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from orderloom.sources.tables import order_records
    from orderloom.operators.revenue import revenue_summary

    base = order_records(spark, sf001)
    a = revenue_summary(clean_orders(base), ["city"]).collect()
    b = revenue_summary(clean_orders(base.repartition(7, F.rand(3))), ["city"]).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_lost_orders_come_back_with_their_first_valid_row(spark, tmp_path):
    from orderloom.jobs.raw_reports import recover_lost_orders

    # Order 75 was refused for its negative amount although a good copy followed; 71 was accepted.
    raw(spark, BAKERY).write.parquet(str(tmp_path / "order_records.parquet"))
    rows = recover_lost_orders(spark, str(tmp_path)).collect()
    assert [(r.order_id, r.ingest_seq, r.city, r.amount_with_tax, r.month, r.reason) for r in rows] == [
        (75, 16, "Metz", 4.8, "2026-03", "non_positive_amount")]
