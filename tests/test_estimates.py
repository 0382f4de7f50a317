"""Approximate answers within their stated error; forecast accuracy on held-out days."""

import datetime as dt
import math

from pyspark.sql import functions as F

from orderloom.jobs import raw_reports, silver_reports
from orderloom.operators.forecast import forecast
from orderloom.operators.versions import current_silver
from orderloom.sources.tables import order_records, silver_versions


def test_distinct_customer_estimates_within_five_percent(spark, sf01):
    est = {r.month: r.customers_est for r in raw_reports.approx_customers_by_month(spark, sf01).collect()}
    raw = order_records(spark, sf01).where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    exact = {r.month: r.n for r in raw.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n, month


def test_quantiles_within_rank_tolerance(spark, sf01):
    got = {r.city: r for r in silver_reports.order_value_quantiles_by_city(spark, sf01).collect()}
    amounts = {}
    for r in current_silver(silver_versions(spark, sf01)).select("city", "amount").collect():
        amounts.setdefault(r.city, []).append(r.amount)
    for city, values in amounts.items():
        n = len(values)
        assert got[city].orders == n
        for f, q in ((0.5, got[city].p50), (0.9, got[city].p90), (0.99, got[city].p99)):
            assert q in values
            rank = sum(1 for v in values if v <= q)
            assert abs(rank - f * n) <= 0.01 * n + 1, (city, f)


def test_forecast_of_a_weekly_pattern_on_held_out_days(spark):
    origin = dt.date(2026, 3, 31)
    rows = []
    for back in range(120):
        day = origin - dt.timedelta(days=back)
        weekly = 100.0 + 40.0 * math.sin(2 * math.pi * day.weekday() / 7)
        rows.append(("A", day, weekly + 0.2 * (120 - back)))
    truth = {}
    for ahead in range(1, 15):
        day = origin + dt.timedelta(days=ahead)
        truth[day] = 100.0 + 40.0 * math.sin(2 * math.pi * day.weekday() / 7) + 0.2 * (120 + ahead)
    daily = spark.createDataFrame(rows, "city STRING, order_date DATE, revenue DOUBLE")
    got = {r.forecast_date: r.forecast_revenue
           for r in forecast(daily, "city", origin, trend_damping=1.0, weekday_prior_days=0.0).collect()}
    assert set(got) == set(truth)
    errors = [abs(got[d] - truth[d]) / truth[d] for d in truth]
    assert sum(errors) / len(errors) < 0.05


def test_default_forecast_tracks_a_flat_weekly_pattern(spark):
    origin = dt.date(2026, 3, 31)
    rows = []
    for back in range(120):
        day = origin - dt.timedelta(days=back)
        rows.append(("B", day, 200.0 + (60.0 if day.weekday() >= 5 else 0.0)))
    daily = spark.createDataFrame(rows, "city STRING, order_date DATE, revenue DOUBLE")
    for r in forecast(daily, "city", origin).collect():
        truth = 200.0 + (60.0 if r.forecast_date.weekday() >= 5 else 0.0)
        assert abs(r.forecast_revenue - truth) / truth < 0.1
