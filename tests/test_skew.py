"""A hot key holding a third of all rows: exact results and spread-out work."""

import datetime as dt

from pyspark.sql import functions as F

from orderloom.operators.cleaning import clean_orders
from orderloom.operators.dedup import flag_first, keep_first
from orderloom.operators.quality import quality_report
from orderloom.schemas import RAW_ORDER

HOT = 42


def _skewed(spark, n=3000):
    # Made-up orders: every third row re-sends order 42; the rest are distinct orders.
    rows = []
    for i in range(n):
        oid = HOT if i % 3 == 0 else 1000 + i
        rows.append((i, 1, oid, 7, dt.date(2026, 1, 1 + i % 28), "A", float(1 + i % 50), "completed", "web"))
    return spark.createDataFrame(rows, RAW_ORDER).repartition(8)


def test_hot_key_results_are_exact(spark):
    raw = _skewed(spark)
    kept = keep_first(raw, ["order_id"], ["ingest_seq"])
    assert kept.where(F.col("order_id") == HOT).select("ingest_seq").collect()[0][0] == 0
    assert kept.count() == 1 + 2000
    r = quality_report(raw, dt.date(2026, 2, 1)).first()
    assert (r.total_raw_rows, r.duplicate_order_ids, r.accepted_rows) == (3000, 999, 2001)
    assert clean_orders(raw).count() == 2001


def test_hot_key_rows_spread_over_shuffle_partitions(spark):
    raw = _skewed(spark)
    previous = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                               "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        flagged = flag_first(raw, ["order_id"], "ingest_seq")
        plan = flagged._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        spread = (flagged.where(F.col("order_id") == HOT)
                  .select(F.spark_partition_id().alias("p")).distinct().count())
        assert spread > 1
        assert flagged.where(F.col("is_first")).count() == 2001
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def test_hot_customer_revenue_is_exact_and_pre_aggregated(spark):
    from decimal import Decimal

    from orderloom.operators.revenue import revenue_summary
    from orderloom.schemas import SILVER

    # Made-up silver rows: customer 1000 (a guest account) holds a third of them.
    rows = []
    for i in range(3000):
        cust = 1000 if i % 3 == 0 else 2000 + i % 97
        amount = round(5 + (i % 113) * 1.37, 2)
        rows.append((i, cust, dt.date(2026, 1, 1 + i % 28), "A", amount, "completed",
                     round(amount * 1.2, 2), "2026-01", dt.datetime(2026, 2, 1), 1))
    silver = spark.createDataFrame(rows, SILVER).repartition(8)
    out = revenue_summary(silver, ["customer_id"], mean_name=None)
    got = {r.customer_id: (r.total_orders, r.total_revenue) for r in out.collect()}
    expected = {}
    for r in rows:
        n, s = expected.get(r[1], (0, Decimal(0)))
        expected[r[1]] = (n + 1, s + Decimal(repr(r[4])))
    assert got == {k: (n, float(s.quantize(Decimal("0.01")))) for k, (n, s) in expected.items()}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.find("partial_sum") > plan.find("Exchange") >= 0
