"""Quality gates, withdrawn loads, change messages and figures by load on small made-up orders."""

import datetime
import json
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from orderloom.jobs import revenue_reports
from orderloom.plans import changes, gates, medallion, raw_history, silver
from orderloom.plans.warehouse import Warehouse
from orderloom.schemas import RAW_ORDER
from orderloom.sources.tables import load_runs, order_records, silver_versions
from tests.helpers import duck_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="orderloom-wh-"))


@pytest.fixture(scope="module")
def loads(spark):
    """Three runs; the second is mostly rubbish, and the third restates an order of each."""
    rows = [(0, 1, 5.0, "completed"), (0, 2, 6.0, "completed"), (1, 2, 7.0, "completed"), (1, 3, 8.0, "completed"),
            (1, 4, None, "completed"), (1, 5, 1.0, "pending"), (1, 6, -1.0, "completed"), (2, 1, 9.0, "completed"), (2, 3, 4.0, "completed")]
    raw = spark.createDataFrame([(i, run, order, order % 2, datetime.date(2026, 1, 5 + run), "Metz", amount, status, "web")
                                 for i, (run, order, amount, status) in enumerate(rows)], RAW_ORDER)
    runs = spark.createDataFrame([(r, datetime.datetime(2026, 1, 6 + r)) for r in range(3)], "run_id BIGINT, run_ts TIMESTAMP")
    return raw, runs


def _current(wh):
    return {r.order_id: r.amount for r in wh.current_silver().collect()}


def test_held_runs_join_the_layers_when_released(spark, loads, wh):
    medallion.backfill(wh, *loads, min_score=50)
    assert [r.run_id for r in gates.held_runs(wh).collect()] == [1]
    assert _current(wh) == {1: 9.0, 2: 6.0, 3: 4.0}
    assert wh.table("bronze_orders").count() == 9 and wh.reports().count() == 3
    assert gates.release(wh) == [1] and gates.release(wh) == []
    open_gates = Warehouse(spark, tempfile.mkdtemp(prefix="orderloom-wh-"))
    medallion.backfill(open_gates, *loads, min_score=0)
    for table in ("silver_orders", "gold_daily_revenue"):
        assert _rows(wh.table(table)) == _rows(open_gates.table(table))


@pytest.mark.parametrize("compacted", [False, True])
def test_a_withdrawn_run_was_never_loaded(spark, loads, wh, compacted):
    raw, runs = loads
    medallion.backfill(wh, raw, runs)
    if compacted:
        silver.compact(wh)
    assert _current(wh) == {1: 9.0, 2: 7.0, 3: 4.0}
    report = {(r.layer, r.label): (r.orders_before, r.revenue_before, r.orders_after, r.revenue_after) for r in gates.withdraw_run(wh, 2).collect()}
    assert report == {("silver", "2026-01"): (3, 20.0, 3, 20.0), ("gold", "2026-01-07"): (2, 13.0, 0, 0.0)}
    assert _current(wh) == {1: 5.0, 2: 7.0, 3: 8.0}
    assert gates.withdraw_run(wh, 2).collect() == []
    medallion.backfill(wh, raw, runs)
    assert _current(wh) == {1: 9.0, 2: 7.0, 3: 4.0}


def test_changes_are_published_once(spark, sf001, wh):
    versions = silver_versions(spark, sf001)
    ids = [r.run_id for r in versions.select("run_id").distinct().orderBy("run_id").collect()]
    middle = ids[len(ids) // 2]
    first = _rows(changes.publish_changes(wh, versions.where(F.col("run_id") <= middle)))
    second = _rows(changes.publish_changes(wh, versions))
    assert changes.publish_changes(wh, versions).count() == 0
    assert first and second and sorted(first + second, key=repr) == _rows(changes.order_changes(versions))
    sent = [json.loads(r.value) for r in spark.read.text(f"{wh.root}/order_changes").collect()]
    assert sorted((m["order_id"], m["run_id"], m["change"]) for m in sent) == sorted(r[:3] for r in first + second)
    # Money that moved between cities adds up to the revenue of the latest versions.
    moved = math.fsum(m["amount"] - (m["previous_amount"] or 0) for m in sent)
    latest = {r.order_id: r.amount for r in versions.orderBy("loaded_at", "run_id").collect()}
    assert moved == pytest.approx(math.fsum(latest.values()))


def test_figures_by_load(spark, sf001, wh):
    raw, runs = order_records(spark, sf001), load_runs(spark, sf001)
    ids = [r.run_id for r in runs.orderBy("run_ts", "run_id").collect()]
    raw_history.store_figures(wh, raw, runs.where(F.col("run_id") < ids[300]))
    raw_history.store_figures(wh, raw.where(F.col("run_id") >= ids[300]), runs)  # stored loads are not read again
    got = {r.run_id: r for r in raw_history.history_by_load(wh, runs).collect()}
    assert sorted(got) == sorted(ids)
    rows = raw.select("run_id", "customer_id", "amount", "city").collect()
    for last in (10, 299, len(ids) - 1):
        seen = set(ids[:last + 1])
        held = [r for r in rows if r.run_id in seen]
        customers = {r.customer_id for r in held} - {None}
        amounts = sorted(r.amount for r in held if r.amount is not None and not math.isnan(r.amount))
        row = got[ids[last]]
        assert (row.total_raw_rows, row.null_amount_count) == (len(held), len(held) - len(amounts))
        assert row.empty_city_count == sum(not r.city for r in held)
        assert abs(row.customers_est - len(customers)) <= max(1, 0.05 * len(customers))
        if amounts:
            assert row.median_amount_est in amounts
            low = sum(a < row.median_amount_est for a in amounts)
            assert low <= 0.52 * len(amounts) + 1 and sum(a <= row.median_amount_est for a in amounts) >= 0.48 * len(amounts) - 1
        else:
            assert row.median_amount_est is None


def test_expected_revenue(spark, sf001):
    got = {r.month: tuple(r) for r in revenue_reports.expected_revenue_by_month(spark, sf001).collect()}
    names, want = duck_rows(revenue_reports.EXPECTED_REVENUE_SQL, sf001)
    assert sorted(got) == sorted(r[0] for r in want) and len(want) > 12
    for row in want:
        assert got[row[0]] == pytest.approx(row)
