"""Layer loads: reruns, replay with a stop and restart, compaction and upserts."""

import datetime
import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from orderloom.operators.versions import current_gold, current_silver
from orderloom.plans import erasure, medallion, silver
from orderloom.plans.warehouse import Warehouse
from orderloom.schemas import RAW_ORDER, SILVER_COLUMNS
from orderloom.sources.tables import load_runs, order_records, silver_versions


def _wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="orderloom-wh-"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _current(wh):
    s = current_silver(wh.table("silver_orders")).select(*SILVER_COLUMNS)
    g = current_gold(wh.table("gold_daily_revenue"))
    return _rows(s), _rows(g)


def test_rerunning_a_run_keeps_current_silver_and_gold(spark, sf001):
    wh = _wh(spark)
    raw, runs = order_records(spark, sf001), load_runs(spark, sf001)
    rid = runs.agg(F.max("run_id")).first()[0]
    first = medallion.load_run(wh, raw, runs, rid).collect()
    before = _current(wh)
    bronze_before = wh.table("bronze_orders").count()
    again = medallion.load_run(wh, raw, runs, rid).collect()
    assert _current(wh) == before
    assert wh.table("bronze_orders").count() == 2 * bronze_before
    assert first == again


def test_report_invariants(spark, sf001):
    wh = _wh(spark)
    reports = medallion.backfill(wh, order_records(spark, sf001), load_runs(spark, sf001))
    for r in reports.collect():
        assert r.accepted_rows + r.rejected_rows == r.total_raw_rows
    silver_rows = wh.table("silver_orders")
    assert silver_rows.groupBy("run_id", "order_id").count().where("count > 1").count() == 0
    gold_orders = wh.table("gold_daily_revenue").agg(F.sum("total_orders")).first()[0]
    assert gold_orders == silver_rows.count()


def test_backfill_stop_and_restart_gives_the_same_tables(spark, sf001):
    raw, runs = order_records(spark, sf001), load_runs(spark, sf001)
    whole = _wh(spark)
    medallion.backfill(whole, raw, runs, rows_per_job=400)
    stopped = _wh(spark)
    medallion.backfill(stopped, raw, runs, rows_per_job=400, max_jobs=1)
    partial_runs = stopped.table("quality_reports").count()
    assert 0 < partial_runs < runs.count()
    # A job that died after its bronze write: its rows are there, its report is not.
    jobs = medallion.plan_backfill_jobs(raw, runs, stopped.table("quality_reports"), 400)
    lo, hi = jobs[0]
    in_range = (F.col("run_id") >= lo) & (F.col("run_id") <= hi)
    started = runs.where(in_range).select("run_id", "run_ts")
    stopped.append("load_starts", started.withColumnRenamed("run_ts", "started_at"))
    stopped.append("bronze_orders", medallion.bronze_rows(raw.join(started, "run_id")))
    medallion.backfill(stopped, raw, runs, rows_per_job=400)
    for table in ("bronze_orders", "silver_orders", "gold_daily_revenue", "quality_reports"):
        assert _rows(stopped.table(table)) == _rows(whole.table(table)), table


def test_compaction_keeps_the_current_view_and_is_stable(spark, sf001):
    wh = _wh(spark).provision()
    history = silver_versions(spark, sf001)
    wh.append("silver_orders", history)
    before = _rows(current_silver(wh.table("silver_orders")).select(*SILVER_COLUMNS))
    once = _rows(silver.compact(wh))
    twice = _rows(silver.compact(wh))
    assert once == before == twice
    assert wh.table("silver_orders").count() == len(before)


def test_upsert_of_the_same_run_twice_changes_nothing(spark, sf001):
    wh = _wh(spark).provision()
    history = silver_versions(spark, sf001)
    wh.append("silver_orders", history)
    raw, runs = order_records(spark, sf001), load_runs(spark, sf001)
    rid = runs.agg(F.max("run_id")).first()[0]
    once = _rows(silver.upsert_run(wh, raw, runs, rid))
    twice = _rows(silver.upsert_run(wh, raw, runs, rid))
    assert once == twice


def test_snapshot_refresh_empties_the_table_on_empty_input(spark, sf001):
    from orderloom.plans import snapshot
    from orderloom.sources.tables import order_extract

    wh = _wh(spark)
    extract = order_extract(spark, sf001)
    assert snapshot.refresh(wh, extract).count() > 0
    definition = wh.table(snapshot.SNAPSHOT_TABLE).schema
    assert snapshot.refresh(wh, extract.limit(0)).count() == 0
    assert wh.table(snapshot.SNAPSHOT_TABLE).schema == definition


def test_snapshot_refresh_keeps_the_old_rows_when_cleaning_fails(spark, sf001):
    from orderloom.plans import snapshot
    from orderloom.schemas import EXTRACT_LINE

    wh = _wh(spark)
    good = spark.createDataFrame([(0, 1, "A", 5.0, "completed", "2026-01-02")], EXTRACT_LINE)
    snapshot.refresh(wh, good)
    bad = spark.createDataFrame([(0, 2, "A", 5.0, "completed", "02/01/2026")], EXTRACT_LINE)
    try:
        snapshot.refresh(wh, bad)
    except Exception:
        pass
    else:
        raise AssertionError("bad date text must fail the refresh")
    assert [r.order_id for r in wh.table(snapshot.SNAPSHOT_TABLE).collect()] == [1]


def test_overwrite_semantics_do_not_depend_on_the_session_mode(spark):
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    try:
        for mode in ("static", "dynamic"):
            spark.conf.set(key, mode)
            wh = _wh(spark)
            wh.create("t", "v INT, p INT", ["p"])
            wh.append("t", spark.createDataFrame([(1, 1), (2, 2)], "v INT, p INT"))
            wh.replace_partitions("t", spark.createDataFrame([(3, 1)], "v INT, p INT"))
            assert _rows(wh.table("t")) == [(2, 2), (3, 1)]
            assert spark.conf.get(key) == mode
    finally:
        spark.conf.set(key, previous)


def test_saved_queries_over_loaded_layers(spark, sf001):
    from orderloom.plans import saved_queries

    wh = _wh(spark)
    medallion.backfill(wh, order_records(spark, sf001), load_runs(spark, sf001))
    saved_queries.register_warehouse_views(wh)
    results = saved_queries.run_folder(spark, saved_queries.bundled_folder())
    assert list(results) == ["city_revenue_share", "raw_rows_by_source", "revenue_by_weekday",
                             "runs_with_worst_quality"]
    assert results["revenue_by_weekday"].count() == 7
    rows = sum(r.raw_rows for r in results["raw_rows_by_source"].collect())
    assert rows == order_records(spark, sf001).count()


def test_backfill_loads_every_run_after_the_newest_one(spark, sf001):
    from orderloom.plans import medallion

    wh, raw, runs = _wh(spark), order_records(spark, sf001), load_runs(spark, sf001)
    newest = runs.agg({"run_id": "max"}).first()[0]
    medallion.load_run(wh, raw, runs, newest)
    assert medallion.backfill(wh, raw, runs).count() == runs.count()
    assert wh.table("bronze_orders").count() == raw.join(runs, "run_id").count()


def test_a_dead_job_is_replaced_whatever_the_job_size(spark, sf001, monkeypatch):
    import pytest

    from orderloom.plans import medallion

    wh, raw, runs = _wh(spark), order_records(spark, sf001), load_runs(spark, sf001)
    with monkeypatch.context() as m:
        m.setattr(medallion, "report_rows", lambda *_: F.lit(None))  # dies after bronze, silver and gold
        with pytest.raises(Exception):
            medallion.backfill(wh, raw, runs, rows_per_job=2000)
    assert medallion.backfill(wh, raw, runs, rows_per_job=700).count() == runs.count()
    assert wh.table("bronze_orders").count() == raw.join(runs, "run_id").count()


def test_rows_loaded_after_a_compaction_survive_a_new_catalog(spark, sf001):
    from orderloom.plans import medallion, silver
    from orderloom.plans.warehouse import Warehouse

    wh, raw, runs = _wh(spark), order_records(spark, sf001), load_runs(spark, sf001)
    first, second = [r.run_id for r in raw.groupBy("run_id").count().orderBy("count", ascending=False).limit(2).collect()]
    medallion.load_run(wh, raw, runs, first)
    silver.compact(wh)
    medallion.load_run(wh, raw, runs, second)
    want = _rows(wh.current_silver())
    again = Warehouse(spark, wh.root, database=f"{wh.database}_again").provision()
    assert _rows(again.current_silver()) == want and len(want) > 0


def test_snapshot_replace_keeps_the_old_table_when_cleaning_fails(spark):
    import pytest

    from orderloom.plans import snapshot
    from orderloom.schemas import EXTRACT_LINE

    wh = _wh(spark)
    line = lambda order, day: spark.createDataFrame([(0, order, "Metz", 5.0, "completed", day)], EXTRACT_LINE)
    snapshot.replace(wh, line(1, "2026-01-02"))
    for adaptive in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        try:
            for write in (snapshot.replace, snapshot.refresh):
                with pytest.raises(Exception):
                    write(wh, line(2, "02/01/2026"))
                assert [r.order_id for r in wh.table(snapshot.SNAPSHOT_TABLE).collect()] == [1]
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")


def _files(root):
    return [os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")]


def test_erased_customers_are_in_no_file(spark, sf001):
    wh, raw, runs = _wh(spark), order_records(spark, sf001), load_runs(spark, sf001)
    medallion.backfill(wh, raw, runs)
    silver.quarantine_rejects(wh, raw.where("run_id % 40 = 0"))
    silver.compact(wh)
    sizes = wh.table("bronze_orders").where("customer_id IS NOT NULL").groupBy("customer_id").count().orderBy(F.desc("count")).collect()
    gone = [sizes[0].customer_id, sizes[-1].customer_id]
    keep = lambda t: repr(_rows(wh.table(t).where(F.col("customer_id").isNull() | ~F.col("customer_id").isin(gone))))
    tables = ("bronze_orders", "silver_orders", "quarantine_orders")
    before = {t: keep(t) for t in tables}
    receipt = erasure.erase_customers(wh, [*gone, gone[0], -5]).collect()
    erased = {(r.customer_id, r.table_name): r.rows_erased for r in receipt}
    assert len(receipt) == len(erased) == 6
    assert [erased[c, "order_records"] for c in (*gone, -5)] == [sizes[0]["count"], sizes[-1]["count"], 0]
    for path in _files(wh.root):
        held = pq.ParquetFile(path)
        assert "customer_id" not in held.schema_arrow.names or not set(gone) & set(held.read(["customer_id"])["customer_id"].to_pylist()), path
    assert {t: repr(_rows(wh.table(t))) for t in tables} == before
    assert {r.rows_erased for r in erasure.erase_customers(wh, gone).collect()} == {0}


def test_a_run_numbered_zero_survives_compaction_and_restarts(spark):
    """Runs 0 and 1 restate one order each; every load comes from a command of its own."""
    raw = spark.createDataFrame(
        [(i, run, order, 7, datetime.date(2026, 1, 5), "Metz", amount, "completed", "web")
         for i, (run, order, amount) in enumerate([(0, 1, 5.0), (0, 2, 6.0), (1, 2, 9.0), (1, 3, 4.0)])], RAW_ORDER)
    runs = spark.createDataFrame([(r, datetime.datetime(2026, 1, 6 + r)) for r in (0, 1)], "run_id BIGINT, run_ts TIMESTAMP")
    root = tempfile.mkdtemp(prefix="orderloom-wh-")
    for run in (1, 0):
        medallion.backfill(Warehouse(spark, root), raw, runs.where(F.col("run_id") == run))
        silver.compact(Warehouse(spark, root).provision())
    medallion.backfill(Warehouse(spark, root), raw, runs)
    current = Warehouse(spark, root).provision().current_silver()
    assert sorted((r.order_id, r.amount) for r in current.collect()) == [(1, 5.0), (2, 9.0), (3, 4.0)]


LOAD_ONE = """
import sys
from pyspark.sql import functions as F
from orderloom.plans import medallion, silver
from orderloom.plans.warehouse import Warehouse
from orderloom.session import build_session
from orderloom.sources.tables import load_runs, order_records
root, data, run = sys.argv[1], sys.argv[2], int(sys.argv[3])
spark = build_session("local[2]", shuffle_partitions=2)
wh = Warehouse(spark, root)
medallion.backfill(wh, order_records(spark, data), load_runs(spark, data).where(F.col("run_id") == run))
silver.compact(wh)
"""


def test_a_session_open_while_another_process_compacts_loses_nothing(spark, sf001):
    wh, raw, runs = _wh(spark), order_records(spark, sf001), load_runs(spark, sf001)
    first, second, third = [r.run_id for r in raw.groupBy("run_id").count().orderBy(F.desc("count"), "run_id").limit(3).collect()]
    one = lambda run: runs.where(F.col("run_id") == run)
    medallion.backfill(wh, raw, one(first))
    subprocess.run([sys.executable, "-c", LOAD_ONE, wh.root, sf001, str(second)], check=True, timeout=300, capture_output=True,
                   env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    medallion.backfill(wh, raw, one(third))
    want = _wh(spark)
    medallion.backfill(want, raw, runs.where(F.col("run_id").isin(first, second, third)))
    for table in ("bronze_orders", "gold_daily_revenue", "quality_reports"):
        assert _rows(wh.table(table)) == _rows(want.table(table))
    assert _rows(wh.current_silver()) == _rows(want.current_silver())


def test_compaction_leaves_clean_months_alone(spark, sf001):
    wh = _wh(spark).provision()
    history = silver_versions(spark, sf001)
    wh.append("silver_orders", history)
    silver.compact(wh)
    files = {f: os.stat(f).st_ino for f in _files(wh.location("silver_orders"))}
    row = history.orderBy("month", "order_id").limit(1)
    wh.append("silver_orders", row)
    month = row.first().month
    assert wh.compact("silver_orders", ["month", "order_id"], [F.desc("loaded_at"), F.desc("run_id")]) == [month]
    after = {f: os.stat(f).st_ino for f in _files(wh.location("silver_orders"))}
    assert {f for f in files if f"month={month}/" not in f} == {f for f in after if f"month={month}/" not in f}
