"""Load jobs: bronze append, one-run medallion load, full replay, silver rebuilds.

Each job writes its tables to the ``warehouse`` folder it is given, where later
commands find them, or else under a new folder of the session's shared
checkpoint location (see ``orderloom.session.scratch_dir``), and returns what it
wrote, read back from the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import format_iso_date
from orderloom.jobs import duck
from orderloom.operators.revenue import revenue_summary
from orderloom.operators.versions import current_gold
from orderloom.plans import medallion, silver
from orderloom.plans.warehouse import Warehouse
from orderloom.session import scratch_dir
from orderloom.sources.tables import load_runs, order_records


def latest_run_id(spark: SparkSession, data_dir: str) -> int:
    """The newest load run (the one a daily schedule would load next)."""
    return load_runs(spark, data_dir).agg(F.max("run_id")).first()[0]


def _warehouse(spark: SparkSession, folder: str | None, purpose: str) -> Warehouse:
    return Warehouse(spark, folder or scratch_dir(spark, purpose))


def bronze_load(spark: SparkSession, data_dir: str, run_id: int | None = None, warehouse: str | None = None) -> DataFrame:
    """Append one run's raw orders (by default the latest run) to bronze; return them."""
    rid = run_id if run_id is not None else latest_run_id(spark, data_dir)
    wh = _warehouse(spark, warehouse, "bronze-load")
    return medallion.load_bronze(wh, order_records(spark, data_dir), load_runs(spark, data_dir), rid)


BRONZE_LOAD_SQL = """
WITH r AS (SELECT * FROM load_runs WHERE run_id = (SELECT max(run_id) FROM load_runs))
SELECT o.ingest_seq, o.run_id, o.order_id, o.customer_id, o.order_date,
       coalesce(o.city, '') AS city, CASE WHEN isnan(o.amount) THEN NULL ELSE o.amount END AS amount,
       o.status, coalesce(o.source_system, 'python_generator') AS source_system, r.run_ts AS loaded_at
FROM order_records o JOIN r ON o.run_id = r.run_id
"""


def medallion_load_run(spark: SparkSession, data_dir: str, run_id: int | None = None,
                       warehouse: str | None = None) -> DataFrame:
    """Load one run (by default the latest) into all four layers; return its report row.

    A run that the warehouse already holds is not loaded again.
    """
    rid = run_id if run_id is not None else latest_run_id(spark, data_dir)
    wh = _warehouse(spark, warehouse, "medallion")
    one = F.col("run_id") == F.lit(rid)
    return medallion.backfill(wh, order_records(spark, data_dir), load_runs(spark, data_dir).where(one)).where(one)


def _report_for_runs(runs_filter: str) -> str:
    return f"""
WITH {duck.strict_flags('run_id')},
c AS (SELECT run_id, count(*) AS total_raw_rows,
        count(*) FILTER (WHERE NOT is_first) AS duplicate_order_ids,
        count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS null_amount_count,
        count(*) FILTER (WHERE amount < 0) AS negative_amount_count,
        count(*) FILTER (WHERE coalesce(city, '') = '') AS null_city_count,
        count(*) FILTER (WHERE is_first AND valid) AS accepted_rows
      FROM flagged GROUP BY run_id),
r AS (SELECT * FROM load_runs WHERE {runs_filter})
SELECT r.run_id, {duck.utc_date('r.run_ts')} AS check_date,
       coalesce(total_raw_rows, 0) AS total_raw_rows,
       coalesce(duplicate_order_ids, 0) AS duplicate_order_ids,
       coalesce(null_amount_count, 0) AS null_amount_count,
       coalesce(negative_amount_count, 0) AS negative_amount_count,
       coalesce(null_city_count, 0) AS null_city_count,
       coalesce(accepted_rows, 0) AS accepted_rows,
       coalesce(total_raw_rows, 0) - coalesce(accepted_rows, 0) AS rejected_rows,
       {duck.score('coalesce(accepted_rows, 0)', 'coalesce(total_raw_rows, 0)')} AS data_quality_score
FROM r LEFT JOIN c ON r.run_id = c.run_id
"""


MEDALLION_LOAD_RUN_SQL = _report_for_runs("run_id = (SELECT max(run_id) FROM load_runs)")


def medallion_backfill(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replay every load run without a report in run-id order; one report row per run."""
    wh = _warehouse(spark, warehouse, "backfill")
    return medallion.backfill(wh, order_records(spark, data_dir), load_runs(spark, data_dir))


MEDALLION_BACKFILL_SQL = _report_for_runs("true")


def stored_revenue(wh: Warehouse) -> DataFrame:
    """Revenue by city (current silver) and by day (current gold) of everything a warehouse holds."""
    measures = ["total_orders", "total_revenue", "avg_order_value"]
    cities = revenue_summary(wh.current_silver(), ["city"]).select(
        F.lit("city").alias("report"), F.col("city").alias("label"), *measures)
    days = current_gold(wh.table("gold_daily_revenue")).select(
        F.lit("day").alias("report"), format_iso_date("order_date").alias("label"), *measures)
    return cities.unionByName(days)


def warehouse_load_and_query(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the newest run, compact silver, load all runs still missing, then report stored revenue.

    Every step opens the warehouse anew, as separate commands would.  Repeating the job, or any
    step of it, on the same warehouse changes nothing.
    """
    root = _warehouse(spark, warehouse, "warehouse").root
    raw, runs = order_records(spark, data_dir), load_runs(spark, data_dir)
    newest = runs.where(F.col("run_id") == F.lit(latest_run_id(spark, data_dir)))
    medallion.backfill(Warehouse(spark, root), raw, newest)
    silver.compact(Warehouse(spark, root).provision())
    medallion.backfill(Warehouse(spark, root), raw, runs)
    return stored_revenue(Warehouse(spark, root).provision())


WAREHOUSE_LOAD_AND_QUERY_SQL = f"""
WITH {duck.strict_flags('run_id')},
k AS (SELECT f.*, run_ts, strftime(order_date, '%Y-%m') AS month FROM flagged f JOIN load_runs USING (run_id)
      WHERE is_first AND valid AND order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL),
s AS (SELECT 'city' AS report, city AS label, amount FROM k
      QUALIFY row_number() OVER (PARTITION BY month, order_id ORDER BY run_ts DESC, run_id DESC) = 1),
g AS (SELECT 'day' AS report, strftime(order_date, '%Y-%m-%d') AS label, amount FROM k
      QUALIFY rank() OVER (PARTITION BY order_date ORDER BY run_ts DESC, run_id DESC) = 1),
t AS (SELECT report, label, count(*) AS n, sum({duck.micro()}) AS m FROM (FROM s UNION ALL FROM g) GROUP BY report, label)
SELECT report, label, n AS total_orders, {duck.money_total('m')} AS total_revenue, {duck.money_mean('m', 'n')} AS avg_order_value
FROM t
"""
