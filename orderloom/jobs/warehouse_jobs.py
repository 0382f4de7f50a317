"""Jobs over a lasting warehouse: all feeds together, quality gates, change messages, raw history.

Without a ``warehouse`` folder they work in a new folder of the session's shared
checkpoint location.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import MICRO, micro_units
from orderloom.jobs import duck
from orderloom.jobs.message_jobs import ACCEPTED_MESSAGES
from orderloom.operators.versions import distinct_reports
from orderloom.plans import changes, gates, medallion, raw_history, snapshot
from orderloom.plans.warehouse import Warehouse
from orderloom.session import scratch_dir
from orderloom.sources.messages import message_stream
from orderloom.sources.tables import load_runs, order_extract, order_records, silver_versions, table_path
from orderloom.streaming import ingest


def _warehouse(spark: SparkSession, folder: str | None, purpose: str) -> Warehouse:
    return Warehouse(spark, folder or scratch_dir(spark, purpose))


def all_feeds_warehouse(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the daily loads, the extract and the message stream, then report each feed's monthly revenue.

    Every feed has its own table and its own step, as separate commands would have; repeating
    the job adds nothing.
    """
    wh = _warehouse(spark, warehouse, "all-feeds")
    medallion.backfill(wh, order_records(spark, data_dir), load_runs(spark, data_dir))
    snapshot.refresh(wh, order_extract(spark, data_dir))
    query = ingest.start_ingest(wh, message_stream(spark, table_path(data_dir, "order_messages")))
    query.awaitTermination()
    feeds = {"loads": wh.current_silver(), "extract": wh.table(snapshot.SNAPSHOT_TABLE), "stream": ingest.accepted_orders(wh)}
    return reduce(DataFrame.union, [
        orders.groupBy(F.lit(feed).alias("feed"), "month").agg(
            F.count(F.lit(1)).alias("total_orders"), (F.sum(micro_units("amount")) / MICRO).cast("double").alias("total_revenue"))
        for feed, orders in feeds.items()])


ALL_FEEDS_WAREHOUSE_SQL = f"""
WITH {duck.strict_flags('run_id')}, {ACCEPTED_MESSAGES},
loads AS (SELECT 'loads' AS feed, strftime(order_date, '%Y-%m') AS month, amount FROM flagged JOIN load_runs USING (run_id)
          WHERE is_first AND valid AND order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY month, order_id ORDER BY run_ts DESC, run_id DESC) = 1),
firsts AS (SELECT * FROM order_extract QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1),
extract AS (SELECT 'extract' AS feed, order_date[1:7] AS month, {duck.r2('amount')} AS amount FROM firsts
            WHERE amount >= 0 AND NOT isnan(amount) AND city IS NOT NULL AND status = 'completed'),
stream AS (SELECT 'stream' AS feed, order_date[1:7] AS month, {duck.r2('amount')} AS amount FROM accepted)
SELECT feed, month, count(*) AS total_orders, CAST(sum({duck.micro()}) AS DOUBLE) / 1000000 AS total_revenue
FROM (FROM loads UNION ALL FROM extract UNION ALL FROM stream) GROUP BY feed, month
"""


def gated_load(spark: SparkSession, data_dir: str, warehouse: str | None = None, min_score: float = gates.MIN_SCORE) -> DataFrame:
    """Load every run, but hold those of poor quality back from silver and gold; one row per run."""
    wh = _warehouse(spark, warehouse, "gated-load")
    medallion.backfill(wh, order_records(spark, data_dir), load_runs(spark, data_dir), min_score=min_score)
    current = wh.current_silver().groupBy("run_id").agg(F.count(F.lit(1)).alias("current_orders"))
    held = gates.held_runs(wh).withColumn("held", F.lit(True))
    return (distinct_reports(wh.table("quality_reports")).join(held, "run_id", "left").join(current, "run_id", "left")
            .select("run_id", "total_raw_rows", "accepted_rows", "data_quality_score", F.coalesce("held", F.lit(False)).alias("held"),
                    F.coalesce("current_orders", F.lit(0)).alias("current_orders")))


GATED_LOAD_SQL = f"""
WITH {duck.strict_flags('run_id')},
c AS (SELECT run_id, count(order_records) AS total, count(*) FILTER (WHERE is_first AND valid) AS accepted
      FROM (SELECT run_id FROM load_runs) LEFT JOIN (SELECT *, 1 AS order_records FROM flagged) USING (run_id) GROUP BY run_id),
r AS (SELECT run_id, total, accepted, {duck.score('accepted', 'total')} AS score, total > 0 AND {duck.score('accepted', 'total')} < 50 AS held FROM c),
s AS (SELECT f.run_id FROM flagged f JOIN load_runs USING (run_id) JOIN r USING (run_id)
      WHERE is_first AND valid AND NOT held AND order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY strftime(order_date, '%Y-%m'), order_id ORDER BY run_ts DESC, run_id DESC) = 1)
SELECT run_id, total AS total_raw_rows, accepted AS accepted_rows, score AS data_quality_score, held,
       (SELECT count(*) FROM s WHERE s.run_id = r.run_id) AS current_orders
FROM r
"""


def publish_order_changes(spark: SparkSession, data_dir: str, warehouse: str | None = None, path: str | None = None,
                          kafka_options: dict | None = None) -> DataFrame:
    """Publish what the loads since the last call changed in the stored orders; returns the messages' rows."""
    return changes.publish_changes(_warehouse(spark, warehouse, "order-changes"), silver_versions(spark, data_dir), path, kafka_options)


PUBLISH_ORDER_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT order_id, run_id, loaded_at, order_date, city, amount, status FROM clean_order_versions),
b AS (SELECT *, lag(run_id) OVER w AS previous, lag(order_date) OVER w AS previous_order_date, lag(city) OVER w AS previous_city,
             lag(amount) OVER w AS previous_amount, lag(status) OVER w AS previous_status
      FROM v WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at, run_id))
SELECT order_id, run_id, CASE WHEN previous IS NULL THEN 'new' ELSE 'changed' END AS change, order_date, city, amount, status,
       previous_order_date, previous_city, previous_amount
FROM b WHERE previous IS NULL OR order_date IS DISTINCT FROM previous_order_date OR city IS DISTINCT FROM previous_city
             OR amount IS DISTINCT FROM previous_amount OR status IS DISTINCT FROM previous_status
"""


def raw_history_by_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Quality counts, customers reached and the typical amount of the raw history after every load."""
    wh, runs = _warehouse(spark, warehouse, "raw-history"), load_runs(spark, data_dir)
    raw_history.store_figures(wh, order_records(spark, data_dir), runs)
    return raw_history.history_by_load(wh, runs)
