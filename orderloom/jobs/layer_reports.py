"""Jobs over the stored gold and quality-report histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.money import micro_units, money_total, r2
from orderloom.jobs import duck
from orderloom.operators.forecast import forecast
from orderloom.operators.ranking import top_k
from orderloom.operators.versions import current_gold, current_silver, distinct_reports
from orderloom.schemas import GOLD_COLUMNS
from orderloom.session import staged
from orderloom.sources.tables import gold_versions, quality_reports, read_table, silver_versions


def gold_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored revenue row per day, all six columns."""
    return current_gold(gold_versions(spark, data_dir)).select(*GOLD_COLUMNS)


GOLD_CURRENT_SQL = f"WITH {duck.CURRENT_GOLD} SELECT * FROM current_gold"


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stored daily revenue, oldest day first, as stored (no re-aggregation)."""
    return current_gold(gold_versions(spark, data_dir)).select(
        "order_date", "total_orders", "total_revenue", "avg_order_value").orderBy("order_date")


REVENUE_BY_DAY_SQL = f"""
WITH {duck.CURRENT_GOLD}
SELECT order_date, total_orders, total_revenue, avg_order_value FROM current_gold ORDER BY order_date
"""


def gold_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days where current gold disagrees with revenue recomputed from current silver."""
    gold = current_gold(gold_versions(spark, data_dir)).select(
        "order_date", F.col("total_orders").alias("gold_orders"),
        F.col("total_revenue").alias("gold_revenue"))
    silver = (current_silver(silver_versions(spark, data_dir))
              .groupBy("order_date")
              .agg(F.count(F.lit(1)).alias("silver_orders"),
                   F.sum(micro_units("amount")).alias("_micro"))
              .select("order_date", "silver_orders", money_total("_micro").alias("silver_revenue")))
    both = gold.join(silver, "order_date", "full_outer")
    differs = (~F.col("gold_orders").eqNullSafe(F.col("silver_orders"))
               | ~F.col("gold_revenue").eqNullSafe(F.col("silver_revenue")))
    return both.where(differs).select(
        "order_date", "gold_orders", "silver_orders", "gold_revenue", "silver_revenue",
        (F.coalesce("gold_revenue", F.lit(0.0)) - F.coalesce("silver_revenue", F.lit(0.0)))
        .alias("revenue_diff"))


GOLD_SILVER_RECONCILIATION_SQL = f"""
WITH {duck.CURRENT_GOLD}, {duck.CURRENT_SILVER},
s AS (SELECT order_date, count(*) AS silver_orders, sum({duck.micro()}) AS m
      FROM current_silver GROUP BY order_date),
s2 AS (SELECT order_date, silver_orders, {duck.money_total('m')} AS silver_revenue FROM s),
j AS (SELECT coalesce(g.order_date, s2.order_date) AS order_date,
             g.total_orders AS gold_orders, s2.silver_orders,
             g.total_revenue AS gold_revenue, s2.silver_revenue
      FROM current_gold g FULL OUTER JOIN s2 ON g.order_date = s2.order_date)
SELECT *, coalesce(gold_revenue, 0.0) - coalesce(silver_revenue, 0.0) AS revenue_diff
FROM j
WHERE gold_orders IS DISTINCT FROM silver_orders OR gold_revenue IS DISTINCT FROM silver_revenue
"""

REPORT_OUTPUT = [
    "run_id", "check_date", "total_raw_rows", "duplicate_order_ids", "null_amount_count",
    "negative_amount_count", "null_city_count", "accepted_rows", "rejected_rows",
    "data_quality_score",
]


def latest_dq_reports(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` newest stored quality reports, newest first (place 1 = newest)."""
    reports = distinct_reports(quality_reports(spark, data_dir))
    top = top_k(reports, [F.desc("calculated_at"), F.desc("run_id")], k)
    return top.select("place", *REPORT_OUTPUT).orderBy("place")


LATEST_DQ_REPORTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM quality_reports)
SELECT CAST(row_number() OVER (ORDER BY calculated_at DESC, run_id DESC) AS INTEGER) AS place,
       {', '.join(REPORT_OUTPUT)}
FROM r ORDER BY calculated_at DESC, run_id DESC LIMIT 5
"""


def dq_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored quality score run by run with its change from the previous report.

    The report history has one row per run (it grows by one row a day), so the
    ordered window over it is small.
    """
    reports = distinct_reports(quality_reports(spark, data_dir))
    w = Window.orderBy("calculated_at", "run_id")
    prev = F.lag("data_quality_score").over(w)
    return reports.select(
        "run_id", "check_date", "calculated_at", "data_quality_score",
        prev.alias("previous_score"),
    ).withColumn("score_change", F.col("data_quality_score") - F.col("previous_score"))


DQ_SCORE_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT * FROM quality_reports),
p AS (SELECT run_id, check_date, calculated_at, data_quality_score,
             lag(data_quality_score) OVER (ORDER BY calculated_at, run_id) AS previous_score
      FROM r)
SELECT *, data_quality_score - previous_score AS score_change FROM p
"""


def daily_revenue_forecast(spark: SparkSession, data_dir: str, horizon: int = 14,
                           history_days: int = 56) -> DataFrame:
    """Forecast the next ``horizon`` days of revenue per city from the revenue history.

    The origin is the last day of the stored gold calendar (current gold);
    per-city daily revenue comes from current silver up to that day.
    """
    origin = current_gold(gold_versions(spark, data_dir)).agg(F.max("order_date")).first()[0]
    if origin is None:
        return spark.createDataFrame(
            [], "city STRING, forecast_date DATE, forecast_revenue DOUBLE, level DOUBLE, "
                "trend_per_day DOUBLE, weekday_factor DOUBLE")
    per_city_day = (current_silver(silver_versions(spark, data_dir))
                    .groupBy("city", "order_date")
                    .agg(F.sum(micro_units("amount")).alias("_micro"))
                    .select("city", "order_date",
                            (F.col("_micro").cast("double") / F.lit(1_000_000.0)).alias("revenue")))
    # Read several times below, so the history is summed up once.
    fc = forecast(staged(per_city_day, "daily-revenue"), "city", origin, horizon=horizon, history_days=history_days)
    return fc.withColumn("forecast_revenue", r2("forecast_revenue"))


def load_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load run: what each stored layer holds for it, to find runs that did not finish.

    A load writes bronze, silver, gold and the report without a shared
    transaction, and the report row is written last.  One row per run of the
    run table: raw rows delivered, distinct orders in silver, distinct days in
    gold, stored report rows (retried inserts included) and the accepted rows
    the report claims; ``finished`` is true when a report row exists.  Every
    layer is aggregated to one row per run before the joins.
    """
    raw = (read_table(spark, data_dir, "order_records").groupBy("run_id")
           .agg(F.count(F.lit(1)).alias("raw_rows")))
    silver = (silver_versions(spark, data_dir).groupBy("run_id")
              .agg(F.count_distinct("order_id").alias("silver_orders")))
    gold = (gold_versions(spark, data_dir).groupBy("run_id")
            .agg(F.count_distinct("order_date").alias("gold_days")))
    reports = (quality_reports(spark, data_dir).groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("report_rows"),
                    F.max("accepted_rows").alias("reported_accepted")))
    runs = read_table(spark, data_dir, "load_runs").select("run_id", "load_date", "run_kind")
    out = (runs.join(raw, "run_id", "left").join(silver, "run_id", "left")
           .join(gold, "run_id", "left").join(reports, "run_id", "left"))
    counts = ["raw_rows", "silver_orders", "gold_days", "report_rows"]
    return out.fillna({c: 0 for c in counts}).select(
        "run_id", "load_date", "run_kind", *counts, "reported_accepted",
        (F.col("report_rows") > 0).alias("finished"))


LOAD_RUN_AUDIT_SQL = """
WITH raw AS (SELECT run_id, count(*) AS raw_rows FROM order_records GROUP BY run_id),
s AS (SELECT run_id, count(DISTINCT order_id) AS silver_orders FROM clean_order_versions GROUP BY run_id),
g AS (SELECT run_id, count(DISTINCT order_date) AS gold_days FROM daily_revenue_versions GROUP BY run_id),
q AS (SELECT run_id, count(*) AS report_rows, max(accepted_rows) AS reported_accepted
      FROM quality_reports GROUP BY run_id)
SELECT r.run_id, r.load_date, r.run_kind, coalesce(raw_rows, 0) AS raw_rows,
       coalesce(silver_orders, 0) AS silver_orders, coalesce(gold_days, 0) AS gold_days,
       coalesce(report_rows, 0) AS report_rows, reported_accepted,
       coalesce(report_rows, 0) > 0 AS finished
FROM load_runs r LEFT JOIN raw USING (run_id) LEFT JOIN s USING (run_id)
     LEFT JOIN g USING (run_id) LEFT JOIN q USING (run_id)
"""
