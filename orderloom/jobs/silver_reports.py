"""Revenue reports over current silver.

Every report reads the silver history (``clean_order_versions``) through the
current-version view: per (month, order id) the row with the latest
``loaded_at``, ties to the higher run id.  Amount sums are exact (micro-units)
and rounded half to even to cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.money import micro_units, money_total
from orderloom.jobs import duck
from orderloom.operators.ranking import top_k, with_position
from orderloom.operators.revenue import revenue_summary
from orderloom.operators.versions import current_silver
from orderloom.schemas import SILVER_COLUMNS
from orderloom.sources.tables import silver_versions


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_silver(silver_versions(spark, data_dir))


def silver_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current silver: one row per (month, order id), all ten columns."""
    return _silver(spark, data_dir).select(*SILVER_COLUMNS)


SILVER_CURRENT_SQL = f"WITH {duck.CURRENT_SILVER} SELECT * FROM current_silver"


def silver_current_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest silver version per order id alone: a moved order appears once."""
    return current_silver(silver_versions(spark, data_dir), key=("order_id",)).select(*SILVER_COLUMNS)


SILVER_CURRENT_BY_ORDER_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, run_id DESC) AS rn
  FROM clean_order_versions) WHERE rn = 1
"""


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and mean order value per exact city value."""
    return revenue_summary(_silver(spark, data_dir), ["city"]).select(
        "city", "total_orders", "total_revenue", "avg_order_value")


_CITY_TOTALS = f"""
WITH {duck.CURRENT_SILVER},
city_totals AS (
  SELECT city, count(*) AS total_orders, sum({duck.micro()}) AS s
  FROM current_silver GROUP BY city)
"""

REVENUE_BY_CITY_SQL = f"""{_CITY_TOTALS}
SELECT city, total_orders, {duck.money_total('s')} AS total_revenue,
       {duck.money_mean('s', 'total_orders')} AS avg_order_value
FROM city_totals
"""


def cities_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cities ranked by revenue, highest first (ties by city), with their place."""
    by_city = revenue_by_city(spark, data_dir)
    ranked = with_position(by_city, [F.desc("total_revenue"), F.asc("city")])
    return ranked.select("place", "city", "total_orders", "total_revenue",
                         "avg_order_value").orderBy("place")


CITIES_BY_REVENUE_SQL = f"""
WITH by_city AS ({REVENUE_BY_CITY_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, city COLLATE "binary" ASC) AS INTEGER) AS place,
       city, total_orders, total_revenue, avg_order_value
FROM by_city ORDER BY place
"""


def revenue_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per (city, month), for regional trends."""
    return revenue_summary(_silver(spark, data_dir), ["city", "month"]).select(
        "city", "month", "total_orders", "total_revenue", "avg_order_value")


REVENUE_BY_CITY_MONTH_SQL = f"""
WITH {duck.CURRENT_SILVER},
t AS (SELECT city, month, count(*) AS n, sum({duck.micro()}) AS s
      FROM current_silver GROUP BY city, month)
SELECT city, month, n AS total_orders, {duck.money_total('s')} AS total_revenue,
       {duck.money_mean('s', 'n')} AS avg_order_value
FROM t
"""


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders, revenue, taxed revenue and mean order value."""
    silver = _silver(spark, data_dir)
    taxed = F.sum(micro_units("amount_with_tax")).alias("_taxed")
    out = revenue_summary(silver, ["month"], extra=[taxed])
    return out.select(
        "month", "total_orders", "total_revenue",
        money_total("_taxed").alias("total_with_tax"), "avg_order_value")


REVENUE_BY_MONTH_SQL = f"""
WITH {duck.CURRENT_SILVER},
t AS (SELECT month, count(*) AS n, sum({duck.micro()}) AS s,
             sum({duck.micro('amount_with_tax')}) AS st
      FROM current_silver GROUP BY month)
SELECT month, n AS total_orders, {duck.money_total('s')} AS total_revenue,
       {duck.money_total('st')} AS total_with_tax,
       {duck.money_mean('s', 'n')} AS avg_order_value
FROM t
"""


def revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and first/last order day per customer.

    One guest account holds a large share of all rows; the aggregation is
    partial (map-side) so that account costs one row per task in the shuffle.
    """
    return revenue_summary(
        _silver(spark, data_dir), ["customer_id"], mean_name=None,
        extra=[F.min("order_date").alias("first_order_date"),
               F.max("order_date").alias("last_order_date")],
    ).select("customer_id", "total_orders", "total_revenue", "first_order_date", "last_order_date")


REVENUE_BY_CUSTOMER_SQL = f"""
WITH {duck.CURRENT_SILVER},
t AS (SELECT customer_id, count(*) AS n, sum({duck.micro()}) AS s,
             min(order_date) AS first_order_date, max(order_date) AS last_order_date
      FROM current_silver GROUP BY customer_id)
SELECT customer_id, n AS total_orders, {duck.money_total('s')} AS total_revenue,
       first_order_date, last_order_date
FROM t
"""


def top_customers_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue, ties to the lower customer id."""
    per_customer = revenue_summary(_silver(spark, data_dir), ["customer_id"], mean_name=None)
    top = top_k(per_customer, [F.desc("total_revenue"), F.asc("customer_id")], k)
    return top.select("place", "customer_id", "total_orders", "total_revenue").orderBy("place")


TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH {duck.CURRENT_SILVER},
t AS (SELECT customer_id, count(*) AS n, sum({duck.micro()}) AS s
      FROM current_silver GROUP BY customer_id),
r AS (SELECT customer_id, n AS total_orders, {duck.money_total('s')} AS total_revenue FROM t)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id ASC) AS INTEGER) AS place,
       customer_id, total_orders, total_revenue
FROM r ORDER BY total_revenue DESC, customer_id ASC LIMIT 10
"""


QUANTILES = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))


def order_value_quantiles_by_city(spark: SparkSession, data_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amount per city.

    Pass 1: ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per
    city and per task and merges them, so memory does not grow with the orders
    of a city; every returned value is one of the city's amounts.
    Pass 2 corrects for ties: a value repeated many times has a much higher
    "amounts <= q" count than its sort position.  For each estimate it counts
    the amounts <= q and < q, finds the next smaller amount, and keeps
    whichever of the two values has its count closer to f x n.
    """
    silver = _silver(spark, data_dir).select("city", "amount")
    q = F.percentile_approx("amount", [f for _, f in QUANTILES], accuracy)
    first = silver.groupBy("city").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    first = first.select("city", "orders",
                         *[F.col("_q")[i].alias(f"_{name}") for i, (name, _) in enumerate(QUANTILES)])
    aggs = []
    for name, _ in QUANTILES:
        est = F.col(f"_{name}")
        aggs += [F.count_if(F.col("amount") <= est).alias(f"_le_{name}"),
                 F.count_if(F.col("amount") < est).alias(f"_lt_{name}"),
                 F.max(F.when(F.col("amount") < est, F.col("amount"))).alias(f"_pred_{name}")]
    counted = silver.join(first, "city").groupBy("city").agg(
        F.first("orders").alias("orders"),
        *[F.first(f"_{name}").alias(f"_{name}") for name, _ in QUANTILES], *aggs)
    picks = []
    for name, f in QUANTILES:
        target = F.col("orders") * F.lit(f)
        keep = (F.col(f"_pred_{name}").isNull()
                | (F.abs(F.col(f"_le_{name}") - target) <= F.abs(F.col(f"_lt_{name}") - target)))
        picks.append(F.when(keep, F.col(f"_{name}")).otherwise(F.col(f"_pred_{name}")).alias(name))
    return counted.select("city", "orders", *picks)


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order id: versions, months, first and last load, first and current amount.

    Copies of a version share (order_id, run_id), so versions are first
    collapsed per (order_id, run_id); the second aggregation then has one
    distinct aggregate only and no row expansion.
    """
    versions = silver_versions(spark, data_dir)
    per_version = versions.groupBy("order_id", "run_id").agg(
        F.max("month").alias("month"), F.max("loaded_at").alias("loaded_at"),
        F.max("amount").alias("amount"))
    order_key = F.struct("loaded_at", "run_id")
    return per_version.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("month").alias("months"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("amount", order_key).alias("first_amount"),
        F.max_by("amount", order_key).alias("current_amount"),
    )


ORDER_VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM clean_order_versions),
o AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at, run_id) AS up,
                row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, run_id DESC) AS down
      FROM v)
SELECT order_id, count(*) AS versions, count(DISTINCT month) AS months,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       max(CASE WHEN up = 1 THEN amount END) AS first_amount,
       max(CASE WHEN down = 1 THEN amount END) AS current_amount
FROM o GROUP BY order_id
"""


def gold_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative daily revenue from current silver: what gold would hold if rebuilt."""
    return revenue_summary(_silver(spark, data_dir), ["order_date"]).select(
        "order_date", "total_orders", "total_revenue", "avg_order_value")


GOLD_FROM_SILVER_SQL = f"""
WITH {duck.CURRENT_SILVER},
t AS (SELECT order_date, count(*) AS n, sum({duck.micro()}) AS s
      FROM current_silver GROUP BY order_date)
SELECT order_date, n AS total_orders, {duck.money_total('s')} AS total_revenue,
       {duck.money_mean('s', 'n')} AS avg_order_value
FROM t
"""


def silver_month_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose current silver rows sit in more than one month.

    Month-scoped versions keep a row in every month an order was ever written
    to, so a restated order date makes monthly reports count it twice.  One
    row per such order: how many months, the months in order, the month of the
    latest version, and the revenue counted for it across months.  Current
    silver has one row per (month, order), so an order's month list is bounded
    by the number of calendar months.
    """
    silver = _silver(spark, data_dir)
    per_order = silver.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.sort_array(F.collect_list("month")).alias("month_list"),
        F.max_by("month", F.struct("loaded_at", "run_id")).alias("latest_month"),
        F.sum(micro_units("amount")).alias("_micro"))
    return per_order.where(F.col("months") > 1).select(
        "order_id", "months", F.concat_ws(",", "month_list").alias("month_list"), "latest_month",
        money_total("_micro").alias("counted_revenue"))


SILVER_MONTH_MOVES_SQL = f"""
WITH {duck.CURRENT_SILVER},
latest AS (SELECT order_id, month AS latest_month FROM current_silver
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, run_id DESC) = 1),
t AS (SELECT order_id, count(*) AS months, string_agg(month, ',' ORDER BY month) AS month_list,
             sum({duck.micro()}) AS s
      FROM current_silver GROUP BY order_id HAVING count(*) > 1)
SELECT t.order_id, months, month_list, latest_month, {duck.money_total('s')} AS counted_revenue
FROM t JOIN latest USING (order_id)
"""


def customer_first_month_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped by the month of their first order, followed month by month.

    One row per (cohort month, order month): active customers, orders and
    revenue.  Rows are first reduced to one row per (customer, month) with a
    partial aggregation, so even a customer holding a large share of all
    orders contributes a handful of rows to the cohort window.
    """
    silver = _silver(spark, data_dir)
    per_customer_month = silver.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum(micro_units("amount")).alias("_micro"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = per_customer_month.withColumn("cohort_month", first)
    out = cohorts.groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_orders").alias("orders"),
        F.sum("_micro").alias("_micro"))
    return out.select("cohort_month", "month", "customers", "orders",
                      money_total("_micro").alias("revenue"))


CUSTOMER_FIRST_MONTH_COHORTS_SQL = f"""
WITH {duck.CURRENT_SILVER},
cm AS (SELECT customer_id, month, count(*) AS n, sum({duck.micro()}) AS s
       FROM current_silver GROUP BY customer_id, month),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM cm),
t AS (SELECT cohort_month, month, count(*) AS customers, sum(n) AS orders, sum(s) AS s
      FROM c GROUP BY cohort_month, month)
SELECT cohort_month, month, customers, orders, {duck.money_total('s')} AS revenue FROM t
"""
