"""Reports that explain and project monthly revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_label, utc_date
from orderloom.functions.money import MICRO, micro_units
from orderloom.jobs import duck
from orderloom.operators.versions import current_silver
from orderloom.sources.tables import silver_versions

BRIDGE = ["won", "returned", "grown", "shrunk", "lost"]


def _units(micro: str) -> Column:
    return (F.coalesce(F.col(micro), F.lit(0)) / F.lit(MICRO)).cast("double").alias(micro)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue, and its change by customers won, returned, lost, and buying more or less."""
    first_day = F.to_date(F.concat("month", F.lit("-01")))
    monthly = (current_silver(silver_versions(spark, data_dir)).groupBy("customer_id", first_day.alias("month"))
               .agg(F.coalesce(F.sum(micro_units("amount")), F.lit(0)).cast("decimal(38,0)").alias("revenue")))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    before = F.lag(F.struct("month", "revenue")).over(by_month)
    rows = monthly.withColumns({"before": before, "next": F.lead("month").over(by_month)})
    follows = F.col("before.month") == F.add_months("month", -1)
    change = F.col("revenue") - F.col("before.revenue")
    none = F.lit(0).cast("decimal(38,0)")
    here = rows.select("month", "revenue", *[F.when(when, value).otherwise(none).alias(name) for name, when, value in (
        ("won", F.col("before").isNull(), F.col("revenue")), ("returned", ~follows, F.col("revenue")),
        ("grown", follows & (change > 0), change), ("shrunk", follows & (change < 0), change))], none.alias("lost"))
    last = monthly.agg(F.min("month").alias("low"), F.max("month").alias("high")).first()
    after = F.add_months("month", 1)
    gone = rows.where((F.col("next").isNull() | (F.col("next") > after)) & (F.col("month") < F.lit(last.high))).select(
        after.alias("month"), none.alias("revenue"), *[none.alias(b) for b in BRIDGE[:4]], (-F.col("revenue")).alias("lost"))
    parts = here.unionByName(gone).groupBy("month").agg(*[F.sum(c).alias(c) for c in ("revenue", *BRIDGE)])
    calendar = spark.range(1 if last.low else 0).select(
        F.explode(F.sequence(F.lit(last.low).cast("date"), F.lit(last.high).cast("date"), F.expr("interval 1 month"))).alias("month"))
    return calendar.join(parts, "month", "left").select(month_label("month").alias("month"), *[_units(c) for c in ("revenue", *BRIDGE)])


REVENUE_BRIDGE_SQL = f"""
WITH {duck.CURRENT_SILVER},
p AS (SELECT customer_id, CAST(month || '-01' AS DATE) AS month, sum({duck.micro()}) AS m FROM current_silver GROUP BY 1, 2),
c AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM p),
f AS (SELECT customer_id, min(month) AS first FROM p GROUP BY 1),
x AS (SELECT c.month, customer_id, first, (SELECT sum(m) FROM p WHERE p.customer_id = f.customer_id AND p.month = c.month) AS now,
             (SELECT sum(m) FROM p WHERE p.customer_id = f.customer_id AND p.month = c.month - INTERVAL 1 MONTH) AS prior
      FROM c LEFT JOIN f ON true)
SELECT strftime(month, '%Y-%m') AS month, CAST(coalesce(sum(now), 0) AS DOUBLE) / 1000000 AS revenue,
       CAST(coalesce(sum(now) FILTER (WHERE month = first), 0) AS DOUBLE) / 1000000 AS won,
       CAST(coalesce(sum(now) FILTER (WHERE month > first AND prior IS NULL), 0) AS DOUBLE) / 1000000 AS returned,
       CAST(coalesce(sum(now - prior) FILTER (WHERE now > prior), 0) AS DOUBLE) / 1000000 AS grown,
       CAST(coalesce(sum(now - prior) FILTER (WHERE now < prior), 0) AS DOUBLE) / 1000000 AS shrunk,
       CAST(coalesce(-sum(prior) FILTER (WHERE now IS NULL), 0) AS DOUBLE) / 1000000 AS lost
FROM x GROUP BY 1
"""


def expected_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each order month will finally bring in, from how much earlier months still grew at that age.

    Revenue is followed over the calendar months after the order month, up to the last one that
    is over.  Months that are as old as any keep what they have.
    """
    versions = silver_versions(spark, data_dir)
    loaded, ordered = F.trunc(utc_date("loaded_at"), "month"), F.to_date(F.concat("month", F.lit("-01")))
    newest = versions.agg(F.max(loaded)).first()[0]
    last = F.add_months(F.lit(newest).cast("date"), -1)
    age = F.greatest(F.months_between(loaded, ordered).cast("int"), F.lit(0))
    full_age = F.months_between(last, ordered).cast("int")
    rows = versions.withColumns({"age": age, "age_months": full_age}).where("age_months >= 0")
    latest = rows.where("age <= age_months").groupBy("month", "order_id", "age").agg(
        F.max_by(F.coalesce(micro_units("amount"), F.lit(0)), F.struct("loaded_at", "run_id")).alias("micro"))
    before = F.lag("micro").over(Window.partitionBy("month", "order_id").orderBy("age"))
    steps = latest.withColumn("change", F.col("micro") - F.coalesce(before, F.lit(0))).groupBy("month", "age").agg(F.sum("change").alias("change"))
    ages = rows.groupBy("month").agg(F.max("age_months").alias("age_months"))
    by_age = Window.partitionBy("month").orderBy("age")
    known = (ages.withColumn("age", F.explode(F.sequence(F.lit(0), "age_months"))).join(steps, ["month", "age"], "left")
             .withColumn("revenue", F.coalesce(F.sum("change").over(by_age), F.lit(0)) / F.lit(MICRO))
             .withColumn("next", F.lead("revenue").over(by_age)))
    # A row per age, so one task can multiply them up from the oldest.
    growth = known.where("next IS NOT NULL").groupBy("age").agg(F.sum("next").cast("double").alias("later"), F.sum("revenue").cast("double").alias("then"))
    still = growth.withColumn("factor", F.when(F.col("then") != 0, F.try_divide("later", "then")).otherwise(1.0)).select(
        F.col("age").alias("age_months"), F.product("factor").over(Window.orderBy(F.desc("age"))).alias("factor"))
    now = known.where("age = age_months").select("month", "age_months", F.col("revenue").cast("double").alias("revenue_to_date"))
    return now.join(still, "age_months", "left").select(
        "month", "age_months", "revenue_to_date", (F.col("revenue_to_date") * F.coalesce("factor", F.lit(1.0))).alias("expected_revenue"))


#: The last digits may differ: factors are multiplied in another order.
EXPECTED_REVENUE_SQL = f"""
WITH v AS (SELECT DISTINCT month, order_id, run_id, loaded_at, amount, CAST(date_trunc('month', {duck.utc_date('loaded_at')}) AS DATE) AS loaded
           FROM clean_order_versions),
l AS (SELECT max(loaded) - INTERVAL 1 MONTH AS last FROM v),
o AS (SELECT DISTINCT month, CAST(month || '-01' AS DATE) AS first, datediff('month', CAST(month || '-01' AS DATE), last) AS age_months FROM v, l
      WHERE CAST(month || '-01' AS DATE) <= last),
k AS (SELECT *, unnest(range(0, age_months + 1)) AS a FROM o),
c AS (SELECT k.month, k.age_months, k.a, amount FROM k LEFT JOIN v ON v.month = k.month AND v.loaded <= k.first + to_months(CAST(k.a AS INTEGER))
      QUALIFY row_number() OVER (PARTITION BY k.month, a, order_id ORDER BY loaded_at DESC, run_id DESC) = 1),
r AS (SELECT month, age_months, a, coalesce(sum(amount), 0) AS revenue FROM c GROUP BY ALL),
g AS (SELECT a, CASE WHEN sum(revenue) = 0 THEN 1 ELSE sum(next) / sum(revenue) END AS growth
      FROM (SELECT *, lead(revenue) OVER (PARTITION BY month ORDER BY a) AS next FROM r) WHERE next IS NOT NULL GROUP BY a)
SELECT month, CAST(age_months AS INTEGER) AS age_months, revenue AS revenue_to_date,
       revenue * coalesce((SELECT product(growth) FROM g WHERE g.a >= r.age_months), 1) AS expected_revenue
FROM r WHERE a = age_months
"""
