"""Jobs over the full-refresh extract (``order_extract``), lenient profile.

The extract carries the date as 'yyyy-MM-dd' text and has no customer id.
Arrival order is ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.codec import encode_value
from orderloom.jobs import duck
from orderloom.operators.cleaning import LENIENT, clean_extract, lenient_kept
from orderloom.operators.quality import quality_measures
from orderloom.operators.revenue import revenue_summary
from orderloom.plans.publish import publish
from orderloom.session import scratch_dir
from orderloom.sources.tables import order_extract

CLEAN_LENIENT_COLUMNS = [
    "line_no", "order_id", "city", "amount", "status", "order_date", "amount_with_tax", "month",
]


def clean_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract cleaned with the lenient profile (zero amounts and '' cities stay)."""
    return clean_extract(order_extract(spark, data_dir)).select(*CLEAN_LENIENT_COLUMNS)


_LENIENT_KEPT = """
SELECT * FROM order_extract
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1
"""

_LENIENT_VALID = """
amount IS NOT NULL AND NOT isnan(amount) AND amount >= 0 AND city IS NOT NULL
AND status = 'completed'
"""

CLEAN_LENIENT_SQL = f"""
WITH f AS ({_LENIENT_KEPT}),
k AS (SELECT line_no, CAST(order_id AS INTEGER) AS order_id, city, {duck.r2('amount')} AS amount,
             status, CAST(strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date
      FROM f WHERE {_LENIENT_VALID})
SELECT *, {duck.r2('amount * 1.12')} AS amount_with_tax, strftime(order_date, '%Y-%m') AS month FROM k
"""


def extract_revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per city over the leniently cleaned extract ('' is a city here)."""
    kept = lenient_kept(order_extract(spark, data_dir))
    return revenue_summary(kept, ["city"]).select(
        "city", "total_orders", "total_revenue", "avg_order_value")


EXTRACT_REVENUE_BY_CITY_SQL = f"""
WITH f AS ({_LENIENT_KEPT}),
k AS (SELECT city, {duck.r2('amount')} AS amount FROM f WHERE {_LENIENT_VALID}),
t AS (SELECT city, count(*) AS n, sum({duck.micro()}) AS s FROM k GROUP BY city)
SELECT city, n AS total_orders, {duck.money_total('s')} AS total_revenue,
       {duck.money_mean('s', 'n')} AS avg_order_value
FROM t
"""


def extract_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, duplicates, accepted and rejected by lenient cleaning, and the score."""
    measures = quality_measures(order_extract(spark, data_dir), profile=LENIENT, order_col="line_no")
    return measures.select(
        F.col("total_raw_rows").alias("rows_in"), F.col("duplicate_order_ids").alias("duplicates"),
        F.col("accepted_rows").alias("accepted"), F.col("rejected_rows").alias("rejected"),
        F.col("data_quality_score").alias("score"))


EXTRACT_ROW_ACCOUNTING_SQL = f"""
WITH f AS (SELECT *, line_no = min(line_no) OVER (PARTITION BY order_id) AS is_first
           FROM order_extract),
c AS (SELECT count(*) AS rows_in, count(*) FILTER (WHERE NOT is_first) AS duplicates,
             count(*) FILTER (WHERE is_first AND coalesce({_LENIENT_VALID}, false)) AS accepted
      FROM f)
SELECT rows_in, duplicates, accepted, rows_in - accepted AS rejected,
       {duck.score('accepted', 'rows_in')} AS score
FROM c
"""


def order_events(extract: DataFrame) -> DataFrame:
    """One JSON message per extract line: (line_no, value) with explicit nulls."""
    return extract.select("line_no", encode_value().alias("value"))


def publish_order_events(spark: SparkSession, data_dir: str, path: str | None = None,
                         kafka_options: dict | None = None) -> DataFrame:
    """Every extract line published as a JSON order message; returns (line_no, value bytes).

    With ``kafka_options`` the messages go to the orders topic; otherwise to
    JSON-lines files under ``path`` (by default a new folder of the session's
    shared checkpoint location), one message per line in line order.
    """
    events = order_events(order_extract(spark, data_dir))
    if kafka_options is None and path is None:
        path = scratch_dir(spark, "order-events")
    publish(events, path=path, kafka_options=kafka_options)
    return events
