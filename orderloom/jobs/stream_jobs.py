"""Streaming jobs over the order message log.

Each job reads the log as a stream, runs until everything available is
processed (``availableNow``), and returns its final result.  Its tables and its
checkpoint are in the ``warehouse`` folder it is given, where the next command
goes on with the messages that came in since; without one they go to a new folder
of the session's shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import checked_int, month_label
from orderloom.functions.money import r2
from orderloom.jobs.message_jobs import ACCEPTED_MESSAGES, DECODED_MESSAGES
from orderloom.jobs import duck
from orderloom.operators.cleaning import LENIENT, is_valid
from orderloom.plans.warehouse import Warehouse
from orderloom.session import scratch_dir
from orderloom.sources.messages import message_stream
from orderloom.sources.tables import table_path
from orderloom.streaming import bronze, ingest, stateful


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_stream(spark, table_path(data_dir, "order_messages"))


def _warehouse(spark: SparkSession, folder: str | None, purpose: str) -> Warehouse:
    return Warehouse(spark, folder or scratch_dir(spark, purpose))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Orders accepted by the batch-of-ten stream ingest (lenient cleaning per batch of ten)."""
    wh = _warehouse(spark, warehouse, "stream-ingest")
    _run(ingest.start_ingest(wh, _messages(spark, data_dir)))
    return ingest.accepted_orders(wh)


STREAM_INGEST_SQL = f"""
WITH {ACCEPTED_MESSAGES}
SELECT src_partition, src_offset, batch_id, CAST(order_id AS INTEGER) AS order_id, city,
       {duck.r2('amount')} AS amount, status, CAST(order_date AS DATE) AS order_date,
       {duck.r2(duck.r2('amount') + ' * 1.12')} AS amount_with_tax, substr(order_date, 1, 7) AS month
FROM accepted
"""


def stream_revenue_by_day(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Running daily orders and revenue from the batch-of-ten stream ingest."""
    wh = _warehouse(spark, warehouse, "stream-revenue")
    _run(ingest.start_ingest(wh, _messages(spark, data_dir)))
    return ingest.daily_revenue(wh)


STREAM_REVENUE_BY_DAY_SQL = f"""
WITH {ACCEPTED_MESSAGES},
per_day AS (SELECT CAST(order_date AS DATE) AS order_date, count(*) AS orders,
                   sum({duck.micro(duck.r2('amount'))}) AS s FROM accepted GROUP BY 1)
SELECT order_date, orders, {duck.money_total('s')} AS revenue FROM per_day
"""


def stream_bronze_ingest(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every order message as it was sent, stored for audits and replays; unusable ones go to a dead-letter table."""
    wh = _warehouse(spark, warehouse, "stream-bronze")
    _run(bronze.start_bronze_ingest(wh, _messages(spark, data_dir)))
    return wh.table(bronze.MESSAGES).select(*bronze.MESSAGE_COLUMNS)


STREAM_BRONZE_INGEST_SQL = f"""
WITH {DECODED_MESSAGES}
SELECT src_partition, src_offset, msg_ts, order_id, CAST(order_date AS DATE) AS order_date,
       coalesce(city, '') AS city, amount, status
FROM decoded WHERE is_valid
"""


def stream_dedup_global(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The stream cleaned with one dedup over the whole log (first valid message per order)."""
    wh, table = _warehouse(spark, warehouse, "stream-dedup"), "stream_first_messages"
    _run(stateful.start_update_stream(wh, table, stateful.first_valid_per_order(_messages(spark, data_dir)), ["order_id"]))
    firsts = stateful.current_state(wh, table, ["order_id"])
    flat = firsts.select("order_id", "msg.*")
    kept = flat.where(is_valid(LENIENT)).withColumns({
        "amount": r2("amount"),
        "order_date": F.to_date("order_date", "yyyy-MM-dd"),
        "order_id": checked_int("order_id"),
    })
    return kept.select(
        "order_id", "city", "amount", "status", "order_date",
        r2(F.col("amount") * F.lit(LENIENT.tax_rate)).alias("amount_with_tax"),
        month_label("order_date").alias("month"), "src_partition", "src_offset")


STREAM_DEDUP_GLOBAL_SQL = f"""
WITH {DECODED_MESSAGES},
f AS (SELECT * FROM decoded WHERE is_valid
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY msg_ts, src_partition, src_offset) = 1)
SELECT CAST(order_id AS INTEGER) AS order_id, city, {duck.r2('amount')} AS amount, status,
       CAST(order_date AS DATE) AS order_date, {duck.r2(duck.r2('amount') + ' * 1.12')} AS amount_with_tax,
       substr(order_date, 1, 7) AS month, src_partition, src_offset
FROM f WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount >= 0 AND city IS NOT NULL
       AND status = 'completed'
"""


def stream_upsert_orders(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The latest state of every order from the stream (last valid message wins)."""
    wh, table = _warehouse(spark, warehouse, "stream-upsert"), "stream_order_states"
    _run(stateful.start_update_stream(wh, table, stateful.last_valid_per_order(_messages(spark, data_dir)), ["order_id"]))
    current = stateful.current_state(wh, table, ["order_id"])
    return current.select(
        "order_id", "msg.city", "msg.amount", "msg.status",
        F.to_date("msg.order_date", "yyyy-MM-dd").alias("order_date"),
        F.col("msg.msg_ts").alias("last_msg_ts"), "messages")


STREAM_UPSERT_ORDERS_SQL = f"""
WITH {DECODED_MESSAGES},
l AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS messages FROM decoded WHERE is_valid
      QUALIFY row_number() OVER (PARTITION BY order_id
                                 ORDER BY msg_ts DESC, src_partition DESC, src_offset DESC) = 1)
SELECT order_id, city, amount, status, CAST(order_date AS DATE) AS order_date,
       msg_ts AS last_msg_ts, messages
FROM l
"""


def stream_message_rate(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Messages, invalid messages and distinct orders per partition and UTC hour of broker time."""
    wh, table, keys = _warehouse(spark, warehouse, "stream-rate"), "stream_message_hours", ["src_partition", "msg_hour", "order_id"]
    _run(stateful.start_update_stream(wh, table, stateful.messages_per_hour(_messages(spark, data_dir)), keys))
    current = stateful.current_state(wh, table, keys)
    return current.groupBy("src_partition", "msg_hour").agg(
        F.sum("messages").cast("long").alias("messages"),
        F.sum("invalid").cast("long").alias("invalid"),
        F.count("order_id").alias("distinct_orders"))


STREAM_MESSAGE_RATE_SQL = f"""
WITH {DECODED_MESSAGES}
SELECT src_partition, date_trunc('hour', timezone('UTC', msg_ts)) AS msg_hour, count(*) AS messages,
       count(*) FILTER (WHERE NOT is_valid) AS invalid,
       count(DISTINCT order_id) FILTER (WHERE is_valid) AS distinct_orders
FROM decoded GROUP BY 1, 2
"""
