"""Continuous ingest of the message log in the consumer's batches of ten.

Batches of ten are defined by offsets (``src_offset div 10`` per partition),
not by Spark's micro-batches, so a batch of ten may straddle two
micro-batches.  Each micro-batch is processed together with the messages of
batches of ten that are still open (fewer than ten messages seen).  With in-order
delivery per partition (Kafka's guarantee) at most one batch per partition is
open at any time, so about ten rows per partition are carried over, however long
the stream runs.

The stream fills these tables of the warehouse:

* ``stream_orders``        - leniently cleaned orders (dedup within the batch of ten), by order month,
* ``stream_dead_letters``  - messages that cannot be stored, with partition, offset and raw value,
* ``stream_batches``       - messages received, invalid and written per batch of ten, once it is complete,
* ``stream_open_messages`` - the messages of open batches,
* ``stream_daily_revenue`` - what each micro-batch adds to the orders and revenue of a day.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.codec import with_decoded
from orderloom.functions.dates import fits_int, month_label, utc_date
from orderloom.functions.money import micro_units, money_total
from orderloom.operators.cleaning import LENIENT, is_valid
from orderloom.operators.dedup import keep_first
from orderloom.operators.message_batches import BATCH_KEY, BATCH_SIZE, assign_batches, clean_messages
from orderloom.plans.warehouse import Warehouse
from orderloom.streaming.tables import EPOCH, start_table_stream

log = logging.getLogger(__name__)

ACCEPTED_COLUMNS = [
    "src_partition", "src_offset", "batch_id", "order_id", "city", "amount", "status",
    "order_date", "amount_with_tax", "month",
]

DEAD_LETTER_DDL = "src_partition INT, src_offset BIGINT, msg_ts TIMESTAMP, value BINARY, epoch BIGINT, month STRING"

STREAM_DDL = {
    "stream_orders": """
        src_partition INT, src_offset BIGINT, batch_id BIGINT, order_id INT, city STRING, amount DOUBLE,
        status STRING, order_date DATE, amount_with_tax DOUBLE, epoch BIGINT, month STRING""",
    "stream_dead_letters": DEAD_LETTER_DDL,
    "stream_batches": """
        src_partition INT, batch_id BIGINT, received BIGINT, invalid BIGINT, written BIGINT, epoch BIGINT, month STRING""",
    "stream_daily_revenue": "order_date DATE, orders BIGINT, micro DECIMAL(38,0), epoch BIGINT, month STRING",
}
OPEN_MESSAGES = "stream_open_messages"
OPEN_DDL = """
    src_partition INT, src_offset BIGINT, msg_ts TIMESTAMP, batch_id BIGINT, order_id BIGINT, is_valid BOOLEAN,
    written BOOLEAN, epoch BIGINT, slot INT"""
_OPEN_COLUMNS = ["src_partition", "src_offset", "msg_ts", "batch_id", "order_id", "is_valid", "written"]


def provision(wh: Warehouse) -> Warehouse:
    """Create the stream's tables if absent."""
    for table, ddl in STREAM_DDL.items():
        wh.create(table, ddl, ["month"])
    wh.create(OPEN_MESSAGES, OPEN_DDL, ["slot"])
    return wh


def dead_letters(messages: DataFrame, epoch: int) -> DataFrame:
    """Messages as the dead-letter tables store them."""
    return messages.select("src_partition", "src_offset", "msg_ts", "value", F.lit(epoch).alias(EPOCH),
                           month_label(utc_date("msg_ts")).alias("month"))


def open_messages(wh: Warehouse, epoch: int) -> DataFrame:
    """The messages of batches of ten that were open after a micro-batch.

    Two micro-batches take turns in two partitions, so the table does not grow, and a
    repeated micro-batch still finds what the one before it left.
    """
    return wh.table(OPEN_MESSAGES).where((F.col("slot") == epoch % 2) & (F.col(EPOCH) == epoch)).select(*_OPEN_COLUMNS)


def _batch_counts(messages: DataFrame) -> DataFrame:
    return messages.groupBy(*BATCH_KEY).agg(
        F.count(F.lit(1)).alias("received"), F.count_if(~F.col("is_valid")).alias("invalid"),
        F.count_if("written").alias("written"), month_label(utc_date(F.max("msg_ts"))).alias("month"))


def write_orders(wh: Warehouse, batch: DataFrame, epoch: int) -> None:
    """Put one micro-batch of messages into the stream's tables."""
    decoded = assign_batches(with_decoded(batch))
    payload = [c for c in decoded.columns if c not in _OPEN_COLUMNS]
    carried = open_messages(wh, epoch - 1).select(
        *_OPEN_COLUMNS, *[F.lit(None).cast(decoded.schema[c].dataType).alias(c) for c in payload], F.lit(False).alias("_new"))
    rows = carried.unionByName(decoded.withColumns({"written": F.lit(None).cast("boolean"), "_new": F.lit(True)}))
    # One shuffle: every window below is keyed by (partition, batch of ten) or finer.
    rows = rows.repartition(*BATCH_KEY)
    # A message delivered again after a rewind keeps its first sighting.
    rows = keep_first(rows, [*BATCH_KEY, "src_offset"], [F.col("_new")])
    of_order = Window.partitionBy(*BATCH_KEY, "order_id").orderBy("src_offset")
    first = F.col("is_valid") & (F.row_number().over(of_order) == 1)
    rows = rows.withColumns({
        "_size": F.count(F.lit(1)).over(Window.partitionBy(*BATCH_KEY)),
        "written": F.coalesce("written", first & is_valid(LENIENT) & fits_int("order_id"), F.lit(False)),
    }).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new, number = F.col("_new"), F.lit(epoch).alias(EPOCH)
        accepted = clean_messages(rows.where(new & F.col("written")))
        wh.append("stream_orders", accepted.select(*ACCEPTED_COLUMNS, number), sort_by=["order_date", "city"])
        per_day = accepted.groupBy("order_date").agg(
            F.count(F.lit(1)).alias("orders"), F.sum(micro_units("amount")).cast("decimal(38,0)").alias("micro"))
        wh.append("stream_daily_revenue", per_day.select("*", number, month_label("order_date").alias("month")))
        unusable = ~F.col("is_valid") | ~fits_int("order_id")
        wh.append("stream_dead_letters", dead_letters(rows.where(new & unusable), epoch))
        wh.append("stream_batches", _batch_counts(rows.where(F.col("_size") >= BATCH_SIZE)).withColumn(EPOCH, number))
        wh.replace_partitions(OPEN_MESSAGES, rows.where(F.col("_size") < BATCH_SIZE).select(
            *_OPEN_COLUMNS, number, F.lit(epoch % 2).alias("slot")))
        seen = rows.agg(F.count_if(new).alias("n"), F.count_if(new & F.col("written")).alias("written")).first()
        log.info("micro-batch %s: received %s, written %s", epoch, seen.n, seen.written)
    finally:
        rows.unpersist()


def start_ingest(wh: Warehouse, messages: DataFrame, **trigger) -> StreamingQuery:
    """Start or continue the ingest; see ``start_table_stream`` for when it runs."""
    return start_table_stream(provision(wh), "orders", messages, write_orders, list(STREAM_DDL), **trigger)


def accepted_orders(wh: Warehouse) -> DataFrame:
    """Every accepted order written so far."""
    return wh.table("stream_orders").select(*ACCEPTED_COLUMNS)


def batch_log(wh: Warehouse) -> DataFrame:
    """Messages received, invalid and written per batch of ten, complete batches and open ones."""
    latest = wh.table(OPEN_MESSAGES).agg(F.max(EPOCH)).first()[0]
    columns = [*BATCH_KEY, "received", "invalid", "written"]
    done = wh.table("stream_batches").select(*columns)
    if latest is None:
        return done
    # A batch that has since been completed is in the table.
    return done.unionByName(_batch_counts(open_messages(wh, latest)).select(*columns).join(done, BATCH_KEY, "left_anti"))


def daily_revenue(wh: Warehouse) -> DataFrame:
    """The running totals: orders and revenue per order day."""
    return wh.table("stream_daily_revenue").groupBy("order_date").agg(
        F.sum("orders").alias("orders"), money_total(F.sum("micro")).alias("revenue"))
