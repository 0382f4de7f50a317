"""Order messages stored as they came, for audits and replays.

Every message ends up in exactly one of two tables: ``bronze_messages``, or
``bronze_dead_letters`` if it is not an order at all.  Nothing is cleaned and no
copy is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.codec import with_decoded
from orderloom.functions.dates import month_key, try_iso_date
from orderloom.plans.warehouse import Warehouse
from orderloom.streaming.ingest import DEAD_LETTER_DDL, dead_letters
from orderloom.streaming.tables import EPOCH, start_table_stream

MESSAGES, DEAD_LETTERS = "bronze_messages", "bronze_dead_letters"
MESSAGE_COLUMNS = ["src_partition", "src_offset", "msg_ts", "order_id", "order_date", "city", "amount", "status"]
MESSAGE_DDL = """
    src_partition INT, src_offset BIGINT, msg_ts TIMESTAMP, order_id BIGINT, order_date DATE, city STRING,
    amount DOUBLE, status STRING, source_system STRING, loaded_at TIMESTAMP, epoch BIGINT, order_month INT"""
SOURCE_SYSTEM = "order_stream"


def write_messages(wh: Warehouse, batch: DataFrame, epoch: int) -> None:
    """Put one micro-batch into the two tables."""
    decoded = with_decoded(batch)
    orders = decoded.where("is_valid").withColumns({
        "order_date": try_iso_date("order_date"), "city": F.coalesce("city", F.lit("")),
        "source_system": F.lit(SOURCE_SYSTEM), "loaded_at": F.current_timestamp(), EPOCH: F.lit(epoch)})
    wh.append(MESSAGES, orders.withColumn("order_month", month_key("order_date")), sort_by=["order_date", "order_id"])
    wh.append(DEAD_LETTERS, dead_letters(decoded.where("not is_valid"), epoch))


def start_bronze_ingest(wh: Warehouse, messages: DataFrame, **trigger) -> StreamingQuery:
    """Start or continue storing messages; see ``start_table_stream`` for when it runs."""
    wh.create(MESSAGES, MESSAGE_DDL, ["order_month"])
    wh.create(DEAD_LETTERS, DEAD_LETTER_DDL, ["month"])
    return start_table_stream(wh, "bronze", messages, write_messages, [MESSAGES, DEAD_LETTERS], **trigger)
