"""Stateful stream aggregations kept in Spark's state store.

Each job is one streaming aggregation in update mode: the state store holds
one entry per key and survives restarts through the query checkpoint; every
micro-batch appends the keys it changed to a table of the warehouse.  As in the
other layers, the newest version of a key is the current one, and compaction
drops the others from time to time.

* ``first_valid_per_order``  - the first valid message of every order id
  (by broker time, partition, offset), with no expiry: a re-sent order is
  written once however late it comes.
* ``last_valid_per_order``   - the last valid message of every order id and
  its message count: the current state of each order (upserts).
* ``messages_per_hour``      - message and invalid counts per partition, UTC
  hour and order id; no watermark, so late messages are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.codec import EVENT_FIELDS, with_decoded
from orderloom.functions.dates import hour_utc
from orderloom.operators.dedup import latest_version
from orderloom.plans.warehouse import Warehouse
from orderloom.streaming.tables import EPOCH, start_table_stream

#: Parts of a state table that are compacted on their own.
BUCKETS = 16

_MESSAGE_KEY = ["msg_ts", "src_partition", "src_offset"]


def _message_struct() -> F.Column:
    fields = [f for f in EVENT_FIELDS if f != "order_id"]
    return F.struct(*_MESSAGE_KEY, *fields)


def first_valid_per_order(messages: DataFrame) -> DataFrame:
    valid = with_decoded(messages).where(F.col("is_valid"))
    return valid.groupBy("order_id").agg(F.min(_message_struct()).alias("msg"))


def last_valid_per_order(messages: DataFrame) -> DataFrame:
    valid = with_decoded(messages).where(F.col("is_valid"))
    return valid.groupBy("order_id").agg(F.max(_message_struct()).alias("msg"),
                                         F.count(F.lit(1)).alias("messages"))


def messages_per_hour(messages: DataFrame) -> DataFrame:
    decoded = with_decoded(messages).withColumn("msg_hour", hour_utc("msg_ts"))
    return decoded.groupBy("src_partition", "msg_hour", "order_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("is_valid")).alias("invalid"))


def start_update_stream(wh: Warehouse, table: str, aggregated: DataFrame, keys: list[str],
                        compact_every: int = 100, **trigger) -> StreamingQuery:
    """Run an update-mode aggregation, or continue it, and keep each key's newest row in ``table``.

    Every ``compact_every`` micro-batches old versions are dropped, which keeps reads of the
    current state bounded on long-running streams.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aggregated.schema)
    wh.create(table, f"{columns}, {EPOCH} BIGINT, bucket INT", ["bucket"])

    def write(here: Warehouse, changed: DataFrame, epoch: int) -> None:
        here.append(table, changed.withColumns({EPOCH: F.lit(epoch), "bucket": F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")}))
        if (epoch + 1) % compact_every == 0:
            here.compact(table, keys, [F.desc(EPOCH)])

    # A repeated micro-batch appends the same versions again, which readers do not see.
    return start_table_stream(wh, table, aggregated, write, [table], output_mode="update", clear_repeated=False, **trigger)


def current_state(wh: Warehouse, table: str, keys: list[str]) -> DataFrame:
    """The newest row of every key."""
    return latest_version(wh.table(table), keys, [F.desc(EPOCH)]).drop(EPOCH, "bucket")
