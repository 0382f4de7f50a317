"""The consumer's batches of ten messages, reproduced exactly from a stored log.

Within a log partition offsets are gap-free from 0, so the n-th batch of ten
is simply ``src_offset div 10``.  Cleaning and dedup are scoped to one batch:
copies of an order in different batches both survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import checked_int, month_label, parse_iso_date
from orderloom.functions.money import r2
from orderloom.operators.cleaning import LENIENT, is_valid
from orderloom.operators.dedup import keep_first

BATCH_SIZE = 10
BATCH_KEY = ["src_partition", "batch_id"]

STREAM_OUTPUT_COLUMNS = [
    "order_id", "city", "amount", "status", "order_date", "amount_with_tax", "month",
]


def assign_batches(messages: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Add ``batch_id`` and ``slot`` from the offset."""
    return messages.withColumns({
        "batch_id": F.floor(F.col("src_offset") / F.lit(size)).cast("long"),
        "slot": F.pmod(F.col("src_offset"), F.lit(size)).cast("int"),
    })


def with_batch_sizes(batched: DataFrame) -> DataFrame:
    """Messages sharing the batch (at most ``size`` rows per window partition)."""
    return batched.withColumn(
        "batch_size", F.count(F.lit(1)).over(Window.partitionBy(*BATCH_KEY)).cast("int"))


def stream_accepted(decoded: DataFrame, scope=BATCH_KEY, order=("src_offset",)) -> DataFrame:
    """Valid messages deduplicated within ``scope`` and leniently cleaned.

    Returns the message position columns plus the cleaned order columns.
    """
    valid = decoded.where(F.col("is_valid"))
    return clean_messages(keep_first(valid, [*scope, "order_id"], list(order)))


def clean_messages(firsts: DataFrame) -> DataFrame:
    """Lenient rules and derived columns for already deduplicated valid messages."""
    kept = firsts.where(is_valid(LENIENT))
    out = kept.withColumns({
        "amount": r2("amount"),
        "order_date": parse_iso_date("order_date"),
        "order_id": checked_int("order_id"),
    })
    return out.withColumns({
        "amount_with_tax": r2(F.col("amount") * F.lit(LENIENT.tax_rate)),
        "month": month_label("order_date"),
    })
