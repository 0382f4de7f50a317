"""Batch jobs over the stored order message log (``order_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.codec import with_decoded
from orderloom.operators.cleaning import LENIENT, is_valid
from orderloom.operators.message_batches import (
    BATCH_KEY, assign_batches, with_batch_sizes,
)
from orderloom.sources.tables import order_messages

DECODED_COLUMNS = [
    "src_partition", "src_offset", "is_valid", "order_id", "city", "amount", "status", "order_date",
]


def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message bytes to typed order records, with ``is_valid`` marking unusable messages."""
    return with_decoded(order_messages(spark, data_dir)).select(*DECODED_COLUMNS)


# DuckDB's JSON reader is stricter than Spark's about some malformed texts, so the
# decoding reference checks structure and types explicitly.
DECODED_MESSAGES = """
d AS (
  SELECT src_partition, src_offset, msg_ts, decode(value) AS txt FROM order_messages),
j AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM d),
t AS (
  SELECT *,
    json_type(obj, '$.order_id') AS oid_type,
    json_extract_string(obj, '$.order_date') AS od_text,
    json_type(obj, '$.order_date') AS od_type
  FROM j),
v AS (
  SELECT *,
    coalesce(oid_type IN ('BIGINT', 'UBIGINT')
             AND od_type = 'VARCHAR'
             AND regexp_full_match(od_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(od_text, '%Y-%m-%d') IS NOT NULL, false) AS is_valid
  FROM t),
decoded AS (
  SELECT src_partition, src_offset, msg_ts, is_valid,
    CASE WHEN is_valid THEN CAST(json_extract(obj, '$.order_id') AS BIGINT) END AS order_id,
    CASE WHEN is_valid AND json_type(obj, '$.city') = 'VARCHAR'
         THEN json_extract_string(obj, '$.city') END AS city,
    CASE WHEN is_valid AND json_type(obj, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(obj, '$.amount') AS DOUBLE) END AS amount,
    CASE WHEN is_valid AND json_type(obj, '$.status') = 'VARCHAR'
         THEN json_extract_string(obj, '$.status') END AS status,
    CASE WHEN is_valid THEN od_text END AS order_date
  FROM v)
"""

DECODE_ORDER_MESSAGES_SQL = f"""
WITH {DECODED_MESSAGES}
SELECT src_partition, src_offset, is_valid, order_id, city, amount, status, order_date FROM decoded
"""


def stream_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's consumer batch of ten: batch id, slot and batch size."""
    batched = with_batch_sizes(assign_batches(order_messages(spark, data_dir)))
    return batched.select("src_partition", "src_offset", "batch_id", "slot", "batch_size")


STREAM_BATCHES_SQL = """
SELECT src_partition, src_offset, src_offset // 10 AS batch_id, CAST(src_offset % 10 AS INTEGER) AS slot,
       CAST(count(*) OVER (PARTITION BY src_partition, src_offset // 10) AS INTEGER) AS batch_size
FROM order_messages
"""


def stream_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch of ten: messages received, invalid messages and orders written."""
    # Dealt by batch once; finding first copies and counting both keep to that.
    decoded = assign_batches(with_decoded(order_messages(spark, data_dir))).repartition(*BATCH_KEY)
    copy = F.row_number().over(Window.partitionBy(*BATCH_KEY, "is_valid", "order_id").orderBy("src_offset"))
    written = F.col("is_valid") & (F.col("_copy") == 1) & is_valid(LENIENT)
    return decoded.withColumn("_copy", copy).groupBy(*BATCH_KEY).agg(
        F.count(F.lit(1)).alias("received"), F.count_if(~F.col("is_valid")).alias("invalid"),
        F.count_if(written).alias("written"))


ACCEPTED_MESSAGES = f"""
{DECODED_MESSAGES},
b AS (SELECT *, src_offset // 10 AS batch_id FROM decoded),
f AS (SELECT * FROM b WHERE is_valid
      QUALIFY row_number() OVER (PARTITION BY src_partition, batch_id, order_id ORDER BY src_offset) = 1),
accepted AS (SELECT * FROM f WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount >= 0
             AND city IS NOT NULL AND status = 'completed')
"""

STREAM_BATCH_COUNTS_SQL = f"""
WITH {ACCEPTED_MESSAGES},
r AS (SELECT src_partition, batch_id, count(*) AS received,
             count(*) FILTER (WHERE NOT is_valid) AS invalid FROM b GROUP BY ALL),
w AS (SELECT src_partition, batch_id, count(*) AS written FROM accepted GROUP BY ALL)
SELECT r.src_partition, r.batch_id, received, invalid, coalesce(written, 0) AS written
FROM r LEFT JOIN w USING (src_partition, batch_id)
"""


def quarantine_causes(decoded: DataFrame, value: str = "value") -> DataFrame:
    """Add ``cause`` to messages that could not be used (null for usable ones).

    The first matching cause wins: 'empty', 'malformed_json', 'not_an_object',
    'missing_order_id', 'bad_order_id', else 'bad_order_date'.  The JSON is
    parsed into Spark's VARIANT type to tell the cases apart.
    """
    text = F.col(value).cast("string")
    doc = F.try_parse_json(text)
    order_id_type = F.schema_of_variant(F.variant_get(doc, "$.order_id", "variant"))
    cause = (F.when(F.col("is_valid"), F.lit(None).cast("string"))
             .when(F.coalesce(F.trim(text), F.lit("")) == "", "empty")
             .when(doc.isNull(), "malformed_json")
             .when(~F.schema_of_variant(doc).startswith("OBJECT"), "not_an_object")
             .when(order_id_type.isNull() | (order_id_type == "VOID"), "missing_order_id")
             .when((order_id_type != "BIGINT")
                   | ~F.try_variant_get(doc, "$.order_id", "bigint").between(-(1 << 31), (1 << 31) - 1), "bad_order_id")
             .otherwise("bad_order_date"))
    return decoded.withColumn("cause", cause)


def stream_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable messages per log partition and cause, with their offset range, to triage producers."""
    messages = quarantine_causes(with_decoded(order_messages(spark, data_dir)))
    return (messages.where(F.col("cause").isNotNull())
            .groupBy("src_partition", "cause")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("src_offset").alias("first_offset"),
                 F.max("src_offset").alias("last_offset")))


STREAM_QUARANTINE_SUMMARY_SQL = f"""
WITH {DECODED_MESSAGES},
raw AS (SELECT src_partition, src_offset, decode(value) AS txt FROM order_messages),
c AS (
  SELECT r.src_partition, r.src_offset,
    CASE WHEN trim(coalesce(r.txt, '')) = '' THEN 'empty'
         WHEN NOT json_valid(r.txt) THEN 'malformed_json'
         WHEN json_type(r.txt) <> 'OBJECT' THEN 'not_an_object'
         WHEN json_type(r.txt, '$.order_id') IS NULL OR json_type(r.txt, '$.order_id') = 'NULL'
              THEN 'missing_order_id'
         WHEN json_type(r.txt, '$.order_id') NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_order_id'
         ELSE 'bad_order_date' END AS cause
  FROM raw r JOIN decoded d USING (src_partition, src_offset)
  WHERE NOT d.is_valid)
SELECT src_partition, cause, count(*) AS messages, min(src_offset) AS first_offset,
       max(src_offset) AS last_offset
FROM c GROUP BY src_partition, cause
"""


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's distinct statuses in the order of their first message, with how long each lasted.

    Messages are first reduced to one row per order and status, so re-sent copies of a busy order
    never meet in one task.
    """
    decoded = with_decoded(order_messages(spark, data_dir)).where("is_valid and status is not null")
    first = (decoded.groupBy("order_id", "status")
             .agg(F.min(F.struct("msg_ts", "src_partition", "src_offset")).alias("first")))
    in_order = Window.partitionBy("order_id").orderBy("first")
    return first.select(
        F.col("order_id").cast("long").alias("order_id"), F.row_number().over(in_order).alias("place"), "status",
        F.col("first.msg_ts").alias("started_at"), F.lead("first.msg_ts").over(in_order).alias("ended_at"),
    ).withColumn("lasted_seconds", (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6))


ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH {DECODED_MESSAGES},
f AS (SELECT * FROM decoded WHERE is_valid AND status IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id, status ORDER BY msg_ts NULLS FIRST, src_partition, src_offset) = 1),
p AS (SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS place, status, msg_ts AS started_at,
             lead(msg_ts) OVER w AS ended_at
      FROM f WINDOW w AS (PARTITION BY order_id ORDER BY msg_ts NULLS FIRST, src_partition, src_offset))
SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS lasted_seconds FROM p
"""
