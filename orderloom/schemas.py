"""Schemas of the inputs and the stored layers."""

from pyspark.sql import types as T

RAW_ORDER_COLUMNS = [
    "ingest_seq", "run_id", "order_id", "customer_id", "order_date", "city",
    "amount", "status", "source_system",
]

RAW_ORDER = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("source_system", T.StringType()),
])

EXTRACT_LINE = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("order_date", T.StringType()),
])

# The fields of one order message, as the producers send them.
ORDER_EVENT = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("order_date", T.StringType()),
])

MESSAGE = T.StructType([
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

BRONZE_COLUMNS = RAW_ORDER_COLUMNS + ["loaded_at"]

SILVER_COLUMNS = [
    "order_id", "customer_id", "order_date", "city", "amount", "status",
    "amount_with_tax", "month", "loaded_at", "run_id",
]

SILVER = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("amount_with_tax", T.DoubleType()),
    T.StructField("month", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("run_id", T.LongType()),
])

GOLD_COLUMNS = [
    "order_date", "total_orders", "total_revenue", "avg_order_value",
    "calculated_at", "run_id",
]

REPORT_MEASURES = [
    "total_raw_rows", "duplicate_order_ids", "null_amount_count",
    "negative_amount_count", "null_city_count", "accepted_rows",
    "rejected_rows", "data_quality_score",
]

REPORT_COLUMNS = ["check_date"] + REPORT_MEASURES + ["calculated_at", "run_id"]

SNAPSHOT_COLUMNS = [
    "order_id", "city", "amount", "status", "order_date", "amount_with_tax",
    "month",
]
