"""Publishing order messages: JSON round trip through the decoder, offline files."""

import math
import os
import tempfile

from pyspark.sql import functions as F

from orderloom.functions.codec import with_decoded
from orderloom.jobs.extract_jobs import order_events
from orderloom.plans.publish import publish
from orderloom.sources.tables import order_extract


def test_published_messages_decode_to_the_extract_lines(spark, odd):
    extract = order_extract(spark, odd)
    events = order_events(extract)
    decoded = with_decoded(events).select("line_no", "order_id", "city", "amount", "status", "order_date")
    expected = extract.withColumn("amount", F.nanvl("amount", F.lit(None).cast("double")))
    assert decoded.exceptAll(expected).count() == 0
    assert expected.exceptAll(decoded).count() == 0


def test_nulls_are_written_not_left_out(spark):
    rows = [(1, 5, None, math.nan, None, "2026-01-01")]
    df = spark.createDataFrame(rows, "line_no BIGINT, order_id BIGINT, city STRING, amount DOUBLE, "
                                     "status STRING, order_date STRING")
    text = order_events(df).select(F.col("value").cast("string")).first()[0]
    assert '"city":null' in text and '"amount":null' in text and '"status":null' in text


def test_offline_topic_files_hold_one_message_per_line(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="orderloom-topic-"), "topic")
    events = order_events(order_extract(spark, sf001))
    publish(events, path=path)
    back = spark.read.text(path)
    assert back.count() == events.count()
    assert back.select(F.col("value").cast("binary").alias("value")).exceptAll(
        events.select("value")).count() == 0
