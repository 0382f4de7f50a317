"""Publishing order messages to the orders topic, or offline to JSON-lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.sources.messages import TOPIC


def publish(events: DataFrame, path: str | None = None, kafka_options: dict | None = None,
            key_col: str = "line_no") -> None:
    """Send (key, value) messages: to Kafka with ``kafka_options``, else as text files.

    Offline, every line of the files under ``path`` is one message value
    (UTF-8 JSON), in key order within each file; like a topic, publishing
    again adds files and never removes earlier ones.
    """
    if kafka_options is not None:
        (events.select(F.col(key_col).cast("string").alias("key"), F.col("value"))
         .write.format("kafka").option("topic", TOPIC).options(**kafka_options).save())
        return
    (events.repartitionByRange(key_col).sortWithinPartitions(key_col)
     .select(F.col("value").cast("string").alias("value"))
     .write.mode("append").text(path))


def publish_stream(events: DataFrame, checkpoint: str, path: str | None = None,
                   kafka_options: dict | None = None, key_col: str = "line_no"):
    """Publish a streaming frame of messages continuously; returns the running query."""
    if kafka_options is not None:
        out = events.select(F.col(key_col).cast("string").alias("key"), F.col("value"))
        return (out.writeStream.format("kafka").option("topic", TOPIC).options(**kafka_options)
                .option("checkpointLocation", checkpoint).start())
    out = events.select(F.col("value").cast("string").alias("value"))
    return (out.writeStream.format("text").option("path", path)
            .option("checkpointLocation", checkpoint).start())
