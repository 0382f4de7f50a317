"""The order message log, as a stored table or as a live stream.

A message has a log partition, an offset that is gap-free from 0 within the
partition, a broker timestamp and UTF-8 JSON bytes.  Live streams come from
Kafka (``partition``, ``offset``, ``timestamp``, ``value``) or from Parquet
files with the stored columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.plans.warehouse import path_is_file
from orderloom.schemas import MESSAGE

TOPIC = "orders_stream"


def message_stream(spark: SparkSession, path: str | None = None,
                   kafka_options: dict | None = None,
                   files_per_trigger: int | None = None,
                   offsets_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of messages: src_partition, src_offset, msg_ts, value.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers``) it subscribes
    to the orders topic from the earliest offset; the query's checkpoint then
    records the consumer position, so a restart resumes after the last
    committed batch.  Otherwise it reads Parquet files of stored messages under
    ``path`` (a folder, or a single file).  ``offsets_per_trigger`` /
    ``files_per_trigger`` cap the size of a micro-batch; batches of ten are
    defined by offsets, so the cap changes latency, not results.
    """
    if kafka_options is not None:
        opts = {"subscribe": TOPIC, "startingOffsets": "earliest", **kafka_options}
        if offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(offsets_per_trigger)
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
            F.col("timestamp").alias("msg_ts"), F.col("value"))
    reader = spark.readStream.schema(MESSAGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if path_is_file(spark, path):
        # A file stream source needs a folder or a pattern; a pattern matching
        # exactly this file keeps its folder as the base path.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
