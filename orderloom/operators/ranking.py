"""Positions in a global order without funnelling all rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition.  ``with_position`` instead range-partitions the rows by the sort
key, numbers rows inside each partition, and adds the row counts of all
earlier partitions (a table with one row per partition, so its size is bounded
by the partition count, not by the data).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.session import checkpoint_root


def with_position(df: DataFrame, order: Sequence[Column], name: str = "place") -> DataFrame:
    """Add a 1-based position in ``order`` (which must be a total order of the rows)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = (
        df.repartitionByRange(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    )
    # Pin the partition assignment once, so counting and numbering see the same
    # split.  Persisting first keeps the checkpoint from computing the input twice.
    ranged.persist(StorageLevel.MEMORY_AND_DISK)
    pinned = ranged.checkpoint(eager=True)
    ranged.unpersist()
    ranged = pinned
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        ranged.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_pid", "_local", "_offset")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "place") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position (a per-task heap, then k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
