"""Streams that write tables of a warehouse.

Every stream has a name and keeps its checkpoint in the warehouse under that
name, next to the tables it fills.  So a later command with the same warehouse
goes on after the last finished micro-batch, and no stream can meet the tables
of another one.

``foreachBatch`` may repeat the micro-batch that a failure cut short.  Its rows
carry its number (``epoch``); what it wrote before is deleted first, so a repeated
micro-batch adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.plans.warehouse import Warehouse, path_exists

EPOCH = "epoch"


def start_table_stream(wh: Warehouse, name: str, stream: DataFrame, write: Callable[[Warehouse, DataFrame, int], None],
                       tables: list[str], output_mode: str = "append", clear_repeated: bool = True,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream whose micro-batches ``write(warehouse, rows, epoch)`` puts into ``tables``.

    ``available_now`` processes what is there and stops.  ``clear_repeated`` is off for tables whose
    readers do not mind repeated rows.
    """
    checkpoint = f"{wh.root}/_streams/{name}"
    if not path_exists(wh.spark, checkpoint):
        filled = [t for t in tables if not wh.table(t).isEmpty()]
        if filled:
            raise ValueError(f"the checkpoint {checkpoint} is gone, but {', '.join(filled)} still hold what it stands for; "
                             "a new one would store every message again")
    running = False

    def sink(batch: DataFrame, epoch: int) -> None:
        nonlocal running
        here = Warehouse(batch.sparkSession, wh.root, wh.database)
        if clear_repeated and not running:  # only the first micro-batch after a start can be a repeated one
            for table in tables:
                here.delete_rows(table, F.col(EPOCH) >= F.lit(epoch))
        write(here, batch, epoch)
        running = True

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()
