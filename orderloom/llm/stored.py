"""Intermediate tables that survive the loss of an executor.

Several operators use an expensive result more than once.  They write it once to
the folder that all executors share and read it back, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.session import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to a new folder under the shared checkpoint folder and reads it back."""
    path = f"{scratch_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
