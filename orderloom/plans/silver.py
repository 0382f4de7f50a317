"""Silver maintenance: merging a run's clean rows, compaction, quarantine of rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.cleaning import strict_rejection_reason
from orderloom.operators.quality import flag_rows
from orderloom.operators.versions import SILVER_KEY, current_silver
from orderloom.plans.medallion import run_with_ts, silver_rows
from orderloom.plans.warehouse import Warehouse
from orderloom.schemas import RAW_ORDER_COLUMNS, SILVER_COLUMNS

SILVER_TABLE = "silver_orders"
COMPACTIONS = "silver_compactions"
QUARANTINE_TABLE = "quarantine_orders"
QUARANTINE_DDL = """
    ingest_seq BIGINT, order_id BIGINT, customer_id BIGINT, order_date DATE, city STRING,
    amount DOUBLE, status STRING, source_system STRING, reason STRING, run_id BIGINT"""


def upsert_run(wh: Warehouse, raw: DataFrame, runs: DataFrame, run_id: int) -> DataFrame:
    """Append run ``run_id``'s strictly cleaned rows to silver as new versions.

    Old versions stay; the returned current view picks the latest version per
    (month, order id).  Applying the same run twice appends identical rows,
    which the current view collapses, so the result does not change.
    """
    wh.provision()
    one = run_with_ts(runs, run_id)
    rows = raw.select(*RAW_ORDER_COLUMNS).where(F.col("run_id") == F.lit(run_id)).join(one, "run_id")
    wh.append(SILVER_TABLE, silver_rows(flag_rows(rows)))
    return current_silver(wh.table(SILVER_TABLE)).select(*SILVER_COLUMNS)


def provision_compactions(wh: Warehouse) -> None:
    """The months in which old versions were dropped."""
    wh.create(COMPACTIONS, "month STRING, compacted_at TIMESTAMP")


def compact(wh: Warehouse, table: str = SILVER_TABLE) -> DataFrame:
    """Rewrite the months of a silver table that hold old versions to their current ones."""
    months = wh.compact(table, list(SILVER_KEY), [F.desc("loaded_at"), F.desc("run_id")], sort_by=["order_id"])
    provision_compactions(wh)
    if months:
        wh.append(COMPACTIONS, wh.spark.createDataFrame([(m,) for m in months], "month STRING")
                  .withColumn("compacted_at", F.current_timestamp()))
    return wh.table(table).select(*SILVER_COLUMNS)


def provision_quarantine(wh: Warehouse) -> None:
    wh.create(QUARANTINE_TABLE, QUARANTINE_DDL, ["run_id"])


def quarantine_rejects(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Append every strictly rejected raw row with its reason to the quarantine table.

    The table is partitioned by run id so a run's rejects can be reviewed or
    replayed on their own.  Returns the table.
    """
    provision_quarantine(wh)
    flagged = flag_rows(raw.select(*RAW_ORDER_COLUMNS))
    rejected = (flagged.withColumn("reason", strict_rejection_reason(F.col("is_first")))
                .where(F.col("reason") != "accepted"))
    wh.append(QUARANTINE_TABLE, rejected)
    return wh.table(QUARANTINE_TABLE).select(*RAW_ORDER_COLUMNS, "reason")
