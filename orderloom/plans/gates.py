"""Keeping doubtful loads out of the clean layers, and taking faulty ones back out.

Every run is kept in bronze and has its quality report.  ``run_gates`` notes for each
run whether it was held back; the newest note counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import format_iso_date
from orderloom.functions.money import MICRO, micro_units
from orderloom.operators.dedup import latest_version
from orderloom.operators.quality import flag_rows
from orderloom.operators.versions import SILVER_KEY, current_silver
from orderloom.plans import medallion
from orderloom.plans.silver import COMPACTIONS, provision_compactions
from orderloom.plans.warehouse import Warehouse
from orderloom.session import staged

MIN_SCORE = 50.0


def held_runs(wh: Warehouse) -> DataFrame:
    """(run_id) of the runs that are held back."""
    return latest_version(wh.table("run_gates"), ["run_id"], [F.desc("decided_at")]).where("held").select("run_id")


def release(wh: Warehouse, run_ids: list[int] | None = None) -> list[int]:
    """Write held runs (all of them, unless some are named) to silver and gold; returns their ids.

    Their rows come from bronze.  What an interrupted release wrote is replaced.
    """
    held = [r.run_id for r in held_runs(wh).collect() if run_ids is None or r.run_id in run_ids]
    if held:
        theirs = F.col("run_id").isin(held)
        for table in ("silver_orders", "gold_daily_revenue"):
            wh.delete_rows(table, theirs)
        silver = _clean_again(wh.table("bronze_orders").where(theirs))
        wh.append("silver_orders", silver)
        wh.append("gold_daily_revenue", medallion.gold_rows(silver))
        wh.append("run_gates", wh.spark.createDataFrame([(run, False) for run in held], "run_id BIGINT, held BOOLEAN")
                  .withColumn("decided_at", F.current_timestamp()))
    return held


def _clean_again(bronze: DataFrame) -> DataFrame:
    """Silver rows of stored raw rows, each run as its own batch."""
    return medallion.silver_rows(flag_rows(bronze.withColumn("run_ts", F.col("loaded_at")), scope=["run_id"]))


def _silver_months(wh: Warehouse, run_id: int) -> DataFrame:
    return wh.current_silver().groupBy(F.lit("silver").alias("layer"), F.col("month").alias("label")).agg(
        F.count(F.lit(1)).alias("orders"), (F.sum(micro_units("amount")).cast("double") / MICRO).alias("revenue"),
        F.count_if(F.col("run_id") == run_id).alias("supplied"))


def _gold_days(wh: Warehouse, run_id: int) -> DataFrame:
    return wh.current_gold().select(
        F.lit("gold").alias("layer"), format_iso_date("order_date").alias("label"), F.col("total_orders").alias("orders"),
        F.col("total_revenue").alias("revenue"), (F.col("run_id") == run_id).cast("long").alias("supplied"))


def _restore(wh: Warehouse, lost: DataFrame, run_id: int) -> None:
    """Bring back from bronze the versions that compaction had dropped in favour of the withdrawn run's."""
    gone = lost.join(wh.table("silver_orders"), list(SILVER_KEY), "left_anti")
    if not gone.isEmpty():
        # An order's rows decide on their own which of them a run accepts, so other orders are not needed.
        raw = (wh.table("bronze_orders").where(F.col("run_id") != run_id).join(gone.select("order_id").distinct(), "order_id", "left_semi")
               .join(held_runs(wh), "run_id", "left_anti"))
        wh.append("silver_orders", current_silver(_clean_again(raw).join(gone, list(SILVER_KEY), "left_semi")))


def withdraw_run(wh: Warehouse, run_id: int) -> DataFrame:
    """Delete all rows of a run, and report what that changed.

    One row per month of current silver and day of current gold that the run had supplied rows
    for, with the orders and revenue of the whole month or day before and after.  The versions it
    had replaced count again.  The report row goes last, so a withdrawal that was cut short can be
    repeated; afterwards the run counts as not loaded.
    """
    provision_compactions(wh.provision())
    before = staged(_silver_months(wh, run_id).union(_gold_days(wh, run_id)).where("supplied > 0"), "before")
    lost = staged(wh.current_silver().where(F.col("run_id") == run_id).select(*SILVER_KEY)
                     .join(wh.table(COMPACTIONS).select("month").distinct(), "month", "left_semi"), "lost")
    for table in ("bronze_orders", "silver_orders", "gold_daily_revenue"):
        wh.delete_rows(table, F.col("run_id") == run_id)
    _restore(wh, lost, run_id)
    wh.delete_rows("quality_reports", F.col("run_id") == run_id)
    after = _silver_months(wh, run_id).union(_gold_days(wh, run_id)).select(
        "layer", "label", F.col("orders").alias("orders_after"), F.col("revenue").alias("revenue_after"))
    return before.join(after, ["layer", "label"], "left").select(
        F.lit(run_id).cast("long").alias("run_id"), "layer", "label", F.col("orders").alias("orders_before"),
        F.col("revenue").alias("revenue_before"), F.coalesce("orders_after", F.lit(0)).alias("orders_after"),
        F.coalesce("revenue_after", F.lit(0.0)).alias("revenue_after"))
