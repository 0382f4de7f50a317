"""The medallion load: raw rows of load runs into bronze, silver, gold and the report.

One load, several writes, no shared transaction.  The flagged input is persisted
so that all layers see the same rows.  The runs are noted as started first, and
the report rows are written last: a report row marks a finished run.

A backfill replays many runs with the same plan, grouped into jobs of
consecutive runs (sized by row count), in run-id order.  Runs that already have a
report row are skipped, whichever they are.  Whatever runs that died on the way
left in the layers is deleted first, so loading them again leaves no duplicate rows.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import month_label, utc_date
from orderloom.functions.money import r2
from orderloom.operators.cleaning import STRICT
from orderloom.operators.quality import MEASURES, flag_rows, report_measures
from orderloom.operators.revenue import revenue_summary
from orderloom.plans.warehouse import Warehouse
from orderloom.schemas import RAW_ORDER_COLUMNS
from orderloom.session import staged

log = logging.getLogger(__name__)

DEFAULT_SOURCE_SYSTEM = "python_generator"
REPORT_OUTPUT = ["run_id", "check_date", *MEASURES]


def bronze_rows(raw_with_ts: DataFrame) -> DataFrame:
    """Raw rows as bronze stores them: '' for a null city, null for NaN, audit columns."""
    return raw_with_ts.withColumns({
        "city": F.coalesce(F.col("city"), F.lit("")),
        "amount": F.nanvl("amount", F.lit(None).cast("double")),
        "source_system": F.coalesce(F.col("source_system"), F.lit(DEFAULT_SOURCE_SYSTEM)),
        "loaded_at": F.col("run_ts"),
        "order_month": month_label("order_date"),
    })


def silver_rows(flagged: DataFrame) -> DataFrame:
    """Accepted rows with every silver column filled; rows lacking an id or date stay out."""
    return flagged.where(
        F.col("accepted") & F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
        & F.col("order_date").isNotNull()
    ).withColumns({
        "amount_with_tax": r2(F.col("amount") * F.lit(STRICT.tax_rate)),
        "month": month_label("order_date"),
        "loaded_at": F.col("run_ts"),
    })


def gold_rows(silver: DataFrame) -> DataFrame:
    """Per run and order day: orders, revenue and mean order value."""
    per_day = revenue_summary(silver, ["run_id", "order_date"],
                              extra=[F.max("run_ts").alias("calculated_at")])
    return per_day.withColumn("month", month_label("order_date"))


def report_rows(flagged: DataFrame, runs: DataFrame) -> DataFrame:
    """One report row per run of ``runs``; runs without rows report zeros and score 0."""
    measures = report_measures(flagged, ["run_id"])
    out = runs.select("run_id", "run_ts").join(measures, "run_id", "left")
    fill = {m: 0 for m in MEASURES if m != "data_quality_score"}
    return (out.fillna(fill).fillna({"data_quality_score": 0.0})
            .withColumns({"check_date": utc_date("run_ts"), "calculated_at": F.col("run_ts"),
                          "month": month_label(utc_date("run_ts"))}))


def load_runs_into(wh: Warehouse, raw: DataFrame, runs: DataFrame, min_score: float | None = None) -> None:
    """Load the raw rows of ``runs`` (run_id, run_ts) into the four layers, report last.

    Runs whose quality score is below ``min_score`` stay out of silver and gold until they are released.
    """
    wh.provision()
    wh.append("load_starts", runs.select("run_id", F.current_timestamp().alias("started_at")))
    run_ts = runs.select("run_id", "run_ts")
    raw_with_ts = raw.select(*RAW_ORDER_COLUMNS).join(run_ts, "run_id")
    flagged = flag_rows(raw_with_ts, scope=["run_id"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wh.append("bronze_orders", bronze_rows(flagged))
        silver, reports = silver_rows(flagged), report_rows(flagged, runs)
        if min_score is not None:
            held = (F.col("total_raw_rows") > 0) & (F.col("data_quality_score") < min_score)
            gates = staged(reports.select("run_id", held.alias("held"), F.current_timestamp().alias("decided_at")), "gates")
            silver = silver.join(gates.where("held"), "run_id", "left_anti")
            wh.append("run_gates", gates)
        wh.append("silver_orders", silver)
        wh.append("gold_daily_revenue", gold_rows(silver))
        wh.append("quality_reports", reports)
    finally:
        flagged.unpersist()


def run_with_ts(runs: DataFrame, run_id: int) -> DataFrame:
    return runs.where(F.col("run_id") == F.lit(run_id)).select("run_id", "run_ts")


def load_run(wh: Warehouse, raw: DataFrame, runs: DataFrame, run_id: int) -> DataFrame:
    """Load one run's raw rows (strict profile) and return its report row."""
    one = run_with_ts(runs, run_id)
    load_runs_into(wh, raw.where(F.col("run_id") == F.lit(run_id)), one)
    reports = wh.table("quality_reports").where(F.col("run_id") == F.lit(run_id))
    return reports.select(*REPORT_OUTPUT).dropDuplicates(["run_id"])


def load_bronze(wh: Warehouse, raw: DataFrame, runs: DataFrame, run_id: int) -> DataFrame:
    """Append one run's raw rows to bronze unchanged apart from audit columns; returns them."""
    wh.provision()
    one = run_with_ts(runs, run_id)
    rows = raw.select(*RAW_ORDER_COLUMNS).where(F.col("run_id") == F.lit(run_id)).join(one, "run_id")
    wh.append("bronze_orders", bronze_rows(rows))
    return bronze_rows(rows).select(*RAW_ORDER_COLUMNS, "loaded_at")


def clear_unfinished(wh: Warehouse) -> list[int]:
    """Delete what runs without a report left in the layers; returns their ids.

    Only loads that died leave such runs, so the list is at most as long as one job.
    """
    dead = [r.run_id for r in wh.table("load_starts").select("run_id").distinct()
            .join(wh.table("quality_reports"), "run_id", "left_anti").collect()]
    if dead:
        log.info("deleting the rows of %s runs that did not finish", len(dead))
        for table in ("bronze_orders", "silver_orders", "gold_daily_revenue"):
            wh.delete_rows(table, F.col("run_id").isin(dead))
    return dead


def plan_backfill_jobs(raw: DataFrame, runs: DataFrame, finished: DataFrame,
                       rows_per_job: int) -> list[tuple[int, int]]:
    """Consecutive run-id ranges of unfinished runs, each holding about ``rows_per_job`` raw rows.

    Works on one row per run (the run table and per-run row counts), never on
    raw rows, so the driver-side list is bounded by the number of runs.
    """
    todo = [r.run_id for r in runs.select("run_id").join(finished.select("run_id").distinct(), "run_id", "left_anti")
            .orderBy("run_id").collect()]
    if len(todo) < 2:
        return [(run, run) for run in todo]
    # The bounds reach the scan, so earlier and later loads are not read.
    sizes = dict(raw.where(F.col("run_id").between(todo[0], todo[-1])).groupBy("run_id").count().collect())
    jobs, start, acc = [], None, 0
    for run in todo:
        start = run if start is None else start
        acc += sizes.get(run, 0)
        if acc >= rows_per_job:
            jobs.append((start, run))
            start, acc = None, 0
    if start is not None:
        jobs.append((start, todo[-1]))
    return jobs


def backfill(wh: Warehouse, raw: DataFrame, runs: DataFrame, rows_per_job: int = 50_000_000,
             max_jobs: int | None = None, min_score: float | None = None) -> DataFrame:
    """Replay every run of ``runs`` that has no report yet, in run-id order.

    ``max_jobs`` stops after that many jobs (a planned stop); calling again resumes.
    Runs that score below ``min_score`` are held back from silver and gold.
    Returns one report row per finished run.
    """
    wh.provision()
    clear_unfinished(wh)
    for lo, hi in plan_backfill_jobs(raw, runs, wh.table("quality_reports"), rows_per_job)[:max_jobs]:
        log.info("backfill: runs %s..%s", lo, hi)
        in_range = F.col("run_id").between(lo, hi)
        # The finished runs are fixed before this job writes its own reports.
        done = [r.run_id for r in wh.table("quality_reports").where(in_range).select("run_id").distinct().collect()]
        load_runs_into(wh, raw.where(in_range), runs.where(in_range & ~F.col("run_id").isin(done)), min_score)
    return wh.table("quality_reports").select(*REPORT_OUTPUT).dropDuplicates(["run_id"])
