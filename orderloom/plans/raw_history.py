"""What the raw history held after every load, from one stored row of figures a load.

Counters add up, and the sketches of customers and amounts can be merged.  So the
state after any load follows from the stored rows, and no load is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import nan_to_null
from orderloom.operators.quality import raw_overview_counts
from orderloom.plans.warehouse import Warehouse

FIGURES = "raw_run_figures"
COUNTERS = ["total_raw_rows", "null_amount_count", "negative_amount_count", "empty_city_count", "not_completed_orders"]
#: Sizes of the sketches: about 0.8 % off in customers, 0.4 % in the rank of an amount.
CUSTOMER_BITS, AMOUNT_ITEMS = 14, 800


def store_figures(wh: Warehouse, raw: DataFrame, runs: DataFrame) -> None:
    """Store the figures of every run that has none yet, reading only the rows of those runs."""
    wh.create(FIGURES, "run_id BIGINT, " + ", ".join(f"{c} BIGINT" for c in COUNTERS) + ", customers BINARY, amounts BINARY")
    todo = runs.select("run_id").join(wh.table(FIGURES), "run_id", "left_anti")
    fresh = [r.run_id for r in todo.collect()]
    if fresh:
        figures = raw.where(F.col("run_id").isin(fresh)).groupBy("run_id").agg(
            *raw_overview_counts(), F.hll_sketch_agg("customer_id", F.lit(CUSTOMER_BITS)).alias("customers"),
            F.kll_sketch_agg_double(nan_to_null("amount"), F.lit(AMOUNT_ITEMS)).alias("amounts"))
        wh.append(FIGURES, runs.select("run_id").where(F.col("run_id").isin(fresh)).join(figures, "run_id", "left").fillna(0, COUNTERS))


def history_by_load(wh: Warehouse, runs: DataFrame) -> DataFrame:
    """One row per run, over the raw rows of that run and every earlier one."""
    stored = runs.select("run_id", "run_ts").join(wh.table(FIGURES).dropDuplicates(["run_id"]), "run_id")
    # A row per load, so one task can run through all of them.
    so_far = Window.orderBy("run_ts", "run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = stored.select("run_id", *[F.sum(c).over(so_far).alias(c) for c in COUNTERS],
                           F.hll_union_agg("customers").over(so_far).alias("customers"),
                           F.kll_merge_agg_double("amounts").over(so_far).alias("amounts"))
    has_amounts = F.col("total_raw_rows") > F.col("null_amount_count")
    return merged.select("run_id", *COUNTERS, F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).cast("double").alias("customers_est"),
                         F.when(has_amounts, F.kll_sketch_get_quantile_double("amounts", F.lit(0.5))).alias("median_amount_est"))
