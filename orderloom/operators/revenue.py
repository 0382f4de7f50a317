"""Revenue aggregates: orders, exact revenue and mean order value per group.

Amounts are summed exactly in micro-units (see ``orderloom.functions.money``),
so results are identical across partitionings; partial aggregation runs
map-side, so a hot group (one very large customer) costs one row per task in
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import micro_units, money_mean, money_total


def revenue_summary(df: DataFrame, group_cols: Sequence, orders_of: str | None = None,
                    orders_name: str = "total_orders", revenue_name: str = "total_revenue",
                    mean_name: str | None = "avg_order_value",
                    extra: Sequence[Column] = ()) -> DataFrame:
    """Per group: order count, r2(exact sum of amount) and r2(exact sum / count of amounts).

    ``orders_of`` counts non-null values of that column instead of rows.
    """
    orders = F.count(orders_of) if orders_of else F.count(F.lit(1))
    agg = df.groupBy(*group_cols).agg(
        orders.alias(orders_name),
        F.sum(micro_units("amount")).alias("_micro"),
        F.count("amount").alias("_n_amounts"),
        *extra,
    )
    cols = {revenue_name: money_total("_micro")}
    if mean_name:
        cols[mean_name] = money_mean("_micro", "_n_amounts")
    return agg.withColumns(cols).drop("_micro", "_n_amounts")


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Gold figures of one clean batch: per non-null order day, orders with an id, revenue, mean."""
    return revenue_summary(clean.where(F.col("order_date").isNotNull()), ["order_date"],
                           orders_of="order_id").select(
        "order_date", "total_orders", "total_revenue", "avg_order_value")
