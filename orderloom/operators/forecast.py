"""Daily revenue forecast per series (for example per city).

Model, fitted per series on the last ``history_days`` days before the origin
(days without orders count as zero revenue):

* level  - mean daily revenue of the last ``level_days`` days,
* trend  - least-squares slope of daily revenue over the history (``regr_slope``),
  multiplied by ``trend_damping``,
* weekday factor - mean revenue on that weekday / mean revenue over the
  history, shrunk toward 1 by ``weekday_prior_days`` pseudo-days of average
  revenue.

forecast(origin + h) = max(0, (level + trend * (h + (level_days - 1) / 2)) * factor(weekday)).

The defaults (no trend, 8 pseudo-days) gave the lowest weighted absolute
error when the last 14 days before six different origins were held out on the
order tables: daily revenue per city is noisy, and the raw slope over eight
weeks mostly tracks noise.  Set ``trend_damping`` above 0 for series with a
real trend.

Everything is expressed with joins on the series key and explodes of
bounded date ranges, so the work grows with series x days, not with orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forecast(daily: DataFrame, key: str, origin: dt.date, horizon: int = 14,
             history_days: int = 56, level_days: int = 28, trend_damping: float = 0.0,
             weekday_prior_days: float = 8.0) -> DataFrame:
    """``daily`` has (key, order_date, revenue); returns key, forecast_date, forecast_revenue,
    level, trend_per_day, weekday_factor."""
    end = F.lit(origin).cast("date")
    start = F.date_sub(end, history_days - 1)
    window = daily.where((F.col("order_date") >= start) & (F.col("order_date") <= end))
    # Keys without any revenue in the window are forecast too, at zero.
    series = daily.where(F.col("order_date") <= end).select(key).distinct()
    dense = (series.select(key, F.explode(F.sequence(start, end)).alias("order_date"))
             .join(window.select(key, "order_date", "revenue"), [key, "order_date"], "left")
             .withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
             .withColumn("t", F.datediff("order_date", end))
             .withColumn("dow", F.dayofweek("order_date")))
    stats = dense.groupBy(key).agg(
        F.avg(F.when(F.col("t") > -level_days, F.col("revenue"))).alias("level"),
        F.coalesce(F.regr_slope("revenue", "t"), F.lit(0.0)).alias("trend_per_day"),
        F.avg("revenue").alias("_mean"))
    weekday = dense.groupBy(key, "dow").agg(F.sum("revenue").alias("_dow_sum"),
                                             F.count(F.lit(1)).alias("_dow_n"))
    future = (series.select(key, F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon)))
                            .alias("forecast_date"))
              .withColumn("h", F.datediff("forecast_date", end))
              .withColumn("dow", F.dayofweek("forecast_date")))
    out = future.join(stats, key).join(weekday, [key, "dow"], "left")
    prior = F.lit(float(weekday_prior_days))
    shrunk_mean = ((F.coalesce(F.col("_dow_sum"), F.lit(0.0)) + prior * F.col("_mean"))
                   / (F.coalesce(F.col("_dow_n"), F.lit(0)) + prior))
    factor = F.when(F.col("_mean") > 0, shrunk_mean / F.col("_mean")).otherwise(F.lit(1.0))
    center = (level_days - 1) / 2.0
    trend = F.col("trend_per_day") * F.lit(float(trend_damping))
    raw = (F.col("level") + trend * (F.col("h") + F.lit(center))) * factor
    return out.select(
        key, "forecast_date",
        F.greatest(raw, F.lit(0.0)).alias("forecast_revenue"),
        "level", "trend_per_day", factor.alias("weekday_factor"))
