"""Telling consumers of the order stream what changed in the stored orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.plans.publish import publish
from orderloom.plans.warehouse import Warehouse
from orderloom.session import staged

PUBLISHED = "published_loads"
_COMPARED = ["order_date", "city", "amount", "status"]
CHANGE_COLUMNS = ["order_id", "run_id", "change", *_COMPARED, "previous_order_date", "previous_city", "previous_amount"]


def order_changes(versions: DataFrame) -> DataFrame:
    """Every stored version of an order that is its first ('new') or says something new ('changed').

    Versions follow each other by load time, then run id; repeated rows count once.
    """
    rows = versions.select("order_id", "run_id", "loaded_at", *_COMPARED).dropDuplicates(["order_id", "run_id"])
    in_turn = Window.partitionBy("order_id").orderBy("loaded_at", "run_id")
    rows = rows.withColumn("before", F.lag(F.struct("run_id", *_COMPARED)).over(in_turn))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"before.{c}")) for c in _COMPARED])
    return rows.where(F.col("before").isNull() | ~same).select(
        "order_id", "run_id", F.when(F.col("before").isNull(), "new").otherwise("changed").alias("change"), *_COMPARED,
        *[F.col(f"before.{c}").alias(f"previous_{c}") for c in _COMPARED[:3]])


def publish_changes(wh: Warehouse, versions: DataFrame, path: str | None = None, kafka_options: dict | None = None) -> DataFrame:
    """Publish the changes of all loads that were not published yet, and return them.

    The warehouse remembers the published loads once their messages are out.  So a call without new
    loads sends nothing, and one that is repeated after a failure may send a message twice but
    leaves none out.  Only orders that the new loads touch are compared.
    """
    wh.create(PUBLISHED, "run_id BIGINT, published_at TIMESTAMP")
    # One row per load.
    fresh = [r.run_id for r in versions.select("run_id").distinct().join(wh.table(PUBLISHED), "run_id", "left_anti").collect()]
    new = F.col("run_id").isin(fresh)
    touched = versions.join(versions.where(new).select("order_id").distinct(), "order_id", "left_semi")
    changes = staged(order_changes(touched).where(new), "order-changes")
    if fresh:
        value = F.to_json(F.struct(*CHANGE_COLUMNS), {"ignoreNullFields": "false"})
        publish(changes.select("order_id", value.alias("value")), path or f"{wh.root}/order_changes", kafka_options, key_col="order_id")
        wh.append(PUBLISHED, wh.spark.createDataFrame([(run,) for run in fresh], "run_id BIGINT")
                  .withColumn("published_at", F.current_timestamp()))
    return changes
