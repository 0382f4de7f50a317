"""Saved SQL queries: every ``*.sql`` file of a folder, run in file-name order.

The files are Spark SQL over the current layer views registered by
``register_layer_views``.  A trailing ';' is accepted, an empty result is a
result, and an empty folder gives no results.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.versions import current_gold, current_silver, distinct_reports

RESULT_SCHEMA = "query_name STRING, row_json STRING"


def bundled_folder() -> str:
    """The folder of queries shipped with the library."""
    return str(resources.files("orderloom").joinpath("sql"))


def register_layer_views(spark: SparkSession, raw: DataFrame, silver_versions: DataFrame,
                         gold_versions: DataFrame, reports: DataFrame) -> None:
    """Temporary views the saved queries read: raw history and current layers."""
    raw.createOrReplaceTempView("bronze_orders")
    current_silver(silver_versions).createOrReplaceTempView("silver_current")
    current_gold(gold_versions).createOrReplaceTempView("gold_current")
    distinct_reports(reports).createOrReplaceTempView("quality_reports_current")


def register_warehouse_views(wh) -> None:
    """The same views over the layer tables of a ``Warehouse``."""
    spark = wh.spark
    wh.table("bronze_orders").createOrReplaceTempView("bronze_orders")
    wh.current_silver().createOrReplaceTempView("silver_current")
    wh.current_gold().createOrReplaceTempView("gold_current")
    wh.reports().createOrReplaceTempView("quality_reports_current")


def run_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """File name (without .sql) -> lazy result, in file-name order."""
    results: dict[str, DataFrame] = {}
    for name in sorted(os.listdir(folder)):
        if not name.endswith(".sql"):
            continue
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            text = fh.read().strip()
        while text.endswith(";"):
            text = text[:-1].rstrip()
        if text:
            results[name[:-4]] = spark.sql(text)
    return results


def as_rows(results: dict[str, DataFrame], spark: SparkSession) -> DataFrame:
    """All results in one frame: query name and each result row as JSON."""
    frames = [df.select(F.lit(name).alias("query_name"),
                        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_json"))
              for name, df in results.items()]
    if not frames:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
