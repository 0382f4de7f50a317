"""Parquet tables by name under a data folder (one ``<name>.parquet`` each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def order_records(spark, data_dir):
    return read_table(spark, data_dir, "order_records")


def order_extract(spark, data_dir):
    return read_table(spark, data_dir, "order_extract")


def order_messages(spark, data_dir):
    return read_table(spark, data_dir, "order_messages")


def silver_versions(spark, data_dir):
    return read_table(spark, data_dir, "clean_order_versions")


def gold_versions(spark, data_dir):
    return read_table(spark, data_dir, "daily_revenue_versions")


def quality_reports(spark, data_dir):
    return read_table(spark, data_dir, "quality_reports")


def load_runs(spark, data_dir):
    return read_table(spark, data_dir, "load_runs")
