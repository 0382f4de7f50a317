"""Profiles of raw data: per-column counters, duplicate ids, city spellings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom.functions.text import canonical_city


def column_profile(df: DataFrame, amount_col: str = "amount",
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: rows, nulls, blanks (text only), exact distinct values,
    and NaN / negative / zero counts for the amount column.

    Every column is read and reduced to its distinct values on its own, so no row
    is copied for another column's distinct count.
    """
    types, zero = dict(df.dtypes), F.lit(0).cast("long")

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), zero)

    def profile(c: str) -> DataFrame:
        value, is_amount = F.col("value"), c == amount_col
        return df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n")).agg(
            F.lit(c).alias("column_name"),
            F.coalesce(F.sum("n"), zero).alias("row_count"),
            rows_where(value.isNull()).alias("nulls"),
            (rows_where(F.trim(value) == "") if types[c] == "string" else zero).alias("blanks"),
            F.count(value).alias("distinct_values"),
            (rows_where(F.isnan(value)) if is_amount else zero).alias("nans"),
            (rows_where(value < 0) if is_amount else zero).alias("negatives"),
            (rows_where(value == 0) if is_amount else zero).alias("zeros"),
        )

    return reduce(DataFrame.union, map(profile, columns or df.columns))


def duplicate_ids(raw: DataFrame, compare: Sequence[str] = (
        "customer_id", "order_date", "city", "amount", "status")) -> DataFrame:
    """Order ids that arrive more than once, with copy counts, runs and conflicts.

    Conflicts compare the listed columns with null equal to null and NaN equal
    to NaN, text exactly.  Two copies differ if their 64-bit hashes do; nulls are
    part of the hash, as it would pass over them.
    """
    version = F.xxhash64(*compare, *[F.col(c).isNull() for c in compare])
    return (
        raw.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("run_id").alias("runs"),
            F.min("ingest_seq").alias("first_seq"),
            F.max("ingest_seq").alias("last_seq"),
            (F.min(version) != F.max(version)).alias("conflicting"),
        )
        .where(F.col("copies") >= 2)
        .select("order_id", "copies", "runs", "first_seq", "last_seq", "conflicting")
    )


def spelling_variants(df: DataFrame, city: str = "city") -> DataFrame:
    """Stored spellings that share a canonical form with another spelling.

    Rows are first reduced to one row per distinct spelling, so the Python
    normalisation runs once per spelling and never per raw row.
    """
    spellings = (
        df.where(F.col(city).isNotNull())
        .groupBy(F.col(city).alias("spelling"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("canonical", canonical_city("spelling"))
        .where(F.col("canonical") != "")
    )
    w = Window.partitionBy("canonical")
    return (
        spellings.withColumn("_n", F.count(F.lit(1)).over(w))
        .where(F.col("_n") >= 2)
        .select("canonical", "spelling", F.col("row_count").cast(T.LongType()))
    )
