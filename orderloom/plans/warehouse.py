"""The layer tables: bronze (raw), silver (clean), gold (daily revenue), quality reports.

Tables are Parquet tables in the session catalog, each in a folder of its own
under one root.  A new session finds the same tables again (``CREATE TABLE IF
NOT EXISTS``), and every read looks for partitions that other commands added.

All layers are partitioned by month and only ever appended to by loads.  Rows
are deleted or compacted by rewriting the partitions that hold them: Spark
writes the new files aside and swaps them in when all are there.  Plain Parquet
has no locks, so run one command that changes a table at a time; readers may
come at any time.

``load_starts`` notes every run before its first row is written, and the quality
report is written last.  A run that has started but has no report died on the way.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.dedup import latest_version
from orderloom.operators.versions import current_gold, current_silver, distinct_reports
from orderloom.session import staged

LAYER_DDL = {
    "bronze_orders": """
        ingest_seq BIGINT, order_id BIGINT, customer_id BIGINT, order_date DATE, city STRING,
        amount DOUBLE, status STRING, source_system STRING, loaded_at TIMESTAMP,
        run_id BIGINT, order_month STRING""",
    "silver_orders": """
        order_id BIGINT, customer_id BIGINT, order_date DATE, city STRING, amount DOUBLE,
        status STRING, amount_with_tax DOUBLE, loaded_at TIMESTAMP, run_id BIGINT, month STRING""",
    "gold_daily_revenue": """
        order_date DATE, total_orders BIGINT, total_revenue DOUBLE, avg_order_value DOUBLE,
        calculated_at TIMESTAMP, run_id BIGINT, month STRING""",
    "quality_reports": """
        check_date DATE, total_raw_rows BIGINT, duplicate_order_ids BIGINT,
        null_amount_count BIGINT, negative_amount_count BIGINT, null_city_count BIGINT,
        accepted_rows BIGINT, rejected_rows BIGINT, data_quality_score DOUBLE,
        calculated_at TIMESTAMP, run_id BIGINT, month STRING""",
    "load_starts": "run_id BIGINT, started_at TIMESTAMP",
    "run_gates": "run_id BIGINT, held BOOLEAN, decided_at TIMESTAMP",
}

LAYER_PARTITIONS = {
    "bronze_orders": ["order_month"],
    "silver_orders": ["month"],
    "gold_daily_revenue": ["month"],
    "quality_reports": ["month"],
    "load_starts": [],
    "run_gates": [],
}


@dataclass
class Warehouse:
    """A set of catalog tables stored under ``root``."""

    spark: SparkSession
    root: str
    database: str | None = None

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        if self.database is None:
            digest = hashlib.sha1(self.root.encode()).hexdigest()[:12]
            self.database = f"orderloom_{digest}"

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def create(self, table: str, ddl: str, partitions: list[str] | None = None) -> None:
        """Create a table if absent; safe to repeat."""
        self.create_database()
        if self.exists(table):
            return
        parts = f"PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        # An overwrite replaces the partitions it has rows for, whatever the session is set to.
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {parts} LOCATION '{self.location(table)}'")

    def create_database(self) -> None:
        """The catalog database of these tables, stored under the same root."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                       f"LOCATION '{self.root}/_database'")

    def provision(self) -> "Warehouse":
        """Create the layer tables if absent."""
        for table, ddl in LAYER_DDL.items():
            self.create(table, ddl, LAYER_PARTITIONS[table])
        return self

    def table(self, table: str) -> DataFrame:
        """The table with everything that any command has written to it so far."""
        if self._partition_columns(table):
            if path_exists(self.spark, self.location(table)):  # the first rows make the folder
                self.spark.catalog.recoverPartitions(self.name(table))
        else:
            self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def current_silver(self) -> DataFrame:
        """Current silver: latest version per (month, order id)."""
        return current_silver(self.table("silver_orders"))

    def current_gold(self) -> DataFrame:
        """Current gold: latest revenue row per day."""
        return current_gold(self.table("gold_daily_revenue")).drop("month")

    def reports(self) -> DataFrame:
        """Quality reports of finished runs, retried inserts counted once."""
        return distinct_reports(self.table("quality_reports")).drop("month")

    def append(self, table: str, df: DataFrame, sort_by: list[str] | None = None) -> None:
        """Append rows, binding columns by name; an empty frame writes nothing."""
        self._insert(table, df, overwrite=False, sort_by=sort_by)

    def replace_partitions(self, table: str, df: DataFrame, sort_by: list[str] | None = None) -> None:
        """Overwrite only the partitions present in ``df``, which may be read from the table itself."""
        self._insert(table, df, overwrite=True, sort_by=sort_by)

    def replace_rows(self, table: str, df: DataFrame, sort_by: list[str] | None = None) -> None:
        """Replace all rows of a partitioned table by ``df``, and keep its definition.

        The new rows are computed in full first, so if that fails the table stays as it was.
        """
        rows = staged(df, table)
        self.replace_partitions(table, rows, sort_by)
        [part] = self._partition_columns(table)
        new, old = ([r[0] for r in t.select(part).distinct().collect()] for t in (rows, self.table(table)))
        self._clear(table, part, [value for value in old if value not in new])

    def delete_rows(self, table: str, gone: Column) -> None:
        """Delete the rows for which ``gone`` holds, rewriting only the partitions that have any.

        The old files go with them.  A deletion that was cut short can be repeated.
        """
        [part] = self._partition_columns(table)
        rows, gone = self.table(table), F.coalesce(gone, F.lit(False))
        touched = [r[0] for r in rows.where(gone).select(part).distinct().collect()]
        if not touched:
            return
        rest = rows.where(_among(part, touched) & ~gone)
        changed = [r[0] for r in rest.select(part).distinct().collect()]
        if changed:
            self.replace_partitions(table, rest)
        self._clear(table, part, [value for value in touched if value not in changed])

    def compact(self, table: str, keys: list[str], newest_first: list[Column], sort_by: list[str] | None = None) -> list:
        """Keep only the newest row of every key, in the partitions where some key has several.

        The partition column must be one of the keys, or follow from them.  Returns the rewritten
        partitions.  Views of current rows are the same before, during and after.
        """
        [part] = self._partition_columns(table)
        rows = self.table(table)
        several = rows.groupBy(*dict.fromkeys([part, *keys])).count().where("count > 1")
        stale = [r[0] for r in several.select(part).distinct().collect()]
        if stale:
            self.replace_partitions(table, latest_version(rows.where(_among(part, stale)), keys, newest_first), sort_by)
        return stale

    def _clear(self, table: str, part: str, values: list) -> None:
        columns = [c.name for c in self.spark.table(self.name(table)).schema if c.name != part]
        nothing = ", ".join(f"NULL AS `{c}`" for c in columns)
        for value in values:
            literal = "NULL" if value is None else repr(value) if isinstance(value, int) else f"r'{value}'"
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION (`{part}` = {literal}) SELECT {nothing} WHERE false")

    def _insert(self, table: str, df: DataFrame, overwrite: bool, sort_by: list[str] | None = None) -> None:
        parts = self._partition_columns(table)
        out = df.select(*self.spark.table(self.name(table)).columns)
        if parts:
            # Few, large files per partition: group rows of a partition into
            # the same tasks (adaptive execution splits oversized ones).
            out = out.hint("rebalance", *parts)
        if sort_by:
            out = out.sortWithinPartitions(*parts, *sort_by)
        out.write.insertInto(self.name(table), overwrite=overwrite)

    def _partition_columns(self, table: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(self.name(table)) if c.isPartition]


def _among(column: str, values: list) -> Column:
    """Whether a column has one of the values, null included."""
    known = [v for v in values if v is not None]
    found = F.col(column).isin(known)
    return found | F.col(column).isNull() if len(known) < len(values) else found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing file (not a folder)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
