"""Full-refresh snapshots of the leniently cleaned extract.

Two variants:

* ``refresh``: truncate and reload a table with a fixed definition
  (INT order id, DATE order day), partitioned by month and sorted by order day
  and city inside each partition.  Empty input leaves the table empty.
* ``replace``: drop and recreate the table from the cleaned rows, so its schema
  follows them (BIGINT order id, order day as a midnight TIMESTAMP_NTZ).

Cleaning errors (bad date text, ids beyond 32 bits on surviving lines) fail
the job and leave the table as it was: all rows are cleaned before the first
one is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.operators.cleaning import clean_extract
from orderloom.plans.warehouse import Warehouse
from orderloom.schemas import SNAPSHOT_COLUMNS
from orderloom.session import staged

SNAPSHOT_TABLE = "orders_clean"

SNAPSHOT_DDL = """
    order_id INT, city STRING, amount DOUBLE, status STRING, order_date DATE,
    amount_with_tax DOUBLE, month STRING"""


def refresh(wh: Warehouse, extract: DataFrame, table: str = SNAPSHOT_TABLE) -> DataFrame:
    """Truncate and reload the snapshot table; returns the table."""
    wh.create(table, SNAPSHOT_DDL, ["month"])
    wh.replace_rows(table, clean_extract(extract).select(*SNAPSHOT_COLUMNS), sort_by=["order_date", "city"])
    return wh.table(table).select(*SNAPSHOT_COLUMNS)


def replace(wh: Warehouse, extract: DataFrame, table: str = SNAPSHOT_TABLE) -> DataFrame:
    """Drop and recreate the snapshot table with the cleaned rows' own schema."""
    wh.create_database()
    clean = clean_extract(extract, narrow_id=False, date_as_timestamp=True).select(*SNAPSHOT_COLUMNS)
    staged(clean, table).write.mode("overwrite").format("parquet").option("path", wh.location(table)).saveAsTable(
        f"{wh.database}.{table}")
    return wh.table(table)
