"""Deleting people's rows from a warehouse on request."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.plans.silver import QUARANTINE_TABLE, provision_quarantine
from orderloom.plans.warehouse import Warehouse

#: Tables that name customers, and what a receipt calls them.
RECEIPT_NAMES = {"bronze_orders": "order_records", "silver_orders": "clean_order_versions"}


def erase_customers(wh: Warehouse, customer_ids: Iterable[int]) -> DataFrame:
    """Delete every raw and clean row of some customers, and return a receipt.

    All loads and all versions go, accepted or not, together with quarantined rows.  Only months
    that hold rows of these customers are rewritten; their old files are removed, so nothing is
    left to read.  Rows without a customer id stay.  Daily revenue and quality reports name no
    customer and stay as they are.

    The receipt has one row per customer and table: customer_id, table_name and rows_erased.  If a
    run fails, repeat it: what it had erased already is no longer counted.
    """
    wanted = sorted(set(customer_ids))
    if not wanted:
        raise ValueError("name at least one customer")
    wh.provision()
    provision_quarantine(wh)
    theirs = F.col("customer_id").isin(wanted)
    counts = {table: dict(wh.table(table).where(theirs).groupBy("customer_id").count().collect()) for table in RECEIPT_NAMES}
    for table in [*RECEIPT_NAMES, QUARANTINE_TABLE]:
        wh.delete_rows(table, theirs)
    return wh.spark.createDataFrame(
        [(customer, name, counts[table].get(customer, 0)) for customer in wanted for table, name in RECEIPT_NAMES.items()],
        "customer_id BIGINT, table_name STRING, rows_erased BIGINT")
