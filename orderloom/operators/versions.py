"""Current views over append-only versioned layers.

Silver, gold and the quality reports are stored append-only: every load run
adds rows and nothing is updated in place.  Readers see the *current* version
of each key through these views: the row with the latest version timestamp,
ties going to the higher run id.  Identical repeated rows (retried inserts)
collapse because any one of them may win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.dedup import latest_version

SILVER_KEY = ("month", "order_id")
GOLD_KEY = ("order_date",)


def current_silver(versions: DataFrame, key=SILVER_KEY) -> DataFrame:
    """Latest silver row per key; the default key (month, order_id) keeps one row
    per month for an order that moved to another month."""
    return latest_version(versions, list(key), [F.desc("loaded_at"), F.desc("run_id")])


def current_gold(versions: DataFrame) -> DataFrame:
    """Latest stored revenue row per day; days skipped by later runs keep their row."""
    return latest_version(versions, list(GOLD_KEY), [F.desc("calculated_at"), F.desc("run_id")])


def distinct_reports(reports: DataFrame) -> DataFrame:
    """Stored reports with retried (identical) inserts counted once.

    Copies share their run id, so one row per run id is kept.
    """
    return latest_version(reports, ["run_id"], [F.desc("calculated_at")])
