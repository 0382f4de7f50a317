"""Jobs over the raw batch orders (``order_records``).

Raw rows are dirty: repeated order ids (exact copies, conflicting copies,
re-sends in later runs), null ids, NaN / negative / zero / huge amounts, junk
and variant city spellings, misspelt statuses.  These jobs clean them under
the strict profile, report quality counters and profile the columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_label, utc_date
from orderloom.functions.money import r2
from orderloom.jobs import duck
from orderloom.operators.cleaning import STRICT, clean_orders, strict_rejection_reason
from orderloom.operators.dedup import keep_first, latest_version
from orderloom.operators.profiling import column_profile, duplicate_ids, spelling_variants
from orderloom.operators.quality import (
    MEASURES, quality_measures, quality_report, raw_overview, rejection_counts,
)
from orderloom.operators.revenue import daily_revenue, revenue_summary
from orderloom.schemas import RAW_ORDER_COLUMNS, SILVER_COLUMNS
from orderloom.sources.tables import load_runs, order_records

CLEAN_STRICT_COLUMNS = [
    "ingest_seq", "order_id", "customer_id", "order_date", "city", "amount",
    "status", "amount_with_tax", "month",
]


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-arrived raw row of every order id (null ids are one id), before any rule."""
    return keep_first(order_records(spark, data_dir), ["order_id"], ["ingest_seq"]).select(
        *RAW_ORDER_COLUMNS)


DEDUP_KEEP_FIRST_SQL = """
SELECT * FROM order_records
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
"""

_STRICT_KEPT = f"""
WITH {duck.strict_flags()}
SELECT * FROM flagged WHERE is_first AND valid
"""


def clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw orders cleaned as one batch with the strict profile."""
    return clean_orders(order_records(spark, data_dir), STRICT).select(*CLEAN_STRICT_COLUMNS)


CLEAN_STRICT_SQL = f"""
WITH k AS ({_STRICT_KEPT})
SELECT ingest_seq, order_id, customer_id, order_date, city, amount, status,
       {duck.r2('amount * 1.2')} AS amount_with_tax, strftime(order_date, '%Y-%m') AS month
FROM k
"""


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders, revenue and mean order value of one strictly cleaned batch."""
    return daily_revenue(clean_orders(order_records(spark, data_dir), STRICT))


GOLD_DAILY_REVENUE_SQL = f"""
WITH k AS ({_STRICT_KEPT}),
t AS (SELECT order_date, count(order_id) AS n, sum({duck.micro()}) AS s, count(amount) AS na
      FROM k WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT order_date, n AS total_orders, {duck.money_total('s')} AS total_revenue,
       {duck.money_mean('s', 'na')} AS avg_order_value
FROM t
"""


def raw_quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality overview over the whole raw history, copies included."""
    return raw_overview(order_records(spark, data_dir))


RAW_QUALITY_OVERVIEW_SQL = """
SELECT count(*) AS total_raw_rows,
       count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS null_amount_count,
       count(*) FILTER (WHERE amount < 0) AS negative_amount_count,
       count(*) FILTER (WHERE coalesce(city, '') = '') AS empty_city_count,
       count(*) FILTER (WHERE status IS NULL OR status <> 'completed') AS not_completed_orders
FROM order_records
"""


def dq_report(spark: SparkSession, data_dir: str, check_date: dt.date | None = None) -> DataFrame:
    """The quality report row of all raw orders taken as one batch.

    ``check_date`` is the run's date; by default today's UTC date.
    """
    date = F.lit(check_date) if check_date else utc_date(F.current_timestamp())
    return quality_report(order_records(spark, data_dir), date)


def _report_select(prefix: str = "") -> str:
    return f"""
  count(*) AS total_raw_rows,
  count(*) FILTER (WHERE NOT is_first) AS duplicate_order_ids,
  count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS null_amount_count,
  count(*) FILTER (WHERE amount < 0) AS negative_amount_count,
  count(*) FILTER (WHERE coalesce(city, '') = '') AS null_city_count,
  count(*) FILTER (WHERE is_first AND valid) AS accepted_rows"""


def _finish(src: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return f"""
SELECT {k}total_raw_rows, duplicate_order_ids, null_amount_count, negative_amount_count,
       null_city_count, accepted_rows, total_raw_rows - accepted_rows AS rejected_rows,
       {duck.score('accepted_rows', 'total_raw_rows')} AS data_quality_score
FROM {src}"""


DQ_REPORT_SQL = f"""
WITH {duck.strict_flags()},
c AS (SELECT {_report_select()} FROM flagged)
SELECT {duck.utc_date('current_timestamp')} AS check_date, * FROM ({_finish('c')})
"""


def dq_report_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report of every load run, each run as its own batch.

    One aggregation grouped by run id replaces a loop over runs; runs without
    rows report zeros and a score of 0.
    """
    measures = quality_measures(order_records(spark, data_dir), ["run_id"])
    runs = load_runs(spark, data_dir).select("run_id", utc_date("run_ts").alias("check_date"))
    out = runs.join(measures, "run_id", "left")
    fill = {m: 0 for m in MEASURES if m != "data_quality_score"}
    return out.fillna(fill).fillna({"data_quality_score": 0.0}).select(
        "run_id", "check_date", *MEASURES)


DQ_REPORT_PER_LOAD_SQL = f"""
WITH {duck.strict_flags('run_id')},
c AS (SELECT run_id, {_report_select()} FROM flagged GROUP BY run_id),
m AS ({_finish('c', 'run_id')})
SELECT r.run_id, {duck.utc_date('r.run_ts')} AS check_date,
       coalesce(total_raw_rows, 0) AS total_raw_rows,
       coalesce(duplicate_order_ids, 0) AS duplicate_order_ids,
       coalesce(null_amount_count, 0) AS null_amount_count,
       coalesce(negative_amount_count, 0) AS negative_amount_count,
       coalesce(null_city_count, 0) AS null_city_count,
       coalesce(accepted_rows, 0) AS accepted_rows,
       coalesce(rejected_rows, 0) AS rejected_rows,
       coalesce(data_quality_score, 0.0) AS data_quality_score
FROM load_runs r LEFT JOIN m ON r.run_id = m.run_id
"""


def dq_by_source_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report per sending system, each system's rows as one batch (null is a system)."""
    return quality_measures(order_records(spark, data_dir), ["source_system"]).select("source_system", *MEASURES)


DQ_BY_SOURCE_SYSTEM_SQL = f"""
WITH {duck.strict_flags('source_system')},
c AS (SELECT source_system, {_report_select()} FROM flagged GROUP BY source_system)
{_finish('c', 'source_system')}
"""


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows counted by the first strict rule that rejects them ('accepted' otherwise)."""
    counts = rejection_counts(order_records(spark, data_dir))
    # At most seven reason rows reach this window.
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select("reason", "row_count", (F.col("row_count") / total).alias("share"))


_REASON_CASE = """
  CASE WHEN NOT is_first THEN 'duplicate'
       WHEN amount IS NULL OR isnan(amount) THEN 'missing_amount'
       WHEN amount <= 0 THEN 'non_positive_amount'
       WHEN city IS NULL THEN 'missing_city'
       WHEN city = '' THEN 'empty_city'
       WHEN status IS NULL OR status <> 'completed' THEN 'not_completed'
       ELSE 'accepted' END"""

REJECTION_REASONS_SQL = f"""
WITH {duck.strict_flags()},
r AS (SELECT {_REASON_CASE} AS reason FROM flagged)
SELECT reason, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM r GROUP BY reason
"""

REJECTED_ROWS_SQL = f"""
WITH {duck.strict_flags()},
r AS (SELECT *, {_REASON_CASE} AS reason FROM flagged)
SELECT ingest_seq, run_id, order_id, customer_id, order_date, city, amount, status,
       source_system, reason
FROM r WHERE reason <> 'accepted'
"""


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids that arrive more than once, with copies, runs and whether copies disagree."""
    return duplicate_ids(order_records(spark, data_dir))


DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, count(*) AS copies, count(DISTINCT run_id) AS runs,
       min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq,
       count(DISTINCT (customer_id, order_date, city, amount, status)) > 1 AS conflicting
FROM order_records WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2
"""


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and amount NaN/negative/zero counts per raw column."""
    return column_profile(order_records(spark, data_dir).select(*RAW_ORDER_COLUMNS))


def _profile_sql() -> str:
    text = {"city", "status", "source_system"}
    parts = []
    for c in RAW_ORDER_COLUMNS:
        blanks = f"count(*) FILTER (WHERE trim({c}, ' ') = '')" if c in text else "0"
        nans = "count(*) FILTER (WHERE isnan(amount))" if c == "amount" else "0"
        neg = "count(*) FILTER (WHERE amount < 0)" if c == "amount" else "0"
        zero = "count(*) FILTER (WHERE amount = 0)" if c == "amount" else "0"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, CAST({blanks} AS BIGINT) AS blanks, "
            f"count(DISTINCT {c}) AS distinct_values, CAST({nans} AS BIGINT) AS nans, "
            f"CAST({neg} AS BIGINT) AS negatives, CAST({zero} AS BIGINT) AS zeros FROM order_records")
    return "\nUNION ALL\n".join(parts)


RAW_COLUMN_PROFILE_SQL = _profile_sql()


def status_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per (order day, exact status) with distinct order ids."""
    return order_records(spark, data_dir).groupBy("order_date", "status").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("order_id").alias("distinct_orders"))


STATUS_COUNTS_BY_DAY_SQL = """
SELECT order_date, status, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders
FROM order_records GROUP BY order_date, status
"""


def approx_customers_by_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per order month, estimated with HyperLogLog++.

    Each month keeps a fixed-size sketch (about 2^14 registers at 1% relative
    standard deviation) that is merged across tasks, so memory does not grow
    with the number of customers; 5% error is five standard deviations.
    """
    raw = order_records(spark, data_dir).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return raw.groupBy(month_label("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_est"))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored city spellings that name the same city after NFC, trimming and lower-casing."""
    return spelling_variants(order_records(spark, data_dir))


def late_arrivals_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and order month: accepted orders, largest lag behind the load day, lateness.

    Every run is strictly cleaned on its own (dedup scope run id).  Rows are
    aggregated per (run, month) before the small join with the run table.
    """
    kept = clean_orders(order_records(spark, data_dir), STRICT, keys=("run_id", "order_id"))
    per_month = (kept.where(F.col("order_date").isNotNull())
                 .groupBy("run_id", "month")
                 .agg(F.count(F.lit(1)).alias("row_count"),
                      F.min("order_date").alias("_oldest")))
    runs = load_runs(spark, data_dir).select("run_id", "load_date")
    return per_month.join(runs, "run_id").select(
        "run_id", "month", "row_count",
        F.datediff("load_date", "_oldest").cast("int").alias("max_lag_days"),
        (F.col("month") < month_label("load_date")).alias("is_late"))


LATE_ARRIVALS_BY_LOAD_SQL = f"""
WITH {duck.strict_flags('run_id')},
k AS (SELECT * FROM flagged WHERE is_first AND valid AND order_date IS NOT NULL)
SELECT k.run_id, strftime(order_date, '%Y-%m') AS month, count(*) AS row_count,
       CAST(max(r.load_date - k.order_date) AS INTEGER) AS max_lag_days,
       strftime(order_date, '%Y-%m') < strftime(any_value(r.load_date), '%Y-%m') AS is_late
FROM k JOIN load_runs r ON k.run_id = r.run_id
GROUP BY k.run_id, strftime(order_date, '%Y-%m')
"""


def _per_run_clean(spark: SparkSession, data_dir: str, require_complete: bool) -> DataFrame:
    return clean_orders(order_records(spark, data_dir), STRICT, keys=("run_id", "order_id"),
                        require_complete=require_complete)


def gold_replay_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current gold rebuilt by replaying all runs in one job.

    Each run yields its own days; a day keeps the row of the latest run that
    yielded it, which is what sequential replacement would leave behind.
    """
    kept = _per_run_clean(spark, data_dir, require_complete=False)
    per_run_day = revenue_summary(kept.where(F.col("order_date").isNotNull()),
                                  ["run_id", "order_date"], orders_of="order_id")
    runs = load_runs(spark, data_dir).select("run_id", F.col("run_ts").alias("calculated_at"))
    versions = per_run_day.join(runs, "run_id")
    return latest_version(versions, ["order_date"], [F.desc("calculated_at"), F.desc("run_id")]).select(
        "order_date", "total_orders", "total_revenue", "avg_order_value", "calculated_at", "run_id")


GOLD_REPLAY_LOADS_SQL = f"""
WITH {duck.strict_flags('run_id')},
k AS (SELECT * FROM flagged WHERE is_first AND valid AND order_date IS NOT NULL),
t AS (SELECT run_id, order_date, count(order_id) AS n, sum({duck.micro()}) AS s, count(amount) AS na
      FROM k GROUP BY run_id, order_date),
g AS (SELECT t.order_date, n AS total_orders, {duck.money_total('s')} AS total_revenue,
             {duck.money_mean('s', 'na')} AS avg_order_value, r.run_ts AS calculated_at, t.run_id
      FROM t JOIN load_runs r ON t.run_id = r.run_id)
SELECT * FROM g
QUALIFY row_number() OVER (PARTITION BY order_date ORDER BY calculated_at DESC, run_id DESC) = 1
"""


def silver_from_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current silver built from scratch: every run cleaned on its own, latest version wins."""
    kept = _per_run_clean(spark, data_dir, require_complete=True)
    runs = load_runs(spark, data_dir).select("run_id", F.col("run_ts").alias("loaded_at"))
    versions = kept.join(runs, "run_id")
    return latest_version(versions, ["month", "order_id"],
                          [F.desc("loaded_at"), F.desc("run_id")]).select(*SILVER_COLUMNS)


SILVER_FROM_LOADS_SQL = f"""
WITH {duck.strict_flags('run_id')},
k AS (SELECT * FROM flagged WHERE is_first AND valid AND order_id IS NOT NULL
      AND customer_id IS NOT NULL AND order_date IS NOT NULL),
v AS (SELECT k.order_id, k.customer_id, k.order_date, k.city, k.amount, k.status,
             {duck.r2('k.amount * 1.2')} AS amount_with_tax, strftime(k.order_date, '%Y-%m') AS month,
             r.run_ts AS loaded_at, k.run_id
      FROM k JOIN load_runs r ON k.run_id = r.run_id)
SELECT * FROM v
QUALIFY row_number() OVER (PARTITION BY month, order_id ORDER BY loaded_at DESC, run_id DESC) = 1
"""

CITY_SPELLING_VARIANTS_SQL = """
WITH s AS (SELECT city AS spelling, count(*) AS row_count FROM order_records
           WHERE city IS NOT NULL GROUP BY city),
c AS (SELECT lower(regexp_replace(nfc_normalize(spelling), '^\\s+|\\s+$', '', 'g')) AS canonical,
             spelling, row_count FROM s)
SELECT canonical, spelling, row_count FROM c
WHERE canonical <> ''
QUALIFY count(*) OVER (PARTITION BY canonical) >= 2
"""


def recover_lost_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that no load accepted because an invalid copy came first, with their first valid row."""
    raw = order_records(spark, data_dir).where("order_id is not null").select(*RAW_ORDER_COLUMNS)
    judged = raw.withColumn("reason", strict_rejection_reason(F.lit(True)))
    row, usable = F.struct("ingest_seq", *[c for c in RAW_ORDER_COLUMNS if c != "ingest_seq"]), F.col("reason") == "accepted"
    per_run = judged.groupBy("order_id", "run_id").agg(
        F.min(F.struct("ingest_seq", "reason")).alias("first"), F.min(F.when(usable, row)).alias("valid"))
    lost = (per_run.groupBy("order_id").agg(
        F.max(F.col("first.reason") == "accepted").alias("loaded"),
        F.min(F.when(F.col("valid").isNotNull(), F.struct("valid", "first.reason"))).alias("found"))
        .where("not loaded and found is not null").select("found.valid.*", "found.reason"))
    return lost.select("order_id", "ingest_seq", "run_id", "customer_id", "order_date", "city", "amount", "status", "source_system",
                       r2(F.col("amount") * F.lit(STRICT.tax_rate)).alias("amount_with_tax"),
                       month_label("order_date").alias("month"), "reason")
