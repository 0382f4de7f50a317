"""DuckDB SQL fragments used by the reference queries that test the jobs.

They restate the money and version rules in plain SQL over HUGEINT, so the
reference answers are exact and independent of Spark.
"""

from __future__ import annotations


def micro(amount: str = "amount") -> str:
    """Exact micro-units of an amount (NaN treated as missing)."""
    return (f"CAST(CAST(CASE WHEN isnan({amount}) THEN NULL ELSE {amount} END "
            f"AS DECIMAL(38,6)) * 1000000 AS HUGEINT)")


def half_even(num: str, den: str) -> str:
    """num / den rounded half to even, for HUGEINT num and positive den."""
    a = f"abs({num})"
    q = f"({a} // ({den}))"
    r = f"({a} % ({den}))"
    up = f"(2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 = 1))"
    return (f"(CASE WHEN ({num}) < 0 THEN -1 ELSE 1 END) * "
            f"({q} + CASE WHEN {up} THEN 1 ELSE 0 END)")


def money_total(micro_sum: str) -> str:
    return f"CAST({half_even(micro_sum, '10000')} AS DOUBLE) / 100"


def money_mean(micro_sum: str, count: str) -> str:
    return (f"CASE WHEN ({count}) > 0 THEN "
            f"CAST({half_even(micro_sum, f'CAST({count} AS HUGEINT) * 10000')} AS DOUBLE) / 100 END")


def r2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


def score(accepted: str, total: str) -> str:
    return (f"CASE WHEN ({total}) > 0 THEN "
            f"CAST(printf('%.2f', CAST({accepted} AS DOUBLE) / CAST({total} AS DOUBLE) * 100) AS DOUBLE) "
            f"ELSE 0.0 END")


def utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


CURRENT_SILVER = """
current_silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY month, order_id
                                 ORDER BY loaded_at DESC, run_id DESC) AS rn
    FROM clean_order_versions) WHERE rn = 1)
"""

CURRENT_GOLD = """
current_gold AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_date
                                 ORDER BY calculated_at DESC, run_id DESC) AS rn
    FROM daily_revenue_versions) WHERE rn = 1)
"""

# Strict cleaning of raw orders with a dedup scope: first arrival per
# (scope..., order_id), then the strict rules.
def strict_flags(scope: str = "") -> str:
    part = f"{scope}, order_id" if scope else "order_id"
    return f"""
flagged AS (
  SELECT *,
    ingest_seq = min(ingest_seq) OVER (PARTITION BY {part}) AS is_first,
    coalesce(amount IS NOT NULL AND NOT isnan(amount) AND amount > 0
             AND city IS NOT NULL AND city <> '' AND status = 'completed', false) AS valid
  FROM order_records)
"""
