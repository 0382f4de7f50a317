"""Column expressions shared by every job (JVM-side, codegen friendly)."""

from orderloom.functions.money import (
    missing_amount, micro_units, money_mean, money_total, r2, score_percent,
)
from orderloom.functions.dates import (
    format_iso_date, hour_utc, month_key, month_label, parse_iso_date, utc_date,
)
