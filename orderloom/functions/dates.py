"""Date and time expressions.  All of them are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(d) -> Column:
    """'yyyy-MM' of a date; null for a null date."""
    return F.date_format(_col(d), "yyyy-MM")


def format_iso_date(d) -> Column:
    """A date rendered as 'yyyy-MM-dd' text."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def month_key(d) -> Column:
    """Integer month such as 202601."""
    c = _col(d)
    return F.year(c) * 100 + F.month(c)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def hour_utc(ts) -> Column:
    """A timestamp truncated to its UTC hour."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(secs / F.lit(3600)) * F.lit(3600))


def try_iso_date(text) -> Column:
    """A 'yyyy-MM-dd' text as a date; null when it is not exactly such a date."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_iso_date(text, what: str = "order_date") -> Column:
    """A 'yyyy-MM-dd' text as a date; a non-null text that does not parse fails the query."""
    t = _col(text)
    parsed = try_iso_date(t)
    return F.when(t.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparseable {what}: "), t))
                  ).otherwise(parsed)


def fits_int(c) -> Column:
    """Whether a BIGINT fits in 32 bits; true for null."""
    return F.coalesce(_col(c).between(-(1 << 31), (1 << 31) - 1), F.lit(True))


def checked_int(c, what: str = "order_id") -> Column:
    """Narrow a BIGINT to INT; a value beyond 32 bits fails the query."""
    v = _col(c)
    out_of_range = (v < F.lit(-2147483648)) | (v > F.lit(2147483647))
    return F.when(out_of_range,
                  F.raise_error(F.concat(F.lit(f"{what} beyond 32 bits: "), v.cast("string")))
                  ).otherwise(v).cast("int")
