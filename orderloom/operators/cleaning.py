"""Validation rules and the two cleaning profiles.

Cleaning always deduplicates *first*, keeping the first-arrived row of each
order id, and only then applies the validity rules: an id whose first row is
invalid is lost even when a later copy is valid.

=========================  ==========================  ===========================
rule                       strict (medallion load)     lenient (extract, stream)
=========================  ==========================  ===========================
amount null or NaN         rejected                    rejected
amount < 0                 rejected                    rejected
amount = 0                 rejected                    kept
city null                  rejected                    rejected
city ''                    rejected                    kept
status != 'completed'      rejected                    rejected
amount                     unrounded                   rounded to cents
amount_with_tax            r2(amount * 1.2)            r2(rounded amount * 1.12)
=========================  ==========================  ===========================
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import checked_int, month_label, parse_iso_date
from orderloom.functions.money import missing_amount, r2
from orderloom.operators.dedup import keep_first

COMPLETED = "completed"


@dataclass(frozen=True)
class CleaningProfile:
    name: str
    reject_zero_amount: bool
    reject_empty_city: bool
    round_amount: bool
    tax_rate: float


STRICT = CleaningProfile("strict", reject_zero_amount=True, reject_empty_city=True,
                         round_amount=False, tax_rate=1.2)
LENIENT = CleaningProfile("lenient", reject_zero_amount=False, reject_empty_city=False,
                          round_amount=True, tax_rate=1.12)


def amount_present(amount="amount") -> Column:
    return ~missing_amount(amount)


def amount_positive(amount="amount") -> Column:
    return F.col(amount) > 0


def amount_non_negative(amount="amount") -> Column:
    return F.col(amount) >= 0


def city_present(city="city") -> Column:
    return F.col(city).isNotNull()


def city_non_empty(city="city") -> Column:
    """'' is rejected; ' ' is not (no trimming)."""
    return F.col(city) != ""


def status_completed(status="status") -> Column:
    """Exact, case- and space-sensitive match."""
    return F.col(status) == COMPLETED


def is_valid(profile: CleaningProfile) -> Column:
    """Row-level validity under a profile; never null."""
    rule = amount_present() & (
        amount_positive() if profile.reject_zero_amount else amount_non_negative())
    rule = rule & city_present()
    if profile.reject_empty_city:
        rule = rule & city_non_empty()
    rule = rule & status_completed()
    return F.coalesce(rule, F.lit(False))


def strict_rejection_reason(is_first: Column) -> Column:
    """The first strict rule a row breaks, or 'accepted'."""
    return (
        F.when(~is_first, "duplicate")
        .when(missing_amount("amount"), "missing_amount")
        .when(F.col("amount") <= 0, "non_positive_amount")
        .when(F.col("city").isNull(), "missing_city")
        .when(F.col("city") == "", "empty_city")
        .when(~F.coalesce(status_completed(), F.lit(False)), "not_completed")
        .otherwise("accepted")
    )


def clean_orders(df: DataFrame, profile: CleaningProfile = STRICT,
                 keys: Sequence[str] = ("order_id",), order: Sequence = ("ingest_seq",),
                 require_complete: bool = False) -> DataFrame:
    """Dedup (first arrival per key), validate, and add ``amount_with_tax`` and ``month``.

    ``keys`` sets the dedup scope: ``("run_id", "order_id")`` cleans every load
    run as its own batch in one job.  ``require_complete`` also drops rows with
    a null order id, customer id or order date (they cannot be stored in silver).
    """
    kept = keep_first(df, list(keys), list(order)).where(is_valid(profile))
    if require_complete:
        kept = kept.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
                          & F.col("order_date").isNotNull())
    if profile.round_amount:
        kept = kept.withColumn("amount", r2("amount"))
    return kept.withColumns({
        "amount_with_tax": r2(F.col("amount") * F.lit(profile.tax_rate)),
        "month": month_label("order_date"),
    })


def lenient_kept(lines: DataFrame, keys: Sequence[str] = ("order_id",),
                 order: Sequence = ("line_no",)) -> DataFrame:
    """First line per key, lenient rules, amount rounded to cents (after the rules,
    so -0.004 is dropped while 0.004 becomes 0.0)."""
    kept = keep_first(lines, list(keys), list(order)).where(is_valid(LENIENT))
    return kept.withColumn("amount", r2("amount"))


def clean_extract(extract: DataFrame, narrow_id: bool = True,
                  date_as_timestamp: bool = False) -> DataFrame:
    """Lenient cleaning of full-refresh lines (text dates), in ``line_no`` order.

    The date text is parsed only after the rules, so a bad date fails the job
    only when its line survives cleaning.  ``narrow_id`` casts the id to INT
    and fails on ids beyond 32 bits.
    """
    kept = lenient_kept(extract)
    order_date = parse_iso_date("order_date")
    if date_as_timestamp:
        order_date = order_date.cast("timestamp_ntz")
    out = kept.withColumn("order_date", order_date)
    out = out.withColumns({
        "amount_with_tax": r2(F.col("amount") * F.lit(LENIENT.tax_rate)),
        "month": month_label(F.col("order_date")),
    })
    if narrow_id:
        out = out.withColumn("order_id", checked_int("order_id"))
    return out
