"""Money arithmetic.

Rules that results depend on:

* A NaN amount means "missing", exactly like null (``nanvl`` to null first),
  because ``NaN > 0`` is true in Spark.
* ``r2`` rounds one double to cents half to even on the double itself:
  ``rint(x * 100) / 100``.  Spark's ``round`` (half up) and ``bround`` on
  doubles give other answers for values like 0.125 or 10.005.
* Sums are exact: every amount is taken to 6 decimals as an integer number of
  micro-units and summed as DECIMAL(38,0), so the result does not depend on
  partitioning or summation order.  Totals and means are then rounded half to
  even on the exact rational value, using integer remainder arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO = 1_000_000
INT_DEC = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_amount(amount) -> Column:
    """True when the amount is null or NaN."""
    a = _col(amount)
    return a.isNull() | F.isnan(a)


def nan_to_null(amount) -> Column:
    a = _col(amount)
    return F.nanvl(a, F.lit(None).cast("double"))


def r2(x) -> Column:
    """Round a double to cents, half to even on its binary value."""
    return F.rint(_col(x) * F.lit(100.0)) / F.lit(100.0)


def micro_units(amount) -> Column:
    """The amount in exact micro-units (6 decimals) as DECIMAL(38,0); NaN is null."""
    dec6 = nan_to_null(amount).cast("decimal(38,6)")
    return (dec6 * F.lit(MICRO)).cast(INT_DEC)


def _half_even_div(num: Column, den: Column) -> Column:
    """num / den rounded half to even, for integer decimals num and den > 0."""
    num = num.cast(INT_DEC)
    den = den.cast(INT_DEC)
    mag = F.abs(num)
    rem = mag % den
    quo = ((mag - rem) / den).cast(INT_DEC)
    twice = rem * F.lit(2)
    up = (twice > den) | ((twice == den) & ((quo % F.lit(2)) == F.lit(1)))
    rounded = F.when(up, quo + F.lit(1)).otherwise(quo).cast(INT_DEC)
    return F.when(num < 0, -rounded).otherwise(rounded)


def money_total(micro_sum) -> Column:
    """An exact micro-unit sum rounded half to even to cents, as a double."""
    cents = _half_even_div(_col(micro_sum), F.lit(MICRO // 100))
    return cents.cast("double") / F.lit(100.0)


def money_mean(micro_sum, count) -> Column:
    """(exact sum / count) rounded half to even to cents; null when count is 0."""
    n = _col(count)
    cents = _half_even_div(_col(micro_sum), n.cast(INT_DEC) * F.lit(MICRO // 100))
    return F.when(n > 0, cents.cast("double") / F.lit(100.0))


def score_percent(accepted, total) -> Column:
    """accepted / total * 100 rounded to 2 places like Python's round(); 0 for no rows.

    ``format_number`` rounds the exact binary value half to even, which is what
    Python's ``round(x, 2)`` does.
    """
    acc = _col(accepted).cast("double")
    tot = _col(total).cast("double")
    pct = F.try_divide(acc, tot) * F.lit(100.0)
    text = F.regexp_replace(F.format_number(pct, 2), ",", "")
    return F.when(_col(total) > 0, text.cast("double")).otherwise(F.lit(0.0))
