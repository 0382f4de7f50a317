"""Date expressions against values worked out by hand."""

import datetime

from pyspark.sql import functions as F

from orderloom.functions.dates import fits_int, format_iso_date, month_key, month_label


def test_dates_as_text_and_months(spark):
    days = spark.createDataFrame([(datetime.date(2026, 1, 5),), (datetime.date(999, 12, 31),), (None,)], "d DATE")
    got = days.select(format_iso_date("d"), month_key("d"), month_label("d")).collect()
    assert [tuple(r) for r in got] == [("2026-01-05", 202601, "2026-01"), ("0999-12-31", 99912, "0999-12"), (None, None, None)]


def test_ids_of_32_bits(spark):
    ids = spark.createDataFrame([(v,) for v in ((1 << 31) - 1, 1 << 31, -(1 << 31), -(1 << 31) - 1, None)], "v BIGINT")
    assert [r[0] for r in ids.select(fits_int(F.col("v"))).collect()] == [True, False, True, False, True]
