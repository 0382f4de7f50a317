"""Audit reports against values worked out by hand; all orders are made up for the tests."""

import datetime as dt
import math
import random
import statistics

import pytest
from orderloom.jobs.message_jobs import order_status_transitions


def _orders(spark, folder, amounts):
    day = dt.date(2024, 3, 1)
    rows = [(i, 1, i, 1, day, "Tarn", a, "completed", None) for i, a in enumerate(amounts)]
    spark.createDataFrame(rows, "ingest_seq long, run_id long, order_id long, customer_id long, order_date date, city string, "
                                "amount double, status string, source_system string").write.parquet(f"{folder}/order_records.parquet")
    return str(folder)


def test_status_transitions(spark, tmp_path):
    at = lambda s: dt.datetime(2024, 1, 1, 8, 0, s)
    sent = [(0, at(0), "new"), (1, at(30), "paid"), (2, at(10), "new"), (3, at(40), "new"), (4, at(50), None)]
    value = lambda status: ('{"order_id": 4, "order_date": "2024-01-01"' + (f', "status": "{status}"' if status else "") + "}").encode()
    spark.createDataFrame([(0, o, t, bytearray(value(s))) for o, t, s in sent],
                          "src_partition int, src_offset long, msg_ts timestamp, value binary"
                          ).write.parquet(f"{tmp_path}/order_messages.parquet")
    got = [(r.place, r.status, r.lasted_seconds) for r in order_status_transitions(spark, str(tmp_path)).orderBy("place").collect()]
    assert got == [(1, "new", 30.0), (2, "paid", None)]
