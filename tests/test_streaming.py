"""Stream jobs over several micro-batches, restarts and retried batches."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from orderloom.functions.codec import with_decoded
from orderloom.operators.message_batches import assign_batches, stream_accepted
from orderloom.sources.messages import message_stream
from orderloom.sources.tables import order_messages
from orderloom.plans.warehouse import Warehouse
from orderloom.streaming import bronze, ingest, stateful
from orderloom.streaming.ingest import ACCEPTED_COLUMNS


def _split_log(spark, data_dir, cuts):
    """Write the log as several files cut at the given offsets (mid batch of ten), in order."""
    folder = tempfile.mkdtemp(prefix="orderloom-log-")
    staging = tempfile.mkdtemp(prefix="orderloom-log-parts-")
    log = order_messages(spark, data_dir)
    bounds = [0, *cuts, 10**12]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = log.where((F.col("src_offset") >= lo) & (F.col("src_offset") < hi))
        out = os.path.join(staging, f"part{i}")
        part.coalesce(1).write.parquet(out)
        name = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"log-{i:03d}.parquet")
        os.rename(os.path.join(out, name), target)
        stamp = time.time() - 1000 + i
        os.utime(target, (stamp, stamp))
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _expected(spark, data_dir):
    decoded = assign_batches(with_decoded(order_messages(spark, data_dir)))
    return _rows(stream_accepted(decoded).select(*ACCEPTED_COLUMNS))


def test_ingest_over_micro_batches_that_split_batches_of_ten(spark, sf001):
    folder = _split_log(spark, sf001, [13, 27, 61, 95])
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="orderloom-out-"))
    stream = message_stream(spark, folder, files_per_trigger=1)
    q = ingest.start_ingest(wh, stream)
    q.awaitTermination()
    assert _rows(ingest.accepted_orders(wh)) == _expected(spark, sf001)
    assert wh.table("stream_daily_revenue").select("epoch").distinct().count() == 5
    log = order_messages(spark, sf001).groupBy("src_partition", F.floor(F.col("src_offset") / 10)).count()
    batches = ingest.batch_log(wh)
    assert _rows(batches.select("src_partition", "batch_id", "received")) == _rows(log)
    assert batches.agg(F.sum("written")).first()[0] == len(_expected(spark, sf001))
    assert wh.table("stream_batches").where("received != 10").count() == 0


def test_ingest_resumes_after_a_restart_without_loss_or_repeats(spark, sf001):
    folder = _split_log(spark, sf001, [33, 58])
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="orderloom-out-"))
    stream = message_stream(spark, folder, files_per_trigger=1)
    q = ingest.start_ingest(wh, stream, available_now=False, processing_time="1 second")
    deadline = time.time() + 120
    while time.time() < deadline and (q.lastProgress is None or q.lastProgress["batchId"] < 0):
        time.sleep(0.5)
    q.stop()
    q2 = ingest.start_ingest(wh, message_stream(spark, folder, files_per_trigger=1))
    q2.awaitTermination()
    assert _rows(ingest.accepted_orders(wh)) == _expected(spark, sf001)


def test_a_retried_epoch_adds_no_rows(spark, sf001, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="orderloom-out-"))
    log = order_messages(spark, sf001)
    cut_off = spark.createDataFrame([(99, 0, None, b'{"order_id": 6, "city"')], log.schema)  # made up
    log = log.union(cut_off)
    folder = tempfile.mkdtemp(prefix="orderloom-log-") + "/log"
    log.write.parquet(folder)
    # The first command dies after its rows are written, so its micro-batch is not committed.
    with monkeypatch.context() as m:
        m.setattr(ingest.log, "info", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            ingest.start_ingest(wh, message_stream(spark, folder)).awaitTermination()
    first = _rows(ingest.accepted_orders(wh))
    letters = wh.table("stream_dead_letters").count()
    ingest.start_ingest(wh, message_stream(spark, folder)).awaitTermination()
    assert wh.table("stream_dead_letters").count() == letters > 0
    assert _rows(ingest.accepted_orders(wh)) == first
    assert first == _expected(spark, sf001)


def test_all_rejected_batch_writes_nothing(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="orderloom-out-"))
    # Made-up messages: one cancelled order and one malformed value.
    rows = [(0, 0, None, b'{"order_id": 5, "city": "A", "amount": 1.0, "status": "cancelled", '
                         b'"order_date": "2026-01-01"}'),
            (0, 1, None, b'{"order_id": 6, "city"')]
    batch = spark.createDataFrame(rows, "src_partition INT, src_offset BIGINT, msg_ts TIMESTAMP, value BINARY")
    ingest.write_orders(ingest.provision(wh), batch, 0)
    assert ingest.accepted_orders(wh).count() == 0
    assert wh.table("stream_dead_letters").count() == 1


def test_running_daily_revenue_matches_the_batch_figures(spark, sf001):
    folder = _split_log(spark, sf001, [40, 77])
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="orderloom-out-"))
    q = ingest.start_ingest(wh, message_stream(spark, folder, files_per_trigger=1))
    q.awaitTermination()
    from orderloom.operators.revenue import revenue_summary

    decoded = assign_batches(with_decoded(order_messages(spark, sf001)))
    expected = revenue_summary(stream_accepted(decoded), ["order_date"], orders_name="orders",
                               revenue_name="revenue", mean_name=None)
    assert _rows(ingest.daily_revenue(wh)) == _rows(expected)


def test_global_dedup_state_spans_micro_batches(spark, sf001):
    folder = _split_log(spark, sf001, [20, 50, 80])
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="orderloom-out-"))
    agg = stateful.first_valid_per_order(message_stream(spark, folder, files_per_trigger=1))
    stateful.start_update_stream(wh, "orders", agg, ["order_id"]).awaitTermination()
    got = stateful.current_state(wh, "orders", ["order_id"])
    batch = stateful.first_valid_per_order(order_messages(spark, sf001))
    assert _rows(got) == _rows(batch)


def test_quarantine_causes(spark):
    from orderloom.jobs.message_jobs import quarantine_causes

    # Made-up message values, one per kind of defect.
    values = {
        0: b'{"order_id": 1, "city": "A", "order_date": "2026-01-01"}',
        1: b"",
        2: b'{"order_id": 2, "city"',
        3: b"[]",
        4: b'{"order_id": null, "order_date": "2026-01-01"}',
        5: b'{"city": "A", "order_date": "2026-01-01"}',
        6: b'{"order_id": "7", "order_date": "2026-01-01"}',
        7: b'{"order_id": 8, "order_date": "2026-02-30"}',
    }
    rows = [(0, off, None, v) for off, v in values.items()]
    df = spark.createDataFrame(rows, "src_partition INT, src_offset BIGINT, msg_ts TIMESTAMP, value BINARY")
    got = {r.src_offset: r.cause for r in quarantine_causes(with_decoded(df)).collect()}
    assert got == {0: None, 1: "empty", 2: "malformed_json", 3: "not_an_object", 4: "missing_order_id",
                   5: "missing_order_id", 6: "bad_order_id", 7: "bad_order_date"}


def test_upsert_state_survives_a_restart(spark, sf001):
    folder = _split_log(spark, sf001, [30, 70])
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="orderloom-out-"))
    agg = stateful.last_valid_per_order(message_stream(spark, folder, files_per_trigger=1))
    q = stateful.start_update_stream(wh, "orders", agg, ["order_id"], available_now=False, processing_time="1 second")
    deadline = time.time() + 120
    while time.time() < deadline and (q.lastProgress is None or q.lastProgress["batchId"] < 0):
        time.sleep(0.5)
    q.stop()
    again = stateful.last_valid_per_order(message_stream(spark, folder, files_per_trigger=1))
    stateful.start_update_stream(wh, "orders", again, ["order_id"]).awaitTermination()
    got = stateful.current_state(wh, "orders", ["order_id"])
    assert _rows(got) == _rows(stateful.last_valid_per_order(order_messages(spark, sf001)))


def test_compaction_keeps_the_current_table_unchanged(spark, sf001):
    folder = _split_log(spark, sf001, [25, 50, 75])
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="orderloom-out-"))
    agg = stateful.last_valid_per_order(message_stream(spark, folder, files_per_trigger=1))
    stateful.start_update_stream(wh, "orders", agg, ["order_id"], compact_every=4).awaitTermination()
    states = wh.table("orders")
    assert states.count() == states.select("order_id").distinct().count()
    got = stateful.current_state(wh, "orders", ["order_id"])
    assert _rows(got) == _rows(stateful.last_valid_per_order(order_messages(spark, sf001)))


def test_a_lost_checkpoint_is_refused(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="orderloom-out-"))
    batch = order_messages(spark, sf001)
    ingest.write_orders(ingest.provision(wh), batch, 0)
    with pytest.raises(ValueError, match="checkpoint"):
        ingest.start_ingest(wh, message_stream(spark, f"{sf001}/order_messages.parquet"))


def test_commands_in_a_row_store_every_message_once(spark, sf001):
    """A second command reads only what came in since; each message is an order or a dead letter."""
    folder = _split_log(spark, sf001, [44])
    late = os.path.join(tempfile.mkdtemp(prefix="orderloom-late-"), "log-001.parquet")
    os.rename(os.path.join(folder, "log-001.parquet"), late)
    root = tempfile.mkdtemp(prefix="orderloom-out-")
    for count in (1, 2, 2):
        if count == 2 and os.path.exists(late):
            os.rename(late, os.path.join(folder, "log-001.parquet"))
        wh = Warehouse(spark, root)
        bronze.start_bronze_ingest(wh, message_stream(spark, folder)).awaitTermination()
        assert wh.table(bronze.MESSAGES).select("epoch").distinct().count() == count
    key = ["src_partition", "src_offset"]
    stored = wh.table(bronze.MESSAGES).select(*key).union(wh.table(bronze.DEAD_LETTERS).select(*key))
    assert _rows(stored) == _rows(order_messages(spark, sf001).select(*key))
    row = wh.table(bronze.MESSAGES).select("order_month", "order_date", "source_system", "loaded_at").first()
    assert row.order_month == row.order_date.year * 100 + row.order_date.month and row.source_system and row.loaded_at


def test_valid_messages_of_any_id_and_spacing(spark):
    # Made-up messages: an id beyond 32 bits and white space around the object.
    values = [b'{"order_id": 3000000000, "city": "A", "amount": 1.0, "status": "completed", "order_date": "2026-01-01"}',
              b'\r\n\t {"order_id": 2, "city": "A", "amount": 1.0, "status": "completed", "order_date": "2026-01-01"} \n']
    batch = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                                  "src_partition INT, src_offset BIGINT, msg_ts TIMESTAMP, value BINARY")
    assert [(r.is_valid, r.order_id) for r in with_decoded(batch).collect()] == [(True, 3_000_000_000), (True, 2)]
    wh = ingest.provision(Warehouse(spark, tempfile.mkdtemp(prefix="orderloom-out-")))
    ingest.write_orders(wh, batch, 0)  # the table's ids have 32 bits, so the other order is kept as a dead letter
    assert [r.order_id for r in ingest.accepted_orders(wh).collect()] == [2]
    assert [r.src_offset for r in wh.table("stream_dead_letters").collect()] == [0]
