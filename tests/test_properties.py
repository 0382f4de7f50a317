"""Random dirty batches against a plain loop over the rows of the same rules."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderloom.operators.cleaning import STRICT, clean_orders
from orderloom.operators.quality import quality_report
from orderloom.schemas import RAW_ORDER

AMOUNTS = [None, math.nan, -50.0, -0.004, 0.0, 0.004, 10.005, 99.99, 250.0]
CITIES = [None, "", " ", "London", "london ", "Ташкент"]
STATUSES = [None, "", "completed", "Completed", "completed ", "cancelled", "pending"]

row = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.sampled_from(AMOUNTS), st.sampled_from(CITIES), st.sampled_from(STATUSES),
    st.sampled_from([None, dt.date(2026, 1, 5), dt.date(2026, 2, 7)]),
)


def judge(rows):
    """Walks the rows in order of arrival: accepted row numbers, and the report's eight figures."""
    seen, accepted, figures = set(), [], Counter()
    for number, order_id, amount, city, status, _ in rows:
        known = order_id in seen
        seen.add(order_id)
        no_amount = amount is None or math.isnan(amount)
        figures["copies"] += known
        figures["no amount"] += no_amount
        figures["below zero"] += not no_amount and amount < 0
        figures["no city"] += not city
        if not known and not no_amount and amount > 0 and city and status == "completed":
            accepted.append(number)
    good, everything = len(accepted), len(rows)
    score = float(round(Decimal(100 * good) / everything, 2)) if rows else 0.0
    return accepted, (everything, figures["copies"], figures["no amount"], figures["below zero"], figures["no city"],
                      good, everything - good, score)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=14))
def test_strict_cleaning_and_report_match_a_plain_loop(spark, rows):
    numbered = [(i, *r) for i, r in enumerate(rows)]
    raw = spark.createDataFrame(
        [(i, 1, oid, 7, day, city, amount, status, "web_shop")
         for i, oid, amount, city, status, day in numbered], RAW_ORDER)
    accepted, report = judge([(i, oid, amount, city, status, day)
                                    for i, oid, amount, city, status, day in numbered])
    got = sorted(r.ingest_seq for r in clean_orders(raw, STRICT).collect())
    assert got == accepted
    r = quality_report(raw, dt.date(2026, 3, 1)).first()
    assert tuple(r)[1:] == report


def _message(order_id, amount, city, status, day):
    import json

    if order_id == "bad":
        return b'{"order_id": 1, "city"'
    return json.dumps({"order_id": order_id, "city": city, "amount": amount, "status": status,
                       "order_date": day}).encode()


message = st.tuples(
    st.sampled_from([0, 1]),
    st.one_of(st.sampled_from([1, 2, 3, 4, None, "bad"])),
    st.sampled_from([None, -1.0, 0.0, 12.345, 7.5]),
    st.sampled_from([None, "", "Paris"]),
    st.sampled_from(["completed", "pending", None]),
    st.sampled_from(["2026-01-02", "2026-02-31"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, min_size=1, max_size=45), st.lists(st.integers(1, 44), max_size=4))
def test_stream_sink_over_any_micro_batch_split_matches_the_batch_form(spark, msgs, cuts):
    import tempfile

    from orderloom.functions.codec import with_decoded
    from orderloom.operators.message_batches import assign_batches, stream_accepted
    from orderloom.plans.warehouse import Warehouse
    from orderloom.streaming import ingest

    # Made-up message log over two partitions; offsets are gap-free per partition.
    next_offset = {0: 0, 1: 0}
    rows = []
    for part, oid, amount, city, status, day in msgs:
        rows.append((part, next_offset[part], None, _message(oid, amount, city, status, day)))
        next_offset[part] += 1
    schema = "src_partition INT, src_offset BIGINT, msg_ts TIMESTAMP, value BINARY"
    log = spark.createDataFrame(rows, schema)
    expected = sorted(tuple(r) for r in stream_accepted(assign_batches(with_decoded(log)))
                      .select(*ingest.ACCEPTED_COLUMNS).collect())

    # Deliver in order per partition, cut into micro-batches at the given positions.
    bounds = sorted({c for c in cuts if c < len(rows)} | {0, len(rows)})
    wh = ingest.provision(Warehouse(spark, tempfile.mkdtemp(prefix="orderloom-prop-")))
    for epoch, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        ingest.write_orders(wh, spark.createDataFrame(rows[lo:hi], schema), epoch)
    got = sorted(tuple(r) for r in ingest.accepted_orders(wh).collect())
    assert got == expected
