"""File readers: fixed schemas, arrival order, set-aside lines, CSV null and '' handling."""

import os
import tempfile

from pyspark.sql import functions as F

from orderloom.schemas import EXTRACT_LINE, RAW_ORDER
from orderloom.sources import files
from orderloom.sources.tables import order_extract, order_records


def test_json_lines_round_trip_keeps_arrival_order(spark, odd):
    path = os.path.join(tempfile.mkdtemp(prefix="orderloom-json-"), "orders")
    raw = order_records(spark, odd)
    files.write_order_lines(raw, path, files=5)
    read = files.read_order_lines(spark, path)
    rows = read.rows.orderBy("arrival_seq").collect()
    seqs = [r.ingest_seq for r in rows]
    assert seqs == sorted(seqs)
    arrivals = [r.arrival_seq for r in rows]
    assert len(set(arrivals)) == len(arrivals)
    expected = raw.withColumn("amount", F.nanvl("amount", F.lit(None).cast("double")))
    assert read.rows.drop("arrival_seq").exceptAll(expected).count() == 0
    assert expected.exceptAll(read.rows.drop("arrival_seq")).count() == 0
    assert read.rejected_count() == 0


def test_larger_tables_are_written_to_more_files(spark, monkeypatch):
    """No task holds a share of the table that grows with it, neither on writing nor on reading."""
    monkeypatch.setattr(files, "ROWS_A_FILE", 100)
    folder = tempfile.mkdtemp(prefix="orderloom-many-")
    raw = spark.range(1, 1001).select(*[
        (F.col("id") if f.name == "ingest_seq" else F.lit(1)).cast(f.dataType).alias(f.name) if f.name != "order_date"
        else F.lit("2026-01-02").cast("date").alias(f.name) for f in RAW_ORDER.fields])
    files.write_order_lines(raw, f"{folder}/orders")
    extract = spark.range(1, 1001).select(*[
        (F.col("id") if f.name == "line_no" else F.lit("1")).cast(f.dataType).alias(f.name) for f in EXTRACT_LINE.fields])
    files.write_extract_csv(extract, f"{folder}/extract")
    for written in ("orders", "extract"):
        assert sum(n.startswith("part-") for n in os.listdir(f"{folder}/{written}")) == 10
    read = files.read_order_lines(spark, f"{folder}/orders").rows
    assert [(r.ingest_seq, r.arrival_seq) for r in read.orderBy("arrival_seq").collect()] == [(i, i) for i in range(1, 1001)]
    assert "SortMergeJoin" not in read._jdf.queryExecution().executedPlan().toString()


def test_json_lines_that_do_not_match_the_schema_are_set_aside(spark):
    path = tempfile.mkdtemp(prefix="orderloom-json-bad-")
    # Made-up lines: one good row, one cut off, one with text where a number belongs.
    lines = [
        '{"ingest_seq": 1, "run_id": 1, "order_id": 10, "customer_id": 5, "order_date": "2026-01-02", '
        '"city": " Ölby ", "amount": 12.5, "status": "completed", "source_system": null}',
        '{"ingest_seq": 2, "run_id": 1, "order_id": 11',
        '{"ingest_seq": 3, "run_id": 1, "order_id": "eleven", "customer_id": 5}',
    ]
    with open(os.path.join(path, "part-0.json"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    read = files.read_order_lines(spark, path)
    rows = read.rows.collect()
    assert [(r.ingest_seq, r.city) for r in rows] == [(1, " Ölby ")]
    assert read.rejected_count() == 2
    assert read.rejected.count() == 2


def test_csv_round_trip_keeps_null_empty_spaces_and_nan(spark, odd):
    path = os.path.join(tempfile.mkdtemp(prefix="orderloom-csv-"), "extract")
    extract = order_extract(spark, odd)
    files.write_extract_csv(extract, path)
    read = files.read_extract_csv(spark, path)
    assert read.rows.exceptAll(extract).count() == 0
    assert extract.exceptAll(read.rows).count() == 0
    assert read.rejected_count() == 0


def test_csv_quoting_rules(spark):
    path = tempfile.mkdtemp(prefix="orderloom-csv-hand-")
    text = ('line_no,order_id,city,amount,status,order_date\n'
            '1,7,,1.5,completed,2026-01-01\n'
            '2,8,"",NaN,completed,2026-01-01\n'
            '3,9,"a, ""b"" ",2,completed ,2026-01-01\n'
            '4,x,A,2,completed,2026-01-01\n')
    with open(os.path.join(path, "extract.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    read = files.read_extract_csv(spark, path)
    rows = {r.line_no: r for r in read.rows.collect()}
    assert rows[1].city is None
    assert rows[2].city == "" and rows[2].amount != rows[2].amount
    assert rows[3].city == 'a, "b" ' and rows[3].status == "completed "
    assert 4 not in rows
    assert read.rejected_count() == 1


def test_writers_never_replace_existing_files(spark, odd):
    path = tempfile.mkdtemp(prefix="orderloom-existing-")
    try:
        files.write_extract_csv(order_extract(spark, odd), path)
    except Exception:
        pass
    else:
        raise AssertionError("writing into an existing folder must fail")
