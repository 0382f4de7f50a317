"""Order files: raw orders as JSON lines, the extract as CSV.

Both readers use a fixed schema (no inference) and keep lines that do not
match it aside in a corrupt-record column instead of failing the job; the
set-aside lines are returned as their own frame and counted from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom.schemas import EXTRACT_LINE, RAW_ORDER, RAW_ORDER_COLUMNS

CORRUPT = "_corrupt_record"

# CSV dialect of the extract files: RFC 4180 quoting (a quote inside a field is
# doubled), null as an empty unquoted field, '' as a quoted empty field, NaN as
# NaN, surrounding spaces kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
# When reading, the parser hands an unquoted empty field over as ``nullValue``
# and a quoted one as ``emptyValue``, then turns anything equal to ``nullValue``
# into null.  A marker that never occurs in the data keeps the two apart.
NULL_MARKER = "\u0000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": NULL_MARKER, "emptyValue": ""}


#: Rows of one written file, about one input split of text: the memory of a writing task does not grow with the table.
ROWS_A_FILE = 500_000


@dataclass
class FileRead:
    """Rows that match the schema and the lines set aside."""

    rows: DataFrame
    rejected: DataFrame

    def rejected_count(self) -> int:
        """Number of lines set aside."""
        return self.rejected.count()


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def read_order_lines(spark: SparkSession, path: str) -> FileRead:
    """Raw orders from JSON-lines files, with ``arrival_seq`` in file-path then line order.

    Files are read as text so each line keeps its position: within one file
    split, rows arrive in line order with consecutive increasing ids.  A small
    table with one row per split (file name, split start, line count, first
    id) gives every split the number of lines in all earlier splits, and
    arrival_seq = lines before the split + position inside it.  No sort of the
    rows and no single-task step is needed.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    splits = lines.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_mono0"))
    # One row per file split (input bytes / split size, about 10^6 for 100 TB):
    # small enough for one ordered window and for a broadcast, so that the lines
    # themselves are neither shuffled nor sorted.
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = lines.join(F.broadcast(splits.drop("_n")), ["_file", "_block"]).withColumn(
        "arrival_seq", (F.col("_before") + F.col("_mono") - F.col("_mono0") + 1).cast("long"))
    numbered = numbered.where(F.length(F.trim("value")) > 0)
    schema = _with_corrupt(RAW_ORDER)
    parsed = numbered.withColumn("_r", F.from_json(
        "value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
                          "dateFormat": "yyyy-MM-dd"}))
    parsed = parsed.select("_file", "arrival_seq", "_r.*", F.col("value").alias("_line"))
    bad = F.col(CORRUPT).isNotNull() | F.col("ingest_seq").isNull()
    rows = parsed.where(~bad).select(*RAW_ORDER_COLUMNS, "arrival_seq")
    rejected = parsed.where(bad).select(F.col("_file").alias("file_name"), F.col("_line").alias("line"))
    return FileRead(rows, rejected)


def read_extract_csv(spark: SparkSession, path: str, multiline: bool = False) -> FileRead:
    """Extract lines from CSV files with a header, typed by a fixed schema.

    Fields are read as text and converted with ``try_cast``; a line whose
    field does not convert, or that does not split into the expected fields,
    is set aside.  Checking the conversion explicitly keeps the verdict the
    same whichever columns a later query reads.  ``multiline`` allows line
    breaks inside quoted fields at the cost of reading each file in one task.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in EXTRACT_LINE.fields]
                               + [T.StructField(CORRUPT, T.StringType())])
    raw = (spark.read.schema(text_schema).options(**CSV_READ_OPTIONS)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
           .option("multiLine", str(multiline).lower())
           .csv(path))
    names = [f.name for f in EXTRACT_LINE.fields]
    typed = raw.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in EXTRACT_LINE.fields],
        *[F.col(n).alias(f"_text_{n}") for n in names], CORRUPT)
    bad = F.col(CORRUPT).isNotNull() | F.col("line_no").isNull()
    for f in EXTRACT_LINE.fields:
        if f.dataType != T.StringType():
            bad = bad | (F.col(f"_text_{f.name}").isNotNull() & F.col(f.name).isNull())
    rows = typed.where(~bad).select(*names)
    rejected = typed.where(bad).select(*[F.col(f"_text_{n}").alias(n) for n in names],
                                       F.col(CORRUPT).alias("line"))
    return FileRead(rows, rejected)


def _file_count(rows: DataFrame) -> int:
    """Files for these rows: at least four, and more as the table grows."""
    return max(4, -(-rows.count() // ROWS_A_FILE))


def write_extract_csv(extract: DataFrame, path: str, files: int | None = None) -> None:
    """Write extract lines as CSV files in the reader's dialect, in line order.

    The number of files follows from the number of rows unless it is given.
    ``path`` must not exist yet: nothing already there is replaced.
    """
    (extract.select(*[f.name for f in EXTRACT_LINE.fields])
     .repartitionByRange(files or _file_count(extract), "line_no").sortWithinPartitions("line_no")
     .write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path))


def write_order_lines(raw: DataFrame, path: str, files: int | None = None) -> None:
    """Write raw orders as JSON lines in ingest order; file names sort in the same order.

    The number of files follows from the number of rows unless it is given.
    NaN amounts are written as JSON null; other nulls as explicit JSON nulls.
    ``path`` must not exist yet: nothing already there is replaced.
    """
    out = raw.select(*RAW_ORDER_COLUMNS).withColumn(
        "amount", F.nanvl("amount", F.lit(None).cast("double")))
    (out.repartitionByRange(files or _file_count(raw), "ingest_seq").sortWithinPartitions("ingest_seq")
     .write.mode("errorifexists").option("ignoreNullFields", "false")
     .option("dateFormat", "yyyy-MM-dd").json(path))
