"""Order messages: JSON bytes to typed records and back.

A message is usable ("valid") when its value is one JSON object, and nothing
else, whose ``order_id`` is an integer and whose ``order_date`` is a 'yyyy-MM-dd' date.  Decoding uses ``from_json`` with a fixed schema, so bad
values never stop a job: they are marked invalid and can be quarantined with
their partition and offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import try_iso_date
from orderloom.schemas import ORDER_EVENT

EVENT_FIELDS = ["order_id", "city", "amount", "status", "order_date"]


def decode_value(value) -> Column:
    """UTF-8 JSON bytes to the order-event struct (fields null where absent or mistyped)."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    return F.from_json(text, ORDER_EVENT, {
        "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def one_object(text: Column) -> Column:
    """Whether the text is a single JSON object: as the only element of an array it stays one."""
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>",
                          {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    bare = F.btrim(text, F.lit(" \t\r\n"))
    return bare.startswith("{") & bare.endswith("}") & (F.size(wrapped) == 1)


def with_decoded(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``is_valid`` and the five event fields, all null for an invalid message."""
    ev = decode_value(value)
    text = F.col(value).cast("string")
    # from_json stops after the first object; the outermost braces of a balanced text tell.
    is_object = one_object(text)
    parsed = df.withColumn("_ev", ev)
    valid = (
        is_object
        & F.col("_ev").isNotNull()
        & F.col("_ev.order_id").isNotNull()
        & try_iso_date(F.col("_ev.order_date")).isNotNull()
    )
    parsed = parsed.withColumn("is_valid", F.coalesce(valid, F.lit(False)))
    fields = {f: F.when(F.col("is_valid"), F.col(f"_ev.{f}")) for f in EVENT_FIELDS}
    return parsed.withColumns(fields).drop("_ev")


def encode_value(cols=None) -> Column:
    """An order record as UTF-8 JSON bytes with explicit nulls; NaN amounts become null."""
    names = cols or EVENT_FIELDS
    parts = []
    for name in names:
        c = F.col(name)
        if name == "amount":
            c = F.nanvl(c, F.lit(None).cast("double"))
        parts.append(c.alias(name))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}).cast("binary")
