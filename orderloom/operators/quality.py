"""Data-quality measures of a raw batch.

The counters are computed on raw rows, copies included, so one row can hit
several of them; zero amounts and unfinished orders have no counter of their
own but are rejected.  Counters therefore do not add up to ``rejected_rows``.

A report covers a batch scope: nothing (one batch), ``run_id`` (every load run
is its own batch) or ``source_system``.  Reports alone come from one pass
(``quality_measures``): the copies of an order id are counted together with the
verdict on the first to arrive.  Loads flag every row anyway, because they also
write them, and count the flags (``report_measures``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import missing_amount, score_percent
from orderloom.operators.cleaning import (
    STRICT, CleaningProfile, is_valid, strict_rejection_reason,
)
from orderloom.operators.dedup import flag_first

MEASURES = [
    "total_raw_rows", "duplicate_order_ids", "null_amount_count",
    "negative_amount_count", "null_city_count", "accepted_rows",
    "rejected_rows", "data_quality_score",
]


def flag_rows(raw: DataFrame, scope: Sequence[str] = (), profile: CleaningProfile = STRICT,
              order_col: str = "ingest_seq") -> DataFrame:
    """Add ``is_first`` (first arrival of its order id within the scope) and ``accepted``."""
    flagged = flag_first(raw, [*scope, "order_id"], order_col)
    return flagged.withColumn("accepted", F.col("is_first") & is_valid(profile))


def report_measures(flagged: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The eight report measures per group (one row overall when ``group_cols`` is empty)."""
    counts = flagged.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("total_raw_rows"),
        F.count_if(~F.col("is_first")).alias("duplicate_order_ids"),
        F.count_if(missing_amount("amount")).alias("null_amount_count"),
        F.count_if(F.coalesce(F.col("amount") < 0, F.lit(False))).alias("negative_amount_count"),
        F.count_if(F.coalesce(F.col("city"), F.lit("")) == "").alias("null_city_count"),
        F.count_if(F.col("accepted")).alias("accepted_rows"),
    )
    return finish_measures(counts)


def quality_measures(raw: DataFrame, scope: Sequence[str] = (), profile: CleaningProfile = STRICT,
                     order_col: str = "ingest_seq") -> DataFrame:
    """The eight report measures per scope, from one scan and without a join.

    Every task first reduces its rows to one per order id, so an id with very
    many copies costs no more than any other.
    """
    counters = ["total_raw_rows", "null_amount_count", "negative_amount_count", "null_city_count"]
    per_id = raw.groupBy(*scope, "order_id").agg(
        F.count(F.lit(1)).alias("total_raw_rows"),
        F.count_if(missing_amount("amount")).alias("null_amount_count"),
        F.count_if(F.coalesce(F.col("amount") < 0, F.lit(False))).alias("negative_amount_count"),
        F.count_if(F.coalesce(F.col("city"), F.lit("")) == "").alias("null_city_count"),
        F.min_by(is_valid(profile), F.col(order_col)).alias("first_is_valid"),
    )
    counts = per_id.groupBy(*scope).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counters],
        F.coalesce(F.sum(F.col("total_raw_rows") - 1), F.lit(0)).alias("duplicate_order_ids"),
        F.count_if("first_is_valid").alias("accepted_rows"),
    )
    return finish_measures(counts)


def rejection_counts(raw: DataFrame) -> DataFrame:
    """(reason, row_count): all rows by the first strict rule that rejects them, or 'accepted'."""
    reasons = F.array(*map(F.lit, ["missing_amount", "non_positive_amount", "missing_city", "empty_city",
                                   "not_completed", "accepted"]))
    # The position, as a number, keeps the reduction by order id a hash aggregate.
    position = F.array_position(reasons, strict_rejection_reason(F.lit(True)))
    per_id = raw.groupBy("order_id").agg(F.count(F.lit(1)).alias("copies"),
                                         F.min_by(position, F.col("ingest_seq")).alias("position"))
    by_position = per_id.groupBy("position").agg(F.count(F.lit(1)).alias("firsts"),
                                                 F.sum(F.col("copies") - 1).alias("later"))
    return (by_position.select(F.explode(F.array(
                F.struct(F.element_at(reasons, F.col("position").cast("int")).alias("reason"),
                         F.col("firsts").alias("row_count")),
                F.struct(F.lit("duplicate").alias("reason"), F.col("later").alias("row_count")))).alias("c"))
            .select("c.*").where("row_count > 0").groupBy("reason").agg(F.sum("row_count").alias("row_count")))


def finish_measures(counts: DataFrame) -> DataFrame:
    """Derive rejected rows and the score from the counters."""
    return counts.withColumns({
        "rejected_rows": F.col("total_raw_rows") - F.col("accepted_rows"),
        "data_quality_score": score_percent("accepted_rows", "total_raw_rows"),
    })


def quality_report(raw: DataFrame, check_date) -> DataFrame:
    """One report row for the whole input treated as one batch."""
    return quality_measures(raw).select(F.lit(check_date).cast("date").alias("check_date"), *MEASURES)


def raw_overview_counts() -> list[Column]:
    """The counters of a raw history, copies included; they overlap."""
    return [
        F.count(F.lit(1)).alias("total_raw_rows"),
        F.count_if(missing_amount("amount")).alias("null_amount_count"),
        F.count_if(F.coalesce(F.col("amount") < 0, F.lit(False))).alias("negative_amount_count"),
        F.count_if(F.coalesce(F.col("city"), F.lit("")) == "").alias("empty_city_count"),
        F.count_if(~F.coalesce(F.col("status") == "completed", F.lit(False))).alias("not_completed_orders"),
    ]


def raw_overview(raw: DataFrame) -> DataFrame:
    """One-row overview of a raw history."""
    return raw.agg(*raw_overview_counts())
