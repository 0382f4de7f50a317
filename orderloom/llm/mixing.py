"""Mixes documents of several sources to target weights.

Each source gets a share of the total budget by its weight.  A source that must give more
than it has is read whole several times (complete epochs); what is then left of its target
is drawn without replacement by the keys of Efraimidis and Spirakis: every document draws
``u ** (1 / quality)`` with u uniform, and the largest keys are taken until the budget is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of a source that are sorted and summed apart from each other.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_epochs: int = 3) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) per source.

    Sources in code-point order, null last, take ``weights`` in turn and share the sum of all
    sizes.  No target exceeds ``most_epochs`` times its source's size; what such sources leave
    goes to the others by weight.  In rising order of limit to weight, the sources at their
    limit come first, so one running sum over this small table (a row per source) finds them.
    """
    everything, by_name = Window.partitionBy(), Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    rated = sizes.select(
        "source", "source_size", (F.col("source_size") * most_epochs).cast("double").alias("limit"),
        F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double").alias("weight"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    earlier, later = (order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing))
    rate = rated.withColumn("rate", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
                            / F.sum("weight").over(later))
    level = F.max(F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.col("rate"))).over(everything)
    return rate.select("source", "source_size",
                       F.least("limit", F.coalesce(level, F.lit(0.0)) * F.col("weight")).alias("target"))


def draw(seed: int, *identity: Column) -> Column:
    """A number in (0, 1) that depends on the seed and a row's identity alone, so reruns agree."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11).cast("double") + 0.5) / float(1 << 53)


def mixture(docs: DataFrame, quality: DataFrame | None = None, weights: tuple[int, ...] = (5, 2, 1),
            most_epochs: int = 3, seed: int = 7) -> DataFrame:
    """How many words of every document the mix takes.

    ``docs`` has doc_id, source and text; ``quality`` may give (doc_id, quality) with positive
    weights, and documents without one count as 1.  Returns for each row of ``docs``: doc_id,
    source, size (its words; null text: 0), source_size, target (of its source) and taken
    (words taken, repeats counted).  The last document drawn from a source is cut to fit, so a
    source's taken words equal its target, rounded down.  Rows that repeat are drawn apart
    from each other; extra columns are ignored.
    """
    sized = docs.select(F.col("doc_id").cast("long"), "source",
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    if quality is not None:
        rated = quality.groupBy("doc_id").agg(F.avg("quality").alias("quality")).where("doc_id is not null")
        sized = sized.join(rated, "doc_id", "left")
    else:
        sized = sized.withColumn("quality", F.lit(1.0))
    # Repeated rows need numbers of their own, which stay the same once the table is stored.
    base = stored(sized.withColumn("row", F.monotonically_increasing_id()), "sizes")
    sums = stored(source_targets(base.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_epochs),
                  "targets")
    keyed = (base.withColumn("key", F.pow(draw(seed, F.col("doc_id"), F.col("source"), F.col("size")),
                                          1 / F.greatest(F.coalesce("quality", F.lit(1.0)), F.lit(1e-3))))
             .withColumn("slice", F.floor((1 - F.col("key")) * SLICES)))
    # A source may hold most of all rows: its slices are summed first, then each one on its own.
    slices = (keyed.groupBy("source", "slice").agg(F.sum("size").alias("words"))
              .withColumn("above", F.sum("words").over(
                  Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)))
              .select(F.col("source").alias("s"), F.col("slice").alias("k"), F.coalesce("above", F.lit(0)).alias("above")))
    inside = (Window.partitionBy("source", "slice").orderBy(F.desc("key"), "doc_id", "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("above") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    target = sums.withColumnRenamed("source", "of")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor(F.col("target")) - epochs * F.col("source_size")
    return (keyed.join(slices, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k")))
            .withColumn("before", before)
            .join(target, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("before"))))
                    .cast("long").alias("taken")))
