"""First-arrived dedup and latest-version selection.

Both are "one row per key" problems.  They are written so that a single hot
key (for example all rows with a null order id, or one re-sent order) never
lands whole in one task:

* ``keep_first`` / ``latest_version`` filter ``row_number() == 1``.  Spark
  turns that into a partial WindowGroupLimit *before* the shuffle, so every
  map task forwards at most one row per key.
* ``flag_first`` needs a verdict for every row (duplicates are reported, not
  only dropped).  It pre-aggregates the first arrival per key with a partial
  hash aggregate, then joins back on (key, arrival position).  The join key
  contains the arrival column, so the rows of a hot key spread over all
  shuffle partitions instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_cols(order: Sequence) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Keep the first row per key in the given order; null keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*_order_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_version(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """Keep the newest row per key; ``newest_first`` lists descending sort columns."""
    return keep_first(df, keys, newest_first)


def flag_first(df: DataFrame, keys: Sequence[str], order_col: str,
               flag: str = "is_first") -> DataFrame:
    """Add a boolean ``flag``: true on the first-arrived row of each key.

    ``order_col`` must be unique within a key (an arrival sequence or offset).
    Null keys are one group, as in pandas' ``duplicated``.
    """
    key_alias = {k: f"_fk{i}" for i, k in enumerate(keys)}
    firsts = (
        df.groupBy(*keys)
        .agg(F.min(order_col).alias("_first_pos"))
        .select(*[F.col(k).alias(a) for k, a in key_alias.items()], "_first_pos")
    )
    cond = [F.col(k).eqNullSafe(F.col(a)) for k, a in key_alias.items()]
    cond.append(F.col(order_col) == F.col("_first_pos"))
    joined = df.join(firsts, on=cond, how="left")
    return joined.withColumn(flag, F.col("_first_pos").isNotNull()).drop(
        "_first_pos", *key_alias.values())
