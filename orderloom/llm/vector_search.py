"""Exact nearest vectors by inner product, with a vector-approximation file.

Every vector is stored twice: exactly, and as a grid cell of a few bits per component.  A
query first scans only the cells.  They bound its inner product with every vector from below
and above, which rules out nearly all.  The exact vectors of the rest are then read in the
order of their bounds until no unread one can reach the k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.stored import stored

SCALE = 256
#: Width of a cell in units of the scaled components.
CELL = 4
#: Vectors that a task holds, and queries that are compared with them at a time.
VECTOR_BLOCK, QUERY_BLOCK = 1 << 14, 1 << 8


def scaled(embedding: Column) -> Column:
    """floor(256 x) of every component; null if the vector or any component is not a finite number."""
    fine = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(fine, F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE)))


def _numbers(column: pa.Array, n: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)


def _survivors(k: int):
    def compare(low: np.ndarray, keys: np.ndarray, query: np.ndarray, ids: np.ndarray):
        """Of one block of vectors, those that can be among each query's k best of this block."""
        base = query @ low.T
        above, below = (CELL - 1) * np.maximum(query, 0).sum(1), (CELL - 1) * np.minimum(query, 0).sum(1)
        kth = np.partition(base, len(keys) - k, 1)[:, len(keys) - k] if len(keys) > k else np.full(len(query), -np.inf)
        row, column = np.nonzero(base + above[:, None] >= (kth + below)[:, None])
        bound = base[row, column]
        return pa.record_batch([pa.array(x) for x in (ids[row], keys[column], bound + above[row], bound + below[row])],
                               ["query_id", "key", "upper", "lower"])

    def run(batches):
        """Holds the cells of one block while the queries, which are sorted behind them, pass by."""
        held, cells, keys = None, [], []
        for batch in batches:
            block = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            cuts = np.flatnonzero((block[:, 1:] != block[:, :-1]).any(0)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(batch)]):
                if low == high:
                    continue
                if held != tuple(block[:2, low]):
                    held, cells, keys = tuple(block[:2, low]), [], []
                ids = batch.column(3).slice(low, high - low).to_numpy()
                vectors = _numbers(batch.column(4).slice(low, high - low), high - low)
                if not block[2, low]:
                    cells.append(vectors * CELL)
                    keys.append(ids)
                elif cells:
                    cells, keys = [np.concatenate(cells)], [np.concatenate(keys)]
                    for at in range(0, len(ids), QUERY_BLOCK):
                        yield compare(cells[0], keys[0], vectors[at:at + QUERY_BLOCK], ids[at:at + QUERY_BLOCK])
    return run


def nearest(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The k highest inner products for every query among all other vectors.

    ``vectors`` has vec_id and embedding; ``queries`` says which rows are queries too.  Returns
    query_id, rank (from 1), vec_id and score, an exact integer product of the scaled vectors;
    equal scores go to the smaller vec_id.  A query with fewer than k other vectors gets all of
    them.  Rows take no part if vec_id is null or the vector is null or holds a null or
    non-finite component; vectors are compared only with those of as many components; repeated
    rows count once.  Other columns are ignored.
    """
    usable = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), scaled(F.col("embedding")).alias("vector"),
                                   F.coalesce(queries, F.lit(False)).alias("asks"))
                    .where("vec_id is not null and vector is not null"), "vectors")
    # Equal vectors tie, so only the k + 1 smallest ids of each can be answers (one may be the query).
    first = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (usable.select("vec_id", "vector").distinct().withColumn("place", F.row_number().over(first))
                .where(F.col("place") <= k + 1).groupBy("vector").agg(F.collect_list("vec_id").alias("ids")))
    exact = stored(distinct.select(F.monotonically_increasing_id().alias("key"), "vector", "ids",
                                   F.transform("vector", lambda x: F.floor(x / CELL)).alias("cell")), "approximation")
    asked = usable.where("asks").select(F.col("vec_id").alias("query_id"), "vector").distinct()
    groups = max(1, math.ceil(exact.count() / VECTOR_BLOCK))
    cells = exact.select(F.size("cell").alias("dims"), F.pmod(F.hash("key"), F.lit(groups)).alias("part"), F.lit(False).alias("asks"),
                         F.col("key").alias("id"), F.col("cell").alias("vector"))
    asking = asked.select(F.size("vector").alias("dims"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"),
                          F.lit(True).alias("asks"), F.col("query_id").alias("id"), "vector")
    bounds = stored(cells.union(asking).repartition("dims", "part").sortWithinPartitions("dims", "part", "asks").mapInArrow(
        _survivors(k + 1), "query_id long, key long, upper double, lower double"), "bounds")

    def answers(some: DataFrame) -> DataFrame:
        """Exact scores of the given (query_id, key)."""
        product = F.aggregate(F.zip_with("asked", "vector", lambda a, b: a * b), F.lit(0).cast("long"), lambda s, x: s + x)
        return (some.join(exact.select("key", "vector", "ids"), "key")
                .join(asked.withColumnRenamed("vector", "asked"), "query_id").where(F.size("asked") == F.size("vector"))
                .select("query_id", product.alias("score"), F.explode("ids").alias("vec_id")).where("vec_id != query_id"))

    by_bound = Window.partitionBy("query_id").orderBy(F.desc("upper"), "key")
    ordered = bounds.withColumn("turn", F.row_number().over(by_bound))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    early = stored(answers(ordered.where(F.col("turn") <= 2 * k + 1)).withColumn("rank", F.row_number().over(best))
                   .where(F.col("rank") <= k), "early")
    certain = early.where(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
    late = answers(ordered.where(F.col("turn") > 2 * k + 1).join(certain, "query_id", "left")
                   .where("kth is null or upper >= kth").select("query_id", "key"))
    return (early.select("query_id", "score", "vec_id").union(late).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
