"""Finds benchmark passages in training documents with a positional inverted index.

Every test item is cut into windows of consecutive words.  The index stores, for each
word that a window uses, the documents it occurs in with all its positions.  A window is
looked up from its rarest word: each posting of it proposes one start, and the postings of
the other words, shifted by their offsets in the window, must confirm that start.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm import words
from orderloom.llm.stored import stored

INDEX_SCHEMA = "row long, doc_id long, n_words long, term long, positions array<int>"
#: Terms that one pass over the documents looks for; longer lists take several passes.
TERMS_A_PASS = 1 << 20


def test_windows(items: DataFrame, window_words: int) -> DataFrame:
    """(item, window, length, offset, term): the words of every item's windows.

    A window is ``window_words`` consecutive words; an item of fewer words is one window.
    """
    def run(batches):
        table = words.letters_and_digits()
        for batch in batches:
            for block in words.blocks(batch.column(1), table, lower=True):
                terms, counts = block.hashes(), block.counts
                length = np.minimum(counts, window_words)
                windows = np.where(counts > 0, counts - length + 1, 0)
                item = np.repeat(np.arange(len(counts)), windows)
                within = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
                start, size = block.first[:-1][item] + within, length[item]
                offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                ids = words.range_hashes(terms, start, start + size)
                yield pa.record_batch([
                    batch.column(0).take(pa.array(np.repeat(item, size) + block.rows.start)),
                    pa.array(np.repeat(ids, size).view(np.int64)), pa.array(np.repeat(size, size).astype(np.int32)),
                    pa.array(offset.astype(np.int32)), pa.array(terms[np.repeat(start, size) + offset].view(np.int64)),
                ], ["item", "window", "length", "offset", "term"])

    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("string"))
    return named.mapInArrow(run, "item string, window long, length int, offset int, term long")


def _postings(docs: DataFrame, terms: np.ndarray, with_sizes: bool) -> DataFrame:
    terms = np.sort(terms)

    def run(batches):
        table = words.letters_and_digits()
        for batch in batches:
            for block in words.blocks(batch.column(2), table, lower=True):
                rows, ids = (batch.column(k).slice(block.rows.start, len(block.rows)) for k in (0, 1))
                n = len(block.rows)
                if with_sizes:
                    yield pa.record_batch([rows, ids, pa.array(block.counts.astype(np.int64)), pa.nulls(n, pa.int64()),
                                           pa.nulls(n, pa.list_(pa.int32()))],
                                          ["row", "doc_id", "n_words", "term", "positions"])
                found = block.hashes()
                code = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                at = np.flatnonzero(terms[code] == found)
                doc = np.searchsorted(block.first, at, "right") - 1
                key = doc * len(terms) + code[at]
                order = np.argsort(key, kind="stable")
                key, at, doc = key[order], at[order], doc[order]
                first = np.flatnonzero(np.diff(key, prepend=-1))
                lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(at)).astype(np.int32)),
                                                 pa.array((at - block.first[doc]).astype(np.int32)))
                yield pa.record_batch([rows.take(pa.array(doc[first])), pa.nulls(len(first), pa.int64()),
                                       pa.nulls(len(first), pa.int64()),
                                       pa.array(terms[key[first] % len(terms)].view(np.int64)), lists],
                                      ["row", "doc_id", "n_words", "term", "positions"])

    return docs.mapInArrow(run, INDEX_SCHEMA)


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (doc_id, text) for the given distinct terms.

    It has one row without a term for each document, with its number of words, and one row
    for each term and document, with the positions in rising order.
    """
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                         F.col("text").cast("string"))
    passes = max(1, math.ceil(terms.count() / TERMS_A_PASS))
    parts = []
    for k in range(passes):
        some = terms.where(F.pmod(F.col("term"), F.lit(passes)) == k).toPandas()["term"].to_numpy(np.int64)
        some = some.view(np.uint64) if len(some) else np.zeros(1, np.uint64)
        parts.append(_postings(source, some, with_sizes=k == 0))
    return stored(reduce(DataFrame.union, parts), "postings")


def phrase_matches(index: DataFrame, windows: DataFrame, slop: int = 0) -> DataFrame:
    """(row, start, length, window): where the windows occur in the indexed documents.

    With ``slop`` 0 these are exact phrases.  With more, every word of the window may lie up
    to ``slop`` words from its place (a proximity match).
    """
    postings = index.where("term is not null").select("row", "term", "positions")
    parts = windows.select("window", "length", "offset", "term").distinct()
    totals = postings.groupBy("term").agg(F.sum(F.size("positions")).alias("total"))
    rarest = (parts.join(totals, "term", "left")
              .groupBy("window").agg(F.min(F.struct(F.coalesce("total", F.lit(0)).alias("total"), "offset", "term"))
                                     .alias("rare"))
              .where("rare.total > 0").select("window", "rare.term", F.col("rare.offset").alias("at")))
    if parts.count() <= TERMS_A_PASS:  # a row of some 40 bytes a window: the postings need not move
        rarest = F.broadcast(rarest)
    starts = (postings.join(rarest, "term")
              .select("row", "window", F.explode("positions").alias("position"), "at")
              .select("row", "window", (F.col("position") - F.col("at")).alias("start")).where("start >= 0"))
    wanted = starts.join(parts, "window").select(
        "row", "window", "length", "start", "term", (F.col("start") + F.col("offset")).alias("place"))
    near = (F.array_contains("positions", F.col("place")) if slop == 0 else
            F.exists("positions", lambda p: F.abs(p - F.col("place")) <= slop))
    return (wanted.join(postings, ["row", "term"]).where(near)
            .groupBy("row", "window", "length", "start").agg(F.count("*").alias("confirmed"))
            .where("confirmed = length").select("row", "start", "length", "window"))


def contamination(docs: DataFrame, items: DataFrame, window_words: int = 13, share: int = 20,
                  slop: int = 0) -> DataFrame:
    """How much of every document comes from the test items.

    Returns for each row of ``docs`` (doc_id, text): doc_id, n_words, n_hit (words inside any
    occurrence of a window), n_items (items with an occurring window), items_sha256 (digest of
    their ids, sorted as text and joined by commas) and contaminated (at least one word in
    ``share`` is hit).  Null texts have no words; an item without an id counts under an empty
    id; repeated rows are returned as often as they come; other columns are ignored.
    """
    windows = stored(test_windows(items, window_words), "windows")
    index = positional_index(docs, windows.select("term").distinct())
    matches = stored(phrase_matches(index, windows, slop), "matches")
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    hit = (matches.select("row", "start", (F.col("start") + F.col("length")).alias("end")).distinct()
           .withColumn("seen", F.coalesce(F.max("end").over(before), F.lit(0)))
           .groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "seen"))).alias("n_hit")))
    found = (matches.select("row", "window").distinct()
             .join(windows.select("window", "item").distinct(), "window")
             .groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items")))
    n_hit, items_of = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("items", F.array().cast("array<string>"))
    return (index.where("term is null").select("row", "doc_id", "n_words")
            .join(hit.join(found, "row"), "row", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items_of).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items_of, ","), 256).alias("items_sha256"),
                    ((n_hit > 0) & (n_hit * share >= F.col("n_words"))).alias("contaminated")))
