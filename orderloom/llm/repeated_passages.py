"""Removes passages that already occur earlier in the corpus.

A window is a fixed number of consecutive words.  Each window is filed under its anchor, the
short run of words in it with the least hash; equal windows have equal anchors, and
neighbouring windows mostly share theirs, so about one row for seven words is shuffled.
Windows in a row with one anchor form a piece.

Anchors that occur once are dropped.  Among equal pieces all but the first are repeats.  First
pieces that share an anchor but differ may still have windows in common: their words go to
the shard of the anchor, which builds a compressed FM-index of them, and each piece is
searched backwards in it to find its matches of at least a window and where they occur first.

A phrase shorter than a window can stand in very many different surroundings, and all their
pieces share its anchor.  Windows with such a crowded anchor are filed one by one under a hash
of all their words instead: equal windows still meet, and the others spread over all shards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderloom.llm import words
from orderloom.llm.fm_index import DEPTH, FmIndex
from orderloom.llm.stored import stored

#: Words of an anchor.
ANCHOR = 8
#: An anchor with more pieces than this is crowded.
CROWD = 500
#: So many crowded anchors are told to every task, those with the most pieces first.
MOST_CROWDED = 1 << 20
#: Stands for a missing doc_id: such documents come last.
_LAST = (1 << 63) - 1
_PLACE_BITS = np.uint64(24)


def _least_places(values: np.ndarray, span: int) -> np.ndarray:
    """Where the least of every ``span`` values in a row stands; the first of equal ones."""
    out, mask = np.empty(len(values) - span + 1, np.int64), (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    slab = 1 << int(_PLACE_BITS) - 1
    for low in range(0, len(out), slab):
        part = values[low:low + slab + span - 1]
        # The place in the low bits settles ties.
        least, done = part & ~mask | np.arange(len(part), dtype=np.uint64), 1
        while 2 * done <= span:
            least, done = np.minimum(least[:-done], least[done:]), 2 * done
        rest = span - done
        least = np.minimum(least[:len(least) - rest], least[rest:])
        out[low:low + slab] = (least & mask).astype(np.int64) + low
    return out


def _pieces(term: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(document, start, windows, anchor, content hash) of all pieces of a block's documents."""
    size = np.diff(first)
    windows = np.maximum(size - window + 1, 0)
    doc = np.repeat(np.arange(len(size)), windows)
    if not len(doc):
        return (np.zeros(0, np.int64),) * 5
    at = np.arange(len(doc)) + np.repeat(first[:-1] - np.cumsum(windows) + windows, windows)
    grams = np.arange(len(term) - ANCHOR + 1)
    hashed = words.range_hashes(term, grams, grams + ANCHOR)
    anchor = _least_places(hashed, window - ANCHOR + 1)[at]
    opens = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
    count = np.diff(np.append(opens, len(doc)))
    start = at[opens]
    return doc[opens], start - first[doc[opens]], count, hashed[anchor[opens]], \
        words.range_hashes(term, start, start + count + window - 1)


def _keyed(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Rows with equal doc_id and text are one document; both columns are never null."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"),
                       F.xxhash64("text").alias("version"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.struct(F.lit(0).alias("_"), *carry).alias("more"))


def _columns(batches, names: list[str]) -> dict[str, np.ndarray] | None:
    batches = [b for b in batches if len(b)]
    table = pa.Table.from_batches(batches) if batches else None
    return {n: table[n].to_numpy() for n in names} if table else None


def _in_order(owner: np.ndarray, version: np.ndarray, start: np.ndarray, content: np.ndarray,
              anchor: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Order of the pieces by content and place, and which of them repeat an earlier one.

    A document that comes as several equal rows repeats nothing: each of its pieces stays once.
    """
    order = np.lexsort((start, version, owner, content, *([anchor] if anchor is not None else [])))
    same = lambda x: np.append(False, x[order[1:]] == x[order[:-1]])[:len(order)]
    repeat = same(content)
    once = ~(repeat & same(owner) & same(version) & same(start))
    return order[once], repeat[once]


def _one_by_one(term: np.ndarray, first: np.ndarray, window: int, pieces: tuple[np.ndarray, ...],
                crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """The pieces, with each window of those at crowded anchors as a piece and anchor of its own."""
    doc, start, count, anchor, content = pieces
    if not len(crowded) or not len(doc):
        return pieces
    split = crowded[np.minimum(np.searchsorted(crowded, anchor), len(crowded) - 1)] == anchor
    n = count[split]
    of = np.repeat(doc[split], n)
    begin = np.repeat(start[split] - np.cumsum(n) + n, n) + np.arange(n.sum())
    at = first[of] + begin
    hashed = words.range_hashes(term, at, at + window)
    single = of, begin, np.ones(len(of), np.int64), hashed, hashed
    return tuple(np.append(x[~split], y) for x, y in zip(pieces, single))


def crowded_anchors(pieces: DataFrame) -> np.ndarray:
    """The crowded anchors, in order."""
    found = (pieces.where("not repeat").groupBy("anchor").count().where(F.col("count") > CROWD)
             .orderBy(F.desc("count"), "anchor").limit(MOST_CROWDED).select("anchor").toArrow())
    return np.sort(found["anchor"].to_numpy().view(np.uint64))


def find_pieces(docs: DataFrame, window: int, crowded: np.ndarray | None = None) -> DataFrame:
    """All pieces; those that repeat one of the same block of documents are marked already."""
    shared = docs.sparkSession.sparkContext.broadcast(np.zeros(0, np.uint64) if crowded is None else crowded)

    def run(batches):
        table = words.not_space()
        for batch in batches:
            for block in words.blocks(batch.column(2), table, lower=False):
                term = block.hashes()
                doc, start, count, anchor, content = _one_by_one(
                    term, block.first, window, _pieces(term, block.first, window), shared.value)
                rows = doc + block.rows.start
                owner, version = (batch.column(k).to_numpy(zero_copy_only=False)[rows] for k in (0, 1))
                order, repeat = _in_order(owner, version, start, content)
                owner, version, start, count, anchor, content = (x[order] for x in (owner, version, start, count, anchor, content))
                yield pa.record_batch([pa.array(owner), pa.array(version), pa.array(start.astype(np.int32)),
                                       pa.array(count.astype(np.int32)), pa.array(anchor.astype(np.uint64).view(np.int64)),
                                       pa.array(content.astype(np.uint64).view(np.int64)), pa.array(repeat)],
                                      ["id", "version", "start", "count", "anchor", "content", "repeat"])

    return docs.mapInArrow(run, "id long, version long, start int, count int, anchor long, content long, repeat boolean")


def settle_copies(pieces: DataFrame) -> DataFrame:
    """Pieces that repeat an earlier one (repeat) and first ones that need a closer look.

    Known repeats are spread over all tasks, so a passage in a third of all documents brings
    its anchor's task one piece a block.
    """
    names = ["id", "version", "start", "count", "anchor", "content", "repeat"]

    def run(batches):
        c = _columns(batches, names)
        if c is None:
            return
        yield pa.record_batch([pa.array(c[n][c["repeat"]]) for n in (*names[:5], "repeat")], [*names[:5], "repeat"])
        c = {n: v[~c["repeat"]] for n, v in c.items()}
        if not len(c["id"]):
            return
        order, repeat = _in_order(c["id"], c["version"], c["start"], c["content"], c["anchor"])
        anchor, first = c["anchor"][order], ~repeat
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        several = np.bincount(np.cumsum(new_anchor) - 1, first)[np.cumsum(new_anchor) - 1] > 1
        keep = order[~first | several]
        yield pa.record_batch([*(pa.array(c[n][keep]) for n in names[:5]), pa.array(~first[~first | several])],
                              [*names[:5], "repeat"])

    shard = F.when(F.col("repeat"), F.xxhash64("id", "start")).otherwise(F.col("anchor"))
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name != "content"]
    return pieces.repartition(shard).mapInArrow(run, ", ".join(fields))


def _shared_windows(window: int):
    def run(batches):
        """Windows of the pieces in this shard that start earlier in another piece."""
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        owner, version, start = (table[n].to_numpy() for n in ("id", "version", "start"))
        data, offsets = words.buffers(table["words"].combine_chunks().cast(pa.large_binary()))
        first = (offsets - offsets[0]) // 4
        index = FmIndex(data[offsets[0]:offsets[-1]].view(np.uint32), first, window)
        order = np.lexsort((version, owner))
        changes = np.append(False, (np.diff(owner[order]) != 0) | (np.diff(version[order]) != 0))
        document = np.empty(len(order), np.int64)
        document[order] = np.cumsum(changes)
        begin = (document << 32) + start
        size = np.diff(first) + 1
        place = np.repeat(begin, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        earliest = index.earliest(place)
        for piece, offset, row in index.search(window):
            again = earliest[row] < begin[piece] + offset
            piece, offset = piece[again], offset[again]
            yield pa.record_batch([pa.array(owner[piece]), pa.array(version[piece]), pa.array((start[piece] + offset).astype(np.int32)),
                                   pa.array(np.ones(len(piece), np.int32))], ["id", "version", "start", "count"])
    return run


def _spelled(window: int):
    def run(batches):
        """The words of the listed pieces of each document, four bytes a word."""
        table = words.not_space()
        for batch in batches:
            for block in words.blocks(batch.column(2), table, lower=False):
                codes = (block.hashes() >> np.uint64(32)).astype(np.uint32)
                lists = batch.column(4).slice(block.rows.start, len(block.rows))
                n = lists.value_lengths().to_numpy(zero_copy_only=False)
                piece, rows = lists.flatten(), np.repeat(np.arange(len(n)), n)
                start, count = (piece.field(k).to_numpy() for k in (0, 1))
                begin = (block.first[:-1][rows] + start).tolist()
                text = [codes[b:b + c].tobytes() for b, c in zip(begin, (count + window - 1).tolist())]
                at = pa.array(rows + block.rows.start)
                yield pa.record_batch([batch.column(0).take(at), batch.column(1).take(at), pa.array(start), piece.field(2),
                                       pa.array(text, pa.binary())], ["id", "version", "start", "anchor", "words"])
    return run


def _without(window: int, names: list[str], as_is: bool):
    def run(batches):
        table = words.not_space()
        for batch in batches:
            for block in words.blocks(batch.column(2), table, lower=False):
                lists = batch.column(4).slice(block.rows.start, len(block.rows))
                n = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                runs, rows = lists.flatten(), np.repeat(np.arange(len(n)), n)
                begin = block.first[:-1][rows] + runs.field(0).to_numpy()
                change = np.bincount(begin, minlength=len(block.starts) + 1) \
                    - np.bincount(begin + runs.field(1).to_numpy() + window - 1, minlength=len(block.starts) + 1)
                kept = np.cumsum(change)[:-1] == 0
                left = np.append(0, np.cumsum(kept))[block.first]
                where = np.flatnonzero(kept)
                starts, ends, data = block.starts[where].tolist(), block.ends[where].tolist(), block.data.tobytes()
                texts = [b" ".join([data[a:b] for a, b in zip(starts[i:j], ends[i:j])]) for i, j in zip(left[:-1], left[1:])]
                removed = block.counts - np.diff(left)
                if as_is:
                    for i in np.flatnonzero(removed == 0).tolist():
                        texts[i] = data[block.offsets[i]:block.offsets[i + 1]]
                part = [batch.column(k).slice(block.rows.start, len(block.rows)) for k in (0, 3)]
                yield pa.record_batch([*part, pa.array(block.counts.astype(np.int64)), pa.array(removed),
                                       pa.array(texts, pa.binary()).cast(pa.string())], names)
    return run


def without_repeats(docs: DataFrame, window: int = 20, carry: list[str] | None = None, as_is: bool = False) -> DataFrame:
    """Drops from every document the words covered by a window that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further ahead in the same one.
    Returns for each row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and kept, the
    other words joined by single spaces (with ``as_is``, a text that loses nothing stays as it
    was), then the columns named in ``carry``.  Windows are judged on the texts as given.  Null
    texts have no words.  Rows equal in doc_id and text are one document and get one result;
    rows without a doc_id come after all others.  Other columns are ignored.  ``window`` is
    between the eight words of an anchor and 20.
    """
    if not ANCHOR <= window or 2 * window - ANCHOR > DEPTH:
        raise ValueError(f"window must be between {ANCHOR} and {(DEPTH + ANCHOR) // 2} words")
    carry = carry or []
    keyed = _keyed(docs, carry)
    crowded = crowded_anchors(find_pieces(keyed, window))
    pieces = stored(settle_copies(find_pieces(keyed, window, crowded)), "pieces")
    unclear = pieces.where("not repeat").groupBy("id", "version").agg(
        F.collect_list(F.struct("start", "count", "anchor")).alias("pieces"))
    shared = (keyed.join(unclear, ["id", "version"]).select(*keyed.columns, "pieces")
              .mapInArrow(_spelled(window), "id long, version long, start int, anchor long, words binary")
              .repartition("anchor").drop("anchor")
              .mapInArrow(_shared_windows(window), "id long, version long, start int, count int"))
    repeats = (pieces.where("repeat").select("id", "version", "start", "count").union(shared)
               .groupBy("id", "version").agg(F.collect_list(F.struct("start", "count")).alias("repeats")))
    # What a row carries along may have names that a schema in text form cannot spell.
    schema = StructType([keyed.schema["id"], keyed.schema["more"], StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("kept", StringType())])
    left = (keyed.join(repeats, ["id", "version"], "left").select(*keyed.columns, "repeats")
            .mapInArrow(_without(window, ["id", "more", "n_words", "n_removed", "kept"], as_is), schema))
    return left.select(F.when(F.col("id") != _LAST, F.col("id")).alias("doc_id"), "n_words", "n_removed", "kept",
                       *[F.col("more")[c].alias(c) for c in carry])
