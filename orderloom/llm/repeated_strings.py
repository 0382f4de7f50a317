"""Removes stretches of bytes that already occur earlier in the corpus, wherever they begin.

A window is a fixed number of bytes.  It is filed under its anchor, the stretch of two fifths of its
length in it with the least hash; equal windows have equal anchors, and neighbouring windows
mostly share theirs.  Windows in a row with one anchor form a piece.  Pieces whose anchor occurs
once are unlike all others, and of equal pieces all but the first are repeats.

First pieces that share an anchor but differ may still have windows in common.  Their bytes go to
the anchor's task, which turns them into Burrows-Wheeler transforms of a bounded size and
merges these.  Neighbours in the merged order with a whole window in common are equal windows.

Windows with a crowded anchor, such as a phrase in very many surroundings, are filed one by one
under a hash of all their bytes instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import bwt_merge, words
from orderloom.llm.repeated_passages import crowded_anchors, settle_copies
from orderloom.llm.stored import stored

#: Places of the text that are looked at together.
SLAB = 1 << 20
_PLACE = np.uint64(2 * SLAB - 1)
#: Bytes of one transform, and of all that are merged at a time unless one anchor has more: they fit in a cache.
SHARD_BYTES = 1 << 17
MERGED_BYTES = 1 << 18
#: Stands for a missing doc_id: such documents come last.
_LAST = (1 << 63) - 1
_CODES = words.mix(np.arange(1, 257, dtype=np.uint64))


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with equal doc_id and text are one document; no column is null.

    Texts are told apart by a hash, a short one where they have ids: every piece carries it.
    """
    version = F.xxhash64("text")
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"),
                       F.when(F.col("doc_id").isNull(), version).otherwise(F.shiftrightunsigned(version, 32)).alias("version"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of every ``span`` values in a row."""
    done = 1
    while 2 * done <= span:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[:len(values) - (span - done)], values[span - done:])


def _pieces(data: np.ndarray, offsets: np.ndarray, window: int, crowded: np.ndarray):
    """(document, start, windows, anchor, content hash) of the pieces of all texts in ``data``, slab by slab."""
    size = window * 2 // 5
    for low in range(int(offsets[0]), int(offsets[-1]) - window + 1, SLAB):
        part = data[low:min(low + SLAB + window - 1, int(offsets[-1]))]
        rolling = words.Rolling(_CODES[part])
        hashed = rolling.windows(size)
        # The place in the low bits settles ties for the first of equal anchors in a window.
        anchor = _least(hashed & ~_PLACE | np.arange(len(hashed), dtype=np.uint64), window - size + 1) & _PLACE
        opens = np.append(True, anchor[1:] != anchor[:-1])
        begins = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, low + len(anchor))] - low
        opens[begins] = True
        at = np.flatnonzero(opens)
        doc = np.searchsorted(offsets, at + low, "right") - 1
        count = np.minimum(np.append(at[1:], len(anchor)), offsets[doc + 1] - low - window + 1) - at
        doc, at, count = (x[count > 0] for x in (doc, at, count))
        anchor, content = hashed[anchor[at].astype(np.int64)], rolling.stretches(at, at + count + window - 1)
        if len(crowded):
            split = crowded[np.minimum(np.searchsorted(crowded, anchor), len(crowded) - 1)] == anchor
            n = count[split]
            single = np.repeat(at[split] - np.cumsum(n) + n, n) + np.arange(n.sum())
            own = rolling.stretches(single, single + window)
            doc, at, count, anchor, content = (np.append(x[~split], y) for x, y in (
                (doc, np.repeat(doc[split], n)), (at, single), (count, np.ones(len(single), np.int64)), (anchor, own), (content, own)))
        yield doc, at + low - offsets[doc], count, anchor, content


def _runs(document: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins windows that follow each other: the rows where a run begins, its start and its windows."""
    order = np.lexsort((start, document))
    document, start = document[order], start[order]
    end = start + count[order]
    opens = np.flatnonzero(np.append(True, (document[1:] != document[:-1]) | (start[1:] != end[:-1]))[:len(order)])
    last = np.append(opens[1:], len(order))[:len(opens)] - 1
    return order[opens], start[opens], end[last] - start[opens]


_PIECE = "id long, version long, start long, count long, anchor long, content long, repeat boolean"


def find_pieces(docs: DataFrame, window: int, crowded: np.ndarray | None = None) -> DataFrame:
    """All pieces; those that repeat one of the same slab are marked, and joined where they meet."""
    shared = docs.sparkSession.sparkContext.broadcast(np.zeros(0, np.uint64) if crowded is None else crowded)
    names = [field.split(" ")[0] for field in _PIECE.split(", ")]

    def run(batches):
        for batch in batches:
            owner, version = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            data, offsets = words.buffers(batch.column(2).cast(pa.large_binary()))
            for doc, start, count, anchor, content in _pieces(data, offsets, window, shared.value):
                order = np.lexsort((start, version[doc], owner[doc], content))
                doc, start, count, anchor, content = (x[order] for x in (doc, start, count, anchor, content))
                same = lambda x: np.append(False, x[1:] == x[:-1])[:len(x)]
                again = same(content)
                repeat = again & ~(same(owner[doc]) & same(version[doc]) & same(start))
                first = np.flatnonzero(~again)
                at, begin, windows = _runs(doc[repeat], start[repeat], count[repeat])
                at = np.flatnonzero(repeat)[at]
                rows = np.append(first, at)
                columns = (owner[doc[rows]], version[doc[rows]], np.append(start[first], begin), np.append(count[first], windows),
                           anchor[rows].view(np.int64), content[rows].view(np.int64), np.arange(len(rows)) >= len(first))
                by_document = np.argsort(doc[rows], kind="stable")  # like rows together take less room in a shuffle
                yield pa.record_batch([pa.array(x[by_document]) for x in columns], names)

    return docs.mapInArrow(run, _PIECE)


def _spelled(window: int):
    def run(batches):
        """The bytes of the listed pieces of each document."""
        for batch in batches:
            lists = batch.column(3)
            n = lists.value_lengths().to_numpy(zero_copy_only=False)
            piece, rows = lists.flatten(), np.repeat(np.arange(len(n)), n)
            start, count = (piece.field(k).to_numpy() for k in (0, 1))
            data, offsets = words.buffers(batch.column(2).cast(pa.large_binary()))
            begin = offsets[rows] + start
            text = [data[a:b].tobytes() for a, b in zip(begin.tolist(), (begin + count + window - 1).tolist())]
            yield pa.record_batch([batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(start),
                                   piece.field(2), pa.array(text, pa.binary())], ["id", "version", "start", "anchor", "bytes"])
    return run


def equal_windows(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, offset, group) of all windows in the texts; windows in one group are equal."""
    shards, size = [[]], 0
    for number, text in enumerate(texts):
        if size >= SHARD_BYTES:
            shards, size = [*shards, []], 0
        shards[-1].append(number)
        size += len(text)
    transforms, places, done = [], [], 0
    for shard in shards:
        text = np.frombuffer(b"".join([texts[k] for k in shard]), np.uint8)
        order = bwt_merge.suffix_order(text, window)
        transforms.append(bwt_merge.transform(text, order))
        places.append(order + done)
        done += len(text)
    rows, common = bwt_merge.merge(transforms, window)
    place = np.concatenate(places)[rows]
    ends = np.cumsum([len(t) for t in texts])
    text = np.searchsorted(ends, place, "right")
    fits = place + window <= ends[text]
    offset = place - np.append(0, ends)[text]
    return text[fits], offset[fits], np.cumsum(common < window)[fits]


def _merged(window: int):
    def settle(part: pa.Table) -> pa.RecordBatch:
        """Windows of these pieces that start earlier in another one."""
        owner, version, start = (part[n].to_numpy() for n in ("id", "version", "start"))
        piece, offset, group = equal_windows(part["bytes"].to_pylist(), window)
        order = np.lexsort((offset + start[piece], version[piece], owner[piece], group))
        piece, group, place = piece[order], group[order], (offset + start[piece])[order]
        # A document that came as several equal rows repeats nothing by that.
        leader = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1])[:len(group)], np.arange(len(group)), 0))
        again = (owner[piece] != owner[piece[leader]]) | (version[piece] != version[piece[leader]]) | (place != place[leader])
        piece, place = piece[again], place[again]
        document = np.unique(np.stack([owner, version]), axis=1, return_inverse=True)[1].reshape(-1)
        at, begin, count = _runs(document[piece], place, np.ones(len(piece), np.int64))
        return pa.record_batch([pa.array(x) for x in (owner[piece[at]], version[piece[at]], begin, count)],
                               ["id", "version", "start", "count"])

    def run(batches):
        """Takes the sorted pieces of whole anchors, some at a time."""
        held, size = [], 0
        for batch in batches:
            anchor = batch.column(3).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(anchor)) + 1
            if held and len(anchor) and held[-1].column(3)[-1].as_py() != anchor[0]:
                cuts = np.append(0, cuts)
            sizes = np.append(0, np.cumsum(pc.binary_length(batch.column(4)).to_numpy(zero_copy_only=False)))
            low = 0
            for cut in cuts.tolist():
                if size + sizes[cut] - sizes[low] >= MERGED_BYTES:
                    held.append(batch.slice(low, cut - low))
                    yield settle(pa.Table.from_batches(held))
                    held, size, low = [], 0, cut
            held.append(batch.slice(low))
            size += sizes[-1] - sizes[low]
        if held and sum(map(len, held)):
            yield settle(pa.Table.from_batches(held))
    return run


def _spans(start: np.ndarray, count: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that some windows cover."""
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(start[order] + count[order] + window - 1)
    opens = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
    return start[opens], end[np.append(opens[1:], len(start)) - 1]


_SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64())])


def _without(window: int):
    def run(batches):
        for batch in batches:
            texts, lists = batch.column(2).to_pylist(), batch.column(3)
            n = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            bounds, windows = np.append(0, np.cumsum(n)), lists.flatten()
            start, count = (windows.field(k).to_numpy() for k in (0, 1))
            removed, spans = np.zeros(len(batch), np.int64), [[] for _ in texts]
            sizes = np.array([len(t) for t in texts], np.int64)
            for k in np.flatnonzero(n).tolist():
                begin, end = (x.tolist() for x in _spans(start[bounds[k]:bounds[k + 1]], count[bounds[k]:bounds[k + 1]], window))
                spans[k] = [{"start": a, "length": b - a} for a, b in zip(begin, end)]
                removed[k] = sum(end) - sum(begin)
                texts[k] = b"".join([texts[k][a:b] for a, b in zip([0, *end], [*begin, len(texts[k])])])
            yield pa.record_batch([batch.column(0), pa.array(sizes), pa.array(removed), pa.array(spans, pa.list_(_SPAN)),
                                   pa.array(texts, pa.binary())], ["id", "n_bytes", "n_removed", "spans", "kept"])
    return run


def without_repeated_strings(docs: DataFrame, window: int = 100) -> DataFrame:
    """Drops from every document the bytes covered by a window that also starts earlier.

    Texts are read as UTF-8 bytes.  Earlier means in a document with a smaller doc_id, or further
    ahead in the same one; a window never reaches into another document.  Returns for each row of
    ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, spans (an array of start and length of
    the stretches that go, none touching another) and kept, the other bytes.  Windows are judged
    on the texts as given.

    Null texts are empty.  Rows equal in doc_id and text are one document and get one result;
    rows with the same doc_id but other texts are ordered by a hash of them, and rows without a
    doc_id come after all others.  Other columns are ignored.
    """
    if window < 16 or window % 2:
        raise ValueError("window must be an even number of 16 bytes or more")
    keyed = _keyed(docs)
    crowded = crowded_anchors(find_pieces(keyed, window))
    pieces = stored(settle_copies(find_pieces(keyed, window, crowded)), "pieces")
    unclear = pieces.where("not repeat").groupBy("id", "version").agg(
        F.collect_list(F.struct("start", "count", "anchor")).alias("pieces"))
    merged = (keyed.join(unclear, ["id", "version"]).select(*keyed.columns, "pieces")
              .mapInArrow(_spelled(window), "id long, version long, start long, anchor long, bytes binary")
              .repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_merged(window), "id long, version long, start long, count long"))
    repeats = (pieces.where("repeat").select("id", "version", "start", "count").union(merged)
               .groupBy("id", "version").agg(F.collect_list(F.struct("start", "count")).alias("repeats")))
    left = keyed.join(repeats, ["id", "version"], "left").select(*keyed.columns, "repeats").mapInArrow(
        _without(window), "id long, n_bytes long, n_removed long, spans array<struct<start: long, length: long>>, kept binary")
    return left.select(F.when(F.col("id") != _LAST, F.col("id")).alias("doc_id"), "n_bytes", "n_removed", "spans", "kept")
