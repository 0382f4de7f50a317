"""Names the language of texts, word by word, with a linear-chain conditional random field.

Each word gets a score in every language from its beginnings, endings, letter triples and the
word itself; learned transitions say how likely the language changes from one word to the
next.  Forward-backward passes over the whole text turn both into the probability of each
language at each word, so a few borrowed words do not change a text's language and a real
switch is followed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from orderloom.llm import words

UNDETERMINED = "und"
FEATURE_BITS = 18
#: Training text whose features are in memory at once.
TRAINING_BYTES = 1 << 18
_AFFIXES = (1, 2, 3, 4)


def letters() -> np.ndarray:
    """Marks lower-case ASCII letters and every byte of other characters."""
    table = words.letters_and_digits()
    table[0x30:0x3A] = False
    return table


def features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(feature, word) for all features of all words."""
    every = np.arange(len(starts))
    found, of = [words.range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)], [every]
    codes = data.astype(np.uint64) + np.uint64(1)
    for n in _AFFIXES:
        has = np.flatnonzero(ends - starts >= n)
        found += [words.range_hashes(codes, starts[has], starts[has] + n) + np.uint64(2 * n),
                  words.range_hashes(codes, ends[has] - n, ends[has]) + np.uint64(2 * n + 1)]
        of += [has, has]
    triples = np.maximum(ends - starts - 2, 0)
    word = np.repeat(every, triples)
    at = _runs(starts, triples)
    found.append(words.mix(codes[at] | codes[at + 1] << np.uint64(9) | codes[at + 2] << np.uint64(18)) if len(at) else
                 np.zeros(0, np.uint64))
    of.append(word)
    return (np.concatenate(found) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), \
        np.concatenate(of)


def passes(emissions: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, language): emission, forward and backward values, each up to a factor a word.

    ``first`` has the first word of each text and the number of all words.  All texts move one
    word at a time together; the longest come first, so that those still running are a prefix.
    """
    chance = np.exp(emissions - emissions.max(1, keepdims=True))
    step = np.exp(transitions)
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, last = first[:-1][order], first[1:][order] - 1
    running = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), "left")
    forward, backward = np.empty_like(chance), np.empty_like(chance)
    for t, k in enumerate(running):
        at = begin[:k] + t
        a = chance[at] if t == 0 else (a[:k] @ step) * chance[at]
        a /= a.sum(1, keepdims=True)
        forward[at] = a
    for t, k in enumerate(running):
        at = last[:k] - t
        b = np.ones((k, chance.shape[1]), chance.dtype) if t == 0 else (b[:k] * chance[at + 1]) @ step.T
        b /= b.sum(1, keepdims=True)
        backward[at] = b
    return chance, forward, backward


def marginals(emissions: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> np.ndarray:
    """(word, language): probabilities by forward-backward over each text."""
    _, forward, backward = passes(emissions, transitions, first)
    both = forward * backward
    return both / both.sum(1, keepdims=True)


def pair_marginals(chance: np.ndarray, forward: np.ndarray, backward: np.ndarray, transitions: np.ndarray, second: np.ndarray) -> np.ndarray:
    """(pair, language before, language after): probabilities for the words ``second`` and those before them."""
    joint = forward[second - 1][:, :, None] * np.exp(transitions) * (chance * backward)[second][:, None, :]
    return joint / joint.sum((1, 2), keepdims=True)


@dataclass
class Tagger:
    languages: list[str]
    weights: np.ndarray  # (feature, language)
    transitions: np.ndarray  # (language before, language after)

    def emissions(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        feature, word = features(data, starts, ends)
        return np.stack([np.bincount(word, self.weights[feature, k], len(starts))
                         for k in range(len(self.languages))], 1).astype(np.float32)


def _runs(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """begin[i], begin[i] + 1, ... for size[i] numbers, one run after the other."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


def fit(texts: list[str], tags: list[str], span: int = 24, batch: int = 64, rate: float = 0.3) -> Tagger:
    """Learns by gradient steps on the likelihood of the right tags.

    Training sequences join spans of words from different texts, so they hold switches between
    languages as well as long runs of one.
    """
    languages = sorted(set(tags))
    draw = np.random.default_rng(1)
    mixed = draw.permutation(len(texts))
    label = np.searchsorted(languages, tags)[mixed]
    weights = np.zeros((1 << FEATURE_BITS, len(languages)), np.float32)
    transitions = np.zeros((len(languages),) * 2, np.float32)
    moved, moved_steps = np.full(weights.shape, 1e-2, np.float32), np.full(transitions.shape, 1e-2, np.float32)
    for block in words.blocks(pa.array([texts[i] for i in mixed], pa.string()), letters(), lower=True,
                              block_bytes=TRAINING_BYTES):
        doc = block.doc_of_word()
        within = np.arange(len(doc)) - block.first[:-1][doc]
        begin = np.flatnonzero(within % span == 0)
        end = np.append(begin[1:], len(doc))
        feature, of = features(block.data, block.starts, block.ends)
        feature, counts = feature[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(doc))
        place = np.cumsum(counts) - counts
        shuffled = draw.permutation(len(begin))
        for at in range(0, len(shuffled), 4 * batch):
            spans = shuffled[at:at + 4 * batch]
            size = end[spans] - begin[spans]
            word = _runs(begin[spans], size)
            first = np.append(np.append(0, np.cumsum(size))[:-1:4], size.sum())
            truth = np.eye(len(languages), dtype=np.float32)[label[block.rows.start + doc[word]]]
            here, of = feature[_runs(place[word], counts[word])], np.repeat(np.arange(len(word)), counts[word])
            emissions = np.stack([np.bincount(of, weights[here, k], len(word)) for k in range(len(languages))], 1)
            chance, forward, backward = passes(emissions, transitions, first)
            found = forward * backward
            found /= found.sum(1, keepdims=True)
            touched, nth = np.unique(here, return_inverse=True)
            miss = (truth - found)[of]
            slope = np.stack([np.bincount(nth, miss[:, k], len(touched)) for k in range(len(languages))], 1)
            moved[touched] += slope ** 2
            weights[touched] += rate * slope / np.sqrt(moved[touched])
            inner = np.ones(len(word), bool)
            inner[first[:-1]] = False
            here = np.flatnonzero(inner)
            slope = truth[here - 1].T @ truth[here] - pair_marginals(chance, forward, backward, transitions, here).sum(0)
            moved_steps += slope ** 2
            transitions += rate * slope / np.sqrt(moved_steps)
    return Tagger(languages, weights, transitions)


def training_sample(docs: DataFrame, pieces_a_language: int, piece_characters: int) -> DataFrame:
    """(lang, text): at most so many pieces of texts in each language, from anywhere in the texts.

    One piece is drawn from each distinct text.  A hash of the text decides which texts are
    drawn; the number of texts in a language sets the share of hashes that are looked at, so
    only a little more than the sample is ever sorted, however large a language is.
    """
    with_letter = F.col("text").rlike(r"\p{L}")  # of any script
    keyed = docs.where(F.col("lang").isNotNull() & with_letter).withColumn("key", F.xxhash64("text"))
    share = keyed.groupBy("lang").agg((2.0 * pieces_a_language / F.approx_count_distinct("key")).alias("share"))
    pieces = F.floor((F.length("text") - 1) / piece_characters) + 1
    start = F.pmod(F.xxhash64("key"), pieces) * piece_characters + 1
    drawn = (keyed.join(F.broadcast(share), "lang")  # a row for each language, as the model has weights for each
             .where(F.pmod("key", F.lit(1 << 30)) < F.col("share") * (1 << 30))
             .select("lang", "key", F.substring("text", start.cast("int"), F.lit(piece_characters)).alias("text")).distinct())
    order = Window.partitionBy("lang").orderBy(F.pmod("key", F.lit(1 << 30)), "key", "text")
    return (drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= pieces_a_language)
            .orderBy("lang", "place").select("lang", "text"))


def identify(docs: DataFrame, learn: Column, pieces_a_language: int = 1500, piece_characters: int = 1000) -> DataFrame:
    """The language of every row of ``docs`` (doc_id, text, lang), learned from those where ``learn`` holds.

    Returns doc (all columns of the row), held_out (not learned from), lang_pred and score: the
    mean probability of that language over all words of the whole text.  A null text or one
    without a letter is ``und`` with score 0, as is every text when there is nothing to learn
    from.  ``lang`` is used for learning alone.  Repeated rows are tagged each.

    The model is fitted on a bounded sample: at most ``pieces_a_language`` pieces of
    ``piece_characters`` characters in each language.
    """
    source = docs.select(F.struct("*").alias("doc"), (~F.coalesce(learn, F.lit(True))).alias("held_out"),
                         F.col("text").cast("string"), F.col("lang").cast("string"))
    sample = training_sample(source.where("not held_out").select("text", "lang"), pieces_a_language, piece_characters).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(
        fit(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None)

    def run(batches):
        table, model = letters(), shared.value
        for batch in batches:
            for block in words.blocks(batch.column(2), table, lower=True):
                n, counts = len(block.rows), block.counts
                best, score = np.zeros(n, np.int64), np.zeros(n)
                if model and len(block.starts):
                    _, at, word = np.unique(block.hashes(), return_index=True, return_inverse=True)
                    scores = model.emissions(block.data, block.starts[at], block.ends[at])[word]
                    chance = marginals(scores, model.transitions, block.first)
                    doc = block.doc_of_word()
                    mean = np.stack([np.bincount(doc, p, n) for p in chance.T], 1) / np.maximum(counts, 1)[:, None]
                    best, score = mean.argmax(1), np.clip(mean.max(1), 0, 1)
                known = _with_letter(block) & bool(model)
                names = np.array(model.languages if model else [UNDETERMINED], object)[best]
                yield pa.record_batch([
                    *(batch.column(k).slice(block.rows.start, n) for k in (0, 1)),
                    pa.array(np.where(known, names, UNDETERMINED), pa.string()), pa.array(np.where(known, score, 0.0))],
                    ["doc", "held_out", "lang_pred", "score"])

    # A mapped table has the columns it is given, so what a row carries along is named in the schema.
    schema = StructType([source.schema["doc"], StructField("held_out", BooleanType()),
                         StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return source.select("doc", "held_out", "text").mapInArrow(run, schema)


def _with_letter(block: words.Block) -> np.ndarray:
    """Marks the documents that hold a letter of any script."""
    ascii_letters = np.append(0, np.cumsum((block.data >= 0x61) & (block.data <= 0x7A)))[block.offsets]
    found = np.diff(ascii_letters) > 0
    for i in np.flatnonzero(~found & (block.counts > 0)).tolist():
        text = block.data[block.offsets[i]:block.offsets[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(c.isalpha() for c in text)
    return found
