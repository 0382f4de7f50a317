"""Text operators against plain loops over small made-up documents with odd rows."""

import hashlib
import itertools
import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from orderloom.llm import language_tags, mixing, phrase_index, repeated_passages, simhash, words

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start int, term string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Copies, shared passages, a long text, null and empty texts, null and repeated ids."""
    draw = random.Random(5)
    words = ["Bridge", "river", "café", "naïve", "die", "Straße", "x1", "—", "und", "the", "of", "a"]
    passages = [draw.choices(words, k=60) for _ in range(4)]
    out = []
    for i in range(150):
        text = []
        for _ in range(draw.randrange(1, 5)):
            passage, start = draw.choice(passages), draw.randrange(40)
            text += passage[start:start + draw.randrange(60)] + draw.choices(words, k=draw.randrange(8))
        out.append((i, draw.choice([" ", "\n", "\t "]).join(text)))
    out += [(200, out[3][1]), (201, out[3][1]), (3, out[3][1]), (202, None), (203, ""), (204, "?!"), (None, out[5][1]), (None, None),
            (205, "long " * 30_000), (7, "other text with a used id")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Two extra columns have names that operators use inside.
    return spark.createDataFrame([(i, t, "en" if i else None, f"s{(i or 0) % 4}" if i != 9 else None, 0, 1, "t") for i, t in rows], SCHEMA)


def found(df):
    return Counter(tuple(r) for r in df.collect())


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = []
    for _, text in rows:
        w = SPACED.findall(lower(text))
        shingles = [" ".join(w[k:k + 3]) for k in range(max(len(w) - 2, 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    part = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            part[i] = min(part[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3)
    least = defaultdict(lambda: None)
    for (i, _), p in zip(rows, part):
        if i is not None:
            least[p] = i if least[p] is None else min(i, least[p])
    want = Counter((i, f"{f:016x}", least[p]) for (i, _), f, p in zip(rows, prints, part))
    assert found(simhash.near_duplicates(docs).select("doc_id", "fingerprint", "component_id")) == want


def test_contamination_matches_plain_search(spark, docs, rows):
    long = LETTERS.findall(lower(rows[0][1]))
    items = [(1, " ".join(long[:20])), (10, " ".join(long[4:24])), (2, "used ID"), (3, ""), (4, None), (5, "nowhere at all")]
    windows = defaultdict(set)
    for i, text in items:
        w = LETTERS.findall(lower(text))
        size = min(13, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[k:k + size])].add(str(i))
    want = Counter()
    for i, text in rows:
        w, hit, which = LETTERS.findall(lower(text)), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    which |= windows[tuple(w[k:k + size])]
        digest = hashlib.sha256(",".join(sorted(which)).encode()).hexdigest()
        want[(i, len(w), len(hit), len(which), digest, bool(hit) and 20 * len(hit) >= len(w))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert found(phrase_index.contamination(docs, benchmark)) == want
    assert sum(r[2] for r in want) > 0


def test_proximity_finds_a_phrase_with_a_word_put_in(spark):
    docs = spark.createDataFrame([(1, "red old bridge over river"), (2, "red river")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red bridge over river")], "item_id long, text string")
    assert [r.n_items for r in phrase_index.contamination(docs, items, slop=1).orderBy("doc_id").collect()] == [1, 0]
    assert [r.n_items for r in phrase_index.contamination(docs, items).orderBy("doc_id").collect()] == [0, 0]


@pytest.mark.parametrize("window", [9, 20])
def test_repeated_passages_match_plain_search(docs, rows, window):
    seen, result = set(), {}
    for i, text in sorted({(1 << 63 if i is None else i, t or "") for i, t in rows}, key=lambda r: r[0]):
        w, cover = SPACED.findall(text), set()
        for k in range(len(w) - window + 1):
            part = tuple(w[k:k + window])
            if part in seen:
                cover |= set(range(k, k + window))
            seen.add(part)
        result[i, text] = len(w), len(cover), " ".join(x for k, x in enumerate(w) if k not in cover)
    want = Counter((i, *result[1 << 63 if i is None else i, t or ""]) for i, t in rows)
    assert found(repeated_passages.without_repeats(docs, window)) == want


def test_a_phrase_in_many_surroundings_is_spread_over_shards(spark):
    draw = random.Random(6)
    phrase = [f"p{k}" for k in range(16)]
    some = lambda: [f"w{draw.randrange(10**6)}" for _ in range(15)]
    texts = [some() + phrase + some() for _ in range(1500)]
    for i in range(0, 1500, 100):  # a few windows around the phrase do occur again
        texts[i + 1][31:36] = texts[i][31:36]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    keyed = repeated_passages._keyed(docs, [])
    plain = repeated_passages.find_pieces(keyed, 20)
    spread = repeated_passages.find_pieces(keyed, 20, repeated_passages.crowded_anchors(plain))
    most = lambda pieces: pieces.groupBy("anchor").count().agg(F.max("count")).first()[0]
    assert most(spread) <= repeated_passages.CROWD < most(plain)
    # 16 words of the phrase and the five after it are shared by each pair.
    removed = {r.doc_id: r.n_removed for r in repeated_passages.without_repeats(docs, 20).collect()}
    assert removed == {i: 21 if i % 100 == 1 else 0 for i in range(1500)}


def test_mixture_meets_its_targets(docs, rows):
    mix = mixing.mixture(docs).toPandas()
    assert len(mix) == len(rows) and (mix["taken"] <= 3 * mix["size"]).all()
    by = mix.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by["target"].sum() == pytest.approx(by["size"].sum())
    assert (by["target"] <= 3 * by["size"] + 1e-6).all()
    assert ((by["target"] - by["taken"]).abs() < 1.001).all()
    assert mix.sort_values(["doc_id", "size"])["taken"].tolist() == \
        mixing.mixture(docs.repartition(5)).toPandas().sort_values(["doc_id", "size"])["taken"].tolist()


def test_targets_of_capped_sources(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 90), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a is held at 30; the other 170 are shared 2 to 1; the source without words gets none.
    assert got == pytest.approx({"a": 30.0, "b": 340 / 3, "c": 170 / 3, None: 0.0})


def test_equal_words_have_equal_hashes_wherever_they_stand():
    text = "Bridge river " * 60_000 + "x" * 700_000 + " river" * 60_000 + " " + "x" * 700_000
    block = next(words.blocks(pa.array([text, "river"]), words.not_space(), lower=True, block_bytes=4 << 20))
    spelled = [text[a:b].lower() for a, b in zip(block.starts[:-1].tolist(), block.ends[:-1].tolist())] + ["river"]
    hashes = block.hashes().tolist()
    assert len(set(zip(spelled, hashes))) == len(set(hashes)) == 3


def test_hashing_words_takes_little_memory():
    text = "Bridge river " * 160_000
    block = next(words.blocks(pa.array([text]), words.not_space(), lower=True))
    words._power_tables.clear()
    tracemalloc.start()
    block.hashes()
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 16 * len(text)


def test_languages_are_told_apart_in_held_out_texts(spark):
    draw = random.Random(3)
    sounds = {"aa": ["lo", "mi", "ra", "tu"], "bb": ["sch", "ick", "orf", "und"]}
    rows = [(i, " ".join("".join(draw.choices(sounds[tag], k=2)) for _ in range(30)), tag) for i in range(200) for tag in [draw.choice(["aa", "bb"])]]
    rows += [(1000, None, "aa"), (1001, "12 !? —", "aa"), (1002, "Loмi", None)]
    got = {r.doc_id: r for r in language_tags.identify(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 5 != 0)
        .select("doc.doc_id", "held_out", "lang_pred", "score").collect()}
    assert all(got[i].lang_pred == tag for i, _, tag in rows[:200])
    assert got[1000].lang_pred == got[1001].lang_pred == "und" and got[1002].lang_pred in sounds
    assert all(0 <= r.score <= 1 for r in got.values())


def test_languages_without_latin_letters_are_learned(spark):
    draw = random.Random(4)
    # Made-up words in three scripts, none with an ASCII letter.
    sounds = {"ru": ["ло", "ми", "ра", "ту"], "el": ["λο", "μι", "ρα", "θυ"], "zh": ["河", "上", "的", "桥"]}
    rows = [(i, " ".join("".join(draw.choices(sounds[tag], k=2)) for _ in range(30)), tag)
            for i in range(200) for tag in [draw.choice(list(sounds))]]
    got = language_tags.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 5 != 0)
    assert {r.doc_id: r.lang_pred for r in got.select("doc.doc_id", "lang_pred").collect()} == {i: tag for i, _, tag in rows}


def test_crowded_fingerprint_keys_keep_every_link():
    """Very many fingerprints under one key, some of them chained a few bits apart."""
    draw = np.random.default_rng(3)
    values = draw.integers(0, 1 << 38, 6_000, dtype=np.uint64)
    near = values[:500] ^ (np.uint64(1) << draw.integers(0, 38, 500, dtype=np.uint64)) ^ np.uint64(1)
    values = np.unique(np.concatenate([values, near]))
    component = np.arange(len(values))

    def top(x):
        while component[x] != x:
            x = component[x]
        return x

    def parts(links):
        component[:] = np.arange(len(values))
        for a, b in links:
            for x, y in zip(np.searchsorted(values, a), np.searchsorted(values, b)):
                component[max(top(x), top(y))] = min(top(x), top(y))
        return [top(x) for x in range(len(values))]

    distance = np.bitwise_count(values[:, None] ^ values[None, :500]) <= 3
    pairs = np.nonzero(distance)
    want = parts([(values[pairs[0]], values[pairs[1]])])
    links = simhash.crowd_links(np.zeros(len(values), np.int64), values, 3)
    assert all((np.bitwise_count(a ^ b) <= 3).all() for a, b in links)
    got = parts(links)
    assert all(got[a] == got[b] for a, b in zip(*pairs)) and len(set(want)) >= len(set(got))


def test_tag_probabilities_match_all_tag_sequences():
    draw = np.random.default_rng(1)
    emissions, transitions = draw.normal(size=(4, 2)), draw.normal(size=(2, 2))
    chance, forward, backward = language_tags.passes(emissions, transitions, np.array([0, 4]))
    single, pair = np.zeros((4, 2)), np.zeros((3, 2, 2))
    for tags in itertools.product((0, 1), repeat=4):
        weight = np.exp(sum(emissions[i, t] for i, t in enumerate(tags)) + sum(transitions[a, b] for a, b in zip(tags, tags[1:])))
        for i, t in enumerate(tags):
            single[i, t] += weight
        for i, (a, b) in enumerate(zip(tags, tags[1:])):
            pair[i, a, b] += weight
    assert np.allclose(language_tags.marginals(emissions, transitions, np.array([0, 4])), single / single[0].sum())
    assert np.allclose(language_tags.pair_marginals(chance, forward, backward, transitions, np.arange(1, 4)), pair / pair[0].sum())


def test_anchors_do_not_depend_on_slabs(monkeypatch):
    values = np.random.default_rng(2).integers(0, 1 << 63, 3_000, dtype=np.uint64) & ~np.uint64((1 << 24) - 1)
    values[::7] = values[0]
    whole = repeated_passages._least_places(values, 13)
    monkeypatch.setattr(repeated_passages, "_PLACE_BITS", np.uint64(9))
    assert repeated_passages._least_places(values, 13).tolist() == whole.tolist() == [
        i + int(np.argmin(values[i:i + 13])) for i in range(len(values) - 12)]
