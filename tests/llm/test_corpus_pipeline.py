"""Every stage of the corpus pipeline on small made-up documents with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, `_id` int, `_version` int, `_key` int, key int, "
           "taken string, `odd name.x` string, id int, version int, doc int")
NAMES = ["doc_id", "text", "lang", "source", "n_chars", "_id", "_version", "_key", "key", "taken", "odd name.x", "id", "version", "doc"]


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randrange(3, 9))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", len(t or ""), 1, 2, 3, 4, "t", "o", 5, 6, 7) for i, t, lang in rows], COLUMNS)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("b1", prose(100, 20))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 0, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_languages(spark, tables):
    english, german = "the road and the river are closed today", "die Straße und der Fluss sind heute gesperrt"
    rows = [(i, f"{english} {prose(i, 2)}", "en") for i in range(20)] + [(20 + i, f"{german} {prose(i, 2)}", "de") for i in range(20)]
    odd = [(50, None, "en"), (51, "", "en"), (52, "12 + 30", "en"), (53, german, None), (54, english, None), (54, english, None)]
    got = corpus_pipeline.keep_identified_languages(spark, table(spark, rows + odd), tables)
    assert got.columns == NAMES and ids(got) == [*range(40), 53, 54, 54]
    found = {r.doc_id: r.lang for r in got.collect()}
    assert found[53] == "de" and found[54] == "en" and found[0] == "en"
    unlabelled = corpus_pipeline.keep_identified_languages(spark, table(spark, [(i, t, None) for i, t, _ in rows + odd]), tables)
    assert ids(unlabelled) == [*range(40), 53, 54, 54]


def test_near_duplicates(spark, tables):
    rows = [(5, prose(1), "en"), (3, prose(1), "en"), (3, prose(1), "en"), (9, prose(2), "en"), (10, None, "en"), (11, "", "en")]
    unnamed = [(None, prose(k), "en") for k in range(10, 16)]
    got = corpus_pipeline.keep_one_near_duplicate(spark, table(spark, rows + unnamed), tables)
    assert got.columns == NAMES and ids(got) == [3, 9, 10] + [None] * 6


def test_repeated_passages(spark, tables):
    shared = prose(7, 30)
    rows = [(1, f"{prose(1)} {shared}", "en"), (2, f"{shared} {prose(2)}", "en"), (3, shared, "en"), (4, None, "en"), (5, "", "en"),
            (None, f"{prose(3)} {shared}", "en")]
    got = corpus_pipeline.remove_repeated_passages(spark, table(spark, rows), tables)
    assert got.columns == NAMES
    assert {r.doc_id: (r.text, r.n_chars) for r in got.collect()} == {
        1: (rows[0][1], len(rows[0][1])), 2: (prose(2), len(prose(2))), 4: (None, 0), 5: ("", 0), None: (prose(3), len(prose(3)))}


def test_contamination(spark, tables):
    passage = prose(100, 20)
    rows = [(1, f"{prose(1)} {passage}", "en"), (2, prose(2), "en"), (3, None, "en"), (None, passage, "en"), (None, prose(3), "en")]
    got = corpus_pipeline.drop_contaminated(spark, table(spark, rows), tables)
    assert got.columns == NAMES and ids(got) == [2, 3, None]


def test_mixture(spark, tables):
    rows = [(i, prose(i), "en") for i in range(1, 9)] + [(20, None, "en"), (21, "", "en"), (None, prose(30), "en")]
    got = corpus_pipeline.mix_sources(spark, table(spark, rows), tables)
    assert got.columns == [n for n in NAMES if n != "taken"] + ["taken"]
    assert set(ids(got)) <= {*range(1, 9), None}
    assert abs(sum(r.taken for r in got.collect()) - 9 * 60) <= 60


def test_no_documents(spark, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, []), tables).where(F.lit(True)).collect() == []
