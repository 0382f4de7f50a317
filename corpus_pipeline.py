"""Turns raw documents into a training mix: five stages, each written before the next reads it.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/tables")

Every stage takes (spark, docs, folder with the tables).  All but the last return the columns
of ``docs``.  Rows may repeat, and any column may be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import language_tags, mixing, phrase_index, repeated_passages, simhash
from orderloom.llm.queries import quality_weights
from orderloom.llm.stored import stored
from orderloom.sources.tables import read_table


def keep_identified_languages(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in no language: null and empty texts and texts without a letter.

    The language found is written to ``lang`` where that is null.  If no document has a ``lang`` to
    learn from, every text with a letter stays as it is.
    """
    found = language_tags.identify(docs, F.lit(True)).where(F.col("doc.text").rlike(r"\p{L}"))
    filled = F.coalesce(F.col("doc.lang"), F.nullif("lang_pred", F.lit(language_tags.UNDETERMINED)))
    return found.withColumn("doc", F.col("doc").withField("lang", filled)).select("doc.*")


def _whole(docs: DataFrame, *keys: Column) -> DataFrame:
    """Each row as one value, so that its columns may have any names, beside some keys."""
    return docs.select(F.struct("*").alias("doc"), *keys)


def _last_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id")


def keep_one_near_duplicate(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near-duplicates, once.

    Documents without an id come last; of several with one id, a hash of the text decides.  Null and
    empty texts are near-duplicates of each other.
    """
    kept = (simhash.near_duplicates(docs, shingle_words=3, max_distance=3).where("first")
            .select(_last_id(), "version").distinct())
    return (_whole(docs, _last_id(), F.xxhash64("text").alias("version")).join(kept, ["id", "version"], "left_semi")
            .dropDuplicates(["id", "version"]).select("doc.*"))


def remove_repeated_passages(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 20 words or more that occur earlier; drops documents with nothing left.

    ``n_chars`` follows the new text.  Null and empty texts have nothing to lose and stay.
    """
    left = repeated_passages.without_repeats(_whole(docs, F.col("doc_id"), F.col("text")), window=20, carry=["doc"], as_is=True)
    changed = F.col("doc").withField("text", F.when(F.col("doc.text").isNotNull(), F.col("kept")))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length("kept").cast(docs.schema["n_chars"].dataType))
    return left.where("n_words = 0 or n_removed < n_words").select(changed.alias("doc")).select("doc.*")


def _own_key() -> Column:
    """A key that only rows with equal doc_id and text share."""
    return F.xxhash64("doc_id", "text").alias("key")


def drop_contaminated(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text; null and empty ones stay."""
    found = phrase_index.contamination(docs.select(_own_key().alias("doc_id"), "text"),
                                       read_table(spark, data_dir, "benchmark"), window_words=13)
    bad = found.where("contaminated").select(F.col("doc_id").alias("key")).distinct()
    return _whole(docs, _own_key()).join(bad, "key", "left_anti").select("doc.*")


def mix_sources(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of words it takes of each (``taken``).

    A column of that name is replaced.  Rows equal in doc_id and text share what is taken of
    them; documents without words are never taken.
    """
    keyed = docs.select(_own_key(), "doc_id", "source", "text")
    weights = keyed.select("doc_id", "key").join(quality_weights(read_table(spark, data_dir, "labels")), "doc_id")
    mix = mixing.mixture(keyed.select(F.col("key").alias("doc_id"), "source", "text"),
                         weights.select(F.col("key").alias("doc_id"), "quality"))
    taken = mix.groupBy(F.col("doc_id").alias("key")).agg(F.floor(F.avg("taken")).alias("taken")).where("taken > 0")
    return (_whole(docs.drop("taken"), _own_key()).join(taken, "key").select("doc.*", "taken"))


STAGES = [
    ("language ID", keep_identified_languages),
    ("near-duplicates", keep_one_near_duplicate),
    ("repeated passages", remove_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("source mixture", mix_sources),
]


def run(spark, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the mix."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
