"""The operators of this package, applied to whole stored tables.

Every function takes (spark, folder with the tables) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import (
    chat_format, language_tags, merkle, mixing, page_text, periodic_runs, phrase_index, repeated_passages,
    repeated_strings, simhash, vector_search, web_archive,
)
from orderloom.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds))


def near_duplicate_documents(spark, data_dir) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)


def page_capture_index(spark, data_dir) -> DataFrame:
    """Writes all pages to WARC archives and returns the ordered index of their captures."""
    return web_archive.archive_pages(read_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive",
        "offset", "length")


def benchmark_contamination(spark, data_dir) -> DataFrame:
    """How many words of every document lie in passages of the benchmark."""
    return phrase_index.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                                      window_words=13)


def nearest_embeddings(spark, data_dir) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all others."""
    return vector_search.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats all conversations as training windows and sums up what can be read back from them."""
    return chat_format.read_back(chat_format.chat_windows(conversations))


def quality_weights(labels: DataFrame) -> DataFrame:
    """(doc_id, quality): good documents weigh double, toxic ones a quarter."""
    return labels.select("doc_id", ((1 + F.coalesce("quality", F.lit(0)))
                                    * F.when(F.col("toxic") == 1, 0.25).otherwise(1.0)).alias("quality"))


def source_mixture(spark, data_dir) -> DataFrame:
    """How many words of every document a mix of all sources takes, at weights 5, 2 and 1 in turn."""
    return mixing.mixture(read_table(spark, data_dir, "documents"), quality_weights(read_table(spark, data_dir, "labels"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark, data_dir) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    return language_tags.identify(read_table(spark, data_dir, "documents"), _fold(5) != 0).select(
        "doc.doc_id", "held_out", "lang_pred", "score")


def page_articles(spark, data_dir) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract(read_table(spark, data_dir, "pages"))


def repeated_passage_removal(spark, data_dir) -> DataFrame:
    """How much of every document is left without passages of 20 words that occur earlier."""
    left = repeated_passages.without_repeats(read_table(spark, data_dir, "documents"), window=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Every document's number of periodic runs, its most repetitive one, and digests of all runs and of the rest."""
    more = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    ranked = F.array_sort("runs", lambda a, b: F.when(more(a, b) != 0, F.signum(more(a, b).cast("double")).cast("int"))
                          .when(a["start"] != b["start"], F.signum((a["start"] - b["start"]).cast("double")).cast("int"))
                          .otherwise(F.signum((a["period"] - b["period"]).cast("double")).cast("int")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return periodic_runs.periodic_runs(documents).withColumn("best", F.get(ranked, F.lit(0))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def manifest_proofs(documents: DataFrame, received_text: Column) -> DataFrame:
    """Checks every document, with the text that was received for it, against the manifest of all documents."""
    return merkle.prove(documents, key="doc_id", group="lang", fields=["doc_id", "source", "lang", "n_chars", "text"],
                        received={"text": received_text})


def repeated_string_removal(spark, data_dir) -> DataFrame:
    """How much of every document is left without strings of 100 bytes that occur earlier."""
    left = repeated_strings.without_repeated_strings(read_table(spark, data_dir, "documents"), window=100)
    return left.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
