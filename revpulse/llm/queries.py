"""Corpus queries over a folder of tables: each takes (spark, folder) and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.llm import exact_dedup, fingerprints, language, mixing, near_dedup, packing, phrases, \
    pieces, quality, search, substring_dedup, toxicity, warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, by checksum of the id, from which no model learns."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are the same text but for white space, and which one of them stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from the labels of those that aren't held out."""
    docs = _table(spark, folder, "documents")
    model = toxicity.learn_toxicity(docs, _table(spark, folder, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat a passage of 20 words or more seen earlier in the corpus."""
    found = substring_dedup.remove_repeats(_table(spark, folder, "documents"), length=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    archives = warc.write_archives(_table(spark, folder, "pages"), warc.archive_folder(spark))
    page = lambda c: F.regexp_extract(c, r"^urn:page:(.*)$", 1).cast("long")
    return warc.read_archives(archives).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, with how alike they and the next document's are."""
    return fingerprints.compare_edits(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles, over chains of such links."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), threshold_pct=85)


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in padded training batches of 65,536 tokens."""
    return packing.pack(_table(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like those labelled as good, judged by perplexity within their language."""
    good = _table(spark, folder, "labels").where("quality = 1")
    return quality.judge_quality(_table(spark, folder, "documents"), good)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mix with sources weighted 1, 2, 3 in turn."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"), weights=(1, 2, 3), max_copies=3)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that aren't held out."""
    docs = _table(spark, folder, "documents")
    model = language.learn_languages(docs.where(~held_out()))
    return language.identify_languages(docs, model) \
        .select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item, by the words they share."""
    return search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top=10)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most binding phrases of each language among those that occur 100 times."""
    return phrases.collocations(_table(spark, folder, "documents"), min_count=100, longest=5, covered_pct=100, top=2000)


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to, under the 32,000-piece model."""
    coded = pieces.encode_pieces(_table(spark, folder, "documents"), f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), F.element_at("ends", -1).alias("source_bytes"))
