"""The corpus pipeline: from raw documents to padded training batches.

Every stage takes (spark, docs, folder), with ``docs`` as read from Parquet files, and
returns the documents it keeps, the last one the batches.  ``run`` writes each
stage's result into the cluster's shared folder and reads it back for the next
one, so a lost executor never costs more than the running stage.

Stages decide by where a row stands in its file, as doc_id may be null or
repeated.  Only these decisions are kept besides the documents; what a stage needs in
between is removed when it has decided.  Tables without rows pass through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.llm import exact_dedup, language, mixing, near_dedup, packing
from revpulse.llm.storage import Scratch, stored

KEY = "row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """Give each row a whole number of its own: a hash of the file's path plus the row's place in the file.

    Two files' numbers would overlap only if their hashes lay closer than a
    file has rows, which a million files bring about less than once in a hundred runs.
    """
    try:
        return docs.withColumn(KEY, F.shiftright(F.xxhash64("_metadata.file_path"), 1) + F.col("_metadata.row_index"))
    except AnalysisException:  # not read from files
        return _keyed(stored(docs, "documents"))


def _decided(spark: SparkSession, rows: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``decide`` finds for the rows, without the tables it needed on the way.

    It grows with the documents, so it is joined to them by a shuffle at every size.
    """
    with Scratch(spark) as scratch:
        return scratch.keep(decide(rows), "decisions").hint("merge")


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language (no text, or no letter in it) and name the language of those without one.

    The model learns from the documents whose language is given.  If none is,
    languages stay null.
    """
    rows = _keyed(docs)
    model = language.learn_languages(rows, id_col=KEY)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = _decided(spark, rows, lambda rows: language.identify_languages(rows, model, id_col=KEY)
                     .where(F.col("lang_pred") != language.UNDETERMINED).select(KEY, "lang_pred"))
    return rows.join(found, KEY).withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that differ in white space at most, keep the longest."""
    rows = _keyed(docs)
    kept = _decided(spark, rows, lambda rows: exact_dedup.exact_duplicates(rows, id_col=KEY).where("kept").select(KEY))
    return rows.join(kept, KEY, "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of documents linked by 80 % shared five-word shingles, keep one."""
    rows = _keyed(docs)
    kept = _decided(spark, rows, lambda rows: near_dedup.near_duplicates(rows, id_col=KEY, threshold_pct=80)
                    .where("kept").select(KEY))
    return rows.join(kept, KEY, "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their share of the words."""
    rows = _keyed(docs)
    mix = _decided(spark, rows, lambda rows: mixing.mix_sources(rows, row_col=KEY)
                   .where("copies > 0").select(KEY, "copies"))
    return rows.join(mix, KEY) \
        .withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every sequence its length bucket and batch.

    One row per sequence: the document's ``row_key`` (unique) and doc_id, the
    piece of it, the batch, and the text.
    """
    rows = _keyed(docs)
    places = _decided(spark, rows, lambda rows: packing.pack(rows, id_col=KEY))
    texts = packing.cut_texts(rows.withColumn(KEY, F.struct(KEY, "doc_id")), id_col=KEY)
    return texts.select(f"{KEY}.*", "piece", "text").join(places, [KEY, "piece"])


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
