"""Length buckets with the least padding, filled with batches of a fixed token budget.

Sequences in a batch are padded to the upper length of their bucket.  The
bucket boundaries that waste the fewest tokens follow by dynamic programming
from the histogram of all lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revpulse.llm.storage import in_arrow, stored
from revpulse.llm.words import Words, text_slices

WORD = r"[^\x20\x09-\x0D]+"


def best_boundaries(counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that minimise total padding.

    ``counts[n]`` is the number of sequences of length ``n``; length 0 is ignored.
    """
    lengths = np.flatnonzero(counts[1:]) + 1
    if not len(lengths):
        return []
    n = np.concatenate([[0], np.cumsum(counts[lengths], dtype=np.float64)])
    # A bucket of lengths i..j-1 costs its rows times its upper length; the tokens themselves cost the same in any cut.
    cost = np.full(len(lengths) + 1, np.inf)
    cost[0] = 0
    cuts = []
    for _ in range(min(buckets, len(lengths))):
        fresh, cut = np.full_like(cost, np.inf), np.zeros(len(cost), np.int64)
        for j in range(1, len(cost)):
            total = cost[:j] + (n[j] - n[:j]) * lengths[j - 1]
            cut[j] = total.argmin()
            fresh[j] = total[cut[j]]
        cuts.append(cut)
        cost = fresh
    out, j = [], len(lengths)
    for cut in reversed(cuts):
        out.append(int(lengths[j - 1]))
        j = cut[j]
    return out[::-1]


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_length: int = 2048,
         buckets: int = 12, batch_tokens: int = 65_536, shard_rows: int = 100_000) -> DataFrame:
    """One row per sequence: its text's id, piece, length, bucket_length and batch_id.

    Length is the number of words.  A text longer than ``max_length`` gives
    several pieces, numbered from 0, the last one shorter, so no word is lost;
    ``first_word`` is where a piece starts.  A null text, or one without words,
    is one piece of length 0 in a bucket of length 0, and fills no batch
    (null ``batch_id``).  All other sequences of a batch share a bucket, and
    their number times ``bucket_length`` is at most ``batch_tokens``.  At most
    one batch of a bucket is not full.  Repeated rows and null ids are
    sequences of their own; other columns are ignored.
    """
    if batch_tokens < max_length:
        raise ValueError("a batch must hold a sequence of max_length")
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = docs.select(F.col(id_col).alias("id"), words.alias("words"))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("words") - 1, F.lit(0).cast("long")),
                        F.lit(max_length).cast("long"))
    pieces = stored(
        sizes.select("id", "words", F.posexplode(starts).alias("piece", "first_word"))
        .select("id", "piece", "first_word",
                F.least(F.col("words") - F.col("first_word"), F.lit(max_length)).alias("length"),
                F.monotonically_increasing_id().alias("row")), "pieces")

    counts = np.zeros(max_length + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():  # max_length + 1 rows at most
        counts[r["length"]] = r["count"]
    uppers = best_boundaries(counts, buckets)
    edges = [0, *uppers]
    fits = F.lit(0)
    for lower, upper in zip(edges, uppers):
        fits = F.when(F.col("length") > lower, upper).otherwise(fits)
    shards = max(1, -(-int(counts.sum()) // shard_rows))
    placed = pieces.withColumn("bucket_length", fits.cast("long")) \
        .withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))

    # Rank in the bucket = rows of earlier shards + rank in the shard, so no task holds a whole bucket.
    before = Window.partitionBy("bucket_length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("bucket_length", "shard").count() \
        .select("bucket_length", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("bucket_length", "shard").orderBy("row")
    ranked = placed.withColumn("rank", F.row_number().over(within) - 1).join(offsets, ["bucket_length", "shard"])
    number = F.floor((F.col("offset") + F.col("rank")) / F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    batch = F.when(F.col("bucket_length") > 0, F.concat_ws("-", "bucket_length", number.cast("string")))
    return ranked.select(F.col("id").alias(id_col), "piece", "first_word", "length", "bucket_length",
                         batch.alias("batch_id"))


def cut_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_length: int = 2048) -> DataFrame:
    """The text of every sequence that ``pack`` gives places to: the id, piece and text.

    A piece starts at its first word and ends before the next piece, so white
    space inside stays as it is.  A null text is one empty piece.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            words = Words(texts)
            starts = (words.start - words.offsets[words.doc]).tolist()
            owner, piece, parts = [], [], []
            for doc, (text, lo, hi) in enumerate(zip(texts, words.first, words.first[1:])):
                cuts = [*starts[lo:hi:max_length], len(text)] if hi > lo else [0, 0]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    owner.append(doc)
                    piece.append(k)
                    parts.append(text[a:b])
            yield pa.record_batch([batch.column("id").take(pa.array(owner)), pa.array(piece, pa.int32()),
                                   pa.array(parts, pa.binary())], ["id", "piece", "text"])

    return rows.transform(in_arrow, cut, f"id {rows.schema['id'].dataType.simpleString()}, piece int, text binary") \
        .select(F.col("id").alias(id_col), "piece", F.col("text").cast("string").alias("text"))
