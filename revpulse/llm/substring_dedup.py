"""Removal of passages that occurred before, found by windows of fixed length.

Every window of ``length`` consecutive words gets a Rabin-Karp hash.  Spark
groups equal hashes over the whole corpus, each occurrence but the first is
marked, and marked windows that touch merge into maximal intervals to remove.

Most windows are unique and need not leave their task.  Each window names its
smallest short shingle as anchor; equal windows have equal anchors, so only
windows whose anchor was seen at two places at least are compared in full.
Texts travel in compressed blocks, and a block reports a repeated window once,
which keeps a passage found in a third of all documents from filling one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revpulse.llm.storage import in_arrow, stored
from revpulse.llm.words import Words, text_slices, window_hashes

ANCHOR = 5


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


class _Block:
    """Texts of one block with their words; windows never cross a text's end."""

    def __init__(self, row: dict, length: int):
        data = pa.decompress(row["packed"], row["bytes"], "zstd", asbytes=True)
        ends = np.cumsum(row["sizes"])
        self.texts = [data[e - n:e] for e, n in zip(ends, row["sizes"])]
        self.ids, self.block, self.length = row["ids"], row["block"], length
        self.words = Words(self.texts)
        self.hashes = self.words.hashes()
        at = np.arange(max(len(self.hashes) - length + 1, 0))
        self.at = at[self.words.doc[at] == self.words.doc[at + length - 1]]  # first word of each window

    def windows(self) -> np.ndarray:
        return window_hashes(self.hashes, self.length)[self.at]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The anchor hash of each window, and the hash of every shingle that is some window's anchor."""
        if not len(self.at):
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        size = min(ANCHOR, self.length)
        shingles = window_hashes(self.hashes, size)
        width = self.length - size + 1
        smallest = _sliding(shingles, width, np.minimum)
        inside = np.zeros(len(smallest), np.uint64)
        inside[self.at] = smallest[self.at]
        # A shingle is an anchor if one of the windows around it has no smaller one.
        pad = np.zeros(width - 1, np.uint64)
        around = _sliding(np.concatenate([pad, inside, pad]), width, np.maximum)
        return smallest[self.at], shingles[around == shingles]


def _firsts(hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is the first of its value."""
    first = np.zeros(len(hashes), bool)
    first[np.unique(hashes, return_index=True)[1]] = True
    return first


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20,
                   block_bytes: int = 4 << 20) -> DataFrame:
    """One row per input row: its id, n_words, n_removed, removed and text.

    A word goes if a window of ``length`` words covers it whose word sequence
    also starts earlier: at a smaller id, or in the same text.  ``removed``
    lists the maximal intervals (start, end) in words, end exclusive, and
    ``text`` holds the words left, joined by one space.  Windows are judged on
    the input.  A null text has no words; texts shorter than a window stay
    whole.  A null id comes after all others.  Rows with equal ids are ordered
    by where they stand in the input.  Other columns are ignored.  Windows are
    compared by 64-bit hashes of their words: among a billion repeated windows
    the chance of one false match is about 3 %.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, block_bytes):
            batch = batch.sort_by([("id", "ascending")])
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            data = b"".join(texts)
            ids = batch.column("id")
            yield pa.record_batch(
                [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                 pa.array([[len(t) for t in texts]], pa.list_(pa.int32())), pa.array([len(data)], pa.int64()),
                 pa.array([pa.compress(data, "zstd", asbytes=True)], pa.binary())],
                ["block", "ids", "sizes", "bytes", "packed"])
            number += 1

    blocks = stored(rows.transform(
        in_arrow, packed, f"block long, ids array<{id_type}>, sizes array<int>, bytes long, packed binary"), "text-blocks")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Block, dict]]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                yield _Block(row, length), row

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _ in each(batches):
            found, n = np.unique(block.anchors()[1], return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(np.full(len(found), block.block)),
                                   pa.array(n > 1)], ["anchor", "block", "again"])

    everywhere = Window.partitionBy("anchor")
    anchors = blocks.transform(in_arrow, anchored, "anchor long, block long, again boolean") \
        .withColumn("again", F.max("again").over(everywhere) | (F.count(F.lit(1)).over(everywhere) > 1)) \
        .where("again").groupBy("block").agg(F.collect_list("anchor").alias("anchors"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, row in each(batches):
            shared = np.isin(block.anchors()[0], np.array(row["anchors"], np.int64).view(np.uint64))
            hashes, at = block.windows()[shared], block.at[shared]
            first = _firsts(hashes)
            hashes, at = hashes[first], at[first]
            ids = pa.array(row["ids"], batch_type(id_type)).take(pa.array(block.words.doc[at]))
            yield pa.record_batch([pa.array(hashes.view(np.int64)), ids, pa.array(np.full(len(at), block.block)),
                                   pa.array(at.astype(np.int32))], ["window", "id", "block", "at"])

    order = Window.partitionBy("window").orderBy(F.col("id").asc_nulls_last(), "block", "at")
    later = blocks.join(anchors, "block") \
        .transform(in_arrow, compared, f"window long, id {id_type}, block long, at int") \
        .withColumn("nth", F.row_number().over(order)).where("nth > 1") \
        .groupBy("block").agg(F.collect_list("at").alias("later"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, row in each(batches):
            gone = np.concatenate([block.at[~_firsts(block.windows())], np.array(row["later"] or [], np.int64)])
            edges = np.bincount(gone, minlength=len(block.hashes) + 1)[:len(block.hashes) + 1].astype(np.int64)
            edges -= np.bincount(gone + length, minlength=len(block.hashes) + 1)
            covered = np.cumsum(edges)[:-1] > 0
            out: dict[str, list] = {"n_words": [], "n_removed": [], "removed": [], "text": []}
            for text, lo, hi in zip(block.texts, block.words.first, block.words.first[1:]):
                mask = covered[lo:hi]
                turns = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
                words = text.split()
                out["n_words"].append(len(words))
                out["n_removed"].append(int(mask.sum()))
                out["removed"].append([{"start": a, "end": b} for a, b in turns.tolist()])
                out["text"].append(b" ".join(compress(words, ~mask) if len(turns) else words).decode())
            spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([pa.array(row["ids"], batch_type(id_type)), pa.array(out["n_words"], pa.int64()),
                                   pa.array(out["n_removed"], pa.int64()), pa.array(out["removed"], spans),
                                   pa.array(out["text"], pa.string())],
                                  ["id", "n_words", "n_removed", "removed", "text"])

    return blocks.join(later, "block", "left").transform(
        in_arrow, cut, f"id {id_type}, n_words long, n_removed long, removed array<struct<start:int,end:int>>, text string") \
        .withColumnRenamed("id", id_col)


def batch_type(name: str) -> pa.DataType:
    """Arrow's type for a Spark type that ids may have."""
    return {"bigint": pa.int64(), "int": pa.int32(), "smallint": pa.int16(), "string": pa.string()}[name]
