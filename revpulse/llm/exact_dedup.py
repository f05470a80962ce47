"""Exact duplicates by Grace hashing: complete contents meet in small hash tables.

Each scan task first groups its own rows, so a text that fills a third of the
corpus leaves a task as one record.  Those records are partitioned by content
hash; a partition whose distinct contents exceed the memory budget is split
into spill files by further hash bits, again and again, until every part fits
an open-addressing table that compares complete contents.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.llm.storage import in_arrow, stored
from revpulse.llm.words import text_slices

WHITE_SPACE = b" \t\n\x0b\x0c\r"
FANOUT_BITS = 4


@dataclass
class Group:
    """Rows of one content: how many, and the one that stays."""

    digest: bytes
    content: bytes
    size: int
    best: tuple  # (-code points, id is null, id, row)
    parts: list[int] = field(default_factory=list)

    def add(self, other: Group) -> None:
        self.size += other.size
        self.best = min(self.best, other.best)
        self.parts += other.parts


class ContentTable:
    """Open-addressing hash table from complete content to its group."""

    def __init__(self) -> None:
        self.slots: list[Group | None] = [None] * 1024
        self.groups: list[Group] = []
        self.bytes = 0

    def find(self, digest: bytes, content: bytes) -> int:
        """Slot that holds the content, or the free one where it belongs."""
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[-8:]) & mask
        while (held := self.slots[at]) is not None:
            if held.digest == digest and held.content == content:
                break
            at = (at + 1) & mask
        return at

    def put(self, group: Group) -> Group:
        """Merge the group into the table; return the one that the table holds."""
        at = self.find(group.digest, group.content)
        if (held := self.slots[at]) is not None:
            held.add(group)
            return held
        self.slots[at] = group
        self.groups.append(group)
        self.bytes += len(group.content) + 200
        if 2 * len(self.groups) > len(self.slots):
            self.slots = [None] * (2 * len(self.slots))
            for g in self.groups:
                self.slots[self.find(g.digest, g.content)] = g
        return group


def merged_groups(groups: Iterable[Group], memory_bytes: int, depth: int = 0) -> Iterator[Group]:
    """One group per content; memory holds about ``memory_bytes`` of distinct contents."""
    table, rest = ContentTable(), iter(groups)
    for group in rest:
        table.put(group)
        if table.bytes > memory_bytes and len(table.groups) > 1:
            break
    else:
        yield from table.groups
        return
    files = [tempfile.TemporaryFile() for _ in range(1 << FANOUT_BITS)]

    def spill(group: Group) -> None:
        bits = int.from_bytes(group.digest[:16]) >> (FANOUT_BITS * depth)
        pickle.dump(group, files[bits & (len(files) - 1)], pickle.HIGHEST_PROTOCOL)

    def read(file: Any) -> Iterator[Group]:
        file.seek(0)
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return

    for group in table.groups:
        spill(group)
    del table
    for group in rest:
        spill(group)
    for file in files:
        with file:
            yield from merged_groups(read(file), memory_bytes, depth + 1)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     memory_bytes: int = 64 << 20) -> DataFrame:
    """One row per input row: its id, keep_id, group_size, kept, text_sha256.

    Two texts are equal when they are identical without ASCII white space.
    Of equal texts the one with the most code points stays, then the smallest
    id; of repeated rows exactly one is ``kept``.  A null text counts as
    empty, and all empty texts are one group.  A null id sorts after all
    others.  Other columns are ignored and may have any name.  No rows in, no
    rows out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                       F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("n_chars"))
    id_type = rows.schema["id"].dataType.simpleString()

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row with its task-local group, then each local group with its content."""
        table, row = ContentTable(), TaskContext.get().partitionId() << 40
        kind = None

        def contents() -> pa.RecordBatch:
            for lo in range(0, len(table.groups), 1000):
                part = table.groups[lo:lo + 1000]
                yield batch_of(part_=[g.parts[0] for g in part], row=[g.best[3] for g in part],
                               id=[g.best[2] if not g.best[1] else None for g in part],
                               n_chars=[-g.best[0] for g in part], size=[g.size for g in part],
                               digest=[g.digest for g in part], content=[g.content for g in part])

        def batch_of(part_, row, id, n_chars, size, digest, content) -> pa.RecordBatch:
            return pa.record_batch(
                [pa.array(part_, pa.int64()), pa.array(row, pa.int64()), pa.array(id, kind),
                 pa.array(n_chars, pa.int64()), pa.array(size, pa.int64()),
                 pa.array(digest, pa.binary()), pa.array(content, pa.binary())],
                ["part", "row", "id", "n_chars", "size", "digest", "content"])

        for batch in text_slices(batches):
            kind = batch.column("id").type
            ids, chars = batch.column("id").to_pylist(), batch.column("n_chars").to_pylist()
            parts, digests, numbers = [], [], []
            for one, text, n in zip(ids, batch.column("text").to_pylist(), chars):
                content = (text or b"").translate(None, WHITE_SPACE)
                digest = hashlib.sha256(content).digest()
                best = (-n, one is None, 0 if one is None else one, row)
                held = table.put(Group(digest, content, 1, best, [row]))
                del held.parts[1:]  # the first row names the local group
                parts.append(held.parts[0])
                digests.append(digest)
                numbers.append(row)
                row += 1
            none = [None] * len(ids)
            yield batch_of(parts, numbers, ids, chars, none, digests, none)
            if table.bytes > memory_bytes:
                yield from contents()
                table = ContentTable()
        yield from contents()

    table = stored(rows.transform(
        in_arrow, grouped, f"part long, row long, id {id_type}, n_chars long, size long, digest binary, content binary"),
        "exact-groups")

    def resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge local groups of equal content; every local group learns the result."""
        kind = []

        def groups() -> Iterator[Group]:
            for batch in text_slices(batches, column="content"):
                kind[:] = [batch.column("id").type]
                for r in batch.to_pylist():
                    best = (-r["n_chars"], r["id"] is None, 0 if r["id"] is None else r["id"], r["row"])
                    yield Group(r["digest"], r["content"], r["size"], best, [r["part"]])

        out: list[tuple] = []

        def flushed() -> pa.RecordBatch:
            part, one, row, size = zip(*out)
            out.clear()
            return pa.record_batch([pa.array(part, pa.int64()), pa.array(one, kind[0]),
                                    pa.array(row, pa.int64()), pa.array(size, pa.int64())],
                                   ["part", "keep_id", "keep_row", "group_size"])

        for g in merged_groups(groups(), memory_bytes):
            keep = None if g.best[1] else g.best[2]
            out += [(part, keep, g.best[3], g.size) for part in g.parts]
            if len(out) > 10_000:
                yield flushed()
        if out:
            yield flushed()

    groups = table.where("content is not null") \
        .select("part", "row", "id", "n_chars", "size", "digest", "content") \
        .repartition("digest") \
        .transform(in_arrow, resolved, f"part long, keep_id {id_type}, keep_row long, group_size long")
    return table.where("content is null").select("part", "row", "id", "digest").join(groups, "part").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
