"""WARC archives: written once per distinct payload, read back by byte ranges.

Every record is a gzip member of its own.  A reading task searches its byte
range for the gzip magic, accepts a candidate only if its header decompresses
to a WARC header, and owns the records that start inside the range, however
far they reach beyond it.  So one large archive is read by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.llm.storage import in_arrow, stored
from revpulse.llm.words import text_slices
from revpulse.session import checkpoint_dir

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, url: str | None, payload: bytes, digest: str,
                 refers_to: str | None, date: str) -> bytes:
    """One gzip member; a revisit keeps the HTTP header but leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(body)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


@dataclass
class Record:
    """A record's headers by lower-case name, and its body."""

    headers: dict[str, str]
    body: bytes

    def http(self) -> tuple[dict[str, str], bytes]:
        """Headers and payload of the HTTP response in the body."""
        head, _, payload = self.body.partition(b"\r\n\r\n")
        return parsed_headers(head), payload


def parsed_headers(head: bytes) -> dict[str, str]:
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


class _Window:
    """The part of a file from a moving position on, read piece by piece."""

    def __init__(self, file: pa.NativeFile, start: int):
        self.file, self.start, self.held, self.done = file, start, b"", 0
        file.seek(start)

    @property
    def at(self) -> int:
        return self.start + self.done

    def grow(self) -> bool:
        more = self.file.read(READ_BYTES)
        self.start += self.done
        self.held, self.done = self.held[self.done:] + more, 0
        return bool(more)


def _member(window: _Window) -> tuple[bytes, int] | None:
    """The member at the window's start and its compressed size; None if no WARC record starts there."""
    unpacker, out, used = zlib.decompressobj(31), [], 0
    checked = False
    try:
        while not unpacker.eof:
            at = window.done + used
            if at == len(window.held):
                if not window.grow():
                    return None
                at = window.done + used
            piece = window.held[at:at + (1 << 14 if checked else 512)]
            out.append(unpacker.decompress(piece))
            used += len(piece) - len(unpacker.unused_data)
            if not checked and (start := b"".join(out)[:5]):
                if not b"WARC/".startswith(start):
                    return None
                checked = len(start) == 5
    except zlib.error:
        return None
    return b"".join(out), used


def records_in(file: pa.NativeFile, start: int, end: int) -> Iterator[Record]:
    """Records whose first byte lies in [start, end)."""
    window = _Window(file, start)
    while window.at < end:
        found = window.held.find(MAGIC, window.done)
        if found < 0:
            window.done = max(window.done, len(window.held) - len(MAGIC) + 1)
            if not window.grow():
                return
            continue
        window.done = found
        if window.at >= end:
            return
        member = _member(window)
        if member is None:
            window.done += 1
            continue
        data, used = member
        window.done += used
        head, _, rest = data.partition(b"\r\n\r\n")
        headers = parsed_headers(head)
        yield Record(headers, rest[:int(headers.get("content-length", 0))])


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page into new archives under ``folder``; return (path, records).

    Of the pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest id is a response and the others are revisits of it.
    Smaller payloads are all responses.  A null payload is empty, a null url is
    left out, and rows with a null id are records without a page id in their
    name; they are never revisited.  Of repeated rows with the largest id each
    is a response.  A repeated task writes a new file, and only the returned
    paths belong to the archive.
    """
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"),
                        F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    first = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest") \
        .agg(F.max("order").cast("string").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    plan = rows.join(first.select("digest", "kept"), "digest", "left").select(
        "id", "url", "payload",
        F.when((F.length("payload") >= min_revisit_bytes) & ~F.col("id").eqNullSafe(F.col("kept")),
               F.col("kept")).alias("kept"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") \
            else (fs.LocalFileSystem(), folder)
        store.create_dir(base, recursive=True)
        name, n, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in text_slices(batches, column="payload"):
            out = out or store.open_output_stream(f"{base}/{name}", compression=None)
            for r in batch.to_pylist():
                out.write(record_bytes(
                    f"urn:page:{r['id']}" if r["id"] is not None else f"urn:uuid:{uuid.uuid4()}", r["url"],
                    r["payload"], payload_digest(r["payload"]), r["kept"] and f"urn:page:{r['kept']}", date))
                n += 1
        if out:
            out.close()
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([n], pa.int64())], ["path", "records"])

    return stored(plan.transform(in_arrow, written, "path string, records long"), "archives")


def read_archives(archives: DataFrame, range_bytes: int = 32 << 20) -> DataFrame:
    """All records of the archives named in column ``path``.

    Returns record_id, url, record_type, refers_to, payload_digest,
    payload_bytes (of the full payload, for revisits too) and payload (null
    for revisits).  Bytes that are no WARC record are passed over.
    """
    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = _located(path)
                size = store.get_file_info(name).size
                starts = range(0, size, range_bytes)
                yield pa.record_batch([pa.array([path] * len(starts), pa.string()), pa.array(starts, pa.int64())],
                                      ["path", "start"])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in batch.to_pylist():
                store, name = _located(one["path"])
                with store.open_input_file(name) as file:
                    held, size = [], 0
                    for record in records_in(file, one["start"], one["start"] + range_bytes):
                        held.append(record)
                        size += len(record.body)
                        if size > 8 << 20:
                            yield _rows(held)
                            held, size = [], 0
                    if held:
                        yield _rows(held)

    ranges = stored(archives.select("path").transform(in_arrow, sized, "path string, start long"), "ranges")
    # With their number given, adaptive execution doesn't merge the small rows into one task that reads everything.
    tasks = min(max(1, ranges.count()), int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return ranges.repartition(tasks).transform(in_arrow, parsed, "record_id string, url string, record_type string, refers_to string, "
                                     "payload_digest string, payload_bytes long, payload binary")


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)


def _rows(records: list[Record]) -> pa.RecordBatch:
    bare = lambda x: None if x is None else x.strip("<>")
    http = [r.http() for r in records]
    revisit = [r.headers.get("warc-type") == "revisit" for r in records]
    columns = {
        "record_id": pa.array([bare(r.headers.get("warc-record-id")) for r in records], pa.string()),
        "url": pa.array([r.headers.get("warc-target-uri") for r in records], pa.string()),
        "record_type": pa.array([r.headers.get("warc-type") for r in records], pa.string()),
        "refers_to": pa.array([bare(r.headers.get("warc-refers-to")) for r in records], pa.string()),
        "payload_digest": pa.array([r.headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
                                    for r in records], pa.string()),
        "payload_bytes": pa.array([int(head.get("content-length", len(body))) if again else len(body)
                                   for again, (head, body) in zip(revisit, http)], pa.int64()),
        "payload": pa.array([None if again else body for again, (_, body) in zip(revisit, http)], pa.binary()),
    }
    return pa.record_batch(list(columns.values()), list(columns))


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the cluster's shared folder."""
    return f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
