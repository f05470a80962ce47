"""Encode texts with a SentencePiece model and say which bytes of the text each piece came from.

A model normalises text before it splits it: a compiled map replaces the longest
matching run of characters, spaces become a visible mark, and one may be put in
front.  Here the same normalisation also records, for every byte it puts out, where
in the text it came from.  Pieces line up with the normalised bytes end to end, so
their spans follow from their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from revpulse.llm.storage import in_arrow
from revpulse.llm.words import text_slices

SPACE = "\N{LOWER ONE EIGHTH BLOCK}".encode()  # stands for a space in pieces


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 bytes, then the replacements.

    The trie's units hold, from the lowest bit: a byte label (8 bits), whether a
    value hangs below (bit 8), whether the offset counts in 256s (bit 9), and the
    offset to the children (from bit 10).  A unit with bit 31 set is a value:
    where in the second part the replacement starts, which a zero byte ends.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]
        first = self._below(0) if self.units else 0
        self.starts = np.array([bool(self.units) and self.units[first ^ b] & 0x800000FF == b for b in range(256)])
        self.starts[0] = False

    def _below(self, at: int) -> int:
        unit = self.units[at]
        return at ^ (unit >> 10 << (8 if unit & 0x200 else 0))

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``start``."""
        found, at = None, self._below(0)
        for end in range(start, len(text)):
            at ^= text[end]
            if self.units[at] & 0x800000FF != text[end]:
                break
            leaf = self.units[at] & 0x100
            at = self._below(at)
            if leaf:
                found = end + 1 - start, self.units[at] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]


class Normalizer:
    """Normalises a text as its model asks and remembers where every byte came from."""

    def __init__(self, model: ModelProto):
        spec = model.normalizer_spec
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.trim = spec.remove_extra_whitespaces
        self.prefix = spec.add_dummy_prefix
        self.suffix = model.trainer_spec.treat_whitespace_as_suffix
        self.mark = SPACE if spec.escape_whitespaces else b" "
        self.whole = sorted((p.piece.encode() for p in model.pieces if p.type == p.USER_DEFINED), key=len, reverse=True)

    def _mapped(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Bytes after the character map, with where the characters they replace start."""
        data = np.frombuffer(text, np.uint8)
        if self.map is None and not self.whole:
            return data, np.arange(len(data))
        begins = self.map.starts.copy() if self.map else np.zeros(256, bool)
        begins[[p[0] for p in self.whole]] = True
        parts, origin, done = [], [], 0
        for at in np.flatnonzero(begins[data]).tolist():
            if at < done:
                continue
            kept = next((p for p in self.whole if text.startswith(p, at)), None)
            hit = (len(kept), kept) if kept else self.map and self.map.longest(text, at)
            if hit:
                parts += [text[done:at], hit[1]]
                origin += [np.arange(done, at), np.arange(at, at + len(kept)) if kept else np.full(len(hit[1]), at)]
                done = at + hit[0]
        return (np.frombuffer(b"".join([*parts, text[done:]]), np.uint8),
                np.concatenate([*origin, np.arange(done, len(data))]))

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and the origin of each of its bytes and of its end."""
        data, origin = self._mapped(text)
        end = len(text)
        if self.trim:
            blank = data == 0x20
            keep = ~blank | np.append(False, ~blank[:-1])  # the first space after other characters
            if len(keep) and blank[-1]:
                full = np.flatnonzero(~blank)
                last = int(full[-1]) + 1 if len(full) else 0
                end = int(origin[last])
                keep[last:] = False
            data, origin = data[keep], origin[keep]
        if self.prefix and len(data):
            if self.suffix:
                data, origin = np.append(data, np.uint8(0x20)), np.append(origin, end)
            else:
                data, origin = np.append(np.uint8(0x20), data), np.append(origin[0], origin)
        if len(self.mark) > 1:
            sizes = np.where(data == 0x20, len(self.mark), 1)
            origin = np.repeat(origin, sizes)
            return data.tobytes().replace(b" ", self.mark), np.append(origin, end)
        return data.tobytes(), np.append(origin, end)


class PieceCoder:
    """Ids and source spans of texts, and texts of ids, under one model."""

    def __init__(self, serialized: bytes):
        model = ModelProto.FromString(serialized)
        self.processor = SentencePieceProcessor(model_proto=serialized)
        self.normalizer = Normalizer(model)
        self.unknown = self.processor.unk_id()
        self.end = self.processor.eos_id()
        self.sizes = np.array([1 if p.type == p.BYTE else 0 if p.type == p.CONTROL else len(p.piece.encode())
                               for p in model.pieces])

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, with the end id (if the model has one) after them."""
        return self.processor.encode(texts, add_eos=self.end >= 0, num_threads=1)

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.processor.decode(ids, num_threads=1)

    def spans(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of what each id stands for in the text's UTF-8 form.

        Where one replaced run of characters gave several pieces, each has the
        start of the run, and all but the last are empty.  The end id and the
        space put in front are empty too.
        """
        numbers = np.asarray(ids, np.int64)
        sizes = self.sizes[numbers]
        if (numbers == self.unknown).any():  # its length is that of the characters it covers
            shown = self.processor.encode(text, out_type=str)
            sizes[:len(shown)] = [size if i != self.unknown else len(piece.encode())
                                  for i, size, piece in zip(ids, sizes, shown)]
        normal, origin = self.normalizer(text.encode())
        ends = np.cumsum(sizes)
        if len(ends) and ends[-1] != len(normal):
            raise ValueError(f"pieces cover {ends[-1]} of {len(normal)} normalised bytes")
        return origin[ends - sizes], origin[ends]


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                  spans: bool = True) -> DataFrame:
    """One row per input row: its id, ids, decoded and, if asked for, starts and ends.

    ``ids`` ends with the model's end id; ``decoded`` is the text they give
    back.  ``starts`` and ``ends`` are each piece's byte span in the text's
    UTF-8 form.  A null text counts as empty, bytes that are no UTF-8 as
    replacement characters (spans then count in the repaired text).  Null and
    repeated ids are kept as they are; other columns are ignored.  The model
    file is read once, where this is called, and may be on any file system
    that pyarrow can open.
    """
    store, path = fs.FileSystem.from_uri(model_file) if "://" in model_file else (fs.LocalFileSystem(), model_file)
    with store.open_input_file(path) as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model.value)
        for batch in text_slices(batches, 1 << 20):
            texts = [t.decode("utf-8", "replace") for t in batch.column("text").to_pylist()]
            ids = coder.encode(texts)
            columns = {"id": batch.column("id"), "ids": pa.array(ids, pa.list_(pa.int32())),
                       "decoded": pa.array(coder.decode(ids), pa.string())}
            if spans:
                found = [coder.spans(text, own) for text, own in zip(texts, ids)]
                for k, name in enumerate(["starts", "ends"]):
                    columns[name] = pa.array([f[k] for f in found], pa.list_(pa.int64()))
            yield pa.record_batch(list(columns.values()), list(columns))

    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, decoded string"
    return rows.transform(in_arrow, coded, schema + ", starts array<bigint>, ends array<bigint>" * spans) \
        .withColumnRenamed("id", id_col)
