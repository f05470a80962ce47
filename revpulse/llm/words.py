"""Words, word hashes and window hashes of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Hashes are polynomials modulo 2^64 over randomly
drawn byte values, computed from prefix sums, so the hash of any byte range
costs two look-ups whatever its length (Rabin-Karp).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_MASK = (1 << 64) - 1
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240101)).integers(
    0, 1 << 64, 256, dtype=np.uint64)
_BYTE_VALUES[WHITE] = _BYTE_VALUES[0x20]


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self, base: int):
        self._bases = base, pow(base, -1, 1 << 64)
        self._tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def up_to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._tables[0]) <= n:
            for k, base in enumerate(self._bases):
                steps = np.full(n + 1, base, np.uint64)
                steps[0] = 1
                self._tables[k] = np.cumprod(steps, dtype=np.uint64)
        return self._tables[0], self._tables[1]


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 4 << 20,
                column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text (or list items), one row at least."""
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
        for lo, hi in zip(cuts, cuts[1:]):
            if hi > lo:
                yield batch.slice(lo, hi - lo)


class Words:
    """The words of several texts (bytes or None), in order.

    ``start`` and ``end`` are byte positions in ``data``; the words of text
    ``i`` are ``first[i]`` to ``first[i + 1]``, and ``doc`` names each word's text.
    ``between`` marks the bytes that separate words; it must include the space.
    """

    def __init__(self, texts: list[bytes | None], lower: bool = False, between: np.ndarray = WHITE):
        joined = b" ".join([b"", *(t or b"" for t in texts), b""])
        if lower:
            joined = joined.lower()
        self.data = np.frombuffer(joined, np.uint8)
        white = between[self.data]
        edge = white[1:] != white[:-1]
        bounds = np.flatnonzero(edge) + 1
        self.start, self.end = bounds[0::2], bounds[1::2]
        sizes = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
        self.offsets = np.concatenate([[1], 1 + np.cumsum(sizes)])
        self.first = np.searchsorted(self.start, self.offsets)
        self.counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(texts)), self.counts)
        self._prefix: np.ndarray | None = None

    def range_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each byte range; equal bytes give equal hashes wherever they stand."""
        powers, inverse = _byte_powers.up_to(len(self.data))
        if self._prefix is None:
            self._prefix = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * powers[:len(self.data)], out=self._prefix[1:])
        return mix((self._prefix[end] - self._prefix[start]) * inverse[start])

    def hashes(self) -> np.ndarray:
        return self.range_hash(self.start, self.end)


def window_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` word hashes, len(words) - length + 1 of them."""
    n = len(words)
    if n < length:
        return np.zeros(0, np.uint64)
    powers, inverse = _word_powers.up_to(n)
    values = mix(words ^ np.uint64(seed)) if seed else words
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers[:n], out=prefix[1:])
    return mix((prefix[length:] - prefix[:n - length + 1]) * inverse[:n - length + 1])
