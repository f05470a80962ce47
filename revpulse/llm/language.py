"""Language identification by known words first, then by ever shorter character n-grams.

The model holds, per language, the log frequency of every word of a labelled
sample and of every run of one to five characters in those words.  A known
word is scored by its word frequencies alone.  An unseen word is scored by its
longest n-grams of which at least one is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.llm.storage import in_arrow
from revpulse.llm.words import Words, text_slices

UNDETERMINED = "und"


@dataclass
class Frequencies:
    """Log frequency per language of hashed items; ``keys`` are sorted."""

    keys: np.ndarray
    logs: np.ndarray  # float32, items x languages

    @classmethod
    def learned(cls, items: list[np.ndarray], smoothing: float = 0.1) -> Frequencies:
        """``items``: one array of hashes for each language, repeats counted."""
        keys = np.unique(np.concatenate([np.zeros(0, np.uint64), *items]))
        counts = np.full((len(keys), len(items)), smoothing)
        for k, seen in enumerate(items):
            found, n = np.unique(seen, return_counts=True)
            counts[np.searchsorted(keys, found), k] += n
        return cls(keys, np.log(counts / counts.sum(axis=0)).astype(np.float32))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each hash, -1 where it is unknown."""
        if not len(self.keys):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)


def _grams(words: Words, chosen: np.ndarray, chars: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the chosen words' runs of ``length`` characters, and each run's word.

    The white space before and after a word counts as one character each, so
    beginnings and ends differ from middles; words that are too short have no run.
    """
    lo = np.searchsorted(chars, words.start[chosen]) - 1
    hi = np.searchsorted(chars, words.end[chosen]) + 1
    runs = np.maximum(hi - lo - length + 1, 0)
    owner = np.repeat(np.arange(len(chosen)), runs)
    at = lo[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    return words.range_hash(chars[at], chars[at + length]), owner


def _characters(words: Words) -> np.ndarray:
    """Byte position of every character, and the end of the data."""
    return np.append(np.flatnonzero((words.data & 0xC0) != 0x80), len(words.data))


@dataclass
class LanguageModel:
    languages: list[str]
    words: Frequencies
    grams: list[tuple[int, Frequencies]]  # longest first

    @classmethod
    def learned(cls, languages: list[str], texts: list[list[bytes]], longest: int = 5) -> LanguageModel:
        """``texts``: the sample texts of each language."""
        blocks = [Words(t, lower=True) for t in texts]
        chars = [_characters(b) for b in blocks]
        grams = [(n, Frequencies.learned([_grams(b, np.arange(len(b.start)), c, n)[0]
                                          for b, c in zip(blocks, chars)]))
                 for n in range(longest, 0, -1)]
        return cls(languages, Frequencies.learned([b.hashes() for b in blocks]), grams)

    def word_scores(self, words: Words) -> np.ndarray:
        """Log frequency of each word in each language, zeros where nothing is known."""
        hashes, first, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
        out = np.zeros((len(hashes), len(self.languages)), np.float32)
        known = self.words.find(hashes)
        out[known >= 0] = self.words.logs[known[known >= 0]]
        left, chars = np.flatnonzero(known < 0), _characters(words)
        for length, table in self.grams:
            if not len(left):
                break
            runs, owner = _grams(words, first[left], chars, length)
            at = table.find(runs)
            owner, at = owner[at >= 0], at[at >= 0]
            hits = np.bincount(owner, minlength=len(left))
            for k in range(len(self.languages)):
                total = np.bincount(owner, table.logs[at, k], len(left))
                out[left, k] = total / np.maximum(hits, 1)
            left = left[hits == 0]
        return out[back]

    def predict(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Best language of each text, and the mean share its words give to it."""
        words = Words(texts, lower=True)
        scores = self.word_scores(words)
        shares = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)) if len(scores) else scores
        shares = shares / shares.sum(axis=1, keepdims=True)
        by_doc = lambda x: np.stack([np.bincount(words.doc, x[:, k], len(texts)) for k in range(x.shape[1])], 1)
        best = by_doc(scores).argmax(axis=1)
        share = by_doc(shares)[np.arange(len(texts)), best] / np.maximum(words.counts, 1)
        return best, share


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    texts_per_language: int = 250, text_bytes: int = 16 << 20) -> LanguageModel:
    """Fit the model on a sample of the rows that have both text and language.

    About ``texts_per_language`` whole texts of each language are drawn by a
    hash of the id, fewer if the languages together would exceed ``text_bytes``;
    a language with fewer texts gives all.  The same rows give the same model.
    Null texts, empty texts and null languages teach nothing.
    """
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(lang_col).cast("string").alias("lang"),
                       F.col(text_col).cast("binary").alias("text")) \
        .where("lang is not null and text is not null")
    seen = {r["lang"]: r for r in rows.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.length("text")).alias("bytes")).collect()}
    shares = {k: min(1.0, texts_per_language / r["n"]) for k, r in seen.items()}
    expected = sum(shares[k] * r["bytes"] for k, r in seen.items())
    thin = min(1.0, text_bytes / max(expected, 1))
    drawn = F.pmod(F.xxhash64(F.coalesce("id", F.lit("")), F.lit(17)), F.lit(1_000_003)) / F.lit(1_000_003)
    wanted = F.lit(False)
    for k, share in sorted(shares.items()):
        wanted = wanted | ((F.col("lang") == k) & (drawn < share * thin))
    sample = rows.where(wanted).select("lang", "text").toArrow().to_pydict()
    texts: dict[str, list[bytes]] = {k: [] for k in sorted(seen)}
    for lang, text in zip(sample["lang"], sample["text"]):
        texts[lang].append(text)
    return LanguageModel.learned(list(texts), list(texts.values()))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per input row: its id, lang_pred and score (0 to 1).

    ``score`` is the mean share that the text's words give to the predicted
    language.  A null text, a text without any letter, and any text under a
    model that knows no language are ``und`` with score 0.  Ties go to the
    first language by code point.  Rows are scored one by one, so repeated and
    null ids need no care; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"),
                       F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if known.languages:
                best, share = known.predict(texts)
                names = [UNDETERMINED if t is None else known.languages[k] for t, k in zip(texts, best)]
                scores = np.where([t is None for t in texts], 0.0, np.clip(share, 0.0, 1.0))
            yield pa.record_batch([batch.column("id"), pa.array(names, pa.string()),
                                   pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.transform(in_arrow, scored, f"id {id_type}, lang_pred string, score double") \
        .withColumnRenamed("id", id_col)
