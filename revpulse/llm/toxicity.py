"""Toxicity from subword embeddings averaged into a linear softmax.

A passage of a few words is the bag of its words' byte n-grams, white space at
their borders included.  The mean of the n-grams' embeddings goes into a linear
softmax; both are trained together.  A misspelt insult shares most n-grams, and
so most of its embedding, with the words the model has seen.  A text is as
toxic as its worst passage, so one insult counts in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.llm.storage import in_arrow
from revpulse.llm.words import WHITE, Words, text_slices

BUCKET_BITS = 18
LENGTHS = (3, 4, 5, 6)
PASSAGE = 6  # words


class Passages:
    """Bucket of every n-gram of some texts, and the passage each byte position belongs to."""

    def __init__(self, texts: list[bytes | None]):
        words = Words(texts, lower=True)
        data = np.concatenate([words.data, np.full(max(LENGTHS), 0x20, np.uint8)])
        white = WHITE[data]
        codes = np.where(white, 0x20, data).astype(np.uint32)
        size = len(words.data)
        code, inner = codes[:size], np.zeros(size, bool)
        self.buckets, self.valid = [], []
        for n in range(2, max(LENGTHS) + 1):
            code = code * np.uint32(0x01000193) + codes[n - 1:size + n - 1]
            if n > 2:
                inner = inner | white[n - 2:size + n - 2]  # white space inside an n-gram: it spans two words
            if n in LENGTHS:
                spread = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
                self.buckets.append((spread >> np.uint32(32 - BUCKET_BITS)).astype(np.int32))
                self.valid.append(~inner)
        nth = np.arange(len(words.start)) - words.first[words.doc]
        opens = np.flatnonzero(nth % PASSAGE == 0)
        self.doc = words.doc[opens]
        self.start = words.start[opens] - 1
        self.end = words.end[np.append(opens[1:], len(words.start))[:len(opens)] - 1]

    def means(self, value: np.ndarray) -> np.ndarray:
        """Mean value of each passage's n-grams, given a value for each bucket."""
        total, count = np.zeros(len(self.valid[0]) + 1), np.zeros(len(self.valid[0]) + 1)
        for buckets, valid in zip(self.buckets, self.valid):
            total[1:] += np.where(valid, value[buckets], 0)
            count[1:] += valid
        total, count = np.cumsum(total), np.cumsum(count)
        return (total[self.end] - total[self.start]) / np.maximum(count[self.end] - count[self.start], 1)

    def grams(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of the chosen passages' n-grams, and the index of each one's passage."""
        sizes = self.end[chosen] - self.start[chosen]
        owner = np.repeat(np.arange(len(chosen)), sizes)
        at = np.arange(len(owner)) + np.repeat(self.start[chosen] - np.cumsum(sizes) + sizes, sizes)
        parts = [(b[at][v[at]], owner[v[at]]) for b, v in zip(self.buckets, self.valid)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


@dataclass
class ToxicityModel:
    """What scoring needs of the trained network: each bucket's share in the log odds."""

    log_odds: np.ndarray
    bias: float

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability that the worst passage of each text is toxic; 0 for texts without words."""
        passages = Passages(texts)
        out = np.zeros(len(texts))
        np.maximum.at(out, passages.doc, 1 / (1 + np.exp(-passages.means(self.log_odds) - self.bias)))
        return out


def train(texts: list[bytes], toxic: np.ndarray, dims: int = 8, epochs: int = 8, rate: float = 0.3,
          batch: int = 64, seed: int = 1) -> ToxicityModel:
    """Train embeddings and softmax together, on the worst passage of each text.

    In the first epoch every passage of a text takes its label; from then on
    only the one that the model finds most toxic does.  Steps follow AdaGrad.
    """
    draw = np.random.default_rng(seed)
    vectors = draw.normal(0, 0.1, (1 << BUCKET_BITS, dims)).astype(np.float32)
    weights, bias = draw.normal(0, 0.5, (dims, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen_vectors, seen_weights = np.full(len(vectors), 1e-3, np.float32), np.full_like(weights, 1e-3)
    seen_bias = np.full_like(bias, 1e-3)
    order = draw.permutation(len(texts))
    batches = [order[k:k + batch] for k in range(0, len(texts), batch)]
    bags = [Passages([texts[i] for i in chosen]) for chosen in batches]
    for epoch in range(epochs):
        for k in draw.permutation(len(batches)):
            bag, labels = bags[k], toxic[batches[k]].astype(int)
            if not len(bag.doc):
                continue
            if epoch:
                odds = bag.means(vectors @ (weights[:, 1] - weights[:, 0]))
                ranked = np.lexsort([odds, bag.doc])
                chosen = ranked[np.append(np.diff(bag.doc[ranked]) > 0, True)]
            else:
                chosen = np.arange(len(bag.doc))
            buckets, owner = bag.grams(chosen)
            share = 1 / np.maximum(np.bincount(owner, minlength=len(chosen)), 1)[owner].astype(np.float32)
            means = np.stack([np.bincount(owner, vectors[buckets, d] * share, len(chosen)) for d in range(dims)], 1)
            logits = means @ weights + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), labels[bag.doc[chosen]]] -= 1
            error /= 1 if epoch else np.bincount(bag.doc)[bag.doc][:, None]
            back = (error @ weights.T).astype(np.float32)
            # One step for each bucket that occurs, by the sum of its n-grams' gradients.
            hit, at = np.unique(buckets, return_inverse=True)
            step = np.stack([np.bincount(at, back[owner, d] * share, len(hit)) for d in range(dims)], 1)
            seen_vectors[hit] += (step ** 2).mean(axis=1)
            vectors[hit] -= rate * step / np.sqrt(seen_vectors[hit])[:, None]
            for value, seen, slope in ((weights, seen_weights, means.T @ error), (bias, seen_bias, error.sum(axis=0))):
                seen += slope ** 2
                value -= 0.1 * slope / np.sqrt(seen)
    return ToxicityModel(vectors @ (weights[:, 1] - weights[:, 0]), float(bias[1] - bias[0]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", texts_per_class: int = 2000) -> ToxicityModel:
    """Fit the model on at most ``texts_per_class`` whole texts of each label.

    They are drawn by a hash of the id, so the same rows give the same model.
    Null labels and null texts teach nothing.  Unless both labels occur there
    is nothing to tell apart, and every text scores 0.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .where("id is not null")
    order = F.xxhash64("id", F.lit(3))
    sample = marked.where("label = 1").orderBy(order, "id").limit(texts_per_class).unionByName(
        marked.where("label = 0").orderBy(order, "id").limit(texts_per_class))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")) \
        .where("text is not null").join(F.broadcast(sample), "id").select("id", "text", "label") \
        .toArrow().sort_by("id").to_pydict()
    if len(set(texts["label"])) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), -np.inf)
    return train(texts["text"], np.array(texts["label"]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and score, from 0 to 1.

    Null texts and texts without words score 0.  Rows are scored one by one, so
    repeated and null ids need no care; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1 << 20):
            yield pa.record_batch([batch.column("id"), pa.array(shared.value.score(batch.column("text").to_pylist()))],
                                  ["id", "score"])

    return rows.transform(in_arrow, scored, f"id {rows.schema['id'].dataType.simpleString()}, score double") \
        .withColumnRenamed("id", id_col)
