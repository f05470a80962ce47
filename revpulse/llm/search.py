"""Ranked lexical search: the best documents for every query, exactly.

A document is a vector of impacts, one for each of its terms, and a query a
vector of weights; their inner product is the score.  Every task orders its
vectors by length and cuts them into buckets of similar length.  By the
Cauchy-Schwarz inequality, a bucket whose longest vector can't reach a query's
tenth best score so far is passed over.  Inside a bucket, the exact products of
a query's heaviest coordinates and a bound on the rest rule out most documents.
What is left is scored in integers.

Queries are taken in blocks of bounded size, so only a block's own terms are ever
kept of a document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revpulse.llm.storage import in_arrow, stored
from revpulse.llm.words import Words, text_slices

BETWEEN = np.ones(256, bool)  # terms are made of ASCII letters, digits and all characters beyond ASCII
BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

SAME_LENGTH = 0.9  # shortest vector of a bucket, as a share of its longest
HEAVY = 0.25  # a query's light coordinates together have at most this share of its length
CELLS = 1 << 20  # documents times queries looked at together
SLACK = 1 + 1e-9  # room for rounding in bounds


class Postings:
    """For each term the queries that hold it, with a weight."""

    def __init__(self, term: np.ndarray, query: np.ndarray, weight: np.ndarray, terms: int):
        self.query, self.weight = query, weight
        self.first = np.searchsorted(term, np.arange(terms + 1))

    def meet(self, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a given term and a posting of it, as positions in both."""
        n = self.first[term + 1] - self.first[term]
        left = np.repeat(np.arange(len(term)), n)
        return left, np.arange(len(left)) + np.repeat(self.first[term] - np.cumsum(n) + n, n)


class QueryBlock:
    """Queries as term counts; terms are sorted hashes."""

    def __init__(self, ids: pa.Array, texts: list[bytes | None]):
        self.ids = ids
        words = Words(texts, lower=True, between=BETWEEN)
        self.terms, term = np.unique(words.hashes(), return_inverse=True)
        pairs, self.repeats = np.unique(term * len(texts) + words.doc, return_counts=True)
        self.term, self.query = pairs // len(texts), pairs % len(texts)

    def weigh(self, weights: np.ndarray) -> None:
        """Set the terms' weights and split each query into heavy and light coordinates."""
        value = weights[self.term] * self.repeats
        squares = value.astype(float) ** 2
        total = np.bincount(self.query, squares, len(self.ids))
        order = np.lexsort((squares, self.query))  # lightest first within each query
        run = np.cumsum(squares[order])
        start = np.cumsum(total) - total
        light = np.zeros(len(value), bool)
        light[order] = (run - start[self.query[order]]) <= HEAVY ** 2 * total[self.query[order]]
        self.length = np.sqrt(total)
        self.rest = np.sqrt(np.bincount(self.query[light], squares[light], len(self.ids)))
        self.heavy, self.light = (Postings(self.term[m], self.query[m], value[m], len(self.terms)) for m in (~light, light))


class Best:
    """The highest-scoring documents of every query among those a task has seen."""

    def __init__(self, block: QueryBlock, top: int):
        self.block, self.top = block, top
        self.scores = np.zeros((len(block.ids), top), np.int64)  # ascending

    def add(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int,
            rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, document, score) of what may be among the best; ``rank`` orders equal scores."""
        squares = np.bincount(doc, impact.astype(float) ** 2, docs)
        order = np.argsort(-squares, kind="stable")
        place = np.empty(docs, np.int64)
        place[order] = np.arange(docs)
        by_place = np.argsort(place[doc], kind="stable")
        doc, term, impact = place[doc][by_place], term[by_place], impact[by_place]
        squares, found, start = squares[order], [], 0
        most = max(1, CELLS // max(1, len(self.block.ids)))
        while start < docs and squares[start]:
            same = np.searchsorted(-squares, -squares[start] * SAME_LENGTH ** 2, "right")
            end = min(int(same), start + most)
            a, b = np.searchsorted(doc, [start, end])
            query, at, score = self._bucket(doc[a:b] - start, term[a:b], impact[a:b], squares[start:end],
                                            rank[order[start:end]])
            found.append((query, order[start + at], score))
            start = end
        if not found:
            return (np.zeros(0, np.int64),) * 3
        query, at, score = (np.concatenate(c) for c in zip(*found))
        good = score >= self.scores[query, 0]
        return query[good], at[good], score[good]

    def _bucket(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, squares: np.ndarray,
                rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        block, floor = self.block, self.scores[:, 0]
        alive = block.length * math.sqrt(squares[0]) * SLACK >= np.maximum(floor, 1)
        shape = len(squares), len(floor)
        score, seen = np.zeros(shape, np.int64), np.zeros(shape)

        def products(postings: Postings, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            left, right = postings.meet(term)
            cell = doc[left] * shape[1] + postings.query[right]
            keep = wanted.ravel()[cell]
            left, right, cell = left[keep], right[keep], cell[keep]
            np.add.at(score.reshape(-1), cell, impact[left] * postings.weight[right])
            return left, cell

        left, cell = products(block.heavy, np.broadcast_to(alive, shape))
        np.add.at(seen.reshape(-1), cell, impact[left].astype(float) ** 2)
        rest = block.rest * np.sqrt(np.maximum(squares[:, None] * SLACK - seen, 0))
        open_ = alive & ((score + rest) * SLACK >= np.maximum(floor, 1))
        products(block.light, open_)
        at, query = np.nonzero(open_ & (score >= np.maximum(floor, 1)))
        score = score[at, query]
        order = np.lexsort((rank[at], -score, query))
        at, query, score = at[order], query[order], score[order]
        turn = np.arange(len(query)) - np.searchsorted(query, query)
        first = turn < self.top
        at, query, score, turn = at[first], query[first], score[first], turn[first]
        fresh, own = np.unique(query, return_inverse=True)
        if len(fresh):
            new = np.zeros((len(fresh), self.top), np.int64)
            new[own, turn] = score
            self.scores[fresh] = np.sort(np.hstack([self.scores[fresh], new]), axis=1)[:, self.top:]
        return query, at, score


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """Weight of terms that so many of the documents hold: 1,000 times the log of how rare they are."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(h) + 1))) for h in holding], np.int64)


def impacts(count: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """What ``count`` occurrences add in a document whose relative length is ``measure`` percent."""
    return 1_000_000_000 * count // (1000 * count + 8 * measure)


def _blocks(queries: DataFrame, max_bytes: int) -> Iterator[QueryBlock]:
    id_type = queries.select("id").limit(0).toArrow().schema.field("id").type
    ids, texts, size = [], [], 0
    for row in queries.toLocalIterator():
        ids.append(row.id)
        texts.append(None if row.text is None else bytes(row.text))
        size += 64 + len(row.text or b"")
        if size >= max_bytes:
            yield QueryBlock(pa.array(ids, id_type), texts)
            ids, texts, size = [], [], 0
    if ids:
        yield QueryBlock(pa.array(ids, id_type), texts)


def _ranked(rows: DataFrame, block: QueryBlock, top: int, item_type: str) -> DataFrame:
    context = rows.sparkSession.sparkContext
    id_type = rows.schema["id"].dataType.simpleString()
    terms = context.broadcast(block.terms)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = terms.value
        for batch in text_slices(batches):
            words = Words(batch.column("text").to_pylist(), lower=True, between=BETWEEN)
            hashes = words.hashes()
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            pairs, n = np.unique(words.doc[hit] * len(known) + at[hit], return_counts=True)
            owner = pairs // max(len(known), 1)
            offsets = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.record_batch(
                [batch.column("id"), pa.array(words.counts),
                 pa.ListArray.from_arrays(offsets, pa.array((pairs % max(len(known), 1)).astype(np.int32))),
                 pa.ListArray.from_arrays(offsets, pa.array(n.astype(np.int32)))], ["id", "n", "terms", "counts"])

    vectors = stored(rows.transform(in_arrow, counted, f"id {id_type}, n long, terms array<int>, counts array<int>"),
                     "vectors")
    documents, total = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(block.terms), np.int64)
    found = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[found["term"].to_numpy()] = found["count"].to_numpy()
    block.weigh(term_weights(documents, holding))
    shared = context.broadcast(block)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(shared.value, top)
        for batch in text_slices(batches, 1 << 21, "terms"):
            ids, n = batch.column("id"), batch.column("n").to_pylist()
            doc = np.repeat(np.arange(len(n)), pc.list_value_length(batch.column("terms")).to_numpy())
            # In Python's integers: the product outgrows 64 bits on large corpora.
            measure = np.array([25 + 75 * one * documents // total for one in n], np.int64)
            term, count = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            rank = np.empty(len(n), np.int64)
            rank[pc.sort_indices(ids, null_placement="at_end").to_numpy()] = np.arange(len(n))
            query, at, score = best.add(doc, term, impacts(count, measure[doc]), len(n), rank)
            yield pa.record_batch([pa.array(query), shared.value.ids.take(pa.array(query)), ids.take(pa.array(at)),
                                   pa.array(score)], ["query", "item", "id", "score"])

    turn = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return vectors.where("size(terms) > 0") \
        .transform(in_arrow, scored, f"query long, item {item_type}, id {id_type}, score long") \
        .withColumn("rank", F.row_number().over(turn)).where(F.col("rank") <= top) \
        .select("item", "rank", "id", "score")


def search(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text", block_bytes: int = 4 << 20) -> DataFrame:
    """The ``top`` best documents of every query: query id, rank (from 1), document id and score.

    Only documents that share a term of positive weight with the query are
    returned; equal scores go by ascending document id, null last.  Every row
    of ``queries`` is a query of its own, even if its id is null or repeated.
    Queries and documents without terms, null texts among them, match nothing.  Rows that
    repeat a document are ranked one by one.  Other columns are ignored.
    ``block_bytes`` bounds the queries that are held, and sent to the tasks, at once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).cast("binary").alias("text"))
    item_type, id_type = (t.schema["id"].dataType.simpleString() for t in (asked, rows))
    found = docs.sparkSession.createDataFrame([], f"item {item_type}, rank int, id {id_type}, score long")
    for block in _blocks(asked, block_bytes):
        found = found.unionByName(_ranked(rows, block, top, item_type))
    return found.select(F.col("item").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
