"""Phrases whose words stand together more often than their parts would by chance.

Set-oriented mining keeps a relation of occurrences, sorted by position.  Joining
neighbours in it gives all occurrences of phrases one word longer; these are
grouped and counted, and only occurrences of frequent phrases are kept for the
next length.  A phrase is frequent only if both phrases it overlaps are.

Each block of texts keeps its own sorted relation, so that neighbours meet in a merge
of sorted arrays.  Between blocks only one row for each different phrase of a
block travels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revpulse.llm.storage import Scratch, in_arrow, one_row_batches, stored
from revpulse.llm.words import Words, mix, text_slices

MARKS = np.zeros(256, bool)  # end a piece of text
MARKS[list(b".,;:!?\n\x0b\x0c\r")] = True
BETWEEN = MARKS.copy()
BETWEEN[list(b" \t")] = True
BLOCK_BYTES = 8 << 20
SLICE_BYTES = 1 << 20  # hashed at once
ROUNDS = 3  # in which shuffles are made, to need less disk at once
GRAM_BITS = 27  # a place is a block's number, then that of a phrase in it

# Positions and phrases are packed 32-bit numbers: as arrays, Spark would hold several copies of each number at once.
RELATION = pa.schema([("block", pa.int64()), ("steps", pa.binary()), ("grams", pa.binary())])


def _rows(schema: pa.Schema, **columns: pa.Array) -> pa.RecordBatch:
    """A batch of ``schema`` with nulls where no column is given."""
    n = len(next(iter(columns.values())))
    return pa.record_batch([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema)


def _relation(schema: pa.Schema, block: int, at: np.ndarray, grams: np.ndarray) -> pa.RecordBatch:
    """Occurrences as one row: the steps from position to position, and what stands there."""
    steps, grams = (pa.array([x.astype(np.int32).tobytes()], pa.binary()) for x in (np.diff(at, prepend=0), grams))
    return _rows(schema, block=pa.array([block]), steps=steps, grams=grams)


def single_words(texts: DataFrame) -> DataFrame:
    """From (lang, text): one row with the occurrences of each block, and its different words with their counts."""
    schema = pa.schema([*RELATION, ("gram", pa.int32()), ("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 14
        for batch in text_slices(batches, BLOCK_BYTES):
            langs = batch.column("lang").dictionary_encode()
            code, done, size, last = langs.indices.to_numpy(), 0, 0, 0
            parts, texts = [], []
            for part in text_slices(iter([batch]), SLICE_BYTES):
                words = Words(part.column("text").to_pylist(), lower=True, between=BETWEEN)
                lang = code[done:][words.doc]
                piece = np.cumsum(MARKS[words.data])[words.start] + words.doc + last
                parts.append((mix(words.hashes() + mix(lang.astype(np.uint64))), lang, piece, words.start + size, words.end + size))
                texts.append(words.data.tobytes())
                done, size = done + part.num_rows, size + len(words.data)
                last = int(piece[-1]) + 1 if len(piece) else last
            hashes, lang, piece, start, end = (np.concatenate(c) for c in zip(*parts))
            del parts, words
            if not len(hashes):
                continue
            at = np.arange(len(piece)) + np.cumsum(np.diff(piece, prepend=piece[0]) > 0)
            _, first, grams, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            lang, start, end = lang[first], start[first], end[first]
            del hashes, piece
            yield _relation(schema, block, at, grams)
            del at, grams
            data = b"".join(texts)
            spell = [data[a:b] for a, b in zip(start.tolist(), end.tolist())]
            yield _rows(schema, block=pa.array(np.full(len(n), block)), gram=pa.array(np.arange(len(n), dtype=np.int32)),
                        lang=langs.dictionary.take(pa.array(lang)).cast(pa.string()),
                        word=pa.array(spell, pa.binary()), n=pa.array(n))
            block += 1

    return texts.transform(in_arrow, read, "block long, steps binary, grams binary, gram int, lang string, "
                                           "word binary, n long")


def longer_phrases(relation: DataFrame, frequent: DataFrame) -> DataFrame:
    """Occurrences of phrases one word longer, of each block, and its different ones with their counts.

    ``frequent`` has the (gram, id) of each block's frequent phrases.  A longer
    phrase is named by the ids of the two it consists of, which overlap in all but
    its last and first word.
    """
    schema = pa.schema([*RELATION, ("gram", pa.int32()), ("head", pa.int64()), ("tail", pa.int64()), ("n", pa.int64())])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.column("block")[row].as_py()
                steps, grams = (np.frombuffer(batch.column(c)[row].as_buffer(), np.int32) for c in ("steps", "grams"))
                known = batch.column("known")[row].values
                gram, ids = (known.field(k).to_numpy() for k in range(2))
                own = np.full(max(int(grams.max()), int(gram.max())) + 1, -1)
                own[gram] = np.arange(len(gram))
                place, at = own[grams], np.cumsum(steps, dtype=np.int64)
                place, at = place[place >= 0], at[place >= 0]
                next_ = np.flatnonzero(at[1:] == at[:-1] + 1)
                pairs, grams, n = np.unique(place[next_] * len(ids) + place[next_ + 1],
                                            return_inverse=True, return_counts=True)
                if len(pairs):
                    yield _relation(schema, block, at[next_], grams)
                    yield _rows(schema, block=pa.array(np.full(len(n), block)),
                                gram=pa.array(np.arange(len(n), dtype=np.int32)), head=pa.array(ids[pairs // len(ids)]),
                                tail=pa.array(ids[pairs % len(ids)]), n=pa.array(n))

    lists = frequent.groupBy("block").agg(F.collect_list(F.struct("gram", "id")).alias("known"))
    return relation.join(lists.hint("merge"), "block").transform(
        in_arrow, joined, "block long, steps binary, grams binary, gram int, head long, tail long, n long")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = 100,
                 longest: int = 5, covered_pct: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank (from 1), phrase, a, l, r, n and score.

    A phrase has 2 to ``longest`` words of one piece of text and occurs
    ``a >= min_count`` times.  Of its cuts in two, with ``l`` and ``r``
    occurrences of the parts, the one that scores lowest counts; the score is
    1000 a n / (l r), rounded down, for ``n`` words in all.  A phrase inside a
    longer one that has ``covered_pct`` percent of its occurrences is left out.
    Higher scores come first, then more occurrences, then the phrase by bytes.

    A-Z count as a-z.  Documents without a language are language ``und``, null
    texts are empty, and repeated rows count as often as they stand there.  Other
    columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("binary").alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        parts = stored(single_words(texts), "occurrences-1")
        counts = parts.where("gram is not null")
        sizes = stored(counts.groupBy(F.col("lang").alias("of")).agg(F.sum("n").alias("total")), "sizes")
        key, levels = ["lang", "word"], []
        for length in range(1, longest + 1):
            # One shuffle both counts a phrase and tells its blocks that it is frequent.
            same = Window.partitionBy(*key)
            found = _in_rounds(
                lambda turn: counts.where(turn(*key))
                .select((F.shiftleft("block", GRAM_BITS) + F.col("gram")).alias("place"), *key, "n")
                .select("place", *key, F.sum("n").over(same).alias("f"), F.min("place").over(same).alias("id"))
                .where(F.col("f") >= min_count)
                .withColumn("block", F.shiftright("place", GRAM_BITS))
                .withColumn("gram", F.col("place").bitwiseAND((1 << GRAM_BITS) - 1).cast("int")), f"frequent-{length}")
            levels.append(stored(_named(found.where("place = id"), levels), f"named-{length}"))
            if length < longest:
                # Kept without the counts, which take more room and have served their purpose.
                relation = stored(parts.where("gram is null").select("block", "steps", "grams"), f"relation-{length}")
                scratch.drop(f"occurrences-{length}")
                with one_row_batches(docs.sparkSession):  # a row is a whole block
                    parts = _in_rounds(lambda turn: longer_phrases(relation.where(turn("block")), found.where(turn("block"))),
                                       f"occurrences-{length + 1}")
                counts, key = parts.where("gram is not null"), ["head", "tail"]
                scratch.drop(f"relation-{length}", f"frequent-{length}")
        return scratch.keep(_best(levels, sizes, covered_pct, top), "collocations")


def _in_rounds(step: Callable[[Callable[..., Column]], DataFrame], name: str) -> DataFrame:
    """Store what ``step`` makes of all rows, a share of them at a time, so that no shuffle holds everything.

    ``step`` is given a function that tells from key columns which rows have their turn.
    """
    def turn(k: int) -> Callable[..., Column]:
        return lambda *key: F.pmod(F.xxhash64(*key), F.lit(ROUNDS)) == k

    return reduce(DataFrame.unionByName, [stored(step(turn(k)), name) for k in range(ROUNDS)])


def _named(found: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Frequent phrases with their words and how often their first and their last words occur, by length."""
    own = F.array("f")
    if not levels:
        word = F.col("word").cast("string")
        return found.select("id", "lang", word.alias("phrase"), word.alias("last"), "f", own.alias("firsts"),
                            own.alias("lasts"), F.lit(None).cast("long").alias("head"), F.lit(None).cast("long").alias("tail"))
    head = levels[-1].select(F.col("id").alias("head"), "lang", "phrase", "firsts")
    tail = levels[-1].select(F.col("id").alias("tail"), "last", "lasts")
    return found.join(head, "head").join(tail, "tail").select(
        "id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "f",
        F.concat("firsts", own).alias("firsts"), F.concat("lasts", own).alias("lasts"), "head", "tail")


def _best(levels: list[DataFrame], sizes: DataFrame, covered_pct: int, top: int) -> DataFrame:
    kept = []
    for own, longer in zip(levels[1:], [*levels[2:], None]):
        if longer is not None:
            inside = longer.select(F.explode(F.array("head", "tail")).alias("id"), F.col("f").alias("more")) \
                .groupBy("id").agg(F.max("more").alias("more"))
            own = own.join(inside, "id", "left") \
                .where(f"more is null or 100 * more < {covered_pct} * f").drop("more")
        kept.append(own)
    rows = kept[0]
    for own in kept[1:]:
        rows = rows.unionByName(own)

    def wide(number: str | Column, digits: int) -> Column:  # products outgrow 64 bits
        return (F.col(number) if isinstance(number, str) else number).cast(f"decimal({digits},0)")

    def cut(k: Column) -> Column:
        left, right = F.get("firsts", k - 1), F.get("lasts", F.size("lasts") - k - 1)
        top_, bottom = F.lit(1000).cast("decimal(4,0)") * wide("f", 16) * wide("total", 16), wide(left, 18) * wide(right, 18)
        return F.struct(F.call_function("div", top_, bottom).alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return rows.join(sizes, F.col("lang") == F.col("of")) \
        .withColumn("cut", F.array_min(F.transform(F.sequence(F.lit(1), F.size("firsts") - 1), cut))) \
        .select("lang", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
