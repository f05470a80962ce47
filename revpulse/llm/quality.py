"""Text quality as perplexity under two n-gram models of trusted text.

For spelling, an interpolated modified Kneser-Ney model predicts each character
from the three before it.  Characters are folded into a small alphabet, so the
number of different n-grams has a fixed bound (``SYMBOLS ** ORDER``) however
much text is counted, and the finished model may be sent to every task.

For the choice of words, a second model of the same kind predicts each word from the
one before it.  It grows with the text it is counted from, so it stays a table, and the
n-grams of each document are joined to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revpulse.llm.storage import Scratch, in_arrow, stored
from revpulse.llm.words import WHITE, Words, mix, text_slices

ORDER = 4
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text among word hashes
PAIR = np.uint64(0x9FB21C651E98DF25)  # tells the first word of a pair from the second
BLOCK_BYTES = 4 << 20  # of text
COUNT_TURNS = 3  # in which trusted texts are gathered and their pairs counted
TURNS = 6  # in which words and pairs are looked up
CELL_BYTES = 128 << 20  # of text for each cell: a task holds what has its turn of them


def _alphabet() -> np.ndarray:
    """Symbol of each UTF-8 byte: white space, letters without case, digits, marks, and parts of other characters."""
    symbol = np.zeros(256, np.int32)
    symbol[WHITE] = 0
    for k in range(26):
        symbol[[65 + k, 97 + k]] = 1 + k
    symbol[48:58] = 27
    for k, mark in enumerate(b".,;:!?'\"-()|"):
        symbol[mark] = 28 + k
    others = [b for b in range(128) if not symbol[b] and not WHITE[b]]
    symbol[others] = 40
    symbol[0x80:0xC0] = 41 + np.arange(64) % 16  # second and later bytes of a character
    symbol[0xC0:] = 57
    return symbol


ALPHABET = _alphabet()
SYMBOLS = int(ALPHABET.max()) + 1


def gram_codes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code of each symbol with the three before it, and the start of each text's codes.

    Every text stands after three spaces; a run of white space is one space.
    """
    parts = [b"   " + b" ".join((t or b"").split()) for t in texts]
    symbols = ALPHABET[np.frombuffer(b"".join(parts), np.uint8)]
    codes = np.zeros(max(len(symbols) - ORDER + 1, 0), np.int32)
    for k in range(ORDER):
        codes = codes * SYMBOLS + symbols[k:k + len(codes)]
    sizes = np.fromiter((len(p) for p in parts), np.int64, len(parts))
    starts = np.cumsum(sizes) - sizes
    inside = np.ones(len(codes), bool)
    for k in range(ORDER - 1):  # codes that would reach into the next text
        inside[(starts[1:] - 1 - k)[starts[1:] - 1 - k < len(codes)]] = False
    return codes[inside], np.append(0, np.cumsum(sizes - ORDER + 1))


def count_grams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(gram, count) over all texts; each task sends one row for each different gram it has seen."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** ORDER, np.int64)
        for batch in text_slices(batches):
            found, n = np.unique(gram_codes(batch.column("text").to_pylist())[0], return_counts=True)
            total[found] += n
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["gram", "count"])

    return docs.select(F.col(text_col).cast("binary").alias("text")) \
        .transform(in_arrow, counted, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))


def _cuts(ones: int, twos: int, threes: int, fours: int) -> list[float]:
    """What modified Kneser-Ney smoothing takes off a count of one, of two and of three or more.

    Estimated from how many counts are one to four; a half of the count where these are missing.
    """
    share = ones / (ones + 2 * twos) if ones and twos else 0.5
    cut = [1 - 2 * share * twos / ones if ones and twos else 0.5,
           2 - 3 * share * threes / twos if twos and threes else 1.0,
           3 - 4 * share * fours / threes if threes and fours else 1.5]
    return [min(max(x, 0.05), k + 0.95) for k, x in enumerate(cut)]


def _discount(table: DataFrame, count: str = "count") -> Column:
    """What is taken off each ``count`` of the table."""
    cut = _cuts(*table.agg(*[F.count_if(F.col(count) == k) for k in range(1, 5)]).first())
    return F.when(F.col(count) == 1, cut[0]).when(F.col(count) == 2, cut[1]).otherwise(cut[2])


def log_probabilities(grams: DataFrame) -> np.ndarray:
    """Natural log of the interpolated modified Kneser-Ney probability of every possible gram.

    The longest grams count as often as they occur, shorter ones by how many
    different symbols precede them.  Counts meet the totals of their context
    in joins sharded by context.  Without any counts all symbols are equally likely.
    """
    tables = [stored(grams, "grams")]
    for order in range(ORDER - 1, 0, -1):
        tables.append(tables[-1].groupBy(F.pmod("gram", F.lit(SYMBOLS ** order)).alias("gram"))
                      .agg(F.count(F.lit(1)).alias("count")))
    known = np.full(SYMBOLS, 1 / SYMBOLS)  # before any order: all symbols alike
    for order, table in enumerate(reversed(tables), 1):
        shards = table.select("gram", "count", F.floor(F.col("gram") / SYMBOLS).alias("context"),
                              _discount(table).alias("discount"))
        totals = shards.groupBy("context").agg(F.sum("count").alias("total"), F.sum("discount").alias("held"))
        joined = shards.join(totals, "context").select(
            "gram", "context", ((F.col("count") - F.col("discount")) / F.col("total")).alias("share"),
            (F.col("held") / F.col("total")).alias("rest")).toArrow()
        seen, context = (joined.column(c).to_numpy() for c in ("gram", "context"))
        rest = np.ones(SYMBOLS ** (order - 1))
        rest[context] = joined.column("rest").to_numpy()
        # Without its first symbol a gram is one of the order below, whose codes repeat with their number.
        lower = np.resize(known, SYMBOLS ** order)
        known = lower * np.repeat(rest, SYMBOLS)
        known[seen] += joined.column("share").to_numpy()
    return np.log(known).astype(np.float32)


def word_grams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(text, words): the hash of each text, and the text whose words and pairs of words are to be counted or looked up.

    These are many times larger than the text, so each step makes those that it needs.
    Equal texts have the same hash.
    """
    text = F.col(text_col).cast("binary")
    return docs.select(F.xxhash64(text).alias("text"), text.alias("words"))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the text it stands in.

    The end of a text counts as a word, which also stands before its first one; texts without words have none.
    """
    words = Words(texts.to_pylist())
    full = np.flatnonzero(words.counts)
    ends = words.first[full + 1]
    return np.insert(words.hashes(), ends, END), np.insert(words.doc, ends, full)


def _joined(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), kind)


def _pair_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of each word with the one before it; the last word is the end of a text and stands before the first."""
    return mix(np.roll(words, 1) * PAIR + words)


def _word_blocks(grams: DataFrame) -> DataFrame:
    """(block, places, words): texts in a row, each word as its place among the block's different words."""
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 20
        for batch in text_slices(batches, BLOCK_BYTES, "words"):
            words, places = np.unique(_word_hashes(batch.column("words"))[0], return_inverse=True)
            yield pa.record_batch([pa.array([block]), pa.array([places.astype(np.int32).tobytes()], pa.binary()),
                                   pa.array([words.tobytes()], pa.binary())], ["block", "places", "words"])
            block += 1

    return grams.transform(in_arrow, numbered, "block long, places binary, words binary")


def _word_counts(blocks: DataFrame) -> DataFrame:
    """How often each word is seen, how many different words it follows, and how many follow it, by how often they do.

    Pairs are counted a share at a time, so that no shuffle holds all of them.
    """
    def pairs(turn: int) -> DataFrame:
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for places, words in zip(batch.column("places"), batch.column("words")):
                    places, words = np.frombuffer(places.as_buffer(), np.int32), np.frombuffer(words.as_buffer(), np.int64)
                    chosen = (words % COUNT_TURNS == turn)[places]
                    before = np.roll(places, 1)[chosen].astype(np.int64)
                    found, n = np.unique(before * len(words) + places[chosen], return_counts=True)
                    yield pa.record_batch([pa.array(words[found // len(words)]), pa.array(words[found % len(words)]),
                                           pa.array(n)], ["before", "word", "n"])

        return blocks.select("places", "words").transform(in_arrow, counted, "before long, word long, n long") \
            .groupBy("before", "word").agg(F.sum("n").alias("count"))

    first = F.col("role.first")
    parts = [stored(pairs(turn).select("count", F.explode(F.array(
        F.struct("word", F.lit(False).alias("first")), F.struct(F.col("before").alias("word"), F.lit(True).alias("first"))
    )).alias("role")).groupBy("role.word").agg(
        F.sum(F.when(~first, F.col("count")).otherwise(0)).alias("seen"), F.count_if(~first).alias("follows"),
        F.count_if(first).alias("next"), *[F.count_if(first & (F.col("count") == k)).alias(f"next_{k}") for k in range(1, 5)]),
        "word-counts") for turn in range(COUNT_TURNS)]
    every = reduce(DataFrame.unionByName, parts)
    return every.groupBy("word").agg(*[F.sum(c).alias(c) for c in every.columns[1:]])


def word_weights(grams: DataFrame) -> tuple[DataFrame, float]:
    """The model's texts with what it knows of each of their words, and the weight of a word never counted.

    Interpolated modified Kneser-Ney smoothing: a pair has its discounted share of
    the pairs that start alike, and what that leaves is dealt out by how many
    different words each word follows.  Weights are such that a text's log
    probability is the sum over its words and pairs, where a pair never counted adds
    nothing: a word's weight holds the log of its ``own`` share and of what it leaves to
    pairs never counted, ``held`` of the ``seen`` ones that start with it.

    Rows are blocks of texts, as pairs are so many that they are only made when they are looked up.
    """
    with Scratch(grams.sparkSession) as scratch:
        blocks = stored(_word_blocks(grams), "word-blocks")
        counts = stored(_word_counts(blocks), "words")
        scratch.drop("word-counts")
        counts = counts.withColumn("discount", _discount(counts, "follows"))
        total, held, different, *next_ = counts.agg(
            F.sum("follows"), F.sum("discount"), F.count(F.lit(1)), *[F.sum(f"next_{k}") for k in range(1, 5)]).first()
        new = held / total / (different + 1) if total else 1.0  # the share of a word never counted
        cuts = _cuts(*next_)
        known = counts.select(
            "word", "seen", ((F.col("follows") - F.col("discount")) / (total or 1) + new).alias("own"),
            (cuts[0] * F.col("next_1") + cuts[1] * F.col("next_2")
             + cuts[2] * (F.col("next") - F.col("next_1") - F.col("next_2"))).alias("held"))
        parts = []
        for turn in range(TURNS):
            some = blocks.where(F.pmod(F.xxhash64("block"), F.lit(TURNS)) == turn)
            lists = _listed_words(some).join(known, "word").groupBy("block") \
                .agg(F.collect_list(F.struct("place", "word", "seen", "own", "held")).alias("known"))
            parts.append(scratch.keep(some.select("block", "places").join(lists, "block").select(
                "places", "known", F.array(*map(F.lit, cuts)).alias("cuts")), "word-weights"))
        return reduce(DataFrame.unionByName, parts), float(np.log(new))


def _listed_words(blocks: DataFrame) -> DataFrame:
    """(block, place, word): a row for each different word of a block."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words in zip(batch.column("block"), batch.column("words")):
                words = np.frombuffer(words.as_buffer(), np.int64)
                yield pa.record_batch([pa.array(np.full(len(words), block.as_py())), pa.array(np.arange(len(words), dtype=np.int32)),
                                       pa.array(words)], ["block", "place", "word"])

    return blocks.select("block", "words").transform(in_arrow, listed, "block long, place int, word long")


def _dealt(hashes: np.ndarray, turn: int, cells: int) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """Which hashes have their turn, in ascending order, and the slice of them that goes to each cell."""
    chosen = np.flatnonzero(hashes % np.uint64(TURNS) == turn)
    chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
    cell = ((hashes[chosen] >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
    cuts = np.searchsorted(cell, np.arange(cells + 1, dtype=np.uint64))
    return chosen, [(k, slice(lo, hi)) for k, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if hi > lo]


def _small(numbers: np.ndarray) -> np.ndarray:
    """The same whole numbers in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def _packed_rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Rows of a cell, whether it is of single words, and arrays."""
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.record_batch([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.bool_()),
                            *(pa.array([x.tobytes() for x in c], pa.binary()) for c in columns[2:])], names)


def _deal_weights(weights: DataFrame, turn: int, cells: int) -> DataFrame:
    """(cell, single, grams, n, parts, cuts): each block's different words and pairs that have their turn.

    ``parts`` has a word's weight, or what a pair's discounted count is to be divided by.
    """
    names = ["cell", "single", "grams", "n", "parts", "cuts"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                places = np.frombuffer(batch.column("places")[row].as_buffer(), np.int32)
                known = batch.column("known")[row].values
                place, word, seen, own, held = (known.field(k).to_numpy() for k in range(5))
                order = np.argsort(place)
                word, seen, own, held = word[order].view(np.uint64), seen[order], own[order], held[order]
                cuts, before = np.array(batch.column("cuts")[row].as_py()), np.roll(places, 1)
                rows = []
                for single, hashes in ((True, word[places]), (False, _pair_hashes(word[places]))):
                    chosen, slices = _dealt(hashes, turn, cells)
                    for cell, part in slices:
                        grams, first, n = np.unique(hashes[chosen[part]], return_index=True, return_counts=True)
                        at = chosen[part][first]
                        w, h = places[at], before[at]
                        parts = np.log(own[w] * held[w] / seen[w]) if single else held[h] * own[w]
                        rows.append((cell, single, grams, n, parts, cuts))
                yield _packed_rows([(*r[:3], r[3].astype(np.int32), *r[4:]) for r in rows], names)

    return weights.transform(in_arrow, deal, "cell int, single boolean, grams binary, n binary, parts binary, cuts binary")


def _deal_texts(grams: DataFrame, turn: int, cells: int) -> DataFrame:
    """(cell, single, grams, n, owners, texts): how often each text has each word and pair that has its turn."""
    names = ["cell", "single", "grams", "n", "owners", "texts"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, BLOCK_BYTES, "words"):
            (words, owner), texts, rows = _word_hashes(batch.column("words")), batch.column("text").to_numpy(), []
            for single, hashes in ((True, words), (False, _pair_hashes(words))):
                chosen, slices = _dealt(hashes, turn, cells)
                for cell, part in slices:
                    found, owners = hashes[chosen[part]], owner[chosen[part]]
                    new = np.flatnonzero(np.append(True, (np.diff(found) != 0) | (np.diff(owners) != 0)))
                    n = np.diff(np.append(new, len(found)))
                    rows.append((cell, single, found[new], _small(n), _small(owners[new]), texts))
            yield _packed_rows(rows, names)

    return grams.transform(in_arrow, deal, "cell int, single boolean, grams binary, n binary, owners binary, texts binary")


def _look_up(unknown: float, weights: pa.Table, texts: pa.Table) -> pa.Table:
    """Sums over the words and pairs of one cell for each text that has any: its words, and their weights in all."""
    known = {}
    for single in (True, False):
        rows = weights.filter(pc.equal(weights["single"], single))
        grams, n, parts = (_joined(rows[c], kind) for c, kind in (("grams", np.uint64), ("n", np.int32), ("parts", float)))
        grams, first, same = np.unique(grams, return_index=True, return_inverse=True)
        count, weight = np.bincount(same, n, len(grams)), parts[first]
        if len(grams) and not single:
            cuts = np.frombuffer(rows["cuts"][0].as_buffer(), float)
            weight = np.log1p((count - cuts[np.minimum(count, 3).astype(int) - 1]) / weight)
        # The last one stands for whatever was never counted.
        known[single] = grams, np.append(count, 0), np.append(weight, unknown if single else 0.0)
    found = []
    for row in texts.to_batches():
        for k in range(row.num_rows):
            single = row.column("single")[k].as_py()
            grams, keys = (np.frombuffer(row.column(c)[k].as_buffer(), kind) for c, kind in (("grams", np.uint64), ("texts", np.int64)))
            n, owners = (np.frombuffer(b := row.column(c)[k].as_buffer(), f"u{b.size // len(grams)}") for c in ("n", "owners"))
            have, count, weight = known[single]
            at = np.searchsorted(have, grams)
            at[np.append(have, np.uint64(0))[at] != grams] = len(have)
            apart = np.where(count[at] > n, weight[at], weight[-1])
            size = np.bincount(owners, n, len(keys))
            some = np.flatnonzero(size)
            found.append((keys[some], size[some] * single, *(np.bincount(owners, n * w, len(keys))[some] for w in (weight[at], apart))))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), *[np.zeros(0)] * 3]
    return pa.table(columns, ["text", "size", "words", "words_apart"])


def word_perplexities(grams: DataFrame, weights: DataFrame, unknown: float, cells: int = 8) -> DataFrame:
    """(text, words, words_apart): perplexity per word of each text in ``grams``.

    ``words_apart`` is for texts that the model has learned from: what no other text has counts as unknown.

    Words and pairs of the texts meet those of the model in ``cells``, by hash.  A share of
    them has its turn at a time and leaves only sums for each text, so that no shuffle holds all.
    """
    sums = ["size", "words", "words_apart"]
    total = lambda df: df.groupBy("text").agg(*[F.sum(c).alias(c) for c in sums])
    look_up = partial(_look_up, unknown)
    parts = [stored(total(
        _deal_weights(weights, turn, cells).groupBy("cell").cogroup(_deal_texts(grams, turn, cells).groupBy("cell"))
        .applyInArrow(lambda weights, texts: look_up(weights, texts), "text long, size double, words double, words_apart double")),
        "word-sums") for turn in range(TURNS)]
    return total(reduce(DataFrame.unionByName, parts)) \
        .select("text", *[F.exp(-F.col(c) / F.col("size")).alias(c) for c in sums[1:]])


def perplexities(docs: DataFrame, model: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """One row per input row: its id, language, text's hash and perplexity per symbol; null for texts without words."""
    text = F.col(text_col).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                       F.xxhash64(text).alias("key"), text.alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            codes, starts = gram_codes(batch.column("text").to_pylist())
            logs = np.append(0.0, np.cumsum(shared.value[codes], dtype=np.float64))
            sizes = np.diff(starts)
            mean = (logs[starts[1:]] - logs[starts[:-1]]) / np.maximum(sizes, 1)
            yield pa.record_batch([batch.column("id"), batch.column("lang"), batch.column("key"),
                                   pa.array(np.exp(-mean), mask=sizes == 0)], ["id", "lang", "text", "perplexity"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.transform(in_arrow, scored, f"id {id_type}, lang string, text long, perplexity double")


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", quantile: float = 0.99, slack: float = 1.1) -> DataFrame:
    """One row per input row: its id, lang, perplexity, threshold, word_perplexity, word_threshold and kept.

    ``trusted`` has the ids of documents known to be good; both models learn from
    the whole text of all of them.  A language's thresholds are ``slack`` times
    the ``quantile`` of its trusted documents' perplexities, so clean text stays.
    A document above either goes.  So does one without words (null perplexity).  A
    language without trusted documents has no threshold and its documents stay;
    null is a language of its own.  Repeated rows are judged one by one.  A table without rows gives none.
    """
    # Always joined by a shuffle: the ids grow with the documents, so small inputs run as large ones do.
    ids = trusted.select(F.col(id_col).alias("id")).where("id is not null").distinct().hint("merge")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        # A share at a time, as the join shuffles the texts of all documents.
        good = reduce(DataFrame.unionByName, [
            stored(texts.where(F.pmod(F.xxhash64("id"), F.lit(COUNT_TURNS)) == turn).join(ids, "id", "left_semi").select("text"), "trusted")
            for turn in range(COUNT_TURNS)])
        model = log_probabilities(count_grams(good))
        weights, unknown = word_weights(word_grams(good))
        scratch.drop("trusted")
        size = texts.agg(F.sum(F.octet_length(F.col("text").cast("binary")))).first()[0] or 0
        cells = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // CELL_BYTES))
        by_word = word_perplexities(word_grams(docs, text_col), weights, unknown, cells)
        scores = scratch.keep(
            perplexities(docs, model, id_col, text_col, lang_col)
            .join(ids.withColumn("good", F.lit(True)), "id", "left").join(by_word, "text", "left")
            .withColumn("word_perplexity", F.when(F.col("good"), F.col("words_apart")).otherwise(F.col("words")))
            .select("id", "lang", "good", "perplexity", "word_perplexity"), "perplexities")
    limit = lambda c: slack * F.percentile_approx(c, quantile, 10_000)
    limits = scores.where("good").groupBy("lang").agg(
        limit("perplexity").alias("threshold"), limit("word_perplexity").alias("word_threshold"))
    within = lambda c, top: F.col(top).isNull() | (F.col(c) <= F.col(top))
    return scores.alias("s").join(limits.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")), "left").select(
        F.col("id").alias(id_col), F.col("s.lang").alias(lang_col), "perplexity", "threshold",
        "word_perplexity", "word_threshold",
        (F.col("perplexity").isNotNull() & within("perplexity", "threshold")
         & within("word_perplexity", "word_threshold")).alias("kept"))
