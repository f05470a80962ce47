"""Near-duplicate documents by SuperMinHash signatures, banding and verification.

SuperMinHash gives each element of a set a random permutation of the signature's
slots, with ranks that grow from slot to slot.  A slot keeps its smallest rank.
Once every slot has a rank below the current round, later rounds can't change
anything, so large sets stop after few rounds.

Documents that agree on a whole band of slots are candidates.  Within a band's
bucket they are compared with a few members, never all pairs: what already
hangs together needs no further comparison.  In buckets that still don't hang
together, two documents are compared only if they share one of their rarest
shingles, which any two similar enough documents do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.llm.components import components
from revpulse.llm.storage import in_arrow, stored
from revpulse.llm.words import Words, mix, text_slices, window_hashes

BAND_ROWS = 5
FEW = 4  # members of a bucket that are compared with all others
CELLS = 1 << 20  # counters of shingles; more of them tell rare shingles apart better
UNSET = np.uint64((1 << 64) - 1)


def super_minhash(elements: np.ndarray, owner: np.ndarray, sets: int, slots: int) -> np.ndarray:
    """Signatures (sets x slots) of sets given as hashed elements and each element's set."""
    out = np.full(sets * slots, UNSET)
    swaps: list[np.ndarray] = []  # slot that each element exchanged in each round
    for j in range(slots):
        if not len(elements):
            break
        draw = mix(elements + np.uint64((2 * j + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        swap = j + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - j) >> np.uint64(32)).astype(np.int16)
        slot = swap.copy()
        for i in range(j - 1, -1, -1):  # where earlier exchanges put what now stands at ``swap``
            slot[slot == swaps[i]] = i
        at = owner * slots + slot
        open_ = np.flatnonzero(out[at] > np.uint64(j << 52))
        np.minimum.at(out, at[open_], np.uint64(j << 52) | (draw[open_] >> np.uint64(12)))
        swaps.append(swap)
        done = (out.reshape(sets, slots) != UNSET).all(axis=1)[owner]
        if 4 * done.sum() > len(done):
            elements, owner, swaps = elements[~done], owner[~done], [s[~done] for s in swaps]
    return out.reshape(sets, slots)


def shingle_sets(texts: list[bytes | None], size: int) -> list[np.ndarray]:
    """Each text's distinct word shingles as sorted hashes; A-Z count as a-z.

    A text with fewer words than ``size`` is one shingle, one without words none.
    """
    words = Words(texts, lower=True)
    hashes = words.hashes()
    shingles = window_hashes(hashes, size)
    out = []
    for lo, hi in zip(words.first, words.first[1:]):
        if hi - lo >= size:
            out.append(np.unique(shingles[lo:hi - size + 1]))
        else:
            out.append(window_hashes(hashes[lo:hi], hi - lo, seed=int(hi - lo)) if hi > lo else hashes[:0])
    return out


def rare_pairs(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Pairs (a, b, with sizes na, nb) of different labels that may reach the threshold.

    ``sets`` has id, label and shingles.  In any order common to all sets, two
    sets that share enough elements share one near the start of both.  The order
    here puts rare shingles first, so documents that only have common passages
    don't meet.  Rarity is counted in a fixed number of cells; shingles that
    fall into one cell may look more frequent, which costs time but no pair.
    """
    id_type = sets.schema["id"].dataType.simpleString()
    context = sets.sparkSession.sparkContext

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            values = batch.column("shingles").flatten().to_numpy(zero_copy_only=False)
            total += np.bincount(values & (CELLS - 1), minlength=CELLS)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["cell", "count"])

    counts = sets.select("shingles").transform(in_arrow, counted, "cell long, count long") \
        .groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    frequency = np.zeros(CELLS, np.int64)
    frequency[counts.column("cell").to_numpy()] = counts.column("count").to_numpy()
    shared = context.broadcast(frequency)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = batch.column("shingles")[row].values.to_numpy(zero_copy_only=False)
                n = len(own)
                reach = n - -(-threshold_pct * n // 100) + 1  # a partner of any size has one of these
                first = own[np.lexsort((own, shared.value[own & (CELLS - 1)]))[:reach]]
                one = batch.slice(row, 1).select(["id", "label"])
                same = [pa.repeat(c[0], len(first)) for c in one.columns]
                yield pa.record_batch([*same, pa.array(np.full(len(first), n)), pa.array(np.arange(len(first))),
                                       pa.array(first)], ["id", "label", "n", "place", "shingle"])

    starts = stored(sets.select("id", "label", "shingles").transform(
        in_arrow, rarest, f"id {id_type}, label {id_type}, n long, place long, shingle long"), "rarest")
    small, large = starts.alias("s"), starts.alias("l")
    # Of a pair, the smaller set shares more of itself, so fewer of its shingles need a look.
    small = small.where(f"place <= n - ceil(2 * {threshold_pct} * n / (100 + {threshold_pct}))")
    return small.join(large, F.expr(f"""
        s.shingle = l.shingle and s.label <> l.label and (s.n < l.n or s.n = l.n and s.id < l.id)
        and (100 + {threshold_pct}) * least(s.n - s.place, l.n - l.place) >= {threshold_pct} * (s.n + l.n)""")) \
        .select(F.col("s.id").alias("a"), F.col("s.n").alias("na"), F.col("l.id").alias("b"), F.col("l.n").alias("nb"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold_pct: int = 80,
                    shingle: int = 5, miss: float = 1e-6) -> DataFrame:
    """One row per input row: its id, n_shingles, component_id and kept.

    Documents are linked when their sets of ``shingle``-word shingles share at
    least ``threshold_pct`` percent of their union, which is confirmed on the
    full sets.  ``component_id`` is the smallest id reachable over links, and
    the row that has it is kept.  ``miss`` bounds the chance that a pair right
    at the threshold never becomes a candidate.  Null texts and texts without
    words are linked with nothing.  Rows that share an id are one document to
    the links; a null id is never a component's smallest unless all are null,
    and such rows are kept.  Other columns are ignored.
    """
    share = threshold_pct / 100
    bands = math.ceil(math.log(miss) / math.log(1 - share ** BAND_ROWS)) if share < 1 else 1
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1 << 20):
            sets = shingle_sets(batch.column("text").to_pylist(), shingle)
            sizes = np.array([len(s) for s in sets])
            elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            slots = super_minhash(elements, owner, len(sets), bands * BAND_ROWS).reshape(-1, bands, BAND_ROWS)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), slots.shape[:2])
            for k in range(BAND_ROWS):
                keys = mix(keys * np.uint64(31) + slots[:, :, k])
            starts = np.minimum(np.cumsum(sizes) - sizes, max(len(elements) - 1, 0))
            sums = [np.where(sizes > 0, np.add.reduceat(mix(elements ^ np.uint64(seed)), starts), np.uint64(0))
                    if len(elements) else np.zeros(len(sets), np.uint64) for seed in (1, 2)]
            offsets = pa.array(np.arange(len(sets) + 1) * bands, pa.int32())
            yield pa.record_batch(
                [batch.column("id"), pa.array(sizes, pa.int64()), *(pa.array(s.view(np.int64)) for s in sums),
                 pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64)))],
                ["id", "n_shingles", "set_a", "set_b", "bands"])

    signatures = stored(rows.transform(
        in_arrow, signed, f"id {id_type}, n_shingles long, set_a long, set_b long, bands array<long>"), "signatures")
    filled = signatures.where("n_shingles > 0")

    # Equal sets are one node from here on.
    nodes = stored(filled.where("id is not null").groupBy("set_a", "set_b").agg(
        F.min(F.struct("id", "n_shingles", "bands")).alias("one")).select("set_a", "set_b", "one.*"), "nodes")
    members = nodes.select("id", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min(F.struct("id", "n")).alias("first")) \
        .where("size > 1")
    members = stored(members.join(shared, "bucket"), "buckets")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1 << 20):
            sets = shingle_sets(batch.column("text").to_pylist(), shingle)
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            yield pa.record_batch([batch.column("id"), pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))], ["id", "shingles"])

    # Always by a shuffle: the ids grow with the documents, so small inputs run as large ones do.
    sets = stored(rows.join(members.select("id").distinct().hint("merge"), "id", "left_semi")
                  .transform(in_arrow, hashed, f"id {id_type}, shingles array<long>").dropDuplicates(["id"]), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b, with sizes na, nb) that reach the threshold on their full sets."""
        both = F.size(F.array_intersect("of_a", "of_b"))
        return pairs.where(100 * F.least("na", "nb") >= threshold_pct * F.greatest("na", "nb")) \
            .select("a", "b").distinct() \
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b") \
            .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a") \
            .where(100 * both >= threshold_pct * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")

    links = stored(confirmed(members.where("id <> first.id").select(
        F.col("first.id").alias("a"), "first.n", F.col("id").alias("b"), F.col("n").alias("nb"))
        .withColumnRenamed("n", "na")), "links")
    found = components(links)

    def apart(found: DataFrame, above: int) -> DataFrame:
        """Members, with their component as label, of buckets of more than ``above`` that don't hang together."""
        labelled = members.where(F.col("size") > above).select("bucket", "id", "n", "size").join(found, "id", "left") \
            .select("bucket", "id", "n", "size", F.coalesce("component", "id").alias("label"))
        split = labelled.groupBy("bucket").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x <> y")
        return stored(labelled.join(split.select("bucket"), "bucket", "left_semi"), "apart")

    # A few members of each such bucket meet all others, which joins what is mostly alike.
    waiting = apart(found, 2)
    if not waiting.isEmpty():
        turn = F.pmod(F.xxhash64("id", "bucket"), F.lit(1 << 40)) / F.lit(float(1 << 40)) * F.col("size")
        chosen = waiting.where(turn < FEW) \
            .select("bucket", F.col("id").alias("a"), F.col("n").alias("na"), F.col("label").alias("la"))
        pairs = waiting.join(chosen, "bucket").where("la <> label") \
            .select("a", "na", F.col("id").alias("b"), F.col("n").alias("nb"))
        links = stored(links.unionByName(confirmed(pairs)), "links")
        found = components(links)
        waiting = apart(found, FEW)
    # Whatever links are left show in shared rare shingles.
    if not waiting.isEmpty():
        rest = sets.join(waiting.select("id", "label").distinct(), "id")
        links = stored(links.unionByName(confirmed(rare_pairs(rest, threshold_pct))), "links")
        found = components(links)

    named = nodes.select("set_a", "set_b", "id").join(found, "id", "left") \
        .select("set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    placed = filled.join(named, ["set_a", "set_b"], "left").select("id", "n_shingles", "component_id") \
        .unionByName(signatures.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id")))
    return placed.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                         (F.col("id").isNull() | F.col("id").eqNullSafe(F.col("component_id"))).alias("kept"))
