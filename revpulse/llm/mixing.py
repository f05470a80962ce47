"""Mixing sources to target weights by whole copies and Pareto order sampling.

A source whose target is 2.3 times its size gives every document twice and a
sample for the remaining 0.3.  The sample ranks documents by random odds
divided by inclusion odds (Pareto order sampling) and takes them in that order
while they fit into the words left to take.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revpulse.llm.packing import WORD
from revpulse.llm.storage import stored

BINS = 4096


def source_targets(totals: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """Add ``target`` to rows of (source, total): shares of all words by weight.

    Sources in code-point order, null last, take the weights in turn.  A
    target stops at ``max_copies`` times the source's total; what is over goes
    to the other sources by weight.  With sources ordered by how soon they
    reach that limit, the first one that stays below it sets the level for all after it.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    ranked = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)) \
        .withColumn("limit", F.col("total").cast("double") * max_copies) \
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("total").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) \
        / F.sum("weight").over(later)
    levels = ranked.withColumn("level", level)
    # Levels rise while sources reach their limit and fall afterwards.
    top = F.max("level").over(everything)
    target = F.least(F.col("limit"), top * F.col("weight"))
    return levels.select(*totals.columns, target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = 3,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                inclusion_weight: Column | None = None, seed: int = 0, row_col: str | None = None) -> DataFrame:
    """One row per input row: its id, source, size, source_size, target, copies, taken.

    Size is the number of words; a null text has none.  ``copies`` says how
    often the mix takes the document and ``taken`` is copies times size.  Each
    source's taken words come as near its target as whole documents allow, and
    no document is taken more than ``max_copies`` times.  ``inclusion_weight``, a positive
    column of ``docs``, sets how a document's odds of being in the sampled part compare
    with others of its source.  By default they rise with the square root of its
    size: longer texts give more context, and short ones still have their chance.  Null,
    zero and negative weights count as 1.  Draws depend on id and seed alone, so reruns agree;
    rows that share an id are ranked together, then by their order in the input
    or by ``row_col``, a unique whole number that the result then has too.
    Null sources are one source.  Texts without words are taken as often as
    whole copies go round.  Other columns are ignored.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    weight = (F.sqrt(words) if inclusion_weight is None else inclusion_weight).cast("double")
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                               words.alias("size"), F.when(weight > 0, weight).otherwise(1.0).alias("odds"),
                               (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("total"), F.avg("odds").alias("usual"))
    copies = F.col("target") / F.col("total")
    plan = source_targets(totals, weights, max_copies) \
        .withColumn("whole", F.when(F.col("total") > 0, F.floor(copies + 1e-12)).otherwise(0)) \
        .withColumn("part", F.when(F.col("total") > 0, F.greatest(copies - F.col("whole"), F.lit(0.0))).otherwise(0.0)) \
        .withColumn("left", F.col("part") * F.col("total"))
    plan = stored(plan, "targets")

    # The rank of Pareto sampling, squeezed into 0..1 so that equal steps hold about as many documents.
    draw = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    odds = F.col("part") / (1 - F.col("part")) * F.col("odds") / F.col("usual")
    rank = (draw / (1 - draw)) / odds
    same = F.col("s.source").eqNullSafe(F.col("p.source"))
    ranked = sizes.alias("s").join(plan.alias("p"), same) \
        .select("s.*", "total", "target", "whole", "left",
                F.when(F.col("part") > 0, rank / (1 + rank)).otherwise(1.0).alias("rank")) \
        .withColumn("bin", F.least(F.floor(F.col("rank") * BINS), F.lit(BINS - 1)).cast("int"))

    # Words ahead of a bin plus words ahead inside it: no task has to rank a whole source.
    ahead = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words")) \
        .select("source", "bin", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("source", "bin").orderBy("rank", "id", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(ranked.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("r").join(
        bins.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source")) & (F.col("r.bin") == F.col("b.bin")))
        .select("r.*", (F.col("ahead") + F.col("inside") + F.col("size")).alias("end")), "ranked")
    sampled = (F.col("left") > 0) & (F.col("end") <= F.col("left"))

    # The next document would take too much; the one that best fills what is left closes the sample.
    gaps = placed.groupBy("source").agg(
        (F.max("left") - F.coalesce(F.max(F.when(sampled, F.col("end"))), F.lit(0))).alias("gap"))
    miss = F.abs(F.col("size") - F.col("gap"))
    last = placed.where(~sampled & (F.col("left") > 0)).alias("r") \
        .join(gaps.alias("g"), F.col("r.source").eqNullSafe(F.col("g.source"))).select("r.*", "gap") \
        .where(miss < F.col("gap")).groupBy("source").agg(F.min(F.struct(miss.alias("miss"), "rank", "id", "row")).alias("best")) \
        .select(F.col("best.row").alias("row"), F.lit(1).alias("closing"))
    taken = F.col("whole") + (sampled | F.col("closing").isNotNull()).cast("long")
    return placed.join(last, "row", "left").select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", F.col("total").alias("source_size"),
        "target", taken.alias("copies"), (taken * F.col("size")).alias("taken"),
        *([F.col("row").alias(row_col)] if row_col else []))
