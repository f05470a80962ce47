"""Document fingerprints as invertible Bloom lookup sketches, in Spark SQL functions only.

A text is cut into paragraphs of about 120 to 240 characters, and each
paragraph's digest is added to one cell in each of three tables.  A cell keeps
how many digests it holds, their XOR, and the XOR of their checksums.
Subtracting the cells of two versions cancels every paragraph they share.  A
cell left with a single digest gives it away; taking that digest out of its
other two cells frees further ones (peeling).  What comes out is the set of
paragraphs that only one version has.  Pairs with cells left over are tried
again with larger tables.

Cells are rows and empty cells take none, so subtracting is a grouped sum and a
larger table costs no more than a small one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revpulse.llm.storage import stored

PARAGRAPH = r"[^\n]{1,120}[^\n.!?]{0,120}[.!?]*\n*"
TABLES = 3
TURNS = 7  # tables peeled in one try, in turn
GROWTH = 4  # how much larger tables get for another try
TASK_DIGESTS = 250_000  # bounds a task's memory: three cells for each digest at most
TEXT_WIDTH = 8  # cells of each table in a fingerprint's text form


def paragraph_digests(text: Column) -> Column:
    """Digests of a text's different paragraphs."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))


def as_text(digests: Column) -> Column:
    """A sketch of 24 cells as text: hexadecimal count and keys of every cell."""
    def cell(i: Column) -> Column:
        # Three bits of a digest choose its cell in each table.
        bits = lambda d: F.call_function("shiftrightunsigned", d, F.floor(i / TEXT_WIDTH).cast("int") * 3)
        held = F.filter(digests, lambda d: bits(d).bitwiseAND(F.lit(TEXT_WIDTH - 1).cast("long")) == i % TEXT_WIDTH)
        keys = lambda h: F.aggregate(h, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d))
        return F.element_at(F.transform(F.array(held), lambda h: F.concat_ws(":", F.hex(F.size(h)), F.hex(keys(h)))), 1)
    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(TABLES * TEXT_WIDTH - 1)), cell), ".")


def _cell(digest: Column, table: int) -> Column:
    """The digest's cell in a table; cells are numbered through all tables."""
    return F.pmod(F.xxhash64(digest, F.lit(table)), F.col("width")) + F.col("width") * table


def _row(cell: Column, n: Column, keys: Column, sums: Column, digest: Column) -> Column:
    return F.struct(cell.alias("cell"), n.alias("n"), keys.alias("keys"), sums.alias("sums"), digest.alias("digest"))


def _summed(rows: DataFrame) -> DataFrame:
    """Add up what goes into the same cell, and leave out cells that end up empty."""
    return rows.groupBy("pair", "width", "cell", "digest").agg(
        F.sum("n").alias("n"), F.bit_xor("keys").alias("keys"), F.bit_xor("sums").alias("sums")) \
        .where("n != 0 or keys != 0 or sums != 0")


def subtract(pairs: DataFrame, scale: int = 1) -> DataFrame:
    """Cells (pair, width, cell, digest, n, keys, sums) of the first version less those of the second; digest is null."""
    entries = pairs.select(
        "pair", ((F.size("a") + F.size("b") + 8) * F.lit(scale).cast("long")).alias("width"),
        F.size("a").alias("first"), F.posexplode(F.concat("a", "b")).alias("at", "key"))
    n = F.when(F.col("at") < F.col("first"), 1).otherwise(-1).cast("long")
    key, none = F.col("key"), F.lit(None).cast("long")
    return _summed(entries.select("pair", "width", F.inline(F.array(*[
        _row(_cell(key, t), n, key, F.xxhash64(key), none) for t in range(TABLES)]))))


def peel(cells: DataFrame, table: int) -> DataFrame:
    """Take out the digests that are alone in a cell of this table.

    A digest has one cell there, so none is found twice.  Found digests become
    rows of their own: cell -1, with n = 1 for the first version, -1 for the second.
    """
    n, keys, sums = F.col("n"), F.col("keys"), F.col("sums")
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    alone = (F.abs(n) == 1) & (F.xxhash64(keys) == sums) & F.col("digest").isNull() \
        & F.col("cell").between(F.col("width") * table, F.col("width") * (table + 1) - 1)
    found = [_row(F.lit(-1).cast("long"), n, zero, zero, keys)] + [
        _row(_cell(keys, t), -n, keys, sums, none) for t in range(TABLES) if t != table]
    same = _row(F.col("cell"), n, keys, sums, F.col("digest"))
    return _summed(cells.select("pair", "width", F.inline(F.when(alone, F.array(*found)).otherwise(F.array(same)))))


def differences(pairs: DataFrame) -> DataFrame:
    """(pair, found) for versions given as (pair, a, b) with their digests, one row for each pair.

    ``found`` lists the digests that only one version has, n = 1 for those of a
    and -1 for those of b.  Pairs without a difference have no row.
    """
    total = pairs.agg(F.sum(F.size("a") + F.size("b"))).first()[0] or 0
    tries, left, scale = [], pairs, 1
    while not tries or not left.isEmpty():
        # Rows stay where their pair is, so all turns run in one stage.
        cells = subtract(left.repartition(1 + total // TASK_DIGESTS, "pair"), scale)
        for turn in range(TURNS):
            cells = peel(cells, turn % TABLES)
        found = F.when(F.col("digest").isNotNull(), F.struct(F.col("n").cast("int").alias("n"), "digest"))
        tried = stored(cells.groupBy("pair").agg(
            F.collect_list(found).alias("found"), F.bool_or(F.col("digest").isNull()).alias("stuck")), "sketches")
        tries.append(tried.where("not stuck").select("pair", "found"))
        left = pairs.join(tried.where("stuck"), "pair", "left_semi")
        scale *= GROWTH
    return reduce(DataFrame.unionByName, tries)


def likeness(pairs: DataFrame) -> DataFrame:
    """(pair, likeness): shared paragraphs over all paragraphs of either version; 1 for two empty ones."""
    found = differences(pairs).select("pair", F.size("found").alias("apart"))
    size, apart = F.col("size"), F.coalesce("apart", F.lit(0))
    return pairs.select("pair", (F.size("a") + F.size("b")).alias("size")).join(found, "pair", "left") \
        .select("pair", F.when(size == 0, 1.0).otherwise((size - apart) / (size + apart)).alias("likeness"))


def followers(ids: DataFrame) -> DataFrame:
    """Add ``next`` to rows with different ids: the next smaller id; the largest follows the smallest.

    Ids are ordered in slices, not in one task.
    """
    slices = stored(ids.repartitionByRange(F.desc("id")).withColumn("slice", F.spark_partition_id()), "slices")
    edges = slices.groupBy("slice").agg(F.max("id").alias("top"))
    along = Window.orderBy("slice")  # one row for each slice
    edges = edges.select("slice", F.coalesce(
        F.lead("top").over(along), F.max("top").over(Window.partitionBy())).alias("after"))
    inside = Window.partitionBy("slice").orderBy(F.desc("id"))
    return slices.withColumn("next", F.lead("id").over(inside)).join(edges, "slice") \
        .withColumn("next", F.coalesce("next", "after")).drop("slice", "after")


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: int = 3) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike fingerprints are.

    The edit replaces the last ``1 / share`` of a text by the beginning of the
    text with the next smaller id.  Returns per id: n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next.  A null text is
    empty.  Of rows with the same id the longest text counts, rows without an id
    are left out, and a single document follows itself.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .where("id is not null").withColumn("n_chars", F.length("text"))
    texts = rows.groupBy("id").agg(F.max(F.struct("n_chars", "text")).alias("kept")).select("id", "kept.*")
    order = stored(followers(rows.groupBy("id").agg(F.floor(F.max("n_chars") / share).cast("int").alias("cut"))), "order")
    heads = texts.select(F.col("id").alias("next"), "text").join(order, "next") \
        .select("id", "next", "cut", F.expr("left(text, cut)").alias("head"))
    versions = stored(
        texts.join(heads, "id").withColumn("edited", F.expr("concat(left(text, n_chars - cut), head)")).select(
            "id", "next", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
            paragraph_digests(F.col("text")).alias("own"), paragraph_digests(F.col("edited")).alias("changed")),
        "versions")
    following = versions.select(F.col("id").alias("next"), F.col("own").alias("b"))
    near_edited = likeness(versions.select(F.col("id").alias("pair"), F.col("own").alias("a"), F.col("changed").alias("b")))
    near_next = likeness(stored(versions.select("id", "next", F.col("own").alias("a")).join(following, "next")
                                .select(F.col("id").alias("pair"), "a", "b"), "neighbours"))
    return versions.select("id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                           as_text(F.col("changed")).alias("edited_fingerprint")) \
        .join(near_edited.select(F.col("pair").alias("id"), F.col("likeness").alias("near_edited")), "id") \
        .join(near_next.select(F.col("pair").alias("id"), F.col("likeness").alias("near_next")), "id") \
        .withColumnRenamed("id", id_col)
