"""Connected components by union-find inside tasks and pointer jumping between them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.llm.storage import in_arrow, stored


def merged(pairs: Iterator[tuple]) -> dict:
    """Union-find over (a, b): every node that is not the smallest of its set, with the smallest."""
    parent: dict = {}

    def root(x):
        top = x
        while parent.get(top, top) != top:
            top = parent[top]
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    for a, b in pairs:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent if root(x) != x}


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b) that is not the smallest of its component.

    Each round joins the links of a node in one task by union-find, then
    points every node past its parent to its grandparent.  It ends when all
    nodes point straight at the smallest id they can reach.  A node that
    millions of others point to is only ever one side of a join on a unique key.
    """
    id_type = links.schema["a"].dataType.simpleString()

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, kind = [], None
        for batch in batches:
            kind = batch.column("a").type
            held += zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())
        if held:
            found = merged(iter(held))
            yield pa.record_batch([pa.array(list(found), kind), pa.array(list(found.values()), kind)], ["a", "b"])

    # "a" is the larger id of a link, so every step leads to smaller ones.
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        edges = stored(edges.repartition("a").transform(in_arrow, unite, f"a {id_type}, b {id_type}").distinct(), "links")
        up = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("c"))
        jumped = stored(edges.join(up, "b", "left").select("a", "b", "c"), "jumps")
        rows, nodes, moved = jumped.agg(F.count("a"), F.countDistinct("a"), F.count("c")).first()
        if rows == nodes and not moved:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        edges = jumped.select("a", F.coalesce("c", "b").alias("b"))
