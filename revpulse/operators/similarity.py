"""Set similarity between reviews, connected components and keyword ranks.

Jaccard pairs are found exactly.  Let every set's tokens be in one common order.
If sets of n and m tokens share at least o tokens, the first two that they share
lie among the first n - o + 2 tokens of one and the first m - o + 2 of the other.
So each set is filed under every pair of its first few tokens, and sets that meet
under a pair are compared.  The order puts rare tokens first, which keeps those
meetings few.  Reviews with identical token sets are collapsed into one set
first, so a heavily reposted text is filed once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revpulse.functions.text import regex_tokens
from revpulse.session import ensure_checkpointing, stored_table

ROUNDS = 4  # meetings are looked for in so many parts, each of which takes that share of the disk
SLOTS = 1 << 16  # token counts are kept by hash, so the table of counts never grows
EPSILON = 1e-9  # keeps float error from rounding an exact integer bound up


def token_sets(reviews: DataFrame, min_tokens: int = 5) -> DataFrame:
    """(review_id, tokens): distinct regex tokens, sorted; small sets dropped."""
    s = reviews.select("review_id", F.array_sort(F.array_distinct(regex_tokens("review_text")))
                       .alias("tokens"))
    return s.where(F.size("tokens") >= min_tokens)


def _set_nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse identical token sets: (set_id, tokens) and (review_id, set_id).

    Both are stored: later steps read them several times, and text
    tokenization should run once.
    """
    digest = F.unhex(F.md5(F.array_join("tokens", "\u0001")))
    keyed = stored_table(sets.withColumn("set_id", digest), "token-sets")
    nodes = stored_table(keyed.groupBy("set_id").agg(F.first(F.array_join("tokens", " ")).alias("tokens"))
                         .select("set_id", F.split("tokens", " ").alias("tokens")), "distinct-sets")
    return nodes, keyed.select("review_id", "set_id")


def _slot(token: Column) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(SLOTS)).cast("int")


def _rare_first(nodes: DataFrame) -> DataFrame:
    """(node, n, sketch, ordered): a set's number, size, 64 parity bits and token hashes, rare ones first.

    Any order common to all sets gives the same pairs.  Bit i of the sketch tells whether an odd
    number of tokens fall on it, so two sets differ in at least as many tokens as their sketches do in bits.
    """
    slots = nodes.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"), F.lit(0).alias("one"))
    counts = nodes.select(F.explode("tokens").alias("token")).select(_slot(F.col("token")).alias("slot"), F.lit(1).alias("one")) \
        .unionByName(slots).groupBy("slot").agg(F.sum("one").alias("n")) \
        .agg(F.sort_array(F.collect_list(F.struct("slot", "n")))["n"].alias("counts")).scalar()
    ordered = F.array_sort(F.transform("tokens", lambda t: F.struct(
        F.get("_counts", _slot(t)).alias("df"), F.xxhash64(t).alias("token"))))["token"]
    bit = lambda token: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(token, F.lit(64)).cast("int"))
    return nodes.withColumn("_counts", counts).select(
        F.xxhash64("set_id").alias("node"), F.size("tokens").alias("n"), ordered.alias("ordered")) \
        .withColumn("sketch", F.aggregate("ordered", F.lit(0).cast("long"), lambda bits, t: bits.bitwiseXOR(bit(t))))


def _filed(sets: DataFrame, spare: Column, part: int, side: str) -> DataFrame:
    """One row per set and pair of its first ``spare`` + 2 tokens, for one of the ``ROUNDS`` parts of all pairs.

    A last token that all sets have in common stands for the second shared
    token of sets that share only one.
    """
    first = F.slice(F.concat("ordered", F.array(F.lit(0).cast("long"))), F.lit(1), spare + 2)
    pairs = F.flatten(F.transform("first", lambda x, i: F.transform(
        F.slice("first", i + 2, F.size("first")), lambda y: F.xxhash64(x, y))))
    return sets.withColumn("first", first).select(
        F.explode(F.filter(pairs, lambda pair: F.pmod(pair, F.lit(ROUNDS)) == part)).alias("pair"), *[F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "sketch")])


def _candidate_pairs(nodes: DataFrame, threshold: float) -> DataFrame:
    """(node_a, node_b): all pairs of sets with Jaccard >= threshold, and few others."""
    share = lambda size: F.ceil(F.lit(threshold / (1.0 + threshold)) * size - EPSILON).cast("int")
    least = lambda size: F.ceil(F.lit(threshold) * size - EPSILON).cast("int")
    sets = stored_table(_rare_first(nodes), "ordered-sets")
    both = F.col("n_a") + F.col("n_b")
    found = []
    for part in range(ROUNDS):
        # "a" is the smaller set of a pair; it lacks fewer tokens, so it is filed under fewer pairs.
        a = _filed(sets, F.col("n") - share(2 * F.col("n")), part, "a")
        b = _filed(sets, F.col("n") - least(F.col("n")), part, "b")
        # Filing multiplies the rows, which the planner's size estimate misses: never broadcast them.
        found.append(stored_table(a.join(b.hint("merge"), "pair").where(
            ((F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("node_a") < F.col("node_b"))))
            & (F.col("n_a") >= least(F.col("n_b")))
            & (F.bit_count(F.col("sketch_a").bitwiseXOR(F.col("sketch_b"))) <= both - 2 * share(both)))
            .select("node_a", "node_b").distinct(), "candidate-pairs"))
    return reduce(DataFrame.unionByName, found).distinct()


def _similar_set_pairs(nodes: DataFrame, threshold: float) -> DataFrame:
    """(set_a, set_b, jaccard) for distinct set nodes with Jaccard >= threshold."""
    # Stored tables have a known size, so few candidates or pairs are broadcast to the joins that follow.
    cand = stored_table(_candidate_pairs(nodes, threshold), "candidate-pairs")
    side = lambda s: nodes.select(F.xxhash64("set_id").alias(f"node_{s}"), F.col("set_id").alias(f"set_{s}"),
                                  F.col("tokens").alias(f"t{s}")).join(cand.select(f"node_{s}"), f"node_{s}", "left_semi")
    scored = cand.join(side("a"), "node_a").join(side("b"), "node_b").select(
        "set_a", "set_b",
        (F.size(F.array_intersect("ta", "tb")) / F.size(F.array_union("ta", "tb"))).alias("jaccard"))
    return stored_table(scored.where(F.col("jaccard") >= threshold), "similar-sets")


def near_duplicate_pairs(reviews: DataFrame, threshold: float = 0.8, min_tokens: int = 5) -> DataFrame:
    """(review_a, review_b, jaccard) for all review pairs at or above threshold."""
    nodes, members = _set_nodes(token_sets(reviews, min_tokens))
    set_pairs = _similar_set_pairs(nodes, threshold)
    ma = members.select(F.col("review_id").alias("ra"), F.col("set_id").alias("set_a"))
    mb = members.select(F.col("review_id").alias("rb"), F.col("set_id").alias("set_b"))
    across = set_pairs.join(ma, "set_a").join(mb, "set_b").select("ra", "rb", "jaccard")
    m2 = members.select(F.col("review_id").alias("rb"), "set_id")
    within = members.select(F.col("review_id").alias("ra"), "set_id").join(m2, "set_id") \
        .where(F.col("ra") < F.col("rb")).select("ra", "rb", F.lit(1.0).alias("jaccard"))
    pairs = across.unionByName(within)
    return pairs.select(F.least("ra", "rb").alias("review_a"), F.greatest("ra", "rb").alias("review_b"),
                        "jaccard")


def connected_components(ids: DataFrame, edges: DataFrame, max_iter: int = 200) -> DataFrame:
    """(id, component): the smallest vertex id of each vertex's component.

    ``ids`` has one ``id`` per vertex and ``edges`` has (src, dst),
    undirected.  Each round takes the minimum label over a vertex's
    neighbours and itself, then jumps each label to its own label (pointer
    jumping), which halves the distance to the minimum; long chains of
    similar posts converge in a logarithmic number of rounds.  Each round's
    labels are stored so lineage stays short.
    """
    both = stored_table(edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))), "links")
    labels = stored_table(ids.select("id", F.col("id").alias("label")), "labels")
    for _ in range(max_iter):
        incoming = both.join(labels.withColumnRenamed("id", "src"), "src") \
            .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("nl"))
        step = labels.join(incoming, "id", "left") \
            .select("id", F.least("label", F.coalesce("nl", "label")).alias("label"))
        hop = step.select(F.col("id").alias("label"), F.col("label").alias("l2"))
        new = stored_table(step.join(hop, "label", "left")
                           .select("id", F.least("label", F.coalesce("l2", "label")).alias("label")), "labels")
        changed = new.join(labels.withColumnRenamed("label", "old"), "id") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still change after {max_iter} rounds")
    return labels.withColumnRenamed("label", "component")


def syndicated_clusters(reviews: DataFrame, threshold: float = 0.9, min_tokens: int = 5) -> DataFrame:
    """(review_id, cluster_id, size) for components of two or more reviews."""
    nodes, members = _set_nodes(token_sets(reviews, min_tokens))
    links = _similar_set_pairs(nodes, threshold).select(F.col("set_a").alias("src"), F.col("set_b").alias("dst"))
    # Only linked sets take part in the rounds; any other set is a component of its own.
    linked = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    comp = connected_components(linked, links).withColumnRenamed("id", "set_id")
    out = members.join(comp, "set_id", "left").select("review_id", F.coalesce("component", "set_id").alias("component"))
    per = stored_table(out.groupBy("component").agg(F.min("review_id").alias("cluster_id"), F.count(F.lit(1)).alias("size"))
                       .where(F.col("size") >= 2), "clusters")
    return out.join(per, "component").select("review_id", "cluster_id", F.col("size").cast("long"))


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9,
                      max_iter: int = 1000, block: int = 10) -> DataFrame:
    """(node, score) PageRank over undirected weighted edges (a, b, w).

    Each node passes its score to neighbours in proportion to edge weight;
    teleport is uniform and scores sum to 1.  Iterations run in blocks whose
    result is checkpointed; the L1 change of the last step decides the stop.
    Starting from weighted degree (the undamped fixed point) shortens the run.
    """
    spark = edges.sparkSession
    ensure_checkpointing(spark)
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w"))
    out_w = both.groupBy("src").agg(F.sum("w").alias("wsum"))
    trans = both.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("wsum")).alias("p")).checkpoint()
    n_nodes = out_w.count()
    if n_nodes == 0:
        return spark.createDataFrame([], "keyword string, score double")
    total_w = out_w.agg(F.sum("wsum")).first()[0]
    ranks = out_w.select(F.col("src").alias("node"), (F.col("wsum") / F.lit(float(total_w))).alias("r")).checkpoint()
    base = (1.0 - damping) / n_nodes

    def step(r: DataFrame) -> DataFrame:
        contrib = trans.join(r.withColumnRenamed("node", "src"), "src") \
            .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("r")).alias("s"))
        return contrib.select("node", (F.lit(base) + F.lit(damping) * F.col("s")).alias("r"))

    done = 0
    while done < max_iter:
        prev = ranks
        for _ in range(block - 1):
            prev = step(prev)
        prev = prev.checkpoint()
        cur = step(prev).checkpoint()
        done += block
        delta = cur.join(prev.withColumnRenamed("r", "r0"), "node") \
            .agg(F.sum(F.abs(F.col("r") - F.col("r0")))).first()[0]
        ranks = cur
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} iterations")
    return ranks.select(F.col("node").alias("keyword"), F.col("r").alias("score"))


# ---- reference SQL (DuckDB): the brute-force pair search ------------------

NEAR_DUPLICATE_REVIEWS_SQL = """
WITH s AS (
  SELECT review_id,
         list_distinct(list_filter(regexp_extract_all(coalesce(review_text, ''), '[가-힣]{2,5}'),
           lambda t: t NOT IN ('그리고', '하지만', '그래서', '이게', '저도', '정말', '너무', '진짜'))) AS t
  FROM reviews),
s5 AS (SELECT * FROM s WHERE len(t) >= 5),
p AS (
  SELECT a.review_id AS review_a, b.review_id AS review_b,
         len(list_intersect(a.t, b.t)) / len(list_distinct(list_concat(a.t, b.t))) AS jaccard
  FROM s5 a JOIN s5 b ON a.review_id < b.review_id)
SELECT * FROM p WHERE jaccard >= 0.8
"""
