"""Queries without reference SQL, checked by brute force or by invariants."""

import collections
import itertools
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from revpulse.operators import analytics, ingest, learn, similarity, text
from revpulse.sources.tables import read_tables


@pytest.fixture(scope="module")
def t(spark):
    return read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_sample_is_uniform_shape(t):
    s1 = analytics.sampled_review_audit(t.reviews, t.products, k=20, seed=3).collect()
    s2 = analytics.sampled_review_audit(t.reviews, t.products, k=20, seed=3).collect()
    s3 = analytics.sampled_review_audit(t.reviews, t.products, k=20, seed=4).collect()
    assert sorted(map(tuple, s1)) == sorted(map(tuple, s2))
    assert sorted(map(tuple, s1)) != sorted(map(tuple, s3))
    ids = [r.review_id for r in s1]
    assert len(ids) == len(set(ids))
    joined = t.reviews.join(t.products.select("product_id", "category"), "product_id")
    sizes = {r.category: r.n for r in joined.groupBy("category").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = collections.Counter(r.category for r in s1)
    assert got == {c: min(20, n) for c, n in sizes.items()}
    valid = {(r.review_id, r.category) for r in joined.select("review_id", "category").collect()}
    assert all((r.review_id, r.category) in valid for r in s1)


def test_distinct_bloggers_within_error(t):
    items = ingest.search_items_scan(t.search_pages)
    approx = {(r.category, r.ym): r.approx_bloggers
              for r in ingest.approx_distinct_bloggers(items, t.search_targets).collect()}
    from revpulse.functions.dates import month_label, utc_date
    exact = items.where(F.col("bloggername").isNotNull()).join(t.search_targets, "target_rank") \
        .groupBy("category", month_label(utc_date("run_at")).alias("ym")) \
        .agg(F.count_distinct("bloggername").alias("n")).collect()
    assert len(exact) == len(approx)
    assert all(abs(approx[(r.category, r.ym)] - r.n) <= 0.05 * r.n for r in exact)


def test_nouns_match_python(t):
    nouns = {r.noun for r in t.noun_dict.collect()}
    longest = max(map(len, nouns))

    def brute(s):
        out = []
        for run in re.findall("[가-힣]+", s or ""):
            hit = next((run[:n] for n in range(min(len(run), longest), 0, -1) if run[:n] in nouns), None)
            if hit and len(hit) >= 2:
                out.append(hit)
        return out

    want = {r.review_id: brute(r.review_text) for r in t.reviews.collect()}
    got = {r.review_id: r.nouns for r in text.keyword_nouns(t.reviews, t.noun_dict).collect()}
    assert got == want


def test_textrank_matches_power_iteration(t):
    from revpulse.operators.analytics import keyword_cooccurrence
    pairs = keyword_cooccurrence(t.review_keywords, t.reviews, 5)
    got = {r.keyword: r.score for r in similarity.weighted_pagerank(
        pairs.toDF("a", "b", "w")).collect()}
    # brute force: co-occurrence weights from the raw rows in Python
    ids = {r.review_id for r in t.reviews.select("review_id").collect()}
    per = collections.defaultdict(set)
    for r in t.review_keywords.collect():
        if r.review_id in ids:
            per[r.review_id].add(r.keyword)
    w = collections.Counter()
    for kws in per.values():
        for a, b in itertools.combinations(sorted(kws), 2):
            w[(a, b)] += 1
    edges = {k: v for k, v in w.items() if v >= 5}
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (a, b), v in edges.items():
        m[idx[a], idx[b]] += v
        m[idx[b], idx[a]] += v
    p = m / m.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(5000):
        r = 0.15 / len(nodes) + 0.85 * p.T @ r
    assert set(got) == set(nodes)
    assert all(abs(got[n] - r[idx[n]]) < 1e-8 for n in nodes)


def test_topics_cover_documents(t):
    out = learn.topic_clusters(t.review_keywords, t.reviews, k=4, max_iter=5).collect()
    assert sorted(r.topic for r in out) == [0, 1, 2, 3]
    assert all(len(r.top_keywords) == 10 for r in out)
    docs = t.review_keywords.join(t.reviews.select("review_id"), "review_id").select("review_id").distinct().count()
    assert sum(r.reviews for r in out) == docs


def test_lexicon_candidates_are_new(t):
    out = learn.lexicon_expansion(t.reviews, t.sentiment_lexicon).collect()
    known = [r.term for r in t.sentiment_lexicon.collect()]
    assert out and all(not any(k in r.term for k in known) for r in out)
    assert all((r.log_odds > 0) == (r.polarity == "negative") for r in out)
    rated = t.reviews.where("star_rating in (1, 2, 4, 5) and review_text is not null").select("review_text").collect()
    seen = collections.Counter(w for r in rated for w in set(re.findall("[가-힣]{2,5}", r.review_text)))
    assert sorted(r.term for r in out) == sorted(
        w for w, n in seen.items() if n >= 20 and not any(k in w for k in known))
