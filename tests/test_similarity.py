"""Set similarity, components and PageRank against brute force."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revpulse.operators import similarity

# Made-up review texts: a few near copies, an exact copy and unrelated posts.
BASE = "공기청정기 필터 소음 배송 만족 디자인 가격 성능 먼지 냄새"
TEXTS = {
    "a": BASE,
    "b": BASE,
    "c": BASE + " 추가문장",
    "d": "로봇청소기 배터리 바퀴 물걸레 장애물 문턱 흡입력 먼지통",
    "e": "로봇청소기 배터리 바퀴 물걸레 장애물 문턱 흡입력 먼지통 리모컨",
    "f": "세탁기 건조기 빨래 수건",
    "g": "전혀 다른 이야기 여행 사진 음식 카페 바다",
}


def _brute(threshold):
    sets = {k: set(v.split()) for k, v in TEXTS.items() if len(set(v.split())) >= 5}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_near_duplicates_exact(spark):
    r = spark.createDataFrame(list(TEXTS.items()), "review_id string, review_text string")
    got = {(x.review_a, x.review_b): x.jaccard for x in similarity.near_duplicate_pairs(r, 0.8).collect()}
    want = _brute(0.8)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def _made_up_sets(n, seed=3):
    """Token sets made up for the test: common and rare words, copies and copies with a few words changed."""
    draw = random.Random(seed)
    words = [a + b for a in "가나다라마바사아자차" for b in "카타파하거너더러머버"]
    sets = []
    while len(sets) < n:
        new = {words[int(len(words) * draw.random() ** 3)] for _ in range(draw.randrange(1, 30))}
        sets += [new, set(new), new ^ set(draw.sample(words, 1)), new ^ set(draw.sample(words, 3))]
    return {f"r{i:04d}": s for i, s in enumerate(sets) if s}


@pytest.mark.parametrize("threshold, min_tokens", [(0.8, 5), (0.9, 5), (0.5, 1), (1.0, 1)])
def test_pairs_of_many_sizes_match_brute_force(spark, threshold, min_tokens):
    sets = _made_up_sets(240)
    frame = spark.createDataFrame([(k, " ".join(sorted(v))) for k, v in sets.items()], "review_id string, review_text string")
    got = sorted((x.review_a, x.review_b, round(x.jaccard, 9))
                 for x in similarity.near_duplicate_pairs(frame, threshold, min_tokens).collect())
    want = [(a, b, round(len(sets[a] & sets[b]) / len(sets[a] | sets[b]), 9))
            for a, b in itertools.combinations(sorted(sets), 2)
            if min(len(sets[a]), len(sets[b])) >= min_tokens and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])]
    assert want and got == want


def test_common_words_bring_few_pairs_to_compare(spark):
    """Texts made up for the test from few words, so that any two share some, but none are alike."""
    draw = random.Random(4)
    words = [a + b for a in "가나다라마바사아자차" for b in "카타파하거너더러머버"]
    texts = [(f"r{i}", " ".join(draw.sample(words, 18))) for i in range(2000)]
    nodes, _ = similarity._set_nodes(similarity.token_sets(spark.createDataFrame(texts, "review_id string, review_text string")))
    assert similarity._candidate_pairs(nodes, 0.8).count() < 20


def test_clusters(spark):
    r = spark.createDataFrame(list(TEXTS.items()), "review_id string, review_text string")
    got = {x.review_id: (x.cluster_id, x.size) for x in similarity.syndicated_clusters(r, 0.85).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2)}


def test_only_linked_sets_take_part_in_component_rounds(spark, monkeypatch):
    r = spark.createDataFrame(list(TEXTS.items()), "review_id string, review_text string")
    seen, rounds = [], similarity.connected_components
    monkeypatch.setattr(similarity, "connected_components", lambda ids, edges: seen.append(ids.count()) or rounds(ids, edges))
    got = {x.review_id: (x.cluster_id, x.size) for x in similarity.syndicated_clusters(r, 0.88).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2)}
    assert seen == [4]  # two sets of the first posts, two of the others; none of the unrelated post


def test_pagerank_matches_power_iteration(spark):
    edges = [("x", "y", 5.0), ("y", "z", 7.0), ("x", "z", 6.0), ("z", "w", 9.0)]
    df = spark.createDataFrame(edges, "a string, b string, w double")
    got = {r.keyword: r.score for r in similarity.weighted_pagerank(df).collect()}
    nodes = sorted({n for e in edges for n in e[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    W = np.zeros((len(nodes), len(nodes)))
    for a, b, w in edges:
        W[idx[a], idx[b]] += w
        W[idx[b], idx[a]] += w
    P = W / W.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        r = 0.15 / len(nodes) + 0.85 * P.T @ r
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[n] - r[idx[n]]) < 1e-8 for n in nodes)


def test_components_on_a_long_chain(spark):
    n = 40
    ids = spark.createDataFrame([(f"v{i:03d}",) for i in range(n)] + [("w1",), ("w2",)], "id string")
    edges = spark.createDataFrame([(f"v{i:03d}", f"v{i + 1:03d}") for i in range(n - 1)] + [("w2", "w1")],
                                  "src string, dst string")
    comp = {r.id: r.component for r in similarity.connected_components(ids, edges).collect()}
    assert all(comp[f"v{i:03d}"] == "v000" for i in range(n))
    assert comp["w1"] == comp["w2"] == "w1"


def test_pagerank_without_edges_is_empty(spark):
    empty = spark.createDataFrame([], "a string, b string, w double")
    assert similarity.weighted_pagerank(empty).count() == 0
