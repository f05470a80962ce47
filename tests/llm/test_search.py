"""Ranked search against a plain double loop; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from revpulse.llm import search as lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, top):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    full = [sum(b.values()) for _, b in bags if b]
    holding = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scores = []
        for i, bag in bags:
            n = sum(bag.values())
            m = n and 100 - 75 + 75 * n * len(full) // sum(full)
            score = sum(math.floor(1000 * math.log((2 * len(full) + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms(text) if bag[t])
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out += [(item, k + 1, s[3], -s[0]) for k, s in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


def found(docs, items, spark, **options):
    rows = lexical.search(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame(items, "item_id long, text string"), **options)
    return sorted(map(tuple, rows.collect()), key=str)


@pytest.mark.parametrize("cells, block_bytes", [(1 << 20, 4 << 20), (64, 300)])
def test_same_as_a_double_loop(spark, monkeypatch, cells, block_bytes):
    monkeypatch.setattr(lexical, "CELLS", cells)
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "Ab9é가zQ" for b in "xyßZ01"]
    draw = lambda n: rng.choice([" ", "-", "_\n"]).join(words[int(len(words) * rng.random() ** 3)] for _ in range(n))
    docs = [(i, draw(int(1 / (rng.random() + 0.002)))) for i in range(600)]
    docs += [(1000 + i, docs[3][1]) for i in range(300)] + [(7, docs[7][1]), (None, docs[3][1]), (2000, None), (2001, "")]
    items = [(i, draw(rng.randrange(1, 30))) for i in range(30)] + [(50, None), (51, "!"), (52, "unheard"), (53, docs[3][1])]
    rng.shuffle(docs)
    assert found(docs, items, spark, block_bytes=block_bytes) == ranked(docs, items, 10)


def test_common_words_are_the_light_coordinates():
    import numpy as np
    import pyarrow as pa
    block = lexical.QueryBlock(pa.array([0]), [b"rare odd the"])
    weight = {b"rare": 9000, b"odd": 8000, b"the": 100}
    block.weigh(np.array([weight[w] for w in sorted(weight, key=lambda w: lexical.Words([w]).hashes()[0])]))
    assert block.rest[0] == 100 and len(block.heavy.query) == 2 and len(block.light.query) == 1


def test_empty_tables_and_repeated_queries(spark):
    docs, items = [(1, "a b"), (2, "c")], [(5, "a"), (5, "c"), (None, "a")]
    assert found([], items, spark) == [] and found(docs, [], spark) == []
    assert [r[:3] for r in found(docs, items, spark)] == [(5, 1, 1), (5, 1, 2), (None, 1, 1)]
