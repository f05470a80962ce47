"""Exact, near and passage de-duplication against brute-force versions."""

import hashlib
import re

import pytest

from revpulse.llm.components import components
from revpulse.llm.exact_dedup import Group, exact_duplicates, merged_groups
from revpulse.llm.near_dedup import near_duplicates, rare_pairs, shingle_sets, super_minhash
from revpulse.llm.substring_dedup import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, part int, content double"
LONG = " ".join(f"w{i % 977}x{i}" for i in range(30_000))
TEXTS = [
    "a b c", "a  b\tc", "abc", "a b c ", None, "", " \n", "ä ö", "äö", "A b c", LONG, LONG + " end",
    "one two three four five six seven eight nine ten", "ONE two three four five six seven eight nine ten",
    "x " * 50, "x " * 60, "x y", "x y",
]


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows with nulls, empty and long texts, repeats and columns named like internal ones."""
    rows = [(i, t, "z", i, 0.5) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents that share passages and whole texts with others."""
    import random
    draw = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "abcdefghijk" for b in "aeiou"]
    words = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    passages = [words(n) for n in (19, 20, 21, 60, 120)]
    texts = []
    for i in range(300):
        text = words(draw.randrange(0, 90))
        if i % 3 == 0:
            text = text[:9] + draw.choice(passages) + text[9:]
        if i % 7 == 0 and texts:
            text = draw.choice(texts).split(" ")
            for _ in range(draw.randrange(3)):
                text[draw.randrange(len(text))] = draw.choice(vocabulary)
        texts.append(" ".join(text))
    return spark.createDataFrame([(1000 - i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(7)


def rows_of(docs):
    return sorted(((r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()), key=lambda r: r[0])


def test_exact_groups_follow_the_text_without_white_space(odd, corpus):
    for docs in (odd.where("id is not null"), corpus):
        groups: dict = {}
        for doc, text in rows_of(docs):
            groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc))
        expected = {doc: (min(g)[1], len(g), doc == min(g)[1], hashlib.sha256(text.encode()).hexdigest())
                    for text, g in groups.items() for _, doc in g}
        for memory in (64 << 20, 300):  # the smaller one spills at every level
            got = {r["doc_id"]: tuple(r)[1:] for r in exact_duplicates(docs, memory_bytes=memory).collect()}
            assert got == expected


def test_exact_groups_keep_one_of_repeated_rows_and_take_any_id(spark):
    rows = [("b", "t"), ("b", "t"), (None, "t"), (None, "u"), ("a", None)]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r["doc_id"] or "-", r["keep_id"] or "-", r["group_size"]) for r in got) == [
        ("-", "-", 1), ("-", "b", 3), ("a", "a", 1), ("b", "b", 3), ("b", "b", 3)]
    assert sum(r["kept"] for r in got) == 3


def test_spilled_groups_merge_like_those_in_memory():
    made = lambda: (Group(hashlib.sha256(c := b"%d" % (i % 40)).digest(), c, 1, (-1, False, i, i), [i])
                    for i in range(400))
    key = lambda gs: sorted((g.content, g.size, g.best, sorted(g.parts)) for g in gs)
    assert key(merged_groups(made(), 1)) == key(merged_groups(made(), 1 << 20))


def brute_removed(docs, length=20):
    seen, out = set(), {}
    for doc, text in rows_of(docs):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def test_repeated_passages_match_a_brute_force_search(odd, corpus):
    for docs in (odd.where("id is not null"), corpus):
        for block in (4 << 20, 2000):
            got = remove_repeats(docs, block_bytes=block).collect()
            assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == brute_removed(docs)
            for r in got:
                assert sum(s["end"] - s["start"] for s in r["removed"]) == r["n_removed"]
                assert all(a["end"] < b["start"] for a, b in zip(r["removed"], r["removed"][1:]))


def brute_components(docs, percent, size=5):
    sets = {}
    for doc, text in rows_of(docs):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}
    label = {d: d for d in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {d: low if x == high else x for d, x in label.items()}
    return {d: (len(sets[d]), label[d], label[d] == d) for d in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(odd, corpus, percent):
    for docs in (odd.where("id is not null"), corpus):
        got = near_duplicates(docs, threshold_pct=percent).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in got} == brute_components(docs, percent)


def test_near_duplicates_follow_chains_inside_one_bucket(spark):
    """Made-up texts where each differs from the next by one word: the ends share little."""
    words = [f"v{i}" for i in range(120)]
    texts = []
    for i in range(0, 60, 1):
        words[2 * i] = f"changed{i}"
        texts.append((i, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates(docs, threshold_pct=85).collect()} == {0}


def test_super_minhash_estimates_the_jaccard_similarity():
    import numpy as np
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 1500).astype(np.uint64)
    sets = [hashes[:1000], hashes[250:1250], hashes[:3], hashes[:0], hashes[1:4]]
    slots = 800
    rows = super_minhash(np.concatenate(sets), np.repeat(np.arange(5), [len(s) for s in sets]), 5, slots)
    assert abs((rows[0] == rows[1]).mean() - 750 / 1250) < 0.07
    assert abs((rows[2] == rows[4]).mean() - 2 / 4) < 0.07
    assert (rows[0] != rows[3]).all()


def test_components_reach_the_smallest_id(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(5000, 5000), (301, 300)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {i: 1000 for i in range(1001, 1100)} | {301: 300}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for found in (exact_duplicates(docs), remove_repeats(docs), near_duplicates(docs)):
        assert found.count() == 0


def test_short_texts_are_one_shingle():
    one, two, none, null = shingle_sets([b"A b", b"a B", b" ", None], 5)
    assert list(one) == list(two) and len(one) == 1 and not len(none) and not len(null)


@pytest.fixture(scope="module")
def family(spark):
    """Made-up copies of one text with so many edits that only some pairs are still alike."""
    import random
    draw = random.Random(11)
    base = [f"w{i}" for i in range(160)]
    rows = []
    for i in range(160):
        text = base[:150 + i % 11]
        for k in range(draw.randrange(1, 7)):
            text[draw.randrange(len(text))] = f"edit{i if draw.random() < 0.7 else i % 9}-{k}"
        rows.append((i, " ".join(text)))
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5)


def alike(docs, percent):
    sets = {doc: set(s.tolist()) for (doc, _), s in zip(rows_of(docs), shingle_sets(
        [t.encode() for _, t in rows_of(docs)], 5))}
    return sets, {(a, b) for a in sets for b in sets
                  if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])}


@pytest.mark.parametrize("percent", [80, 85, 90])
def test_rare_shingles_find_every_alike_pair(spark, family, percent):
    sets, expected = alike(family, percent)
    assert 0 < len(expected) < len(sets) ** 2 / 2.5
    given = spark.createDataFrame([(d, d, sorted(s)) for d, s in (
        (d, {x - (1 << 64) if x >> 63 else x for x in s}) for d, s in sets.items())],
        "id long, label long, shingles array<long>")
    found = {(min(r["a"], r["b"]), max(r["a"], r["b"])) for r in rare_pairs(given, percent).collect()}
    assert expected <= found


def test_family_of_edited_copies_is_grouped_like_by_brute_force(family):
    sets, pairs = alike(family, 85)
    label = {d: d for d in sets}
    for _ in sets:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(family, threshold_pct=85).collect()} == label
