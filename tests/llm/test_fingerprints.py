"""Fingerprints of edited documents against plain Python sets and strings."""

import hashlib
import random
import re

import pytest

from revpulse.llm.fingerprints import PARAGRAPH, compare_edits, differences

SCHEMA = "doc_id long, text string, id string, next long, pair int"


def likeness(a: str, b: str) -> float:
    """Shared paragraphs over all paragraphs of either text."""
    a, b = set(re.findall(PARAGRAPH, a)), set(re.findall(PARAGRAPH, b))
    return len(a & b) / len(a | b) if a | b else 1.0


def check(docs, rows):
    texts = {i: t or "" for i, t in rows if i is not None}
    order = sorted(texts, reverse=True)
    result = {r.doc_id: r for r in compare_edits(docs).collect()}
    assert sorted(result) == sorted(texts)
    for i, after in zip(order, order[1:] + order[:1]):
        text, row = texts[i], result[i]
        cut = len(text) // 3
        edited = text[:len(text) - cut] + texts[after][:cut]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_edited == pytest.approx(likeness(text, edited))
        assert row.near_next == pytest.approx(likeness(text, texts[after]))
        assert (row.fingerprint == row.edited_fingerprint) == (row.near_edited == 1)
    return result


def test_edits_match_plain_strings(spark):
    """Made-up texts: null, empty, equal, long, with characters outside the basic plane."""
    draw = random.Random(3)
    sentence = lambda: " ".join(draw.choice(["pump", "filter", "größe", "물", "😀", "valve"]) for _ in range(30)) + "."
    texts = [None, "", "a", "same. " * 40, "same. " * 40, "😀" * 301, "\n\n\n", "".join(sentence() for _ in range(3000))]
    texts += ["".join(sentence() for _ in range(draw.randrange(0, 40))) for _ in range(60)]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, "no id")]
    result = check(spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA), rows)
    assert result[3].fingerprint == result[4].fingerprint != result[2].fingerprint


def test_single_document_follows_itself(spark):
    check(spark.createDataFrame([(7, "abcdef", "x", 1, 2)], SCHEMA), [(7, "abcdef")])


def test_empty_table(spark):
    assert compare_edits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_differences_of_any_size(spark):
    """Peeling finds exactly the digests that one version alone has, retrying where a table was too small."""
    draw = random.Random(8)
    pairs = []
    for pair, (shared, first, second) in enumerate([(0, 0, 0), (5, 0, 0), (0, 1, 1), (900, 1, 0), (3, 40, 2), (10, 5000, 7000)]
                                                   + [(2, 2, 2)] * 400):
        digests = [draw.getrandbits(64) - 2**63 for _ in range(shared + first + second)]
        pairs.append((pair, digests[:shared + first], digests[:shared] + digests[shared + first:]))
    found = {r.pair: r.found for r in differences(spark.createDataFrame(pairs, "pair int, a array<long>, b array<long>")).collect()}
    for pair, a, b in pairs:
        expected = {(1, d) for d in set(a) - set(b)} | {(-1, d) for d in set(b) - set(a)}
        assert sorted(tuple(f) for f in found.get(pair, [])) == sorted(expected)
