"""Collocations against plain counting; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from revpulse.llm import phrases


def plain(docs, min_count, longest, covered_pct, top):
    counts = defaultdict(Counter)
    for lang, text in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: c for p, c in f.items() if 2 <= len(p) <= longest and c >= min_count}
        covered = {p[i:j] for p, c in found.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                   if j - i < len(p) and 100 * c >= covered_pct * f[p[i:j]]}
        rows = []
        for p, a in found.items():
            if p not in covered:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def mined(spark, docs, **options):
    rows = spark.createDataFrame(docs, "lang string, text string").repartition(4)
    return sorted(map(tuple, phrases.collocations(rows, **options).collect()))


@pytest.mark.parametrize("options", [
    {"min_count": 5, "longest": 5, "covered_pct": 100, "top": 2000},
    {"min_count": 3, "longest": 3, "covered_pct": 80, "top": 7}])
def test_same_as_plain_counting(spark, monkeypatch, options):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(phrases, "SLICE_BYTES", 500)
    rng = random.Random(3)
    words = ["The", "the", "Éa", "éa", "x-y", "가", "n b", "new", "york", "a", "b", "\U0001f600"]
    joints = [" "] * 12 + ["\t ", ". ", ",", "\n", "!?", "\x0b"]
    draw = lambda n: "".join(words[int(len(words) * rng.random() ** 2)] + rng.choice(joints) for _ in range(n))
    docs = [(rng.choice(["en", "ko", None, "und"]), draw(rng.randrange(60))) for _ in range(150)]
    docs += [("en", "one two three four five six seven")] * 40 + [("en", None), ("en", ""), (None, " . ")]
    expected = plain(docs, **options)
    assert len(expected) > 20
    assert mined(spark, docs, **options) == expected


def test_no_rows_and_products_beyond_64_bits(spark):
    assert mined(spark, []) == []
    levels = [spark.createDataFrame([(1, "en", "a b", "b", 4 * 10**12, [5 * 10**12, 4 * 10**12], [6 * 10**12, 4 * 10**12],
                                      0, 1)][:n], "id long, lang string, phrase string, last string, f long, "
                                    "firsts array<long>, lasts array<long>, head long, tail long") for n in (0, 1)]
    sizes = spark.createDataFrame([("en", 9 * 10**14)], "of string, total long")
    row, = phrases._best(levels, sizes, 100, 10).collect()
    assert row.score == 1000 * 4 * 10**12 * 9 * 10**14 // (30 * 10**24)


def test_phrases_are_counted_a_share_at_a_time(spark, monkeypatch):
    sizes, store = {}, phrases.stored

    def noted(df, name):
        sizes.setdefault(name, []).append((out := store(df, name)).count())
        return out

    monkeypatch.setattr(phrases, "stored", noted)
    mined(spark, [("en", " ".join(f"w{k}" for k in range(300)))], min_count=1, longest=2)
    for name, total in (("frequent-1", 300), ("frequent-2", 299)):
        assert sum(sizes[name]) == total and max(sizes[name]) < total / 2


def test_a_task_holds_one_block_at_a_time(spark, monkeypatch):
    send = phrases.in_arrow

    def watched(df, function, schema):
        def one_by_one(batches):
            for batch in batches:
                assert "known" not in batch.schema.names or batch.num_rows == 1
                yield batch

        return send(df, lambda batches: function(one_by_one(batches)), schema)

    monkeypatch.setattr(phrases, "in_arrow", watched)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 500)
    assert len(mined(spark, [("en", "a b c d e f g h i j")] * 1000, min_count=100)) == 6
