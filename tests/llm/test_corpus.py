"""Archives, packing, mixing, language, toxicity and quality on small made-up rows."""

import base64
import hashlib
import os
import random
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from revpulse.llm import language, mixing, packing, quality, toxicity, warc

SCHEMA = "doc_id long, text string, lang string, source string, id string, row int, size string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up words in two invented languages, with nulls, repeats and columns named like internal ones."""
    draw = random.Random(3)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "er", "unt", "og"]}
    rows = []
    for i in range(400):
        lang = "aa" if i % 3 else "bb"
        words = ["".join(draw.choices(parts[lang], k=draw.randrange(1, 5))) for _ in range(draw.randrange(5, 80))]
        rows.append((i, " ".join(words), lang, f"s{i % 4}" if i % 9 else None, "x", 1, None))
    rows += [(400, None, None, None, None, None, None), (401, "", "aa", "s1", "", 0, ""), (402, "12 34", "aa", "s1", "", 0, ""),
             (3, rows[3][1], "bb", "s3", "x", 1, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_archives_return_every_page(spark):
    noise = base64.b64encode(random.Random(1).randbytes(90_000)).decode()
    pages = [(i, f"http://x/{i}", noise[i:i + 40_000]) for i in range(30)]
    pages += [(50, None, "same ä"), (51, "u", "same ä"), (52, "u", "same ä"), (60, "u", None), (61, "u", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    archives = warc.write_archives(frame, folder)
    for size in (1000, 32 << 20):  # ranges far smaller than a record, and one for each file
        got = {r["record_id"]: r for r in warc.read_archives(archives, size).collect()}
        assert len(got) == len(pages)
        for page, url, html in pages:
            r, payload = got[f"urn:page:{page}"], (html or "").encode()
            refers = {50: "urn:page:52", 51: "urn:page:52", 60: "urn:page:61"}.get(page)
            assert (r["url"], r["payload_bytes"], r["refers_to"]) == (url, len(payload), refers)
            assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert r["payload"] == (None if refers else payload)
    tasks = warc.read_archives(archives, 1000).select(F.spark_partition_id()).distinct().count()
    assert tasks > 1  # ranges are read side by side
    whole = warc.write_archives(frame, f"{folder}/whole", min_revisit_bytes=100)
    assert warc.read_archives(whole).where("record_type = 'revisit'").count() == 0


def test_boundaries_waste_as_little_as_any_choice():
    from itertools import combinations
    counts = np.array([5, 3, 0, 7, 1, 1, 9, 2, 4])
    waste = lambda uppers: sum(c * (min(u for u in uppers if u >= n) - n) for n, c in enumerate(counts) if n)
    best = min(waste((*cut, 8)) for cut in combinations([1, 3, 4, 5, 6, 7], 2))
    assert waste(packing.best_boundaries(counts, 3)) == best
    assert packing.best_boundaries(np.zeros(5, int), 3) == []


def test_packing_places_every_word_once(docs):
    rows = packing.pack(docs, max_length=50, buckets=4, batch_tokens=200, shard_rows=60).collect()
    words = lambda t: len((t or "").split())
    assert sum(r["length"] for r in rows) == sum(words(r["text"]) for r in docs.collect())
    batches: dict = {}
    for r in rows:
        assert r["length"] <= r["bucket_length"] <= 50 and (r["batch_id"] is None) == (r["length"] == 0)
        if r["batch_id"]:
            batches.setdefault((r["bucket_length"], r["batch_id"]), []).append(r)
    loose: dict = {}
    for (upper, _), batch in batches.items():
        assert len(batch) <= 200 // upper
        loose[upper] = loose.get(upper, 0) + (len(batch) < 200 // upper)
    assert max(loose.values()) <= 1


def test_targets_stop_at_the_limit_and_share_the_rest(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 20), (None, 500), ("d", 0)], "source string, total long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(totals, (1, 2, 3), 3).collect()}
    assert got["a"] == 30 and got["c"] == 60 and got["d"] == 0
    assert got["b"] == pytest.approx(1440 / 2) and got[None] == pytest.approx(1440 / 2)


def test_mix_comes_near_its_targets_and_repeats_itself(docs):
    mix = lambda: mixing.mix_sources(docs).select("doc_id", "source", "size", "target", "copies", "taken").collect()
    rows = mix()
    assert sorted(map(str, rows)) == sorted(map(str, mix())) and len(rows) == docs.count()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2
        assert all(0 <= r["copies"] <= 3 and r["taken"] == r["copies"] * r["size"] for r in own)


def test_sampling_follows_the_inclusion_odds(spark):
    """Two sources of equal documents; the second gives half of its own, those with ten times the odds first."""
    rows = [(i, "a b c d", "st"[i % 2], 10.0 if i % 4 == 1 else 1.0) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, value double")
    mix = mixing.mix_sources(docs, weights=(3, 1), inclusion_weight=F.col("value")).where("source = 't'").collect()
    taken = [r["doc_id"] % 4 == 1 for r in mix if r["copies"]]
    # With odds x times the usual ones, half of all are in when 10x / (1 + 10x) + x / (1 + x) = 1, so x = 0.316.
    assert len(taken) == 1000 and abs(sum(taken) / 1000 - 0.76) < 0.04


def test_longer_documents_are_sampled_more_often(spark):
    rows = [(i, "a " * (100 if i % 4 == 1 else 4), "st"[i % 2]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, weights=(1, 1)).where("source = 't'")
    long, short = (mix.where(f"size {c} 50").agg(F.avg("copies")).first()[0] for c in "><")
    assert long > 1.5 * short > 0


def test_language_of_held_out_texts(docs):
    model = language.learn_languages(docs.where("doc_id % 2 = 0"))
    rows = language.identify_languages(docs, model).join(docs.select("doc_id", "lang").distinct(), "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(r["lang_pred"] == r["lang"] for r in rows if r["doc_id"] < 400)
    assert {r["doc_id"]: r["lang_pred"] for r in rows if r["doc_id"] >= 400} == {400: "und", 401: "und", 402: "und"}
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_misspelt_insults_are_found():
    """Made-up texts; the invented insult "grobnak" never occurs in the spelling that is tested."""
    draw = random.Random(2)
    words = ["".join(draw.choices(["ka", "lo", "mi", "tu", "se"], k=3)) for _ in range(200)]
    texts = [draw.choices(words, k=40) for _ in range(400)]
    for text in texts[::2]:
        text[draw.randrange(40)] = draw.choice(["grobnak", "grobnaks", "Grobnak!"])
    model = toxicity.train([" ".join(t).encode() for t in texts], np.arange(400) % 2 == 0)
    clean = " ".join(draw.choices(words, k=3000))
    scores = model.score([clean.encode(), (clean + " grobnakk " + clean).encode(), b"", None])
    assert scores[0] < 0.3 < scores[1] and list(scores[2:]) == [0, 0]


def test_toxicity_of_held_out_documents(spark):
    """Made-up texts; half of them hold the invented insult "grobnak" in one of three spellings."""
    draw = random.Random(4)
    words = ["".join(draw.choices(["ka", "lo", "mi", "tu", "se"], k=3)) for _ in range(200)]
    rows = [(i, " ".join(draw.choices(words, k=40) + [draw.choice(["grobnak", "grobnaks", "Grobnak!"])] * (i % 2)))
            for i in range(600)]
    rows += [rows[1], rows[2], (None, rows[3][1]), (None, None), (900, ""), (901, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1), (901, 1), (5, None)],
                                   "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()
    assert len(scores) == len(rows)
    right = [(r["score"] >= 0.3) == r["doc_id"] % 2 for r in scores if r["doc_id"] and 400 <= r["doc_id"] < 600]
    assert sum(right) >= 0.95 * len(right)
    assert all(r["score"] == 0 for r in scores if r["doc_id"] in (900, 901))
    for some in (labels.limit(0), labels.where("toxic = 0")):
        unknown = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, some))
        assert unknown.agg(F.max("score")).first()[0] == 0
    assert toxicity.score_toxicity(docs.limit(0), toxicity.learn_toxicity(docs.limit(0), labels)).count() == 0


def test_probabilities_sum_to_one_and_noise_is_dropped(spark, docs):
    table = np.exp(quality.log_probabilities(quality.count_grams(docs))).reshape(-1, quality.SYMBOLS).sum(axis=1)
    assert np.allclose(table, 1, atol=1e-3)
    noise = spark.createDataFrame([(900, "%%&& $$## @@ " * 9, "aa")], "doc_id long, text string, lang string")
    every = docs.select("doc_id", "text", "lang").unionByName(noise)
    found = {r["doc_id"]: r["kept"] for r in quality.judge_quality(every, docs.where("doc_id < 300")).collect()}
    assert not found[900] and not found[400] and sum(found[i] for i in range(400)) >= 390


def test_word_perplexity_equals_the_plain_formula(spark):
    """Made-up texts; "$" is the end of a text, also before its first word, and "?" any word never counted."""
    texts = ["a b a c", "b a b", "c", "a b d a b", "d d a b", " ", None]
    frame = lambda rows: quality.word_grams(spark.createDataFrame([(t,) for t in rows], "text string"))
    weights, unknown = quality.word_weights(frame(texts))
    split = [["$", *t.split(), "$"] for t in texts if t and t.split()]
    pairs = Counter(p for t in split for p in zip(t, t[1:]))
    follows = Counter(w for _, w in pairs)

    def discounts(counts):
        """For counts of one, two, and three or more."""
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
        cut = [k - (k + 1) * y * n[k + 1] / n[k] if n[k] and n[k + 1] else k / 2 for k in (1, 2, 3)]
        return lambda c: 0 if not c else min(max(cut[min(c, 3) - 1], 0.05), min(c, 3) - 0.05)

    off_pair, off_word = discounts(pairs), discounts(follows)

    def single(w):
        left = sum(map(off_word, follows.values()))
        return (follows[w] - off_word(follows[w]) + left / (len(follows) + 1)) / len(pairs)

    def after(h, w):
        own = [n for p, n in pairs.items() if p[0] == h]
        n = pairs[h, w]
        return (n - off_pair(n) + sum(map(off_pair, own)) * single(w)) / sum(own) if own else single(w)

    for h in [*follows, "?"]:
        assert sum(after(h, w) for w in [*follows, "?"]) == pytest.approx(1)
    for text in ["a b a c", "a a a x b", "x y", "c"]:
        t = ["$", *text.split(), "$"]
        got = quality.word_perplexities(frame([text]), weights, unknown).first()["words"]
        assert got == pytest.approx(np.exp(-np.mean([np.log(after(h, w)) for h, w in zip(t, t[1:])])))


def test_a_share_of_words_and_pairs_is_sent_at_a_time(spark):
    """Made-up texts; each word and pair of a text travels once, as one number."""
    draw = random.Random(9)
    texts = [draw.choices("abcdefghijklmnopqrstuvwxyz", k=200) for _ in range(100)]
    grams = quality.word_grams(spark.createDataFrame([(" ".join(t),) for t in texts], "text string"))
    sent = [quality._deal_texts(grams, turn, 3).agg(F.sum(F.octet_length("grams"))).first()[0] for turn in range(quality.TURNS)]
    assert sum(sent) == 8 * sum(len({*t, "$"}) + len({*zip(["$", *t], [*t, "$"])}) for t in texts)
    assert max(sent) < sum(sent) / 3


def test_pairs_of_many_different_words_are_counted(spark):
    """A made-up text in which every word is new."""
    text = " ".join(map(str, range(60_000)))
    counts = quality._word_counts(quality._word_blocks(quality.word_grams(spark.createDataFrame([(text,)], "text string"))))
    once = F.least(*counts.columns[1:5]) + F.greatest(*counts.columns[1:5]) == 2
    assert counts.agg(F.count(F.lit(1)), F.count_if(once)).first()[:] == (60_001, 60_001)


def test_ordinary_letters_in_unknown_words_are_dropped(spark):
    """Made-up texts: the junk is spelled as the good ones are, but is one word that none of them has."""
    draw = random.Random(8)
    parts = ["ka", "ta", "sa", "na", "lo", "mi"]
    words = [a + b + c for a in parts for b in parts for c in parts if a + b + c != "kalomi"]
    rows = [(i, " ".join(draw.choices(words, k=60)), "aa") for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, " ".join(["kalomi"] * 40), "aa")], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in quality.judge_quality(docs, docs.where("doc_id < 200")).collect()}
    assert found[900]["perplexity"] <= found[900]["threshold"] and not found[900]["kept"]
    assert sum(found[i]["kept"] for i in range(300)) >= 290


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = language.learn_languages(none)
    assert language.identify_languages(none, model).count() == packing.pack(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert os.path.isdir(folder := tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, folder)).count() == 0


def test_quality_without_trusted_text_keeps_all_texts_with_words(spark):
    rows = [(1, "a b c", "aa"), (1, "a b c", "aa"), (None, "d e", None), (2, " ", "aa"), (3, None, "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = quality.judge_quality(docs, docs.limit(0)).collect()
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in found) == [(0, True), (1, True), (1, True), (2, False), (3, False)]
    assert quality.judge_quality(docs.limit(0), docs.limit(0)).count() == 0
