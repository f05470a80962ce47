"""Repairs, changes between exports and opinions on aspects, against plain Python and hand-worked rows."""

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from revpulse.operators import aspects, upkeep
from revpulse.plans import analytics, jobs, runs
from revpulse.sources.tables import read_tables


def folder(name="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_aspects_equal_plain_python(spark):
    t = read_tables(spark, folder())
    nouns = {r.noun for r in t.noun_dict.collect() if r.noun}
    lexicon = {tuple(r) for r in t.sentiment_lexicon.collect()}
    categories = dict(map(tuple, t.products.select("product_id", "category").collect()))

    def label(text):
        lead = sum({"positive": 1, "negative": -1}.get(p, 0) for term, p in lexicon if term in text)
        return "positive" if lead > 0 else "negative" if lead < 0 else "neutral"

    def aspect(word):
        for run in re.findall("[가-힣]+", word):
            noun = next((run[:n] for n in range(len(run), 0, -1) if run[:n] in nouns), "")
            if len(noun) >= 2:
                return None if any(term in noun for term, _ in lexicon) else noun

    expected = Counter()
    for r in t.reviews.where("review_text is not null").collect():
        if r.product_id not in categories:
            continue
        words, mentions = r.review_text.split(), []
        for word in words:
            if aspect(word):
                mentions.append([aspect(word), word])
            elif mentions:
                mentions[-1].append(word)
        for name, *text in mentions:
            found, key = label(" ".join(text)), (categories[r.product_id], name)
            expected[key, "mentions"] += 1
            expected[key, found] += 1
            expected[key, "hidden"] += found == "negative" and label(r.review_text) != "negative"
    got = {(r.category, r.aspect): r for r in analytics.aspect_sentiment(spark, folder()).collect()}
    assert got and set(got) == {key for key, _ in expected}
    for key, row in got.items():
        assert tuple(row)[2:] == tuple(expected[key, c] for c in ("mentions", "positive", "negative", "hidden"))


def test_judging_nouns_and_words_before_the_first_aspect_belong_to_no_mention(spark):
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    df = frame([("정말 배터리가 좋아요 불만족 배송은　느려요",), (None,), ("",)], "review_text string")
    nouns = frame([("배터리",), ("불만족",), ("배송",), ("배",)], "noun string")
    rows = aspects.with_mentions(df, nouns, frame([("불만", "negative")], "term string, polarity string")).collect()
    assert [[tuple(m) for m in r.mentions] for r in rows] == [
        [("배터리", "배터리가 좋아요 불만족"), ("배송", "배송은 느려요")], [], []]


def test_cleanup_gives_one_spelling_and_finds_brands_in_names(spark):
    rows = [("1", "Acme", "x", "Fan "), ("2", "ACME ", "x", "fan"), ("3", " Acme", "x", "fan"), ("4", "Acme Air", "x", " "),
            ("5", None, "acme air one", None), ("6", "　", "acmeair", "팬"), ("7", None, "acme", "팬"), ("8", None, None, None)]
    df = spark.createDataFrame(rows, "product_id string, brand string, name string, category string")
    found = {r.product_id: (r.brand, r.category) for r in upkeep.clean_products(df).collect()}
    assert found == {"1": ("Acme", "fan"), "2": ("Acme", "fan"), "3": ("Acme", "fan"), "4": ("Acme Air", None),
                     "5": ("Acme Air", None), "6": (None, "팬"), "7": (None, "팬"), "8": (None, None)}
    again = upkeep.clean_products(upkeep.clean_products(df))
    assert {r.product_id: (r.brand, r.category) for r in again.collect()} == found
    replaced = {tuple(r) for r in upkeep.replaced_spellings(df).collect()}
    assert replaced == {("brand", "ACME ", "Acme", 1), ("brand", " Acme", "Acme", 1), ("brand", "　", None, 1),
                        ("category", "Fan ", "fan", 1), ("category", " ", None, 1)}


def test_backfill_and_cleanup_change_nothing_when_run_again(spark):
    t = read_tables(spark, folder())
    store = jobs.store_from_folder(spark, folder())
    before = store.read("reviews").count()
    assert jobs.review_backfill(store, t.search_pages).count() >= 0
    assert jobs.review_backfill(store, t.search_pages).count() == 0
    assert store.read("reviews").count() == before
    once = jobs.product_cleanup(store)
    assert once.count() == t.products.count() and jobs.product_cleanup(store).exceptAll(once).count() == 0
    assert store.read("replaced_spellings").count() == 0


def test_changes_turn_the_last_export_into_the_present_one(spark, scratch):
    t = read_tables(spark, folder())
    store = jobs.store_from_folder(spark, folder())
    first = jobs.dashboard_change_export(store, scratch)
    assert {r.change for r in first.select("change").distinct().collect()} == {"insert"}
    store.commit(replace={"products": t.products.limit(5).withColumn("price", F.col("price") + 1)})
    changes = jobs.dashboard_change_export(store, scratch)
    state = {r.review_id: tuple(r)[2:] for r in first.collect()}
    for r in changes.collect():
        assert (r.review_id in state) == (r.change != "insert")
        if r.change == "delete":
            assert set(tuple(r)[2:]) == {None} and state.pop(r.review_id)
        else:
            state[r.review_id] = tuple(r)[2:]
    assert changes.count() and state == {r.review_id: tuple(r)[1:] for r in store.read(jobs.EXPORTED).collect()}
    assert jobs.dashboard_change_export(store, scratch).count() == 0
    assert {"insert", "update"} >= {r.change for r in runs.dashboard_change_export(spark, folder(), scratch).collect()}
