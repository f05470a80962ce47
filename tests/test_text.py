"""Labelling and tokenizing on small hand-made reviews with odd rows."""

import pytest
from pyspark.sql import functions as F

from revpulse.operators import text

# Made-up word lists and texts for the tests.
LEXICON = [("만족", "positive"), ("최고", "positive"), ("잘 돼", "positive"), ("추천", "positive"),
           ("불만", "negative"), ("고장", "negative"), ("환불", "negative"), ("문제", "negative"),
           ("별로", "negative"), ("별로", "negative")]

CASES = [
    ("t1", "불만족", "neutral", ["불만족"]),
    ("t2", "문제 없어요", "negative", ["문제", "없어요"]),
    ("t3", "최고 최고 최고 고장 환불", "negative", ["최고", "최고", "최고", "고장", "환불"]),
    ("t4", "별로 만족", "neutral", ["별로", "만족"]),
    ("t5", "잘 돼요", "positive", ["돼요"]),
    ("t6", "공기청정기를", "neutral", ["공기청정기"]),
    ("t7", "로봇청소기에서", "neutral", ["로봇청소기", "에서"]),
    ("t8", "AS 물 ㅋㅋ 123", "neutral", []),
    ("t9", "정말 정말로", "neutral", ["정말로"]),
    ("t10", "", "neutral", []),
    ("t11", None, "neutral", []),
    ("t12", "만족", "neutral", []),  # decomposed Hangul (NFD) matches nothing
]


def _reviews(spark):
    import unicodedata
    rows = [(rid, unicodedata.normalize("NFD", t) if rid == "t12" else t) for rid, t, _, _ in CASES]
    return spark.createDataFrame(rows, "review_id string, review_text string")


def test_labels(spark):
    lex = spark.createDataFrame(LEXICON, "term string, polarity string")
    got = {r.review_id: r.sentiment for r in text.sentiment_label(_reviews(spark), lex).collect()}
    assert got == {rid: lab for rid, _, lab, _ in CASES}


@pytest.mark.parametrize("size", [10, 1000, 5000])
def test_word_lists_of_any_length_label_alike(spark, size):
    extra = [(f"unused{i}", ("positive", "negative", "other")[i % 3]) for i in range(size - 10)]
    lex = spark.createDataFrame(LEXICON + extra, "term string, polarity string")
    got = {r.review_id: r.sentiment for r in text.sentiment_label(_reviews(spark), lex).collect()}
    assert got == {rid: lab for rid, _, lab, _ in CASES}


def test_hits_keep_every_polarity(spark):
    lex = spark.createDataFrame([("최고", "positive"), ("최고", "strong"), ("없는", "strong"), ("별로", None)],
                                "term string, polarity string")
    got = {tuple(r) for r in text.lexicon_hits(_reviews(spark), lex).collect()}
    assert got == {("최고", "positive", 1), ("최고", "strong", 1), ("없는", "strong", 0), ("별로", None, 1)}


def test_tokens_keep_repeats_and_order(spark):
    got = {r.review_id: r.tokens for r in text.keyword_tokens(_reviews(spark)).collect()}
    assert got == {rid: toks for rid, _, _, toks in CASES}


def test_frequencies_sum_to_token_count(spark):
    r = _reviews(spark)
    freq = text.keyword_frequency(r)
    f = {(x.review_id, x.keyword): x.frequency for x in freq.collect()}
    assert f[("t3", "최고")] == 3
    totals = freq.groupBy("review_id").agg(F.sum("frequency").alias("s"))
    sizes = text.keyword_tokens(r).select("review_id", F.size("tokens").alias("n"))
    joined = sizes.join(totals, "review_id", "left").collect()
    assert all((row.s or 0) == row.n for row in joined)


def test_nouns_longest_prefix(spark):
    nouns = spark.createDataFrame([("소음",), ("로봇",), ("로봇청소기",), ("물",)], "noun string")
    r = spark.createDataFrame([("a", "로봇청소기에서 소음이 물이"), ("b", None)], "review_id string, review_text string")
    got = {x.review_id: x.nouns for x in text.keyword_nouns(r, nouns).collect()}
    assert got == {"a": ["로봇청소기", "소음"], "b": []}


def test_keyword_dedup_keeps_max_frequency(spark):
    kw = spark.createDataFrame([("r1", "소음", 2), ("r1", "소음", 3), ("r1", "소음", 3), ("r9", "고장", 1)],
                               "review_id string, keyword string, frequency bigint")
    got = sorted(tuple(r) for r in text.keyword_rows_dedup(kw).collect())
    assert got == [("r1", "소음", 3), ("r9", "고장", 1)]


def test_keyword_rows_from_nouns(spark):
    nouns = spark.createDataFrame([("소음",), ("로봇",), ("로봇청소기",), ("물",)], "noun string")
    r = spark.createDataFrame([("a", "로봇청소기에서 소음이 소음 물이"), ("b", None)],
                              "review_id string, review_text string")
    got = sorted(tuple(x) for x in text.keyword_frequency(r, nouns=nouns).collect())
    assert got == [("a", "로봇청소기", 1), ("a", "소음", 2)]
