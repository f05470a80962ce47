"""Word list look-ups against plain string search; words and texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from revpulse.functions.word_lists import WordList

TEXTS = ["", None, "ab cab", "잘 돼요", "😀?x", "line\nbreak", "a" * 5000 + "b", "?", "😀", "İß ab"]


@pytest.mark.parametrize("extra", [0, 30_000])
def test_lists_of_any_length_find_what_plain_search_finds(spark, extra):
    draw = random.Random(5)
    texts = TEXTS + ["".join(draw.choices("abc 돼잘", k=draw.randrange(40))) for _ in range(200)]
    words = ["a", "ab", "bca", "잘 돼", "?", "😀", "\n", "e\nb", "", " ", "c ", "a" * 300 + "b", "ab", None]
    words += [f"ab{i}" for i in range(extra)]
    listed = WordList(spark.createDataFrame([(w, 1) for w in words], "word string, mark int"), "word")
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r.i: [e.word for e in r.found or []] for r in listed.with_contained(frame, F.col("text"), "found").collect()}
    starts = {r.i: r.start for r in listed.with_longest_prefixes(frame, F.split("text", ","), "start").collect()}
    known = {w for w in words if w is not None}
    for i, text in enumerate(texts):
        assert sorted(found[i]) == sorted(w for w in known if text is not None and w in text)
        if text is not None:
            assert starts[i] == [max((w for w in known if text.startswith(w)), key=len)]


def test_an_empty_list_finds_nothing(spark):
    listed = WordList(spark.createDataFrame([], "word string"), "word")
    row = listed.with_contained(spark.createDataFrame([("ab",)], "text string"), F.col("text"), "found").first()
    assert not row.found


def test_texts_are_cut_into_short_runs_whatever_the_words_lengths(spark):
    """One pass over a text for each listed length made long lists of mixed lengths slow; words are made up."""
    listed = WordList(spark.createDataFrame([("ab" * n,) for n in range(1, 40)], "word string"), "word")
    row = listed._with_list(spark.range(1), F.left("word", F.lit(listed.START))).select("_lengths").first()
    assert row._lengths == [2]


def test_short_words_are_looked_up_once(spark):
    """A word shorter than the listed ones has the same start for many lengths; words are made up."""
    listed = WordList(spark.createDataFrame([("ab" * n,) for n in range(1, 40)], "word string"), "word")
    frame = listed.with_longest_prefixes(spark.range(1), F.array(F.lit("abc"), F.lit("b"), F.lit("")), "start")
    assert frame.first().start == ["ab", None, None]
