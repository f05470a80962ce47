"""What reviewers praise and criticise: opinions on single aspects of a product, such as its battery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.functions.text import UNICODE_SPACES, hangul_runs
from revpulse.functions.word_lists import WordList, settled
from revpulse.operators.text import label_column, with_lexicon_label


def with_mentions(reviews: DataFrame, nouns: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``mentions``: an array of (aspect, text) for each review, in text order.

    A word's aspect is the first dictionary noun of two or more characters in it,
    unless that noun holds a term of the lexicon: such nouns judge.  A mention
    runs from a word with an aspect to the next one.  NULL text has no mentions.
    """
    judging = WordList(lexicon.select("term"), "term").with_contained(nouns.select("noun"), F.col("noun"), "_terms") \
        .where(F.size("_terms") > 0).select("noun")
    words = F.filter(F.split(F.coalesce("review_text", F.lit("")), UNICODE_SPACES), lambda word: word != "")
    runs = F.flatten(F.transform("_words", lambda word, at: F.transform(
        hangul_runs(word), lambda run: F.struct(at.alias("at"), run.alias("run")))))
    df = reviews.withColumn("_words", words).withColumn("_runs", runs)
    df = WordList(nouns.select("noun"), "noun").with_longest_prefixes(settled(df), F.col("_runs.run"), "_nouns")
    named = F.filter(F.arrays_zip(F.col("_runs.at").alias("at"), F.col("_nouns").alias("noun")),
                     lambda x: F.length(x["noun"]) >= 2)
    df = df.withColumn("_named", named).withColumn("_first", F.filter("_named", lambda x, k: (k == 0) | (
        F.get("_named", F.greatest(k - 1, F.lit(0)))["at"] != x["at"])))
    # A noun judges if the longest judging noun it starts with is the noun itself.
    df = WordList(judging, "noun").with_longest_prefixes(settled(df), F.col("_first.noun"), "_judging")
    df = df.withColumn("_aspects", F.filter(F.arrays_zip("_first", "_judging"), lambda x: ~x["_first"]["noun"].eqNullSafe(
        x["_judging"]))["_first"])
    end = lambda k: F.coalesce(F.get("_aspects", k + 1)["at"], F.size("_words"))
    return df.withColumn("mentions", F.transform("_aspects", lambda x, k: F.struct(
        x["noun"].alias("aspect"), F.array_join(F.slice("_words", x["at"] + 1, end(k) - x["at"]), " ").alias("text")))) \
        .drop("_words", "_runs", "_nouns", "_named", "_first", "_judging", "_aspects")


def aspect_sentiment(reviews: DataFrame, products: DataFrame, nouns: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per category and aspect: mentions, those that praise or criticise, and criticism hidden in other reviews.

    Reviews of unknown products are left out.  Mentions are counted per product first, so a
    large category brings few rows to the join.
    """
    whole = with_lexicon_label(reviews.select("product_id", "review_text"), lexicon) \
        .select("product_id", "review_text", F.col("sentiment").alias("whole"))
    # The lexicon is searched once for each review; its mentions are compared only with the terms found.
    mentions = WordList(lexicon.select("term", "polarity"), "term").with_contained(
        settled(with_mentions(whole, nouns, lexicon)), F.array_join("mentions.text", " "), "terms") \
        .select("product_id", "whole", "terms", F.inline("mentions"))
    held = lambda polarity: F.size(F.filter("terms", lambda entry: (entry["polarity"] == polarity) & F.contains(
        F.col("text"), entry["term"])))
    labelled = mentions.withColumn("sentiment", label_column(held("positive"), held("negative")))
    negative = F.col("sentiment") == "negative"
    counts = {"mentions": F.lit(True), "positive": F.col("sentiment") == "positive", "negative": negative,
              "hidden": negative & (F.col("whole") != "negative")}
    by_product = labelled.groupBy("product_id", "aspect").agg(*[F.count_if(c).alias(name) for name, c in counts.items()])
    return by_product.join(products.select("product_id", "category"), "product_id") \
        .groupBy("category", "aspect").agg(*[F.sum(name).alias(name) for name in counts])
