"""Text enrichment: lexicon labels, tokens, dictionary nouns, keyword rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revpulse.functions.text import (
    DEFAULT_STOPWORDS,
    DEFAULT_TOKEN_PATTERN,
    hangul_runs,
    regex_tokens,
)
from revpulse.functions.word_lists import WordList

FOUND = "array<struct<term: string, polarity: string>>"


def label_column(pos_terms: Column, neg_terms: Column) -> Column:
    return (F.when(pos_terms > neg_terms, F.lit("positive"))
            .when(neg_terms > pos_terms, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def _with_terms(reviews: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Add _found: the lexicon's distinct (term, polarity) entries whose term stands in the text."""
    found = WordList(lexicon.select("term", "polarity"), "term") \
        .with_contained(reviews, F.coalesce(F.col(text_col), F.lit("")), "_found")
    return found.withColumn("_found", F.coalesce("_found", F.array().cast(FOUND)))


def with_lexicon_label(reviews: DataFrame, lexicon: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Add pos_terms, neg_terms and sentiment (replacing a stored label).

    A term counts once however often it occurs; matching is exact and
    case-sensitive on code points; NULL text counts as empty.
    """
    def count(polarity: str) -> Column:
        return F.size(F.filter("_found", lambda entry: entry["polarity"] == polarity))

    return _with_terms(reviews.drop("sentiment"), text_col, lexicon) \
        .withColumn("pos_terms", count("positive")).withColumn("neg_terms", count("negative")).drop("_found") \
        .withColumn("sentiment", label_column(F.col("pos_terms"), F.col("neg_terms")))


def sentiment_label(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(review_id, pos_terms, neg_terms, sentiment) for every review."""
    return with_lexicon_label(reviews.select("review_id", "review_text"), lexicon) \
        .select("review_id", "pos_terms", "neg_terms", "sentiment")


def keyword_tokens(reviews: DataFrame, pattern: str = DEFAULT_TOKEN_PATTERN,
                   stopwords=DEFAULT_STOPWORDS) -> DataFrame:
    """(review_id, tokens): regex chunks in text order, stopwords removed."""
    return reviews.select("review_id",
                          regex_tokens("review_text", pattern, stopwords).alias("tokens"))


def keyword_nouns(reviews: DataFrame, nouns: DataFrame) -> DataFrame:
    """(review_id, nouns): longest dictionary noun prefix of each Hangul run, if it has 2+ characters.

    A stand-in for a morphological analyser; it need not match one.
    """
    found = WordList(nouns.select("noun"), "noun") \
        .with_longest_prefixes(reviews.select("review_id", "review_text"), hangul_runs("review_text"), "nouns")
    return found.select("review_id", F.filter("nouns", lambda noun: F.length(noun) >= 2).alias("nouns"))


def keyword_frequency_from_tokens(tokens: DataFrame, token_col: str = "tokens") -> DataFrame:
    """(review_id, keyword, frequency) rows from a token-array column; each review is one row.

    Each review's tokens are sorted and its runs of equal ones measured inside the row, so nothing is shuffled.
    """
    runs = tokens.select("review_id", F.sort_array(token_col).alias("sorted")).where(F.size("sorted") > 0) \
        .withColumn("starts", F.filter(F.sequence(F.lit(0), F.size("sorted") - 1), lambda at: (at == 0) | (
            F.get("sorted", at) != F.get("sorted", F.greatest(at - 1, F.lit(0))))))
    counted = F.transform("starts", lambda at, k: F.struct(
        F.get("sorted", at).alias("keyword"),
        (F.coalesce(F.get("starts", k + 1), F.size("sorted")) - at).cast("long").alias("frequency")))
    return runs.select("review_id", F.inline(counted))


def keyword_frequency(reviews: DataFrame, pattern: str = DEFAULT_TOKEN_PATTERN,
                      stopwords=DEFAULT_STOPWORDS, nouns: DataFrame | None = None
                      ) -> DataFrame:
    """Keyword rows of every review: distinct token and its count.

    Tokens are the regex chunks by default; with ``nouns`` (a noun
    table) they are the dictionary nouns of :func:`keyword_nouns` instead.
    """
    if nouns is not None:
        return keyword_frequency_from_tokens(keyword_nouns(reviews, nouns), "nouns")
    return keyword_frequency_from_tokens(keyword_tokens(reviews, pattern, stopwords))


def keyword_rows_dedup(keywords: DataFrame) -> DataFrame:
    """One row per (review_id, keyword), keeping the largest frequency."""
    return keywords.groupBy("review_id", "keyword").agg(F.max("frequency").alias("frequency"))


def lexicon_hits(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per distinct lexicon entry, reviews whose text contains its term; 0 for unused ones."""
    found = _with_terms(reviews.select("review_text").where("review_text is not null"), "review_text", lexicon) \
        .select(F.explode("_found").alias("entry")) \
        .select("entry.term", "entry.polarity", F.lit(1).cast("long").alias("n"))
    listed = lexicon.select("term", "polarity", F.lit(0).cast("long").alias("n"))
    return listed.unionByName(found).groupBy("term", "polarity").agg(F.sum("n").alias("reviews"))


def lexicon_term_impact(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per listed term, how many reviews would get another label if it were taken out, and which.

    Taking out one term moves the difference between positive and negative terms by 1, so
    only reviews where it is at most 1 can change, and all terms are judged in one pass.
    """
    polar = lexicon.where("polarity in ('positive', 'negative')").select("term", "polarity").distinct()
    side = lambda name: F.size(F.filter("_found", lambda entry: entry["polarity"] == name))
    lead = _with_terms(reviews.select("review_text"), "review_text", polar) \
        .withColumn("lead", side("positive") - side("negative")).where("abs(lead) <= 1") \
        .select("lead", F.explode("_found").alias("entry")).select("lead", "entry.term", "entry.polarity") \
        .groupBy("term", "polarity", "lead").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("left", F.col("lead") - F.when(F.col("polarity") == "positive", 1).otherwise(-1)) \
        .where("signum(left) <> signum(lead)")
    all_terms = polar.select("term", "polarity", F.lit(0).alias("left"), F.lit(0).cast("long").alias("n"))
    to = lambda sign: F.sum(F.when(F.signum("left") == sign, F.col("n")).otherwise(0))
    return all_terms.unionByName(lead.select("term", "polarity", "left", "n")).groupBy("term", "polarity").agg(
        F.sum("n").alias("changed"), to(1).alias("to_positive"), to(-1).alias("to_negative"), to(0).alias("to_neutral"))


# ---- reference SQL (DuckDB) for the text operators above ------------------

SENTIMENT_LABEL_SQL = """
WITH lex AS (SELECT DISTINCT term, polarity FROM sentiment_lexicon),
hits AS (
  SELECT r.review_id,
         count(*) FILTER (WHERE l.polarity = 'positive') AS p,
         count(*) FILTER (WHERE l.polarity = 'negative') AS n
  FROM reviews r JOIN lex l ON contains(coalesce(r.review_text, ''), l.term)
  GROUP BY 1)
SELECT r.review_id, CAST(coalesce(h.p, 0) AS INTEGER) AS pos_terms,
       CAST(coalesce(h.n, 0) AS INTEGER) AS neg_terms,
       CASE WHEN coalesce(h.p, 0) > coalesce(h.n, 0) THEN 'positive'
            WHEN coalesce(h.n, 0) > coalesce(h.p, 0) THEN 'negative' ELSE 'neutral' END AS sentiment
FROM reviews r LEFT JOIN hits h ON r.review_id = h.review_id
"""

KEYWORD_TOKENS_SQL = """
SELECT review_id,
       list_filter(regexp_extract_all(coalesce(review_text, ''), '[가-힣]{2,5}'),
                   lambda t: t NOT IN ('그리고', '하지만', '그래서', '이게', '저도', '정말', '너무', '진짜')) AS tokens
FROM reviews
"""

KEYWORD_FREQUENCY_SQL = """
WITH t AS (SELECT review_id, unnest(tokens) AS keyword FROM (""" + KEYWORD_TOKENS_SQL + """))
SELECT review_id, keyword, CAST(count(*) AS BIGINT) AS frequency FROM t GROUP BY 1, 2
"""

KEYWORD_ROWS_DEDUP_SQL = """
SELECT review_id, keyword, max(frequency) AS frequency FROM review_keywords GROUP BY 1, 2
"""

LEXICON_HITS_SQL = """
WITH lex AS (SELECT DISTINCT term, polarity FROM sentiment_lexicon)
SELECT l.term, l.polarity,
       CAST(count(r.review_id) AS BIGINT) AS reviews
FROM lex l LEFT JOIN reviews r ON contains(r.review_text, l.term)
GROUP BY 1, 2
"""

FULL_RELABEL_SQL = """
WITH l AS (""" + SENTIMENT_LABEL_SQL + """)
SELECT sentiment, CAST(count(*) AS BIGINT) AS cnt FROM l GROUP BY 1
"""

SENTIMENT_ENRICHMENT_SQL = """
WITH l AS (""" + SENTIMENT_LABEL_SQL + """)
SELECT coalesce(r.sentiment, l.sentiment) AS sentiment, CAST(count(*) AS BIGINT) AS cnt
FROM reviews r JOIN l ON r.review_id = l.review_id GROUP BY 1
"""

LABEL_UPSERT_MERGE_SQL = """
WITH l AS (""" + SENTIMENT_LABEL_SQL + """)
SELECT r.review_id, r.product_id, r.star_rating, r.review_text,
       coalesce(r.sentiment, l.sentiment) AS sentiment, r.review_date, r.helpful_cnt, r.collected_at
FROM reviews r JOIN l ON r.review_id = l.review_id
"""

STREAMING_ENRICH_SQL = """
SELECT review_id, sentiment FROM (""" + SENTIMENT_LABEL_SQL + """)
"""

LEXICON_TERM_IMPACT_SQL = """
WITH lex AS (SELECT DISTINCT term, polarity FROM sentiment_lexicon WHERE polarity IN ('positive', 'negative')),
hits AS (SELECT r.review_id, l.* FROM reviews r JOIN lex l ON contains(coalesce(r.review_text, ''), l.term)),
sums AS (SELECT review_id, count(*) FILTER (WHERE polarity = 'positive') AS p,
                count(*) FILTER (WHERE polarity = 'negative') AS n FROM hits GROUP BY 1),
cases AS (
  SELECT term, polarity, sign(p - n) AS now,
         sign(p - n - CASE polarity WHEN 'positive' THEN 1 ELSE -1 END) AS without
  FROM hits JOIN sums USING (review_id))
SELECT l.term, l.polarity, CAST(count(*) FILTER (WHERE now <> without) AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE now <> without AND without = 1) AS BIGINT) AS to_positive,
       CAST(count(*) FILTER (WHERE now <> without AND without = -1) AS BIGINT) AS to_negative,
       CAST(count(*) FILTER (WHERE now <> without AND without = 0) AS BIGINT) AS to_neutral
FROM lex l LEFT JOIN cases c ON l.term = c.term AND l.polarity = c.polarity GROUP BY 1, 2
"""
