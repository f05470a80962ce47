"""Fixed schemas of the stored tables, lookup tables and landed responses."""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("created_at", T.DateType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("star_rating", T.IntegerType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("review_date", T.DateType()),
    T.StructField("helpful_cnt", T.LongType()),
    T.StructField("collected_at", T.TimestampType()),
])

REVIEW_KEYWORDS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("frequency", T.LongType()),
])

SEARCH_ITEM = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("postdate", T.StringType()),
    T.StructField("bloggername", T.StringType()),
])

SEARCH_PAGES = T.StructType([
    T.StructField("run_at", T.TimestampType()),
    T.StructField("target_rank", T.LongType()),
    T.StructField("page_start", T.IntegerType()),
    T.StructField("display", T.IntegerType()),
    T.StructField("total", T.LongType()),
    T.StructField("items", T.ArrayType(SEARCH_ITEM)),
])

SEARCH_TARGETS = T.StructType([
    T.StructField("target_rank", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("query", T.StringType()),
])

WATCH_TERMS = T.StructType([
    T.StructField("term_rank", T.LongType()),
    T.StructField("term", T.StringType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("polarity", T.StringType()),
])

NOUN_DICT = T.StructType([T.StructField("noun", T.StringType())])

# Stored tables: the three the jobs keep, with the defaults a writer gets
# when it omits a column.  An explicit NULL is never replaced.
STORED = {
    "products": PRODUCTS,
    "reviews": REVIEWS,
    "review_keywords": REVIEW_KEYWORDS,
}

TABLES = {
    **STORED,
    "search_pages": SEARCH_PAGES,
    "search_targets": SEARCH_TARGETS,
    "watch_terms": WATCH_TERMS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "noun_dict": NOUN_DICT,
}
