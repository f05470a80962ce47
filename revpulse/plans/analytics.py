"""Analysis queries over a folder of stored and lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revpulse.operators import analytics as ops
from revpulse.operators import aspects
from revpulse.operators import review_search as search
from revpulse.sources.tables import read_tables


def category_sentiment_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.category_sentiment_monthly(t.reviews, t.products)


def product_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.product_scorecard(t.products, t.reviews, t.review_keywords)


def top_keywords_per_category(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.top_keywords_per_category(t.review_keywords, t.reviews, t.products, k)


def keyword_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.keyword_monthly_trend(t.review_keywords, t.reviews)


def negative_keyword_lift(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.negative_keyword_lift(t.review_keywords, t.reviews)


def keyword_cooccurrence(spark: SparkSession, folder: str, min_support: int = 50) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.keyword_cooccurrence(t.review_keywords, t.reviews, min_support)


def rolling_negative_share(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.rolling_negative_share(t.reviews, t.products)


def helpful_weighted_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.helpful_weighted_sentiment(t.reviews, t.products)


def orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.orphan_report(t.reviews, t.products, t.review_keywords)


def brand_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.brand_rating_summary(t.reviews, t.products)


def top_rated_products(spark: SparkSession, folder: str, min_rated: int = 20, k: int = 5) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.top_rated_products(t.reviews, t.products, min_rated, k)


def source_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.source_mix_monthly(t.reviews, t.products, t.search_targets)


def collection_lag(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.collection_lag(t.reviews, t.products)


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.approx_lag_quantiles(t.reviews, t.products)


def late_review_months(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.late_review_months(t.reviews, t.products)


def pending_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return ops.pending_backlog(read_tables(spark, folder).reviews)


def text_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return ops.text_anomalies(read_tables(spark, folder).reviews)


def exact_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.exact_duplicate_texts(read_tables(spark, folder).reviews)


def emerging_keywords(spark: SparkSession, folder: str, min_reviews: int = 5) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.emerging_keywords(t.review_keywords, t.reviews, min_reviews)


def label_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.label_drift(t.reviews, t.sentiment_lexicon)


def rating_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.rating_label_agreement(t.reviews, t.sentiment_lexicon)


def approx_keyword_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.keyword_heavy_hitters(t.review_keywords, t.reviews)


def sampled_review_audit(spark: SparkSession, folder: str, k: int = 100, seed: int = 7) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.sampled_review_audit(t.reviews, t.products, k, seed)


def review_script_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.review_script_mix(t.reviews, t.products)


def aspect_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return aspects.aspect_sentiment(t.reviews, t.products, t.noun_dict, t.sentiment_lexicon)


def review_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten reviews to read first for each search category with each watched term."""
    t = read_tables(spark, folder)
    return search.review_search(t.reviews, search.category_phrases(t.search_targets, t.watch_terms))
