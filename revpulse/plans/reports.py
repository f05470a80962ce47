"""Report queries over a folder of stored and lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revpulse.operators import reports as ops
from revpulse.operators import text as text_ops
from revpulse.sources.tables import read_tables


def sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sentiment_counts(read_tables(spark, folder).reviews)


def rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.rating_trend(t.reviews, t.products)


def sentiment_share(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.sentiment_share(t.reviews, t.products)


def top_negative_keywords(spark: SparkSession, folder: str, top_n: int = 20) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.top_negative_keywords(t.review_keywords, t.reviews, top_n)


def weekly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return ops.weekly_volume(read_tables(spark, folder).reviews)


def issue_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.issue_monthly_counts(t.review_keywords, t.reviews, t.watch_terms)


def issue_spikes(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.issue_spikes(t.review_keywords, t.reviews, t.watch_terms)


def issue_spikes_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.issue_spikes_by_category(t.review_keywords, t.reviews, t.products, t.watch_terms)


def issue_spike_backtest(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.issue_spike_backtest(t.review_keywords, t.reviews, t.watch_terms)


def run_summary(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.run_summary(t.reviews, t.review_keywords, as_of)


def weekly_digest(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return ops.digest_message(run_summary(spark, folder, as_of))


def review_facts(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.review_facts(t.reviews, t.products)


def keyword_facts(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.keyword_facts(t.review_keywords, t.reviews, t.products)


def sentiment_label(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return text_ops.sentiment_label(t.reviews, t.sentiment_lexicon)


def keyword_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return text_ops.keyword_tokens(read_tables(spark, folder).reviews)


def keyword_nouns(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return text_ops.keyword_nouns(t.reviews, t.noun_dict)


def keyword_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return text_ops.keyword_frequency(read_tables(spark, folder).reviews)


def keyword_rows_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return text_ops.keyword_rows_dedup(read_tables(spark, folder).review_keywords)


def lexicon_hits(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return text_ops.lexicon_hits(t.reviews, t.sentiment_lexicon)


def brand_term_exposure(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.brand_term_exposure(t.review_keywords, t.reviews, t.products, t.watch_terms)
