"""Queries that watch the collection, over a folder of stored and landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revpulse.operators import monitoring as ops
from revpulse.operators import text
from revpulse.sources.tables import read_tables


def review_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.review_bursts(read_tables(spark, folder).reviews)


def collection_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.collection_gaps(t.search_pages, t.search_targets)


def store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.store_reconciliation(t.search_pages, t.search_targets, t.reviews)


def spike_attribution(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.spike_attribution(t.review_keywords, t.reviews, t.products, t.watch_terms)


def category_label_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ops.category_label_forecast(t.reviews, t.products)


def lexicon_term_impact(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return text.lexicon_term_impact(t.reviews, t.sentiment_lexicon)
