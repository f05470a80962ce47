"""Learned-model queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revpulse.operators import learn
from revpulse.sources.tables import read_tables


def sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return learn.sentiment_classifier(read_tables(spark, folder).reviews)


def rating_predictor(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return learn.rating_predictor(t.reviews, t.products)


def topic_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    t = read_tables(spark, folder)
    return learn.topic_clusters(t.review_keywords, t.reviews, k)


def lexicon_expansion(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return learn.lexicon_expansion(t.reviews, t.sentiment_lexicon)
