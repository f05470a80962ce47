"""Similarity, clustering and graph queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revpulse.operators import analytics, similarity
from revpulse.sources.tables import read_tables


def near_duplicate_reviews(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    return similarity.near_duplicate_pairs(read_tables(spark, folder).reviews, threshold)


def syndicated_post_clusters(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    return similarity.syndicated_clusters(read_tables(spark, folder).reviews, threshold)


def keyword_textrank(spark: SparkSession, folder: str, min_weight: int = 5) -> DataFrame:
    """PageRank over keywords linked by at least ``min_weight`` shared reviews."""
    t = read_tables(spark, folder)
    pairs = analytics.keyword_cooccurrence(t.review_keywords, t.reviews, min_weight)
    edges = pairs.select("keyword_a", "keyword_b", "reviews") \
        .toDF("a", "b", "w")
    return similarity.weighted_pagerank(edges)
