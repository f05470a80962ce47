"""Streaming jobs run over a folder's tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revpulse.plans import jobs
from revpulse.sources.store import TableStore
from revpulse.sources.tables import read_tables
from revpulse.streaming import jobs as stream


def _stream_path(path: str) -> str:
    """A glob naming exactly one table file; file streams need a directory
    or a pattern, and the folder also holds other tables."""
    return f"{path[:-1]}[{path[-1]}]"


def _workspace(spark: SparkSession, label: str) -> tuple[str, TableStore]:
    root = jobs.new_workspace(spark, label)
    return root, TableStore(spark, f"{root}/store")


def landed_response_stream(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    root = jobs.new_workspace(spark, "landed")
    store = jobs.store_from_folder(spark, folder, f"{root}/store")
    return stream.landed_response_stream(spark, _stream_path(t.path("search_pages")), store, t.search_targets,
                                         f"{root}/checkpoint")


def streaming_enrich(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    root, store = _workspace(spark, "enrich")
    return stream.streaming_enrich(spark, _stream_path(t.path("reviews")), store, t.sentiment_lexicon,
                                   f"{root}/checkpoint")


def streaming_weekly_volume(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    root, store = _workspace(spark, "weekly-volume")
    return stream.streaming_weekly_volume(spark, _stream_path(t.path("reviews")), store, f"{root}/checkpoint")


def streaming_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    root, store = _workspace(spark, "label-counts")
    return stream.streaming_sentiment_counts(spark, _stream_path(t.path("reviews")), store, f"{root}/checkpoint")


def streaming_spike_monitor(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    root, store = _workspace(spark, "spikes")
    return stream.streaming_spike_monitor(spark, _stream_path(t.path("review_keywords")), t.reviews, t.watch_terms,
                                          store, f"{root}/checkpoint")


def weekly_review_stream(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    root = jobs.new_workspace(spark, "weekly-stream")
    store = jobs.store_from_folder(spark, folder, f"{root}/store")
    return stream.weekly_review_stream(spark, _stream_path(t.path("search_pages")), store, t.search_targets,
                                       t.sentiment_lexicon, t.watch_terms, f"{root}/exports", f"{root}/checkpoint")
