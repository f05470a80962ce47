"""Jobs run over a folder of tables, each in a fresh store of its own.

The folder's tables become the store's first snapshot by reference; all
writes go to new folders under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revpulse.operators import reports
from revpulse.plans import jobs
from revpulse.sources.tables import read_tables


def schema_init(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.schema_init(jobs.store_from_folder(spark, folder))


def crawl_collect(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    t = read_tables(spark, folder)
    store = jobs.store_from_folder(spark, folder)
    return jobs.crawl_collect(store, t.search_pages, t.search_targets, run_date).stats


def product_register(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    return jobs.product_register(jobs.store_from_folder(spark, folder), read_tables(spark, folder).search_targets,
                                 run_date)


def review_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """The reviews that a run over all landed pages has stored."""
    t = read_tables(spark, folder)
    return jobs.crawl_collect(jobs.store_from_folder(spark, folder), t.search_pages, t.search_targets).new_reviews


def landing_validation(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.landing_validation(jobs.store_from_folder(spark, folder), read_tables(spark, folder).search_pages)


def issue_spike_check(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.issue_spike_check(jobs.store_from_folder(spark, folder), read_tables(spark, folder).watch_terms)


def sentiment_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    store = jobs.store_from_folder(spark, folder)
    return jobs.sentiment_enrichment(store, t.sentiment_lexicon).counts


def full_relabel(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return jobs.full_relabel(jobs.store_from_folder(spark, folder), t.sentiment_lexicon)


def label_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return jobs.label_upsert_merge(jobs.store_from_folder(spark, folder), t.sentiment_lexicon)


def keyword_rows_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.keyword_rows_dedup(jobs.store_from_folder(spark, folder))


def csv_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    t = read_tables(spark, folder)
    out = out_dir or jobs.new_workspace(spark, "csv")
    return jobs.csv_export(reports.review_facts(t.reviews, t.products), f"{out}/review_facts.csv")


def dashboard_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or jobs.new_workspace(spark, "export")
    return jobs.dashboard_export(jobs.store_from_folder(spark, folder), out)


def weekly_review_run(spark: SparkSession, folder: str, out_dir: str | None = None,
                      as_of=None) -> DataFrame:
    t = read_tables(spark, folder)
    store = jobs.store_from_folder(spark, folder)
    out = out_dir or jobs.new_workspace(spark, "weekly")
    return jobs.weekly_review_run(store, t.search_pages, t.search_targets, t.sentiment_lexicon,
                                  t.watch_terms, out, as_of)


def report_suite(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    t = read_tables(spark, folder)
    out = out_dir or jobs.new_workspace(spark, "reports")
    return jobs.report_suite(jobs.store_from_folder(spark, folder), t.watch_terms, out)


def rating_trend_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.rating_trend_incremental(jobs.store_from_folder(spark, folder))


def review_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.review_backfill(jobs.store_from_folder(spark, folder), read_tables(spark, folder).search_pages)


def product_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.product_cleanup(jobs.store_from_folder(spark, folder))


def dashboard_change_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """What a dashboard that has the stored reviews needs after collecting and labelling the landed pages."""
    t = read_tables(spark, folder)
    store = jobs.store_from_folder(spark, folder)
    out = out_dir or jobs.new_workspace(spark, "changes")
    jobs.dashboard_change_export(store, out)
    jobs.crawl_collect(store, t.search_pages, t.search_targets)
    jobs.full_relabel(store, t.sentiment_lexicon)
    return jobs.dashboard_change_export(store, out)
