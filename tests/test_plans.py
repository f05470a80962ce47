"""Physical plan shapes the design relies on."""

import os
import re

import pytest

from revpulse.plans import analytics, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("query", [
    reports.sentiment_label, reports.keyword_frequency, reports.rating_trend, reports.issue_spikes,
    reports.run_summary, analytics.product_scorecard, analytics.collection_lag,
    reports.keyword_nouns, reports.brand_term_exposure,
])
def test_no_python_or_nested_loops(spark, folder, query):
    p = plan(query(spark, folder))
    assert "EvalPython" not in p and "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_spike_check_scans_keywords_once(spark, folder):
    import pyspark.sql.functions as F
    p = plan(reports.issue_spikes(spark, folder))
    assert len(re.findall(r"FileScan parquet[^\n]*review_keywords", p)) == 1
    # a longer watch list changes nothing in the plan's shape
    from revpulse.operators import reports as ops
    from revpulse.sources.tables import read_tables
    t = read_tables(spark, folder)
    many = t.watch_terms.unionByName(t.watch_terms.select((F.col("term_rank") + 100).alias("term_rank"),
                                                         F.concat("term", F.lit("x")).alias("term")))
    p2 = plan(ops.issue_spikes(t.review_keywords, t.reviews, many))
    assert len(re.findall(r"FileScan parquet[^\n]*review_keywords", p2)) == 1


def test_filters_and_columns_reach_the_scan(spark, folder):
    p = plan(reports.top_negative_keywords(spark, folder))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(sentiment,negative\)", p)
    assert "ReadSchema: struct<review_id:string,sentiment:string>" in p
    assert "ReadSchema: struct<review_id:string,keyword:string>" in p


def test_keyword_dedup_adds_no_shuffle(spark, folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(reports.top_negative_keywords(spark, folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # two exchanges feed the join on review_id, one the keyword aggregate
    assert p.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize("query", [analytics.negative_keyword_lift, analytics.emerging_keywords,
                                   analytics.approx_keyword_heavy_hitters, reports.weekly_digest])
def test_one_row_values_are_subqueries(spark, folder, query):
    p = plan(query(spark, folder))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_counting_keywords_inside_reviews_needs_no_shuffle(spark, folder):
    assert "Exchange" not in plan(reports.keyword_frequency(spark, folder))


def test_keyword_facts_shuffle_the_keyword_table_once(spark, folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(reports.keyword_facts(spark, folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # keywords and reviews meet on review_id, their rows and products on product_id
    assert p.count("Exchange hashpartitioning") == 4


@pytest.mark.parametrize("report", ["keyword_rows", "keyword_facts"])
def test_tasks_of_keyword_joins_rise_with_the_keyword_rows(spark, report):
    from revpulse.operators import reports as ops
    keywords = spark.range(2_400_000).selectExpr("string(id) review_id", "'소음' keyword", "1L frequency")
    reviews = spark.createDataFrame([], "review_id string, product_id string, sentiment string, review_date date")
    products = spark.createDataFrame([], "product_id string, brand string, category string")
    p = plan(getattr(ops, report)(keywords, reviews, *[products] * (report == "keyword_facts")))
    assert re.search(r"hashpartitioning\(review_id#\d+, 10\)", p)
