"""Watching the collection, on small made-up tables and against facts that must hold on any data."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from revpulse.operators import analytics, monitoring, text
from revpulse.plans import jobs
from revpulse.sources.tables import read_tables


def day(n):
    return dt.datetime(2025, 1, 6, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)  # a Monday


def test_bursts_count_empty_weeks_and_ignore_later_ones(spark):
    rows = [("p", day(0)), ("p", day(6)), ("p", day(21))] + [("p", day(28 + k % 7)) for k in range(9)] + [("q", day(3))]
    found = lambda rows: {tuple(r)[:2]: tuple(r)[2:] for r in monitoring.review_bursts(
        spark.createDataFrame(rows, "product_id string, collected_at timestamp")).collect()}
    got = found(rows)
    weeks = [day(7 * k).date() for k in range(5)]
    assert got[("p", weeks[0])] == (2, None, None) and got[("q", weeks[0])] == (1, None, None)
    assert got[("p", weeks[3])] == (1, pytest.approx(2 / 3), pytest.approx(1 / 3))  # 2, 0, 0 before; deviation below 1
    assert got[("p", weeks[4])] == (9, 0.75, pytest.approx(8.25))
    assert len(got) == 4
    assert found([r for r in rows if r[1] < day(28)]) == {k: v for k, v in got.items() if k[1] < weeks[4]}


def test_attribution_takes_the_fewest_members_that_explain_half(spark):
    """In March the term has 10 rows more: p1 +6, p2 +3, an orphan +3, p3 -2."""
    counts = {("p1", 2): 1, ("p1", 3): 7, ("p2", 3): 3, ("gone", 3): 3, ("p3", 2): 3, ("p3", 3): 1, ("p1", 1): 50}
    reviews, keywords = [], []
    for (product, month), n in counts.items():
        for k in range(n):
            reviews.append((f"{product}-{month}-{k}", product, dt.date(2025, month, 1 + k % 28)))
            keywords += [(reviews[-1][0], "noise가"), (reviews[-1][0], "noise가")]
    args = [spark.createDataFrame(keywords, "review_id string, keyword string"),
            spark.createDataFrame(reviews, "review_id string, product_id string, review_date date"),
            spark.createDataFrame([("p1", None), ("p2", "b"), ("p3", None)], "product_id string, category string"),
            spark.createDataFrame([(0, "Noise"), (1, "quiet")], "term_rank long, term string")]
    rows = sorted(map(tuple, monitoring.spike_attribution(*args).collect()), key=str)
    assert rows == [("Noise", "category", None, 11, 4, 7, 0.7), ("Noise", "product", "p1", 7, 1, 6, 0.6)]
    assert monitoring.spike_attribution(*args, ratio=4.0).count() == 0


def test_forecast_knows_only_earlier_months_and_its_interval_holds(spark):
    t = read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    made = {(r.category, r.year_month): tuple(r)[2:] for r in
            monitoring.category_label_forecast(t.reviews, t.products).collect()}
    actual = {}
    for r in analytics.category_sentiment_monthly(t.reviews, t.products).where("neg_share is not null").collect():
        actual.setdefault(r.category, {})[r.year_month] = r.neg_share
    errors, naive, inside = [], [], []
    for category, months in actual.items():
        names = sorted(months)
        for last, month in zip(names, names[1:]):
            forecast, low, high = made.pop((category, month))
            assert 0 <= low <= forecast <= high <= 1
            errors.append((forecast - months[month]) ** 2)
            naive.append((months[last] - months[month]) ** 2)
            inside.append(low <= months[month] <= high)
    assert {c for c, _ in made} == set(actual) and len({m for _, m in made}) == 1  # what is left is the month to come
    assert len(inside) >= 100 and 0.65 <= sum(inside) / len(inside) <= 0.95 and sum(errors) < sum(naive)

    changed = t.reviews.withColumn("sentiment", F.when(F.col("review_date") >= "2025-06-01", "negative").otherwise(F.col("sentiment")))
    again = {(r.category, r.year_month): tuple(r)[2:] for r in
             monitoring.category_label_forecast(changed, t.products).where("year_month <= '2025-06'").collect()}
    before = {(r.category, r.year_month): tuple(r)[2:] for r in
              monitoring.category_label_forecast(t.reviews, t.products).where("year_month <= '2025-06'").collect()}
    assert before and all(again[k] == pytest.approx(v) for k, v in before.items())


def test_nothing_is_missing_after_collecting(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = read_tables(spark, folder)
    store = jobs.store_from_folder(spark, folder)
    report = lambda: {tuple(map(str, r)) for r in
                      monitoring.store_reconciliation(t.search_pages, t.search_targets, store.read("reviews")).collect()}
    before = report()
    jobs.crawl_collect(store, t.search_pages, t.search_targets)
    assert report() == {r for r in before if r[1] != "missing"} != before


def test_term_impact_on_hand_worked_reviews(spark):
    reviews = spark.createDataFrame([("good fast",), ("good bad",), ("bad",), ("good",), (None,)], "review_text string")
    lexicon = spark.createDataFrame([("good", "positive"), ("fast", "positive"), ("bad", "negative"), ("bad", "negative"),
                                     ("odd", "negative"), ("odd", "other")], "term string, polarity string")
    rows = {r.term: tuple(r)[2:] for r in text.lexicon_term_impact(reviews, lexicon).collect()}
    assert rows == {"good": (2, 0, 1, 1), "fast": (0, 0, 0, 0), "bad": (2, 1, 0, 1), "odd": (0, 0, 0, 0)}
