"""Spike rule edges on hand-made keyword rows."""

import datetime as dt

from revpulse.operators import reports


def _case(spark, term, months):
    """Keyword rows for one term: ``months`` maps a month (or None) to rows."""
    reviews, kws, i = [], [], 0
    for ym, (n, keyword) in months.items():
        for _ in range(n):
            i += 1
            d = dt.date(int(ym[:4]), int(ym[5:]), 10) if ym else None
            reviews.append((f"r{i}", d))
            kws.append((f"r{i}", keyword, 1))
    r = spark.createDataFrame(reviews, "review_id string, review_date date") \
        .selectExpr("*", "'p' AS product_id")
    k = spark.createDataFrame(kws, "review_id string, keyword string, frequency bigint")
    w = spark.createDataFrame([(0, term)], "term_rank bigint, term string")
    return [tuple(x) for x in reports.issue_spikes(k, r, w).collect()]


def test_edges(spark):
    assert _case(spark, "소음", {"2024-12": (2, "소음"), "2025-01": (3, "소음")}) == [("소음", 3, 2, "+50%")]
    assert _case(spark, "소음", {"2024-12": (5, "소음"), "2025-01": (7, "소음")}) == []
    assert _case(spark, "소음", {"2024-12": (8, "소음"), "2025-01": (13, "소음")}) == [("소음", 13, 8, "+62%")]
    assert _case(spark, "소음", {"2025-01": (100, "소음")}) == []
    assert _case(spark, "소음", {"2024-09": (2, "소음"), "2025-01": (4, "소음이")}) == [("소음", 4, 2, "+100%")]
    assert _case(spark, "소음", {None: (1, "소음"), "2025-01": (5, "소음")}) == []
    assert _case(spark, "AS", {"2024-12": (1, "AS"), "2025-01": (2, "as센터")}) == [("AS", 2, 1, "+100%")]


def test_repeated_rows_count_once(spark):
    r = spark.createDataFrame([("a", dt.date(2024, 12, 1)), ("b", dt.date(2025, 1, 1)),
                               ("c", dt.date(2025, 1, 2))], "review_id string, review_date date") \
        .selectExpr("*", "'p' AS product_id")
    k = spark.createDataFrame([("a", "고장", 1), ("a", "고장", 1), ("b", "고장", 1), ("c", "고장", 1),
                               ("zz", "고장", 1)], "review_id string, keyword string, frequency bigint")
    w = spark.createDataFrame([(0, "고장")], "term_rank bigint, term string")
    assert [tuple(x) for x in reports.issue_spikes(k, r, w).collect()] == [("고장", 2, 1, "+100%")]
