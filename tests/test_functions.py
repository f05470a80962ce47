"""Column expressions: markup, trimming, dates, week labels and rounding."""

import datetime as dt

from pyspark.sql import functions as F

from revpulse.functions import (
    format_increase,
    parse_postdate,
    round_ratio_half_up,
    strip_markup,
    trim_unicode,
    week_label,
)


def test_strip_markup(spark):
    rows = [("<b>소음</b> 후기",), ("&lt;b&gt;",), ("a &amp;lt; b",), ("cut &amp",), ("x < y",),
            ("&quot;q&quot; &#39;s&apos;",), (None,), ("<b></b>",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(strip_markup("s")).collect()]
    assert got == ["소음 후기", "<b>", "a &lt; b", "cut &", "x < y", '"q" \'s\'', None, ""]


def test_trim_unicode(spark):
    df = spark.createDataFrame([("\t  a b　\n",), (" x\u001c",), ("   ",)], "s string")
    assert [r[0] for r in df.select(trim_unicode("s")).collect()] == ["a b", "x", ""]


def test_parse_postdate(spark):
    df = spark.createDataFrame([("20250102",), ("20241341",), ("2024-03-05",), ("0",), ("오늘",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_postdate("s")).collect()]
    assert got == [dt.date(2025, 1, 2), None, None, None, None, None]


def test_week_labels_follow_monday_weeks(spark):
    days = [dt.date(2024, 12, 29), dt.date(2024, 12, 30), dt.date(2025, 1, 1), dt.date(2025, 1, 5),
            dt.date(2025, 1, 6), dt.date(2023, 1, 1), dt.date(2023, 1, 2)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(week_label("d")).collect()]
    assert got == [d.strftime("%Y-W%W") for d in days]


def test_rounding(spark):
    df = spark.createDataFrame([(23, 40), (1, 8), (5, 2), (0, 3), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio_half_up(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [0.58, 0.13, 2.5, 0.0, None]
    inc = spark.createDataFrame([(3, 2), (13, 8), (15, 8), (4, 2)], "a long, b long")
    assert [r[0] for r in inc.select(format_increase(F.col("a"), F.col("b"))).collect()] == \
        ["+50%", "+62%", "+88%", "+100%"]
