"""CSV folders round-trip any table exactly, awkward strings included."""

import datetime as dt
import os

from revpulse.plans import jobs
from revpulse.sources.csv import read_csv

# Made-up values chosen to stress quoting: separators, quotes, new lines,
# padding, an empty string next to a NULL, Hangul and emoji.
ROWS = [
    ("a,b", 1, 1.5, dt.date(2025, 1, 2), True),
    ('say "hi"', -2, None, None, False),
    ("line1\nline2", None, 0.0, dt.date(1999, 12, 31), None),
    ("  padded  ", 0, 2.25, dt.date(2025, 1, 1), True),
    ("", 3, 1e-3, dt.date(2025, 6, 30), False),
    (None, 4, 3.0, dt.date(2025, 6, 30), True),
    ("소음 😀 ﻿끝", 5, 7.0, dt.date(2024, 2, 29), False),
]
SCHEMA = "s string, n bigint, x double, d date, b boolean"


def test_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(scratch, "t.csv")
    assert jobs.csv_export(df, path).first().rows == len(ROWS)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    for part in os.listdir(path):
        if part.endswith(".csv"):
            with open(os.path.join(path, part), "rb") as fh:
                assert fh.read(3) == b"\xef\xbb\xbf"


def test_a_second_export_replaces_the_first(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    jobs.csv_export(spark.createDataFrame([("old",), ("older",)], "s string"), path)
    new = spark.createDataFrame([("new",)], "s string")
    jobs.csv_export(new, path)
    assert [r.s for r in read_csv(spark, path, new.schema).collect()] == ["new"]
    kept, = [n for n in os.listdir(scratch) if ".until-" in n]
    assert read_csv(spark, os.path.join(scratch, kept), new.schema).count() == 2
