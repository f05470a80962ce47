"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if v is None:
        return ("n", None)
    return ("s", str(v))


def as_bag(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def compare(spark_df, folder: str, sql: str, ordered: bool = False) -> tuple[bool, str]:
    cols, expected = duckdb_rows(folder, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return False, f"columns {spark_df.columns} != {cols}"
    g = [tuple(norm(x) for x in r) for r in got_rows] if ordered else as_bag(got_rows)
    e = [tuple(norm(x) for x in r) for r in expected] if ordered else as_bag(expected)
    if g == e:
        return True, f"{len(g)} rows"
    gs, es = set(g), set(e)
    return False, (f"spark {len(g)} rows, duckdb {len(e)} rows; only spark: {list(gs - es)[:3]}; "
                   f"only duckdb: {list(es - gs)[:3]}")
