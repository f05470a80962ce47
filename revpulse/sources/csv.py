"""CSV folders for dashboard tools."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"

# Writer options: header row, quotes only where needed with a doubled quote
# inside, NULL as an empty field, white space kept, ISO dates.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as the CSV folder at ``path``, replacing earlier output; return its rows.

    The first header name carries a U+FEFF prefix, so every part file starts
    with the UTF-8 byte order mark.  Rows are counted while they are written.
    The new folder is complete before it takes the place of the earlier one, which is
    kept beside it as ``<path>.until-<UTC time>``; nothing is deleted.
    """
    path = path.rstrip("/")
    first = df.columns[0]
    out = df.withColumnRenamed(first, BOM + first)
    obs = Observation("csv_rows")
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    fresh = f"{path}.new-{uuid.uuid4().hex}"
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(fresh)
    put_in_place(df.sparkSession, fresh, path)
    return int(obs.get["rows"])


def put_in_place(spark: SparkSession, fresh: str, path: str) -> None:
    """Give the folder ``fresh`` the name ``path``; an earlier folder of that name gets a dated one."""
    name = spark._jvm.org.apache.hadoop.fs.Path
    files = name(path).getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(name(path)):
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        if not files.rename(name(path), name(f"{path}.until-{stamp}")):
            raise OSError(f"cannot move the earlier {path}")
    if not files.rename(name(fresh), name(path)):
        raise OSError(f"cannot move {fresh} to {path}")


# Stand-in for a quoted empty field while reading, so that an empty string
# (written as "") and NULL (written as nothing) stay apart.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with its schema.

    Empty strings and NULLs come back as they were written.
    """
    df = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
          .option("emptyValue", _EMPTY_MARK).schema(schema).csv(path))
    strings = {f.name for f in schema.fields if f.dataType.typeName() == "string"}
    return df.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                       if c in strings else F.col(c) for c in df.columns])
