"""Intermediate tables in the shared folder that the cluster names for checkpoints."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, Token

from pyspark.sql import DataFrame, SparkSession

from revpulse.session import checkpoint_dir, ship_package

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder and read it back.

    It cuts the lineage, so a lost executor costs only the tasks it ran, and
    what later steps read no longer depends on how rows were split into tasks.
    Within a ``Scratch`` block the table lasts as long as that.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    if _current.get():
        _current.get().tables[name] = [*_current.get().tables.get(name, []), path]
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")  # once the table is written, nothing needs the shuffle files behind it
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Removes the tables that a job stores within its ``with`` block, at the end or by ``drop``.

    What the job returns is written by ``keep`` and stays.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.tables: dict[str, list[str]] = {}

    def __enter__(self) -> Scratch:
        self._outer = _current.set(self)
        return self

    def __exit__(self, *error: object) -> None:
        _current.reset(self._outer)
        self.drop(*list(self.tables))

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Store what outlives the block."""
        inside = _current.set(None if self._outer.old_value is Token.MISSING else self._outer.old_value)
        try:
            return stored(df, name)
        finally:
            _current.reset(inside)

    def drop(self, *names: str) -> None:
        """Remove the tables stored under these names since the block began."""
        for path in (path for name in names for path in self.tables.pop(name)):
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


_current: ContextVar[Scratch | None] = ContextVar("scratch", default=None)


def in_arrow(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this package at hand on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


@contextmanager
def one_row_batches(spark: SparkSession) -> Iterator[None]:
    """Tables stored meanwhile send rows to Python one by one, so that a task holds one large row at a time."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, "1")
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)
