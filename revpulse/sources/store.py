"""Snapshot store for the tables the jobs keep.

Parquet files cannot be updated in place, and overwriting a path while
reading it loses the input.  Each table is therefore a list of immutable
segment folders, and a commit writes new segments first and then one small
manifest that names the segments of every table.  Readers use the newest
manifest, so they see all of a commit or none of it, across tables.  One
writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse import schemas
from revpulse.sources.tables import conform, empty_table, stored_defaults

_MANIFESTS = "_manifests"

# Columns each stored table's files are sorted by when written.
CLUSTER_BY = {"reviews": ["collected_at"], "review_keywords": ["review_id"]}


class _FileSystem:
    """The Hadoop file system of a path, as Spark itself reaches it."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._root = jvm.org.apache.hadoop.fs.Path(root)
        self._fs = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return self._fs.exists(self.path(p))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self.path(p))]

    def write_new(self, p: str, text: str) -> None:
        """Create a file that must not exist yet."""
        out = self._fs.create(self.path(p), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self.path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


class TableStore:
    """Stored ``products``, ``reviews`` and ``review_keywords`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark, self.root)

    def path_exists(self, path: str) -> bool:
        return self._fs.exists(path)

    # ---- snapshots -------------------------------------------------------
    def _manifest_dir(self) -> str:
        return f"{self.root}/{_MANIFESTS}"

    def version(self) -> int:
        names = [n for n in self._fs.list_names(self._manifest_dir())
                 if n.endswith(".json")]
        return max((int(n.split(".")[0]) for n in names), default=0)

    def snapshot(self) -> dict[str, list[str]]:
        v = self.version()
        if v == 0:
            return {}
        return json.loads(self._fs.read_text(f"{self._manifest_dir()}/{v:010d}.json"))

    def has(self, name: str) -> bool:
        return name in self.snapshot()

    def read(self, name: str, snapshot: dict[str, list[str]] | None = None) -> DataFrame:
        """The table as of the newest commit, conformed to its schema."""
        snap = self.snapshot() if snapshot is None else snapshot
        segments = snap.get(name)
        if not segments:
            if name not in schemas.TABLES:
                raise KeyError(f"table {name} is not in the store")
            return empty_table(self.spark, name)
        df = self.spark.read.parquet(*segments)
        return conform(df, schemas.TABLES[name]) if name in schemas.TABLES else df

    # ---- commits ---------------------------------------------------------
    def _write_segment(self, name: str, df: DataFrame) -> str:
        path = f"{self.root}/{name}/seg-{uuid.uuid4().hex}"
        if name in schemas.TABLES:
            df = conform(df, schemas.TABLES[name], stored_defaults().get(name))
        if name in CLUSTER_BY:
            # Rows sorted within each file keep Parquet row-group statistics
            # narrow, so filters on the column skip most row groups.
            df = df.sortWithinPartitions(*CLUSTER_BY[name])
        df.write.mode("errorifexists").parquet(path)
        return path

    def segments_matching(self, name: str, condition, snapshot: dict[str, list[str]] | None = None
                          ) -> list[str]:
        """Segments of a table holding at least one row that meets ``condition``.

        One job reads only the columns of the condition, which is pushed down
        to the files, and returns a number per matching segment.
        """
        snap = self.snapshot() if snapshot is None else snapshot
        segments = snap.get(name) or []
        if not segments:
            return []
        hits = [self.spark.read.parquet(seg).where(condition).select(F.lit(i).alias("segment"))
                for i, seg in enumerate(segments)]
        return [segments[r["segment"]] for r in reduce(DataFrame.union, hits).distinct().collect()]

    def commit(self, *, attach: dict[str, str] | None = None,
               append: dict[str, DataFrame] | None = None,
               replace: dict[str, DataFrame] | None = None,
               rewrite: dict[str, tuple[list[str], DataFrame]] | None = None) -> int:
        """Write segments, then publish them together in one new manifest.

        ``attach`` registers existing Parquet paths as a table's contents
        without copying; ``append`` adds rows; ``replace`` swaps a table's
        contents; ``rewrite`` swaps only the listed segments of a table for
        one new segment (copy-on-write of the part that changed).  Returns the
        new version number.
        """
        snap = {k: list(v) for k, v in self.snapshot().items()}
        for name, (old, df) in (rewrite or {}).items():
            kept = [seg for seg in snap.get(name, []) if seg not in set(old)]
            snap[name] = kept + [self._write_segment(name, df)]
        for name, path in (attach or {}).items():
            snap[name] = [path]
        for name, df in (replace or {}).items():
            snap[name] = [self._write_segment(name, df)]
        for name, df in (append or {}).items():
            snap.setdefault(name, []).append(self._write_segment(name, df))
        v = self.version() + 1
        self._fs.write_new(f"{self._manifest_dir()}/{v:010d}.json",
                           json.dumps(snap, ensure_ascii=False))
        return v

    def ensure_tables(self) -> list[str]:
        """Create absent stored tables empty; return the names created."""
        snap = self.snapshot()
        missing = [n for n in schemas.STORED if not snap.get(n)]
        if missing:
            self.commit(replace={n: empty_table(self.spark, n) for n in missing})
        return missing
