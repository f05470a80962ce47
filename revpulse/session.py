"""Spark session settings the operators rely on."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings every job wants: UTC session time, adaptive execution with skew
# handling (one product holds a large share of all reviews) and Arrow for
# the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "revpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above and ``conf`` on top."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sized_conf(input_bytes: int, split_bytes: int = 256 << 20,
               max_partitions: int = 100_000) -> dict[str, str]:
    """Scan and shuffle settings for a job reading ``input_bytes`` of Parquet.

    Scans split files into ``split_bytes`` pieces.  The shuffle starts with
    about one partition per split (at least 200, at most ``max_partitions``)
    and adaptive execution coalesces them to half a split each, so small
    shuffles end up with few tasks.  Inputs beyond ``max_partitions`` splits
    get larger slices, which spill to disk.  Pass the result as
    ``conf`` to :func:`build_session` or set it on a running session.
    """
    splits = -(-input_bytes // split_bytes)
    parts = min(max(200, splits), max_partitions)
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(split_bytes // 2),
    }


def tasks_for(df: DataFrame, rows_per_task: int = 250_000) -> int:
    """How many tasks to deal the rows of ``df`` to so that each sorts and groups a bounded number of them.

    Adaptive execution sizes tasks by compressed bytes.  Rows that compress well, such as
    keyword rows, take many times as much memory as that, so their number must be limited.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder;
    jobs that cut lineage or write intermediate tables put them here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach")
    return path.rstrip("/")


def ensure_checkpointing(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    path = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder and read it back.

    Like a checkpoint it cuts the lineage, but it is compressed, and the
    shuffle files behind it are removed once it is written.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Python functions that run in tasks import it there; a cluster need not
    have it installed.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{root.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(root.rglob("*.py")):
            out.write(path, path.relative_to(root.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)
