"""Session helpers: recommended settings, the job decorator and the shared work folder."""

from __future__ import annotations

import functools
import math
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs rely on: UTC wall-clock arithmetic and adaptive execution,
# which coalesces small shuffles and splits skewed join partitions at runtime.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs assume (safe to call repeatedly)."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


# Shuffle sizing. Event logs repeat themselves, so Parquet packs them tightly: rows
# that a task sorts take about 32 times their bytes in the log's files, and 8 times
# those of the compressed shuffle. With 128 MiB of rows per task, no task's memory
# grows with the log. Adaptive execution joins small partitions up to the same size.
# Tasks that read files are held to it too: they keep what they deal out or count in
# memory, which is some 8 times the bytes they read, and spill it when memory is short.
TASK_BYTES = 128 * 1024 * 1024
PARQUET_EXPANSION = 32
SHUFFLE_EXPANSION = 8
SCAN_EXPANSION = 8
MAX_SHUFFLE_PARTITIONS = 200_000
SPARK_DEFAULT_SHUFFLE_PARTITIONS = "200"
# Holds the count set here, which tells it from one that the user set.
SIZED_CONF = "spark.paratime.sizedShufflePartitions"
ADVISORY_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SPLIT_CONF = "spark.sql.files.maxPartitionBytes"
EVENT_TABLE = "paradata.parquet"


def shuffle_partitions_for(input_bytes: int, parallelism: int) -> int:
    """Shuffle partitions for a log of ``input_bytes`` on-disk bytes: one per
    128 MiB of rows in memory, at least the cluster's parallelism, capped."""
    wanted = math.ceil(input_bytes * PARQUET_EXPANSION / TASK_BYTES)
    return max(parallelism, min(wanted, MAX_SHUFFLE_PARTITIONS))


def size_shuffle_partitions(spark: SparkSession, root: str) -> None:
    """On a cluster session, size the shuffle partitions from the event log's file
    bytes (read as file metadata only).

    A count the user set is raised where the log needs more, since tasks would
    hold ever more rows and spill; it is never lowered. A count set here for one
    log is replaced when a job reads another. File splits get a size to match, unless
    the user set one. Sessions that run in one process are left as they are.
    """
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        return
    if spark.conf.get(SPLIT_CONF, None) is None:
        spark.conf.set(SPLIT_CONF, str(TASK_BYTES // SCAN_EXPANSION))
    width = spark.conf.get("spark.sql.shuffle.partitions")
    own = width in (SPARK_DEFAULT_SHUFFLE_PARTITIONS, spark.conf.get(SIZED_CONF, None))
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(f"{root.rstrip('/')}/{EVENT_TABLE}")
        )
        total = files.agg(F.sum("length")).first()[0] or 0
    except AnalysisException:
        return
    wanted = shuffle_partitions_for(total, sc.defaultParallelism)
    if not own and wanted <= int(width):
        return
    spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
    spark.conf.set(SIZED_CONF, str(wanted))
    if spark.conf.get(ADVISORY_CONF, None) is None:
        spark.conf.set(ADVISORY_CONF, str(TASK_BYTES // SHUFFLE_EXPANSION))


def survey_job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a named job taking ``(spark, root)``: the recommended settings are
    applied before the job plans anything, so every job sees UTC and
    adaptive execution however the session was built, and a cluster session
    still at the default shuffle width gets one sized to the log."""

    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, *args, **kwargs) -> DataFrame:
        apply_recommended_conf(spark)
        size_shuffle_partitions(spark, root)
        return fn(spark, root, *args, **kwargs)

    return run


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and stored tables.

    Read from the running session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). A cluster session without one is an error, because a
    machine-local folder is not visible to every executor. A local-mode
    session runs every task on this machine, so there a fresh local folder is
    set when none is named.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach before running jobs that store tables"
            )
        root = tempfile.mkdtemp(prefix="paratime-local-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/paratime/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: tasks lost later reread the files instead of
    repeating the work, every reader sees the same rows, and a later run over
    the same paths never meets rows cached by an earlier one.
    """
    folder = new_work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
