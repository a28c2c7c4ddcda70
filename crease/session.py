"""Session construction and the shared scratch location.

Jobs that must cut lineage (checkpoints) or stage tables write under the
folder named by ``spark.checkpoint.dir``.  On a cluster that setting names a
shared file system; it is only filled in here when it is unset, which is the
case for local sessions such as those of the test suite.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for the ingest timestamps,
# adaptive execution for runtime re-planning and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "crease", extra_conf: dict | None = None) -> SparkSession:
    """Return a session with the library's defaults applied.

    ``master`` and ``shuffle_partitions`` are only set when given, so a
    cluster submission keeps the values of its own configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


class CheckpointDirMissing(RuntimeError):
    """A cluster session has no shared ``spark.checkpoint.dir``."""


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    A configured ``spark.checkpoint.dir`` always wins.  Only a local-mode
    session without one gets a fresh private folder; on a cluster a folder
    on one machine would be invisible to the executors, so the job fails
    and asks for a shared one instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise CheckpointDirMissing(
                "set spark.checkpoint.dir to a folder on a file system shared by the cluster")
        configured = tempfile.mkdtemp(prefix="crease-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its URI names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint location.

    Each call returns a path that did not exist before, so a job never
    overwrites files of another run.
    """
    return os.path.join(_scratch_base(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def _scratch_base(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return base.rstrip("/")


def write_and_free(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` as Parquet and free its shuffle files at once, not when the driver happens to collect garbage."""
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, None)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, partitionBy=list(partition_by) or None)
    finally:
        conf.unset(_FREE_SHUFFLES) if before is None else conf.set(_FREE_SHUFFLES, before)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created under the checkpoint location.

    Only paths handed out by :func:`scratch_dir` qualify; anything outside
    the checkpoint location is refused.
    """
    base = _scratch_base(spark)
    if not path.startswith(base + "/"):
        raise ValueError(f"refusing to delete {path}: not a scratch folder of this session")
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
