"""Spark session settings for the reports, and the shared folder for outputs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime join choice,
# partition coalescing, skewed-partition splitting), UTC session time and
# Arrow for the few pandas hand-offs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "orderlens",
    shuffle_partitions: int | None = None,
    conf: dict | None = None,
) -> SparkSession:
    """Get or create a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, checkpoints and stream state below it, so that
    any executor and a restarted driver can reach them. A cluster must set
    it. In local mode, where every executor runs on this machine, an unset
    folder is replaced by a new temporary one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="orderlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_job_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder ``<shared root>/<name>-<random id>``."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def source_job_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the shared root that job ``name`` keeps for the files at ``source``.

    Every process gets the same folder, so a job resumes where another one
    stopped. The folder is told by the oldest of the files: files that arrive
    later leave it as it is, while a table written anew starts from nothing.
    """
    files = spark.read.format("binaryFile").load(source).select("modificationTime", "path")
    oldest = files.orderBy("modificationTime", "path").first()
    key = hashlib.sha256(f"{source} {oldest and tuple(oldest)}".encode()).hexdigest()
    return f"{shared_root(spark)}/{name}-{key[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared checkpoint folder, cutting its lineage.

    The frame is persisted while the checkpoint is written, since writing
    it would otherwise compute it a second time.
    """
    shared_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
