"""Session settings and the shared work folder.

Jobs that write (new table versions, staged batches, quarantines, offset commits)
put their files under the folder the cluster names in ``spark.checkpoint.dir``, so
every executor sees them and a lost executor's work can be redone. A local session
without that setting gets a private folder, which is only meant for tests and
single-machine runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tidemark", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared work folder: the session's checkpoint folder.

    When the session has none, a local session gets a private folder; a cluster
    session must name one in ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the work folder."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A fresh catalog identifier."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def limit_arrow_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Spark hand at most ``rows`` rows at once to Python, unless the session asks for fewer already.

    Executors hold a batch several times outside the heap: as Arrow columns, as the stream sent
    to Python, and there again. With whole texts in the rows, Spark's 10,000 make that hundreds
    of megabytes. The setting stays for the session, because Spark reads it when a result is computed.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, str(rows))


def limit_listing_tasks(spark: SparkSession) -> None:
    """Let Spark list the folders of a table with a few tasks per core, unless the session asks for fewer already.

    By default it starts a task for every folder, which takes longer than to list one. The setting
    stays for the session, because Spark lists folders when a result is computed.
    """
    setting, tasks = "spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(setting)) > tasks:
        spark.conf.set(setting, str(tasks))
