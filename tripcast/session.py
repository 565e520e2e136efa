"""Session settings and the shared working folder.

Jobs that persist intermediate results (checkpoints, keyed tables, written
reports, saved model searches) put them under the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; only a local-mode session without it falls back to a folder under
the system temp directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Session setting holding the work folder chosen when no checkpoint folder is configured.
WORK_KEY = "tripcast.work.dir"


def build_session(app: str = "tripcast", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session, then the folder of an
    RDD checkpoint directory already set on the context. When neither is
    set, a local-mode session uses a per-user folder under the temp
    directory (recorded under ``WORK_KEY``); any other session fails,
    because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = (spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
            or spark.conf.get(WORK_KEY, None))
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rstrip("/").rsplit("/", 1)[0] if _looks_generated(current) else current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder on shared storage")
        # One folder per machine user, so saved model searches are found again by later
        # local sessions; every job still writes into its own fresh subfolder.
        root = os.path.join(tempfile.gettempdir(), f"tripcast-work-{os.getuid()}")
        os.makedirs(root, exist_ok=True)
        spark.conf.set(WORK_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def _looks_generated(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder to the given path.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    return len(tail) == 36 and tail.count("-") == 4


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one job's output."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
