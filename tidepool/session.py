"""Spark session defaults and the shared work folder.

Jobs that write (text folders, quarantine tables, stream checkpoints) put
their files under the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a private folder of its own, since there every task runs on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

JOBS_DIR = "tidepool.jobs.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Local mode runs every task in the driver JVM; give it room.
    "spark.driver.memory": "8g",
}


def build_session(master: str | None = None, app_name: str = "tidepool",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The session time zone is UTC so that rendered times do not depend on the
    machine; window boundaries never depend on it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context).  A local-mode session without one is given a fresh folder,
    which is also registered as its checkpoint folder; on a cluster the
    setting is required, because a machine-local folder would not be shared
    between executors.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tidepool-")
    if not spark.sparkContext.getCheckpointDir():
        # DataFrame.checkpoint() writes under the context's checkpoint folder.
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """The path of a new folder for one run of ``job`` under the work root.

    Whatever is written there first creates it, on any file system.
    """
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, job: str) -> str:
    """The folder where a streaming job keeps its output and its position.

    With the session setting ``tidepool.jobs.dir`` it is the same on each
    call, so the job goes on where it stopped; otherwise it is a new one.
    """
    root = spark.conf.get(JOBS_DIR, None)
    return f"{root.rstrip('/')}/{job}" if root else run_folder(spark, job)
