"""Session defaults and the output folders that jobs write to.

Jobs that write (stream sinks, checkpoints, JSON and text exports, staged tables) put their files
under a *work root*.  The root is the folder the cluster names in ``spark.checkpoint.dir``: on a
cluster it must be shared storage that survives the loss of any executor.  Only a local-mode
session without that setting gets a fresh temporary folder, so that tests and notebooks run
without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so that timestamps print and group in UTC.

    Every date the jobs derive is computed from epoch values and does not depend on this
    setting; it only makes displayed and collected timestamps agree with the data.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder, which is then set as
    the session's checkpoint folder.  Any other session without it is an error, because a
    machine-local folder is not visible to every executor of a cluster.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a shared folder: jobs write their outputs under it"
        )
    root = tempfile.mkdtemp(prefix="logflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder: the work root."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = work_root(spark)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the work root; Spark writers create it."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
