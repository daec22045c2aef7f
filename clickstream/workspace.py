"""Shared working folders for jobs that write tables.

Jobs that publish a table, or cut a plan's lineage, write under the folder the cluster names
in ``spark.checkpoint.dir`` -- a shared file system every executor and the driver can reach.
Only in local mode, where no folder is configured, a fresh temporary folder is used.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs that write tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickstream-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage with a reliable checkpoint (written to the checkpoint folder)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs now.

    Spark deletes them once the JVM has collected the job's plan.  On a driver with memory to spare that can take half an hour,
    in which repeated loads would fill the disks.
    """
    spark.sparkContext._jvm.java.lang.System.gc()
