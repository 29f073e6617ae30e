"""Where jobs put the tables, sinks and checkpoints they create.

Jobs write under the cluster's shared checkpoint folder (spark.checkpoint.dir, or
the SparkContext's checkpoint directory), so every executor and a restarted
driver see the same files. Only a local session (local[...] master, e.g. in
tests) that names none gets a private temporary folder, registered as its
checkpoint directory; a cluster session without one is refused, since a
machine-local folder is not visible to the other machines.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from vesselflow.fs import remove_tree


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder. A folder named only in the
    spark.checkpoint.dir setting is registered with the SparkContext (so
    DataFrame.checkpoint() can use it); a local session without one gets a new
    temporary folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="vesselflow-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster (e.g. on HDFS or S3)")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


# Folders handed out in this process, which alone discard() may remove.
_handed_out: set[str] = set()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the shared root, for one run of a job. Jobs
    that return a table over the folder leave it in place; discard() frees it once the
    result has been used."""
    path = f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _handed_out.add(path)
    return path


def work_dirs() -> list[str]:
    """The folders handed out in this process and not discarded yet."""
    return sorted(_handed_out)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that new_work_dir() handed out in this process."""
    if path not in _handed_out:
        raise ValueError(f"{path} is no work folder of this process")
    remove_tree(spark, path)
    _handed_out.remove(path)
