"""Spark session helpers: sane defaults and the shared work folder.

Jobs never invent machine-local scratch space on a cluster.  Every file a job
writes for its own use (checkpoints, intermediate tables, default output
folders) goes under the folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a fresh temporary folder,
which is what tests and laptops need.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "tierline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ``master`` is only set when given: on a cluster the launcher decides it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the value of ``spark.checkpoint.dir`` itself, the same in every
    session, so that a later run finds what an earlier one wrote.  (Spark's own
    checkpoints go to a folder of each session below it.)  A local session
    without the setting gets a fresh temporary folder; a cluster session without
    it is a configuration error.
    """
    sc = spark.sparkContext
    named = sc.getConf().get("spark.checkpoint.dir", None)
    if named:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(named)
        return named.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) so checkpoints and outputs survive executor loss")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierline-"))
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, "extracts")``."""
    return "/".join([shared_dir(spark), "tierline", *parts])


def dataset_path(spark: SparkSession, root: str, *parts: str) -> str:
    """Default output folder of jobs over the tables under ``root``.

    Keyed by the input folder so runs over different inputs never share
    extracts, checkpoints or run records.
    """
    key = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return work_path(spark, f"data-{key}", *parts)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def local_fs_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can read local outputs."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def stored(df, name: str, *order: str):
    """``df`` written once under the shared folder, for many readers that each want a part of it.

    Rows are sorted by the columns ``order`` in each file, so that a filter on these skips the others.
    """
    path = fresh_path(df.sparkSession, name)
    df.sortWithinPartitions(*order).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df):
    """``df.checkpoint()`` into the shared folder, making sure the folder is set."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
