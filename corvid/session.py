"""Session helpers: a tuned SparkSession and the shared work folder for job outputs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and coalesces
# or splits shuffle partitions at runtime, and skew-join handling splits hot keys.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "corvid", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults.

    ``master`` is left to the launcher (spark-submit) unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster it must be set: job outputs and lineage cuts have to land on storage
    every executor can reach. Only a local-mode session without one gets a fresh
    temporary folder of its own.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
            path = tempfile.mkdtemp(prefix="corvid-checkpoints-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    return path


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder below the checkpoint root for a job's output tables."""
    return os.path.join(checkpoint_root(spark), "corvid-work", f"{name}-{uuid.uuid4().hex[:12]}")


def lasting_path(spark: SparkSession, name: str, source: str) -> str:
    """The folder of a job that keeps its progress over ``source``: the same on each call."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return os.path.join(root, "corvid-lasting", f"{name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}")


def cut_lineage(df):
    """Reliable checkpoint into the shared checkpoint folder (survives lost executors)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
