"""Spark session settings and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps (dates of processing are UTC calendar days),
# adaptive execution for runtime re-planning, skew-join splitting and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "vulnscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Folders made for sessions that name none, by application id.
_own_folders: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and it must be set.
    When it is unset in a local session (as in tests) a fresh local folder is made once per
    application. Spark's checkpoints go to the same folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        context = spark.sparkContext
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        if context.applicationId not in _own_folders:
            _own_folders[context.applicationId] = tempfile.mkdtemp(prefix="vulnscope-checkpoint-")
        root = _own_folders[context.applicationId]
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job's state."""
    return os.path.join(checkpoint_root(spark), "vulnscope", f"{name}-{uuid.uuid4().hex[:12]}")
