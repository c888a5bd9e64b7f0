"""Spark session settings and the shared folder that jobs write to.

Jobs that write tables (the layer pipeline, quarantine, streaming checkpoints) put them under
the cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.  Only a local
session without that setting gets a private scratch folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are written for: adaptive execution (runtime broadcast of small
# sides, partition coalescing and skew-join splitting), UTC for date arithmetic, and no web UI
# for batch runs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tillroll", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set on the session if a local run lacks one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running table jobs")
    configured = tempfile.mkdtemp(prefix="tillroll-")
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    root = shared_root(spark)
    path = os.path.join(root, "tillroll", f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
