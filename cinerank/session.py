"""Spark session defaults and the shared work folder for written stages.

Every job that saves stage outputs or cuts lineage writes below the folder
named by ``spark.checkpoint.dir``.  On a cluster that setting must point at
shared storage; only a local-mode session without it gets a private
temporary folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library relies on.  AQE re-plans joins and
# shuffle partition counts at run time (skewed movie ids and the very
# active account are split by the skew-join rule), and UTC keeps
# calendar-date logic independent of the machine's zone.  Streaming state
# (every distinct row for dedupe, every user's best) grows with the data,
# so it is kept in RocksDB on local disk rather than on the JVM heap; set
# this before a stream's checkpoint is first created.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "cinerank",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stage outputs and checkpoints.

    Uses the session's checkpoint folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``).  Only when it is unset and the
    session runs in local mode is a private temporary folder created and
    registered; a cluster session without it is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that save stages or checkpoints")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinerank-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the work folder for one run."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
