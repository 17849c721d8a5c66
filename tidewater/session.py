"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that must persist intermediate or published tables put them under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is expected
to be on shared storage (HDFS, S3A, ...), so it survives the loss of any
executor. Only a local-mode session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


_LOCAL_DIRS: dict[str, str] = {}


def build_session(app_name: str = "tidewater", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a fresh temporary folder is created and
    registered; on a cluster an unset value is an error, because a
    machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    folder = _LOCAL_DIRS.get(sc.applicationId)
    if folder is None:
        folder = _LOCAL_DIRS[sc.applicationId] = tempfile.mkdtemp(prefix="tidewater-")
        sc.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable sub-folder of the shared folder, e.g. ``job_dir(spark, "sales")``."""
    return "/".join([shared_dir(spark), *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused sub-folder of the shared folder for one run."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def env(name: str, default: str | None = None) -> str | None:
    """Read a setting from the process environment."""
    return os.environ.get(name, default)
