"""Session construction and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for timestamp_ntz columns, ANSI arithmetic so that
# money never silently overflows to NULL, and adaptive execution for skewed run and cohort keys.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lakeledger", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs depend on, on an existing session.

    All times are UTC wall-clock values, and ANSI arithmetic makes a decimal overflow an error
    rather than a NULL. Write options (such as dynamic partition overwrite) are set on each
    write instead, so the session's other writes keep their behaviour.
    """
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled"):
        spark.conf.set(key, DEFAULT_CONF[key])


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and stream checkpoints.

    It is the session's checkpoint directory (``spark.checkpoint.dir``). Only a local-mode
    session without one gets a fresh temporary folder, since a machine-local path would not
    be visible to the executors of a real cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeledger-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/lakeledger/{job}/{uuid.uuid4().hex}"
