"""Session settings the jobs rely on, and where jobs may write their output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Event times, partition dates and period boundaries are all defined in UTC;
    Spark renders and truncates timestamps in the session zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. When it is unset and the
    session runs in local mode (tests, a laptop), a private folder is created and
    registered as the checkpoint directory. On a cluster without the setting the
    job refuses to pick a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="citypulse-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of the job ``name``."""
    return f"{shared_root(spark)}/citypulse/{name}/{uuid.uuid4().hex}"
