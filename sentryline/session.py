"""Session settings the jobs rely on, and durable scratch locations.

All jobs define hours and days in UTC, so the session time zone is set to
UTC by every job entry point.  Intermediate tables (checkpoints, streaming
state, published snapshots) live under the folder named by
``spark.checkpoint.dir``; on a cluster this must be shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Make the session read and print times in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session, which all executors must share.

    It is the one named by ``spark.checkpoint.dir`` or set on the context.  A
    session on one machine that names none gets a temporary folder; on a
    cluster that is an error, since other executors would not see its files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        master = sc.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir is unset; name a folder that all executors share")
        named = tempfile.mkdtemp(prefix="sentryline-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def settled(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the checkpoint folder for several uses."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/sentryline-{name}-{uuid.uuid4().hex[:12]}"
