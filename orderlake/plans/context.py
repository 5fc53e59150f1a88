"""Run parameters shared by the jobs: the run clock and the work folder."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Run time used when a job is not given one, so that repeated runs hash equally.
DEFAULT_RUN_AT = dt.datetime(2025, 2, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which
    is then set on the session; a cluster session without it is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running orderlake jobs")
    folder = tempfile.mkdtemp(prefix="orderlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one job run under the checkpoint root."""
    return f"{checkpoint_root(spark)}/orderlake/{name}-{uuid.uuid4().hex[:12]}"
