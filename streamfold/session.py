"""Session settings the jobs rely on, and the shared folder for checkpoints and state."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Settings every job needs for its results to be right:
# - days and hours are UTC days and hours;
# - a JSON object with a repeated field name keeps the last value, as a Go decoder does;
# - joins may reuse a partitioning on a subset of their keys, which lets the moderation
#   plan join its masked tokens back to the messages without shuffling the messages again.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on and return the session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def utc_instant(value: dt.datetime | str) -> Column:
    """A moment as a column; datetimes and text that name no zone are UTC."""
    if isinstance(value, dt.datetime):
        value = (value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)).isoformat()
    return F.lit(value).cast("timestamp")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
