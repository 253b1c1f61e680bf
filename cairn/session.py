"""Session settings every job relies on, and the shared work folder for stored state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job applies to whatever session it is handed: all instants are UTC, casts are
# strict, and adaptive execution may coalesce partitions and split skewed join partitions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # a repeated key in a JSON document must not make the whole document unreadable
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the UTC / ANSI / adaptive settings to a session and return it."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    shared_root(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder for tables and state that must survive lost executors.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is read from the session
    and never overridden. Without it, the session's warehouse folder (also shared storage on a
    cluster) is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/cairn_state"
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/_rdd_checkpoints")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` writes to the shared folder."""
    shared_root(spark)


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}/run-{uuid.uuid4().hex[:12]}"
