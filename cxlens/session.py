"""Session settings and the shared working folder for stateful jobs."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every report is written against: UTC session clock, ANSI
# arithmetic, adaptive execution with skew handling for the hot vendor and
# SKU keys, and Arrow for the few pandas hand-offs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cxlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir`` (the folder the cluster shares with
    every executor), which is also registered as the context's checkpoint
    folder for ``DataFrame.checkpoint()``.  The setting must be there when
    the session starts, in local mode too.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; start the session with it pointing at a "
            "folder shared by all executors before running stateful jobs")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir


def state_folder(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the checkpoint root for one job's state.

    It lies under the configured folder itself, not under the per-context
    folder that ``DataFrame.checkpoint()`` writes to, so stored tables and
    stream checkpoints outlive the session and the next run resumes them.
    """
    root = checkpoint_root(spark)
    return os.path.join(root, *parts) if "://" not in root else "/".join([root.rstrip("/"), *parts])
