"""Session settings the jobs rely on."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

# Settings every job assumes: UTC wall clock for display and dates, adaptive
# execution for runtime re-planning (partition coalescing, skew-join splits,
# broadcast conversion from measured sizes).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "foilwatch",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Jobs that cut lineage need a reliable, cluster-wide folder.  It comes from
    ``spark.checkpoint.dir``; callers set it where it is unset.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    conf_value = spark.conf.get("spark.checkpoint.dir", None)
    if conf_value:
        spark.sparkContext.setCheckpointDir(conf_value)
        return spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to point at; its own
        # scratch folder is as reliable as the machine itself.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="foilwatch-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(for example an object-store or HDFS path) before running this job")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder beside the session's checkpoints for a job's tables."""
    folder = f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    logger.info("%s tables: %s", purpose, folder)
    return folder
