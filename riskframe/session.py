"""Spark session defaults used by the jobs.

On a cluster the session is provided by the platform; ``build_session`` only
fills settings that are unset, so a cluster configuration always wins.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "riskframe") -> SparkSession:
    """Return the active session, or create one with the library defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master).config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    given = spark.sparkContext.getConf()
    for key, value in _DEFAULTS.items():
        if not given.contains(key):
            spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the checkpoint folder of the Spark context, else
    ``spark.checkpoint.dir`` of the configuration. Only a local session
    without either gets a fresh local folder; on a cluster a machine-local
    folder would not survive the loss of an executor, so the setting is
    required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    current = sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS or S3)")
        current = tempfile.mkdtemp(prefix="riskframe-ckpt-")
    sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


QUARANTINE_SETTING = "riskframe.quarantine.dir"


def quarantine_dir(spark: SparkSession) -> str | None:
    """Folder for rows set aside by validation jobs (setting ``riskframe.quarantine.dir``), or None."""
    return spark.conf.get(QUARANTINE_SETTING, None) or None
